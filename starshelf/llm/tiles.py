"""Similarity self-join helpers: split cells into bounded tiles and group matches into components.

An index assigns every point to cells, either as a *resident* (indexed in the cell) or only as a
*probe*. Each resident must be compared with all other points in its cell. An oversized cell is
split into tiles of a few hundred residents by a few hundred probes, which are distributed across
all tasks; nothing is capped or dropped.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starshelf.graph.components import connected_components
from starshelf.llm.batches import Columns, map_groups
from starshelf.llm.frames import stored
from starshelf.operators.frames import aggregate
from starshelf.operators.joins import skew_join

TILE_ROWS = 512

_PROBE_BATCH_SIZE = 1_024


def map_tiles(
    points: DataFrame,
    cell_columns: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    output_schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Apply ``compute`` to all tiles, as :func:`map_groups` does to groups.

    ``points`` must have the ``cell_columns``, a ``node`` identifying the point, and ``is_resident``.
    Each tile lists its residents first, then its probes (flagged ``is_visiting``). Residents also
    probe their own cell, so every ordered (resident, point) pair appears in exactly one tile.
    """
    cell_sizes = aggregate(
        points,
        cell_columns,
        "count_if(is_resident) AS _residents",
        "count(*) AS _points",
    )
    tile_grids = cell_sizes.filter("_residents > 0 AND _points > 1").selectExpr(
        *cell_columns,
        f"int(ceil(_residents / {tile_rows:d})) AS _height",
        f"int(ceil(_points / {tile_rows:d})) AS _width",
    )
    passthrough_columns = [name for name in points.columns if name != "is_resident"]
    # Force a sort-merge join: Spark assumes one cell per point and would broadcast millions of rows.
    tiles = (
        skew_join(points, tile_grids.hint("merge"), cell_columns)
        .selectExpr(
            "*",
            "explode(IF(is_resident, array(false, true), array(true))) AS is_visiting",
        )
        .selectExpr(
            "*", "explode(sequence(0, IF(is_visiting, _height, _width) - 1)) AS _across"
        )
        .selectExpr(
            *passthrough_columns,
            "is_visiting",
            "IF(is_visiting, _across, pmod(hash(node), _height)) AS _row",
            "IF(is_visiting, pmod(hash(node), _width), _across) AS _column",
        )
    )
    return map_groups(
        tiles,
        [*cell_columns, "_row", "_column"],
        compute,
        output_schema,
        ["is_visiting", "node"],
    )


def meetings(
    tiles: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of (resident, probe) candidate pairs, in batches of bounded size."""
    is_probe = np.asarray(tiles["is_visiting"])
    residents_per_tile = np.add.reduceat(~is_probe, tile_offsets[:-1], dtype=np.int64)
    all_probes = np.flatnonzero(is_probe)
    for start in range(0, len(all_probes), _PROBE_BATCH_SIZE):
        probes = all_probes[start : start + _PROBE_BATCH_SIZE]
        tile_indices = np.searchsorted(tile_offsets, probes, side="right") - 1
        counts = residents_per_tile[tile_indices]
        shifts = tile_offsets[tile_indices] - (counts.cumsum() - counts)
        yield np.arange(counts.sum()) + shifts.repeat(counts), probes.repeat(counts)


def reduce_to_star_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each node to its component's smallest node, preserving connectivity."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root]


def with_components(members: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add the connected ``component`` of each ``node``, and its smallest id as ``component_id``.

    ``edges`` has ``source`` and ``target`` nodes. ``members`` is read twice.
    """
    # Force a sort-merge join: Spark goes by compressed file size and would broadcast a row per member.
    labels = connected_components(edges).hint("merge")
    labelled = stored(
        skew_join(members, labels, "node", "left").selectExpr(
            *members.columns, "coalesce(label, node) AS component"
        )
    )
    component_ids = aggregate(
        labelled, ["component"], f"min({id_column}) AS component_id"
    )
    return skew_join(labelled, component_ids.hint("merge"), "component")
