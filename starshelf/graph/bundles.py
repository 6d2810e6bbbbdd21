"""Iterative message passing between neighbouring nodes, without shuffling individual edge rows.

Nodes are hash-partitioned into blocks, and the edges from one block to another are packed into one
row of arrays, a *bundle*. Bundles are cached by target block. Each iteration attaches the target
nodes' state and shuffles each bundle to its source block, at a cost of a few bytes per edge.
"""

from typing import Self

from pyspark.sql import DataFrame

from starshelf.operators.frames import aggregate, union_all
from starshelf.sources.sizes import estimate_task_count

_EDGES_PER_BLOCK = 2_000_000


class BlockedEdges:
    """Context manager that caches materialized, symmetric ``(source, target, weight)`` edges."""

    def __init__(self, edges: DataFrame):
        self._blocks = estimate_task_count(edges, edges.count(), _EDGES_PER_BLOCK)
        indexed_edges = self._dealt(edges, "target").selectExpr(
            "block",
            f"{self._block_of('source')} AS source_block",
            "dense_rank() OVER (PARTITION BY block ORDER BY target) - 1 AS slot",
            "source",
            "IF(source = target, 0, weight) AS weight",
        )
        sorted_edges_expr = (
            "sort_array(collect_list(struct(slot, source, weight))) AS edges"
        )
        self._bundles = aggregate(
            indexed_edges, ["block", "source_block"], sorted_edges_expr
        ).selectExpr(
            "block",
            "source_block",
            "edges.slot AS slots",
            "edges.source AS node",
            "edges.weight",
        )

    def __enter__(self) -> Self:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        self._bundles.persist().count()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._bundles.unpersist()

    def neighbours(self, state: DataFrame, *shared_columns: str) -> DataFrame:
        """Return the rows of ``state`` (exactly one per ``node``) plus one row per edge.

        An edge row has its source as ``node``, its ``weight`` and its target's ``shared_columns``;
        other columns are null. Self-loops and state rows have weight 0. The result is partitioned
        by ``block``, so grouping by ``block`` and ``node`` needs no shuffle.
        """
        message_columns = ["node", *shared_columns]
        local_columns = [name for name in state.columns if name not in message_columns]
        sorted_nodes_expr = (
            f"sort_array(collect_list(struct({', '.join(message_columns)}))) AS nodes"
        )
        blocks = aggregate(self._dealt(state, "node"), ["block"], sorted_nodes_expr)
        state_arrays = blocks.selectExpr(
            "block", *(f"nodes.{name}" for name in shared_columns)
        )
        edge_messages = self._bundles.join(
            state_arrays.hint("merge"), "block"
        ).selectExpr(
            "source_block AS block",
            "node",
            "weight",
            *(
                f"transform(slots, slot -> {name}[slot]) AS {name}"
                for name in shared_columns
            ),
        )
        self_messages = state.selectExpr(
            f"{self._block_of('node')} AS block",
            "array(0L) AS weight",
            *(f"array({name}) AS {name}" for name in message_columns),
            *local_columns,
        )
        messages = union_all([edge_messages, self_messages]).repartitionById(
            self._blocks, "block"
        )
        explode_expr = f"inline(arrays_zip(weight, {', '.join(message_columns)}))"
        return messages.selectExpr("block", *local_columns, explode_expr)

    def _block_of(self, node_column: str) -> str:
        return f"pmod(hash({node_column}), {self._blocks})"

    def _dealt(self, df: DataFrame, node_column: str) -> DataFrame:
        with_block = df.selectExpr("*", f"{self._block_of(node_column)} AS block")
        return with_block.repartitionById(self._blocks, "block")
