"""Skew-tolerant joins that distribute a hot key across many tasks.

Adaptive query execution (AQE) splits skewed partitions on either side of a join using runtime
statistics. It does so only if both sides come directly from a shuffle and nothing downstream relies
on the join's partitioning. Neither holds for the typical query here, which joins ratings or links
to an aggregate on the join key and then groups by that key again. Adding a hash of the key to the
join keys forces dedicated shuffles, so AQE can always split the join.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame

from starshelf.operators.frames import aggregate, cached, unique_column_name
from starshelf.operators.skew import SALT, HotKeys
from starshelf.sources.scratch import materialize, materialize_with_metrics, release
from starshelf.sources.sizes import (
    is_broadcastable,
    is_small,
    shuffle_partitions,
    estimate_task_count,
)

RowKeysProvider = Callable[[], DataFrame] | None

PAIRS_PER_TILE = 1_000_000

_ROWS_PER_ARRAY = 1_000
_PACKED_ROWS_PER_TASK = 3_000_000
_GROUPED_ROWS_PER_BLOCK = 2_000_000
_MAX_LOCAL_COPIES = 16


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Build an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join that AQE can split.

    The result matches a regular join. Keys may be skewed in ``rows``, and for an inner join in
    ``lookup`` too. The plan is lazy and independent of input size; Spark broadcasts a side only if
    that side itself is small enough.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be split")
    keys = [on] if isinstance(on, str) else list(on)
    hash_col = unique_column_name("route", rows, lookup)
    types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    # Cast mismatched types to string, since equal numbers of different widths hash differently.
    key_exprs = (
        key if types[key] == lookup_types[key] else f"string({key})" for key in keys
    )
    hash_expr = f"hash({', '.join(key_exprs)}) AS {hash_col}"
    joined = rows.selectExpr("*", hash_expr).join(
        lookup.selectExpr("*", hash_expr), [*keys, hash_col], how
    )
    return joined.drop(hash_col)


def spread_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`skew_join`, also salting hot keys to handle heavily duplicated ``rows``."""
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = HotKeys(rows, *keys)
    if hot_keys.can_probe and not is_broadcastable(lookup) and hot_keys:
        return skew_join(
            hot_keys.divided(), hot_keys.repeat(lookup), [*keys, SALT], how
        ).drop(SALT)
    return skew_join(rows, lookup, keys, how)


def semi_join_dense_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Left semi join ``rows`` to ``keys`` that match most of them. Scans ``rows`` twice.

    The missing keys are often small enough to broadcast when the matching keys are not. If both
    are too large, the rows are shuffled as in a regular join.
    """
    # The join adds a hash column to the keys, which counts toward the broadcast threshold.
    if is_small(rows) or is_broadcastable(keys.selectExpr(key, f"hash({key})")):
        return spread_join(rows, keys, key, "left_semi")
    missing_keys = materialize(rows.select(key).distinct().join(keys, key, "left_anti"))
    return spread_join(
        rows.filter(f"{key} IS NOT NULL"), missing_keys, key, "left_anti"
    )


def with_counts(
    rows: DataFrame,
    counts: DataFrame,
    key: str,
    count_col: str,
    get_keys: RowKeysProvider = None,
) -> DataFrame:
    """Inner join to ``counts``, which has one ``count_col`` value per key, usually 1 and never 0.

    As in :func:`semi_join_dense_keys`, only the exceptions are looked up. ``get_keys`` can supply
    the distinct keys of ``rows`` to avoid scanning it twice.
    """
    if is_small(rows) or is_broadcastable(counts):
        return spread_join(rows, counts, key)
    keys = get_keys() if get_keys else rows.select(key).distinct()
    overrides = materialize(
        keys.join(counts, key, "left")
        .fillna({count_col: 0})
        .filter(f"{count_col} != 1")
    )
    joined = spread_join(rows.filter(f"{key} IS NOT NULL"), overrides, key, "left")
    return joined.fillna({count_col: 1}).filter(f"{count_col} > 0")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, pairs_per_tile: int = PAIRS_PER_TILE
) -> DataFrame:
    """Inner join two deduplicated DataFrames on a many-to-many key with potentially high fan-out.

    Spark measures only a join's input size, so the output pairs per key are counted first. A key
    with too many pairs is split into tiles by row hash. Both sides are scanned twice.
    """
    left_counts, right_counts = (
        aggregate(side, [key], "double(count(*)) AS n") for side in (left, right)
    )
    hot_key_counts = left_counts.join(right_counts.toDF(key, "m"), key).filter(
        f"n * m > {pairs_per_tile:d}"
    )
    grids, metrics = materialize_with_metrics(
        hot_key_counts.selectExpr("*", f"n * m / {pairs_per_tile:d} AS tiles")
        .selectExpr("*", "int(ceil(least(tiles, sqrt(tiles * n / m)))) AS _row_count")
        .selectExpr(
            key, "_row_count", "int(ceil(tiles / _row_count)) AS _column_count"
        ),
        "count(*) AS keys",
    )
    if not metrics["keys"]:
        return skew_join(left, right, key)
    tile_keys = [key, "_row", "_column"]

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        tiled = skew_join(df, grids, key, "left").selectExpr(
            *df.columns,
            f"int(pmod(xxhash64({', '.join(df.columns)}), nvl({hash_axis}_count, 1))) AS {hash_axis}",
            f"explode(sequence(0, nvl({replica_axis}_count, 1) - 1)) AS {replica_axis}",
        )
        return tiled.repartition(shuffle_partitions(df), *tile_keys)

    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), tile_keys
    )
    return joined.drop("_row", "_column")


def replicate_rows(
    rows: DataFrame,
    counts: DataFrame,
    key: str,
    count_col: str,
    get_keys: RowKeysProvider = None,
) -> DataFrame:
    """Replicate each row ``count_col`` times, as given by the one ``counts`` row for its ``key``.

    A large count n is split into sqrt(n) ranges, which are repartitioned across all tasks before
    being exploded. Spark skips that branch when no key needs it.
    """
    counted = with_counts(rows, counts, key, count_col, get_keys)
    low_fanout, high_fanout = (
        counted.filter(f"{count_col} {op} {_MAX_LOCAL_COPIES}") for op in ("<=", ">")
    )
    step = f"ceil(sqrt({count_col}))"
    ranges = high_fanout.selectExpr(
        "*", f"explode(sequence(1, {count_col}, {step})) AS _from"
    )
    shuffled_copies = ranges.repartition(shuffle_partitions(rows)).selectExpr(
        *rows.columns,
        f"explode(sequence(_from, least({count_col}, _from + {step} - 1))) AS _copy",
    )
    local_copies = low_fanout.selectExpr(
        *rows.columns, f"explode(sequence(1, {count_col})) AS _copy"
    )
    return local_copies.union(shuffled_copies).drop("_copy")


class PackedRows:
    """Distinct rows that are joined in every iteration to a state with one row per ``key``.

    Within a ``with`` block, the rows are cached as small arrays per key, partitioned and sorted for
    the join, so each iteration shuffles only the state. The arrays of a hot key are distributed
    across all tasks. If the cache is small enough to broadcast, all iterations reuse one broadcast.
    """

    def __init__(self, rows: DataFrame, key: str):
        key_counts, metrics = materialize_with_metrics(
            aggregate(rows, [key], "count(*) AS _size"),
            "nvl(sum(_size), 0) AS rows",
            f"count_if(_size > {_ROWS_PER_ARRAY}) AS crowded",
        )
        value_cols = ", ".join(name for name in rows.columns if name != key)
        self._key = key
        self._pack = [key]
        self._crowded = None
        if metrics["crowded"]:
            pack_counts = key_counts.selectExpr(
                key, f"int(ceil(_size / {_ROWS_PER_ARRAY})) AS _packs"
            )
            self._pack = [key, "_pack"]
            self._crowded = materialize(pack_counts.filter("_packs > 1"))
            rows = self._placed(rows, f"pmod(hash({value_cols}), nvl(_packs, 1))")
        release(key_counts)
        self._tasks = estimate_task_count(rows, metrics["rows"], _PACKED_ROWS_PER_TASK)
        partitioned = rows.repartition(self._tasks, *self._pack)
        packed = aggregate(
            partitioned, self._pack, f"collect_list(struct({value_cols})) AS _rows"
        )
        self._packs = packed.sortWithinPartitions(*self._pack)

    def __enter__(self) -> Self:
        # Spark uses a cache's size and partitioning only after it has been materialized.
        self._packs.persist().count()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._packs.unpersist()

    def join(self, state: DataFrame) -> DataFrame:
        """Inner join the cached rows to ``state``."""
        if is_broadcastable(self._packs):
            joined = state.join(self._packs.hint("broadcast"), self._key)
        else:
            replicated = state
            if self._crowded is not None:
                replicated = self._placed(
                    state, "explode(sequence(0, nvl(_packs, 1) - 1))"
                )
            partitioned = replicated.repartition(self._tasks, *self._pack)
            joined = self._packs.join(partitioned.hint("merge"), self._pack)
        return joined.selectExpr(*state.columns, "inline(_rows)")

    def _placed(self, rows: DataFrame, pack_expr: str) -> DataFrame:
        with_pack_counts = skew_join(rows, self._crowded, self._key, "left")
        return with_pack_counts.selectExpr(*rows.columns, f"{pack_expr} AS _pack")


class GroupedRows:
    """Materialized rows that are iteratively joined to a state on ``key`` and summed by ``group``.

    Within a ``with`` block, the rows are cached in blocks of whole groups. Each iteration sends a
    state row to every block containing its key, and shuffles neither the cached rows nor their
    sums. Only hot groups are split across blocks and need their sums shuffled. ``group`` must not
    be null.
    """

    def __init__(self, rows: DataFrame, key: str, group: str):
        self._key = key
        self._group = group
        self._hot = HotKeys(rows, group)
        self._blocks = estimate_task_count(rows, rows.count(), _GROUPED_ROWS_PER_BLOCK)
        block_expr = f"pmod(hash({group}, {SALT}), {self._blocks}) AS _block"
        with_block_id = self._hot.divided().selectExpr(*rows.columns, block_expr)
        self._rows = self._dealt(with_block_id).sortWithinPartitions(group, "_block")

    def __enter__(self) -> Self:
        with ExitStack() as stack:
            # Spark uses a cache's partitioning and sort order only after it has been materialized.
            stack.enter_context(cached(self._rows)).count()
            routing_table = self._rows.select(self._key, "_block").distinct()
            self._routes = stack.enter_context(PackedRows(routing_table, self._key))
            self._caches = stack.pop_all()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._caches.close()

    def join(self, state: DataFrame, **sum_exprs: str) -> DataFrame:
        """Inner join to ``state`` and add the group sum of each SQL expression in ``sum_exprs``.

        ``state`` must have one row per key.
        """
        joined = self._look_up(self._rows, self._routes.join(state), self._key, "inner")
        columns = joined.drop("_block").columns
        block_window = f"OVER (PARTITION BY {self._group}, _block)"
        sums = {name: f"sum({expr}) {block_window}" for name, expr in sum_exprs.items()}
        if self._hot:
            hot_aggs = (
                f"sum({expr}) AS _hot_{name}" for name, expr in sum_exprs.items()
            )
            hot_totals = aggregate(
                self._hot.only(joined), [self._group], *hot_aggs
            ).selectExpr("*", f"explode(sequence(0, {self._blocks - 1})) AS _block")
            joined = self._look_up(joined, hot_totals, self._group, "left")
            sums = {
                name: f"coalesce(_hot_{name}, {total})" for name, total in sums.items()
            }
        return joined.selectExpr(
            *columns, *(f"{total} AS {name}" for name, total in sums.items())
        )

    def _look_up(
        self, rows: DataFrame, lookup: DataFrame, key: str, how: str
    ) -> DataFrame:
        # A hash join preserves the group sort order, and the block size bounds its hash table.
        return rows.join(self._dealt(lookup).hint("shuffle_hash"), [key, "_block"], how)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._blocks, "_block")
