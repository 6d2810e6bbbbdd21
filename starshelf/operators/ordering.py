"""Row numbering and nearest-row lookups that avoid processing a whole group in one task.

A window function sorts each group in a single task. These operators instead range-partition by
group and sort order, so a large group spans consecutive partitions. Each partition is processed
independently, and the results are combined using one summary row per group and partition.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.operators.frames import aggregate, union_all, unique_column_name
from starshelf.operators.joins import spread_join
from starshelf.sources.scratch import materialize
from starshelf.sources.sizes import is_small

Order = Sequence[Column | str]

# monotonically_increasing_id stores the partition ID from this bit up and the row index below it.
_PARTITION_BIT = 33
_POSITIONS_PER_ARRAY = 10_000
_ROWS_PER_WINDOW = 500_000


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number ``pos``.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows per
    group, regardless of the group's size.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("pos", position).filter(f"pos <= {limit:d}")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    pos_col = unique_column_name("pos", df)
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(pos_col, F.row_number().over(window))
        .filter(f"{pos_col} = 1")
        .drop(pos_col)
    )


def sort_into_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Sort globally, adding each row's partition ID ``_slice`` and index within it ``_place``.

    The result is materialized because recomputing it would change the partition boundaries.
    """
    sorted_df = df.orderBy(*order).selectExpr(
        "*", "monotonically_increasing_id() AS _id"
    )
    return materialize(sorted_df).selectExpr(
        *df.columns,
        f"shiftright(_id, {_PARTITION_BIT}) AS _slice",
        f"_id & {(1 << _PARTITION_BIT) - 1} AS _place",
    )


def number_rows(df: DataFrame, order: Order, limit: int | None = None) -> DataFrame:
    """Add a global 1-based row number ``pos`` as the first column.

    With ``limit``, return only the first rows using a lazy top-k, which needs no full sort or
    materialization.
    """
    if limit is not None:
        position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        return df.orderBy(*order).limit(limit).select(position.alias("pos"), "*")
    sorted_df = sort_into_partitions(df, order)
    # Collects only one count per shuffle partition.
    sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_expr = f"array({', '.join(map(str, offsets))})[CAST(_slice AS int)]"
    return sorted_df.selectExpr(f"{offset_expr} + _place AS pos", *df.columns)


def number_rows_within(
    df: DataFrame, keys: Sequence[str], order: Order, max_group_size: float = math.inf
) -> DataFrame:
    """Add ``pos``, the 1-based row number per group, and ``group_size``. Keys must not be null.

    A regular window is used only if the whole input is small, or if the caller guarantees a small
    enough ``max_group_size``.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    if max_group_size <= _ROWS_PER_WINDOW or is_small(df):
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        numbered = df.withColumn("pos", position.cast("bigint"))
        return numbered.selectExpr("*", f"count(*) OVER ({partition_by}) AS group_size")
    sorted_df = sort_into_partitions(df, [*keys, *order])
    partition_stats = aggregate(
        sorted_df, ["_slice", *keys], "count(*) AS _rows", "min(_place) AS _first"
    )
    offsets = partition_stats.selectExpr(
        "_slice",
        *keys,
        f"sum(_rows) OVER ({partition_by} ORDER BY _slice) - _rows - _first + 1 AS _shift",
        f"sum(_rows) OVER ({partition_by}) AS group_size",
    )
    numbered = sorted_df.join(offsets, ["_slice", *keys])
    return numbered.selectExpr(*df.columns, "_place + _shift AS pos", "group_size")


def leading_rows(readers: DataFrame, lists: DataFrame, key: str) -> DataFrame:
    """Join each row of ``readers`` to the first ``depth`` rows of its key's list, of any length.

    ``readers`` has ``key`` and a ``depth`` of at least 1; ``lists`` has ``key`` and ``pos``.
    """
    step = _POSITIONS_PER_ARRAY
    positions = readers.selectExpr(
        "*", f"explode(sequence(1L, depth, {step})) AS _from"
    ).selectExpr(
        *readers.columns,
        f"explode(sequence(_from, least(depth, _from + {step - 1}))) AS pos",
    )
    return spread_join(positions, lists, [key, "pos"])


def fill_from_nearest(
    sorted_df: DataFrame,
    keys: Sequence[str],
    expr: str,
    output_col: str,
    backward: bool = False,
) -> DataFrame:
    """Add ``output_col``, the nearest preceding non-null value of the SQL ``expr`` in each group.

    With ``backward``, use the nearest following value. ``sorted_df`` must come from
    :func:`sort_into_partitions`, sorted by the non-null ``keys`` first, and may have been filtered.
    """
    direction, boundary_agg = ("DESC", "min_by") if backward else ("ASC", "max_by")

    def last_non_null_sql(partition_cols: Sequence[str], order_col: str) -> str:
        return (
            f"last(_value, true) OVER (PARTITION BY {', '.join(partition_cols)}"
            f" ORDER BY {order_col} {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )

    partition_keys = [*keys, "_slice"]
    df = sorted_df.selectExpr("*", f"{expr} AS _value")
    boundaries = aggregate(
        df,
        partition_keys,
        f"{boundary_agg}(_value, nvl2(_value, _place, NULL)) AS _value",
    )
    carryover = boundaries.selectExpr(
        *partition_keys, f"{last_non_null_sql(keys, '_slice')} AS _inherited"
    ).filter("_inherited IS NOT NULL")
    # Only one group can span a partition boundary, so this broadcasts at most one row per
    # shuffle partition.
    return df.join(F.broadcast(carryover), partition_keys, "left").selectExpr(
        *sorted_df.columns,
        f"coalesce({last_non_null_sql(partition_keys, '_place')}, _inherited) AS {output_col}",
    )


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, forward: bool = False
) -> DataFrame:
    """Join each ``left`` row to the latest ``record`` for its key at or before its ``as_of``.

    Both inputs have a non-null ``key`` and ``as_of``; ``right`` also has the struct ``record``.
    Ties resolve to the greatest record. With ``forward``, match the earliest record at or after
    ``as_of``, with ties resolving to the least. ``record`` is null for unmatched rows. The inputs
    are unioned and sorted once, which avoids a per-key cross product.
    """
    direction = F.desc if forward else F.asc
    merged = union_all(
        [
            left.selectExpr("*", "true AS _probe"),
            right.selectExpr("*", "false AS _probe"),
        ]
    )
    tiebreakers = [column for column in left.columns if column not in (key, "as_of")]
    order = [key, direction("as_of"), "_probe", direction("record"), *tiebreakers]
    matched = fill_from_nearest(
        sort_into_partitions(merged, order), [key], "record", "_match"
    )
    return matched.filter("_probe").selectExpr(*left.columns, "_match AS record")
