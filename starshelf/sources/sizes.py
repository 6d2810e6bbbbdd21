"""Size estimates for query planning decisions that Spark cannot make on its own."""

import math

from pyspark.sql import DataFrame

MAX_INLINE_ROWS = 10_000

_MAX_TASKS_FOR_SMALL_INPUT = 64
_MIN_ROWS_PER_TASK = 10_000


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the inputs of ``df``. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(str(source.stats().sizeInBytes())) for source in sources.values())


def is_small(df: DataFrame) -> bool:
    """Whether all inputs of ``rows`` together fit ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer estimates ``df`` itself to be small enough to broadcast."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def inline_if_few(df: DataFrame) -> DataFrame:
    """Inline ``df`` as a local relation if it has at most ``MAX_INLINE_ROWS`` rows.

    Spark then knows its size at planning time and can avoid shuffling the other side of a join.
    """
    arrow_table = df.limit(MAX_INLINE_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_INLINE_ROWS:
        return df
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, row_count: int, rows_per_task: int) -> int:
    """Return a task count: one per core given enough rows, or more to fit ``rows_per_task``."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        2,
        min(cores, row_count // _MIN_ROWS_PER_TASK),
        math.ceil(row_count / rows_per_task),
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across cores for expensive work. Large inputs are already split."""
    if not is_small(df):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(cores, _MAX_TASKS_FOR_SMALL_INPUT), *keys)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count to prevent AQE coalescing."""
    if is_small(df):
        return repartition_if_small(df, *keys)
    return df.repartition(shuffle_partitions(df), *keys)
