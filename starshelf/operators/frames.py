"""Helpers for common DataFrame operations."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(rows: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the given SQL aggregate expressions."""
    return rows.groupBy(*keys).agg(*map(F.expr, aggregates))


def with_global_aggregates(
    rows: DataFrame, source: DataFrame, **aggregates: str
) -> DataFrame:
    """Add a column for each named SQL aggregate over all of ``source``, as a scalar subquery."""
    return rows.withColumns(
        {
            name: source.selectExpr(agg_expr).scalar()
            for name, agg_expr in aggregates.items()
        }
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def distinct_values(rows: DataFrame, expression: str) -> set:
    """Collect the distinct values of a low-cardinality SQL expression, such as a day or bucket."""
    return {value for (value,) in rows.selectExpr(expression).distinct().collect()}


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def ensure_single_evaluation(rows: DataFrame, *columns: str) -> DataFrame:
    """Ensure that ``columns`` are evaluated once per row, regardless of downstream operations.

    Predicate pushdown inlines a projected expression into every filter, which would parse the same
    line several times. Spark never pushes down a filter on a generator's output.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*columns))))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
