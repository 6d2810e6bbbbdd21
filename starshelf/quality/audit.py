"""Reconciles a stored warehouse row by row against a full rebuild from its sources."""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import skew_join
from starshelf.quality.checks import require_passed
from starshelf.session import run_concurrently
from starshelf.sources.scratch import materialize
from starshelf.sources.sizes import is_small
from starshelf.sources.tables import Table
from starshelf.warehouse.model import Staging, Warehouse
from starshelf.warehouse.schema import FACT, LINKS, TABLES

_AUDIT_COUNT_EXPRS = {
    "stored_count": "stored",
    "expected_count": "expected",
    "missing_count": "greatest(expected - stored, 0)",
    "surplus_count": "greatest(stored - expected, 0)",
}
_OCCURRENCE_COUNT_EXPRS = (
    "count(is_stored) AS stored",
    "count_if(is_stored IS NULL) AS expected",
)
_MULTI_ROW_ASIN_TABLES = (FACT, LINKS)


def diff_table_for(table: Table) -> Table:
    """Return the table definition for rows whose ``stored`` and ``expected`` counts differ."""
    return Table(
        f"{table.name}_differences", (*table.fields, "stored bigint", "expected bigint")
    )


def audit_warehouse(
    root: str, sources: Staging, findings: str, strict: bool = False
) -> DataFrame:
    """Count each table's stored, expected, missing and surplus rows without modifying ``root``.

    Mismatched rows are written under ``findings``. Missing or incomplete tables are treated as
    empty. With ``strict``, raises an error listing the failed tables after all have been audited.
    """
    spark = sources.ratings.sparkSession
    stored = Warehouse.as_found(spark, root)
    expected = Warehouse.from_staging(sources)
    audits = [
        partial(_audit_table, table, stored[table], expected[table], findings)
        for table in TABLES
    ]
    report = union_all(run_concurrently(spark, *audits)).selectExpr(
        "*", "stored_count > 0 AND missing_count = 0 AND surplus_count = 0 AS passed"
    )
    return require_passed(report, "tables that fail the audit") if strict else report


def _audit_table(
    table: Table, stored: DataFrame, expected: DataFrame, findings: str
) -> DataFrame:
    both = union_all([stored.withColumn("is_stored", F.lit(True)), expected])
    matched_count = 0
    if table in _MULTI_ROW_ASIN_TABLES and not is_small(both):
        both, matched_count = _drop_matching_asins(table, both)
    occurrences = aggregate(both, table.columns, *_OCCURRENCE_COUNT_EXPRS)
    observation = Observation()
    sum_exprs = (
        F.expr(f"sum({expr}) AS {name}") for name, expr in _AUDIT_COUNT_EXPRS.items()
    )
    diff_table_for(table).write(
        occurrences.observe(observation, *sum_exprs).filter("stored != expected"),
        findings,
    )
    pruned_counts = {"stored_count": matched_count, "expected_count": matched_count}
    count_exprs = (
        f"{(observation.get[name] or 0) + pruned_counts.get(name, 0)}L AS {name}"
        for name in _AUDIT_COUNT_EXPRS
    )
    return stored.sparkSession.range(1).selectExpr(
        f"'{table.name}' AS table_name", *count_exprs
    )


def _drop_matching_asins(table: Table, both: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows of mismatched asins and the number of matching rows dropped per side.

    Stored and expected rows match if their counts and checksums (sums of 64-bit row hashes) are
    equal. The collision probability is about 2^-64. Only these aggregates are shuffled.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in table.columns)
    grouped = both.selectExpr("*", "hash(asin) AS _group")
    checksums = aggregate(
        grouped.selectExpr(
            "*", f"xxhash64({hash_args}) AS _hash", "IF(is_stored, 1, -1) AS _sign"
        ),
        ["_group"],
        *_OCCURRENCE_COUNT_EXPRS,
        "sum(_sign * shiftright(_hash, 32)) AS high",
        "sum(_sign * shiftright(shiftleft(_hash, 32), 32)) AS low",
    )
    is_match = "stored = expected AND high = 0 AND low = 0"
    observation = Observation()
    observed = checksums.observe(
        observation, F.expr(f"sum(IF({is_match}, stored, 0)) AS agreeing")
    )
    mismatched_groups = materialize(
        observed.filter(f"NOT ({is_match})").select("_group")
    )
    return (
        skew_join(grouped, mismatched_groups, "_group", "left_semi"),
        observation.get["agreeing"] or 0,
    )
