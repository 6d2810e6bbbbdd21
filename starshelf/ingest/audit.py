"""Data quality reports on a delivery, for following up with the upstream provider."""

from pyspark.sql import DataFrame

from starshelf.functions import variants
from starshelf.ingest.catalog import parse_catalog_lines, parse_records
from starshelf.ingest.ratings import parse_rating_lines
from starshelf.operators.frames import aggregate, with_global_aggregates
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import Table

CATALOG_REJECTS = Table(
    "catalog_rejects",
    (
        "line_no bigint",
        "reason string",
        "asin string",
        "missing_keys array<string>",
        "raw_line string",
    ),
)

_LINE_OUTCOME = """
    CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN user_id = '' OR asin = '' THEN 'empty_id'
        WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
    END"""


def rating_line_audit(lines: DataFrame) -> DataFrame:
    """Count numbered rating lines by file and outcome; the counts cover every line."""
    # Join back on line number rather than text to avoid skew from heavily duplicated lines.
    first_occurrences = aggregate(
        lines, ["raw_line"], "min(line_no) AS line_no"
    ).selectExpr("line_no", "true AS is_original")
    validated = parse_rating_lines(lines).selectExpr(
        "source_file", "line_no", f"{_LINE_OUTCOME} AS flaw"
    )
    outcomes = validated.join(first_occurrences, "line_no", "left").selectExpr(
        "source_file",
        "line_no",
        "coalesce(flaw, IF(is_original, 'ok', 'repeat')) AS outcome",
    )
    return aggregate(
        outcomes,
        ["source_file", "outcome"],
        "count(*) AS line_count",
        "min(line_no) AS first_line_no",
    )


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Return the raw catalog lines rejected from staging, with their line numbers and reasons."""
    return (
        parse_catalog_lines(lines)
        .filter("reason IS NOT NULL")
        .select(*CATALOG_REJECTS.columns)
    )


def catalog_key_profile(lines: DataFrame) -> DataFrame:
    """Compute the count and share of catalog records for each key and value type."""
    records = parse_records(lines).filter("record IS NOT NULL")
    entries = records.selectExpr(
        "shapes", "posexplode_outer(record) AS (place, key_name, value)"
    ).selectExpr(
        "key_name",
        f"coalesce(shapes[key_name].kind, {variants.kind('value')}) AS value_kind",
        f"coalesce(shapes[key_name].is_empty, {variants.is_empty('value')}) AS is_empty",
        "nvl(place, 0) = 0 AS opens_record",
    )
    counts = materialize(
        aggregate(
            entries,
            ["key_name", "value_kind"],
            "count(*) AS record_count",
            "count_if(is_empty) AS empty_count",
            "count_if(opens_record) AS records_opened",
        )
    )
    return (
        with_global_aggregates(counts, counts, records="sum(records_opened)")
        .filter("key_name IS NOT NULL")
        .selectExpr(
            "key_name",
            "value_kind",
            "record_count",
            "empty_count",
            "record_count / records AS share",
        )
    )
