"""Loads valid input lines into the two staging tables and quarantines the rejected ones."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starshelf.errors import MalformedInputError
from starshelf.ingest.catalog import (
    parse_catalog_lines,
    parse_records,
    select_staging_columns,
)
from starshelf.ingest.ratings import FIELDS, parse_rating_lines, split_fields
from starshelf.operators.frames import cached, union_all
from starshelf.sources.inputs import CATALOG_FIELDS, RATING_FIELDS
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import Table

log = logging.getLogger(__name__)

_REJECT_FIELDS = (
    "source_file string",
    "line_no bigint",
    "reason string",
    "raw_line string",
)

RATINGS_STAGING = Table("product_review_record_staging", RATING_FIELDS)
CATALOG_STAGING = Table("metadata_staging", CATALOG_FIELDS)
RATING_QUARANTINE = Table("rating_line_quarantine", _REJECT_FIELDS)
CATALOG_QUARANTINE = Table("catalog_line_quarantine", _REJECT_FIELDS)

# Lines that could not be parsed, as opposed to catalog records that are merely incomplete.
_IS_MALFORMED = "reason IN ('short', 'bad_rating', 'bad_time', 'malformed')"


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.filter("reason IS NULL")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines, with null ``source_file`` and ``line_no`` if those are missing."""
    empty_quarantine = RATING_QUARANTINE.empty(parsed.sparkSession)
    return union_all([parsed.filter("reason IS NOT NULL"), empty_quarantine])


def validate_and_quarantine(
    parsed: DataFrame, quarantine: Table, root: str, strict: bool = False
) -> DataFrame:
    """Quarantine the rejected lines under ``root`` and return the accepted ones.

    With ``strict``, a malformed line fails the load before anything but the quarantine is written.
    """
    observation = Observation()
    quarantine.write(
        get_rejected_lines(parsed).observe(
            observation, F.expr(f"count_if({_IS_MALFORMED}) AS n")
        ),
        root,
    )
    if malformed_count := observation.get["n"]:
        message = f"{malformed_count} malformed lines; see {quarantine.path(root)}"
        if strict:
            raise MalformedInputError(message)
        log.warning(message)
    return accepted(parsed)


def validate_rating_fields(
    lines: DataFrame, root: str, strict: bool = False
) -> DataFrame:
    """Return each line's four fields as raw strings, and quarantine lines with fewer fields."""
    fields = split_fields(lines).selectExpr(
        "*", "nvl2(`timestamp`, NULL, 'short') AS reason"
    )
    return validate_and_quarantine(fields, RATING_QUARANTINE, root, strict).select(
        *FIELDS
    )


def validate_records(lines: DataFrame, root: str, strict: bool = False) -> DataFrame:
    """Return all records, complete or not, with ``present_keys``. Quarantine malformed lines."""
    keys_expr = "array_sort(map_keys(record)) AS present_keys"
    reason_expr = "nvl2(record, NULL, 'malformed') AS reason"
    records = materialize(
        select_staging_columns(
            parse_records(lines), *lines.columns, reason_expr, keys_expr
        )
    )
    return validate_and_quarantine(records, CATALOG_QUARANTINE, root, strict).drop(
        *lines.columns, "reason"
    )


def validate_ratings(
    lines: DataFrame, root: str, zone: str = "UTC", strict: bool = False
) -> DataFrame:
    """Return typed ratings from the well-formed lines. Parsing twice is cheaper than caching."""
    ratings = validate_and_quarantine(
        parse_rating_lines(lines, zone), RATING_QUARANTINE, root, strict
    )
    return ratings.select(*RATINGS_STAGING.columns)


def stage_ratings(
    lines: DataFrame, root: str, zone: str = "UTC", strict: bool = False
) -> DataFrame:
    """Overwrite the ratings staging table and read it back. Dates use the time zone ``zone``."""
    return RATINGS_STAGING.store(validate_ratings(lines, root, zone, strict), root)


def stage_catalog(lines: DataFrame, root: str, strict: bool = False) -> DataFrame:
    """Overwrite the catalog staging table and read it back."""
    with cached(parse_catalog_lines(lines)) as parsed:
        return CATALOG_STAGING.store(
            validate_and_quarantine(parsed, CATALOG_QUARANTINE, root, strict), root
        )
