"""Date arithmetic on ``timestamp_ntz``, independent of the session time zone."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 and of 10000-01-01, UTC.
_MIN_EPOCH_SECONDS = -62_135_596_800
_END_EPOCH_SECONDS = 253_402_300_800

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_NULL_TIMESTAMP = "CAST(NULL AS timestamp_ntz)"


def start_of_day(moment: Column) -> Column:
    """Truncate a timestamp to midnight."""
    return moment.cast("date").cast("timestamp_ntz")


def epoch_seconds_to_day(seconds: Column, zone: str = "UTC") -> Column:
    """Convert epoch seconds to the start of the day in ``zone``; null outside years 1 to 9999."""
    valid_seconds = F.when(
        (seconds >= _MIN_EPOCH_SECONDS) & (seconds < _END_EPOCH_SECONDS), seconds
    )
    timestamp = F.expr(_EPOCH) + valid_seconds * F.expr("INTERVAL 1 SECOND")
    if zone != "UTC":
        timestamp = F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)
    return start_of_day(timestamp)


def with_date_parts(reviews: DataFrame) -> DataFrame:
    """Add the year, month and day of ``review_date``."""
    return reviews.selectExpr(
        "*",
        "year(review_date) AS review_year",
        "month(review_date) AS review_month",
        "day(review_date) AS review_day",
    )


def day_number(moment: str) -> str:
    """Return SQL for a timestamp's epoch day, which determines its partition in event tables."""
    return f"unix_date(date({moment}))"


def days_from(first_day: int) -> range:
    """Return all epoch days on or after ``first_day``."""
    return range(first_day, 2**31)


def days_until(last_day: int) -> range:
    """Return all epoch days on or before ``last_day``."""
    return range(-(2**31), last_day + 1)


class TimeRange(NamedTuple):
    """A time range, with its bounds as SQL literals and the epoch days it covers."""

    first: str
    last: str
    days: range


def get_time_range(df: DataFrame, start: str, end: str) -> TimeRange:
    """Return the range from the earliest ``start`` to the latest ``end``.

    Empty input gives null bounds and no days. The bounds are literals so that predicate pushdown
    lets the Parquet reader skip files outside the range.
    """
    bound_exprs = f"min({start})", f"max({end})"
    bounds = df.selectExpr(
        *(f"string({expr})" for expr in bound_exprs), *map(day_number, bound_exprs)
    )
    min_ts, max_ts, first_day, last_day = bounds.first()
    if min_ts is None:
        return TimeRange(_NULL_TIMESTAMP, _NULL_TIMESTAMP, range(0))
    days = range(first_day, last_day + 1)
    return TimeRange(f"TIMESTAMP_NTZ '{min_ts}'", f"TIMESTAMP_NTZ '{max_ts}'", days)
