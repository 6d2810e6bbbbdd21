"""Parses rating lines of the form ``user,asin,rating,epoch seconds``.

The format has no header or quoting. Spark's CSV reader would honour quotes and turn empty ids
into nulls, so the lines are split on commas instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.dates import epoch_seconds_to_day
from starshelf.functions.text import extract_decimal, truncate_to_bigint
from starshelf.operators.frames import ensure_single_evaluation

FIELDS = ("user_id", "asin", "rating", "timestamp")

_REJECT_REASON = """
    CASE
        WHEN `timestamp` IS NULL THEN 'short'
        WHEN rating IS NULL THEN 'bad_rating'
        WHEN review_date IS NULL THEN 'bad_time'
    END"""


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the first four fields of ``raw_line`` as string columns. Missing fields are null."""
    split_expr = f"split(raw_line, ',', {len(FIELDS) + 1})"
    field_exprs = (
        f"get({split_expr}, {index}) AS `{name}`" for index, name in enumerate(FIELDS)
    )
    return lines.selectExpr("*", *field_exprs)


def truncate_rating(df: DataFrame) -> DataFrame:
    """Truncate the ``rating`` string to an integer, so 4.7 becomes 4. There is no range check.

    The result is null if the value is not numeric or overflows a 64-bit integer.
    """
    with_decimal = df.withColumn("rating", extract_decimal("rating"))
    return with_decimal.withColumn("rating", F.expr(truncate_to_bigint("rating")))


def derive_review_date(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``review_date``: the ``timestamp`` truncated to the start of its day in ``zone``.

    The result is null unless the value is epoch seconds within the years 1 to 9999.
    """
    with_decimal = df.withColumn("review_date", extract_decimal("timestamp"))
    with_seconds = with_decimal.withColumn(
        "review_date", F.expr(truncate_to_bigint("review_date", round_down=True))
    )
    return with_seconds.withColumn(
        "review_date", epoch_seconds_to_day(F.col("review_date"), zone)
    )


def parse_rating_lines(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add the typed fields and the rejection ``reason``, which is null for valid lines."""
    fields = ensure_single_evaluation(split_fields(lines), *FIELDS)
    parsed = derive_review_date(truncate_rating(fields), zone)
    return ensure_single_evaluation(parsed, "rating", "review_date").selectExpr(
        *lines.columns,
        "user_id",
        "asin",
        "rating",
        "review_date",
        f"{_REJECT_REASON} AS reason",
    )
