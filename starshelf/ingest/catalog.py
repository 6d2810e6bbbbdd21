"""Parses and validates catalog lines, each a Python dict literal or JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions import variants
from starshelf.functions.literals import dict_literal_to_json
from starshelf.functions.text import is_not_blank
from starshelf.operators.frames import ensure_single_evaluation
from starshelf.sources.sizes import repartition_if_small

# The keys that a record must have. Keys are case-sensitive; values may be null.
REQUIRED_KEYS = (
    "asin",
    "title",
    "price",
    "related",
    "salesRank",
    "brand",
    "categories",
)

# SQL expressions that extract each staging column from a parsed record.
COLUMNS = {
    "asin": variants.text("record['asin']"),
    "title": variants.text("record['title']"),
    "price": variants.number("record['price']"),
    "brand": variants.text("record['brand']"),
    "related": variants.dict_of(variants.texts)("record['related']"),
    "sales_ranks": variants.dict_of(variants.integer)("record['salesRank']"),
    "categories": variants.list_of(variants.texts)("record['categories']"),
}

_RECORD_TYPE = "map<string,variant>"
_MISSING_KEYS = f"array_sort(array_except(array{REQUIRED_KEYS!r}, map_keys(record)))"

# Matches escapes other than \xNN and those JSON shares with Python. Surrogates need Python too.
_UNSUPPORTED_ESCAPE_PATTERN = r"""\\(?![xtnr"']|u(?![dD][89a-fA-F]))"""
_LARGE_INTEGER_PATTERN = r":\s*+-?[0-9]{19}"


def _is_ambiguous(line: Column) -> Column:
    """Check whether Spark's JSON parser might interpret the line differently from Python."""
    has_json_keyword = (
        line.contains("null") | line.contains("true") | line.contains("false")
    )
    has_unsupported_escape = line.contains("\\") & line.rlike(
        _UNSUPPORTED_ESCAPE_PATTERN
    )
    return (
        has_json_keyword | has_unsupported_escape | line.rlike(_LARGE_INTEGER_PATTERN)
    )


def _parse_in_jvm(line: Column) -> Column:
    """Parse the line with Spark's JSON parser, returning null if it cannot be parsed reliably.

    The parser ignores anything after the first value. To detect trailing content, the line is
    wrapped in an array ending in a boolean sentinel, which no line without JSON keywords contains.
    """
    escaped = F.replace(line, F.lit(r"\x"), F.lit(r"\u00"))
    values = F.from_json(
        F.when(
            ~_is_ambiguous(line),
            F.concat(F.lit("["), escaped, F.lit(', {"end": true}]')),
        ),
        f"array<{_RECORD_TYPE}>",
        {"allowNonNumericNumbers": "false"},
    )
    record = F.get(values, 0)
    is_fully_parsed = (F.size(values) == 2) & (
        F.to_json(F.get(values, 1)["end"]) == "true"
    )
    has_unique_keys = F.size(F.array_distinct(F.map_keys(record))) == F.size(record)
    return F.when(is_fully_parsed & has_unique_keys, record)


def parse_records(lines: DataFrame) -> DataFrame:
    """Add ``record``, which maps keys to variants and is null for a malformed line.

    Most lines are parsed in the JVM; the rest fall back to Python. For those,
    ``shapes`` describes the original values before conversion to JSON.
    """
    line = F.col("raw_line")
    jvm_parsed = repartition_if_small(lines).withColumn("native", _parse_in_jvm(line))
    jvm_parsed = ensure_single_evaluation(jvm_parsed, "native")
    parsed = jvm_parsed.withColumn(
        "json", dict_literal_to_json(F.when(F.isnull("native"), line))
    ).selectExpr(
        *lines.columns,
        f"coalesce(native, from_json(json.record, '{_RECORD_TYPE}')) AS record",
        "from_json(json.shapes, 'map<string,struct<kind:string,is_empty:boolean>>') AS shapes",
    )
    return ensure_single_evaluation(parsed, "record")


def require_keys(records: DataFrame) -> DataFrame:
    """Keep the records that have all required keys."""
    return records.filter(f"array_size({_MISSING_KEYS}) = 0")


def require_brand(records: DataFrame) -> DataFrame:
    """Keep the records whose brand is a non-blank string."""
    return records.filter(is_not_blank(F.expr(COLUMNS["brand"])))


def select_staging_columns(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the seven staging columns. Mistyped values become null; other keys are dropped."""
    column_exprs = (f"{expr} AS {name}" for name, expr in COLUMNS.items())
    return records.selectExpr(*extra_columns, *column_exprs)


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Add the staging columns, ``missing_keys`` and the rejection ``reason``, if any."""
    parsed = select_staging_columns(
        parse_records(lines), *lines.columns, f"{_MISSING_KEYS} AS missing_keys"
    )
    reason = (
        F.when(F.isnull("missing_keys"), "malformed")
        .when(F.size("missing_keys") > 0, "missing_keys")
        .when(F.isnull("brand"), "brand_not_text")
        .when(~is_not_blank("brand"), "brand_blank")
    )
    return parsed.withColumn("reason", reason)
