"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starshelf.operators.frames import unique_column_name
from starshelf.operators.ordering import top_per_group
from starshelf.sources.scratch import eager_shuffle_cleanup, materialize

MAX_STRATA = 1_000

_OVERSAMPLE_FACTOR = 1.5
_RESAMPLE_FACTOR = 16


def as_column(value: str | Column) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def utf8(text_col: str | Column) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text_col).cast("binary"), F.lit(b""))


def digest(content: Column) -> Column:
    """Return the first 128 bits of a value's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that Spark computes once per row, however often it is used or filtered on."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name("record", df)
    df = with_computed(df, temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately clean up its upstream shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def stratified_sample(
    df: DataFrame, stratum_col: str | None, limit: int, seed: int
) -> list[Row]:
    """Collect at most ``limit`` distinct rows per stratum, or overall if ``stratum_col`` is None.

    Rows are sampled by content hash, so the result doesn't depend on order or partitioning, and
    little more than the sample is shuffled. ``stratum_col`` must not contain nulls. Raises
    ``ValueError`` if it has more than ``MAX_STRATA`` distinct values.
    """
    uniform_hash = F.xxhash64(F.lit(seed), *df.columns) / 2.0**64 + 0.5
    df = df.select(
        "*", uniform_hash.alias("_draw"), F.expr(stratum_col or "0").alias("_stratum")
    )
    sizes = dict(
        df.groupBy("_stratum").count().orderBy("_stratum").take(MAX_STRATA + 1)
    )
    if len(sizes) > MAX_STRATA:
        raise ValueError(f"{stratum_col} has more than {MAX_STRATA} different values")
    rates = {
        stratum: _OVERSAMPLE_FACTOR * limit / size for stratum, size in sizes.items()
    }
    samples = {}
    while rates:
        rate_map = F.create_map(
            *(F.lit(item) for entry in rates.items() for item in entry)
        )
        sampled = df.filter(F.col("_draw") <= rate_map[F.col("_stratum")]).distinct()
        samples |= {stratum: [] for stratum in rates}
        for row in top_per_group(sampled, ["_stratum"], ["_draw"], limit).collect():
            samples[row["_stratum"]].append(row)
        # A stratum of mostly duplicates needs a higher sampling rate to fill its quota.
        rates = {
            stratum: rate * _RESAMPLE_FACTOR
            for stratum, rate in rates.items()
            if rate < 1 and len(samples[stratum]) < limit / 2
        }
    return sorted(
        (row for rows in samples.values() for row in rows), key=lambda row: row["_draw"]
    )
