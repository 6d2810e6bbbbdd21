"""Entry points that parse, stage and audit the source files archived in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.ingest import audit, catalog, ratings, staging
from starshelf.quality.checks import count_rows
from starshelf.session import run_concurrently
from starshelf.sources.deliveries import read_lines, restore_files
from starshelf.sources.inputs import CATALOG_LINES, RATING_LINES
from starshelf.sources.scratch import new_scratch_path
from starshelf.sources.tables import Table


def _read_archived_lines(
    spark: SparkSession, data_dir: str, archive: Table
) -> DataFrame:
    return read_lines(spark, restore_files(archive.read(spark, data_dir)))


def _read_rating_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.split_fields(RATING_LINES.read(spark, data_dir))


def _read_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.parse_records(CATALOG_LINES.read(spark, data_dir)).filter(
        "record IS NOT NULL"
    )


def stage_ratings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the raw rating files into the typed staging table."""
    lines = _read_archived_lines(spark, data_dir, RATING_LINES)
    return staging.stage_ratings(lines, root or new_scratch_path(spark))


def stage_catalog(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the catalog records that have all required keys and a brand into the staging table."""
    lines = _read_archived_lines(spark, data_dir, CATALOG_LINES)
    return staging.stage_catalog(lines, root or new_scratch_path(spark))


def stage_parquet(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write both staging tables concurrently, then read them back and return their row counts."""
    root = root or new_scratch_path(spark)
    staged_dfs = run_concurrently(
        spark,
        lambda: staging.stage_ratings(RATING_LINES.read(spark, data_dir), root),
        lambda: staging.stage_catalog(CATALOG_LINES.read(spark, data_dir), root),
    )
    table_names = (staging.RATINGS_STAGING.name, staging.CATALOG_STAGING.name)
    return count_rows(dict(zip(table_names, staged_dfs)))


def ingest_ratings(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the raw rating files as four string columns, and quarantine lines with fewer fields."""
    lines = _read_archived_lines(spark, data_dir, RATING_LINES)
    return staging.validate_rating_fields(
        lines, root or new_scratch_path(spark), strict
    )


def ingest_metadata(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Read every raw catalog record with its list of keys, and quarantine malformed lines."""
    lines = _read_archived_lines(spark, data_dir, CATALOG_LINES)
    return staging.validate_records(lines, root or new_scratch_path(spark), strict)


def derive_review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each line's timestamp, or null if the timestamp is invalid."""
    with_dates = ratings.derive_review_date(_read_rating_fields(spark, data_dir))
    return with_dates.select("line_no", "timestamp", "review_date")


def truncate_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's rating truncated to an integer, or null if the rating is invalid."""
    fields = _read_rating_fields(spark, data_dir).selectExpr(
        "*", "rating AS rating_text"
    )
    return ratings.truncate_rating(fields).select("line_no", "rating_text", "rating")


def require_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw catalog records that have all seven required keys."""
    valid_records = catalog.require_keys(_read_catalog_records(spark, data_dir))
    return catalog.select_staging_columns(valid_records, "line_no").select(
        "line_no", "asin"
    )


def require_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw catalog records whose brand is a non-blank string."""
    valid_records = catalog.require_brand(_read_catalog_records(spark, data_dir))
    return catalog.select_staging_columns(valid_records, "line_no").select(
        "line_no", "asin", "brand"
    )


def project_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every raw catalog record onto the seven typed staging columns."""
    return catalog.select_staging_columns(
        _read_catalog_records(spark, data_dir), "line_no"
    )


def rating_line_audit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count the raw rating lines by file and outcome, and quarantine the malformed ones."""
    lines = RATING_LINES.read(spark, data_dir)
    malformed = staging.get_rejected_lines(ratings.parse_rating_lines(lines))
    staging.RATING_QUARANTINE.write(malformed, root or new_scratch_path(spark))
    return audit.rating_line_audit(lines)


def catalog_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the catalog lines excluded from staging, and return their rejection reasons."""
    rejects = audit.catalog_rejects(CATALOG_LINES.read(spark, data_dir))
    return audit.CATALOG_REJECTS.store(rejects, root or new_scratch_path(spark)).drop(
        "raw_line"
    )


def catalog_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of the raw catalog."""
    return audit.catalog_key_profile(CATALOG_LINES.read(spark, data_dir))
