"""Entry points that build warehouse tables from the staged history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.quality.checks import count_rows, require_not_empty
from starshelf.sources.inputs import STAGED_CATALOG
from starshelf.sources.scratch import new_scratch_path
from starshelf.sources.tables import Table
from starshelf.warehouse import flatten, schema, storage
from starshelf.warehouse.model import Staging

REVIEWS_BY_BRAND = """
    WITH totals AS (
        SELECT asin, count(*) AS reviews, sum(double(rating)) AS stars
        FROM product_review_record_fact
        WHERE review_year = :year
        GROUP BY asin
    ),
    members AS (
        SELECT DISTINCT asin FROM product_category_dimension WHERE product_category = :category
    )
    SELECT
        brand,
        count(DISTINCT asin) AS product_count,
        sum(reviews) AS review_count,
        round(sum(stars) / sum(reviews), 2) AS avg_rating
    FROM totals JOIN members USING (asin) JOIN product_dimension USING (asin)
    GROUP BY brand
"""


def _write_table(
    spark: SparkSession, data_dir: str, root: str | None, table: Table
) -> DataFrame:
    warehouse = storage.store_tables(
        Staging.read(spark, data_dir), root or new_scratch_path(spark), [table]
    )
    return require_not_empty(warehouse[table], table.name)


def _build_tables(
    spark: SparkSession, data_dir: str, root: str | None, *tables: Table
) -> DataFrame:
    return storage.build_warehouse(
        Staging.read(spark, data_dir), root or new_scratch_path(spark), tables
    )


def flatten_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog's lists of related products into one row per link."""
    return flatten.flatten_related(STAGED_CATALOG.read(spark, data_dir))


def flatten_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog's sales ranks into one row per rank category."""
    return flatten.flatten_sales_rank(STAGED_CATALOG.read(spark, data_dir))


def flatten_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog's browse paths into one row per level."""
    return flatten.flatten_categories(STAGED_CATALOG.read(spark, data_dir))


def review_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the reviews of catalog products, partitioned by date."""
    return _write_table(spark, data_dir, root, schema.FACT)


def product_review_stats(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each product's review count, mean rating, rating range and date range."""
    return _write_table(spark, data_dir, root, schema.PRODUCT_REVIEWS)


def user_review_stats(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each user's review count, mean rating, rating range and date range."""
    return _write_table(spark, data_dir, root, schema.USER_REVIEWS)


def product_dimension(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the distinct brand, title and price combinations of each reviewed product."""
    return _write_table(spark, data_dir, root, schema.PRODUCTS)


def related_product_edges(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the distinct links whose source or target is a reviewed product."""
    return _write_table(spark, data_dir, root, schema.LINKS)


def sales_rank_by_category(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the reviewed products' sales ranks, partitioned by rank category."""
    return _write_table(spark, data_dir, root, schema.CATEGORY_RANKS)


def best_sales_rank(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each reviewed product's best sales rank across all categories."""
    return _write_table(spark, data_dir, root, schema.BEST_RANKS)


def product_categories(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the reviewed products' browse categories, partitioned by category."""
    return _write_table(spark, data_dir, root, schema.CATEGORIES)


def build_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all eight tables and return their row counts. An empty table fails the job."""
    return _build_tables(spark, data_dir, root, *schema.TABLES)


def write_dimensions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild only the five unpartitioned dimensions and return their row counts."""
    return _build_tables(
        spark, data_dir, root, *(table for table in schema.TABLES if not table.folders)
    )


def write_fact_by_date(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild only the fact table and return the row count per date partition."""
    by_partition = review_fact(spark, data_dir, root).groupBy(
        *schema.DATE_PARTITION_COLUMNS
    )
    return by_partition.count().withColumnRenamed("count", "row_count")


def write_by_category(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild only the two category-partitioned tables and return their row counts."""
    return _build_tables(
        spark, data_dir, root, schema.CATEGORY_RANKS, schema.CATEGORIES
    )


def load_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Open the warehouse at ``root``, build any missing tables, and return all row counts."""
    return count_rows(
        storage.open_warehouse(
            spark, data_dir, root or new_scratch_path(spark)
        ).by_name()
    )


def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    category: str = "Cook's Pantry",
    year: int = 2014,
) -> DataFrame:
    """Aggregate reviews by brand for one category and year using parameterized SQL."""
    warehouse = storage.open_warehouse(spark, data_dir, root)
    return storage.run_sql(
        warehouse, REVIEWS_BY_BRAND, {"category": category, "year": year}
    )
