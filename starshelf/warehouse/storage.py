"""Writes and loads warehouse tables, and exposes them as SQL views."""

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from starshelf.ingest.staging import CATALOG_STAGING, RATINGS_STAGING
from starshelf.quality.checks import require_rows
from starshelf.session import job_pool
from starshelf.sources.tables import Table
from starshelf.warehouse.flatten import (
    flatten_categories,
    flatten_related,
    flatten_sales_rank,
)
from starshelf.warehouse.model import Staging, Warehouse, derive_table
from starshelf.warehouse.schema import TABLES


def read_staging(spark: SparkSession, root: str) -> Staging:
    """Read the staging tables of the warehouse at ``root``."""
    tables = (RATINGS_STAGING, CATALOG_STAGING)
    return Staging(*(table.require(spark, root).read(spark, root) for table in tables))


def has_staging(spark: SparkSession, root: str) -> bool:
    """Return whether both staging tables have been fully written at ``root``."""
    return RATINGS_STAGING.exists(spark, root) and CATALOG_STAGING.exists(spark, root)


def open_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Warehouse:
    """Load the warehouse at ``root``, building any missing tables.

    If ``root`` is None, derive the tables from ``data_dir`` on the fly.
    """
    if root is None:
        return Warehouse.from_data(spark, data_dir)
    build_missing_tables(spark, data_dir, root)
    return Warehouse.load(spark, root)


def build_missing_tables(
    spark: SparkSession, data_dir: str, root: str, tables: Iterable[Table] = TABLES
) -> None:
    """Build missing tables from the staging tables at ``root``, falling back to ``data_dir``."""
    missing = [table for table in tables if not table.exists(spark, root)]
    if missing and has_staging(spark, root):
        append_labels = recover_and_list_appends(spark, root)
        store_tables(read_staging(spark, root), root, missing, append_labels)
    elif missing:
        store_tables(Staging.read(spark, data_dir), root, missing)


def recover_and_list_appends(spark: SparkSession, root: str) -> list[str]:
    """Complete interrupted appends to the ratings staging table and return all append labels."""
    labels = RATINGS_STAGING.appends(spark, root)
    RATINGS_STAGING.finish_appends(spark, root, labels)
    return labels


def store_tables(
    staging: Staging,
    root: str,
    tables: Iterable[Table] = TABLES,
    includes: Sequence[str] = (),
) -> Warehouse:
    """Overwrite ``tables`` under ``root`` and return a warehouse that reads them from there.

    Tables are written concurrently. A dependent table waits for its upstream write and reads the
    stored copy, avoiding recomputation and caching. ``includes`` lists the labels of the appends
    whose ratings are already in ``staging``.
    """
    spark = staging.ratings.sparkSession
    requested = set(tables)
    futures: dict[Table, Future] = {}
    derived = Warehouse.from_staging(staging)
    warehouse = Warehouse(
        spark,
        lambda table: futures[table].result() if table in requested else derived[table],
    )
    with job_pool(spark) as submit:
        for table in sorted(requested, key=TABLES.index):
            futures[table] = submit(
                table.store, derive_table(table, staging, warehouse), root, includes
            )
    for future in futures.values():
        future.result()
    return warehouse


def build_warehouse(
    staging: Staging, root: str, tables: Iterable[Table] = TABLES
) -> DataFrame:
    """Write the tables and return their stored row counts. An empty table fails the build."""
    tables = tuple(tables)
    warehouse = store_tables(staging, root, tables)
    return require_rows({table.name: warehouse[table] for table in tables})


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL that refers to tables by full name, binding ``:name`` parameters as values.

    Only tables whose names appear in the statement or its parameters are loaded.
    """
    search_text = f"{statement} {parameters}".lower()
    _create_views(
        {table.name: warehouse[table] for table in TABLES if table.name in search_text}
    )
    return warehouse.spark.sql(statement, args=dict(parameters or {}))


def create_staging_views(staging: Staging) -> None:
    """Register temp views for both staging tables and the three flattened catalog collections."""
    _create_views(
        {
            RATINGS_STAGING.name: staging.ratings,
            CATALOG_STAGING.name: staging.catalog,
            "product_related_product_staging": flatten_related(staging.catalog),
            "product_sales_rank_staging": flatten_sales_rank(staging.catalog),
            "product_category_staging": flatten_categories(staging.catalog),
        }
    )


def _create_views(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
