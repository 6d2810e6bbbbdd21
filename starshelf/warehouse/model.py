"""Derives the fact table and its seven dimensions from the two staging tables.

Neither staging table has a primary key. A *review* is a rating joined to a catalog record on asin,
so an asin with two records yields two reviews per rating. An asin is *known* if it has a review.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from starshelf.functions.dates import with_date_parts
from starshelf.functions.reviews import MIN_MAX_COLUMNS, review_stats, review_totals
from starshelf.operators.frames import aggregate
from starshelf.operators.joins import (
    semi_join_dense_keys,
    replicate_rows,
    spread_join,
    with_counts,
)
from starshelf.sources.inputs import STAGED_CATALOG, STAGED_RATINGS
from starshelf.sources.scratch import materialize, materialize_if_large
from starshelf.sources.sizes import is_small
from starshelf.sources.tables import Table
from starshelf.warehouse import schema
from starshelf.warehouse.flatten import (
    HAS_DISTINCT_RELATION_TYPES,
    flatten_categories,
    flatten_related,
    flatten_sales_rank,
)

# Partition values cannot distinguish an empty string from null, so normalize both to null.
_CATEGORY_PARTITION_EXPR = "nullif(product_category, '') AS product_category"


class RatingAggregates(NamedTuple):
    """Rating totals per asin and review totals per user; dimensions need no other rating data."""

    by_asin: DataFrame
    by_user: DataFrame


@dataclass(frozen=True)
class Staging:
    """The typed ratings and nested catalog from which all warehouse tables are derived.

    When precomputed ``totals`` are provided, only the fact table has to scan the ratings.
    """

    ratings: DataFrame
    catalog: DataFrame
    totals: RatingAggregates | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Staging":
        """Read the staged ratings and catalog from ``data_dir``."""
        return cls(
            STAGED_RATINGS.read(spark, data_dir), STAGED_CATALOG.read(spark, data_dir)
        )

    @cached_property
    def rating_totals(self) -> DataFrame:
        """Rating totals per asin, reused so that product-level queries share one ratings scan."""
        return (
            self.totals.by_asin
            if self.totals
            else materialize_if_large(review_totals(self.ratings, "asin"))
        )

    @cached_property
    def record_counts(self) -> DataFrame:
        """The catalog row count per asin (``records``), used to weight its ratings."""
        return materialize_if_large(
            aggregate(self.catalog, ["asin"], "count(*) AS records")
        )

    @property
    def rated_asins(self) -> DataFrame:
        """The distinct asins in the ratings."""
        return self.rating_totals.select("asin")

    @property
    def listed_asins(self) -> DataFrame:
        """The distinct asins in the catalog."""
        return self.record_counts.select("asin")

    @cached_property
    def known_asins(self) -> DataFrame:
        """The asins present in both the catalog and the ratings."""
        return materialize_if_large(self.listed_asins.join(self.rated_asins, "asin"))

    def of_asins(self, asins: DataFrame) -> "Staging":
        """Filter the ratings and the catalog to the given asins."""
        tables = (self.ratings, self.catalog)
        filtered = (spread_join(df, asins, "asin", "left_semi") for df in tables)
        return Staging(*filtered)


def weighted_ratings(staging: Staging) -> DataFrame:
    """Return one row per rating of a catalog product, with its weight in ``records``."""
    return with_counts(
        staging.ratings,
        staging.record_counts,
        "asin",
        "records",
        lambda: staging.rated_asins,
    )


def review_fact(staging: Staging) -> DataFrame:
    """Return one row per review, with year, month and day columns."""
    reviews = replicate_rows(
        staging.ratings,
        staging.record_counts,
        "asin",
        "records",
        lambda: staging.rated_asins,
    )
    return with_date_parts(reviews)


def product_review_totals(staging: Staging) -> DataFrame:
    """Compute review totals per asin, pre-aggregating the ratings before the catalog join."""
    totals = staging.rating_totals.join(staging.record_counts, "asin")
    return totals.selectExpr(
        "asin",
        "review_count * records AS review_count",
        "rating_sum * records AS rating_sum",
        *MIN_MAX_COLUMNS,
    )


def user_review_totals(staging: Staging) -> DataFrame:
    """Return review totals per user."""
    if staging.totals:
        return staging.totals.by_user
    return review_totals(weighted_ratings(staging), "user_id", weight="records")


def product_dimension(staging: Staging) -> DataFrame:
    """Return the distinct versions of each known asin."""
    versions = staging.catalog.select(*schema.PRODUCTS.columns)
    return semi_join_dense_keys(versions, staging.rated_asins, "asin").distinct()


def related_product_edges(staging: Staging) -> DataFrame:
    """Return the distinct links whose source or target is a known asin.

    For rated asins with a single catalog record, links are deduplicated within the row, so most
    links are never shuffled.
    """
    records = staging.catalog.select("asin", "related")
    if is_small(records):
        return _build_product_edges(records, staging)
    rated_asins = staging.rated_asins.selectExpr("asin", "true AS is_rated")
    slow_path_asins = staging.record_counts.join(rated_asins, "asin", "left")
    slow_path_asins = slow_path_asins.filter("records > 1 OR is_rated IS NULL").select(
        "asin", "records"
    )
    flagged = spread_join(records, materialize(slow_path_asins), "asin", "left")
    is_fast_path = (
        f"asin IS NOT NULL AND records IS NULL AND {HAS_DISTINCT_RELATION_TYPES}"
    )
    dedup_expr = (
        "transform_values(related, (name, listed) -> array_distinct(listed)) AS related"
    )
    fast_path_edges = flatten_related(
        flagged.filter(is_fast_path).selectExpr("asin", dedup_expr)
    )
    slow_path_records = materialize(
        flagged.filter(f"NOT ({is_fast_path})").drop("records")
    )
    return fast_path_edges.unionByName(_build_product_edges(slow_path_records, staging))


def _build_product_edges(records: DataFrame, staging: Staging) -> DataFrame:
    """Return the distinct links in ``records`` whose source or target is a known asin.

    An ``OR`` condition would force a nested loop join. Instead, records are split by whether their
    source asin is rated, and only links from unrated sources need a target lookup.
    """
    outgoing = flatten_related(
        spread_join(records, staging.rated_asins, "asin", "left_semi")
    )
    unrated_source_edges = flatten_related(
        spread_join(records, staging.rated_asins, "asin", "left_anti")
    )
    targets = staging.known_asins.toDF("related_asin")
    incoming = spread_join(unrated_source_edges, targets, "related_asin", "left_semi")
    return outgoing.unionByName(incoming).distinct()


def sales_rank_by_category(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per sales rank entry and product version."""
    records = spread_join(
        catalog.select("asin", "sales_ranks"), products.select("asin"), "asin"
    )
    return flatten_sales_rank(records).selectExpr(
        "asin", "sales_rank", _CATEGORY_PARTITION_EXPR
    )


def best_sales_rank(staging: Staging) -> DataFrame:
    """Return each known asin's best (lowest) sales rank across all categories."""
    best_ranks = aggregate(
        flatten_sales_rank(staging.catalog), ["asin"], "min(sales_rank) AS sales_rank"
    )
    return best_ranks.join(staging.rated_asins, "asin", "left_semi")


def product_categories(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per browse path level and product version."""
    records = spread_join(
        catalog.select("asin", "categories"), products.select("asin"), "asin"
    )
    return flatten_categories(records).selectExpr("asin", _CATEGORY_PARTITION_EXPR)


def derive_table(table: Table, staging: Staging, warehouse: "Warehouse") -> DataFrame:
    """Build the DataFrame for ``table``. Both category tables depend on ``warehouse.products``."""
    builders = {
        schema.FACT: lambda: review_fact(staging),
        schema.PRODUCT_REVIEWS: lambda: review_stats(
            product_review_totals(staging), "asin"
        ),
        schema.USER_REVIEWS: lambda: review_stats(
            user_review_totals(staging), "user_id"
        ),
        schema.PRODUCTS: lambda: product_dimension(staging),
        schema.LINKS: lambda: related_product_edges(staging),
        schema.CATEGORY_RANKS: lambda: sales_rank_by_category(
            staging.catalog, warehouse.products
        ),
        schema.BEST_RANKS: lambda: best_sales_rank(staging),
        schema.CATEGORIES: lambda: product_categories(
            staging.catalog, warehouse.products
        ),
    }
    return builders[table]()


def _table_property(table: Table) -> property:
    return property(
        lambda warehouse: warehouse[table], doc=f"The rows of ``{table.name}``."
    )


class Warehouse:
    """Provides lazy access to the eight warehouse tables, stored or derived on the fly."""

    fact = _table_property(schema.FACT)
    product_reviews = _table_property(schema.PRODUCT_REVIEWS)
    user_reviews = _table_property(schema.USER_REVIEWS)
    products = _table_property(schema.PRODUCTS)
    links = _table_property(schema.LINKS)
    category_ranks = _table_property(schema.CATEGORY_RANKS)
    best_ranks = _table_property(schema.BEST_RANKS)
    categories = _table_property(schema.CATEGORIES)

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[Table], DataFrame],
        staging: Staging | None = None,
    ):
        self.spark = spark
        self._open_table = open_table
        self._staging = staging
        self._opened: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    def with_table(self, target_table: Table, df: DataFrame) -> "Warehouse":
        """Return a copy of this warehouse with ``target_table`` replaced by ``df``."""
        return Warehouse(
            self.spark,
            lambda table: df if table == target_table else self[table],
            self._staging,
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return all eight tables, keyed by full table name."""
        return {table.name: self[table] for table in schema.TABLES}

    def product_totals_in(self, date_filter: Column) -> DataFrame:
        """Compute review totals per asin, filtered on the fact table's date partition columns.

        A stored fact table benefits from partition pruning. When deriving from staging, the fact
        table is skipped and the filtered ratings are aggregated before the catalog join.
        """
        if self._staging is None:
            return review_totals(self.fact.filter(date_filter), "asin")
        ratings = with_date_parts(self._staging.ratings).filter(date_filter)
        return product_review_totals(Staging(ratings, self._staging.catalog))

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Load the tables under ``root``. Accessing a missing or incomplete one raises an error."""
        return cls(spark, lambda table: table.require(spark, root).read(spark, root))

    @classmethod
    def as_found(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Load the tables under ``root`` for validation. Missing or incomplete ones are empty."""
        return cls(spark, lambda table: table.read_if_any(spark, root))

    @classmethod
    def from_staging(cls, staging: Staging) -> "Warehouse":
        """Derive the tables from ``staging`` without storing them."""

        def open_table(table: Table) -> DataFrame:
            df = derive_table(table, staging, warehouse)
            return materialize_if_large(df) if table == schema.PRODUCTS else df

        warehouse = cls(staging.ratings.sparkSession, open_table, staging)
        return warehouse

    @classmethod
    def from_data(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Derive the tables from the staged history in ``data_dir`` without storing them."""
        return cls.from_staging(Staging.read(spark, data_dir))
