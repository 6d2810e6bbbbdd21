"""Entry points for product recommendations from the staged history in a data directory.

If ``root`` is given, requests are served from the warehouse stored there.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starshelf.recommend import (
    associations,
    backtest,
    coverage,
    documents,
    indexes,
    requests,
)
from starshelf.sources.inputs import PRODUCT_REQUESTS, STAGED_CATALOG
from starshelf.sources.scratch import new_scratch_path
from starshelf.warehouse.model import Staging, Warehouse
from starshelf.warehouse.storage import open_warehouse


def _load_inputs(
    spark: SparkSession, data_dir: str, root: str | None
) -> tuple[Warehouse, DataFrame]:
    return open_warehouse(spark, data_dir, root), PRODUCT_REQUESTS.read(spark, data_dir)


def _load_related_inputs(
    spark: SparkSession, data_dir: str, root: str | None
) -> tuple[Warehouse, DataFrame]:
    if root is not None:
        return _load_inputs(spark, data_dir, root)
    product_requests = PRODUCT_REQUESTS.read(spark, data_dir)
    return (
        requests.neighbourhood(Staging.read(spark, data_dir), product_requests),
        product_requests,
    )


def better_selling_related(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the better-selling linked products for each request."""
    return requests.better_selling_related(*_load_related_inputs(spark, data_dir, root))


def better_rated_related(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the better-rated linked products for each request."""
    return requests.better_rated_related(*_load_related_inputs(spark, data_dir, root))


def cheaper_related(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the cheaper linked products for each request."""
    return requests.cheaper_related(*_load_related_inputs(spark, data_dir, root))


def better_selling_same_category(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the better-selling products in each requested product's rank categories."""
    return requests.better_selling_same_category(*_load_inputs(spark, data_dir, root))


def better_rated_same_category(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the better-rated products in each requested product's browse categories."""
    return requests.better_rated_same_category(*_load_inputs(spark, data_dir, root))


def cheaper_same_category(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the cheaper products in each requested product's browse categories."""
    return requests.cheaper_same_category(*_load_inputs(spark, data_dir, root))


def related_recommendation_index(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store every product's better-selling, better-rated and cheaper links for lookup."""
    index = indexes.related_index(Staging.read(spark, data_dir))
    return indexes.RELATED_INDEX.store(index, root or new_scratch_path(spark))


def better_selling_category_index(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store each product's top 20 better-selling alternatives per rank category."""
    index = indexes.better_selling_index(Staging.read(spark, data_dir))
    return indexes.BETTER_SELLING_INDEX.store(index, root or new_scratch_path(spark))


def better_rated_category_index(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store each product's top 20 better-rated alternatives from its browse categories."""
    index = indexes.better_rated_index(Staging.read(spark, data_dir))
    return indexes.BETTER_RATED_INDEX.store(index, root or new_scratch_path(spark))


def cheaper_category_index(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store each product's top 20 cheaper alternatives from its browse categories, by price."""
    index = indexes.cheaper_index(Staging.read(spark, data_dir))
    return indexes.CHEAPER_INDEX.store(index, root or new_scratch_path(spark))


def export_product_documents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export each product with its metrics and six recommendation lists as a JSON document."""
    return documents.export_documents(
        Staging.read(spark, data_dir), root or new_scratch_path(spark)
    )


def backtest_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = dt.date(2015, 4, 1),
    length: int = indexes.LIST_LENGTH,
) -> DataFrame:
    """Backtest how often each recommendation list includes a product the reviewer later rated."""
    return backtest.backtest(Staging.read(spark, data_dir), cutoff, length)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the six recommendation lists are non-empty for each product."""
    return coverage.recommendation_coverage(Staging.read(spark, data_dir))


def two_hop_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to 20 new also-bought links per product from two-hop paths."""
    return associations.two_hop_recommendations(Staging.read(spark, data_dir))


def personal_link_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 unrated products co-purchased with products they liked."""
    return associations.personal_link_recommendations(Staging.read(spark, data_dir))


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's 20 nearest neighbours by reviewer overlap."""
    return associations.co_reviewed_products(Staging.read(spark, data_dir))


def approx_substitute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely substitutes: pairs whose also-bought lists overlap by 60% or more."""
    return associations.substitute_products(STAGED_CATALOG.read(spark, data_dir))


def link_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often reviewers follow links and rate the target higher, by relation type."""
    return associations.link_follow_through(Staging.read(spark, data_dir))
