"""Entry points that train on a data directory. Models and evaluations are saved under ``root``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starshelf.learning import categories, embeddings, offsets, prices, segments, tastes
from starshelf.learning.evaluation import report
from starshelf.sources.inputs import STAGED_CATALOG
from starshelf.sources.scratch import materialize, new_scratch_path
from starshelf.warehouse.model import Staging

HOLDOUT_START_DATE = dt.date(2015, 4, 1)


def debiased_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each product's mean rating for reviewer bias."""
    return offsets.debiased_product_ratings(Staging.read(spark, data_dir))


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: dt.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train on the ratings before the cutoff and predict those on or after it."""
    return offsets.predict_ratings(
        Staging.read(spark, data_dir), cutoff, root or new_scratch_path(spark)
    )


def learned_user_recommendations(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: dt.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Recommend and save ten unrated products per user, based on ratings before the cutoff."""
    staging = Staging.read(spark, data_dir)
    return tastes.recommend_and_evaluate(
        staging, cutoff, root or new_scratch_path(spark)
    )


def learned_similar_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each product's ten nearest neighbours, saving the embeddings and measured recall."""
    root = root or new_scratch_path(spark)
    vectors = embeddings.product_vectors(Staging.read(spark, data_dir))
    saved_vectors = embeddings.PRODUCT_VECTORS.store(vectors, root)
    neighbours = materialize(embeddings.nearest_neighbours(saved_vectors))
    report(embeddings.measure_recall(saved_vectors, neighbours), root)
    return neighbours


def predict_root_category(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict a root category from title and brand for uncategorised and held-out products."""
    catalog = STAGED_CATALOG.read(spark, data_dir)
    return categories.predict_root_category(catalog, root or new_scratch_path(spark))


def estimate_missing_prices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate a price for unpriced and held-out products."""
    catalog = STAGED_CATALOG.read(spark, data_dir)
    return prices.estimate_missing_prices(catalog, root or new_scratch_path(spark))


def reviewer_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Assign each reviewer to one of five segments by review count, mean rating and tenure."""
    return segments.reviewer_segments(
        Staging.read(spark, data_dir), root or new_scratch_path(spark)
    )
