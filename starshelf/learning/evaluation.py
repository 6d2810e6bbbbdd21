"""Splits data into training and holdout sets, and reports evaluation metrics."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.text import code_point_sum
from starshelf.operators.frames import aggregate
from starshelf.operators.joins import semi_join_dense_keys
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import Table
from starshelf.warehouse.model import Staging

log = logging.getLogger(__name__)

EVALUATION = Table(
    "evaluation",
    ("metric string", "model double", "baseline double", "held_out bigint"),
)

_HOLDOUT_MODULUS = 5
_RATING_AGGREGATES = (
    "count(*) AS ratings",
    "sum(rating) AS stars",
    "sum(rating * rating) AS squared_stars",
)


def is_held_out_product() -> Column:
    """Return a predicate that deterministically selects a fifth of the asins for the holdout."""
    return code_point_sum("asin") % _HOLDOUT_MODULUS == 0


def _aggregate_interactions(staging: Staging, **extra_keys: Column) -> DataFrame:
    valid_ratings = staging.ratings.filter("user_id != '' AND rating BETWEEN 1 AND 5")
    catalog_ratings = semi_join_dense_keys(valid_ratings, staging.listed_asins, "asin")
    group_keys = ["user_id", "asin", *extra_keys]
    return materialize(
        aggregate(
            catalog_ratings.withColumns(extra_keys), group_keys, *_RATING_AGGREGATES
        )
    )


def build_interactions(staging: Staging) -> DataFrame:
    """Count and sum the valid ratings per non-empty user id and catalog asin."""
    return _aggregate_interactions(staging)


def split_interactions(
    staging: Staging, cutoff: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`build_interactions`, but split into training (before ``cutoff``) and holdout."""
    is_before_cutoff = F.col("review_date") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    interactions = _aggregate_interactions(staging, is_early=is_before_cutoff)
    return interactions.filter("is_early").drop("is_early"), interactions.filter(
        "NOT is_early"
    ).drop("is_early")


def report(metrics: DataFrame, root: str) -> None:
    """Write a model's few ``EVALUATION`` rows alongside it, then collect and log them."""
    for row in EVALUATION.store(metrics, root).collect():
        log.info("%s: model %s, baseline %s (%s held out)", *row)
