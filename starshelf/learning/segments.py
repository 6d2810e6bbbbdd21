"""Clusters reviewers by review count, mean rating and tenure."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.operators.frames import aggregate
from starshelf.sources.scratch import materialize, materialize_with_metrics
from starshelf.sources.tables import Table
from starshelf.warehouse.model import Staging, user_review_totals

SEGMENT_CENTROIDS = Table(
    "reviewer_segment_centres",
    (
        "segment int",
        "user_count bigint",
        "activity double",
        "generosity double",
        "tenure double",
    ),
)

# SQL expressions for each user's features, before standardisation.
FEATURES = {
    "activity": "ln(review_count)",
    "generosity": "mean_rating",
    "tenure": "ln(1 + active_days)",
}

_MIN_STDDEV = 1e-12


def reviewer_segments(staging: Staging, root: str, num_segments: int = 5) -> DataFrame:
    """Assign a k-means ``segment`` per non-empty user id. Save sizes and standardised centroids."""
    user_stats = (
        user_review_totals(staging)
        .filter("user_id != ''")
        .selectExpr(
            "user_id",
            "review_count",
            "rating_sum / review_count AS mean_rating",
            "datediff(date(last_review_date), date(first_review_date)) AS active_days",
        )
    )
    users, feature_stats = materialize_with_metrics(
        user_stats,
        "count(*) AS users",
        *(
            f"struct(avg({expr}), stddev_pop({expr})) AS {name}"
            for name, expr in FEATURES.items()
        ),
    )
    scaled = users.selectExpr(
        "*",
        *(
            f"{_standardise(expr, *feature_stats[name])} AS {name}"
            for name, expr in FEATURES.items()
        ),
    )
    if feature_stats["users"]:
        features = scaled.withColumn("features", array_to_vector(F.array(*FEATURES)))
        model = KMeans(k=num_segments, seed=0, tol=0.01, predictionCol="segment").fit(
            features
        )
        assignments = materialize(model.transform(features).drop("features"))
    else:
        assignments = scaled.withColumn("segment", F.lit(0))
    mean_exprs = (f"avg({name}) AS {name}" for name in FEATURES)
    SEGMENT_CENTROIDS.write(
        aggregate(assignments, ["segment"], "count(*) AS user_count", *mean_exprs), root
    )
    return assignments.select(*user_stats.columns, "segment")


def _standardise(expr: str, mean: float | None, stddev: float | None) -> str:
    if stddev is None or stddev < _MIN_STDDEV:
        return "0D"
    return f"({expr} - {mean!r}D) / {stddev!r}D"
