"""Models a rating as the global mean plus a user offset and a product offset (bias terms).

The offsets minimise squared error with L2 regularisation weighted by ``L2_PENALTY``. Each side has
a closed-form solution given the other, so alternating least squares (ALS) needs only two grouped
sums. Ratings stay grouped by user, so an iteration shuffles only the product offsets and sums.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.learning import evaluation
from starshelf.operators.frames import aggregate
from starshelf.operators.joins import GroupedRows, spread_join
from starshelf.session import run_concurrently
from starshelf.sources.scratch import materialize, materialize_with_metrics, release
from starshelf.sources.tables import Table
from starshelf.warehouse.model import Staging

L2_PENALTY = 5
NEUTRAL_RATING = 3.0

OVERALL_MEAN = Table("overall_mean", ("mean double",))
USER_OFFSETS = Table("user_offsets", ("user_id string", "user_offset double"))
PRODUCT_OFFSETS = Table(
    "product_offsets",
    (
        "asin string",
        "rating_count bigint",
        "raw_rating double",
        "product_offset double",
    ),
)

_ITERATIONS_PER_CHECKPOINT = 2
_ABSOLUTE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class OffsetModel:
    """A rating bias model: the global mean plus ``USER_OFFSETS`` and ``PRODUCT_OFFSETS``."""

    mean: float
    users: DataFrame
    products: DataFrame

    def save(self, root: str) -> None:
        spark = self.users.sparkSession
        mean_df = spark.range(0, 1, 1, 1).select(F.lit(self.mean).alias("mean"))
        run_concurrently(
            spark,
            lambda: OVERALL_MEAN.write(mean_df, root),
            lambda: USER_OFFSETS.write(self.users, root),
            lambda: PRODUCT_OFFSETS.write(self.products, root),
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "OffsetModel":
        mean = OVERALL_MEAN.read(spark, root).first()["mean"]
        return cls(
            mean, USER_OFFSETS.read(spark, root), PRODUCT_OFFSETS.read(spark, root)
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to ``(user_id, asin)`` rows. Unseen ids get a zero offset."""
        joined = spread_join(pairs, self.products, "asin", "left")
        joined = spread_join(joined, self.users, "user_id", "left")
        rating_expr = f"{self.mean!r}D + nvl(user_offset, 0) + nvl(product_offset, 0)"
        return joined.selectExpr(
            "*", f"least(greatest({rating_expr}, 1), 5) AS predicted_rating"
        )


def fit_offsets(interactions: DataFrame, tolerance: float = 0.0009) -> OffsetModel:
    """Fit until the mean plus each product's offset converges within a relative ``tolerance``."""
    mean = (
        interactions.selectExpr("sum(stars) / sum(ratings)").first()[0]
        or NEUTRAL_RATING
    )
    residual_expr = f"stars - {mean!r}D * ratings AS surplus"
    interactions = interactions.selectExpr(
        "user_id", "asin", "ratings", "stars", residual_expr
    )
    with GroupedRows(interactions, "asin", "user_id") as by_user:
        return _fit_als(interactions, by_user, mean, tolerance)


def _fit_als(
    interactions: DataFrame, by_user: GroupedRows, mean: float, tolerance: float
) -> OffsetModel:
    def run_iteration(products: DataFrame) -> DataFrame:
        return _solve_product_offsets(_solve_user_offsets(by_user, products))

    products = aggregate(
        interactions,
        ["asin"],
        f"sum(surplus) / (sum(ratings) + {L2_PENALTY}) AS product_offset",
    )
    stale_checkpoints = []
    while True:
        for _ in range(_ITERATIONS_PER_CHECKPOINT - 1):
            products = run_iteration(products)
        # Materialize: the offsets are used twice, and Spark does not reuse shuffles of cached data.
        products = materialize(products.select("asin", "product_offset"))
        previous_offsets = products.selectExpr(
            "asin", "product_offset AS offset_before"
        )
        fitted, metrics = materialize_with_metrics(
            run_iteration(products).join(previous_offsets, "asin"),
            "nvl(max(abs(product_offset - offset_before) / contraction), 0) AS error_bound",
            f"nvl(min(abs({mean!r}D + product_offset)), 0) AS lowest_rating",
            "(sum(user_offsets) - sum(product_offset)) / sum(1 + user_response) AS shift",
        )
        release(products, *stale_checkpoints)
        stale_checkpoints = [fitted]
        if metrics["error_bound"] <= max(
            tolerance * metrics["lowest_rating"], _ABSOLUTE_TOLERANCE
        ):
            with_user_offsets = _solve_user_offsets(by_user, fitted)
            # Materialize the user offsets while the ratings are still cached.
            users = materialize(
                aggregate(
                    with_user_offsets, ["user_id"], "min(user_offset) AS user_offset"
                )
            )
            return OffsetModel(mean, users, fitted.select(*PRODUCT_OFFSETS.columns))
        # User and product offsets have equal sums at the optimum. Shift there to converge faster.
        shift_expr = f"product_offset + {metrics['shift']!r}D AS product_offset"
        products = fitted.selectExpr("asin", shift_expr)


def _solve_user_offsets(by_user: GroupedRows, products: DataFrame) -> DataFrame:
    """Return each interaction with its user's offset and rating count."""
    with_user_totals = by_user.join(
        products.select("asin", "product_offset"),
        user_ratings="ratings",
        user_surplus="surplus - ratings * product_offset",
    )
    return with_user_totals.selectExpr(
        "*", f"user_surplus / (user_ratings + {L2_PENALTY}) AS user_offset"
    )


def _solve_product_offsets(with_user_offsets: DataFrame) -> DataFrame:
    """Compute the product offsets and three statistics used to check and speed up convergence.

    ``contraction`` is the fraction of a uniform offset error that one iteration removes for this
    product. Summed over products, ``user_offsets`` gives the total user offset, and
    ``user_response`` gives the decrease in that total when every product offset increases by 1.
    """
    response_expr = f"sum(ratings / (user_ratings + {L2_PENALTY}))"
    return aggregate(
        with_user_offsets,
        ["asin"],
        "sum(ratings) AS rating_count",
        "sum(stars) / sum(ratings) AS raw_rating",
        f"sum(surplus - ratings * user_offset) / (sum(ratings) + {L2_PENALTY}) AS product_offset",
        f"{L2_PENALTY} * (1 + {response_expr}) / (sum(ratings) + {L2_PENALTY}) AS contraction",
        "sum(ratings * user_offset / user_ratings) AS user_offsets",
        f"{response_expr} AS user_response",
    )


def debiased_product_ratings(staging: Staging) -> DataFrame:
    """Return each product's raw mean rating and its rating adjusted for user bias."""
    model = fit_offsets(evaluation.build_interactions(staging))
    adjusted_rating = (F.col("product_offset") + model.mean).alias("adjusted_rating")
    return model.products.select("asin", "rating_count", "raw_rating", adjusted_rating)


def predict_ratings(staging: Staging, cutoff: dt.date, root: str) -> DataFrame:
    """Train on the ratings before ``cutoff``, save the model, and predict the held-out ratings.

    The baseline in the saved evaluation predicts each product's training mean.
    """
    training, held_out = evaluation.split_interactions(staging, cutoff)
    fit_offsets(training, tolerance=0.05).save(root)
    model = OffsetModel.load(training.sparkSession, root)
    predictions = materialize(
        model.predict(held_out).selectExpr(
            "user_id",
            "asin",
            "ratings AS held_out_count",
            "stars / ratings AS actual_rating",
            "predicted_rating",
            f"nvl(raw_rating, {model.mean!r}D) AS baseline",
            "squared_stars / ratings - pow(stars / ratings, 2) AS variance",
        )
    )

    def build_rmse_expr(prediction_col: str) -> str:
        squared_error = f"pow({prediction_col} - actual_rating, 2) + variance"
        return f"sqrt(sum(held_out_count * ({squared_error})) / sum(held_out_count))"

    metrics = predictions.selectExpr(
        "'root_mean_squared_error' AS metric",
        f"{build_rmse_expr('predicted_rating')} AS model",
        f"{build_rmse_expr('baseline')} AS baseline",
        "nvl(sum(held_out_count), 0) AS held_out",
    )
    evaluation.report(metrics, root)
    return predictions.drop("baseline", "variance")
