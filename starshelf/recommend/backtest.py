"""Backtesting of how well each recommendation list predicts later ratings.

Lists are built from ratings before a cutoff. A *trial* consists of a reviewer, a *seed* (the last
known product they rated before the cutoff) and *targets* (those they first rated on or after it).
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.operators.frames import aggregate, union_all, with_global_aggregates
from starshelf.operators.joins import semi_join_dense_keys, spread_join
from starshelf.operators.ordering import first_per_group, number_rows
from starshelf.recommend.documents import LIST_NAMES, recommendation_lists
from starshelf.recommend.indexes import LIST_LENGTH
from starshelf.sources.scratch import materialize
from starshelf.warehouse.model import Staging

# Popularity baseline for the other lists: the same recommendations for every product.
BASELINE = "most_rated"


def backtest(staging: Staging, cutoff: dt.date, length: int = LIST_LENGTH) -> DataFrame:
    """Count served trials and hits per list, using each seed's top ``length`` recommendations.

    ``mean_reciprocal_rank`` averages 1 / position of the first hit (0 for a miss) over all trials.
    """
    is_before_cutoff = F.col("review_date") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    training = Staging(staging.ratings.filter(is_before_cutoff), staging.catalog)
    targets = _build_trial_targets(
        staging.ratings, training.known_asins, is_before_cutoff
    )
    trials = materialize(targets.select("user_id", "asin").distinct())

    lists = recommendation_lists(training, max(length, LIST_LENGTH))
    top_k_lists = lists.withColumn("picks", F.slice("picks", 1, max(length, 0)))
    top_k_lists = top_k_lists.filter("array_size(picks) > 0")
    review_counts = training.rating_totals.join(training.listed_asins, "asin")
    baseline = number_rows(review_counts, [F.desc("review_count"), "asin"], length)
    baseline = baseline.selectExpr(
        f"'{BASELINE}' AS list_name", "asin AS target", "pos"
    )

    served_trials = union_all(
        [
            spread_join(trials, top_k_lists.drop("picks"), "asin"),
            trials.filter(F.lit(length > 0)).withColumn("list_name", F.lit(BASELINE)),
        ]
    )
    target_positions = spread_join(targets, top_k_lists, "asin").selectExpr(
        "list_name", "user_id", "array_position(picks, target) AS pos"
    )
    hits = union_all(
        [target_positions.filter("pos > 0"), spread_join(targets, baseline, "target")]
    )
    list_names = trials.sparkSession.range(1).select(
        F.explode(F.lit([*LIST_NAMES, BASELINE]))
    )
    outcomes = [
        list_names.toDF("list_name"),
        served_trials.selectExpr("list_name", "true AS is_served"),
        aggregate(hits, ["list_name", "user_id"], "min(pos) AS pos"),
    ]
    totals = aggregate(
        union_all(outcomes),
        ["list_name"],
        "count(is_served) AS served_count",
        "count(pos) AS hit_count",
        "nvl(sum(1 / pos), 0) AS reciprocals",
    )
    return with_global_aggregates(totals, trials, trial_count="count(*)").selectExpr(
        "list_name",
        "trial_count",
        "served_count",
        "hit_count",
        "try_divide(reciprocals, trial_count) AS mean_reciprocal_rank",
    )


def _build_trial_targets(
    ratings: DataFrame, known_asins: DataFrame, is_before_cutoff: Column
) -> DataFrame:
    """Return ``(user_id, asin, target)`` for each trial target, with the seed as ``asin``."""
    identified_ratings = semi_join_dense_keys(
        ratings.filter("user_id != ''"), known_asins, "asin"
    )
    last_training_date = F.max(F.when(is_before_cutoff, F.col("review_date"))).alias(
        "last_earlier"
    )
    interactions = materialize(
        identified_ratings.groupBy("user_id", "asin").agg(last_training_date)
    )
    training_pairs = interactions.filter("last_earlier IS NOT NULL")
    seeds = first_per_group(
        training_pairs, ["user_id"], [F.desc("last_earlier"), "asin"]
    )
    targets = interactions.filter("last_earlier IS NULL").selectExpr(
        "user_id", "asin AS target"
    )
    return materialize(spread_join(targets, seeds.select("user_id", "asin"), "user_id"))
