"""Personalised recommendations from a learned mixture of product categories.

A category (``shelf``) groups the products with the same category set, taken over every level of
every path of all their records. The model assumes a user picks a category by affinity, then a
product by its popularity in that category. Affinity is the user's rating count per category,
smoothed toward the global distribution; the smoothing strength is fitted by leave-one-out
likelihood.

Products are ranked by popularity within each category and globally; ``chart`` identifies the
ranking. User stats have one row per ``user_id`` and ``chart``, with the number of products rated
in that ranking (``rated_there``) and a bitmask (``seen``) of those in its top K (``head``).
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.learning import evaluation
from starshelf.operators.frames import aggregate, union_all, with_global_aggregates
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import leading_rows, number_rows_within, top_per_group
from starshelf.sources.scratch import materialize
from starshelf.sources.sizes import estimate_task_count
from starshelf.sources.tables import Table
from starshelf.warehouse.model import Staging
from starshelf.warehouse.profiles import category_sets

USER_RECOMMENDATIONS = Table(
    "user_recommendations",
    ("user_id string", "pos int", "asin string", "score double"),
    order=("user_id", "pos"),
    clustered=True,
)

SMOOTHING_CHOICES = (0.25, 0.5, 1, 2, 4, 8, 16, 32)

_GLOBAL_CATEGORY_ID = -1
# Limited by the width of the bigint bitmask.
_TOP_K = 64
_USERS_PER_TASK = 200_000
_CANDIDATE_STRUCT = "struct(asin, fans, shelf_fans, shelf_share)"


def recommend_and_evaluate(
    staging: Staging, cutoff: dt.date, root: str, length: int = 10
) -> DataFrame:
    """Store recommendations trained on ratings before ``cutoff`` and evaluate them on later ones.

    The baseline in the stored evaluation recommends the most reviewed products to every user.
    """
    training, held_out = evaluation.split_interactions(staging, cutoff)
    interactions = training.select("user_id", "asin")
    products = _product_popularity(interactions, staging.catalog)
    rankings = _rank_by_popularity(products)
    top_k = _collect_top_k(rankings)
    affinities, user_totals = _user_category_affinities(interactions, rankings)
    smoothing = _fit_smoothing(union_all([affinities, user_totals]), products)

    category_candidates, global_candidates = (
        _top_unrated_candidates(stats, rankings, top_k, interactions, length)
        for stats in (affinities, user_totals)
    )
    candidate_arrays = union_all(
        df.withColumnRenamed("rated_there", name)
        for df, name in (
            (category_candidates, "on_shelf"),
            (global_candidates, "in_total"),
        )
    )
    # Shuffle candidates as arrays and explode them only after repartitioning by user.
    n_partitions = estimate_task_count(
        candidate_arrays, affinities.count() + user_totals.count(), _USERS_PER_TASK
    )
    candidates = (
        candidate_arrays.repartition(n_partitions, "user_id")
        .withColumn("in_total", F.expr("max(in_total) OVER (PARTITION BY user_id)"))
        .selectExpr("user_id", "on_shelf", "in_total", "inline(leaders)")
    )
    affinity_sql = (
        f"(nvl(on_shelf, 0) + {smoothing} * shelf_share) / (in_total + {smoothing})"
    )
    scored = candidates.selectExpr(
        "user_id", "asin", f"{affinity_sql} * fans / shelf_fans AS score"
    )
    # A product can be both a category and a global candidate; deduplicate to the higher score.
    order = [F.desc("score"), "asin"]
    top_candidates = top_per_group(scored, ["user_id"], order, 2 * length)
    deduplicated = aggregate(top_candidates, ["user_id", "asin"], "max(score) AS score")
    recommendations = USER_RECOMMENDATIONS.store(
        top_per_group(deduplicated, ["user_id"], order, length), root
    )

    popular_products = global_candidates.selectExpr("user_id", "inline(leaders)")
    baseline = top_per_group(
        popular_products, ["user_id"], [F.desc("fans"), "asin"], length
    )
    evaluation.report(
        _evaluate_against_baseline(recommendations, baseline, held_out), root
    )
    return recommendations


def _product_popularity(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each product's category and rating count, with the category's count and share."""
    rating_counts = aggregate(interactions, ["asin"], "count(*) AS fans")
    categorised = rating_counts.join(category_sets(catalog), "asin", "left")
    products = materialize(categorised.fillna({"category_set": "[]"}))
    categories = aggregate(products, ["category_set"], "sum(fans) AS shelf_fans")
    shares = with_global_aggregates(
        categories, interactions, all_fans="count(*)"
    ).selectExpr(
        "category_set",
        "monotonically_increasing_id() AS shelf",
        "shelf_fans",
        "shelf_fans / all_fans AS shelf_share",
    )
    enriched = spread_join(products, materialize(shares), "category_set")
    return materialize(enriched.drop("category_set"))


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Rank products by popularity per category and globally; ``chart`` identifies the ranking."""
    entries = products.selectExpr(
        "*", f"explode(array(shelf, {_GLOBAL_CATEGORY_ID})) AS chart"
    )
    return materialize(number_rows_within(entries, ["chart"], [F.desc("fans"), "asin"]))


def _collect_top_k(rankings: DataFrame) -> DataFrame:
    """Return each ranking's top K entries as a ``head`` array, and its ``chart_size``."""
    top_k_sql = f"sort_array(collect_list(struct(pos, {_CANDIDATE_STRUCT} AS entry))).entry AS head"
    top_entries = rankings.filter(f"pos <= {_TOP_K}")
    return materialize(
        aggregate(top_entries, ["chart"], top_k_sql, "max(group_size) AS chart_size")
    )


def _user_category_affinities(
    interactions: DataFrame, rankings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return user stats for the category rankings and for the global ranking."""
    bit_sql = f"IF(pos <= {_TOP_K}, shiftleft(1L, int(pos - 1)), 0L)"
    bitmasks = aggregate(
        rankings,
        ["asin", "shelf"],
        f"bit_or(IF(chart = shelf, {bit_sql}, 0L)) AS shelf_bit",
        f"bit_or(IF(chart = shelf, 0L, {bit_sql})) AS store_bit",
    )
    joined = spread_join(interactions, materialize(bitmasks), "asin").withColumnRenamed(
        "shelf", "chart"
    )
    aggs = (
        "count(*) AS rated_there",
        "bit_or(shelf_bit) AS seen",
        "bit_or(store_bit) AS in_store",
    )
    affinities = materialize(aggregate(joined, ["user_id", "chart"], *aggs))
    user_totals = aggregate(
        affinities,
        ["user_id"],
        f"bigint({_GLOBAL_CATEGORY_ID}) AS chart",
        "sum(rated_there) AS rated_there",
        "bit_or(in_store) AS seen",
    )
    return affinities.drop("in_store"), materialize(user_totals)


def _top_unrated_candidates(
    user_stats: DataFrame,
    rankings: DataFrame,
    top_k: DataFrame,
    interactions: DataFrame,
    length: int,
) -> DataFrame:
    """Return ``leaders`` arrays covering the top ``length`` unrated products per user and ranking.

    Ties are included. The few users who need more than the top K fall back to a row-level join
    with the full ranking.
    """
    # This depth leaves enough candidates even after excluding everything the user has rated.
    user_stats = user_stats.selectExpr("*", f"{length:d} + rated_there AS depth")
    unrated_sql = f"filter(slice(head, 1, int(least(depth, {_TOP_K}))), (e, i) -> getbit(seen, i) = 0)"
    within_top_k = (
        f"least(depth, chart_size) <= {_TOP_K} OR bar > element_at(head, -1).fans"
    )

    def join_top_k(df: DataFrame) -> DataFrame:
        joined = spread_join(df, top_k, "chart").selectExpr(
            "*", f"{unrated_sql} AS unrated"
        )
        return joined.selectExpr(
            "*", f"nvl(get(unrated, {length - 1:d}).fans, 0) AS bar"
        )

    from_top_k = join_top_k(user_stats).filter(within_top_k)
    from_top_k = from_top_k.selectExpr(
        "*", "filter(unrated, entry -> entry.fans >= bar) AS leaders"
    )

    fallback_users = join_top_k(user_stats.filter(f"depth > {_TOP_K}")).filter(
        f"NOT ({within_top_k})"
    )
    fallback_users = materialize(fallback_users.select(*user_stats.columns))
    if fallback_users.isEmpty():
        return from_top_k.select("user_id", "rated_there", "leaders")
    already_rated = spread_join(
        interactions, fallback_users.select("user_id"), "user_id", "left_semi"
    )
    # Force a sort-merge join: a few users can need very many rows, which Spark would broadcast.
    fallback = leading_rows(fallback_users, rankings.hint("merge"), "chart")
    fallback = fallback.join(already_rated, ["user_id", "asin"], "left_anti")
    fallback = fallback.selectExpr("*", f"array({_CANDIDATE_STRUCT}) AS leaders")
    return union_all(
        df.select("user_id", "rated_there", "leaders") for df in (from_top_k, fallback)
    )


def _fit_smoothing(user_stats: DataFrame, products: DataFrame) -> float:
    """Return the smoothing that maximises the leave-one-out likelihood of category choices.

    Each probability is a per-category term divided by a per-user global term, so the logarithms
    can be summed without joining the two.
    """
    shares = products.selectExpr("shelf AS chart", "shelf_share").distinct()
    counts = aggregate(
        user_stats, ["chart", "rated_there"], "sum(rated_there) AS choices"
    )
    weight = f"IF(chart = {_GLOBAL_CATEGORY_ID}, -choices, choices)"
    aggs = (
        f"nvl(round(sum({weight} * ln((rated_there - 1) / {s}D + nvl(shelf_share, 1))), 9), 0)"
        for s in SMOOTHING_CHOICES
    )
    log_likelihoods = counts.join(shares, "chart", "left").selectExpr(*aggs).first()
    return max(zip(log_likelihoods, SMOOTHING_CHOICES))[1]


def _evaluate_against_baseline(
    recommendations: DataFrame, baseline: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Count users with a held-out hit and distinct recommended products, for model and baseline."""
    combined = union_all(
        df.selectExpr("user_id", "asin", f"{is_model} AS is_model")
        for df, is_model in ((recommendations, True), (baseline, False))
    )
    ground_truth = held_out.selectExpr("user_id", "asin", "true AS is_hit")
    unpivoted = combined.join(ground_truth, ["user_id", "asin"], "left").selectExpr(
        "is_model",
        "stack(2, 'hits', IF(is_hit, user_id, NULL), 'distinct_products', asin) AS (metric, id)",
    )
    metrics = aggregate(
        unpivoted.distinct(),
        ["metric"],
        "double(count_if(is_model AND id IS NOT NULL)) AS model",
        "double(count_if(NOT is_model AND id IS NOT NULL)) AS baseline",
    )
    return with_global_aggregates(metrics, held_out, held_out="count(*)")
