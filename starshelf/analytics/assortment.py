"""Assortment metrics for comparing brands, browse categories and their products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.reviews import mean_rating
from starshelf.operators.frames import aggregate, with_global_aggregates
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import number_rows_within, top_per_group
from starshelf.sources.scratch import materialize_if_large
from starshelf.warehouse import profiles
from starshelf.warehouse.flatten import flatten_paths
from starshelf.warehouse.model import Staging

_REVIEW_AGGREGATES = (
    "count(*) AS product_count",
    "sum(review_count) AS review_count",
    f"{mean_rating('sum(rating_sum)', 'sum(review_count)')} AS avg_rating",
)


def brand_scorecard(staging: Staging) -> DataFrame:
    """Return product, review and reviewer counts, mean rating and exact median price per brand.

    Brand names are trimmed and lowercased before grouping.
    """
    normalized = staging.catalog.selectExpr(
        "asin", "lower(trim(brand)) AS brand_key", "price"
    )
    brand_products = materialize_if_large(
        aggregate(normalized, ["asin", "brand_key"], "min(price) AS price")
    )
    product_stats = profiles.product_profiles(staging, "review_count", "rating_sum")
    products = brand_products.join(product_stats, "asin").selectExpr(
        "*", "price IS NULL AS is_unpriced"
    )

    ranked_by_price = number_rows_within(
        products, ["brand_key", "is_unpriced"], ["price", "asin"]
    )
    is_median_row = "pos IN ((group_size + 1) DIV 2, (group_size + 2) DIV 2)"
    median_expr = f"avg(IF({is_median_row}, price, NULL)) AS median_price"
    brand_stats = aggregate(
        ranked_by_price, ["brand_key"], *_REVIEW_AGGREGATES, median_expr
    )

    reviewer_counts = aggregate(
        spread_join(
            staging.ratings.select("user_id", "asin"),
            brand_products.drop("price"),
            "asin",
        ),
        ["brand_key"],
        "count(DISTINCT user_id) AS reviewer_count",
    )
    return brand_stats.join(reviewer_counts, "brand_key").select(
        "brand_key",
        "product_count",
        "review_count",
        "reviewer_count",
        "avg_rating",
        "median_price",
    )


def category_tree_rollup(staging: Staging) -> DataFrame:
    """Roll up product and review metrics to each node of the browse category tree.

    Each path is truncated at its first unnamed level.
    """
    nodes = (
        flatten_paths(staging.catalog)
        .selectExpr("asin", "path", "posexplode(path) AS (level, name)")
        .selectExpr("asin", "slice(path, 1, level + 1) AS category_path")
        .filter("forall(category_path, name -> name != '')")
        .distinct()
    )
    product_stats = profiles.product_profiles(staging, "review_count", "rating_sum")
    node_products = nodes.join(product_stats, "asin").selectExpr(
        "*", "array_size(category_path) AS depth"
    )
    return aggregate(node_products, ["category_path", "depth"], *_REVIEW_AGGREGATES)


def weighted_category_ranking(
    staging: Staging, prior_reviews: int = 10, length: int = 20
) -> DataFrame:
    """Return the top ``length`` products per category by Bayesian average rating.

    The prior is the global mean rating, with a weight of ``prior_reviews`` reviews.
    """
    product_stats = profiles.product_profiles(staging, "review_count", "rating_sum")
    overall_mean_expr = "sum(rating_sum) / sum(review_count)"
    weighted_ratings = with_global_aggregates(
        product_stats, product_stats, overall_mean=overall_mean_expr
    ).selectExpr(
        "asin",
        "review_count",
        f"(rating_sum + {prior_reviews:d} * overall_mean) / (review_count + {prior_reviews:d})"
        " AS weighted_rating",
    )
    top_products = top_per_group(
        profiles.browse_categories(staging.catalog).join(weighted_ratings, "asin"),
        ["product_category"],
        [F.desc("weighted_rating"), F.desc("review_count"), "asin"],
        length,
    )
    return top_products.select(
        "product_category", "pos", "asin", "review_count", "weighted_rating"
    )


def category_value_frontier(staging: Staging) -> DataFrame:
    """Return the products on each category's Pareto frontier of low price and high rating.

    Mean ratings have two decimals, so each category reduces to a few hundred rating levels with
    their minimum prices. A level is on the frontier if it is cheaper than every higher level.
    """
    priced_products = profiles.product_profiles(staging, "price", "avg_rating").filter(
        "price IS NOT NULL"
    )
    category_products = materialize_if_large(
        profiles.browse_categories(staging.catalog).join(priced_products, "asin")
    )
    min_prices = aggregate(
        category_products, ["product_category", "avg_rating"], "min(price) AS price"
    )
    higher_rating_window = (
        "OVER (PARTITION BY product_category ORDER BY avg_rating DESC"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    frontier = min_prices.selectExpr(
        "*", f"min(price) {higher_rating_window} AS to_beat"
    ).filter("to_beat IS NULL OR price < to_beat")
    frontier_products = spread_join(
        category_products,
        materialize_if_large(frontier),
        min_prices.columns,
        "left_semi",
    )
    return frontier_products.select("product_category", "asin", "price", "avg_rating")
