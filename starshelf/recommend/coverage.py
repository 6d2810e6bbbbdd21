"""Coverage checks that identify empty recommendation lists without building them."""

from pyspark.sql import DataFrame

from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import spread_join
from starshelf.sources.scratch import materialize_if_large
from starshelf.warehouse import profiles
from starshelf.warehouse.flatten import flatten_related
from starshelf.warehouse.model import Staging

FLAGS = (
    "better_selling_related",
    "better_rated_related",
    "cheaper_related",
    "better_selling_category",
    "better_rated_category",
    "cheaper_category",
)


def recommendation_coverage(staging: Staging) -> DataFrame:
    """Return one row per known ASIN, flagging each list that has a strictly better product."""
    product_profiles = profiles.product_profiles(
        staging, "sales_rank", "avg_rating", "price", "is_browsable"
    )
    flag_rows = union_all(
        [
            product_profiles.select("asin"),
            _flag_better_related(staging.catalog, product_profiles),
            _flag_better_in_rank_category(staging.catalog, product_profiles),
            _flag_better_in_browse_category(staging.catalog, product_profiles),
        ]
    )
    return aggregate(
        flag_rows, ["asin"], *(f"bool_or({flag} IS TRUE) AS {flag}" for flag in FLAGS)
    )


def _flag_better_related(catalog: DataFrame, product_profiles: DataFrame) -> DataFrame:
    return profiles.join_link_profiles(
        flatten_related(catalog), product_profiles
    ).selectExpr(
        "asin",
        "related_sales_rank < sales_rank AS better_selling_related",
        "related_avg_rating > avg_rating AS better_rated_related",
        "related_price < price AS cheaper_related",
    )


def _with_category_best_values(products: DataFrame, *agg_exprs: str) -> DataFrame:
    products = materialize_if_large(products)
    category_stats = materialize_if_large(
        aggregate(products, ["product_category"], *agg_exprs)
    )
    return spread_join(products, category_stats, "product_category")


def _flag_better_in_rank_category(
    catalog: DataFrame, product_profiles: DataFrame
) -> DataFrame:
    products = profiles.category_ranks(catalog).join(
        product_profiles.select("asin", "is_browsable"), "asin"
    )
    return _with_category_best_values(
        products, "min(category_rank) AS best_rank"
    ).selectExpr(
        "asin", "is_browsable AND best_rank < category_rank AS better_selling_category"
    )


def _flag_better_in_browse_category(
    catalog: DataFrame, product_profiles: DataFrame
) -> DataFrame:
    measures = product_profiles.select("asin", "avg_rating", "price")
    products = profiles.browse_categories(catalog).join(measures, "asin")
    agg_exprs = ("max(avg_rating) AS best_rating", "min(price) AS best_price")
    return _with_category_best_values(products, *agg_exprs).selectExpr(
        "asin",
        "best_rating > avg_rating AS better_rated_category",
        "best_price < price AS cheaper_category",
    )
