"""Ranking queries over the warehouse, with each row's position in ``pos``.

Full rankings are returned by default. With a ``limit``, only the top rows are selected and nothing
is materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.reviews import mean_rating
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import Order, first_per_group, number_rows
from starshelf.warehouse.model import Warehouse
from starshelf.warehouse.schema import PRODUCTS


def _rank_products(products: DataFrame, order: Order, limit: int | None) -> DataFrame:
    return number_rows(products, [*order, "price", "asin", "brand", "title"], limit)


def _with_review_stats(warehouse: Warehouse) -> DataFrame:
    return spread_join(warehouse.products, warehouse.product_reviews, "asin")


def _with_sales_rank(warehouse: Warehouse) -> DataFrame:
    ranked = spread_join(warehouse.products, warehouse.best_ranks, "asin")
    return ranked.select("sales_rank", *PRODUCTS.columns)


def _top_per_category(
    warehouse: Warehouse, products: DataFrame, order: Order, limit: int | None
) -> DataFrame:
    category_products = spread_join(warehouse.categories.distinct(), products, "asin")
    top_products = first_per_group(category_products, ["product_category"], order)
    top_products = top_products.select("product_category", *products.columns)
    if limit is None:
        return top_products.orderBy("product_category")
    return number_rows(top_products, ["product_category"], limit)


def _with_period_review_stats(warehouse: Warehouse, period_filter: Column) -> DataFrame:
    totals = warehouse.product_totals_in(period_filter)
    review_stats = totals.selectExpr(
        "asin", "review_count", f"{mean_rating()} AS avg_rating"
    )
    products = spread_join(warehouse.products, review_stats, "asin")
    return products.select(*review_stats.columns, "brand", "title", "price")


def best_rated_products(warehouse: Warehouse, limit: int | None = None) -> DataFrame:
    """Rank products by highest mean rating, then most reviews, then lowest price."""
    order = [F.desc("avg_rating"), F.desc("review_count")]
    return _rank_products(_with_review_stats(warehouse), order, limit)


def worst_rated_products(warehouse: Warehouse, limit: int | None = None) -> DataFrame:
    """Rank products by lowest mean rating, then most reviews, then lowest price."""
    return _rank_products(
        _with_review_stats(warehouse), ["avg_rating", F.desc("review_count")], limit
    )


def most_rated_products(warehouse: Warehouse, limit: int | None = None) -> DataFrame:
    """Rank products by most reviews, then highest mean rating, then lowest price."""
    order = [F.desc("review_count"), F.desc("avg_rating")]
    return _rank_products(_with_review_stats(warehouse), order, limit)


def best_selling_products(warehouse: Warehouse, limit: int | None = None) -> DataFrame:
    """Rank products that have a sales rank by their best sales rank, then lowest price."""
    return _rank_products(_with_sales_rank(warehouse), ["sales_rank"], limit)


def worst_selling_products(warehouse: Warehouse, limit: int | None = None) -> DataFrame:
    """Rank products that have a sales rank by their best sales rank, worst seller first."""
    return _rank_products(_with_sales_rank(warehouse), [F.desc("sales_rank")], limit)


def best_rated_by_category(warehouse: Warehouse, limit: int | None = None) -> DataFrame:
    """Return the top product per browse category by highest mean rating, then most reviews."""
    order = [
        F.desc("avg_rating"),
        F.desc("review_count"),
        "asin",
        "brand",
        "title",
        "price",
    ]
    return _top_per_category(warehouse, _with_review_stats(warehouse), order, limit)


def best_selling_by_category(
    warehouse: Warehouse, limit: int | None = None
) -> DataFrame:
    """Return the top product per browse category by best overall sales rank, then lowest price."""
    order = ["sales_rank", "price", "asin", "brand", "title"]
    return _top_per_category(warehouse, _with_sales_rank(warehouse), order, limit)


def most_active_reviewers(warehouse: Warehouse, limit: int | None = None) -> DataFrame:
    """Rank users by review count, then last review date, then first review date, all descending."""
    order = map(F.desc, ("review_count", "last_review_date", "first_review_date"))
    return number_rows(warehouse.user_reviews, [*order, "user_id"], limit)


def best_rated_in_interval(
    warehouse: Warehouse,
    year: int,
    month: int,
    contiguous: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Rank products by mean rating where ``review_year >= year`` and ``review_month >= month``.

    Year and month are filtered independently, so (2014, 4) also excludes January to March of later
    years. With ``contiguous``, all reviews from that month onward are included. Both filters
    support partition pruning on the daily partitions.
    """
    year_month_filter = (F.col("review_year") >= year) & (
        F.col("review_month") >= month
    )
    products = _with_period_review_stats(
        warehouse, _reviewed_since(year, month) if contiguous else year_month_filter
    )
    return _rank_products(
        products, [F.desc("avg_rating"), F.desc("review_count")], limit
    )


def most_reviewed_since(
    warehouse: Warehouse, year: int, month: int, limit: int | None = None
) -> DataFrame:
    """Rank products by review count since the start of the given month."""
    products = _with_period_review_stats(warehouse, _reviewed_since(year, month))
    return _rank_products(
        products, [F.desc("review_count"), F.desc("avg_rating")], limit
    )


def _reviewed_since(year: int, month: int) -> Column:
    review_year = F.col("review_year")
    return (review_year > year) | (
        (review_year == year) & (F.col("review_month") >= month)
    )


ALL_TIME_RANKINGS = (
    best_rated_products,
    worst_rated_products,
    most_rated_products,
    best_rated_by_category,
    best_selling_products,
    worst_selling_products,
    best_selling_by_category,
    most_active_reviewers,
)
