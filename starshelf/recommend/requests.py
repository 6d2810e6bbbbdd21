"""On-demand recommendations of all strictly better products for ``(request_id, asin)`` requests.

Alternatives are either *related* (one outgoing link away) or in the *same category*, and are
better-selling, better-rated or cheaper. ``pos`` ranks each request's results, best first.
If ``limit`` is set, only each request's top results are returned, and nothing is materialized.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators.frames import aggregate
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import Order, number_rows_within, top_per_group
from starshelf.sources.sizes import inline_if_few, is_small
from starshelf.warehouse import schema
from starshelf.warehouse.flatten import flatten_related
from starshelf.warehouse.model import Staging, Warehouse

MAX_PUSHED_DOWN_IDS = 200

_PRODUCT_COLUMNS = ("asin", "brand", "title", "price")
_TIE_BREAK_COLUMNS = ("price", "asin", "brand", "title")


def create_requests(spark: SparkSession, *asins: str) -> DataFrame:
    """Create one request per ASIN, with request IDs starting at 1."""
    asin_array = F.lit(list(asins)).cast("array<string>")
    exploded = spark.range(1).select(F.posexplode(asin_array).alias("place", "asin"))
    return exploded.selectExpr("place + 1L AS request_id", "asin")


class _RequestLookup:
    """Look up the requested ASINs, using predicate pushdown when there are few requests."""

    def __init__(self, requests: DataFrame):
        self._requests = requests.select("request_id", "asin")
        asins = [row.asin for row in self._requests.take(MAX_PUSHED_DOWN_IDS + 1)]
        self._filter = (
            F.col("asin").isin(asins)
            if len(asins) <= MAX_PUSHED_DOWN_IDS
            else F.lit(True)
        )

    def rows_of(self, *tables: DataFrame) -> DataFrame:
        """Join the requests to each table on ``asin``."""
        joined = self._requests
        for table in tables:
            joined = spread_join(joined, table.filter(self._filter), "asin")
        return joined


def neighbourhood(staging: Staging, requests: DataFrame) -> Warehouse:
    """Build a warehouse of the requested products' links and their endpoints for related queries.

    Links from unknown products are included but yield no results, having no measure to compare.
    """
    records = _RequestLookup(requests).rows_of(
        staging.catalog.select("asin", "related")
    )
    links = inline_if_few(flatten_related(records).distinct())
    endpoints = inline_if_few(
        links.selectExpr("explode(array(asin, related_asin)) AS asin").distinct()
    )
    return Warehouse.from_staging(staging.of_asins(endpoints)).with_table(
        schema.LINKS, links
    )


def _inline_for_broadcast(df: DataFrame) -> DataFrame:
    return df if is_small(df) else inline_if_few(df)


def _rank_recommendations(
    recommendations: DataFrame, order: Order, limit: int | None, *measures: str
) -> DataFrame:
    order = [*order, *_TIE_BREAK_COLUMNS]
    if limit is None:
        ranked = number_rows_within(recommendations, ["request_id"], order)
    else:
        ranked = top_per_group(recommendations, ["request_id"], order, limit)
    return ranked.selectExpr(
        "request_id", "bigint(pos) AS pos", *measures, *_PRODUCT_COLUMNS
    )


def _related(
    warehouse: Warehouse, requests: DataFrame, products: DataFrame, measure: str
) -> DataFrame:
    """Return linked ``products`` per requested version, with its ``measure`` as ``to_beat``."""
    links = _RequestLookup(requests).rows_of(
        products.select("asin", measure), warehouse.links
    )
    link_targets = links.selectExpr(
        "request_id", "relation_type", "related_asin AS asin", f"{measure} AS to_beat"
    )
    return spread_join(products, _inline_for_broadcast(link_targets), "asin")


def _category_peers(
    warehouse: Warehouse,
    requests: DataFrame,
    products: DataFrame,
    thresholds: DataFrame,
) -> DataFrame:
    """Return the ``products`` in each request's browse categories, with its ``to_beat`` value."""
    categories = warehouse.categories
    request_categories = (
        _RequestLookup(requests).rows_of(thresholds, categories).drop("asin").distinct()
    )
    peers = spread_join(
        categories, _inline_for_broadcast(request_categories), "product_category"
    )
    return spread_join(
        peers.select("request_id", "to_beat", "asin").distinct(), products, "asin"
    )


def _rated_products(warehouse: Warehouse) -> DataFrame:
    ratings = warehouse.product_reviews.select("asin", "avg_rating", "review_count")
    return spread_join(warehouse.products, ratings, "asin")


def better_selling_related(
    warehouse: Warehouse, requests: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank linked products with a lower best sales rank by relation type, sales rank and price."""
    ranked_products = spread_join(warehouse.products, warehouse.best_ranks, "asin")
    recommendations = _related(
        warehouse, requests, ranked_products, "sales_rank"
    ).filter("sales_rank < to_beat")
    order = ["relation_type", "sales_rank"]
    return _rank_recommendations(recommendations, order, limit, *order)


def better_rated_related(
    warehouse: Warehouse, requests: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return linked products with a higher rounded average rating.

    Results are ranked by relation type, average rating, review count and price.
    """
    candidates = _related(warehouse, requests, _rated_products(warehouse), "avg_rating")
    recommendations = candidates.filter("avg_rating > to_beat")
    order = ["relation_type", F.desc("avg_rating"), F.desc("review_count")]
    return _rank_recommendations(
        recommendations, order, limit, "relation_type", "avg_rating"
    )


def cheaper_related(
    warehouse: Warehouse, requests: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank cheaper linked products by relation type and price."""
    recommendations = _related(warehouse, requests, warehouse.products, "price").filter(
        "price < to_beat"
    )
    return _rank_recommendations(
        recommendations, ["relation_type"], limit, "relation_type"
    )


def better_selling_same_category(
    warehouse: Warehouse, requests: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank better-selling products that share a rank category by category and sales rank.

    Rank and browse categories are separate taxonomies and are never joined to each other,
    but a requested product needs at least one browse category to get recommendations.
    """
    ranks = warehouse.category_ranks
    browsable_asins = warehouse.categories.select("asin").distinct()
    thresholds = aggregate(
        _RequestLookup(requests).rows_of(browsable_asins, ranks),
        ["request_id", "product_category"],
        "max(sales_rank) AS to_beat",
    )
    peers = spread_join(ranks, _inline_for_broadcast(thresholds), "product_category")
    recommendations = peers.filter("sales_rank < to_beat").distinct()
    order = ["product_category", "sales_rank"]
    return _rank_recommendations(
        spread_join(recommendations, warehouse.products, "asin"), order, limit, *order
    )


def better_rated_same_category(
    warehouse: Warehouse, requests: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank better-rated products sharing any browse category by rating, review count and price."""
    thresholds = warehouse.product_reviews.selectExpr("asin", "avg_rating AS to_beat")
    peers = _category_peers(warehouse, requests, _rated_products(warehouse), thresholds)
    measures = ("avg_rating", "review_count")
    recommendations = peers.filter("avg_rating > to_beat")
    return _rank_recommendations(
        recommendations, [*map(F.desc, measures)], limit, *measures
    )


def cheaper_same_category(
    warehouse: Warehouse, requests: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank cheaper products sharing any browse category by price.

    A product qualifies if it costs less than at least one version of the requested product.
    """
    thresholds = aggregate(warehouse.products, ["asin"], "max(price) AS to_beat")
    peers = _category_peers(warehouse, requests, warehouse.products, thresholds)
    return _rank_recommendations(peers.filter("price < to_beat"), [], limit)


RECOMMENDATIONS = (
    better_selling_related,
    better_selling_same_category,
    better_rated_related,
    better_rated_same_category,
    cheaper_related,
    cheaper_same_category,
)
