"""Precomputed recommendation indexes for all products, keyed by ASIN.

Products are never compared with their whole category. Candidates better than a product rank above
it in their category, so its top N recommendations are all within that category's top N.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.operators.frames import aggregate
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import Order, number_rows_within, top_per_group
from starshelf.sources.scratch import materialize_if_large
from starshelf.sources.tables import Table
from starshelf.warehouse import profiles
from starshelf.warehouse.flatten import flatten_related
from starshelf.warehouse.model import Staging

LIST_LENGTH = 20


def _index(name: str, *fields: str, list_key: tuple[str, ...] = ()) -> Table:
    return Table(
        name, ("asin string", *fields), order=("asin", *list_key, "pos"), clustered=True
    )


_RECOMMENDATION_FIELDS = ("pos int", "recommended_asin string")

RELATED_INDEX = _index(
    "related_recommendation_index",
    "goal string",
    "pos int",
    "relation_type string",
    "recommended_asin string",
    "measure double",
    list_key=("goal",),
)
BETTER_SELLING_INDEX = _index(
    "better_selling_category_index",
    "product_category string",
    *_RECOMMENDATION_FIELDS,
    "sales_rank bigint",
    list_key=("product_category",),
)
BETTER_RATED_INDEX = _index(
    "better_rated_category_index",
    *_RECOMMENDATION_FIELDS,
    "avg_rating double",
    "review_count bigint",
)
CHEAPER_INDEX = _index(
    "cheaper_category_index", *_RECOMMENDATION_FIELDS, "price double"
)

_GOALS_MET_SQL = """
    stack(
        3,
        'better_selling', IF(related_sales_rank < sales_rank, double(related_sales_rank), NULL),
        'better_rated', IF(related_avg_rating > avg_rating, related_avg_rating, NULL),
        'cheaper', IF(related_price < price, related_price, NULL)
    ) AS (goal, measure)"""


def related_index(staging: Staging, of: DataFrame | None = None) -> DataFrame:
    """Return all links to better-selling, better-rated or cheaper products, ranked per goal.

    If ``of`` is given, build lists only for those ASINs.
    """
    measures = profiles.product_profiles(staging, "sales_rank", "avg_rating", "price")
    links = profiles.build_profiled_links(staging, measures, of)
    candidates = links.selectExpr(
        "asin", "relation_type", "related_asin AS recommended_asin", _GOALS_MET_SQL
    ).filter("measure IS NOT NULL")
    sort_key = F.expr("IF(goal = 'better_rated', -measure, measure)")
    link_counts = aggregate(
        flatten_related(staging.catalog), ["asin"], "count(asin) AS links"
    )
    max_links = link_counts.selectExpr("nvl(max(links), 0)").first()[0]
    ranked = number_rows_within(
        candidates,
        ["asin", "goal"],
        ["relation_type", sort_key, "recommended_asin"],
        max_links,
    )
    return ranked.withColumn("pos", F.expr("int(pos)")).select(*RELATED_INDEX.columns)


def better_selling_index(staging: Staging, length: int = LIST_LENGTH) -> DataFrame:
    """Return the top better-selling alternatives per browsable product and rank category."""
    product_profiles = profiles.product_profiles(staging, "price", "is_browsable")
    ranked = materialize_if_large(
        profiles.category_ranks(staging.catalog).join(product_profiles, "asin")
    )
    order = ["category_rank", "price", "asin"]
    top_per_category = top_per_group(ranked, ["product_category"], order, length)
    candidates = top_per_category.selectExpr(
        "product_category",
        "pos",
        "asin AS recommended_asin",
        "category_rank AS sales_rank",
    )
    pairs = spread_join(
        ranked.filter("is_browsable"),
        materialize_if_large(candidates),
        "product_category",
    )
    return pairs.filter("sales_rank < category_rank").select(
        *BETTER_SELLING_INDEX.columns
    )


def better_rated_index(staging: Staging, length: int = LIST_LENGTH) -> DataFrame:
    """Return each product's top better-rated alternatives that share a browse category."""
    product_profiles = profiles.product_profiles(
        staging, "avg_rating", "review_count", "price"
    )
    order = [F.desc("avg_rating"), F.desc("review_count"), "price", "asin"]
    pairs = _with_top_candidates(
        staging.catalog, product_profiles, "avg_rating", order, length
    )
    return pairs.filter("avg_rating > to_beat").select(*BETTER_RATED_INDEX.columns)


def cheaper_index(staging: Staging, length: int = LIST_LENGTH) -> DataFrame:
    """Return each product's top cheaper alternatives that share a browse category, by price."""
    priced_products = profiles.product_profiles(staging, "price").filter(
        "price IS NOT NULL"
    )
    pairs = _with_top_candidates(
        staging.catalog, priced_products, "price", ["price", "asin"], length
    )
    return pairs.filter("price < to_beat").select(*CHEAPER_INDEX.columns)


def _with_top_candidates(
    catalog: DataFrame,
    product_profiles: DataFrame,
    measure: str,
    order: Order,
    length: int,
) -> DataFrame:
    """Join each product to its categories' top candidates, with its ``measure`` as ``to_beat``.

    Products with the same set of categories share one merged candidate list.
    """
    products = materialize_if_large(
        product_profiles.join(profiles.category_sets(catalog), "asin")
    )
    top_per_set = top_per_group(products, ["category_set"], order, length)
    by_category = profiles.explode_category_set(materialize_if_large(top_per_set))
    top_per_category = top_per_group(by_category, ["product_category"], order, length)
    set_categories = by_category.filter("pos = 1").select(
        "category_set", "product_category"
    )
    candidates = spread_join(
        set_categories,
        top_per_category.select("product_category", *product_profiles.columns),
        "product_category",
    )
    merged = top_per_group(
        candidates.drop("product_category").distinct(), ["category_set"], order, length
    )
    top_candidates = materialize_if_large(
        merged.withColumnRenamed("asin", "recommended_asin")
    )
    source_products = products.selectExpr(
        "asin", "category_set", f"{measure} AS to_beat"
    )
    return spread_join(source_products, top_candidates, "category_set")
