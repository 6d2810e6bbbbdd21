"""Schemas, partitioning and sort order of the eight warehouse tables."""

from starshelf.sources.inputs import RATING_FIELDS
from starshelf.sources.tables import Table

DATE_PARTITION_COLUMNS = ("review_year", "review_month", "review_day")
# SQL for the review date as a yyyymmdd integer. Filtering on it prunes fact table partitions.
PARTITION_DATE_KEY_EXPR = "review_year * 10000L + review_month * 100 + review_day"
MIN_MAX_FIELDS = (
    "min_rating bigint",
    "max_rating bigint",
    "first_review_date timestamp_ntz",
    "last_review_date timestamp_ntz",
)
STATS_FIELDS = ("review_count bigint", "avg_rating double", *MIN_MAX_FIELDS)
TOTALS_FIELDS = ("review_count bigint", "rating_sum double", *MIN_MAX_FIELDS)

FACT = Table(
    "product_review_record_fact",
    (*RATING_FIELDS, "review_year int", "review_month int", "review_day int"),
    folders=DATE_PARTITION_COLUMNS,
)
PRODUCT_REVIEWS = Table(
    "product_review_dimension", ("asin string", *STATS_FIELDS), order=("asin",)
)
USER_REVIEWS = Table(
    "user_review_dimension", ("user_id string", *STATS_FIELDS), order=("user_id",)
)
PRODUCTS = Table(
    "product_dimension",
    ("asin string", "brand string", "title string", "price double"),
    order=("asin",),
)
LINKS = Table(
    "product_related_product_dimension",
    ("asin string", "related_asin string", "relation_type string"),
    order=("asin",),
)
CATEGORY_RANKS = Table(
    "product_sales_rank_by_category_dimension",
    ("asin string", "sales_rank bigint", "product_category string"),
    folders=("product_category",),
    order=("sales_rank",),
)
BEST_RANKS = Table(
    "product_sales_rank_dimension",
    ("asin string", "sales_rank bigint"),
    order=("asin",),
)
CATEGORIES = Table(
    "product_category_dimension",
    ("asin string", "product_category string"),
    folders=("product_category",),
    order=("asin",),
)

# In dependency order: each table follows those it is derived from.
TABLES = (
    FACT,
    PRODUCT_REVIEWS,
    USER_REVIEWS,
    PRODUCTS,
    LINKS,
    BEST_RANKS,
    CATEGORY_RANKS,
    CATEGORIES,
)
DIMENSIONS = TABLES[1:]
