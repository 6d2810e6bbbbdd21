"""Input table definitions: staged history, archived deliveries, feeds and requests."""

from starshelf.sources.tables import Table

RATING_FIELDS = (
    "user_id string",
    "asin string",
    "rating bigint",
    "review_date timestamp_ntz",
)
CATALOG_FIELDS = (
    "asin string",
    "title string",
    "price double",
    "brand string",
    "related map<string,array<string>>",
    "sales_ranks map<string,bigint>",
    "categories array<array<string>>",
)

STAGED_RATINGS = Table("staged_ratings", RATING_FIELDS)
STAGED_CATALOG = Table("staged_catalog", CATALOG_FIELDS)
RATING_LINES = Table(
    "rating_lines", ("line_no bigint", "source_file string", "raw_line string")
)
CATALOG_LINES = Table("catalog_lines", ("line_no bigint", "raw_line string"))
RATING_FEED = Table(
    "rating_feed",
    (
        "event_id bigint",
        "user_id string",
        "asin string",
        "rating double",
        "rated_at timestamp_ntz",
        "received_at timestamp_ntz",
    ),
)
CATALOG_UPDATES = Table(
    "catalog_updates",
    (
        "update_id bigint",
        "crawled_at timestamp_ntz",
        "delisted boolean",
        *CATALOG_FIELDS,
    ),
)
PRODUCT_REQUESTS = Table("product_requests", ("request_id bigint", "asin string"))
ERASURE_REQUESTS = Table("erasure_requests", ("request_id bigint", "user_id string"))
