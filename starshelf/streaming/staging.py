"""Stages rating files and crawled products as they arrive."""

from pyspark.sql import DataFrame

from starshelf.ingest.ratings import parse_rating_lines
from starshelf.ingest.staging import (
    RATING_QUARANTINE,
    RATINGS_STAGING,
    accepted,
    get_rejected_lines,
)
from starshelf.operators.frames import aggregate, cached, union_all
from starshelf.plans.crawls import merge_updates
from starshelf.sources.keyed import KeyedTable
from starshelf.sources.tables import Table
from starshelf.streaming.runner import StreamJob

# Same physical table as RATINGS_STAGING. Readers that use the base schema don't see source_file.
STAGING_WITH_SOURCE_FILE = Table(
    RATINGS_STAGING.name, (*RATINGS_STAGING.fields, "source_file string")
)

CURRENT_PRODUCTS = Table(
    "current_products",
    (
        "asin string",
        "update_id bigint",
        "crawled_at timestamp_ntz",
        "brand string",
        "title string",
        "price double",
        "sales_rank bigint",
        "delisted boolean",
    ),
)


class RatingFileIngestion(StreamJob):
    """Parses a stream of ``(source_file, raw_line)`` and appends valid ratings to staging."""

    name = "rating_files"

    def process(self, batch: DataFrame, batch_label: str) -> None:
        with cached(parse_rating_lines(batch)) as parsed:
            STAGING_WITH_SOURCE_FILE.append_once(
                accepted(parsed), self.root, batch_label
            )
            RATING_QUARANTINE.append_once(
                get_rejected_lines(parsed), self.folder, batch_label
            )

    def result(self) -> DataFrame:
        """Summarize the stored and quarantined rows for each streamed file."""
        ingested = STAGING_WITH_SOURCE_FILE.read_if_any(self.spark, self.root).filter(
            "source_file IS NOT NULL"
        )
        return aggregate(
            union_all(
                [ingested, RATING_QUARANTINE.read_if_any(self.spark, self.folder)]
            ),
            ["source_file"],
            "count(rating) AS stored_count",
            "count(reason) AS malformed_count",
            "try_sum(nvl(rating, 0)) AS rating_sum",
            "min(review_date) AS first_review_date",
            "max(review_date) AS last_review_date",
        )


class CurrentProducts(StreamJob):
    """Maintains the latest record for each product from a stream of catalog updates."""

    name = "current_products"

    @property
    def _products(self) -> KeyedTable:
        return KeyedTable(self.spark, self.root, CURRENT_PRODUCTS, ["asin"])

    def process(self, batch: DataFrame, batch_label: str) -> None:
        updates = batch.selectExpr(
            "*", "array_min(map_values(sales_ranks)) AS sales_rank"
        )
        merge_updates(updates, self._products, self.folder, batch_label)

    def result(self) -> DataFrame:
        return self._products.read().filter("NOT delisted").drop("delisted")
