"""Streaming jobs that update review facts and aggregates from live ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.dates import day_number
from starshelf.functions.reviews import merge_totals, review_stats
from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import top_per_group
from starshelf.plans.ledger import Ledger
from starshelf.sources.keyed import KeyedTable
from starshelf.sources.scratch import materialize_if_large
from starshelf.sources.tables import Table
from starshelf.streaming.events import TOO_LARGE, TOO_LATE, RatingJob, try_sum_sql
from starshelf.warehouse.model import Staging, product_review_totals
from starshelf.warehouse.schema import FACT, TOTALS_FIELDS

# Same physical table as FACT. Readers that use the base schema don't see event_id.
FACT_WITH_EVENT_ID = Table(
    FACT.name, ("event_id bigint", *FACT.fields), folders=FACT.folders
)

PRODUCT_TOTALS = Table(
    "product_review_totals", ("asin string", *TOTALS_FIELDS, "live_count bigint")
)
WINDOW_COUNTS = Table(
    "rating_window_counts",
    (
        "window_start timestamp_ntz",
        "asin string",
        "rating_count bigint",
        "rating_sum bigint",
    ),
)


def _build_batch_staging(events: DataFrame, catalog: DataFrame) -> Staging:
    """Build staging for a batch, filtering the catalog to its asins to avoid a full shuffle."""
    rated_asins = materialize_if_large(events.select("asin").distinct())
    return Staging(
        events, spread_join(catalog.select("asin"), rated_asins, "asin", "left_semi")
    )


class ReviewFact(RatingJob):
    """Appends live ratings of catalog products to the date-partitioned fact table.

    All ratings are also appended to staging. ``catalog`` is a fallback, used only if no catalog
    is stored at ``root``.
    """

    name = "review_fact"
    set_aside_rules = TOO_LARGE

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        super().__init__(spark, root)
        self._catalog = catalog

    def absorb(self, events: DataFrame, batch_label: str) -> None:
        ledger = Ledger(self.spark, self.root)
        catalog = ledger.catalog_or(self._catalog)
        ledger.append(
            _build_batch_staging(events, catalog), batch_label, FACT_WITH_EVENT_ID
        )

    def result(self) -> DataFrame:
        return FACT_WITH_EVENT_ID.read_if_any(self.spark, self.root)


class ProductReviewStats(RatingJob):
    """Merges live ratings into per-product totals initialized from the staged history."""

    name = "product_review_stats"
    set_aside_rules = TOO_LARGE

    def __init__(self, spark: SparkSession, root: str, history: Staging):
        super().__init__(spark, root)
        self._catalog = history.catalog
        self._totals = KeyedTable(spark, root, PRODUCT_TOTALS, ["asin"])
        initial_totals = product_review_totals(history).selectExpr(
            "*", "0L AS live_count"
        )
        self._totals.replace(initial_totals, "history")

    def absorb(self, events: DataFrame, batch_label: str) -> None:
        batch_totals = product_review_totals(
            _build_batch_staging(events, self._catalog)
        )
        updates = materialize_if_large(
            batch_totals.selectExpr("*", "review_count AS live_count")
        )
        combined = union_all([self._totals.rows_for(updates), updates])
        self._totals.upsert(
            merge_totals(combined, "asin", "sum(live_count) AS live_count"), batch_label
        )

    def result(self) -> DataFrame:
        return review_stats(self._totals.read(), "asin", "live_count")


class TrendingProducts(RatingJob):
    """Counts live ratings per catalog product in 24-hour windows that slide every 6 hours."""

    name = "trending_products"
    set_aside_rules = TOO_LATE

    def __init__(
        self, spark: SparkSession, root: str, catalog: DataFrame, length: int = 20
    ):
        super().__init__(spark, root)
        self._listed = materialize_if_large(catalog.select("asin").distinct())
        self._length = length
        self._key = ["window_start", "asin"]
        partition_expr = day_number("window_start")
        self._counts = KeyedTable(
            spark, root, WINDOW_COUNTS, self._key, folder=partition_expr
        )

    def absorb(self, events: DataFrame, batch_label: str) -> None:
        window = F.window("rated_at", "24 hours", "6 hours")
        agg_exprs = (
            "sum(rating_count) AS rating_count",
            f"{try_sum_sql('rating_sum')} AS rating_sum",
        )
        windowed = events.withColumn("window", window).selectExpr(
            "window.start AS window_start",
            "asin",
            "1L AS rating_count",
            "rating AS rating_sum",
        )
        updates = materialize_if_large(
            aggregate(windowed, self._key, *agg_exprs).join(self._listed, "asin")
        )
        combined = union_all([self._counts.rows_for(updates), updates])
        self._counts.upsert(aggregate(combined, self._key, *agg_exprs), batch_label)

    def result(self) -> DataFrame:
        """Return the top products by rating count in each window."""
        order_by = [F.desc("rating_count"), "asin"]
        top_products = top_per_group(
            self._counts.read(), ["window_start"], order_by, self._length
        )
        return top_products.select(
            "window_start", "pos", "asin", "rating_count", "rating_sum"
        )
