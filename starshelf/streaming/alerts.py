"""Streaming jobs that generate alerts and recommendations from poor ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.dates import day_number, days_from, days_until, get_time_range
from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import spread_join
from starshelf.operators.ordering import (
    first_per_group,
    number_rows_within,
    top_per_group,
)
from starshelf.sources.keyed import KeyedTable
from starshelf.sources.scratch import materialize, materialize_if_large
from starshelf.sources.tables import Table
from starshelf.streaming.events import TOO_LATE, RatingJob
from starshelf.warehouse.flatten import flatten_related
from starshelf.warehouse.model import Staging
from starshelf.warehouse.profiles import product_profiles, join_link_profiles

ALERTS = Table(
    "poor_rating_alerts",
    (
        "event_id bigint",
        "asin string",
        "run_start timestamp_ntz",
        "alerted_at timestamp_ntz",
    ),
)
RECENT_RATINGS = Table(
    "rating_tails",
    (
        "asin string",
        "tail array<struct<rated_at:timestamp_ntz,event_id:bigint,is_poor:boolean>>",
    ),
)
ALTERNATIVES = Table(
    "better_alternatives",
    (
        "event_id bigint",
        "user_id string",
        "asin string",
        "recommended_asin string",
        "avg_rating double",
    ),
)

RUN_LENGTH = 3

# Accepted events are at most two days late, so reprocessing spans three days plus one of lookback.
_RECENT_RATINGS_LIMIT = 4 * RUN_LENGTH
_EVENT_COLUMNS = ("rated_at", "event_id", "is_poor")
_IS_EARLIER_SQL = "date(rated_at) < date(since)"


class PoorRatingAlerts(RatingJob):
    """Maintains one alert per run of ``RUN_LENGTH`` or more consecutive poor ratings of a product.

    An alert is written when its run reaches that length and only changes if a late event breaks or
    shifts the run. Each batch reprocesses a product from its earliest new event. It reads the log
    from that day onward and gets the preceding events from the product's ``tail`` state, which
    holds the last events of each of its most recent days. Only a backfill reads older partitions.
    """

    name = "poor_rating_alerts"
    set_aside_rules = TOO_LATE

    @property
    def _alerts(self) -> KeyedTable:
        day_expr = day_number("alerted_at")
        return KeyedTable(self.spark, self.root, ALERTS, ["event_id"], folder=day_expr)

    def absorb(self, events: DataFrame, label: str) -> None:
        products = materialize(aggregate(events, ["asin"], "min(rated_at) AS since"))
        start_days = get_time_range(products, "since", "since").days
        if not start_days:
            return
        days = days_from(start_days.start)
        state_table = KeyedTable(self.spark, self.folder, RECENT_RATINGS, ["asin"])
        products = materialize(
            products.join(state_table.rows_for(products), "asin", "left")
        )
        cutoffs = products.drop("tail")

        recent = spread_join(self.history(days), cutoffs, "asin").filter(
            f"NOT {_IS_EARLIER_SQL}"
        )
        replay_events = union_all([self._just_before(products), recent])
        detected = materialize_if_large(
            _detect_alerts(replay_events).filter("alerted_at >= since")
        )
        existing = spread_join(self._alerts.read(days), cutoffs, "asin").filter(
            "alerted_at >= since"
        )
        self._alerts.upsert(
            detected.join(existing, ["event_id", "run_start"], "left_anti"),
            label,
            removed=existing.join(detected, "event_id", "left_anti"),
        )
        previous_events = products.select("asin", F.inline("tail"))
        state_table.upsert(
            _collect_recent_ratings(union_all([events, previous_events])), label
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _just_before(self, products: DataFrame) -> DataFrame:
        """Return each product's last ``RUN_LENGTH`` events before its first reprocessed day."""
        prior_count = "size(filter(tail, event -> date(event.rated_at) < date(since)))"
        needs_history = f"(array_size(tail) = {_RECENT_RATINGS_LIMIT} AND {prior_count} < {RUN_LENGTH}) IS TRUE"
        candidates = products.filter(f"NOT ({needs_history})").select(
            "*", F.inline("tail")
        )
        backfilled = products.filter(needs_history).drop("tail")
        if days := get_time_range(backfilled, "since", "since").days:
            logged_events = spread_join(
                self.history(days_until(days[-1])), backfilled, "asin"
            )
            candidates = union_all([candidates, logged_events])
        return _get_latest_events(
            candidates.drop("tail").filter(_IS_EARLIER_SQL), ["asin"], RUN_LENGTH
        )


def _get_latest_events(events: DataFrame, keys: list[str], limit: int) -> DataFrame:
    return top_per_group(
        events, keys, [F.desc("rated_at"), F.desc("event_id")], limit
    ).drop("pos")


def _collect_recent_ratings(events: DataFrame) -> DataFrame:
    with_day = events.selectExpr("asin", *_EVENT_COLUMNS, "date(rated_at) AS day")
    latest = _get_latest_events(
        _get_latest_events(with_day, ["asin", "day"], RUN_LENGTH),
        ["asin"],
        _RECENT_RATINGS_LIMIT,
    )
    return aggregate(
        latest, ["asin"], f"collect_list(struct({', '.join(_EVENT_COLUMNS)})) AS tail"
    )


def _detect_alerts(events: DataFrame) -> DataFrame:
    """Return the events at which a run of consecutive poor ratings first reaches ``RUN_LENGTH``.

    Each poor rating is exploded to its own position and the next ``RUN_LENGTH``, then aggregated by
    position. This avoids a window over all of a product's events.
    """
    events = events.select("asin", "since", *_EVENT_COLUMNS)
    poor_events = number_rows_within(events, ["asin"], ["rated_at", "event_id"]).filter(
        "is_poor"
    )
    exploded = poor_events.selectExpr("*", f"explode(sequence(0, {RUN_LENGTH})) AS lag")
    positions = aggregate(
        exploded.withColumn("pos", F.expr("pos + lag")),
        ["asin", "since", "pos"],
        f"count(*) = {RUN_LENGTH} AND max(lag) < {RUN_LENGTH} AS completes_run",
        "max(IF(lag = 0, event_id, NULL)) AS event_id",
        "min(rated_at) AS run_start",
        "max(rated_at) AS alerted_at",
    )
    return positions.filter("completes_run")


class BetterAlternatives(RatingJob):
    """For each poor rating, recommends the top-rated related product with a higher average."""

    name = "better_alternatives"

    def __init__(self, spark: SparkSession, root: str, staging: Staging):
        super().__init__(spark, root)
        self._best_links = materialize(_best_rated_links(staging))

    def absorb(self, events: DataFrame, label: str) -> None:
        recommendations = spread_join(
            events.filter("is_poor"), self._best_links, "asin", "left"
        )
        ALTERNATIVES.append_once(recommendations, self.root, label)

    def result(self) -> DataFrame:
        return ALTERNATIVES.read_if_any(self.spark, self.root)


def _best_rated_links(staging: Staging) -> DataFrame:
    avg_ratings = product_profiles(staging, "avg_rating")
    links = join_link_profiles(flatten_related(staging.catalog), avg_ratings)
    higher_rated = links.filter("related_avg_rating > avg_rating").selectExpr(
        "asin", "related_asin AS recommended_asin", "related_avg_rating AS avg_rating"
    )
    return first_per_group(
        higher_rated, ["asin"], [F.desc("avg_rating"), "recommended_asin"]
    )
