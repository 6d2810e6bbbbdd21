"""Shared ingestion for streaming rating jobs: deduplicate events and quarantine invalid ones."""

from abc import abstractmethod
from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.dates import day_number
from starshelf.functions.reviews import MAX_POOR_RATING
from starshelf.operators.frames import distinct_values
from starshelf.operators.joins import spread_join
from starshelf.sources.inputs import RATING_FEED
from starshelf.sources.tables import Table
from starshelf.streaming.runner import StreamJob

EVENT_LOG = Table(
    "event_log",
    (*RATING_FEED.fields, "batch string", "outcome string", "day int"),
    folders=("day",),
    order=("rated_at",),
)

ACCEPTED = "accepted"
TOO_LATE = {"too_late": "received_at > rated_at + INTERVAL 48 HOURS"}
# Quarantine rule for jobs that store individual ratings in a bigint column.
TOO_LARGE = {
    "bad_rating": "NOT rating BETWEEN -9223372036854775808D AND 9223372036854774784D"
}

_INCOMPLETE = {
    "incomplete": "user_id IS NULL OR asin IS NULL OR rating IS NULL OR rated_at IS NULL"
}


def try_sum_sql(column: str) -> str:
    """Return SQL for a sum of ratings that is null if the total or any input overflows a bigint."""
    return f"IF(count({column}) = count(*), try_sum({column}), NULL)"


class RatingJob(StreamJob):
    """Base class for jobs that process each valid rating event exactly once.

    Each distinct event is appended with its ``outcome`` to a log partitioned by rating day.
    Duplicates have the same timestamps as the original, so deduplication reads only that partition.
    An accepted event's ``rating`` is null if it overflows a bigint; ``is_poor`` is never null.
    """

    # Additional quarantine rules, mapping each outcome to the SQL condition that triggers it.
    set_aside_rules: dict[str, str] = {}

    @abstractmethod
    def absorb(self, events: DataFrame, label: str) -> None:
        """Process newly accepted events and commit the results."""

    def process(self, batch: DataFrame, label: str) -> None:
        self.absorb(self.admit(batch, label), label)

    def admit(self, batch: DataFrame, label: str) -> DataFrame:
        """Deduplicate the batch against the log, append new events and return the accepted ones."""
        events = batch.selectExpr(
            "*", f"{day_number('nvl(rated_at, received_at)')} AS day"
        )
        days = distinct_values(events, "day")
        seen_ids = self._log(days).select("event_id")
        new_events = spread_join(events.distinct(), seen_ids, "event_id", "left_anti")
        rules = _INCOMPLETE | self.set_aside_rules
        cases = " ".join(
            f"WHEN {cond} THEN '{outcome}'" for outcome, cond in rules.items()
        )
        log_entries = new_events.withColumns(
            {
                "batch": F.lit(label),
                "outcome": F.expr(f"CASE {cases} ELSE '{ACCEPTED}' END"),
            }
        )
        EVENT_LOG.append_once(log_entries, self.folder, label)
        return _get_accepted_events(self._log(days).filter(F.col("batch") == label))

    def history(self, days: Container[int]) -> DataFrame:
        """Return the accepted events for the given days, including those in the current batch."""
        return _get_accepted_events(self._log(days))

    def set_aside(self) -> DataFrame:
        """Return the distinct quarantined events with their ``outcome``."""
        log = EVENT_LOG.read_if_any(self.spark, self.folder)
        return log.filter(F.col("outcome") != ACCEPTED).select(
            *RATING_FEED.columns, "outcome"
        )

    def _log(self, days: Container[int]) -> DataFrame:
        return EVENT_LOG.read_folders(self.spark, self.folder, days)


def _get_accepted_events(log: DataFrame) -> DataFrame:
    return log.filter(F.col("outcome") == ACCEPTED).selectExpr(
        "event_id",
        "user_id",
        "asin",
        f"IF({TOO_LARGE['bad_rating']}, NULL, try_cast(rating AS bigint)) AS rating",
        f"rating < {MAX_POOR_RATING + 1} AS is_poor",
        "rated_at",
        "CAST(date(rated_at) AS timestamp_ntz) AS review_date",
    )
