"""Sessionizes each user's live ratings."""

from pyspark.sql import DataFrame

from starshelf.functions.dates import day_number, days_from, get_time_range
from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import spread_join
from starshelf.sources.keyed import KeyedTable
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import Table
from starshelf.streaming.events import TOO_LATE, RatingJob, try_sum_sql

SESSIONS = Table(
    "reviewer_sessions",
    (
        "user_id string",
        "session_start timestamp_ntz",
        "session_end timestamp_ntz",
        "rating_count bigint",
        "product_count bigint",
        "rating_sum bigint",
    ),
)

GAP_MINUTES = 30

_GAP = f"INTERVAL {GAP_MINUTES} MINUTES"


def _time_bucket_sql(ts_col: str) -> str:
    """Return SQL for the index of the ``GAP_MINUTES``-wide time bucket containing ``ts_col``."""
    epoch_minute = (
        f"unix_date(date({ts_col})) * 1440L + hour({ts_col}) * 60 + minute({ts_col})"
    )
    return f"floor(({epoch_minute}) / {GAP_MINUTES})"


class ReviewerSessions(RatingJob):
    """Maintains one row per user session, including sessions that are still open.

    A session ends after more than ``GAP_MINUTES`` of inactivity, so a user's events in a time
    bucket of that width always share a session. Sessions are therefore built from one row per
    user and bucket, regardless of event volume. A batch recomputes only the sessions that its
    events start, extend or merge.
    """

    name = "reviewer_sessions"
    set_aside_rules = TOO_LATE | {"anonymous": "user_id = ''"}

    @property
    def _sessions(self) -> KeyedTable:
        key_cols = ["user_id", "session_start"]
        partition_expr = day_number("session_end")
        return KeyedTable(
            self.spark, self.root, SESSIONS, key_cols, folder=partition_expr
        )

    def absorb(self, events: DataFrame, batch_label: str) -> None:
        spans = materialize(
            _assign_session_ids(
                union_all([_aggregate_bucket_spans(events), self._stored_near(events)])
            )
        )
        changed_sessions = aggregate(
            spans,
            ["user_id", "chain"],
            "min(session_start) AS session_start",
            "max(session_end) AS session_end",
        )
        session_buckets = changed_sessions.selectExpr(
            "*",
            f"explode(sequence({_time_bucket_sql('session_start')}, {_time_bucket_sql('session_end')})) AS slot",
        )
        start_ts, end_ts, days = get_time_range(spans, "session_start", "session_end")
        events_in_range = self.history(days).filter(
            f"rated_at BETWEEN {start_ts} AND {end_ts}"
        )
        updated_sessions = aggregate(
            spread_join(
                _with_time_bucket(events_in_range), session_buckets, ["user_id", "slot"]
            ),
            ["user_id", "session_start", "session_end"],
            "count(*) AS rating_count",
            "count(DISTINCT asin) AS product_count",
            f"{try_sum_sql('rating')} AS rating_sum",
        )
        self._sessions.upsert(
            updated_sessions, batch_label, removed=spans.filter("NOT is_new")
        )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _stored_near(self, events: DataFrame) -> DataFrame:
        start_ts, end_ts, days = get_time_range(
            events, f"rated_at - {_GAP}", f"rated_at + {_GAP}"
        )
        stored_sessions = self._sessions.read(days and days_from(days.start))
        overlapping = stored_sessions.filter(
            f"session_end >= {start_ts} AND session_start <= {end_ts}"
        )
        user_sessions = overlapping.join(events.select("user_id").distinct(), "user_id")
        return user_sessions.selectExpr(
            "user_id", "session_start", "session_end", "false AS is_new"
        )


def _with_time_bucket(events: DataFrame) -> DataFrame:
    return events.selectExpr("*", f"{_time_bucket_sql('rated_at')} AS slot")


def _aggregate_bucket_spans(events: DataFrame) -> DataFrame:
    return aggregate(
        _with_time_bucket(events),
        ["user_id", "slot"],
        "min(rated_at) AS session_start",
        "max(rated_at) AS session_end",
        "true AS is_new",
    ).drop("slot")


def _assign_session_ids(spans: DataFrame) -> DataFrame:
    """Assign each span a per-user session ID (``chain``), keeping only sessions with a new span."""
    window_spec = "PARTITION BY user_id ORDER BY session_start, is_new"
    prev_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr("*", f"session_start > {prev_max_end} + {_GAP} AS breaks")
        .selectExpr(*spans.columns, f"count_if(breaks) OVER ({window_spec}) AS chain")
        .selectExpr(
            "*", "bool_or(is_new) OVER (PARTITION BY user_id, chain) AS is_changed"
        )
        .filter("is_changed")
    )
