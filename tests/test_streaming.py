"""Streams give the same result in any order and batching, also if they are stopped midway."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from starshelf.ingest.staging import RATINGS_STAGING, stage_ratings
from starshelf.sources import files, inputs
from starshelf.sources.deliveries import stream_lines
from starshelf.specs import sql_for
from starshelf.streaming import queries
from starshelf.streaming.alerts import PoorRatingAlerts
from starshelf.streaming.reviews import ReviewFact
from starshelf.streaming.runner import read_feed
from starshelf.streaming.sessions import ReviewerSessions
from starshelf.streaming.staging import RatingFileIngestion
from tests.odd_data import LIVE_START
from tests.support import (
    to_multiset,
    make_dataframe,
    product,
    run_duckdb,
    stop,
    write_lines,
    write_rows,
)

FEEDS = (inputs.RATING_FEED, inputs.CATALOG_UPDATES)
PARTS = 3


def crash_after_commits(patch, num_commits):
    """Simulate a crash once the job has written ``num_commits`` commit markers."""
    original_mark, commit_markers = files.mark, []

    def mark_then_crash(spark, path, note=""):
        original_mark(spark, path, note)
        if path.endswith("_COMPLETE") or "/_commits/" in path:
            commit_markers.append(path)
        if len(commit_markers) >= num_commits:
            stop()

    patch.setattr(files, "mark", mark_then_crash)


def make_event(event_id, offset_minutes, rating=1.0, user="U", delay_hours=0):
    rated_at = LIVE_START + dt.timedelta(minutes=offset_minutes)
    return (
        event_id,
        user,
        "P",
        rating,
        rated_at,
        rated_at + dt.timedelta(hours=delay_hours),
    )


def process_events(job, batch_label, *events):
    job.process(
        make_dataframe(job.spark, events, inputs.RATING_FEED.schema), batch_label
    )
    return job.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_review_fact,
        queries.stream_product_review_stats,
        queries.stream_current_products,
        queries.stream_new_product_reviews,
        queries.stream_trending_products,
        queries.stream_reviewer_sessions,
        queries.stream_poor_rating_alerts,
        queries.stream_better_alternatives,
    ],
)
def test_out_of_order_batches_with_restarts_match_reference_sql(
    spark, odd_dir, odd_tables, tmp_path, root, monkeypatch, query
):
    data_dir = str(tmp_path / "data")
    for table in (inputs.STAGED_RATINGS, inputs.STAGED_CATALOG):
        write_rows(Path(table.path(data_dir)), table, odd_tables[table])
    for part in range(PARTS):
        for table in FEEDS:
            path = Path(table.path(data_dir), f"{part}.parquet")
            write_rows(path, table, odd_tables[table][part::PARTS])
        if part:
            with monkeypatch.context() as patch:
                crash_after_commits(patch, part)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    query(spark, data_dir, root)
        result_df = query(spark, data_dir, root)
    assert to_multiset(result_df) == to_multiset(run_duckdb(odd_dir, sql_for(query))[1])


def test_landed_files_are_staged_exactly_once(spark, tmp_path, root, monkeypatch):
    stage_ratings(make_dataframe(spark, [("old,P,5,0",)], "raw_line string"), root)
    landing_dir = tmp_path / "landing"

    def run_ingestion():
        return RatingFileIngestion(spark, root).catch_up(
            stream_lines(spark, str(landing_dir))
        )

    write_lines(landing_dir / "a.csv", ["U,P,4.7,0", "U,P,4.7,0", "short"])
    run_ingestion()
    write_lines(landing_dir / "b+c d.csv", ["V,P,1,86400", ""])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_commits(patch, 2)
        run_ingestion()

    assert to_multiset(row[:4] for row in run_ingestion().collect()) == to_multiset(
        [("a.csv", 2, 1, 8), ("b+c d.csv", 1, 1, 1)]
    )
    users_df = RATINGS_STAGING.read(spark, root).select("user_id")
    assert to_multiset(users_df) == {("old",): 1, ("U",): 2, ("V",): 1}


def test_continuous_job_processes_backlog_one_file_per_trigger(spark, tmp_path, root):
    feed_dir = Path(inputs.RATING_FEED.path(str(tmp_path)))
    for event_id in range(2):
        write_rows(
            feed_dir / f"{event_id}.parquet",
            inputs.RATING_FEED,
            [make_event(event_id, 20 * event_id)],
        )
    job = ReviewerSessions(spark, root)
    events_df = read_feed(
        spark, inputs.RATING_FEED, str(tmp_path), maxFilesPerTrigger=1
    )
    query = job.start(events_df, every="1 second")
    query.processAllAvailable()
    query.stop()
    assert query.lastProgress["batchId"] >= 1
    assert [row.rating_count for row in job.result().collect()] == [2]


def test_late_event_merges_two_sessions(spark, root):
    job = ReviewerSessions(spark, root)
    separate_df = process_events(
        job, "first", make_event(1, 0), make_event(2, 60), make_event(3, 91)
    )
    assert to_multiset(separate_df.select("rating_count")) == {(1,): 3}
    merged_df = process_events(job, "second", make_event(4, 30), make_event(1, 0))
    assert to_multiset(merged_df.select("rating_count", "product_count")) == {
        (3, 1): 1,
        (1, 1): 1,
    }


def test_alert_persists_while_streak_grows_and_is_retracted_when_broken(spark, root):
    job = PoorRatingAlerts(spark, root)

    def process_and_get_alert_ids(batch_label, *events):
        return [
            row.event_id for row in process_events(job, batch_label, *events).collect()
        ]

    assert process_and_get_alert_ids(
        "start", make_event(1, 10), make_event(2, 20), make_event(3, 30)
    ) == [3]
    assert process_and_get_alert_ids("grow", make_event(4, 40)) == [3]
    assert process_and_get_alert_ids("shift", make_event(5, 15, rating=5.0)) == [4]
    assert process_and_get_alert_ids("break", make_event(6, 35, rating=5.0)) == []


def test_invalid_events_are_quarantined_once_with_reason(spark, root):
    job = ReviewerSessions(spark, root)
    invalid_events = [
        make_event(1, 0, user=None),
        make_event(2, 0, delay_hours=49),
        make_event(3, 0, user=""),
    ]
    assert process_events(job, "first", *invalid_events).isEmpty()
    assert (
        process_events(
            job, "second", *invalid_events, make_event(5, 0, delay_hours=48)
        ).count()
        == 1
    )
    assert to_multiset(job.set_aside().select("event_id", "outcome")) == to_multiset(
        enumerate(["incomplete", "too_late", "anonymous"], start=1)
    )


def test_rating_overflowing_bigint_is_quarantined_only_by_review_fact(spark, root):
    def make_events(third_rating):
        return [
            make_event(n, n, rating)
            for n, rating in enumerate([1.0, 1.0, third_rating, 1.0])
        ]

    assert process_events(
        PoorRatingAlerts(spark, f"{root}/good"), "all", *make_events(1e19)
    ).isEmpty()
    assert (
        process_events(
            PoorRatingAlerts(spark, f"{root}/poor"), "all", *make_events(-1e19)
        ).count()
        == 1
    )
    sessions_df = process_events(
        ReviewerSessions(spark, root), "all", *make_events(1e19)
    )
    assert to_multiset(sessions_df.select("rating_count", "rating_sum")) == {
        (4, None): 1
    }
    fact_job = ReviewFact(
        spark, root, make_dataframe(spark, [product("P")], inputs.STAGED_CATALOG.schema)
    )
    assert process_events(fact_job, "all", *make_events(2.0**63)).count() == 3
    assert to_multiset(fact_job.set_aside().select("event_id", "outcome")) == {
        (2, "bad_rating"): 1
    }


@pytest.mark.parametrize("job_type", [PoorRatingAlerts, ReviewerSessions])
def test_small_batch_reads_only_affected_day_partitions(
    spark, root, monkeypatch, job_type
):
    job = job_type(spark, root)
    process_events(
        job,
        "month",
        *(make_event(day, 1_440 * day + 600, float(day % 4 or 5)) for day in range(30)),
    )
    read_parquet = DataFrameReader.parquet
    scanned_paths = []
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: scanned_paths.extend(paths)
        or read_parquet(reader, *paths),
    )
    job.process(
        make_dataframe(
            spark, [make_event(99, 1_440 * 29 + 610)], inputs.RATING_FEED.schema
        ),
        "next",
    )
    last_day = (LIVE_START - dt.datetime(1970, 1, 1)).days + 29
    partition_paths = [
        path
        for path in scanned_paths
        if path.startswith(root) and "rating_tails" not in path
    ]
    assert partition_paths and all(
        path.endswith(f"={last_day}") for path in partition_paths
    )


def test_streak_uses_tail_state_for_new_events_and_log_for_backfills(spark, root):
    job = PoorRatingAlerts(spark, root)
    ratings_by_day = {
        day: 1.0 if day in (1, 2, 18, 19) else 5.0 for day in range(20) if day != 3
    }
    assert process_events(
        job, "past", *(make_event(d, 1_440 * d, r) for d, r in ratings_by_day.items())
    ).isEmpty()
    assert to_multiset(
        process_events(job, "next", make_event(25, 1_440 * 25)).select("event_id")
    ) == {(25,): 1}
    assert to_multiset(
        process_events(job, "back", make_event(3, 1_440 * 3)).select("event_id")
    ) == {(25,): 1, (3,): 1}
