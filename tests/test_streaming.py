"""Streaming jobs recover from mid-batch crashes and evict expired state."""

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from feedpulse.clock import BUCKET_INTERVAL
from feedpulse.plans.audience import audience_overlap
from feedpulse.sinks.outbox import Outbox
from feedpulse.sources.schemas import TABLES
from feedpulse.streaming.alerts import AnomalyAlerts, IntradayMetrics, SeriesAlerts
from feedpulse.streaming.alerts_sql import STREAM_INTRADAY_METRICS, STREAM_SERIES_ALERTS
from feedpulse.streaming.audience import DailyAudience, NewUsers
from feedpulse.streaming.audience_sql import STREAM_DAILY_AUDIENCE, STREAM_NEW_USERS
from feedpulse.streaming.feed import FeedSessions, FeedSlices, TrendingPosts
from feedpulse.streaming.feed_sql import (
    STREAM_FEED_SESSIONS,
    STREAM_FEED_SLICES,
    STREAM_TRENDING_POSTS,
)
from feedpulse.streaming.ingest import ExportIngest, MessageIngest
from tests.live import StreamJobHarness, make_log_rows
from tests.support import (
    arrow_table,
    assert_matches_sql,
    at,
    feed_row,
    message_row,
    collect_sorted_rows,
)

MINUTE = timedelta(minutes=1)


def test_closed_bucket_is_written_once_and_evicted_from_state(spark, tmp_path):
    harness = StreamJobHarness(spark, IntradayMetrics, tmp_path)
    harness.deliver(**make_log_rows([at("20 10:00"), at("20 10:44:59.999999")]))
    assert harness.rows("ts") == []
    late_row = feed_row(2, at("20 10:14:59.999999"), delay=30 * MINUTE)
    state_row_counts = harness.deliver(
        feed_actions=[late_row, feed_row(1, at("20 10:45"))], crash=True
    )
    assert harness.rows("ts", "active_users_feed", "messages") == [
        (at("20 10:00"), 2, 1)
    ]
    assert sum(state_row_counts) == 2


def test_alert_is_sent_once_using_history_restored_after_restart(spark, tmp_path):
    harness = StreamJobHarness(spark, AnomalyAlerts, tmp_path)
    harness.deliver(
        **make_log_rows([at("20 08:00") + n * BUCKET_INTERVAL for n in range(11)])
    )
    next_batch = [feed_row(1, at("20 10:31")), feed_row(1, at("20 12:00"))]
    harness.deliver(feed_actions=next_batch, crash=True)
    assert harness.rows("ts", "metric", "deviation_pct") == [
        (at("20 10:30"), "views", -100.0)
    ]
    (message,) = Outbox(harness.new_job().output).read().collect()
    assert "views" in message.message and "-100.00%" in message.message


def test_series_keep_bounded_history_and_ignore_duplicates_of_any_age(spark, tmp_path):
    values = [1.0] * 8 + [9.0] + [1.0] * 12 + [7.0]
    points = [
        (1, "views", at("20 00:00") + n * BUCKET_INTERVAL, value)
        for n, value in enumerate(values)
    ]
    harness = StreamJobHarness(spark, SeriesAlerts, tmp_path)
    harness.deliver(metric_points=points[:-1])
    harness.deliver(metric_points=points[:9] + points[-1:], crash=True)
    assert harness.rows("value") == [(7.0,), (9.0,)]
    assert spark.read.parquet((harness.new_job().folder / "history").path).count() == 16


def test_daily_user_state_is_evicted_at_report_cutoff(spark, tmp_path):
    harness = StreamJobHarness(spark, DailyAudience, tmp_path)
    state_row_counts = harness.deliver(
        feed_actions=[feed_row(user, at("20 23:00")) for user in range(20)]
    )
    assert harness.rows("dau", "feed_only", "both_services") == [
        (20, 20, 0)
    ] and state_row_counts == [20]
    before_cutoff = message_row(1, 2, at("20 23:00"), delay=719 * MINUTE)
    at_cutoff = message_row(2, 1, at("20 23:00"), delay=720 * MINUTE)
    next_day = message_row(3, 1, at("21 11:00"))
    state_row_counts = harness.deliver(
        message_actions=[before_cutoff, at_cutoff, next_day], crash=True
    )
    assert harness.rows("dau", "feed_only", "both_services") == [(1, 0, 0), (20, 19, 1)]
    assert state_row_counts == [1]


def test_existing_user_is_rewritten_only_when_backdated(spark, tmp_path):
    harness = StreamJobHarness(spark, NewUsers, tmp_path)
    harness.deliver(
        feed_actions=[feed_row(1, at("20 10:00")), feed_row(2, at("20 10:00"))]
    )
    next_batch = [
        feed_row(1, at("20 11:00")),
        feed_row(2, at("20 09:00"), delay=120 * MINUTE),
    ]
    harness.deliver(feed_actions=next_batch, crash=True)
    assert harness.rows("first_time", "backdated") == [
        (at("20 09:00"), True),
        (at("20 10:00"), False),
    ]
    assert collect_sorted_rows(harness.new_job().journal().select("user_id")) == [
        (1,),
        (2,),
        (2,),
    ]


def test_retried_batch_is_not_double_counted_in_slices(spark, tmp_path):
    harness = StreamJobHarness(spark, FeedSlices, tmp_path)
    harness.deliver(feed_actions=[feed_row(1, at("20 10:00"), os=None)])
    harness.deliver(
        feed_actions=[feed_row(2, at("20 09:00"), os=None, age=9)], crash=True
    )
    assert harness.rows("dimension_value", "views") == [
        (None, 2),
        ("0", 2),
        ("20", 1),
        ("9", 1),
    ]


def test_late_row_merges_two_open_sessions_across_restart(spark, tmp_path):
    harness = StreamJobHarness(spark, FeedSessions, tmp_path)
    session_start_rows = [feed_row(1, at("20 10:00")), feed_row(1, at("20 11:00"))]
    harness.deliver(feed_actions=session_start_rows)
    assert harness.new_job().open_after(0).count() == 2
    late_row = feed_row(1, at("20 10:30"), delay=30 * MINUTE)
    harness.deliver(feed_actions=[late_row, feed_row(2, at("20 12:00:01"))], crash=True)
    assert harness.new_job().open_after(1).count() == 1
    assert harness.rows("start_time", "end_time", "events") == [
        (at("20 10:00"), at("20 11:00"), 3)
    ]


def test_each_window_is_ranked_once(spark, tmp_path):
    harness = StreamJobHarness(spark, TrendingPosts, tmp_path)
    harness.deliver(
        feed_actions=[feed_row(1, at("20 10:00"), post_id=post) for post in range(5)]
    )
    next_batch = [
        feed_row(None, at("20 10:14"), post_id=4),
        feed_row(1, at("20 10:45")),
    ]
    harness.deliver(feed_actions=next_batch, crash=True)
    ranking = [(1, 4, 2), (2, 0, 1), (3, 1, 1)]
    assert harness.rows("*") == [(at("20 09:15"), *row) for row in ranking]


def test_each_line_is_written_once_to_exactly_one_output(spark, tmp_path):
    harness = StreamJobHarness(spark, MessageIngest, tmp_path)
    harness.deliver(
        export_lines=[(1, "message", "1\t2\t2024-01-20 10:00:00"), (2, "message", None)]
    )
    next_batch = [(3, "message", "1\t\\N\t2024-01-20 11:00:00"), (4, "message", "")]
    harness.deliver(export_lines=next_batch, crash=True)
    assert harness.rows("line_id", "status") == list(
        enumerate(["ok", "bad_shape"] * 2, start=1)
    )


def test_session_closes_with_microsecond_precision(spark, tmp_path):
    harness = StreamJobHarness(spark, FeedSessions, tmp_path)
    microsecond = timedelta(microseconds=1)
    max_event_time = at("20 11:00") + 700 * microsecond
    feed = [
        feed_row(n, max_event_time - 60 * MINUTE - n * microsecond) for n in (0, 1, 500)
    ]
    harness.deliver(feed_actions=[*feed, feed_row(9, max_event_time)])
    assert harness.rows("user_id") == [(1,), (500,)]


def test_sessions_close_with_extreme_timestamps(spark, tmp_path):
    harness = StreamJobHarness(spark, FeedSessions, tmp_path)
    years = (1500, 2024, 2300, 9999)
    harness.deliver(
        feed_actions=[feed_row(year, datetime(year, 1, 1)) for year in years]
    )
    assert harness.rows("user_id") == [(1500,), (2024,), (2300,)]


def test_each_batch_reports_dropped_row_counts(spark, tmp_path):
    harness = StreamJobHarness(spark, IntradayMetrics, tmp_path)
    event_time = at("20 10:00")
    delays = [0, 30, 31, 31, 31, -1]
    feed = [feed_row(1, event_time, delay=delay * MINUTE) for delay in delays]
    harness.deliver(
        feed_actions=feed, message_actions=[message_row(None, 1, event_time)] * 4
    )
    counts = harness.progress[0].observedMetrics["routes"].asDict()
    assert counts == {"accepted": 2, "late": 3, "early": 1, "invalid": 4}


@pytest.mark.parametrize("deliveries", [1, 10])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(DailyAudience, STREAM_DAILY_AUDIENCE, id="audience"),
        pytest.param(NewUsers, STREAM_NEW_USERS, id="new users"),
        pytest.param(FeedSessions, STREAM_FEED_SESSIONS, id="sessions"),
    ],
)
def test_result_is_independent_of_batch_count(
    narrow, awkward, job, statement, deliveries
):
    assert_matches_sql(job(narrow).replay(awkward, deliveries), statement, awkward)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(IntradayMetrics, STREAM_INTRADAY_METRICS, id="metrics"),
        pytest.param(SeriesAlerts, STREAM_SERIES_ALERTS, id="series"),
        pytest.param(FeedSlices, STREAM_FEED_SLICES, id="slices"),
        pytest.param(TrendingPosts, STREAM_TRENDING_POSTS, id="posts"),
    ],
)
def test_single_batch_replay_matches_sql(spark, awkward, job, statement):
    assert_matches_sql(job(spark).replay(awkward, deliveries=1), statement, awkward)


def test_two_log_backlog_is_processed_in_small_batches_with_rocksdb_state(
    spark, tmp_path
):
    # If each log were rate-limited separately, the sparse feed log would get hours ahead of messages.
    arrivals = [("feed_actions", [feed_row(1, at("20 10:00"))])]
    arrivals += [
        ("message_actions", [message_row(n, 9, at("20 10:01"))]) for n in range(4)
    ]
    arrivals += [("feed_actions", [feed_row(1, at("20 15:00"))])]
    for index, (table_name, rows) in enumerate(arrivals):
        (file := tmp_path / table_name / f"{index}.parquet").parent.mkdir(exist_ok=True)
        pq.write_table(arrow_table(TABLES[table_name], rows), file)
        os.utime(file, (0, file.stat().st_mtime + index))
    job = IntradayMetrics(spark, str(tmp_path / "output"))
    query = job.watch(str(tmp_path), batch_bytes=1, availableNow=True)
    query.awaitTermination()
    assert collect_sorted_rows(job.result().select("ts", "views", "messages")) == [
        (at("20 10:00"), 1, 4)
    ]
    assert query.lastProgress.batchId >= len(arrivals) - 1
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


def test_streamed_exports_are_written_to_stored_logs_exactly_once(spark, tmp_path):
    def make_view_line(user: int) -> str:
        return f"{user}\t1\tview\t2024-01-20 10:00:00\t0\t20\tiOS\tads"

    harness = StreamJobHarness(spark, ExportIngest, tmp_path)
    # The second line is intentionally truncated.
    harness.deliver(
        export_lines=[(1, "feed", make_view_line(1)), (2, "feed", "3\t1\tvi")]
    )
    message = (5, "message", "2\t1\t2024-01-20 11:00:00")
    harness.deliver(
        export_lines=[
            (3, "feed", make_view_line(1)),
            (4, "feed", make_view_line(2)),
            message,
        ],
        crash=True,
    )
    assert harness.rows("log_name", "user_id") == [
        ("feed", 1),
        ("feed", 2),
        ("message", 2),
    ]
    audience_df = audience_overlap(spark, harness.new_job().output.path)
    assert collect_sorted_rows(
        audience_df.select("dau", "feed_only", "both_services")
    ) == [(2, 1, 1)]
