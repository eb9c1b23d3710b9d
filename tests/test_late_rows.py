"""Tests that streaming rows are accepted or diverted exactly once and recovery matches batch results."""

from datetime import timedelta
from functools import partial

from feedpulse.sources.schemas import LOGS, TABLES
from feedpulse.streaming.late_rows import LateRowRecovery
from feedpulse.streaming.late_rows_sql import STREAM_LATE_ROW_RECOVERY
from tests.live import StreamJobHarness
from tests.support import (
    assert_matches_sql,
    at,
    feed_row,
    message_row,
    collect_sorted_rows,
)

HOUR = timedelta(hours=1)


def test_rows_and_users_are_counted_exactly_once_across_crashes(narrow, tmp_path):
    harness = StreamJobHarness(narrow, LateRowRecovery, tmp_path)
    ten_am = at("20 10:00")
    noon = at("20 12:00")
    # User 2's first noon row arrives early; their on-time row for that bucket is in a later batch.
    harness.deliver(
        feed_actions=[feed_row(1, ten_am), feed_row(2, noon, delay=-2 * HOUR)]
    )
    assert harness.rows("ts", "live_users", "users") == [(ten_am, 1, 1), (noon, 0, 1)]
    late_rows = [
        feed_row(1, ten_am, "like", delay=2 * HOUR),
        *[feed_row(3, ten_am, delay=2 * HOUR)] * 2,
    ]
    invalid_rows = [message_row(None, 1, noon), (1, 2, None, noon)]
    harness.deliver(
        feed_actions=[*late_rows, feed_row(2, noon)],
        message_actions=invalid_rows,
        crash=True,
    )
    harness.deliver(feed_actions=[feed_row(2, noon), feed_row(4, noon)])
    assert harness.rows("*") == [
        ("feed", ten_am, 1, 3, 0, 0, 1, 2, 3, 1),
        ("feed", noon, 3, 0, 1, 0, 2, 2, 4, 0),
        ("message", None, 0, 0, 0, 1, 0, 0, 0, 0),
        ("message", noon, 0, 0, 0, 1, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(harness.new_job().batches.read()) == [
        (0, "feed", 1, 0, 1, 0),
        (1, "feed", 1, 3, 0, 0),
        (1, "message", 0, 0, 0, 2),
        (2, "feed", 2, 0, 0, 0),
    ]
    assert tuple(harness.progress[0].observedMetrics["routes"]) == (2, 0, 0, 0)


def test_partially_written_batch_is_reprocessed(narrow, tmp_path, monkeypatch):
    def fail_once(job, *args):
        monkeypatch.undo()
        raise ConnectionError

    monkeypatch.setattr(LateRowRecovery, "_count", fail_once)
    harness = StreamJobHarness(narrow, LateRowRecovery, tmp_path)
    ten_am = at("20 10:00")
    harness.deliver(
        feed_actions=[feed_row(1, ten_am), feed_row(2, ten_am, delay=HOUR)], crash=True
    )
    assert harness.rows("accepted", "late", "live_users", "users", "views") == [
        (1, 1, 1, 2, 2)
    ]


def test_recovery_reads_only_partitions_with_new_diverted_rows(narrow, tmp_path):
    harness = StreamJobHarness(narrow, LateRowRecovery, tmp_path)
    make_late_row = partial(feed_row, delay=48 * HOUR)
    harness.deliver(
        feed_actions=[feed_row(1, at("10 10:00")), make_late_row(2, at("10 10:00"))]
    )
    # Corrupt the first day's files so that rereading the partition would fail.
    for file in tmp_path.glob("output/late_rows/*/date=2024-01-10/*/*.parquet"):
        file.write_bytes(b"ruined")
    harness.deliver(feed_actions=[make_late_row(3, at("11 10:00"))])
    assert harness.rows("live_users", "users") == [(0, 1), (1, 2)]


def test_diverted_table_retains_full_rows_for_recovery(narrow, awkward):
    job = LateRowRecovery(narrow, recover_every=100)
    assert job.replay(awkward, deliveries=5).where("users != live_users").isEmpty()
    job.recover()
    assert_matches_sql(job.result(), STREAM_LATE_ROW_RECOVERY, awkward)
    is_accepted = (
        "user_id IS NOT NULL AND loaded_at BETWEEN time AND time + INTERVAL 30 MINUTE"
    )
    for log in LOGS:
        diverted_df = job.diverted.read().where(f"log_name || '_actions' = '{log}'")
        expected_sql = f"FROM {log} WHERE ({is_accepted}) IS NOT TRUE"
        assert_matches_sql(diverted_df.select(*TABLES[log]), expected_sql, awkward)
