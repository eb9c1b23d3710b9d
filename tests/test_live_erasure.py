"""User erasure covers the streaming jobs' tables, and later batches do not reintroduce erased users."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedpulse.jobs.erasure import erase_users
from feedpulse.sinks import erased
from feedpulse.sinks.partitioned import RewritableTable
from feedpulse.sources.schemas import ROLES
from feedpulse.streaming.audience import NewUsers
from feedpulse.streaming.feed import FeedSessions
from feedpulse.streaming.late_rows import LateRowRecovery
from tests.live import StreamJobHarness
from tests.support import (
    at,
    feed_row,
    get_file_mtimes,
    make_dataframe,
    message_row,
    collect_sorted_rows,
    write_tables,
)

HOUR = timedelta(hours=1)


def erase(spark, base_dir: Path, *user_ids: int) -> None:
    user_ids_df = make_dataframe(spark, {"user_id": "bigint"}, zip(user_ids))
    erase_users(user_ids_df, write_tables(base_dir / "store"), str(base_dir / "output"))


def find_stored_user_ids(base_dir: Path) -> set[int]:
    """Return the user IDs in all output Parquet files, including files that readers no longer use."""
    tables = [
        pq.ParquetFile(file).read()
        for file in get_file_mtimes(base_dir / "output", "*.parquet")
    ]
    id_columns = (
        table[role] for table in tables for role in ROLES if role in table.column_names
    )
    return {
        user_id for column in id_columns for user_id in column.drop_null().to_pylist()
    }


@pytest.mark.parametrize("ids_in_plan", [1000, 1])
def test_erasure_removes_users_from_batches_and_compacted_runs(
    narrow, tmp_path, monkeypatch, ids_in_plan
):
    class FastCompactingNewUsers(NewUsers):
        batches_per_run = 2

    monkeypatch.setattr(erased, "_IDS_IN_PLAN", ids_in_plan)
    harness = StreamJobHarness(narrow, FastCompactingNewUsers, tmp_path)
    for user_id in (1, 2, 3):
        harness.deliver(feed_actions=[feed_row(user_id, at("20 10:00"))])
    erase(narrow, tmp_path, 1, 3, 5)
    assert find_stored_user_ids(tmp_path) == {2}
    harness.deliver(
        feed_actions=[
            feed_row(user_id, at("19 10:00")) for user_id in (None, 1, 2, 4, 5)
        ]
    )
    assert harness.rows("user_id", "first_time") == [
        (2, at("19 10:00")),
        (4, at("19 10:00")),
    ]
    assert find_stored_user_ids(tmp_path) == {2, 4}


def test_erasure_purges_late_rows_and_still_recovers_other_users(narrow, tmp_path):
    harness = StreamJobHarness(narrow, LateRowRecovery, tmp_path)
    event_time = at("20 10:00")
    late_rows = [
        message_row(1, 2, event_time, delay=HOUR),
        message_row(2, 1, event_time, delay=HOUR),
    ]
    harness.deliver(message_actions=[message_row(1, 2, event_time), *late_rows])
    erase(narrow, tmp_path, 1)
    harness.deliver(
        message_actions=[*late_rows, message_row(3, 2, event_time, delay=HOUR)]
    )
    diverted_df = harness.new_job().diverted.read().select(*ROLES)
    assert collect_sorted_rows(diverted_df) == [(2, None), (2, None), (3, 2)]
    assert harness.rows("accepted", "late", "live_users", "users") == [(1, 4, 1, 3)]
    assert find_stored_user_ids(tmp_path) == {2, 3}


def test_retrying_interrupted_erasure_preserves_later_batches(
    narrow, tmp_path, monkeypatch
):
    def failing_replace_partitions(table: RewritableTable, df) -> None:
        raise ConnectionError

    harness = StreamJobHarness(narrow, FeedSessions, tmp_path)
    harness.deliver(
        feed_actions=[feed_row(user_id, at("20 10:00")) for user_id in (1, 2)]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RewritableTable, "replace_partitions", failing_replace_partitions)
        erase(narrow, tmp_path, 1)
    for time in ("20 10:01", "20 10:02"):
        harness.deliver(
            feed_actions=[feed_row(user_id, at(time)) for user_id in (1, 2)]
        )
    erase(narrow, tmp_path, 1)
    harness.deliver(feed_actions=[feed_row(3, at("20 18:00"))])
    assert harness.rows("user_id", "end_time", "events") == [(2, at("20 10:02"), 3)]
    assert find_stored_user_ids(tmp_path) == {2, 3}
