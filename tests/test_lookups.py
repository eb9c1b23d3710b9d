"""Lookups by time and by user use data skipping on stored logs and still return every matching row."""

import pyarrow.parquet as pq
import pytest

from feedpulse.clock import DAY
from feedpulse.jobs.drilldown import (
    account_rows,
    alert_drilldown,
    query_drilldown,
    quarter_hour_rows,
)
from feedpulse.jobs.ingest import copy_logs
from feedpulse.jobs.store import StoredLog
from feedpulse.sinks.erased import ErasedUsers
from feedpulse.sources.exports import MESSAGE_EXPORT
from feedpulse.sources.schemas import TABLES, empty_dataframe
from feedpulse.sources.tables import read_messages
from feedpulse.storage import Folder
from tests.support import (
    arrow_table,
    at,
    feed_row,
    get_file_mtimes,
    message_row,
    collect_sorted_rows,
    write_tables,
)

ROW_COUNT = 1_200_000


def count_scanned_rows(df) -> int:
    """Execute the query and return the total number of rows output by its scan nodes."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@pytest.fixture(scope="module")
def plain(spark):
    """Return a session with adaptive query execution disabled so that scan nodes can be inspected."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="module")
def busy_day(plain) -> dict:
    """Return source tables with one day of unsorted messages, a third of them from a single user."""
    time_expr = "TIMESTAMP_NTZ '2024-01-21' + INTERVAL 1 MILLISECOND * pmod(hash(id, 1), 86400000)"
    messages_df = plain.range(ROW_COUNT).selectExpr(
        "IF(id % 3 = 0, 0L, pmod(xxhash64(id, 2), 100000)) AS user_id",
        "pmod(xxhash64(id, 3), 1000000) AS receiver_id",
        *(f"{time_expr} AS {name}" for name in ("time", "loaded_at")),
    )
    return {
        "feed_actions": empty_dataframe(plain, TABLES["feed_actions"]),
        "message_actions": messages_df,
    }


def test_single_copy_supports_data_skipping_by_time_and_user(plain, busy_day, tmp_path):
    copy_logs(busy_day, Folder(plain, str(tmp_path)))
    for lookup_fn, filter_value, max_scan_fraction in [
        (quarter_hour_rows, at("21 13:45"), 0.05),
        (account_rows, [7, 50_000, 99_000], 0.08),
    ]:
        result_df = lookup_fn(plain, tmp_path, filter_value)
        assert 0 < count_scanned_rows(result_df) < max_scan_fraction * ROW_COUNT
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            lookup_fn(plain, busy_day, filter_value)
        )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in get_file_mtimes(tmp_path, "*.parquet")
    ]
    assert len(row_counts) == 8 and max(row_counts) < 2 * min(row_counts)


def test_incremental_loads_support_data_skipping(plain, busy_day, tmp_path):
    messages_df = busy_day["message_actions"].where("receiver_id < 100000")
    StoredLog(Folder(plain, str(tmp_path)), MESSAGE_EXPORT).add_rows(
        messages_df, "first"
    )
    (tmp_path / "feed_actions.parquet").mkdir()
    assert (
        0
        < count_scanned_rows(quarter_hour_rows(plain, tmp_path, at("21 13:45")))
        < 0.08 * ROW_COUNT / 10
    )


def test_lookup_includes_externally_written_files(spark, tmp_path):
    rows = [feed_row(user_id, at("21 13:50")) for user_id in (1, 2)]
    store_dir = tmp_path / "store"
    copy_logs(
        write_tables(tmp_path / "given", feed_actions=rows[:1]),
        Folder(spark, str(store_dir)),
    )
    partition_dir = store_dir / "feed_actions.parquet" / "date=2024-01-21"
    pq.write_table(
        arrow_table(TABLES["feed_actions"], rows[1:]),
        partition_dir / "unsorted.parquet",
    )
    result_df = quarter_hour_rows(spark, store_dir, at("21 13:45"))
    assert collect_sorted_rows(result_df.select("user_id")) == [(1,), (2,)]


def test_drilldown_returns_expected_rows_and_reuses_stored_logs(spark, tmp_path):
    first_ts = at("21 13:45")
    last_ts = at("21 13:59:59.999999")
    next_bucket = at("21 14:00")
    feed = [
        *(feed_row(user_id, first_ts) for user_id in (5, 5, None)),
        feed_row(3, last_ts, "Like"),
    ]
    feed += [
        feed_row(3, None),
        feed_row(9, next_bucket),
        feed_row(9, next_bucket),
        feed_row(9, next_bucket),
    ]
    messages = [message_row(3, 5, first_ts), message_row(8, 3, first_ts - DAY)]
    input_dir = write_tables(
        tmp_path / "given", feed_actions=feed, message_actions=messages
    )
    result_df = alert_drilldown(
        spark, input_dir, accounts=1, output_dir=tmp_path / "store"
    )
    top_user_rows = [("feed", 3, 1, "Like", last_ts), ("message", 3, 5, None, first_ts)]
    other_rows = [("feed", user_id, 1, "view", first_ts) for user_id in (None, 5, 5)]
    expected = [
        ("account", *row) for row in [*top_user_rows, ("feed", 3, 1, "view", None)]
    ]
    expected += [("bucket", *row) for row in top_user_rows + other_rows]
    assert sorted(collect_sorted_rows(result_df.drop("loaded_at")), key=str) == sorted(
        expected, key=str
    )

    mtimes = get_file_mtimes(tmp_path / "store")
    assert (
        alert_drilldown(
            spark, input_dir, bucket=next_bucket, output_dir=tmp_path / "store"
        ).count()
        == 6
    )
    assert query_drilldown(spark, tmp_path / "store", at("01 00:00")).isEmpty()
    assert get_file_mtimes(tmp_path / "store") == mtimes
