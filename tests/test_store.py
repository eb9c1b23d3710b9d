"""Tests for stored logs: loading, incremental user directory refresh and user erasure."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedpulse.clock import DAY
from feedpulse.jobs import directory as directory_module
from feedpulse.jobs.directory import UserDirectory
from feedpulse.jobs.erasure import erase_users
from feedpulse.jobs.store import StoredLog, load_exports, reports_from_exports
from feedpulse.jobs.upkeep import get_first_seen_table, upsert_first_seen
from feedpulse.plans.logs import sql_source
from feedpulse.sinks import erased as erased_module
from feedpulse.sinks.partitioned import RewritableTable
from feedpulse.sources.exports import FEED_EXPORT
from feedpulse.sources.schemas import TABLES
from feedpulse.sources.tables import read_feed, read_messages, read_table
from feedpulse.storage import Folder
from tests.support import (
    arrow_table,
    at,
    feed_row,
    get_file_mtimes,
    make_dataframe,
    message_row,
    collect_sorted_rows,
    write_tables,
)


def feed_line(user: int, day: int) -> tuple[str, str]:
    return "feed", f"{user}\t1\tview\t2024-01-{day} 10:00:00\t0\t20\tiOS\tads"


def message_line(sender: int, receiver: int, day: int) -> tuple[str, str]:
    return "message", f"{sender}\t{receiver}\t2024-01-{day} 10:00:00"


def with_line_ids(*lines: tuple[str, str]) -> list[tuple]:
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def assert_user_erased(user: int, folder: Path) -> None:
    for file in get_file_mtimes(folder, "*.parquet"):
        table = pq.ParquetFile(file).read(columns=["user_id", "receiver_id", "line"])
        assert str(user) not in str(table.to_pylist())


@pytest.fixture
def store(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


def test_reports_from_exports_deduplicates_and_is_idempotent(spark, tmp_path, capsys):
    tables = write_tables(
        tmp_path / "given",
        feed_actions=[
            feed_row(1, at("20 10:00")),
            feed_row(1, at("20 10:00"), delay=DAY),
        ],
        message_actions=[message_row(1, 2)],
        export_lines=with_line_ids(
            feed_line(1, 20), *[feed_line(2, 20)] * 2, ("feed", "cut sh")
        ),
    )
    store_dir = tmp_path / "store"
    report_rows = collect_sorted_rows(
        reports_from_exports(spark, tables, output_dir=store_dir)
    )
    metrics = {row[4]: row[5] for row in report_rows if row[0] == "app_report"}
    assert (metrics["views"], metrics["new_users"], metrics["messages"]) == (2, 2, 1)
    loaded_rows = collect_sorted_rows(
        read_feed(spark, store_dir).select("user_id", "loaded_at")
    )
    assert loaded_rows == [(1, at("20 10:00")), (2, at("21 14:07"))]

    mtimes = get_file_mtimes(store_dir)
    assert (
        collect_sorted_rows(reports_from_exports(spark, tables, output_dir=store_dir))
        == report_rows
    )
    assert get_file_mtimes(store_dir) == mtimes
    sql_source(spark, store_dir).explain("formatted")
    assert capsys.readouterr().out.count("PartitionFilters: [isnotnull(date#") == 2


def test_user_directory_reads_only_new_loads_and_applies_corrections(
    spark, store, monkeypatch
):
    log = StoredLog(store, FEED_EXPORT)
    directory = UserDirectory(store)
    captured_dfs = []

    def spy_read_table(*args, **kwargs):
        captured_dfs.append(read_table(*args, **kwargs))
        return captured_dfs[-1]

    def load_and_get_users(load_name: str, *lines: tuple[str, str]) -> list[tuple]:
        log.add_lines(
            make_dataframe(spark, TABLES["export_lines"], with_line_ids(*lines)),
            load_name,
            at("21 00:00"),
        )
        users = collect_sorted_rows(
            directory.refresh(store.path).read().select("user_id")
        )
        assert users == collect_sorted_rows(
            read_feed(spark, store.path).select("user_id")
        )
        return users

    monkeypatch.setattr(directory_module, "read_table", spy_read_table)
    assert load_and_get_users("a", feed_line(1, 19), feed_line(2, 20)) == [(1,), (2,)]
    assert load_and_get_users("b", feed_line(2, 20), feed_line(3, 20)) == [
        (1,),
        (2,),
        (3,),
    ]
    (incremental_df,) = captured_dfs
    assert collect_sorted_rows(incremental_df.select("user_id")) == [(3,)]
    assert (
        "PartitionFilters: [isnotnull("
        in incremental_df._jdf.queryExecution().executedPlan().toString()
    )
    # Replacing load "a" retracts both of its rows. User 2 remains because load "b" also had that row.
    assert load_and_get_users("a", feed_line(4, 18)) == [(2,), (3,), (4,)]


def test_user_directory_detects_new_files_regardless_of_row_timestamps(
    spark, store, tmp_path
):
    future_loaded_row = feed_row(
        1, at("20 10:00"), delay=datetime(2024, 3, 1) - at("20 10:00")
    )
    (log_dir := tmp_path / "feed_actions.parquet").mkdir()
    for user, row in enumerate(
        [future_loaded_row, feed_row(2, at("02 10:00"))], start=1
    ):
        pq.write_table(
            arrow_table(TABLES["feed_actions"], [row]), log_dir / f"{user}.parquet"
        )
        assert UserDirectory(store).refresh(tmp_path).read().count() == user


def test_interrupted_erasure_removes_all_user_data_on_retry(
    spark, store, tmp_path, monkeypatch
):
    erased_id = 987_654
    lines = [
        feed_line(erased_id, 18),
        feed_line(erased_id, 19),
        feed_line(1, 19),
        feed_line(1, 20),
    ]
    lines += [
        message_line(erased_id, 1, 19),
        message_line(1, erased_id, 19),
        message_line(1, 2, 20),
    ]
    # These lines are intentionally malformed so that they are quarantined.
    lines += [
        ("feed", f"{erased_id}\t1\tvi"),
        ("message", f"1\t{erased_id}"),
        ("message", "1\t2"),
    ]
    exports_df = make_dataframe(spark, TABLES["export_lines"], with_line_ids(*lines))
    load_exports(store, exports_df, "007", at("21 00:00"))
    UserDirectory(store).refresh(store.path)
    ids_df = make_dataframe(
        spark, {"user_id": "bigint"}, [(erased_id,), (erased_id,), (None,), (5,)]
    )
    unaffected_mtimes = get_file_mtimes(tmp_path, "date=2024-01-20/**/*")

    def clear_partitions_and_fail(table, df):
        table.empty(table.partitions_of(df))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RewritableTable, "replace_partitions", clear_partitions_and_fail)
        erase_users(ids_df, store.path)
    assert collect_sorted_rows(erase_users(ids_df, store.path)) == [
        ("directory", date(2024, 1, 18), 1, 0, 0, 0),
        ("directory", date(2024, 1, 19), 0, 0, 1, 1),
        ("feed", date(2024, 1, 18), 1, 0, 0, 0),
        ("feed", date(2024, 1, 19), 1, 0, 1, 1),
        ("feed", date(2024, 1, 20), 0, 0, 1, 1),
        ("message", date(2024, 1, 19), 1, 1, 1, 1),
        ("message", date(2024, 1, 20), 0, 0, 1, 1),
    ]
    assert (
        unaffected_mtimes
        and get_file_mtimes(tmp_path, "date=2024-01-20/**/*") == unaffected_mtimes
    )
    assert_user_erased(erased_id, tmp_path)

    log_mtimes = get_file_mtimes(tmp_path, "date=*/**/*")
    assert {
        row[2:4] for row in collect_sorted_rows(erase_users(ids_df, store.path))
    } == {(0, 0)}
    assert get_file_mtimes(tmp_path, "date=*/**/*") == log_mtimes


@pytest.mark.parametrize("ids_in_plan", [1000, 0])
def test_resent_lines_do_not_restore_erased_users_or_duplicate_messages(
    narrow, tmp_path, monkeypatch, ids_in_plan
):
    def load_lines(load_name: str, *lines: tuple[str, str]) -> None:
        exports_df = make_dataframe(
            narrow, TABLES["export_lines"], with_line_ids(*lines)
        )
        load_exports(store, exports_df, load_name, at("21 00:00"))

    monkeypatch.setattr(erased_module, "_IDS_IN_PLAN", ids_in_plan)
    store, (first_id, second_id) = Folder(narrow, str(tmp_path)), (987_654, 987_655)
    # Once receiver IDs are nulled, the first message and the one in load "b" become duplicates.
    lines = [
        message_line(1, first_id, 19),
        message_line(1, first_id, 20),
        message_line(first_id, 1, 20),
    ]
    # The last line is intentionally truncated.
    lines += [feed_line(first_id, 19), feed_line(1, 19), ("message", f"1\t{second_id}")]
    load_lines("a", *lines)
    load_lines("b", message_line(1, second_id, 19))
    upsert_first_seen(get_first_seen_table(store), read_feed(narrow, store.path))
    erase_users(narrow.range(first_id, second_id + 1).toDF("user_id"), store.path)
    load_lines("c", *lines, feed_line(second_id, 20), message_line(2, second_id, 20))

    messages_df = read_messages(narrow, store.path).selectExpr(
        "user_id", "receiver_id", "day(time)"
    )
    assert collect_sorted_rows(messages_df) == [
        (1, None, 19),
        (1, None, 20),
        (2, None, 20),
    ]
    for df in (read_feed(narrow, store.path), get_first_seen_table(store).read()):
        assert collect_sorted_rows(df.select("user_id")) == [(1,)]
    for user in (first_id, second_id):
        assert_user_erased(user, tmp_path)


def test_load_excludes_all_previously_erased_users(spark, store):
    for user in (1, 2):
        ids_df = spark.range(user, user + 1).toDF("user_id")
        erased_module.ErasedUsers(ids_df).record(store, f"request {user}")
    feed = [feed_row(user, at("20 10:00")) for user in (None, 1, 2, 3)]
    StoredLog(store, FEED_EXPORT).add_rows(
        make_dataframe(spark, TABLES["feed_actions"], feed), "a"
    )
    assert collect_sorted_rows(read_feed(spark, store.path).select("user_id")) == [
        (None,),
        (3,),
    ]
