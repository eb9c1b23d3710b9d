"""Loads and erasures avoid redundant table scans, including on edge-case rows."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from feedpulse.jobs.erasure import erase_users
from feedpulse.jobs.ingest import LogIngestor, copy_logs
from feedpulse.jobs.store import StoredLog
from feedpulse.operators import sieve
from feedpulse.sinks import erased as erased_module
from feedpulse.sources.exports import MESSAGE_EXPORT
from feedpulse.sources.schemas import TABLES
from feedpulse.sources.tables import read_messages
from feedpulse.storage import Folder, shared_folder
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

EDGE_CASE_MESSAGES = [
    *[message_row(1, 2)] * 2,
    *[message_row(None, None, None)] * 2,
    message_row(1, 9, at("19 12:00")),
    message_row(9, 1, at("18 12:00")),
]


@pytest.fixture
def store(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "store"))


@pytest.fixture
def scans(spark, tmp_path, monkeypatch) -> Counter:
    """Count Parquet scans in executed plans, keyed by path relative to ``tmp_path``."""
    scan_counts = Counter()

    def track_scans(action):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName().startswith("Scan parquet"):
                    path = Path(
                        leaf.relation().location().rootPaths().head().toUri().getPath()
                    )
                    scan_counts[str(path.relative_to(tmp_path, walk_up=True))] += 1
            return action(target, *args, **kwargs)

        return wrapper

    for name in ("collect", "count", "checkpoint"):
        monkeypatch.setattr(
            df_class := type(spark.range(0)), name, track_scans(getattr(df_class, name))
        )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", track_scans(DataFrameWriter.parquet)
    )
    return scan_counts


def stored_messages(log: StoredLog) -> set[tuple]:
    rows = collect_sorted_rows(
        log.events.read().selectExpr("user_id", "receiver_id", "day(time)", "load")
    )
    assert len(rows) == len(set(rows))
    return set(rows)


def test_initial_load_scans_once_to_write_and_once_to_compact(store, tmp_path, scans):
    input_dir = write_tables(tmp_path / "given", message_actions=EDGE_CASE_MESSAGES)
    log = StoredLog(store, MESSAGE_EXPORT)
    log.add_rows(read_messages(store.spark, input_dir), "a")
    assert scans == {"given/message_actions.parquet": 1, "store/message_log": 1}
    events = [(1, 2, 20), (None, None, None), (1, 9, 19), (9, 1, 18)]
    assert stored_messages(log) == {(*event, "a") for event in events}

    mtimes = get_file_mtimes(tmp_path)
    log.add_rows(read_messages(store.spark, input_dir), "a")
    assert get_file_mtimes(tmp_path) == mtimes


def test_ingestor_returns_written_row_count(spark, store):
    erased_module.ErasedUsers(spark.range(9, 10).toDF("user_id")).record(
        store, "request"
    )
    ingestor = LogIngestor(store, MESSAGE_EXPORT)
    texts = [None, *(f"{user}\t2\t2024-01-20 10:00:00" for user in (1, 1, 9))]
    lines = [(line_id, "message", text) for line_id, text in enumerate(texts)]
    assert (
        ingestor.load(make_dataframe(spark, TABLES["export_lines"], lines), "lines")
        == 2
    )
    assert (
        ingestor.load_rows(
            make_dataframe(spark, TABLES["message_actions"], EDGE_CASE_MESSAGES), "rows"
        )
        == 5
    )
    assert ingestor.log.read().count() == 7


@pytest.mark.parametrize("ids_in_plan", [1000, 0])
def test_erasure_scans_log_once_to_search_and_once_to_rewrite(
    spark, store, tmp_path, monkeypatch, scans, ids_in_plan
):
    monkeypatch.setattr(erased_module, "_IDS_IN_PLAN", ids_in_plan)
    feed = [
        feed_row(9, None),
        *(feed_row(user, at("20 10:00")) for user in (None, 1, 1)),
    ]
    messages = [*EDGE_CASE_MESSAGES, message_row(None, 9, None)]
    copy_logs(
        write_tables(tmp_path / "given", feed_actions=feed, message_actions=messages),
        store,
    )
    # Simulate another writer placing a row in the wrong date partition.
    misplaced_file = Path(
        store.path, "feed_actions.parquet", "date=2024-01-20", "stray.parquet"
    )
    pq.write_table(
        arrow_table(TABLES["feed_actions"], [feed_row(9, at("17 10:00"))]),
        misplaced_file,
    )
    unaffected_mtimes = get_file_mtimes(
        partition_dir := Path(store.path, "message_actions.parquet", "date=2024-01-20")
    )

    audit_df = erase_users(spark.range(9, 10).toDF("user_id"), store.path)
    assert (
        scans["store/feed_actions.parquet"]
        == scans["store/message_actions.parquet"]
        == 2
    )
    assert set(collect_sorted_rows(audit_df)) == {
        ("feed", None, 1, 0, 0, 0),
        ("feed", date(2024, 1, 17), 1, 0, 0, 0),
        ("feed", date(2024, 1, 20), 0, 0, 3, 1),
        ("message", None, 0, 1, 3, 0),
        ("message", date(2024, 1, 18), 1, 0, 0, 0),
        ("message", date(2024, 1, 19), 0, 1, 1, 1),
        ("message", date(2024, 1, 20), 0, 0, 2, 1),
    }
    assert unaffected_mtimes and get_file_mtimes(partition_dir) == unaffected_mtimes


def test_erasure_empties_load_whose_only_message_becomes_a_duplicate(spark, store):
    log = StoredLog(store, MESSAGE_EXPORT)
    for load_name, receiver in [("a", 9), ("b/007", None)]:
        log.add_rows(
            make_dataframe(
                spark, TABLES["message_actions"], [message_row(1, receiver)]
            ),
            load_name,
        )
    (store / "feed_actions.parquet").create()
    erase_users(spark.range(9, 10).toDF("user_id"), store.path)
    assert stored_messages(log) == {(1, None, 20, "a")}


@pytest.mark.parametrize("most_keys", [1000, 0])
def test_prefilters_previous_loads_once_and_removes_duplicates(
    spark, store, monkeypatch, scans, most_keys
):
    monkeypatch.setattr(sieve, "_MOST_KEYS", most_keys)
    log = StoredLog(store, MESSAGE_EXPORT)
    log.add_rows(
        make_dataframe(spark, TABLES["message_actions"], EDGE_CASE_MESSAGES), "a"
    )
    existing_rows = stored_messages(log)
    scratch_mtimes = get_file_mtimes(
        shared_dir := Path(shared_folder(spark).path.removeprefix("file:")), "*.parquet"
    )
    scans.clear()

    resent_rows = [*EDGE_CASE_MESSAGES, *[message_row(None, 2, None)] * 2]
    log.add_rows(make_dataframe(spark, TABLES["message_actions"], resent_rows), "b")
    # Four scans of the new load (prior attempt check, dates, prefilter, shuffle) and one to filter
    # the previous load. Without a prefilter, the previous load is counted and shuffled instead.
    assert scans["store/message_log"] == 5
    assert stored_messages(log) == existing_rows | {(None, 2, None, "b")}

    log.add_rows(
        make_dataframe(spark, TABLES["message_actions"], [message_row(3, 4)]), "c"
    )
    assert stored_messages(log) == existing_rows | {
        (None, 2, None, "b"),
        (3, 4, 20, "c"),
    }
    assert get_file_mtimes(shared_dir, "*.parquet") == scratch_mtimes
