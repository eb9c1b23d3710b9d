"""Per-user merge-on-read tables store loads as small deltas, and merge and join without a shuffle."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedpulse.jobs.directory import UserDirectory
from feedpulse.plans.users import user_activity, user_activity_enriched
from feedpulse.plans.users_sql import USER_ACTIVITY_ENRICHED
from feedpulse.sinks import merged
from feedpulse.sinks.merged import MergeOnReadTable
from feedpulse.sinks.snapshots import SnapshotTable
from feedpulse.sources.tables import split_into_loads, read_feed
from feedpulse.storage import Folder
from tests.support import assert_matches_sql, at, get_file_mtimes, collect_sorted_rows

COLUMNS = {"user_id": "bigint", "level": "bigint"}


def make_max_level_table(spark, path) -> MergeOnReadTable:
    def merge(df):
        return df.groupBy("user_id").agg(F.max("level").alias("level"))

    return MergeOnReadTable(Folder(spark, str(path)), COLUMNS, merge)


def levels(spark, num_users: int, level: int):
    return spark.range(num_users).selectExpr("id AS user_id", f"{level}L AS level")


def test_incremental_load_writes_delta_proportional_to_changed_users(spark, tmp_path):
    def make_feed_df(id_step: int, day: int):
        time_expr = (
            f"TIMESTAMP_NTZ '2024-01-{day}' + INTERVAL 1 SECOND * pmod(hash(id), 86400)"
        )
        profile_exprs = (
            "0 AS gender",
            f"{day} AS age",
            "'iOS' AS os",
            "'ads' AS source",
        )
        df = spark.range(0, 200_000, id_step).selectExpr(
            "id AS user_id", f"{time_expr} AS time"
        )
        return df.selectExpr("*", *profile_exprs, "time AS loaded_at")

    incremental, rebuilt = (
        UserDirectory(Folder(spark, str(tmp_path / name))) for name in "ab"
    )
    incremental.merge(make_feed_df(1, 10))
    base_files = get_file_mtimes(tmp_path, "*.parquet")
    incremental.merge(make_feed_df(100, 11))
    current_files = get_file_mtimes(tmp_path, "*.parquet")
    assert base_files.items() <= current_files.items()
    delta_files = current_files.keys() - base_files.keys()
    assert sum(pq.read_metadata(file).num_rows for file in delta_files) == 2000
    delta_bytes, base_bytes = (
        sum(file.stat().st_size for file in files)
        for files in (delta_files, base_files)
    )
    assert delta_bytes < 0.02 * base_bytes
    rebuilt.merge(make_feed_df(1, 10).union(make_feed_df(100, 11)))
    assert (
        incremental.read().count() == 202_000
        and incremental.read().exceptAll(rebuilt.read()).isEmpty()
    )


def test_deltas_are_compacted_at_count_or_size_threshold(narrow, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "MOST_DELTAS", 3)
    monkeypatch.setattr(merged, "ROWS_PER_BUCKET", 100)
    expected, part_size_history = {}, []
    for level, num_users in enumerate([100, 1, 0, 2, 90, 80, 5, 1000]):
        (table := make_max_level_table(narrow, tmp_path)).add(
            levels(narrow, num_users, level)
        )
        expected |= dict.fromkeys(range(num_users), level)
        assert dict(collect_sorted_rows(table.read())) == expected
        part_size_history.append(list(table.part_sizes().values()))
    assert part_size_history[2:4] == [[0, 100, 1, 0], [100, 2]]
    assert part_size_history[5:] == [[100, 2, 90, 80], [100, 5], [100, 1000]]
    # The table has outgrown its four buckets and been rebucketed.
    assert len(list(tmp_path.glob("00000004/part=1/*.parquet"))) == 16


def test_uncommitted_delta_is_never_visible(narrow, tmp_path, monkeypatch):
    def fail_on_commit_marker(folder):
        if folder.path.endswith("_3"):
            raise ConnectionError
        return original_touch(folder)

    original_touch = Folder.touch
    make_max_level_table(narrow, tmp_path).add(levels(narrow, 2, 1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "touch", fail_on_commit_marker)
        make_max_level_table(narrow, tmp_path).add(levels(narrow, 3, 9))
    table = make_max_level_table(narrow, tmp_path)
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 1)]
    table.add(levels(narrow, 1, 2))
    table.compact()
    assert collect_sorted_rows(table.read()) == [
        (0, 2),
        (1, 1),
    ] and table.part_sizes() == {0: 2}


def test_migrates_snapshot_table_and_recreates_missing_catalog_entry(narrow, tmp_path):
    SnapshotTable(Folder(narrow, str(tmp_path)), COLUMNS).replace(levels(narrow, 2, 1))
    make_max_level_table(narrow, tmp_path).add(levels(narrow, 1, 2))
    for row in narrow.sql("SHOW TABLES LIKE 'merged_*'").collect():
        narrow.sql(f"DROP TABLE {row.tableName}")
    assert collect_sorted_rows(make_max_level_table(narrow, tmp_path).read()) == [
        (0, 2),
        (1, 1),
    ]


def test_stored_profiles_merge_and_join_without_an_exchange(
    spark, awkward, tmp_path, capsys
):
    def count_exchanges(df) -> int:
        df.explain("formatted")
        return len(
            re.findall(r"^\(\d+\) \w*Exchange\b", capsys.readouterr().out, re.MULTILINE)
        )

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    directory = UserDirectory(Folder(session, str(tmp_path)))
    for load_df in split_into_loads(
        read_feed(session, awkward), "loaded_at", [at("20 00:00")]
    ):
        directory.merge(load_df)
    enriched_df = user_activity_enriched(
        session, awkward, profiles=directory.profiles()
    )
    assert (
        count_exchanges(directory.profiles())
        == count_exchanges(directory.starts())
        == 0
    )
    assert (
        count_exchanges(enriched_df)
        == count_exchanges(user_activity(session, awkward)) + 1
    )
    assert_matches_sql(enriched_df, USER_ACTIVITY_ENRICHED, awkward)
    for file in get_file_mtimes(tmp_path / "user_directory", "*.parquet"):
        user_ids = pq.ParquetFile(file).read()["user_id"].to_pylist()
        assert user_ids == sorted(user_ids)
