"""Tests that task size, driver memory use and shuffles stay bounded as the tables grow."""

import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from feedpulse import catalog
from feedpulse.jobs.store import StoredLog
from feedpulse.operators.sieve import bloom_prefilter
from feedpulse.operators.skew import (
    ROWS_PER_PARTITION_SETTING,
    ROWS_PER_TASK_SETTING,
    apply_with_skew_split,
)
from feedpulse.sinks.erased import ErasedUsers
from feedpulse.sources.exports import FEED_EXPORT
from feedpulse.sources.schemas import TABLES
from feedpulse.storage import Folder
from feedpulse.streaming.feed import TrendingPosts
from feedpulse.streaming.late_rows import LateRowRecovery
from feedpulse.streaming.silence import SilenceAlerts
from tests.live import StreamJobHarness
from tests.support import (
    at,
    feed_row,
    make_dataframe,
    collect_sorted_rows,
    write_tables,
)

# Queries that group and sort each key's rows within one task.
KEYED_QUERIES = (
    "incident_scores",
    "like_attribution",
    "period_over_period",
    "seasonal_anomalies",
    "detector_backtest",
    "anomaly_consensus",
    "centered_smoothing",
    "iqr_bands",
    "metric_level_shifts",
    "previous_bucket_deviation",
    "rolling_mean_std",
    "rolling_quartiles",
    "sigma_bands",
    "post_performance",
)


@pytest.fixture
def plain(spark):
    """Return a session whose skew threshold is too high for any key to count as hot."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, str(10**9))
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def writes(monkeypatch, plan_of) -> list[tuple[str, str, int]]:
    """Record the path, query plan and per-task concurrent writer limit of each Parquet write."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        max_writers = int(
            writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        recorded_writes.append((path, plan_of(writer._df), max_writers))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


def test_partition_size_stays_bounded_as_row_count_grows(plain):
    plain.conf.set(ROWS_PER_PARTITION_SETTING, "1000")
    for row_count in (10_000, 100_000):
        df = plain.range(row_count).selectExpr("id DIV 2 AS key")
        partition_ids_df = apply_with_skew_split(
            df, ["key"], lambda split_df, _: split_df.selectExpr("spark_partition_id()")
        )
        partition_sizes = Counter(collect_sorted_rows(partition_ids_df))
        assert (
            partition_sizes.total() == row_count
            and max(partition_sizes.values()) < 1500
        )


@pytest.mark.parametrize("name", KEYED_QUERIES)
def test_keyed_query_partition_count_scales_with_row_count(
    plain, tmp_path, writes, plan_of, name
):
    times = [at("10 00:00") + n * timedelta(hours=8) for n in range(40)]
    metric_rows = [(n % 2, "views", time, float(n)) for n, time in enumerate(times)]
    feed_rows = [feed_row(n, time, post_id=n) for n, time in enumerate(times)]
    tables = write_tables(tmp_path, metric_points=metric_rows, feed_actions=feed_rows)
    plain.conf.set(ROWS_PER_PARTITION_SETTING, "1")
    plans = [
        plan_of(catalog.queries()[name](plain, tables)),
        *(plan for _, plan, _ in writes),
    ]
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", "".join(plans)
    )
    assert partition_counts and min(map(int, partition_counts)) >= 40


def test_trending_posts_retains_state_only_for_open_windows(narrow, tmp_path):
    harness = StreamJobHarness(narrow, TrendingPosts, tmp_path)
    times = ["20 08:00", "20 10:44", "20 10:45", "20 10:46", "20 12:00"]
    assert harness.deliver(feed_actions=[feed_row(1, at(time)) for time in times]) == []
    assert collect_sorted_rows(harness.new_job().open_after(0).select("views")) == [
        (1,),
        (2,),
    ]
    published_rows = harness.rows("*")
    # A late-arriving file must not republish a closed window.
    harness.deliver(feed_actions=[feed_row(1, at("20 10:30"), post_id=2)], crash=True)
    assert len(published_rows) == 8 and harness.rows("*") == published_rows


@pytest.mark.parametrize("job", [LateRowRecovery, SilenceAlerts])
def test_replay_uses_concurrent_writers_to_avoid_sorting(narrow, tmp_path, writes, job):
    job(narrow).replay(
        write_tables(tmp_path, feed_actions=[feed_row(1, at("20 10:00"))]), 1
    )
    writer_limits = [
        max_writers for path, _, max_writers in writes if "/landing/" in path
    ]
    assert writer_limits and min(writer_limits) > 3


def test_filters_thousands_of_erased_users_without_shuffle(plain, plan_of):
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    erased_users = ErasedUsers(plain.range(5000).toDF("user_id"))
    messages_df = plain.range(4998, 5002).selectExpr(
        "id AS user_id", "9999 - id * 2 AS receiver_id"
    )
    assert "hashpartitioning" not in plan_of(
        filtered_df := erased_users.cleared(messages_df)
    )
    assert collect_sorted_rows(filtered_df) == [(5000, -1), (5001, -3)]


def test_stored_log_shuffles_initial_load_once_and_deduplicates(
    plain, tmp_path, writes
):
    rows = [feed_row(n % 3 or None, at("20 10:00")) for n in range(6)] + [
        feed_row(1, None)
    ]
    log = StoredLog(Folder(plain, str(tmp_path)), FEED_EXPORT)
    log.add_rows(make_dataframe(plain, TABLES["feed_actions"], rows), "first")
    assert len(re.findall(r"\) Exchange", "".join(plan for _, plan, _ in writes))) == 1
    resent_rows = [*rows, feed_row(7, at("20 10:00"))]
    log.add_rows(make_dataframe(plain, TABLES["feed_actions"], resent_rows), "second")
    stored_rows = collect_sorted_rows(log.events.read().select("user_id", "load"))
    assert stored_rows == [
        (None, "first"),
        (1, "first"),
        (1, "first"),
        (2, "first"),
        (7, "second"),
    ]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000).selectExpr(
        "nullif(id, 0) AS id", "string(nullif(id % 7, 0)) AS tag"
    )
    keys_df = df.where("id IS NULL OR id % 10 = 0")
    candidate_rows = set(
        collect_sorted_rows(bloom_prefilter(df, keys_df, ["id", "tag"]))
    )
    assert (
        candidate_rows >= set(collect_sorted_rows(keys_df))
        and len(candidate_rows) < 5100
    )
