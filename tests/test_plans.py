"""Tests for the physical plan properties that determine query performance on large tables."""

import re

import pytest

from feedpulse import catalog
from feedpulse.functions.times import to_event_date
from feedpulse.operators.skew import ROWS_PER_TASK_SETTING, HotKeys, summary_join
from feedpulse.plans.reports import build_feed_trend
from feedpulse.sources.tables import read_feed, read_table
from tests.support import assert_same_rows, at, collect_sorted_rows

# Expected shuffle count for each skew-aware query when there are no hot keys.
SHUFFLES_WITHOUT_SKEW = {
    "iqr_bands": 1,
    "anomaly_consensus": 1,
    "latest_bucket": 1,
    "period_over_period": 1,
    "seasonal_anomalies": 1,
    "robust_baselines": 1,
    "profile_history": 1,
    "like_attribution": 1,
    "post_performance": 2,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def unskewed(spark):
    """Return a session in which no key counts as hot and automatic broadcast joins are disabled."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, str(10**9))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", SHUFFLES_WITHOUT_SKEW)
def test_shuffle_count_without_skew(spark, unskewed, awkward, plan_of, name):
    query = catalog.queries()[name]
    unskewed_df = query(unskewed, awkward)
    assert count("Exchange", plan_of(unskewed_df)) == SHUFFLES_WITHOUT_SKEW[name]
    assert_same_rows(
        collect_sorted_rows(unskewed_df), collect_sorted_rows(query(spark, awkward))
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("user_daily_activity", 2),
        ("slice_by_os", 3),
        ("audience_overlap", 2),
        ("app_scorecard", 4),
        ("app_chart_series", 4),
        ("app_sessions", 2),
        ("alert_chart_series", 2),
        ("engagement_cube", 1),
        ("local_day_kpis", 2),
        ("service_outages", 2),
        ("segment_anomaly_alerts", 1),
    ],
)
def test_plan_shares_scans_and_avoids_unscalable_operators(
    unskewed, awkward, plan_of, name, scans
):
    plan = plan_of(catalog.queries()[name](unskewed, awkward))
    assert count("Scan parquet", plan) == scans
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Broadcast|Python", plan)


def test_unused_columns_are_pruned(unskewed, awkward, plan_of):
    plan = plan_of(catalog.queries()["app_dau"](unskewed, awkward))
    read_schemas = set(re.findall("ReadSchema: (.*)", plan))
    assert read_schemas == {"struct<user_id:bigint,time:timestamp_ntz>"}


def test_top_posts_applies_window_group_limit_before_shuffle(
    unskewed, awkward, plan_of
):
    assert "10, Partial" in plan_of(
        catalog.queries()["top_posts_daily"](unskewed, awkward)
    )


def test_date_partitioned_log_uses_partition_pruning(spark, awkward, tmp_path, plan_of):
    recent_df = read_feed(spark, awkward).where("day(time) = 20")
    dated_df = recent_df.select(
        "*", to_event_date(), to_event_date("loaded_at").alias("load_date")
    )
    dated_df.write.partitionBy("date", "load_date").parquet(
        str(tmp_path / "feed_actions.parquet")
    )
    trend_plan = plan_of(build_feed_trend(spark, tmp_path))
    assert re.search(
        r"PartitionFilters: .*>= 2024-01-14\).*<= 2024-01-20\)", trend_plan
    )
    incremental_plan = plan_of(
        read_table(spark, tmp_path, "feed_actions", loaded_since=at("21 10:00"))
    )
    assert re.search(
        r"PartitionFilters: .*load_date#\d+ >= 2024-01-21", incremental_plan
    )


def test_latest_bucket_applies_window_group_limit_before_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(catalog.queries()["latest_bucket"](spark, awkward))
    assert plan.index("2, Partial") < plan.index(") Exchange")


def test_salt_count_scales_with_rows_per_hot_key(spark):
    # There are 1,500 keys with 40 rows each, one with 20,000 rows, and one key that is not hot.
    facts_df = spark.range(80_001).selectExpr(
        "id", "IF(id < 20000, -1, id DIV 40 - 500) AS key"
    )
    lookup_df = spark.range(-1, 1501).toDF("key")
    hot_keys = HotKeys.measure(facts_df, ["key"])
    replica_counts = dict(
        collect_sorted_rows(hot_keys.replicate(lookup_df).groupBy("key").count())
    )
    assert replica_counts == {-1: 1024, **dict.fromkeys(range(1500), 2), 1500: 1}
    assert hot_keys.join(facts_df, lookup_df).count() == 80_001
    assert [df.count() for df in hot_keys.separate(facts_df)] == [1, 80_000]


@pytest.mark.parametrize(("rows_per_task", "is_broadcast"), [(10, True), (9, False)])
def test_summary_join_broadcasts_only_small_summaries(
    spark, plan_of, rows_per_task, is_broadcast
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, str(rows_per_task))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = session.range(400).selectExpr("id", "id % 10 AS day")
    joined_df = summary_join(facts_df, facts_df.groupBy("day").count(), ["day"])
    plan = plan_of(joined_df)
    assert ("BroadcastHashJoin" in plan, "_salt" in plan) == (
        is_broadcast,
        not is_broadcast,
    )
    assert collect_sorted_rows(joined_df) == sorted((n % 10, n, 40) for n in range(400))


def test_salting_supports_complex_types_and_quoted_column_names(spark):
    complex_exprs = [
        "map('a', id) AS tags",
        "array(struct(map(id, 1))) AS `a.b```",
        "parse_json('1') AS v",
    ]
    facts_df = spark.range(400).selectExpr("0 AS key", *complex_exprs)
    hot_keys = HotKeys.measure(facts_df, ["key"])
    assert hot_keys.scatter(facts_df).select("_salt").distinct().count() == 16
    assert hot_keys.join(facts_df, facts_df.select("key").distinct()).count() == 400
