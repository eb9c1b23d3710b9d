"""Tests of query invariants that must hold for any input, without reimplementing the queries."""

import duckdb
import pytest

from feedpulse import catalog
from feedpulse.sources.schemas import TABLES
from feedpulse.sources.tables import read_table
from tests.support import assert_same_rows, collect_sorted_rows


def equal_totals(measures: str, group_by: str, scope: str = "1") -> str:
    totals_sql = f"SELECT {scope} AS scope, {group_by}, [{measures}] AS sums FROM result GROUP BY ALL"
    return f"NOT EXISTS (SELECT 1 FROM ({totals_sql}) GROUP BY scope HAVING count(DISTINCT sums) > 1)"


def has_reading(days_ago: int) -> str:
    lag_condition = f"point.ts = result.ts - INTERVAL {days_ago} DAY"
    return f"EXISTS (SELECT 1 FROM metric_points point WHERE {SAME_SERIES} AND {lag_condition})"


AUDIENCE_SPLIT_SUM = "feed_only + messenger_only + both_services"
SAME_SERIES = """point.app_id IS NOT DISTINCT FROM result.app_id
    AND point.metric IS NOT DISTINCT FROM result.metric"""

# SQL predicates, keyed by query name, that must not be false for any result row.
INVARIANTS = {
    "activation_funnel": "new_users >= viewed AND viewed >= liked AND liked >= messaged",
    "alert_chart_series": """ts < max(ts) OVER (PARTITION BY metric) OR
        value NOT BETWEEN iqr_low AND iqr_up AND value NOT BETWEEN sigma_low AND sigma_up""",
    "app_sessions": "start_time > lag(end_time) OVER (PARTITION BY user_id ORDER BY start_time)",
    "approx_audience_overlap": f"{AUDIENCE_SPLIT_SUM} = users",
    "approx_load_delays": "p50 <= p95 AND p95 <= p99",
    "audience_overlap": f"{AUDIENCE_SPLIT_SUM} = dau",
    "conversation_pairs": """sum(a_to_b + b_to_a) OVER () =
        (SELECT count(*) FROM message_actions WHERE user_id != receiver_id)""",
    "daily_dimension_mart": equal_totals(
        "sum(views), sum(likes), sum(users_sent)", "dimension"
    ),
    "engagement_cube": equal_totals("sum(views), sum(likes)", "sliced_by", "date"),
    "feed_log_compaction": "sum(copies) OVER () = (SELECT count(*) FROM feed_actions)",
    "first_seen_merge": """start_date IS NOT DISTINCT FROM (
        SELECT min(time)::DATE FROM feed_actions log
        WHERE log.user_id = result.user_id AND log.source IS NOT DISTINCT FROM result.source)""",
    "iqr_bands": "NOT is_alert OR count(DISTINCT value) OVER (PARTITION BY app_id, metric) > 1",
    "late_row_restatement": "final_value >= reported_value",
    "local_day_kpis": equal_totals(
        "sum(views), sum(likes), sum(messages)", "time_zone"
    ),
    "mart_deduplicate": "sum(copies) OVER () = (SELECT count(*) FROM mart_history)",
    "messenger_cores": "core BETWEEN 1 AND contacts",
    "messenger_influence": "score > 0 AND abs(sum(score) OVER () - 1) < 1e-9",
    "messenger_triangles": "sum(triangles) OVER () % 3 = 0",
    "period_over_period": f"""(pct_1d IS NULL OR {has_reading(1)})
        AND (pct_7d IS NULL OR {has_reading(7)})""",
    "profile_history": """valid_to IS NOT DISTINCT FROM
        lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from)""",
    "retention_cohorts": "day_number > 0 OR retention = 1",
    "robust_baselines": f"""std IS NULL OR kept <= (
        SELECT count(*) FROM (SELECT DISTINCT * FROM metric_points) point
        WHERE {SAME_SERIES} AND hour(point.ts) = result.hour_of_day
            AND abs(point.value - result.mean) <= 3 * result.std + 2e-9)""",
    "rolling_active_users": "dau <= wau AND wau <= mau",
    "sigma_bands": """std = 0 AND NOT is_alert
        OR count(DISTINCT value) OVER (PARTITION BY app_id, metric) > 1""",
    "stream_daily_audience": f"{AUDIENCE_SPLIT_SUM} = dau",
    "stream_feed_slices": equal_totals(
        "sum(events), sum(likes)", "dimension", "event_date"
    ),
    "user_erasure": """removed + remaining = CASE table_name
        WHEN 'feed' THEN
            (SELECT count(*) FROM feed_actions WHERE time::DATE IS NOT DISTINCT FROM result.date)
        WHEN 'message' THEN
            (SELECT count(*) FROM message_actions WHERE time::DATE IS NOT DISTINCT FROM result.date)
        END""",
    "weekly_user_flows": """retained_users + lost_users =
        lag(active_users, 1, 0) OVER (ORDER BY week_start)""",
}


@pytest.mark.parametrize("name", INVARIANTS)
def test_no_row_violates_invariant(result_of, tables, name):
    with duckdb.connect() as connection:
        connection.register("result", result_of(name, tables))
        for table in TABLES:
            connection.read_parquet(f"{tables}/{table}.parquet").create_view(table)
        evaluated = connection.sql(
            f"SELECT *, {INVARIANTS[name]} AS holds FROM result"
        ).to_arrow_table()
    assert [row for row in evaluated.to_pylist() if row["holds"] is False] == []


@pytest.mark.parametrize("name", ["anomaly_consensus", "seasonal_anomalies"])
def test_anomaly_detection_has_no_lookahead(spark, tables, name):
    query = catalog.queries()[name]
    before_cutoff = "ts < TIMESTAMP_NTZ '2024-01-17 07:00'"
    truncated = {
        "metric_points": read_table(spark, tables, "metric_points").where(before_cutoff)
    }
    assert_same_rows(
        collect_sorted_rows(query(spark, truncated)),
        collect_sorted_rows(query(spark, tables).where(before_cutoff)),
    )


def test_connected_components_ignore_message_direction_and_duplicates(
    spark, result_of, tables
):
    name = "messenger_components"
    messages_df = read_table(spark, tables, "message_actions")
    reversed_df = messages_df.withColumns(
        {"user_id": messages_df.receiver_id, "receiver_id": messages_df.user_id}
    )
    actual_df = catalog.queries()[name](
        spark, {"message_actions": reversed_df.union(reversed_df)}
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        result_of(name, tables)
    )
