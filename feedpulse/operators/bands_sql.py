"""DuckDB CTEs and SQL fragments for metric series and anomaly detection, shared by the queries."""

from feedpulse.operators.activity_sql import CTR, LIKE_COUNT, VIEW_COUNT

READINGS_CTE = """series AS (
    SELECT DISTINCT app_id, metric, ts, CASE WHEN isfinite(value) THEN value END AS value
    FROM metric_points)"""


def bucket_metrics_sql(condition: str = "true") -> str:
    """Build a query for the six alert metrics per 15-minute bucket, filtered by ``condition``."""
    filter_and_group = f"WHERE user_id IS NOT NULL AND {condition} GROUP BY ALL"
    return f"""
        SELECT ts, active_users_feed, active_users_mess, views, likes, ctr, messages
        FROM (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, {CTR} AS ctr,
                     count(DISTINCT user_id) AS active_users_feed,
                     {VIEW_COUNT} AS views, {LIKE_COUNT} AS likes
              FROM feed_actions {filter_and_group})
        JOIN (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts,
                     count(DISTINCT user_id) AS active_users_mess, count(*) AS messages
              FROM message_actions {filter_and_group}) USING (ts)"""


def unpivot_cte(query: str, keys: str = "ts") -> str:
    """Build the ``series`` CTE by unpivoting non-key columns into ``metric`` and ``value``."""
    return f"""series AS (
        SELECT * FROM (SELECT {keys}, COLUMNS(* EXCLUDE ({keys}))::DOUBLE FROM ({query}))
        UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE ({keys})))))"""


def judged(
    keys: str = "app_id, metric",
    *,
    centred: bool = False,
    length: str = "CASE WHEN metric = 'ctr' THEN 6 ELSE 5 END",
    multiplier: str = "3",
    source: str = "series",
) -> str:
    """Build the ``judged`` CTE, which adds statistics, bands and anomaly flags to ``source``."""
    lookahead = "(size - 1) // 2" if centred else "0"
    return f"""statistics AS (
        SELECT *, count(value) OVER recent = size AS complete,
               CASE WHEN complete
                   THEN list_aggregate(list(value) OVER recent, 'quantile_cont', 0.25)
               END AS q25,
               CASE WHEN complete
                   THEN list_aggregate(list(value) OVER recent, 'quantile_cont', 0.75)
               END AS q75,
               CASE WHEN complete THEN avg(value) OVER recent END AS mean,
               CASE WHEN complete THEN stddev_samp(value) OVER recent END AS std,
               lag(ts) OVER recent AS previous_ts, lag(value) OVER recent AS previous_value
        FROM (SELECT *, {length} AS size FROM {source})
        WINDOW recent AS (PARTITION BY {keys} ORDER BY ts ROWS size - 1 PRECEDING)),
    bands AS (
        SELECT *, q75 - q25 AS iqr, 100 - value * 100 / nullif(previous_value, 0) AS deviation_pct,
               avg(value) OVER around AS smoothed,
               avg(q25 - {multiplier} * (q75 - q25)) OVER around AS iqr_low,
               avg(q75 + {multiplier} * (q75 - q25)) OVER around AS iqr_up,
               avg(mean - {multiplier} * std) OVER around AS sigma_low,
               avg(mean + {multiplier} * std) OVER around AS sigma_up
        FROM statistics
        WINDOW around AS (
            PARTITION BY {keys} ORDER BY ts
            ROWS BETWEEN size // 2 PRECEDING AND {lookahead} FOLLOWING)),
    judged AS (
        SELECT *, coalesce(value < iqr_low - 1e-9 OR value > iqr_up + 1e-9, false) AS iqr_flag,
               coalesce(value < sigma_low - 1e-9 OR value > sigma_up + 1e-9, false) AS sigma_flag,
               iqr_flag AND sigma_flag AS is_alert
        FROM bands)"""
