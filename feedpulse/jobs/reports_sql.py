"""DuckDB reference queries for :mod:`feedpulse.jobs.reports` at the default clock."""

from feedpulse.plans.daily_sql import APP_SCORECARD, FEED_DAILY_KPIS
from feedpulse.plans.reports_sql import LATEST_ALERTS, REPORT_DAY_AUDIENCE_SPLIT


def _round_sql(expression: str, scale: int = 100) -> str:
    return f"(round_even(({expression}) * {scale}, 0) / {scale} + 0e0)"


FEED_REPORT = f"""
    SELECT date, dau, likes, views, ctr, CASE WHEN date = '2024-01-20' THEN concat_ws(chr(10),
        '<b>Feed report for ' || date || '</b>', 'DAU: ' || dau, 'Likes: ' || likes,
        'Views: ' || views, 'CTR: ' || coalesce(printf('%.3f', {_round_sql("ctr", 1000)}), 'n/a'))
        END AS message
    FROM ({FEED_DAILY_KPIS}) WHERE date BETWEEN '2024-01-14' AND '2024-01-20'"""

APP_REPORT = f"""
    WITH metrics AS (
        SELECT unnest(['dau', 'new_users', 'new_users_ads', 'new_users_organic']) AS metric,
               0 AS absent
        UNION ALL SELECT unnest(['ctr', 'views', 'likes', 'uniq_posts', 'messages']), NULL),
    days AS (
        SELECT metric, coalesce(max(value) FILTER (date = '2024-01-20'), absent) AS reported,
               max(value) FILTER (date = '2024-01-19') AS day_before,
               max(value) FILTER (date = '2024-01-13') AS week_before
        FROM metrics LEFT JOIN ({APP_SCORECARD}) USING (metric) GROUP BY metric, absent)
    SELECT DATE '2024-01-20' AS date, metric, reported AS value,
           {_round_sql("reported * 100 / nullif(day_before, 0) - 100")} AS pct_1d,
           {_round_sql("reported * 100 / nullif(week_before, 0) - 100")} AS pct_7d
    FROM days
    UNION ALL SELECT DATE '2024-01-20', metric, value, NULL, NULL FROM ({REPORT_DAY_AUDIENCE_SPLIT})"""

ANOMALY_ALERTS = f"""
    SELECT *, concat_ws(chr(10), '<b>Anomaly in ' || metric || '</b>',
        'Value: ' || printf(if(metric = 'ctr', '%.2f', '%.0f'), {_round_sql("value")}),
        'Deviation from the previous bucket: '
            || coalesce(printf(if(deviation_pct > 0, '+%.2f%%', '%.2f%%'), deviation_pct), 'n/a'),
        'Bucket: ' || ts) AS message
    FROM (SELECT * REPLACE ({_round_sql("deviation_pct")} AS deviation_pct) FROM ({LATEST_ALERTS}))"""
