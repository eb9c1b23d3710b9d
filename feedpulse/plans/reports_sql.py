"""DuckDB reference queries for :mod:`feedpulse.plans.reports` chart data at the default clock."""

from feedpulse.operators.bands_sql import bucket_metrics_sql, judged, unpivot_cte
from feedpulse.plans.audience_sql import AUDIENCE_OVERLAP
from feedpulse.plans.daily_sql import APP_DAILY_METRICS, APP_SCORECARD, FEED_DAILY_KPIS

FEED_CHART_SERIES = f"""WITH {unpivot_cte(FEED_DAILY_KPIS, "date")}
    SELECT metric AS panel, metric AS series, date::VARCHAR AS x, value AS y
    FROM series WHERE date BETWEEN '2024-01-14' AND '2024-01-20' AND metric != 'uniq_posts'"""

REPORT_DAY_AUDIENCE_SPLIT = f"""
    SELECT unnest(['feed_only', 'messenger_only', 'both_services']) AS metric,
           unnest([coalesce(sum(feed_only), 0), coalesce(sum(messenger_only), 0),
                   coalesce(sum(both_services), 0)])::DOUBLE AS value
    FROM ({AUDIENCE_OVERLAP}) WHERE date = '2024-01-20'"""

APP_CHART_SERIES = f"""
    SELECT if(metric IN ('likes', 'views'), 'likes_views', metric) AS panel, metric AS series,
           date::VARCHAR AS x, value AS y
    FROM ({APP_SCORECARD})
    WHERE date BETWEEN '2024-01-13' AND '2024-01-20' AND metric != 'new_users'
      AND CASE WHEN metric = 'dau' THEN true WHEN metric LIKE 'new%' THEN value > 0
               ELSE date IN (SELECT date FROM ({APP_DAILY_METRICS})) END
    UNION ALL SELECT 'overlap', 'overlap', metric, value FROM ({REPORT_DAY_AUDIENCE_SPLIT})"""

_LOOKBACK_CTE = unpivot_cte(
    bucket_metrics_sql("time >= '2024-01-20' AND time < '2024-01-21 14:00:00'")
)

LATEST_ALERTS = f"""WITH {_LOOKBACK_CTE}, {judged("metric")}
    SELECT ts, metric, value, deviation_pct FROM judged QUALIFY ts = max(ts) OVER () AND is_alert"""

ALERT_CHART_SERIES = f"""
    SELECT * FROM (WITH {_LOOKBACK_CTE}, {judged("metric", centred=True)}
                   SELECT metric, ts, value, iqr_low, iqr_up, sigma_low, sigma_up FROM judged)
    SEMI JOIN ({LATEST_ALERTS}) USING (metric)"""
