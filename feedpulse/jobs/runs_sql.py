"""DuckDB reference query for the output of :mod:`feedpulse.jobs.runs` at the default clock."""

from feedpulse.jobs.mart_sql import DAILY_DIMENSION_MART
from feedpulse.jobs.reports_sql import ANOMALY_ALERTS, APP_REPORT, FEED_REPORT

SCHEDULED_RUNS = f"""
    SELECT 'daily_dimension_mart' AS job, count(*) AS stored_rows, 0 AS outbox_messages
    FROM ({DAILY_DIMENSION_MART})
    UNION ALL SELECT 'feed_report', count(*), count(message) FROM ({FEED_REPORT})
    UNION ALL SELECT 'app_report', count(*), 1 FROM ({APP_REPORT})
    UNION ALL SELECT 'anomaly_alerts', count(*), count(*) FROM ({ANOMALY_ALERTS})"""
