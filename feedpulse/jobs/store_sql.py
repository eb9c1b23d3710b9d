"""DuckDB SQL equivalent of :mod:`feedpulse.jobs.store`."""

from feedpulse.jobs.ingest_sql import INGEST_FEED_LOG
from feedpulse.jobs.mart_sql import DAILY_DIMENSION_MART
from feedpulse.jobs.reports_sql import ANOMALY_ALERTS, APP_REPORT, FEED_REPORT
from feedpulse.operators.bands_sql import unpivot_cte
from feedpulse.streaming.ingest_sql import STREAM_INGEST_MESSAGE_LOG

_REPORT_METRICS = f"""
    (WITH {unpivot_cte(DAILY_DIMENSION_MART, "event_date, dimension, dimension_value")}
     SELECT 'daily_dimension_mart' AS job, event_date AS date, * EXCLUDE (event_date) FROM series)
    UNION ALL (WITH {unpivot_cte(f"SELECT * EXCLUDE (message) FROM ({FEED_REPORT})", "date")}
               SELECT 'feed_report', date, NULL, NULL, metric, value FROM series)
    UNION ALL SELECT 'app_report', date, NULL, NULL, metric, value FROM ({APP_REPORT})
    UNION ALL SELECT 'anomaly_alerts', ts::DATE, NULL, NULL, metric, value FROM ({ANOMALY_ALERTS})
"""


def _build_compaction_cte(log_name: str, ingest_query: str) -> str:
    return f"""{log_name}_events_once AS MATERIALIZED (
        SELECT *, NULL::TIMESTAMP AS loaded_at FROM (
            SELECT * EXCLUDE (loaded_at) FROM {log_name}_actions
            UNION SELECT * EXCLUDE (line_id, status) FROM ({ingest_query}) WHERE status = 'ok'))"""


REPORTS_FROM_EXPORTS = f"""
    WITH {_build_compaction_cte("feed", INGEST_FEED_LOG)}, {_build_compaction_cte("message", STREAM_INGEST_MESSAGE_LOG)}
    FROM (WITH feed_actions AS (FROM feed_events_once),
               message_actions AS (FROM message_events_once)
          FROM ({_REPORT_METRICS}))"""
