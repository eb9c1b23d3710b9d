"""DuckDB SQL equivalents of the final results of :mod:`feedpulse.streaming.alerts`."""

from feedpulse.operators.activity_sql import ACTIVITY_CTE, ON_TIME_CONDITION
from feedpulse.operators.bands_sql import (
    READINGS_CTE,
    bucket_metrics_sql,
    judged,
    unpivot_cte,
)

STREAM_INTRADAY_METRICS = f"""WITH {ACTIVITY_CTE}
    SELECT * FROM ({bucket_metrics_sql(ON_TIME_CONDITION)})
    WHERE ts + INTERVAL 45 MINUTE <= (SELECT max(time) FROM activity WHERE {ON_TIME_CONDITION})"""

STREAM_ANOMALY_ALERTS = f"""WITH {unpivot_cte(STREAM_INTRADAY_METRICS)}, {judged("metric")}
    SELECT ts, metric, value, deviation_pct FROM judged WHERE is_alert"""

STREAM_SERIES_ALERTS = f"""WITH {READINGS_CTE}, {judged()}
    SELECT app_id, metric, ts, value, iqr_low, iqr_up, sigma_low, sigma_up
    FROM judged WHERE is_alert"""
