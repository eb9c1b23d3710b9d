"""DuckDB reference query for :mod:`feedpulse.jobs.schedule`."""

from datetime import datetime

from feedpulse.clock import BUCKET_INTERVAL
from feedpulse.operators.bands_sql import bucket_metrics_sql, judged, unpivot_cte

_METRICS_AS_OF_RUN = " UNION ALL ".join(
    f"SELECT TIMESTAMP '{run_at}' AS run_at, * FROM ({bucket_metrics_sql(as_of_filter)})"
    for run_at in (datetime(2024, 1, 21, 11) + n * BUCKET_INTERVAL for n in range(13))
    for as_of_filter in [
        f"time >= '2024-01-20' AND time < '{run_at}' AND loaded_at < '{run_at}'"
    ]
)

ALERT_SCHEDULE = f"""
    WITH {unpivot_cte(_METRICS_AS_OF_RUN, "run_at, ts")}, {judged("run_at, metric")}
    SELECT run_at, metric, ts, value, is_alert,
           is_alert AND run_at = min(run_at) OVER (PARTITION BY ts, metric, is_alert) AS sent
    FROM (FROM judged QUALIFY ts = max(ts) OVER (PARTITION BY run_at))"""
