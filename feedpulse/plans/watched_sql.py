"""DuckDB SQL equivalents of :mod:`feedpulse.plans.watched`, evaluated at the default clock."""

from feedpulse.operators.bands_sql import READINGS_CTE, judged

_CENTRED_SELECT = (
    f"WITH {READINGS_CTE}, {judged(centred=True)} SELECT app_id, metric, ts, value"
)
_CAUSAL_SELECT = f"WITH {READINGS_CTE}, {judged()} SELECT app_id, metric, ts, value"

ROLLING_QUARTILES = f"{_CAUSAL_SELECT}, q25, q75 FROM judged"

ROLLING_MEAN_STD = f"{_CAUSAL_SELECT}, mean, std FROM judged"

CENTERED_SMOOTHING = f"{_CENTRED_SELECT}, smoothed FROM judged"

IQR_BANDS = f"""{_CENTRED_SELECT}, q25, q75, iqr, iqr_low AS low, iqr_up AS up, iqr_flag AS is_alert
    FROM judged"""

SIGMA_BANDS = f"""{_CENTRED_SELECT}, mean, std, sigma_low AS low, sigma_up AS up, sigma_flag AS is_alert
    FROM judged"""

ANOMALY_CONSENSUS = (
    f"{_CAUSAL_SELECT}, iqr_flag, sigma_flag, is_alert, deviation_pct FROM judged"
)

PREVIOUS_BUCKET_DEVIATION = (
    f"{_CAUSAL_SELECT}, previous_ts, previous_value, deviation_pct FROM judged"
)

LATEST_BUCKET = f"""
    SELECT *, ts < '2024-01-21 13:45:00' AS is_stale FROM ({PREVIOUS_BUCKET_DEVIATION})
    WHERE ts < '2024-01-21 14:00:00' QUALIFY ts = max(ts) OVER (PARTITION BY app_id, metric)"""

PERIOD_OVER_PERIOD = f"""WITH {READINGS_CTE}
    SELECT s.*, s.value * 100 / nullif(d.value, 0) - 100 AS pct_1d,
           s.value * 100 / nullif(w.value, 0) - 100 AS pct_7d
    FROM series s
    LEFT JOIN series d
      ON d.app_id = s.app_id AND d.metric = s.metric AND d.ts = s.ts - INTERVAL 1 DAY
    LEFT JOIN series w
      ON w.app_id = s.app_id AND w.metric = s.metric AND w.ts = s.ts - INTERVAL 7 DAY
"""
