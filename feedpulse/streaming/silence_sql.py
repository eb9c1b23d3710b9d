"""DuckDB SQL equivalent of the final result of :mod:`feedpulse.streaming.silence`."""

from feedpulse.operators.activity_sql import ACTIVITY_CTE, ON_TIME_CONDITION

STREAM_SILENCE_ALERTS = f"""WITH {ACTIVITY_CTE},
    heard AS (
        SELECT IF(in_feed, 'feed', 'messenger') AS service,
               time_bucket(INTERVAL 15 MINUTE, time) AS ts, min(time) AS first, max(time) AS last
        FROM activity WHERE {ON_TIME_CONDITION} GROUP BY ALL)
    SELECT service, ts + INTERVAL 15 MINUTE AS start_ts, last AS last_seen,
           lead(first) OVER in_order AS resumed_at
    FROM heard WINDOW in_order AS (PARTITION BY service ORDER BY ts)
    QUALIFY lead(ts) OVER in_order IS DISTINCT FROM start_ts"""
