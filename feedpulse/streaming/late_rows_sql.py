"""DuckDB SQL equivalents of the final results of :mod:`feedpulse.streaming.late_rows`."""

from feedpulse.operators.activity_sql import EVENTS_CTE
from feedpulse.plans.intraday_sql import INTRADAY_METRICS

STREAM_LATE_ROW_RECOVERY = f"""WITH {EVENTS_CTE},
    routed AS (
        SELECT *, CASE WHEN user_id IS NULL OR time IS NULL THEN 'invalid'
                       WHEN loaded_at < time THEN 'early'
                       WHEN loaded_at > time + INTERVAL 30 MINUTE THEN 'late'
                       ELSE 'accepted' END AS route
        FROM events)
    SELECT IF(in_feed, 'feed', 'message') AS log_name, time_bucket(INTERVAL 15 MINUTE, time) AS ts,
           count(*) FILTER (route = 'accepted') AS accepted,
           count(*) FILTER (route = 'late') AS late,
           count(*) FILTER (route = 'early') AS early,
           count(*) FILTER (route = 'invalid') AS invalid,
           count(DISTINCT user_id) FILTER (route = 'accepted') AS live_users,
           count(DISTINCT user_id) FILTER (route != 'invalid') AS users,
           count(*) FILTER (route != 'invalid' AND action = 'view') AS views,
           count(*) FILTER (route != 'invalid' AND action = 'like') AS likes
    FROM routed GROUP BY ALL"""

STREAM_RECOVERED_METRICS = INTRADAY_METRICS
