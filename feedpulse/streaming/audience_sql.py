"""DuckDB SQL equivalents of the final results of :mod:`feedpulse.streaming.audience`."""

from feedpulse.operators.activity_sql import ACTIVITY_CTE

STREAM_DAILY_AUDIENCE = f"""WITH {ACTIVITY_CTE}
    SELECT date, count(*) AS dau, count(*) FILTER (NOT wrote) AS feed_only,
           count(*) FILTER (NOT browsed) AS messenger_only,
           count(*) FILTER (browsed AND wrote) AS both_services
    FROM (SELECT date, user_id, bool_or(in_feed) AS browsed, bool_or(NOT in_feed) AS wrote
          FROM activity WHERE loaded_at >= time AND loaded_at < date + INTERVAL 35 HOUR
          GROUP BY ALL)
    GROUP BY ALL"""

STREAM_NEW_USERS = f"""WITH {ACTIVITY_CTE}
    SELECT user_id, source, noticed_at, first_time, first_time::DATE AS start_date,
           NOT bool_or(loaded_at = noticed_at AND time = first_time) AS backdated
    FROM (SELECT *, min(loaded_at) OVER w AS noticed_at, min(time) OVER w AS first_time
          FROM activity WHERE in_feed WINDOW w AS (PARTITION BY user_id, source))
    GROUP BY ALL"""
