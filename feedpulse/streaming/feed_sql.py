"""DuckDB SQL equivalents of the final results of :mod:`feedpulse.streaming.feed`."""

from feedpulse.operators.activity_sql import (
    ACTIVITY_CTE,
    LIKE_COUNT,
    ON_TIME_CONDITION,
    VIEW_COUNT,
    dimension_slices_sql,
)
from feedpulse.operators.ordered_sql import in_sessions

STREAM_FEED_SLICES = f"""WITH {ACTIVITY_CTE}
    SELECT date AS event_date, dimension, dimension_value, count(*) AS events,
           {VIEW_COUNT} AS views, {LIKE_COUNT} AS likes, max(loaded_at) AS last_loaded_at
    FROM {dimension_slices_sql("activity", "os", "gender", "age")} WHERE in_feed GROUP BY ALL"""

STREAM_FEED_SESSIONS = f"""WITH {ACTIVITY_CTE}, {in_sessions(f"activity WHERE in_feed AND {ON_TIME_CONDITION}")}
    SELECT user_id, min(time) AS start_time, max(time) AS end_time, count(*) AS events,
           {VIEW_COUNT} AS views, {LIKE_COUNT} AS likes
    FROM in_sessions GROUP BY user_id, session_number
    HAVING end_time + INTERVAL 60 MINUTE < (SELECT max(time) FROM in_sessions)"""

STREAM_TRENDING_POSTS = f"""
    WITH accepted AS (
        SELECT post_id, time, time_bucket(INTERVAL 15 MINUTE, time)
               - unnest([0, 15, 30, 45]) * INTERVAL 1 MINUTE AS window_start
        FROM feed_actions WHERE action = 'view' AND post_id IS NOT NULL AND {ON_TIME_CONDITION})
    SELECT window_start,
           (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, post_id))::INT
               AS position,
           post_id, count(*) AS views
    FROM accepted WHERE window_start + INTERVAL 90 MINUTE <= (SELECT max(time) FROM accepted)
    GROUP BY window_start, post_id QUALIFY position <= 3"""
