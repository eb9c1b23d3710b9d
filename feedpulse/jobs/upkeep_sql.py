"""DuckDB SQL for a full rebuild of the tables in :mod:`feedpulse.jobs.upkeep`."""

from feedpulse.operators.activity_sql import EVENTS_CTE, LIKE_COUNT, VIEW_COUNT

FIRST_SEEN_MERGE = """
    SELECT user_id, source, min(time)::DATE AS start_date,
           (min(time) FILTER (loaded_at < '2024-01-08'))::DATE AS previous_start_date,
           CASE WHEN previous_start_date IS NULL THEN 'inserted'
                WHEN start_date < previous_start_date THEN 'moved' ELSE 'kept' END AS outcome
    FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY user_id, source"""

LATEST_PROFILE_UPSERT = """
    SELECT user_id, gender, age, os, source, min(time) OVER w AS first_seen, time AS last_seen
    FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
    WINDOW w AS (PARTITION BY user_id)
    QUALIFY 1 = row_number() OVER (w ORDER BY time DESC, loaded_at DESC, gender DESC NULLS LAST,
        age DESC NULLS LAST, os DESC NULLS LAST, source DESC NULLS LAST)"""

NOTIFICATION_OUTBOX = """
    SELECT report, period, item, request_id, coalesce(nullif(channel, ''), 'default') AS channel,
           message, queued_at, count(DISTINCT request_id) OVER w AS attempts
    FROM send_requests WINDOW w AS (PARTITION BY report, period, item)
    QUALIFY row_number() OVER (w ORDER BY queued_at DESC, request_id DESC) = 1"""

_DAILY_METRICS = f"""
    SELECT time::DATE AS date, unnest(['dau', 'views', 'likes', 'messages']) AS metric,
           unnest([count(DISTINCT user_id), {VIEW_COUNT}, {LIKE_COUNT}, count(user_id) FILTER (NOT in_feed)])
               AS value
    FROM events WHERE time IS NOT NULL"""

LATE_ROW_RESTATEMENT = f"""WITH {EVENTS_CTE}
    SELECT date, metric, coalesce(r.value, 0) AS reported_value, f.value AS final_value,
           final_value != reported_value AS restated
    FROM ({_DAILY_METRICS} GROUP BY 1) f
    LEFT JOIN ({_DAILY_METRICS} AND loaded_at < time::DATE + INTERVAL 35 HOUR GROUP BY 1) r
    USING (date, metric)"""
