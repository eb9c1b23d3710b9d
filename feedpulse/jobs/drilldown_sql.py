"""DuckDB reference SQL for :mod:`feedpulse.jobs.drilldown` at the default clock."""

ALERT_DRILLDOWN = """
    WITH raw AS (
        SELECT 'feed' AS log_name, user_id, post_id AS target_id, action, time, loaded_at
        FROM feed_actions
        UNION ALL SELECT 'message', user_id, receiver_id, NULL, time, loaded_at
        FROM message_actions),
    bucket AS (FROM raw WHERE time >= '2024-01-21 13:45' AND time < '2024-01-21 14:00'),
    busiest AS (
        SELECT user_id FROM bucket WHERE user_id IS NOT NULL
        GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10)
    SELECT 'bucket' AS lookup, * FROM bucket
    UNION ALL SELECT 'account', * FROM raw WHERE user_id IN (FROM busiest)"""
