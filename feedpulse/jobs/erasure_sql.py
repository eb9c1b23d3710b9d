"""DuckDB reference SQL for :mod:`feedpulse.jobs.erasure`."""

from feedpulse.jobs.directory_sql import USER_DIRECTORY

USER_ERASURE = f"""
    WITH erased AS (SELECT user_id FROM feed_actions WHERE age < 16 AND user_id IS NOT NULL),
    people AS (
        SELECT 'feed' AS table_name, time, user_id, NULL::BIGINT AS receiver_id FROM feed_actions
        UNION ALL SELECT 'message', time, user_id, receiver_id FROM message_actions
        UNION ALL SELECT 'directory', first_time, user_id, NULL FROM ({USER_DIRECTORY}))
    SELECT table_name, time::DATE AS date, count(*) FILTER (goes) AS removed,
           count(*) FILTER (is_to_erased AND NOT goes) AS blanked,
           count(*) FILTER (NOT goes) AS remaining,
           count(DISTINCT user_id) FILTER (NOT goes) AS users
    FROM (SELECT *, (user_id IN (FROM erased)) IS TRUE AS goes,
                 receiver_id IN (FROM erased) AS is_to_erased FROM people)
    GROUP BY ALL"""

ERASURE_SAFE_LOAD = """
    WITH erased AS (SELECT user_id FROM feed_actions WHERE age < 16 AND user_id IS NOT NULL),
    feed AS (
        SELECT DISTINCT * EXCLUDE (loaded_at) FROM feed_actions
        WHERE (user_id IN (FROM erased)) IS NOT TRUE),
    messages AS (
        SELECT DISTINCT user_id, IF(receiver_id IN (FROM erased), NULL, receiver_id) AS target, time
        FROM message_actions WHERE (user_id IN (FROM erased)) IS NOT TRUE)
    SELECT log_name, time::DATE AS date, count(*) AS events, count(DISTINCT user_id) AS users,
           count(*) FILTER (target IS NULL) AS null_targets
    FROM (SELECT 'feed' AS log_name, user_id, post_id AS target, time FROM feed
          UNION ALL SELECT 'message', * FROM messages)
    GROUP BY ALL"""
