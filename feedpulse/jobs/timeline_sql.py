"""DuckDB SQL equivalent of :mod:`feedpulse.jobs.timeline`."""

USER_TIMELINE_EXPORT = """
    WITH entries AS (
        SELECT user_id, time, 'feed' AS role, post_id AS target_id, action FROM feed_actions
        UNION ALL SELECT user_id, time, 'sent', receiver_id, NULL FROM message_actions
        UNION ALL SELECT receiver_id, time, 'received', user_id, NULL FROM message_actions)
    SELECT row_number() OVER (ORDER BY user_id, time NULLS FIRST, role, target_id NULLS FIRST,
                                       action NULLS FIRST) AS position, *
    FROM entries WHERE user_id IS NOT NULL"""
