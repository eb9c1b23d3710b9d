"""DuckDB reference queries for :mod:`feedpulse.plans.messenger`."""

MESSENGER_DAILY_KPIS = """
    SELECT time::DATE AS date, count(*) AS messages, count(DISTINCT user_id) AS senders,
           count(DISTINCT receiver_id) AS receivers,
           len(list_intersect(list(DISTINCT user_id), list(DISTINCT receiver_id))) AS two_way_users,
           count(DISTINCT list_sort([user_id, receiver_id])) FILTER (user_id != receiver_id)
               AS conversations
    FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL"""

CONVERSATION_PAIRS = """
    SELECT least(user_id, receiver_id) AS user_a, greatest(user_id, receiver_id) AS user_b,
           count(*) FILTER (user_id < receiver_id) AS a_to_b,
           count(*) FILTER (user_id > receiver_id) AS b_to_a,
           a_to_b > 0 AND b_to_a > 0 AS is_mutual,
           min(time) AS first_time, max(time) AS last_time,
           count(DISTINCT time::DATE) AS active_days
    FROM message_actions WHERE user_id != receiver_id GROUP BY 1, 2"""

MESSAGE_REPLY_TIMES = """
    WITH sent AS (
        SELECT DISTINCT user_id, receiver_id, time
        FROM message_actions WHERE user_id != receiver_id AND time IS NOT NULL),
    waits AS (
        SELECT m.time, (epoch_us(min(r.time)) - epoch_us(m.time)) / 1e6 AS wait
        FROM sent m LEFT JOIN sent r ON r.user_id = m.receiver_id AND r.receiver_id = m.user_id
         AND r.time > m.time AND r.time <= m.time + INTERVAL 24 HOUR
        GROUP BY m.user_id, m.receiver_id, m.time)
    SELECT time::DATE AS date, count(*) AS messages, count(wait) AS answered,
           count(wait) / count(*) AS reply_rate,
           quantile_cont(wait, 0.5) AS median_seconds, quantile_cont(wait, 0.9) AS p90_seconds
    FROM waits GROUP BY ALL"""
