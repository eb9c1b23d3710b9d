"""DuckDB CTEs and SQL fragments for per-user activity, shared by the queries."""

EVENTS_CTE = """events AS (
    SELECT true AS in_feed, * FROM feed_actions
    UNION ALL BY NAME
    SELECT false AS in_feed, * FROM message_actions)"""

ACTIVITY_CTE = f"""{EVENTS_CTE},
activity AS (
    SELECT *, time::DATE AS date FROM events WHERE user_id IS NOT NULL AND time IS NOT NULL)"""

FIRST_SEEN_CTE = """starts AS (
    SELECT user_id, source, min(time) AS start_time, min(time)::DATE AS start_date
    FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL)"""

ON_TIME_CONDITION = "loaded_at BETWEEN time AND time + INTERVAL 30 MINUTE"

VIEW_COUNT = "count(*) FILTER (action = 'view')"
LIKE_COUNT = "count(*) FILTER (action = 'like')"
CTR = f"{LIKE_COUNT} / nullif({VIEW_COUNT}, 0)"

USER_DAYS_CTE = f"""read AS (
    SELECT time::DATE AS date, user_id, {VIEW_COUNT} AS views, {LIKE_COUNT} AS likes
    FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
sent AS (
    SELECT time::DATE AS date, user_id,
           count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
received AS (
    SELECT time::DATE AS date, receiver_id AS user_id,
           count(*) AS messages_received, count(DISTINCT m.user_id) AS users_received
    FROM message_actions m WHERE receiver_id IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2),
two_way AS (SELECT * FROM sent JOIN received USING (date, user_id)),
profiles AS (SELECT DISTINCT user_id, age, gender, os FROM feed_actions)"""

_COALESCED_MEASURES = """date, user_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
    coalesce(messages_received, 0) AS messages_received,
    coalesce(messages_sent, 0) AS messages_sent,
    coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent"""

USER_MEASURES_CTE = f"""{USER_DAYS_CTE},
all_measures AS (
    SELECT {_COALESCED_MEASURES}
    FROM read FULL JOIN sent USING (date, user_id) FULL JOIN received USING (date, user_id)),
mart_measures AS (SELECT {_COALESCED_MEASURES} FROM read FULL JOIN two_way USING (date, user_id)),
enriched AS (SELECT * FROM mart_measures JOIN profiles USING (user_id))"""

MEASURE_SUMS = """sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
    sum(messages_received)::BIGINT AS messages_received,
    sum(messages_sent)::BIGINT AS messages_sent,
    sum(users_received)::BIGINT AS users_received, sum(users_sent)::BIGINT AS users_sent"""


def dimension_slices_sql(table: str, *dimensions: str) -> str:
    """Build a subquery that repeats the rows of ``table`` once per dimension."""
    selects = (
        f"SELECT *, '{name}' AS dimension, {name}::VARCHAR AS dimension_value FROM {table}"
        for name in dimensions
    )
    return f"({' UNION ALL '.join(selects)})"


def mart(*dimensions: str) -> str:
    """Build the data mart query for all dates and the given dimensions."""
    return f"""WITH {USER_MEASURES_CTE}
        SELECT date + 1 AS event_date, dimension, dimension_value, {MEASURE_SUMS}
        FROM {dimension_slices_sql("enriched", *dimensions)} GROUP BY ALL"""
