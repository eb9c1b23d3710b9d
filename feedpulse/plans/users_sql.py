"""DuckDB SQL equivalents of :mod:`feedpulse.plans.users`."""

from feedpulse.operators.activity_sql import (
    ACTIVITY_CTE,
    LIKE_COUNT,
    FIRST_SEEN_CTE,
    USER_MEASURES_CTE,
    VIEW_COUNT,
)
from feedpulse.operators.ordered_sql import in_sessions

USER_FEED_ACTIVITY = f"WITH {USER_MEASURES_CTE} SELECT * FROM read"

USER_MESSAGES_SENT = f"WITH {USER_MEASURES_CTE} SELECT * FROM sent"

USER_MESSAGES_RECEIVED = f"WITH {USER_MEASURES_CTE} SELECT * FROM received"

USER_MESSAGE_ACTIVITY = f"""WITH {USER_MEASURES_CTE}
    SELECT date, user_id, messages_received, messages_sent, users_received, users_sent
    FROM two_way"""

USER_ACTIVITY = f"WITH {USER_MEASURES_CTE} SELECT * FROM mart_measures"

USER_ACTIVITY_ENRICHED = f"WITH {USER_MEASURES_CTE} SELECT * FROM enriched"

USER_DAILY_ACTIVITY = f"WITH {USER_MEASURES_CTE} SELECT * FROM all_measures"

USER_FIRST_SEEN = (
    f"WITH {FIRST_SEEN_CTE} SELECT user_id, source, start_date FROM starts"
)

USER_PROFILES = """
    SELECT user_id, age, gender, os, count(*) AS events, min(time) AS first_time,
           max(time) AS last_time, count(*) OVER (PARTITION BY user_id) AS profiles
    FROM feed_actions WHERE user_id IS NOT NULL GROUP BY user_id, age, gender, os"""

PROFILE_HISTORY = """
    WITH sightings AS (
        SELECT * FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY user_id, time
            ORDER BY age DESC NULLS LAST, gender DESC NULLS LAST, os DESC NULLS LAST)),
    changes AS (
        SELECT * FROM sightings WINDOW w AS (PARTITION BY user_id ORDER BY time)
        QUALIFY row_number() OVER w = 1 OR age IS DISTINCT FROM lag(age) OVER w
             OR gender IS DISTINCT FROM lag(gender) OVER w OR os IS DISTINCT FROM lag(os) OVER w)
    SELECT user_id, (row_number() OVER w)::INT AS version, age, gender, os,
           time AS valid_from, lead(time) OVER w AS valid_to
    FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY time)"""

APP_SESSIONS = f"""WITH {ACTIVITY_CTE}, {in_sessions("activity")}
    SELECT user_id, session_number, min(time) AS start_time, max(time) AS end_time,
           count(*) AS events, {VIEW_COUNT} AS views, {LIKE_COUNT} AS likes,
           count(*) FILTER (NOT in_feed) AS messages
    FROM in_sessions GROUP BY ALL"""

HEAVY_USER_OUTLIERS = f"""WITH {ACTIVITY_CTE},
    volumes AS (
        SELECT date, if(in_feed, action || 's', 'messages') AS metric, user_id, count(*) AS value
        FROM activity WHERE NOT in_feed OR action IN ('view', 'like') GROUP BY ALL)
    SELECT *, 4 * quantile_cont(value, 0.75) OVER w - 3 * quantile_cont(value, 0.25) OVER w AS up,
           value / sum(value) OVER w AS share
    FROM volumes WINDOW w AS (PARTITION BY date, metric) QUALIFY value > up"""
