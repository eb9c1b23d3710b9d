"""DuckDB reference queries for :mod:`feedpulse.plans.audience`."""

from feedpulse.operators.activity_sql import ACTIVITY_CTE, USER_DAYS_CTE

AUDIENCE_OVERLAP = f"""WITH {USER_DAYS_CTE}
    SELECT date, count(*) AS dau, count(*) FILTER (messages_sent IS NULL) AS feed_only,
           count(*) FILTER (views IS NULL) AS messenger_only,
           count(views + messages_sent) AS both_services
    FROM read FULL JOIN sent USING (date, user_id) GROUP BY ALL"""

APP_DAU = f"WITH {ACTIVITY_CTE} SELECT date, count(DISTINCT user_id) AS dau FROM activity GROUP BY ALL"

FEED_ONLY_USERS = f"SELECT date, feed_only FROM ({AUDIENCE_OVERLAP})"

MESSENGER_ONLY_USERS = f"SELECT date, messenger_only FROM ({AUDIENCE_OVERLAP})"

ROLLING_ACTIVE_USERS = f"""WITH {ACTIVITY_CTE},
    calendar AS (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM activity)
    SELECT c.date, count(DISTINCT user_id) FILTER (a.date = c.date) AS dau,
           count(DISTINCT user_id) FILTER (a.date > c.date - 7) AS wau,
           count(DISTINCT user_id) AS mau, dau / nullif(mau, 0) AS stickiness
    FROM calendar c LEFT JOIN (SELECT DISTINCT date, user_id FROM activity) a
      ON a.date BETWEEN c.date - 27 AND c.date
    GROUP BY c.date"""

WEEKLY_USER_FLOWS = f"""WITH {ACTIVITY_CTE},
    visits AS (SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week FROM activity),
    calendar AS (
        SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start
        FROM visits),
    users AS (
        SELECT week_start, user_id, bool_or(week = week_start) AS now,
               bool_or(week = week_start - 7) AS just_before, bool_or(week < week_start) AS earlier
        FROM calendar JOIN visits ON week <= week_start GROUP BY ALL)
    SELECT week_start, count(*) FILTER (now) AS active_users,
           count(*) FILTER (now AND NOT earlier) AS new_users,
           count(*) FILTER (now AND just_before) AS retained_users,
           count(*) FILTER (now AND earlier AND NOT just_before) AS returned_users,
           count(*) FILTER (just_before AND NOT now) AS lost_users
    FROM users GROUP BY ALL"""
