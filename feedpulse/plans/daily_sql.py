"""DuckDB SQL equivalents of the plans in :mod:`feedpulse.plans.daily`."""

from feedpulse.operators.activity_sql import (
    CTR,
    EVENTS_CTE,
    LIKE_COUNT,
    FIRST_SEEN_CTE,
    VIEW_COUNT,
)
from feedpulse.operators.bands_sql import unpivot_cte

FEED_DAILY_KPIS = f"""
    SELECT time::DATE AS date, count(DISTINCT user_id) AS dau, {LIKE_COUNT} AS likes, {VIEW_COUNT} AS views,
           {CTR} AS ctr, count(DISTINCT post_id) AS uniq_posts
    FROM feed_actions WHERE time IS NOT NULL GROUP BY ALL"""

FEED_DAILY_CONTENT = f"SELECT * EXCLUDE (dau) FROM ({FEED_DAILY_KPIS})"

MESSAGES_DAILY = """
    SELECT time::DATE AS date, count(user_id) AS messages
    FROM message_actions WHERE time IS NOT NULL GROUP BY ALL"""

APP_DAILY_METRICS = f"""
    SELECT date, likes, views, ctr, messages, uniq_posts
    FROM ({FEED_DAILY_KPIS}) JOIN ({MESSAGES_DAILY}) USING (date)"""

_HEADLINE_METRICS_SQL = f"""WITH {EVENTS_CTE}, {FIRST_SEEN_CTE},
    days AS (
        SELECT time::DATE AS date, count(DISTINCT user_id) AS dau
        FROM events WHERE time IS NOT NULL GROUP BY ALL)
    SELECT *, (SELECT count(*) FROM starts WHERE start_date = date) AS new_users,
        (SELECT count(*) FROM starts WHERE start_date = date AND source = 'ads') AS new_users_ads,
        (SELECT count(*) FROM starts WHERE start_date = date AND source = 'organic')
            AS new_users_organic
    FROM days LEFT JOIN ({APP_DAILY_METRICS}) USING (date)"""

APP_SCORECARD = f"""WITH {unpivot_cte(_HEADLINE_METRICS_SQL, "date")}
    SELECT s.*, s.value * 100 / nullif(d.value, 0) - 100 AS pct_1d,
           s.value * 100 / nullif(w.value, 0) - 100 AS pct_7d
    FROM series s LEFT JOIN series d ON d.metric = s.metric AND d.date = s.date - 1
                  LEFT JOIN series w ON w.metric = s.metric AND w.date = s.date - 7"""

LOCAL_DAY_KPIS = f"""WITH {EVENTS_CTE}
    SELECT time_zone, (time AT TIME ZONE 'UTC' AT TIME ZONE time_zone)::DATE AS date,
           count(DISTINCT user_id) AS dau, {VIEW_COUNT} AS views, {LIKE_COUNT} AS likes, {CTR} AS ctr,
           count(user_id) FILTER (NOT in_feed) AS messages
    FROM (SELECT *, unnest(['UTC', 'Europe/Berlin', 'Asia/Kolkata', 'America/Los_Angeles'])
                    AS time_zone
          FROM events WHERE time IS NOT NULL)
    GROUP BY ALL"""
