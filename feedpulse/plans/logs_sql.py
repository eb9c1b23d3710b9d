"""DuckDB reference queries for :mod:`feedpulse.plans.logs` at the default clock."""

from feedpulse.operators.activity_sql import ACTIVITY_CTE, EVENTS_CTE

ACTIVITY_UNION = f"WITH {ACTIVITY_CTE} SELECT user_id, date, in_feed FROM activity"

_EVENTS_WHERE = f"""WITH {EVENTS_CTE}
    SELECT * EXCLUDE (in_feed, receiver_id), in_feed, receiver_id FROM events WHERE"""

FILTER_REPORT_DAY = f"{_EVENTS_WHERE} time::DATE = '2024-01-20'"

FILTER_TRAILING_DAYS = (
    f"{_EVENTS_WHERE} time::DATE BETWEEN '2024-01-14' AND '2024-01-20'"
)

FILTER_CLOSED_BUCKETS = (
    f"{_EVENTS_WHERE} time >= '2024-01-20' AND time < '2024-01-21 14:00:00'"
)

SQL_SOURCE = f"""WITH {EVENTS_CTE}
    SELECT if(in_feed, 'feed', 'message') AS log_name, hour(time)::INT AS hour_of_day,
           count(*) AS events, count(DISTINCT user_id) AS users
    FROM events WHERE time::DATE BETWEEN '2024-01-13' AND '2024-01-20' GROUP BY ALL"""

LOG_QUALITY_AUDIT = f"""WITH {EVENTS_CTE}
    SELECT if(in_feed, 'feed', 'message') AS log_name, time::DATE AS date, count(*) AS events,
        count(*) FILTER (user_id IS NULL) AS null_user,
        count(*) FILTER (post_id IS NULL AND receiver_id IS NULL) AS null_target,
        count(*) FILTER (in_feed AND coalesce(action, '') NOT IN ('view', 'like')) AS odd_action,
        count(*) FILTER (in_feed AND coalesce(source, '') NOT IN ('ads', 'organic')) AS odd_source,
        count(*) FILTER (in_feed AND (age IS NULL OR gender IS NULL OR os IS NULL)) AS null_profile,
        count(*) - count(DISTINCT
            (user_id, post_id, receiver_id, action, time, gender, age, os, source)) AS repeats,
        count(*) FILTER (loaded_at > time + INTERVAL 30 MINUTE) AS late,
        count(*) FILTER (loaded_at < time) AS early
    FROM events GROUP BY ALL"""

SERVICE_OUTAGES = f"""WITH {EVENTS_CTE},
    heard AS (
        SELECT in_feed, time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(*) AS n
        FROM events WHERE time IS NOT NULL GROUP BY ALL),
    calendar AS (
        SELECT unnest([true, false]) AS in_feed, ts
        FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
              FROM heard)),
    silent AS (
        SELECT *, ts - row_number() OVER (PARTITION BY in_feed ORDER BY ts) * INTERVAL 15 MINUTE
               AS run
        FROM calendar ANTI JOIN heard USING (in_feed, ts))
    SELECT if(silent.in_feed, 'feed', 'messenger') AS service, min(ts) AS start_ts,
           max(ts) + INTERVAL 15 MINUTE AS end_ts, count(*) AS buckets,
           coalesce(sum(n), 0)::BIGINT AS other_events
    FROM silent LEFT JOIN heard USING (ts) GROUP BY silent.in_feed, run"""
