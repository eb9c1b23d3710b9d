"""DuckDB reference queries for :mod:`feedpulse.plans.cohorts`."""

from feedpulse.operators.activity_sql import ACTIVITY_CTE, FIRST_SEEN_CTE

NEW_USERS_BY_SOURCE = f"""WITH {FIRST_SEEN_CTE}
    SELECT *, (sum(new_users) OVER (PARTITION BY start_date))::BIGINT AS day_total,
           (sum(new_users) OVER (PARTITION BY source ORDER BY start_date))::BIGINT AS running_total
    FROM (SELECT start_date, source, count(*) AS new_users FROM starts GROUP BY ALL)"""

NEW_USERS_TOTAL = f"WITH {FIRST_SEEN_CTE} SELECT start_date, count(*) AS new_users FROM starts GROUP BY ALL"

RETENTION_COHORTS = f"""WITH {ACTIVITY_CTE}, {FIRST_SEEN_CTE}
    SELECT start_date, s.source, (date - start_date)::INT AS day_number, cohort_size,
           count(DISTINCT user_id) AS retained, retained / cohort_size AS retention
    FROM (SELECT *, count(*) OVER (PARTITION BY start_date, source) AS cohort_size FROM starts) s
    JOIN activity USING (user_id)
    WHERE date >= start_date GROUP BY 1, 2, 3, 4"""


def _first_event_time_sql(condition: str, lower_bound: str) -> str:
    return f"""(SELECT min(time) FROM activity a WHERE a.user_id = s.user_id AND {condition}
                AND time >= {lower_bound} AND time < start_time + INTERVAL 168 HOUR)"""


ACTIVATION_FUNNEL = f"""WITH {ACTIVITY_CTE}, {FIRST_SEEN_CTE},
    viewing AS (SELECT *, {_first_event_time_sql("action = 'view'", "start_time")} AS viewed_at FROM starts s),
    liking AS (SELECT *, {_first_event_time_sql("action = 'like'", "viewed_at")} AS liked_at FROM viewing s),
    writing AS (SELECT *, {_first_event_time_sql("NOT in_feed", "liked_at")} AS messaged_at FROM liking s)
    SELECT start_date, source, count(*) AS new_users, count(viewed_at) AS viewed,
           count(liked_at) AS liked, count(messaged_at) AS messaged
    FROM writing GROUP BY ALL"""
