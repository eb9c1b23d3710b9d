"""DuckDB reference queries for :mod:`feedpulse.jobs.mart` at the default run date."""

from feedpulse.operators.activity_sql import USER_MEASURES_CTE, mart

MART_BACKFILL = mart("os", "gender", "age")

DAILY_DIMENSION_MART = (
    f"SELECT * FROM ({MART_BACKFILL}) WHERE event_date = '2024-01-21'"
)

USER_ACTIVITY_TSV = f"""WITH {USER_MEASURES_CTE}
    SELECT * EXCLUDE (date) FROM enriched WHERE date = '2024-01-20'"""

MART_APPEND = f"""
    SELECT * FROM mart_history WHERE event_date != '2024-01-21' UNION ALL {DAILY_DIMENSION_MART}"""

_MEASURES = (
    "(views, likes, messages_received, messages_sent, users_received, users_sent)"
)

MART_DEDUPLICATE = f"""
    SELECT *, count(*) OVER w AS copies, count(DISTINCT {_MEASURES}) OVER w AS variants
    FROM mart_history WINDOW w AS (PARTITION BY event_date, dimension, dimension_value)
    QUALIFY row_number() OVER (w ORDER BY {_MEASURES} DESC) = 1"""
