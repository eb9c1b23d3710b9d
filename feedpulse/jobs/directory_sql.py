"""DuckDB reference SQL for :mod:`feedpulse.jobs.directory`, computed as a full rebuild."""

from feedpulse.operators.activity_sql import USER_MEASURES_CTE

USER_DIRECTORY = """
    SELECT user_id, age, gender, os, source,
           min(time) AS first_time, max(loaded_at) AS last_loaded_at
    FROM feed_actions WHERE user_id IS NOT NULL GROUP BY ALL"""

ENRICHED_FROM_DIRECTORY = f"WITH {USER_MEASURES_CTE} SELECT * FROM enriched"
