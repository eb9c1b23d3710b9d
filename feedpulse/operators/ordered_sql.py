"""A sessionization CTE shared by the DuckDB reference queries."""


def in_sessions(source: str, key: str = "user_id", time_col: str = "time") -> str:
    """Return the ``in_sessions`` CTE, which adds a gap-based ``session_number`` to ``source``."""
    return f"""in_sessions AS (
        SELECT *, (count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                   OVER (PARTITION BY {key} ORDER BY {time_col}))::INT AS session_number
        FROM (SELECT *, {time_col} - lag({time_col}) OVER (PARTITION BY {key} ORDER BY {time_col}) AS pause
              FROM {source}))"""
