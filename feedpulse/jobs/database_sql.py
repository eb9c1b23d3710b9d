"""DuckDB reference SQL for what :mod:`feedpulse.jobs.database` reads back from the dashboard DB."""

MART_DATABASE_LOAD = "SELECT * FROM mart_history"
