"""DuckDB reference queries for :mod:`feedpulse.jobs.ingest`."""

from feedpulse.sources.exports_sql import parsed_lines_sql

INGEST_FEED_LOG = parsed_lines_sql(
    "feed",
    "WHEN coalesce(action, '') NOT IN ('view', 'like') THEN 'bad_action'",
    user_id="BIGINT",
    post_id="BIGINT",
    action="VARCHAR",
    time="TIMESTAMP",
    gender="INT",
    age="INT",
    os="VARCHAR",
    source="VARCHAR",
)

FEED_LOG_COMPACTION = """
    SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at, count(*) AS copies,
           time::DATE AS date
    FROM feed_actions GROUP BY ALL"""
