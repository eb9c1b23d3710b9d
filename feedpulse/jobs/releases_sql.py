"""DuckDB reference query for the rollback simulation in :mod:`feedpulse.jobs.releases`."""

from feedpulse.jobs.mart_sql import MART_BACKFILL

MART_RELEASES = f"""
    WITH early_feed AS (FROM feed_actions WHERE loaded_at < '2024-01-21'),
    early_messages AS (FROM message_actions WHERE loaded_at < '2024-01-21'),
    first_release AS (
        WITH feed_actions AS (FROM early_feed), message_actions AS (FROM early_messages)
        FROM ({MART_BACKFILL}))
    SELECT unnest(['after_failure', 'after_rollback']) AS moment, * FROM first_release
    UNION ALL SELECT 'after_retry', * FROM ({MART_BACKFILL})"""
