"""DuckDB SQL equivalent of the final result of :mod:`feedpulse.streaming.ingest`."""

from feedpulse.sources.exports_sql import parsed_lines_sql

STREAM_INGEST_MESSAGE_LOG = parsed_lines_sql(
    "message", user_id="BIGINT", receiver_id="BIGINT", time="TIMESTAMP"
)
