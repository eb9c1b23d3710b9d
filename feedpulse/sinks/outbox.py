"""Outbox tables for chat messages, which are delivered by a sender outside Spark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.sinks.partitioned import PartitionedTable, RewritableTable
from feedpulse.storage import Folder

DEFAULT_CHANNEL = "default"
NOTIFICATION_KEY_SCHEMA = {"report": "string", "period": "string", "item": "string"}

_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "channel": "string",
    "message": "string",
    "queued_at": "timestamp_ntz",
}


def channel_or_default(channel: Column) -> Column:
    """Return ``channel``, falling back to the default channel when it is null or empty."""
    return F.coalesce(F.nullif(channel, F.lit("")), F.lit(DEFAULT_CHANNEL))


class Outbox:
    """An outbox for messages produced by this library's own jobs.

    The table is partitioned by report and period, so jobs can write concurrently and a rerun
    overwrites its messages instead of appending duplicates.
    """

    def __init__(self, folder: Folder):
        columns = {**NOTIFICATION_KEY_SCHEMA, "channel": "string", "message": "string"}
        self._table = PartitionedTable(folder / "outbox", columns, ["report", "period"])

    def read(self) -> DataFrame:
        """Return all messages."""
        return self._table.read()

    def post(
        self, report: str, period: str, messages: DataFrame, channel: str | None = None
    ) -> None:
        """Write the messages from the run for ``period``, given as rows of ``period``, ``item`` and
        ``message``. If there are none for the run's own period, its earlier messages are cleared.
        """
        periods = {row.period for row in messages.select("period").distinct().collect()}
        if periods:
            routing_columns = {
                "report": F.lit(report),
                "channel": F.lit(channel or DEFAULT_CHANNEL),
            }
            self._table.replace_partitions(messages.withColumns(routing_columns))
        if period not in periods:
            self._table.empty([(report, period)])


class RequestOutbox:
    """An outbox with the latest message per notification, from other jobs' requests and retries.

    Each request is also recorded in an ID-only ledger row, so ``attempts`` stays exact when loads
    are replayed, overlap or arrive out of order. The table is partitioned by the period's start
    date, and a load reads and rewrites only the partitions it has requests for.
    """

    def __init__(self, folder: Folder):
        columns = {
            **NOTIFICATION_KEY_SCHEMA,
            **_REQUEST_SCHEMA,
            "attempts": "bigint",
            "day": "string",
        }
        self._table = RewritableTable(folder / "notification_outbox", columns, ["day"])

    def read(self) -> DataFrame:
        """Return the latest message for each notification."""
        return self._table.read().where("attempts IS NOT NULL").drop("day")

    def upsert(self, requests: DataFrame) -> None:
        """Upsert send requests, keeping the latest by ``queued_at``, then by ``request_id``."""
        self._table.recover()
        day = F.expr(
            r"coalesce(regexp_substr(period, r'\A\d{4}-\d\d-\d\d'), 'undated')"
        )
        incoming = requests.withColumns(
            {"channel": channel_or_default(F.col("channel")), "day": day}
        )
        existing = self._table.read().where(
            self._table.lies_in(self._table.partitions_of(incoming))
        )
        combined = existing.drop("attempts").unionByName(incoming)
        key_columns = [*NOTIFICATION_KEY_SCHEMA, "day"]
        latest_requests = (
            combined.groupBy(*key_columns)
            .agg(
                F.max(F.struct("queued_at", "request_id", "channel", "message")).alias(
                    "winner"
                ),
                F.count_distinct("request_id").alias("attempts"),
            )
            .select(*key_columns, "winner.*", "attempts")
        )
        ledger = combined.select(*key_columns, "request_id").distinct()
        self._table.rewrite(
            latest_requests.unionByName(ledger, allowMissingColumns=True)
        )
