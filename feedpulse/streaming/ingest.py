"""Streaming ingestion of raw exports."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import DEFAULT_CLOCK
from feedpulse.jobs.ingest import LogIngestor
from feedpulse.jobs.store import StoredLog, load_exports
from feedpulse.sources.exports import EXPORTS, MESSAGE_EXPORT
from feedpulse.sources.schemas import union_by_name
from feedpulse.sources.tables import Tables
from feedpulse.streaming.job import StreamJob


class MessageIngest(StreamJob):
    """Validates messenger exports and writes to the typed log or quarantine, one load per batch."""

    name = "message_ingest"
    inputs = ("export_lines",)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.intake = LogIngestor(self.output, MESSAGE_EXPORT)

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.intake.load(batch_df, f"batch-{batch_id}")

    def result(self) -> DataFrame:
        return self.intake.outcomes()


class ExportIngest(StreamJob):
    """Appends incoming exports to both stored logs for use by the scheduled jobs.

    Each micro-batch is one load, with its load timestamp taken from ``now``. Events are
    deduplicated against earlier loads, and invalid lines are quarantined.
    """

    name = "export_loads"
    inputs = ("export_lines",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        *,
        now: Callable[[], datetime] = lambda: DEFAULT_CLOCK,
    ):
        super().__init__(spark, output_dir)
        self._now = now

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        load_exports(self.output, batch_df, f"live-{batch_id:010}", self._now())

    def result(self) -> DataFrame:
        logs = {
            export.log_name: StoredLog(self.output, export).events.read()
            for export in EXPORTS
        }
        return union_by_name(
            df.withColumn("log_name", F.lit(name)) for name, df in logs.items()
        )


def stream_ingest_message_log(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the exports as a stream and return each messenger line's status and typed fields."""
    return MessageIngest(spark, output_dir).replay(tables)
