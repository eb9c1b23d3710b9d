"""Streaming audience metrics: daily active users and new users."""

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import DAY, REPORT_DELAY
from feedpulse.functions.measures import totals
from feedpulse.functions.times import (
    to_event_date,
    format_duration,
    from_instant,
    is_loaded_before_report,
)
from feedpulse.operators.activity import union_app_events, attributable
from feedpulse.sinks.snapshots import SnapshotTable
from feedpulse.sources.schemas import LOGS
from feedpulse.sources.tables import Tables
from feedpulse.streaming.job import AppendOnlyJob, StreamJob, with_watermark

_AUDIENCES = ("dau", "feed", "messenger")


def with_batch_id(events: DataFrame) -> DataFrame:
    """Add a ``batch_id`` column so aggregations can detect changes from the current micro-batch.

    Spark SQL has no function for the batch ID, but it is available as a task-local property. A
    scalar subquery reads it in a single task per batch.
    """

    @F.udf("bigint", useArrow=False)
    def get_batch_id(_: int) -> int:
        return int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))

    single_row_df = events.sparkSession.range(1, numPartitions=1)
    return events.withColumn(
        "batch_id", single_row_df.select(get_batch_id("id")).scalar()
    )


class DailyAudience(StreamJob):
    """Maintains each day's exact DAU and breakdown by service until the report cutoff.

    The state tracks the batch in which each user first appeared in each service that day. Each
    batch adds its newly seen users to three stored counts. The breakdown is derived from those, so
    users never have to move between segments. The watermark evicts a day's state when its report
    is due.
    """

    name = "daily_audience"
    inputs = LOGS
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        columns = {"date": "date", **dict.fromkeys((*_AUDIENCES, "batch"), "bigint")}
        self._table = SnapshotTable(self.folder / "rows", columns)

    def transform(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        eligible_events = attributable(union_app_events(feed, messages)).where(
            F.expr("loaded_at >= time") & is_loaded_before_report()
        )
        # Unlike dropDuplicates, partial aggregation reduces a hot user's rows before the shuffle.
        return (
            with_batch_id(with_watermark(eligible_events, REPORT_DELAY))
            .groupBy(F.window("instant", format_duration(DAY)), "user_id")
            .agg(
                F.expr("min(batch_id) = max(batch_id) AS dau"),
                F.expr("min(IF(in_feed, batch_id, NULL)) = max(batch_id) AS feed"),
                F.expr("min(IF(in_feed, NULL, batch_id)) = max(batch_id) AS messenger"),
            )
            .select(to_event_date(from_instant("window.start")), *_AUDIENCES)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_counts = self._table.read()
        increments = (
            batch_df.groupBy("date")
            .agg(*(F.count_if(name).alias(name) for name in _AUDIENCES))
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .join(existing_counts, ["date", "batch"], "left_anti")
        )
        self._table.replace(
            existing_counts.unionByName(increments)
            .groupBy("date")
            .agg(*totals(*_AUDIENCES), F.max("batch").alias("batch"))
        )

    def result(self) -> DataFrame:
        return self._table.read().selectExpr(
            "date",
            "dau",
            "dau - messenger AS feed_only",
            "dau - feed AS messenger_only",
            "feed + messenger - dau AS both_services",
        )


class NewUsers(AppendOnlyJob):
    """Records each user's first event per source, and a correction if a late event predates it.

    The stored table is a changelog of only these records, so a batch's cost scales with its
    changes rather than the number of known users. ``result`` returns one row per user and source.
    """

    name = "new_users"
    inputs = ("feed_actions",)
    output_mode = "update"
    columns = {
        "user_id": "bigint",
        "source": "string",
        **dict.fromkeys(("noticed_at", "noticed_time", "first_time"), "timestamp_ntz"),
    }

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            with_batch_id(attributable(feed))
            .groupBy("user_id", "source")
            .agg(
                F.min(F.struct("loaded_at", "time", "batch_id")).alias("noticed"),
                F.min(F.struct("time", "batch_id")).alias("earliest"),
                F.max("batch_id").alias("this_batch"),
            )
            .where("this_batch IN (noticed.batch_id, earliest.batch_id)")
            .selectExpr(
                "user_id",
                "source",
                "noticed.loaded_at AS noticed_at",
                "noticed.time AS noticed_time",
                "earliest.time AS first_time",
            )
        )

    def journal(self) -> DataFrame:
        """Return the full changelog of first-seen records and corrections."""
        return super().result()

    def result(self) -> DataFrame:
        return (
            self.journal()
            .groupBy("user_id", "source")
            .agg(
                F.min(F.struct("noticed_at", "noticed_time")).alias("noticed"),
                F.min("first_time").alias("first_time"),
            )
            .selectExpr(
                "user_id",
                "source",
                "noticed.noticed_at",
                "first_time",
                "date(first_time) AS start_date",
                "first_time < noticed.noticed_time AS backdated",
            )
        )


def stream_daily_audience(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored logs as streams and return each day's DAU and breakdown by service."""
    return DailyAudience(spark, output_dir).replay(tables)


def stream_new_users(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed log as a stream and return new users, flagged ``backdated`` if corrected."""
    return NewUsers(spark, output_dir).replay(tables)
