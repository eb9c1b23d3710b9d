"""Streaming 15-minute metrics, and anomaly alerts on them and on monitored apps' time series."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL
from feedpulse.functions.measures import ctr
from feedpulse.functions.times import format_duration, from_instant
from feedpulse.lanes import ALERT_POOL
from feedpulse.operators import kpis
from feedpulse.operators.activity import union_app_events
from feedpulse.operators.bands import BOUNDS, DEFAULT_RULE, BandRule, anomaly_flags_step
from feedpulse.operators.ranking import top_per_group
from feedpulse.operators.series import apply_over_readings, readings, unpivot_metrics
from feedpulse.plans.reports import format_alert_message
from feedpulse.sinks.outbox import Outbox
from feedpulse.sinks.partitioned import PartitionedTable
from feedpulse.sources.schemas import LOGS, TABLES, Columns
from feedpulse.sources.tables import Tables
from feedpulse.storage import Folder, checkpoint
from feedpulse.streaming.job import (
    ALLOWED_DELAY,
    AppendOnlyJob,
    filter_on_time,
    with_watermark,
)


@dataclass(frozen=True)
class RecentHistory:
    """The most recent readings of each time series, persisted between micro-batches.

    This lets the batch alert rule give the same result on a stream as on the full series. State
    alternates between two ``slot`` partitions: each batch reads the previous batch's slot and
    overwrites the other, so a retry sees the same history and the state stays bounded.
    """

    folder: Folder
    keys: Columns
    rule: BandRule

    def new_alerts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Add a micro-batch to the history and return alerts for readings not yet evaluated."""
        columns = {**self.keys, "ts": "timestamp_ntz", "value": "double", "slot": "int"}
        state_table = PartitionedTable(self.folder / "history", columns, ["slot"])
        keys = list(self.keys)
        history = (
            state_table.read().where(F.col("slot") == (batch_id + 1) % 2).drop("slot")
        )
        series = checkpoint(readings(history.unionByName(batch_df), keys))
        recent_readings = top_per_group(series, keys, [F.desc("ts")], self.rule.history)
        state_table.replace_partition(recent_readings, slot=batch_id % 2)
        last_evaluated = history.groupBy(*keys).agg(F.max("ts").alias("judged_until"))
        return (
            apply_over_readings(series, anomaly_flags_step(self.rule), keys)
            .where("is_alert")
            .join(last_evaluated, keys, "left")
            .where("judged_until IS NULL OR ts > judged_until")
        )


def aggregate_closed_buckets(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the six alert metrics per 15-minute bucket, emitted once the watermark passes it.

    Structured Streaming does not support distinct counts. Aggregating by user and then by bucket
    gives exact user counts, and distributes a hot bucket's state across all executors.
    """
    app_events = union_app_events(feed, messages).select(
        "in_feed", "user_id", "action", "time", "loaded_at"
    )
    events = with_watermark(filter_on_time(app_events), ALLOWED_DELAY)
    return kpis.alert_metrics(
        events.groupBy(F.window("instant", format_duration(BUCKET_INTERVAL)), "user_id")
        .agg(*kpis.user_usage_aggregates())
        .groupBy("window")
        .agg(*kpis.audience_usage_aggregates())
        .select("*", from_instant("window.start").alias("ts"), ctr())
    )


class IntradayMetrics(AppendOnlyJob):
    """Appends each closed bucket's metrics once and evicts its state."""

    name = "intraday_metrics"
    inputs = LOGS
    columns = {
        "ts": "timestamp_ntz",
        **{
            name: "double" if name == "ctr" else "bigint" for name in kpis.ALERT_METRICS
        },
    }

    def transform(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        return aggregate_closed_buckets(feed, messages)


class AnomalyAlerts(AppendOnlyJob):
    """Checks each closed bucket for anomalies and posts each alert to the outbox once."""

    name = "live_alerts"
    inputs = LOGS
    pool = ALERT_POOL
    columns = {
        "ts": "timestamp_ntz",
        "metric": "string",
        "value": "double",
        "deviation_pct": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        *,
        channel: str | None = None,
        dashboard: str | None = None,
        rule: BandRule = DEFAULT_RULE,
    ):
        super().__init__(spark, output_dir)
        self.channel, self.dashboard = channel, dashboard
        self.history = RecentHistory(self.folder, {"metric": "string"}, rule)

    def transform(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        return unpivot_metrics(
            aggregate_closed_buckets(feed, messages), ["ts"], kpis.ALERT_METRICS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts = checkpoint(
            self.history.new_alerts(batch_df, batch_id).select(*self.columns)
        )
        super().store(alerts, batch_id)
        period = f"batch {batch_id}"
        messages = alerts.select(
            F.lit(period).alias("period"),
            F.expr("concat(string(ts), '/', metric) AS item"),
            format_alert_message(self.dashboard),
        )
        Outbox(self.output).post(self.name, period, messages, self.channel)


class SeriesAlerts(AppendOnlyJob):
    """Checks incoming readings from monitored apps for anomalies and appends each alert once."""

    name = "series_alerts"
    inputs = ("metric_points",)
    pool = ALERT_POOL
    columns = {**TABLES["metric_points"], **dict.fromkeys(BOUNDS, "double")}

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        *,
        rule: BandRule = DEFAULT_RULE,
    ):
        super().__init__(spark, output_dir)
        self.history = RecentHistory(
            self.folder, {"app_id": "bigint", "metric": "string"}, rule
        )

    def transform(self, points: DataFrame) -> DataFrame:
        return points

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(self.history.new_alerts(batch_df, batch_id), batch_id)


def stream_intraday_metrics(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored logs as streams and return the emitted 15-minute metrics."""
    return IntradayMetrics(spark, output_dir).replay(tables)


def stream_anomaly_alerts(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored logs as streams and return the anomaly alerts."""
    return AnomalyAlerts(spark, output_dir).replay(tables)


def stream_series_alerts(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the monitored time series as a stream and return the alerts with their bounds."""
    return SeriesAlerts(spark, output_dir).replay(tables)
