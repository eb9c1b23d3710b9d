"""Alert when a streaming log stops. Band alerts cannot detect this, as they need incoming rows."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.clock import BUCKET_INTERVAL
from feedpulse.functions.times import to_epoch_micros, from_epoch_micros, to_slot_index
from feedpulse.lanes import ALERT_POOL
from feedpulse.operators.activity import union_app_events
from feedpulse.session import session_settings
from feedpulse.sinks.outbox import Outbox
from feedpulse.sources.schemas import LOGS, union_by_name
from feedpulse.sources.tables import Tables
from feedpulse.storage import checkpoint
from feedpulse.streaming.job import (
    ALLOWED_DELAY,
    CLOCK_TABLE,
    EMPTY_BATCHES_SETTING,
    ClockDrivenJob,
    with_route,
    tick,
)
from feedpulse.streaming.silence_state import (
    CHANGE_SCHEMA,
    HEARTBEAT_SCHEMA,
    SERVICES,
    STATE_SCHEMA,
    SilenceDetector,
    pulses,
)

_TIME_COLUMNS = ("start_ts", "last_seen", "resumed_at")


class SilenceAlerts(ClockDrivenJob):
    """Sends one alert each time a service goes silent, and records when it resumes.

    A silence starts at a 15-minute bucket with no accepted rows that directly follows a bucket with
    some. The alert is raised once the empty bucket's allowed lateness has passed. The clock is
    driven by ``loaded_at``; if both logs stop, a per-service state timeout advances it, even across
    restarts. If the rows turn out to have been only delayed, the alert is withdrawn.

    The output table is a changelog with one row per ``change``, which ``result`` reduces to one row
    per silence.
    """

    name = "silence_alerts"
    inputs = (*LOGS, CLOCK_TABLE)
    pool = ALERT_POOL
    runs_on = 2 * BUCKET_INTERVAL + ALLOWED_DELAY
    columns = {
        "service": "string",
        **dict.fromkeys(_TIME_COLUMNS, "timestamp_ntz"),
        "change": "string",
    }

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        *,
        channel: str | None = None,
        dashboard: str | None = None,
    ):
        super().__init__(spark, output_dir)
        self.channel, self.dashboard = channel, dashboard

    def start(
        self, streams: Mapping[str, DataFrame], **trigger: str | bool
    ) -> StreamingQuery:
        # Timeouts need no-data micro-batches, which would keep an availableNow run from terminating.
        if is_long_running := not trigger.get("availableNow"):
            # After a restart, Spark does not check timeouts until it has run the first batch.
            tick(self.folder, None)
        with session_settings(
            self.spark, {EMPTY_BATCHES_SETTING: str(is_long_running)}
        ):
            return super().start(streams, **trigger)

    def transform(
        self, feed_df: DataFrame, messages_df: DataFrame, ticks_df: DataFrame
    ) -> DataFrame:
        accepted_time = F.when(F.col("route") == "accepted", F.col("time"))
        events_df = union_app_events(feed_df, messages_df).select(
            "in_feed", "user_id", "time", "loaded_at"
        )
        activity_df = with_route(events_df).select(
            F.when(F.col("in_feed"), SERVICES[0])
            .otherwise(SERVICES[1])
            .alias("service"),
            to_slot_index(accepted_time, BUCKET_INTERVAL).alias("bucket"),
            to_epoch_micros(accepted_time).alias("time"),
            to_epoch_micros("loaded_at").alias("clock"),
        )
        detector = SilenceDetector(
            *(
                duration // timedelta.resolution
                for duration in (BUCKET_INTERVAL, ALLOWED_DELAY)
            )
        )
        return (
            union_by_name(
                [
                    activity_df,
                    ticks_df.select(to_epoch_micros("ticked_at").alias("clock")),
                ]
            )
            .mapInArrow(pulses, HEARTBEAT_SCHEMA)
            .groupBy("service")
            .applyInPandasWithState(
                detector.update,
                CHANGE_SCHEMA,
                STATE_SCHEMA,
                "append",
                "ProcessingTimeTimeout",
            )
            .withColumns({name: from_epoch_micros(name) for name in _TIME_COLUMNS})
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if (changes_df := checkpoint(batch)).isEmpty():
            return
        super().store(changes_df, batch_id)
        period = f"batch {batch_id}"
        alert_text = F.format_string(
            "<b>The %s is silent</b>\nNo rows since: %s\nFirst empty bucket: %s",
            *(
                F.col(name).cast("string")
                for name in ("service", "last_seen", "start_ts")
            ),
        )
        alerts_df = changes_df.where("change = 'raised'").select(
            F.lit(period).alias("period"),
            F.expr("concat(string(start_ts), '/', service) AS item"),
            F.concat_ws("\n", alert_text, F.lit(self.dashboard or None)).alias(
                "message"
            ),
        )
        Outbox(self.output).post(self.name, period, alerts_df, self.channel)

    def journal(self) -> DataFrame:
        """Return every ``raised``, ``revised`` or ``withdrawn`` change, with its ``batch``."""
        return self._journal().read()

    def result(self) -> DataFrame:
        latest_change = F.expr(
            "max_by(struct(last_seen, resumed_at, change), batch) AS latest"
        )
        silences_df = self.journal().groupBy("service", "start_ts").agg(latest_change)
        valid_df = silences_df.where("latest.change != 'withdrawn'")
        return valid_df.select(
            "service", "start_ts", "latest.last_seen", "latest.resumed_at"
        )


def stream_silence_alerts(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored logs and return the silences raised, including those after the logs end."""
    return SilenceAlerts(spark, output_dir).replay(tables)
