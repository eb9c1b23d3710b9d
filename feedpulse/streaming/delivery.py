"""Track each chat send request until its delivery is confirmed or times out."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import DAY
from feedpulse.functions.times import format_duration, to_epoch_micros, moment
from feedpulse.sources.schemas import union_by_name
from feedpulse.streaming.job import CLOCK_TABLE, ClockDrivenJob

DELIVERY_LIMIT = timedelta(minutes=3)

# Watermarks have millisecond precision, and rows with the same timestamp may span two batches.
_TIME_MARGIN = timedelta(seconds=1)


class DeliveryTracking(ClockDrivenJob):
    """Appends each send request once: ``delivered`` at its first on-time receipt, or ``overdue``.

    A receipt is on time from ``queued_at`` through ``queued_at + DELIVERY_LIMIT``. Each input must
    arrive in event-time order, but either may run ahead of the other: a request is emitted and
    evicted from state only once both watermarks pass its deadline. If the sender is down and no
    receipts arrive, clock ticks advance both watermarks.
    """

    name = "delivery_tracking"
    inputs = ("send_requests", "delivery_receipts", CLOCK_TABLE)
    runs_on = 2 * DELIVERY_LIMIT
    columns = {
        "request_id": "bigint",
        "report": "string",
        "queued_at": "timestamp_ntz",
        "status": "string",
        "delivered_at": "timestamp_ntz",
    }
    # With this format, a stream-stream join uses one state store per partition instead of four.
    settings = {"spark.sql.streaming.join.stateFormatVersion": "3"}

    def transform(
        self, requests: DataFrame, receipts: DataFrame, ticks: DataFrame
    ) -> DataFrame:
        request_stream = _with_tick_watermark(
            requests.select("request_id", "report", "queued_at"), "queued", ticks
        )
        receipt_stream = _with_tick_watermark(
            receipts, "received", ticks
        ).withColumnRenamed("request_id", "confirms")
        is_on_time = F.col("received").between(
            F.col("queued"), F.col("queued") + DELIVERY_LIMIT
        )
        return (
            request_stream.join(
                receipt_stream,
                F.expr("request_id = confirms") & is_on_time,
                "left_outer",
            )
            .groupBy("queued", "request_id", "report", "queued_at")
            .agg(F.min("received_at").alias("delivered_at"))
            .withColumn(
                "status", F.expr("IF(delivered_at IS NULL, 'overdue', 'delivered')")
            )
        )


def track_deliveries(
    spark: SparkSession,
    requests: DataFrame,
    receipts: DataFrame,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay stored requests and receipts as streams and return each request's delivery status."""
    tables = {"send_requests": requests, "delivery_receipts": receipts}
    return DeliveryTracking(spark, output_dir).replay(tables)


def _with_tick_watermark(
    df: DataFrame, event_time_col: str, ticks: DataFrame
) -> DataFrame:
    """Add ``event_time_col`` from ``<event_time_col>_at``, with a watermark ticks also advance."""
    source_col = f"{event_time_col}_at"
    # With a constant ID, Spark would read only that ID's receipts in a batch without requests.
    placeholder_id_expr = "xxhash64(ticked_at) AS request_id"
    tick_rows = ticks.selectExpr(
        placeholder_id_expr, f"ticked_at AS {source_col}", "true AS is_tick"
    )
    # Watermarks start at the Unix epoch, so shift event time to put even datetime.min after it.
    shifted_micros = to_epoch_micros(source_col) - to_epoch_micros(
        moment(datetime.min) - DAY
    )
    return (
        union_by_name([df, tick_rows])
        .withColumn(event_time_col, F.timestamp_micros(shifted_micros))
        .withWatermark(event_time_col, format_duration(_TIME_MARGIN))
        # Reference the event-time column so Spark does not push this filter below the watermark.
        .where(f"is_tick IS NULL OR {event_time_col} IS NULL")
        .drop("is_tick")
    )
