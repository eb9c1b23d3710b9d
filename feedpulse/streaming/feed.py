"""Streaming feed metrics: counts by dimension, sessions and trending posts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL
from feedpulse.functions.measures import totals, view_and_like_counts
from feedpulse.functions.times import to_event_date, to_slot_index, slot_start
from feedpulse.operators.activity import attributable
from feedpulse.operators.ranking import top_per_group
from feedpulse.operators.skew import repartition_args
from feedpulse.operators.slices import MART_DIMENSIONS, SLICE_KEYS, explode_slices
from feedpulse.plans.users import SESSION_GAP
from feedpulse.sinks.partitioned import PartitionedTable
from feedpulse.sinks.snapshots import SnapshotTable
from feedpulse.sources.schemas import QUARTER_HOUR
from feedpulse.sources.tables import Tables
from feedpulse.storage import checkpoint, scratch_space
from feedpulse.streaming.job import (
    ALLOWED_DELAY,
    AppendOnlyJob,
    StreamJob,
    filter_on_time,
)

TRENDING_WINDOW = timedelta(hours=1)
TRENDING_TOP_N = 3

_VOLUME_COLUMNS = dict.fromkeys(("events", "views", "likes"), "bigint")


class FeedSlices(StreamJob):
    """Maintains daily feed event counts by OS, gender and age, including arbitrarily late data.

    No watermark is needed: the state is one row per day and slice, the same size as the result.
    """

    name = "feed_slices"
    inputs = ("feed_actions",)
    output_mode = "update"
    keys = ("event_date", *SLICE_KEYS)
    columns = {
        "event_date": "date",
        **dict.fromkeys(SLICE_KEYS, "string"),
        **_VOLUME_COLUMNS,
        "last_loaded_at": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._table = SnapshotTable(self.folder / "rows", self.columns)

    def transform(self, feed: DataFrame) -> DataFrame:
        events = attributable(feed).withColumn("event_date", to_event_date())
        return (
            explode_slices(events, MART_DIMENSIONS)
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("events"),
                *view_and_like_counts(),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch holds running totals rather than increments, so the upsert is idempotent.
        self._table.upsert(batch_df, self.keys)

    def result(self) -> DataFrame:
        return self._table.read()


class FeedSessions(AppendOnlyJob):
    """Appends each feed session once no further event can extend it.

    Closing a session requires microsecond precision, which watermarks lack, so open sessions are
    persisted between micro-batches in a state table. Writes alternate between two ``slot``
    partitions, so a retried batch reads the same sessions.
    """

    name = "feed_sessions"
    inputs = ("feed_actions",)
    columns = {
        "user_id": "bigint",
        **dict.fromkeys(("start_time", "end_time"), "timestamp_ntz"),
        **_VOLUME_COLUMNS,
    }

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        columns = {**self.columns, "slot": "int"}
        self._open = PartitionedTable(self.folder / "open", columns, ["slot"])

    def transform(self, feed: DataFrame) -> DataFrame:
        return filter_on_time(feed.select("user_id", "action", "time", "loaded_at"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Events in a gap-sized bucket share a session; pre-aggregate so hot users shuffle few rows.
        partial_sessions = batch_df.groupBy(
            "user_id", to_slot_index("time", SESSION_GAP)
        ).agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count("*").alias("events"),
            *view_and_like_counts(),
        )
        user_window = Window.partitionBy("user_id").orderBy("start_time")
        previous_end_time = F.max("end_time").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = checkpoint(
            self.open_after(batch_id - 1)
            .union(partial_sessions.select(*self.columns))
            .withColumn(
                "resumes", F.col("start_time") > previous_end_time + SESSION_GAP
            )
            .withColumn("visit", F.count_if("resumes").over(user_window))
            .groupBy("user_id", "visit")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                *totals(*_VOLUME_COLUMNS),
            )
        )
        max_event_time = sessions.agg(F.max("end_time")).scalar()
        is_closed = F.col("end_time") + (SESSION_GAP + ALLOWED_DELAY) < max_event_time
        super().store(sessions.where(is_closed), batch_id)
        self._open.replace_partition(sessions.where(~is_closed), slot=batch_id % 2)

    def open_after(self, batch_id: int) -> DataFrame:
        """Return the sessions open after ``batch_id``, which must be one of the last two batches."""
        return self._open.read(only=[batch_id % 2]).drop("slot")

    def _tables(self) -> list[PartitionedTable]:
        return [*super()._tables(), self._open]


class TrendingPosts(AppendOnlyJob):
    """Appends the most viewed posts of each closed one-hour window, sliding every 15 minutes.

    Views are counted per post and 15-minute bucket. Only counts still needed by an open window are
    persisted between micro-batches. Writes alternate between two ``slot`` partitions, so a retried
    batch reads the same counts. A window that opens and closes within one batch stores no state.
    """

    name = "trending_posts"
    inputs = ("feed_actions",)
    columns = {
        "window_start": "timestamp_ntz",
        "position": "int",
        "post_id": "bigint",
        "views": "bigint",
    }

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        columns = {
            **dict.fromkeys(("post_id", QUARTER_HOUR, "views"), "bigint"),
            "slot": "int",
        }
        self._open = PartitionedTable(self.folder / "open", columns, ["slot"])

    def transform(self, feed: DataFrame) -> DataFrame:
        views = filter_on_time(
            feed.where("action = 'view' AND post_id IS NOT NULL"), ["time"]
        )
        return views.select(
            "post_id", to_slot_index("time", BUCKET_INTERVAL).alias(QUARTER_HOUR)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_counts = self.open_after(batch_id - 1)
        batch_counts = batch_df.groupBy("post_id", QUARTER_HOUR).agg(
            F.count("*").alias("views")
        )
        with scratch_space(self.spark) as materialize:
            counts = materialize(batch_counts.unionByName(previous_counts))
            previous_last_closed = _last_closed_window(previous_counts)
            last_closed = _last_closed_window(counts)
            start = F.col("start")
            # No skew on post_id: a post has at most a few rows per bucket, whatever its view count.
            window_counts = (
                counts.repartition(*repartition_args(counts), "post_id")
                .withColumn(
                    "back",
                    F.explode(F.lit(list(range(TRENDING_WINDOW // BUCKET_INTERVAL)))),
                )
                .withColumn("start", F.col(QUARTER_HOUR) - F.col("back"))
                .where((start > previous_last_closed) & (start <= last_closed))
                .groupBy("start", "post_id")
                .agg(*totals("views"))
            )
            top_posts = top_per_group(
                window_counts, ["start"], [F.desc("views"), "post_id"], TRENDING_TOP_N
            )
            super().store(
                top_posts.withColumn(
                    "window_start", slot_start(start, BUCKET_INTERVAL)
                ),
                batch_id,
            )
            open_buckets = counts.where(F.col(QUARTER_HOUR) > last_closed).groupBy(
                "post_id", QUARTER_HOUR
            )
            self._open.replace_partition(
                open_buckets.agg(*totals("views")), slot=batch_id % 2
            )

    def open_after(self, batch_id: int) -> DataFrame:
        """Return ``views`` per post and 15-minute bucket for windows open after ``batch_id``.

        Only the last two batches are available.
        """
        return self._open.read(only=[batch_id % 2]).drop("slot")

    def _tables(self) -> list[PartitionedTable]:
        return [*super()._tables(), self._open]


def stream_feed_slices(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed log as a stream and return daily event counts by dimension."""
    return FeedSlices(spark, output_dir).replay(tables)


def stream_feed_sessions(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed log as a stream and return the closed sessions."""
    return FeedSessions(spark, output_dir).replay(tables)


def stream_trending_posts(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed log as a stream and return the top three posts per closed one-hour window."""
    return TrendingPosts(spark, output_dir).replay(tables)


def _last_closed_window(counts: DataFrame) -> int:
    """Return the start bucket index of the latest window that can no longer receive events."""
    max_bucket = counts.agg(F.max(QUARTER_HOUR)).first()[0]
    return (
        -(2**63)
        if max_bucket is None
        else max_bucket - (TRENDING_WINDOW + ALLOWED_DELAY) // BUCKET_INTERVAL
    )
