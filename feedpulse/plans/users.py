"""User-level tables: activity, profiles, sessions and outliers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL, Period
from feedpulse.functions.measures import totals
from feedpulse.functions.times import to_event_date, to_slot_index
from feedpulse.operators import activity
from feedpulse.operators.activity import (
    PROFILE_COLUMNS,
    TWO_WAY_CONDITION,
    union_app_events,
    attributable,
)
from feedpulse.operators.kpis import user_usage_aggregates
from feedpulse.operators.ordered import (
    WindowStep,
    number_sessions,
    apply_window_step,
    with_running_totals,
)
from feedpulse.operators.skew import apply_with_skew_split, summary_join
from feedpulse.sources.schemas import FEED_MEASURES, MEASURES
from feedpulse.sources.tables import Tables, read_feed, read_logs, read_messages
from feedpulse.storage import write_scratch_table

SESSION_GAP = timedelta(minutes=30)


def user_feed_activity(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Count views and likes per date and feed user."""
    feed = attributable(read_feed(spark, tables, period=period))
    return activity.feed_activity(feed).select("date", "user_id", *FEED_MEASURES)


def user_messages_sent(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Count messages sent and distinct receivers per date and sender."""
    senders = _read_user_message_activity(spark, tables, period).where(
        "messages_sent > 0"
    )
    return senders.select("date", "user_id", "messages_sent", "users_sent")


def user_messages_received(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Count messages received and distinct senders per date and receiver."""
    receivers = _read_user_message_activity(spark, tables, period).where(
        "messages_received > 0"
    )
    return receivers.select("date", "user_id", "messages_received", "users_received")


def user_message_activity(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Return the four message measures per date for users who both sent and received that day."""
    return _read_user_message_activity(spark, tables, period).where(TWO_WAY_CONDITION)


def user_activity(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Return the six measures per date and user, excluding one-way messaging as the mart does."""
    return activity.mart_activity(*read_logs(spark, tables, period))


def user_activity_enriched(
    spark: SparkSession,
    tables: Tables,
    *,
    period: Period | None = None,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Join :func:`user_activity` to every profile the user has had in the feed, one row for each.

    Users with no feed events are dropped. Pass precomputed ``profiles`` to avoid a full scan.
    """
    if profiles is None:
        profiles = activity.profiles(read_feed(spark, tables))
    enriched = user_activity(spark, tables, period=period).join(profiles, "user_id")
    return enriched.select("date", "user_id", *MEASURES, *PROFILE_COLUMNS)


def user_daily_activity(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Return all six measures per date and user, including users who only sent or only received."""
    daily_activity = activity.daily_activity(*read_logs(spark, tables, period))
    return daily_activity.where("user_id IS NOT NULL").select(
        "date", "user_id", *MEASURES
    )


def user_first_seen(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the first feed date per user and acquisition source."""
    return activity.first_seen(read_feed(spark, tables)).select(
        "user_id", "source", "start_date"
    )


def user_profiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each user's distinct profiles. ``profiles`` is the user's join fan-out in the mart."""
    return (
        read_feed(spark, tables)
        .where("user_id IS NOT NULL")
        .groupBy("user_id", *PROFILE_COLUMNS)
        .agg(
            F.count("*").alias("events"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .withColumn("profiles", F.count("*").over(Window.partitionBy("user_id")))
    )


def profile_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build an SCD Type 2 user dimension, where each profile is valid until the next one starts.

    Timestamp ties resolve to the greatest profile by age, gender and os. Reverting to an earlier
    profile starts a new version.
    """
    return apply_with_skew_split(
        attributable(read_feed(spark, tables)), ["user_id"], _build_profile_versions
    )


def app_sessions(
    spark: SparkSession, tables: Tables, *, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each user's events across both services, splitting on inactivity over ``gap``."""
    events = attributable(union_app_events(*read_logs(spark, tables)))
    return (
        number_sessions(events, "user_id", "time", gap, user_usage_aggregates())
        .groupBy("user_id", "session_number")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.expr("sum(feed_events + message_events) AS events"),
            *totals(*FEED_MEASURES),
            F.sum("message_events").alias("messages"),
        )
    )


def heavy_user_outliers(
    spark: SparkSession, tables: Tables, *, multiplier: float = 3.0
) -> DataFrame:
    """Find users whose daily views, likes or messages are high outliers among that day's users.

    The threshold ``up`` is the third quartile plus ``multiplier`` interquartile ranges, and
    ``share`` is the user's fraction of the daily total.
    """
    daily_usage = write_scratch_table(
        attributable(union_app_events(*read_logs(spark, tables)))
        .groupBy(to_event_date(), "user_id")
        .agg(*user_usage_aggregates())
        .withColumnRenamed("message_events", "messages")
        .drop("feed_events")
    )
    volumes = daily_usage.unpivot(["date", "user_id"], None, "metric", "value").where(
        "value > 0"
    )
    # Exact percentile keeps one counter per distinct volume; n events yield at most sqrt(2n).
    quartiles = F.percentile("value", [0.25, 0.75])
    thresholds = volumes.groupBy("date", "metric").agg(
        (quartiles[1] + multiplier * (quartiles[1] - quartiles[0])).alias("up"),
        F.sum("value").alias("total"),
    )
    return (
        summary_join(volumes, thresholds, ["date", "metric"])
        .where("value > up")
        .selectExpr(
            "date", "metric", "user_id", "value", "up", "value / total AS share"
        )
    )


def _read_user_message_activity(
    spark: SparkSession, tables: Tables, period: Period | None
) -> DataFrame:
    messages = read_messages(spark, tables, period=period)
    return activity.message_activity(messages).where("user_id IS NOT NULL")


def _build_profile_versions(feed: DataFrame, split: bool) -> DataFrame:
    def with_previous_profile(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("earlier", F.lag("profile").over(window))

    def with_valid_to(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("valid_to", F.lead("time").over(window))

    def apply_per_user(df: DataFrame, step: WindowStep) -> DataFrame:
        return apply_window_step(df, ["user_id"], "time", step, split=split)

    observed_profiles = feed.groupBy("user_id", "time").agg(
        F.max(F.struct(*PROFILE_COLUMNS)).alias("profile")
    )
    changes = (
        apply_per_user(observed_profiles, WindowStep(with_previous_profile, before=1))
        .where("profile IS DISTINCT FROM earlier")
        .drop("earlier")
    )
    # A shared account may change profile on every row, so version numbering also needs to be
    # split into time blocks to handle skew.
    versions = with_running_totals(
        write_scratch_table(changes) if split else changes,
        ["user_id"],
        ["time"],
        {"version": F.lit(1)},
        split=split,
        block=to_slot_index("time", BUCKET_INTERVAL),
    )
    return apply_per_user(versions, WindowStep(with_valid_to, after=1)).selectExpr(
        "user_id",
        "int(version) AS version",
        "profile.*",
        "time AS valid_from",
        "valid_to",
    )
