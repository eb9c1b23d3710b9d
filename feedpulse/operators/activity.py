"""Per-user activity measures and user profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.measures import totals, view_and_like_counts
from feedpulse.functions.times import to_event_date
from feedpulse.sources.schemas import FEED_MEASURES, MEASURES, MESSAGE_MEASURES

PROFILE_COLUMNS = ("age", "gender", "os")
TWO_WAY_CONDITION = "messages_sent > 0 AND messages_received > 0"


def drop_null_times(log: DataFrame) -> DataFrame:
    """Drop rows with a null ``time``."""
    return log.where("time IS NOT NULL")


def attributable(log: DataFrame) -> DataFrame:
    """Keep rows where both ``user_id`` and ``time`` are non-null."""
    return log.where("user_id IS NOT NULL AND time IS NOT NULL")


def union_app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs with an ``in_feed`` flag. Messages are attributed to their sender."""
    return feed.withColumn("in_feed", F.lit(True)).unionByName(
        messages.withColumn("in_feed", F.lit(False)), allowMissingColumns=True
    )


def active_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``date`` pairs with a feed event or a sent message."""
    return (
        attributable(union_app_events(feed, messages))
        .select("user_id", to_event_date())
        .distinct()
    )


def feed_activity(feed: DataFrame) -> DataFrame:
    """Count ``feed_events``, ``views`` and ``likes`` per date and user, keeping null user IDs."""
    return (
        drop_null_times(feed)
        .groupBy(to_event_date(), "user_id")
        .agg(F.count("*").alias("feed_events"), *view_and_like_counts())
    )


def message_activity(messages: DataFrame) -> DataFrame:
    """Aggregate the four message measures per date and user.

    Unknown senders and receivers are grouped under a null ``user_id``.
    """
    return (
        message_pair_contributions(messages)
        .groupBy("date", "user_id")
        .agg(*totals(*MESSAGE_MEASURES))
    )


def daily_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate ``feed_events`` and all six measures per date and user, keeping null user IDs."""
    return (
        feed_activity(feed)
        .unionByName(message_pair_contributions(messages), allowMissingColumns=True)
        .groupBy("date", "user_id")
        .agg(*totals("feed_events", *MEASURES))
    )


def mart_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate the six measures per date and user using the data mart's rules.

    A user's messages count only on days when they both sent and received one.
    """
    return (
        daily_activity(feed, messages)
        .where(f"user_id IS NOT NULL AND (feed_events > 0 OR {TWO_WAY_CONDITION})")
        .selectExpr(
            "date",
            "user_id",
            *FEED_MEASURES,
            *(
                f"IF({TWO_WAY_CONDITION}, {name}, 0) AS {name}"
                for name in MESSAGE_MEASURES
            ),
        )
    )


def profiles(feed: DataFrame) -> DataFrame:
    """Return each user's distinct combinations of ``age``, ``gender`` and ``os``."""
    return (
        feed.where("user_id IS NOT NULL").select("user_id", *PROFILE_COLUMNS).distinct()
    )


def first_seen(feed: DataFrame) -> DataFrame:
    """Return the earliest ``start_time`` and ``start_date`` per user and acquisition source."""
    return (
        attributable(feed)
        .groupBy("user_id", "source")
        .agg(F.min("time").alias("start_time"))
        .withColumn("start_date", to_event_date("start_time"))
    )


def message_pair_contributions(messages: DataFrame) -> DataFrame:
    """Return each sender-receiver pair's daily contribution to both users' message measures.

    Pre-aggregating to one row per date, sender and receiver turns the distinct contact counts
    into plain sums, and a single scan covers both directions.
    """
    return (
        drop_null_times(messages)
        .groupBy(to_event_date(), F.col("user_id").alias("sender_id"), "receiver_id")
        .count()
        .selectExpr("*", "explode(array(true, false)) AS sending")
        .selectExpr(
            "date",
            "IF(sending, sender_id, receiver_id) AS user_id",
            "IF(sending, 0, count) AS messages_received",
            "IF(sending, count, 0) AS messages_sent",
            "int(NOT sending AND sender_id IS NOT NULL) AS users_received",
            "int(sending AND receiver_id IS NOT NULL) AS users_sent",
        )
    )
