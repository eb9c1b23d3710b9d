"""Messenger metrics: message volume, conversation pairs and reply times."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import DAY
from feedpulse.functions.measures import totals
from feedpulse.functions.times import to_event_date, seconds_between
from feedpulse.operators.activity import attributable, drop_null_times
from feedpulse.operators.ordered import match_as_of
from feedpulse.operators.ranking import exact_quantiles
from feedpulse.operators.skew import apply_with_skew_split
from feedpulse.sources.tables import Tables, read_messages
from feedpulse.storage import write_scratch_table

PAIR_KEYS = ("user_a", "user_b")


def with_user_pair(messages: DataFrame) -> DataFrame:
    """Key messages by user pair (lower id as ``user_a``), dropping self-messages and null ids."""
    return messages.where("user_id != receiver_id").selectExpr(
        "least(user_id, receiver_id) AS user_a",
        "greatest(user_id, receiver_id) AS user_b",
        "user_id < receiver_id AS from_a",
        "time",
    )


def messenger_daily_kpis(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count daily messages, senders, receivers, users who sent and received, and conversations."""
    messages = attributable(read_messages(spark, tables))
    daily_counts = (
        messages.selectExpr(
            "time", "stack(2, user_id, 1, 0, receiver_id, 0, 1) AS (id, sent, got)"
        )
        .where("id IS NOT NULL")
        .groupBy(to_event_date(), "id")
        .agg(*totals("sent", "got"))
        .groupBy("date")
        .agg(
            F.expr("sum(sent) AS messages"),
            F.expr("count_if(sent > 0) AS senders"),
            F.expr("count_if(got > 0) AS receivers"),
            F.expr("count_if(sent > 0 AND got > 0) AS two_way_users"),
        )
    )
    conversations = (
        with_user_pair(messages)
        .groupBy(to_event_date())
        .agg(F.count_distinct(*PAIR_KEYS).alias("conversations"))
    )
    return daily_counts.join(conversations, "date", "left").fillna(0, ["conversations"])


def conversation_pairs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return message counts by direction, first and last times, and active days per user pair."""
    return (
        with_user_pair(read_messages(spark, tables))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("count_if(from_a) AS a_to_b"),
            F.expr("count_if(NOT from_a) AS b_to_a"),
            F.expr("bool_or(from_a) AND bool_or(NOT from_a) AS is_mutual"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count_distinct(to_event_date()).alias("active_days"),
        )
    )


def message_reply_times(
    spark: SparkSession, tables: Tables, *, within: timedelta = DAY
) -> DataFrame:
    """Compute the daily reply rate and the median and 90th percentile reply times.

    A reply is the next message in the other direction, strictly later and at most ``within`` later.
    Duplicate messages are counted once.
    """

    def match_replies(messages: DataFrame, split: bool) -> DataFrame:
        # Emit each message twice for the as-of join: as a probe in its own direction and as a
        # candidate reply in the opposite direction.
        timelines = messages.selectExpr(
            *PAIR_KEYS,
            "time",
            "stack(2, from_a, true, NOT from_a, false) AS (from_a, is_waiting)"
        )
        return match_as_of(
            timelines,
            [*PAIR_KEYS, "from_a"],
            is_probe=F.col("is_waiting"),
            tolerance=within,
            split=split,
            forward=True,
            strict=True,
        )

    replies = apply_with_skew_split(
        drop_null_times(with_user_pair(read_messages(spark, tables))),
        PAIR_KEYS,
        match_replies,
    )
    reply_times = write_scratch_table(
        replies.select(
            to_event_date(), seconds_between("time", "matched_time").alias("wait")
        )
    )
    reply_rates = reply_times.groupBy("date").agg(
        F.count("*").alias("messages"),
        F.count("wait").alias("answered"),
        F.expr("count(wait) / count(*) AS reply_rate"),
    )
    probabilities = {"median_seconds": 0.5, "p90_seconds": 0.9}
    quantiles = exact_quantiles(
        reply_times, ["date"], "wait", probabilities, block=F.floor("wait")
    )
    return reply_rates.join(quantiles, "date", "left")
