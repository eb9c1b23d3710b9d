"""Acquisition, retention and activation of user cohorts, by start date and acquisition source.

A user counts as new once for each distinct source in their feed events, including a null source.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import WEEK
from feedpulse.operators.activity import (
    active_days,
    union_app_events,
    attributable,
    first_seen,
)
from feedpulse.operators.skew import HotKeys
from feedpulse.sources.tables import Tables, read_feed, read_logs
from feedpulse.storage import checkpoint, write_scratch_table

COHORT_KEYS = ("start_date", "source")


def new_users_by_source(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count new users per cohort, with the daily total and a running total per source."""
    new_users_sum = F.sum("new_users")
    return (
        first_seen(read_feed(spark, tables))
        .groupBy(*COHORT_KEYS)
        .agg(F.count("*").alias("new_users"))
        .withColumn("day_total", new_users_sum.over(Window.partitionBy("start_date")))
        .withColumn(
            "running_total",
            new_users_sum.over(Window.partitionBy("source").orderBy("start_date")),
        )
    )


def new_users_total(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count new users per day, summed over all sources."""
    user_starts = first_seen(read_feed(spark, tables))
    return user_starts.groupBy("start_date").agg(F.count("*").alias("new_users"))


def retention_cohorts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each cohort's retention by ``day_number``, counting activity in either service."""
    feed, messages = read_logs(spark, tables)
    # Every member is active on day 0, so the maximum retained count is the cohort size.
    cohort_size = F.max("retained").over(Window.partitionBy(*COHORT_KEYS))
    return (
        first_seen(feed)
        .join(active_days(feed, messages), "user_id")
        .where("date >= start_date")
        .groupBy(*COHORT_KEYS, F.datediff("date", "start_date").alias("day_number"))
        .agg(F.count("*").alias("retained"))
        .select(
            *COHORT_KEYS, "day_number", cohort_size.alias("cohort_size"), "retained"
        )
        .withColumn("retention", F.expr("retained / cohort_size"))
    )


def activation_funnel(
    spark: SparkSession, tables: Tables, *, within: timedelta = WEEK
) -> DataFrame:
    """Count the users in each cohort who viewed a post, then liked one, then sent a message.

    Each stage is the user's first such event at or after the previous stage, and all must happen
    less than ``within`` after the user's start time. One scan of the logs finds the start times and
    hot keys. A second keeps the events in each user's activation window, which feed the stages.
    """
    events = attributable(union_app_events(*read_logs(spark, tables)))
    user_stats = checkpoint(
        events.groupBy("user_id", "source").agg(
            F.expr("min(IF(in_feed, time, NULL)) AS start_time"),
            F.expr("count(*) AS events"),
        )
    )
    hot_keys = HotKeys.measure(user_stats, ["user_id"], "events")
    user_starts = user_stats.where("start_time IS NOT NULL").drop("events")

    funnel_events = events.where("NOT in_feed OR action IN ('view', 'like')")
    activation_events = write_scratch_table(
        hot_keys.join(funnel_events.select("user_id", "time", "action"), user_starts)
        .where(
            F.expr("time >= start_time")
            & (F.col("time") < F.col("start_time") + F.lit(within))
        )
        .drop("start_time")
    )
    cohort_users = checkpoint(
        activation_events.unionByName(user_starts, allowMissingColumns=True)
        .groupBy("user_id", "source")
        .agg(
            F.expr("date(min(start_time)) AS start_date"),
            F.expr("min(IF(action = 'view', time, NULL)) AS viewed_at"),
            F.expr("max(IF(action IS NULL, time, NULL)) AS last_message"),
        )
    )
    likes = activation_events.where("action = 'like'").selectExpr(
        "user_id", "source AS liked_under", "time"
    )
    first_likes = (
        hot_keys.join(likes, cohort_users)
        .where("source <=> liked_under AND time >= viewed_at")
        .groupBy("user_id", *COHORT_KEYS, "last_message")
        .agg(F.min("time").alias("liked_at"))
    )
    return (
        cohort_users.unionByName(first_likes, allowMissingColumns=True)
        .groupBy(*COHORT_KEYS)
        .agg(
            F.expr("count_if(liked_at IS NULL) AS new_users"),
            F.expr("count(viewed_at) AS viewed"),
            F.expr("count(liked_at) AS liked"),
            F.expr("count_if(last_message >= liked_at) AS messaged"),
        )
    )
