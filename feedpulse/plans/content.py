"""Post engagement metrics based on views and likes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL, DAY
from feedpulse.functions.measures import ctr, totals, view_and_like_counts
from feedpulse.functions.times import to_event_date, seconds_between, to_slot_index
from feedpulse.operators.activity import attributable, drop_null_times
from feedpulse.operators.ordered import match_as_of
from feedpulse.operators.ranking import cumulative_counts, top_per_group
from feedpulse.operators.skew import apply_with_skew_split
from feedpulse.sources.schemas import FEED_MEASURES
from feedpulse.sources.tables import Tables, read_feed


def like_attribution(
    spark: SparkSession, tables: Tables, *, within: timedelta = DAY
) -> DataFrame:
    """Attribute each like to the same user's latest view of the post, at most ``within`` earlier.

    Unmatched likes are kept with a null ``view_time``; these likes inflate CTR.
    """

    def match_to_views(actions: DataFrame, split: bool) -> DataFrame:
        is_like = F.col("action") == "like"
        return match_as_of(
            actions,
            ["user_id", "post_id"],
            is_probe=is_like,
            tolerance=within,
            split=split,
        )

    likes = apply_with_skew_split(
        attributable(_read_post_actions(spark, tables)), ["user_id"], match_to_views
    )
    return likes.select(
        "user_id",
        "post_id",
        F.col("time").alias("like_time"),
        F.col("probes").alias("like_rows"),
        F.col("matched_time").alias("view_time"),
        seconds_between("matched_time", "time").alias("seconds_to_like"),
    )


def top_posts_daily(
    spark: SparkSession, tables: Tables, *, count: int = 10
) -> DataFrame:
    """Return each day's most viewed posts, with likes, distinct viewers and share of daily views.

    Distinct counts are expensive, so viewers are counted only for the top posts.
    """
    actions = _read_post_actions(spark, tables).withColumn("date", to_event_date())
    post_counts = (
        actions.groupBy("date", "post_id")
        .agg(*view_and_like_counts())
        .where("views > 0")
    )
    top_posts = top_per_group(
        post_counts, ["date"], [F.desc("views"), F.desc("likes"), "post_id"], count
    )
    daily_views = F.sum("rows").over(Window.partitionBy("date"))
    # Group all other posts into one extra row per day, so they count toward the daily total.
    return (
        actions.where("action = 'view'")
        .join(top_posts, ["date", "post_id"], "left")
        .groupBy(
            "date", "position", F.expr("IF(position > 0, post_id, NULL) AS post_id")
        )
        .agg(
            *(F.max(name).alias(name) for name in FEED_MEASURES),
            F.expr("count(DISTINCT IF(position > 0, user_id, NULL)) AS viewers"),
            F.count("*").alias("rows"),
        )
        .withColumns({"ctr": ctr(), "view_share": F.col("views") / daily_views})
        .where("position > 0")
        .drop("rows")
    )


def post_performance(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each post's lifetime totals, reach and CTR, and when it reached half of its views."""
    return apply_with_skew_split(
        _read_post_actions(spark, tables), ["post_id"], _compute_post_performance
    )


def _compute_post_performance(actions: DataFrame, split: bool) -> DataFrame:
    lifetime_metrics = (
        actions.groupBy("post_id", "user_id")
        .agg(*view_and_like_counts())
        .groupBy("post_id")
        .agg(
            *totals(*FEED_MEASURES),
            F.expr("count(IF(views > 0, user_id, NULL)) AS viewers"),
            F.expr("count(IF(likes > 0, user_id, NULL)) AS likers"),
        )
        .select("*", ctr())
    )
    views = actions.where("action = 'view'")
    time_bucket = to_slot_index("time", BUCKET_INTERVAL)
    view_times = (
        cumulative_counts(views, ["post_id"], "time", split=split, block=time_bucket)
        .groupBy("post_id")
        .agg(
            F.min("time").alias("first_view"),
            F.expr("min(IF(2 * rank >= rank_total, time, NULL)) AS half_views_at"),
            F.max("time").alias("last_view"),
        )
    )
    return lifetime_metrics.join(view_times, "post_id", "left")


def _read_post_actions(spark: SparkSession, tables: Tables) -> DataFrame:
    feed = drop_null_times(read_feed(spark, tables))
    return feed.where("post_id IS NOT NULL AND action IN ('view', 'like')")
