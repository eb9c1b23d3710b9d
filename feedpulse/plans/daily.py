"""Daily app KPIs over the full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import Period
from feedpulse.functions.measures import ctr, totals
from feedpulse.functions.times import to_event_date, to_local_date
from feedpulse.operators import kpis
from feedpulse.operators.activity import union_app_events, first_seen, drop_null_times
from feedpulse.operators.series import unpivot_metrics, with_pct_changes
from feedpulse.sources.tables import Tables, read_feed, read_logs, read_messages

TIME_ZONES = ("UTC", "Europe/Berlin", "Asia/Kolkata", "America/Los_Angeles")


def feed_daily_kpis(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Compute the feed's active users, likes, views, CTR and distinct posts per day."""
    return kpis.feed_kpis(read_feed(spark, tables, period=period))


def feed_daily_content(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Compute the feed's likes, views, CTR and distinct posts per day, without counting users."""
    return feed_daily_kpis(spark, tables, period=period).drop("dau")


def messages_daily(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Count messages with a non-null sender per day."""
    messages = drop_null_times(read_messages(spark, tables, period=period))
    return messages.groupBy(to_event_date()).agg(F.count("user_id").alias("messages"))


def app_daily_metrics(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Return daily feed and messenger metrics for the days on which both logs have events."""
    content = kpis.daily_content(*read_logs(spark, tables, period))
    return content.where(kpis.BOTH_LOGS_HAVE_EVENTS).select(
        "date", "likes", "views", "ctr", "messages", "uniq_posts"
    )


def app_scorecard(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the app report's nine headline metrics per day, with 1- and 7-day percent changes."""
    feed, messages = read_logs(spark, tables)
    overview = kpis.daily_overview(feed, messages, first_seen(feed))
    return with_pct_changes(
        unpivot_metrics(overview, ["date"], kpis.HEADLINE_METRICS), ["metric"], "date"
    )


def local_day_kpis(
    spark: SparkSession, tables: Tables, *, time_zones: Sequence[str] = TIME_ZONES
) -> DataFrame:
    """Compute app KPIs by local date in each time zone, accounting for daylight saving time."""
    local_dates = {
        f"date_{i}": to_local_date("time", zone) for i, zone in enumerate(time_zones)
    }
    zone_structs = (
        F.struct(F.lit(zone).alias("time_zone"), F.col(name).alias("date"))
        for zone, name in zip(time_zones, local_dates, strict=True)
    )
    # Pre-aggregate by user and local dates before exploding to one row per time zone.
    user_days = (
        drop_null_times(union_app_events(*read_logs(spark, tables)))
        .withColumns(local_dates)
        .groupBy("user_id", *local_dates)
        .agg(*kpis.user_usage_aggregates())
        .select("*", F.inline(F.array(*zone_structs)))
        .groupBy("time_zone", "date", "user_id")
        .agg(*totals(*kpis.USAGE_COLUMNS))
    )
    daily_totals = user_days.groupBy("time_zone", "date").agg(
        *kpis.audience_usage_aggregates()
    )
    return daily_totals.select(
        "time_zone",
        "date",
        F.col("active_users").alias("dau"),
        "views",
        "likes",
        ctr(),
        "messages",
    )
