"""Active user metrics: by day, by service, over rolling windows and week over week.

A user is active if they have any feed event or send a message. Receiving one does not count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import Period
from feedpulse.functions.times import to_event_date
from feedpulse.operators.activity import active_days, union_app_events, attributable
from feedpulse.operators.kpis import AUDIENCE_SPLIT_METRICS, daily_usage
from feedpulse.operators.series import build_date_spine
from feedpulse.sources.tables import Tables, read_logs
from feedpulse.storage import checkpoint

# Rolling window length in days for each active user metric.
ACTIVE_USER_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 28}


def audience_overlap(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Count daily active users, split into feed only, messenger only and both."""
    events = attributable(union_app_events(*read_logs(spark, tables, period)))
    return daily_usage(events).select("date", "dau", *AUDIENCE_SPLIT_METRICS)


def app_dau(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Count daily active users across both services."""
    return audience_overlap(spark, tables, period=period).select("date", "dau")


def feed_only_users(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Count each day's feed users who sent no messages."""
    return audience_overlap(spark, tables, period=period).select("date", "feed_only")


def messenger_only_users(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Count each day's message senders who had no feed activity."""
    return audience_overlap(spark, tables, period=period).select(
        "date", "messenger_only"
    )


def rolling_active_users(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute exact DAU, WAU, 28-day MAU and stickiness (DAU / MAU) for every date.

    Each window counts a user once, on their last active day within it. Whether a day is the last
    depends only on the gap to the user's next active day, so user-days are aggregated into a
    histogram of gaps, and only that histogram is exploded across the windows.
    """
    max_window_days = max(ACTIVE_USER_WINDOW_DAYS.values())
    next_active_date = F.lead("date").over(
        Window.partitionBy("user_id").orderBy("date")
    )
    gap_histogram = checkpoint(
        active_days(*read_logs(spark, tables))
        .withColumn(
            "days_to_next",
            F.least(F.datediff(next_active_date, "date"), F.lit(max_window_days)),
        )
        .groupBy("date", "days_to_next")
        .count()
    )
    rolling_counts = (
        gap_histogram.selectExpr(
            "*", "explode(sequence(0, days_to_next - 1)) AS days_since"
        )
        .groupBy(F.expr("date + days_since AS date"))
        .agg(
            *(
                F.expr(f"sum(IF(days_since < {days}, count, 0)) AS {name}")
                for name, days in ACTIVE_USER_WINDOW_DAYS.items()
            )
        )
    )
    return (
        build_date_spine(gap_histogram)
        .join(rolling_counts, "date", "left")
        .fillna(0)
        .withColumn("stickiness", F.try_divide("dau", "mau"))
    )


def weekly_user_flows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count each week's new, retained and returned users, and churn since the previous week."""
    event_date = to_event_date()
    previous_active_week = F.lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    weekly_counts = checkpoint(
        attributable(union_app_events(*read_logs(spark, tables)))
        .select(
            "user_id", F.date_sub(event_date, F.weekday(event_date)).alias("week_start")
        )
        .distinct()
        .withColumn("days_away", F.datediff("week_start", previous_active_week))
        .groupBy("week_start")
        .agg(
            F.expr("count(*) AS active_users"),
            F.expr("count_if(days_away IS NULL) AS new_users"),
            F.expr("count_if(days_away = 7) AS retained_users"),
            F.expr("count_if(days_away > 7) AS returned_users"),
        )
    )
    previous_counts = weekly_counts.selectExpr(
        "week_start + 7 AS week_start", "active_users AS active_before"
    )
    return (
        build_date_spine(weekly_counts, "week_start", "7 DAYS")
        .join(weekly_counts, "week_start", "left")
        .join(previous_counts, "week_start", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (active_before)", "active_before - retained_users AS lost_users"
        )
    )
