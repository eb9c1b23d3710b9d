"""App KPIs per day and per 15-minute bucket."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.measures import ctr, totals, view_and_like_counts
from feedpulse.functions.times import to_bucket_start, to_event_date
from feedpulse.operators.activity import union_app_events, attributable, drop_null_times

AUDIENCE_SPLIT_METRICS = ("feed_only", "messenger_only", "both_services")
NEW_USER_METRICS = ("new_users", "new_users_ads", "new_users_organic")
CONTENT_METRICS = ("ctr", "views", "likes", "uniq_posts", "messages")
HEADLINE_METRICS = ("dau", *NEW_USER_METRICS, *CONTENT_METRICS)
ALERT_METRICS = (
    "active_users_feed",
    "active_users_mess",
    "views",
    "likes",
    "ctr",
    "messages",
)

BOTH_LOGS_HAVE_EVENTS = "feed_events > 0 AND message_events > 0"
USAGE_COLUMNS = ("feed_events", "message_events", "views", "likes")


def user_usage_aggregates() -> list[Column]:
    """Return aggregates that compute the ``USAGE_COLUMNS`` from one user's app events."""
    return [
        F.expr("count_if(in_feed) AS feed_events"),
        F.expr("count_if(NOT in_feed) AS message_events"),
        *view_and_like_counts(),
    ]


def audience_usage_aggregates() -> list[Column]:
    """Return aggregates for usage totals and active user counts.

    The input must have one row of ``USAGE_COLUMNS`` per user, which avoids distinct counts.
    """
    in_feed = "user_id IS NOT NULL AND feed_events > 0"
    in_messenger = "user_id IS NOT NULL AND message_events > 0"
    return [
        *totals(*USAGE_COLUMNS),
        F.expr("sum(IF(user_id IS NULL, 0, message_events)) AS messages"),
        F.expr("count(user_id) AS active_users"),
        F.expr(f"count_if({in_feed}) AS active_users_feed"),
        F.expr(f"count_if({in_messenger}) AS active_users_mess"),
        F.expr(f"count_if({in_feed} AND message_events = 0) AS feed_only"),
        F.expr(f"count_if({in_messenger} AND feed_events = 0) AS messenger_only"),
        F.expr(f"count_if({in_feed} AND message_events > 0) AS both_services"),
    ]


def aggregate_usage(events: DataFrame, *keys: str) -> DataFrame:
    """Compute event totals and exact user counts for both services per key, in a single scan."""
    per_user = events.groupBy(*keys, "user_id").agg(*user_usage_aggregates())
    return per_user.groupBy(*keys).agg(*audience_usage_aggregates()).select("*", ctr())


def daily_usage(events: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_usage` per ``date``, renaming ``active_users`` to ``dau``."""
    usage = aggregate_usage(
        drop_null_times(events).withColumn("date", to_event_date()), "date"
    )
    return usage.withColumnRenamed("active_users", "dau")


def alert_metrics(usage: DataFrame) -> DataFrame:
    """Select the ``ALERT_METRICS`` for buckets in which both logs have events."""
    return usage.where(BOTH_LOGS_HAVE_EVENTS).select("ts", *ALERT_METRICS)


def bucket_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the ``ALERT_METRICS`` per 15-minute bucket ``ts``, excluding null user IDs."""
    events = attributable(union_app_events(feed, messages)).withColumn(
        "ts", to_bucket_start()
    )
    return alert_metrics(aggregate_usage(events, "ts"))


def feed_kpis(feed: DataFrame) -> DataFrame:
    """Compute the feed's ``dau``, ``likes``, ``views``, ``ctr`` and ``uniq_posts`` per date."""
    return (
        drop_null_times(feed)
        .groupBy(to_event_date())
        .agg(
            F.count_distinct("user_id").alias("dau"),
            F.count_distinct("post_id").alias("uniq_posts"),
            *view_and_like_counts(),
        )
        .select("date", "dau", "likes", "views", ctr(), "uniq_posts")
    )


def new_users(starts: DataFrame) -> DataFrame:
    """Compute the ``NEW_USER_METRICS`` per ``date`` from one row per user and source."""
    return starts.groupBy(F.col("start_date").alias("date")).agg(
        F.expr("count(*) AS new_users"),
        F.expr("count_if(source = 'ads') AS new_users_ads"),
        F.expr("count_if(source = 'organic') AS new_users_organic"),
    )


def daily_content(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return :func:`daily_usage` for both logs, with the distinct post count as ``uniq_posts``."""
    posts = (
        drop_null_times(feed)
        .groupBy(to_event_date())
        .agg(F.count_distinct("post_id").alias("uniq_posts"))
    )
    return daily_usage(union_app_events(feed, messages)).join(posts, "date", "left")


def daily_overview(
    feed: DataFrame, messages: DataFrame, starts: DataFrame
) -> DataFrame:
    """Compute the ``HEADLINE_METRICS`` and ``AUDIENCE_SPLIT_METRICS`` for each date in either log.

    ``starts`` holds every user's ``start_date`` per ``source``, over the full history. The content
    metrics are null on dates when either log has no events.
    """
    return (
        daily_content(feed, messages)
        .join(new_users(starts), "date", "left")
        .selectExpr(
            "date",
            "dau",
            *AUDIENCE_SPLIT_METRICS,
            *(f"coalesce({name}, 0) AS {name}" for name in NEW_USER_METRICS),
            *(
                f"IF({BOTH_LOGS_HAVE_EVENTS}, {name}, NULL) AS {name}"
                for name in CONTENT_METRICS
            ),
        )
    )
