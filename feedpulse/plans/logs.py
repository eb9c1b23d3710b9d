"""Time-range filters, data quality checks and ad hoc SQL over the raw event logs."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import (
    BUCKET_INTERVAL,
    DAY,
    DEFAULT_CLOCK,
    DEFAULT_RUN_DATE,
    alert_lookback_period,
    trailing_days_period,
)
from feedpulse.functions.measures import totals
from feedpulse.functions.times import to_bucket_start, to_event_date, moment
from feedpulse.operators.activity import union_app_events, attributable, drop_null_times
from feedpulse.sources.schemas import FEED_EVENT, LOGS, MESSAGE_EVENT, Columns
from feedpulse.sources.tables import Tables, read_logs, read_table

HOURLY_TRAFFIC = """
    SELECT log_name, hour(time) AS hour_of_day, count(*) AS events, count(DISTINCT user_id) AS users
    FROM (
        SELECT 'feed' AS log_name, user_id, time, date FROM feed_actions
        UNION ALL
        SELECT 'message', user_id, time, date FROM message_actions
    )
    WHERE date BETWEEN :first_day AND :last_day
    GROUP BY ALL
"""

_FEED_QUALITY_CHECKS = {
    "null_user": "user_id IS NULL",
    "null_target": "post_id IS NULL",
    "odd_action": "action IS NULL OR action NOT IN ('view', 'like')",
    "odd_source": "source IS NULL OR source NOT IN ('ads', 'organic')",
    "null_profile": "age IS NULL OR gender IS NULL OR os IS NULL",
}
_MESSAGE_QUALITY_CHECKS = {
    **dict.fromkeys(_FEED_QUALITY_CHECKS, "false"),
    "null_user": "user_id IS NULL",
    "null_target": "receiver_id IS NULL",
}


def activity_union(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the user and date of every feed action and sent message, including duplicates."""
    events = attributable(union_app_events(*read_logs(spark, tables)))
    return events.select("user_id", to_event_date(), "in_feed")


def filter_report_day(
    spark: SparkSession, tables: Tables, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return events from both logs for the report day, the day before ``run_date``."""
    return filter_trailing_days(spark, tables, run_date=run_date, days=1)


def filter_trailing_days(
    spark: SparkSession,
    tables: Tables,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 7,
) -> DataFrame:
    """Return events from both logs for the last ``days`` complete days before ``run_date``."""
    return union_app_events(
        *read_logs(spark, tables, trailing_days_period(run_date, days))
    )


def filter_closed_buckets(
    spark: SparkSession, tables: Tables, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the alert input events at ``clock``: since yesterday, excluding the open bucket."""
    return union_app_events(*read_logs(spark, tables, alert_lookback_period(clock)))


def sql_source(
    spark: SparkSession,
    tables: Tables,
    *,
    statement: str = HOURLY_TRAFFIC,
    parameters: Mapping[str, object] | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run a parameterized SQL statement against the ``feed_actions`` and ``message_actions`` views.

    Both views expose the event ``date``; filtering on it enables partition pruning.
    ``parameters`` are bound to ``:name`` markers and never interpolated into the SQL text.
    ``first_day`` and ``last_day`` default to the eight days before ``run_date``. The default
    statement returns each log's traffic by hour of day.
    """
    for name in LOGS:
        read_table(spark, tables, name, with_date=True).createOrReplaceTempView(name)
    default_params = {"first_day": run_date - 8 * DAY, "last_day": run_date - DAY}
    bind_params = {
        name: (
            moment(value)
            if isinstance(value, datetime) and value.tzinfo is None
            else value
        )
        for name, value in {**default_params, **(parameters or {})}.items()
    }
    return spark.sql(statement, bind_params)


def log_quality_audit(
    spark: SparkSession,
    tables: Tables,
    *,
    late_after: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Count null ids, invalid values, duplicates, and late and early arrivals per log and day.

    Rows with a null time are reported under a null date. A row can fail multiple checks.
    """
    ingestion_delay = F.col("loaded_at") - F.col("time")

    def audit(
        name: str, log: DataFrame, keys: Columns, checks: Mapping[str, str]
    ) -> DataFrame:
        return (
            log.groupBy(*keys)
            .agg(
                F.count("*").alias("events"),
                F.count_if(ingestion_delay > F.lit(late_after)).alias("late"),
                F.expr("count_if(loaded_at < time) AS early"),
            )
            .groupBy(F.lit(name).alias("log_name"), to_event_date())
            .agg(
                *totals("events"),
                *(
                    F.expr(f"sum(IF({predicate}, events, 0)) AS {check_name}")
                    for check_name, predicate in checks.items()
                ),
                F.expr("sum(events - 1) AS repeats"),
                *totals("late", "early"),
            )
        )

    feed, messages = read_logs(spark, tables)
    return audit("feed", feed, FEED_EVENT, _FEED_QUALITY_CHECKS).unionByName(
        audit("message", messages, MESSAGE_EVENT, _MESSAGE_QUALITY_CHECKS)
    )


def service_outages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find runs of consecutive 15-minute buckets in which the feed or messenger logged no events.

    Band alerts skip empty buckets. ``other_events`` counts the other service's events during the
    outage; 0 suggests a logging failure. Each outage is measured from the service's last non-empty
    bucket rather than by generating the empty ones, so a timestamp that is years off adds no cost.
    """
    service_window = Window.partitionBy("service").orderBy("ts")
    active_ts = F.expr("IF(events > 0, ts, NULL)")
    interval = F.lit(BUCKET_INTERVAL)
    return (
        drop_null_times(union_app_events(*read_logs(spark, tables)))
        .groupBy(to_bucket_start())
        .agg(
            F.expr("count_if(in_feed) AS feed"),
            F.expr("count_if(NOT in_feed) AS messenger"),
        )
        .selectExpr(
            "ts",
            "stack(2, 'feed', feed, messenger, 'messenger', messenger, feed)"
            " AS (service, events, other_events)",
        )
        .withColumns(
            {
                "last_heard": F.max(active_ts).over(service_window),
                "next_ts": F.coalesce(
                    F.lead("ts").over(service_window), F.col("ts") + interval
                ),
            }
        )
        .groupBy("service", "last_heard")
        .agg(
            F.coalesce(F.col("last_heard") + interval, F.min("ts")).alias("start_ts"),
            F.max("next_ts").alias("end_ts"),
            F.expr("sum(IF(events > 0, 0, other_events)) AS other_events"),
        )
        .where("end_ts > start_ts")
        .withColumn(
            "buckets",
            F.expr(f"bigint(end_ts - start_ts) DIV {BUCKET_INTERVAL.seconds}"),
        )
        .select("service", "start_ts", "end_ts", "buckets", "other_events")
    )
