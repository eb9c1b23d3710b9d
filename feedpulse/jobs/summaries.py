"""Compact summaries of the logs: daily audience sketches and a deterministic user sample."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import Period
from feedpulse.functions.measures import deterministic_uniform
from feedpulse.functions.times import to_event_date
from feedpulse.operators.activity import union_app_events, attributable
from feedpulse.operators.kpis import user_usage_aggregates
from feedpulse.plans.audience import ACTIVE_USER_WINDOW_DAYS
from feedpulse.sinks.snapshots import SnapshotTable
from feedpulse.sources.schemas import LOGS, TABLES
from feedpulse.sources.tables import Tables, read_logs, read_table
from feedpulse.storage import Folder, output_folder

# 2^15 registers: at most 32 KB per sketch, and a standard error of about 0.6%.
SKETCH_LOG_SIZE = 15


def get_sketch_table(output: Folder) -> SnapshotTable:
    """Return the table of HyperLogLog sketches of active ``users``, one per day and service."""
    schema = {
        "date": "date",
        "in_feed": "boolean",
        "events": "bigint",
        "users": "binary",
    }
    return SnapshotTable(output / "audience_sketches", schema)


def audience_sketches(
    spark: SparkSession,
    tables: Tables,
    *,
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert sketches for the full days in ``period`` (default: all) and return the whole table."""
    table = get_sketch_table(output_folder(spark, output_dir))
    table.upsert(
        attributable(union_app_events(*read_logs(spark, tables, period)))
        .groupBy(to_event_date(), "in_feed")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("user_id", SKETCH_LOG_SIZE).alias("users"),
        ),
        ["date", "in_feed"],
    )
    return table.read()


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate DAU, WAU and MAU for each day that has a sketch."""
    max_window_days = max(ACTIVE_USER_WINDOW_DAYS.values())
    return (
        sketches.selectExpr(
            "*", f"explode(sequence(0, {max_window_days - 1})) AS days_since"
        )
        .groupBy(F.expr("date + days_since AS date"))
        .agg(
            F.expr("sum(IF(days_since = 0, events, NULL)) AS events"),
            *(
                F.hll_sketch_estimate(_hll_union_if(f"days_since < {days}")).alias(name)
                for name, days in ACTIVE_USER_WINDOW_DAYS.items()
            ),
        )
        .where("events IS NOT NULL")
    )


def estimate_audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate audience overlap for every date range whose first and last days have a sketch.

    Ranges with the same start date share a cumulative union, so each adds only one merge.
    """
    all_days = sketches.agg(F.collect_set("date")).scalar()
    running_window = Window.partitionBy("first_date").orderBy("date")
    audience_filters = {"anyone": "true", "feed": "in_feed", "messenger": "NOT in_feed"}
    return (
        sketches.withColumn("days", all_days)
        .selectExpr("*", "explode(filter(days, day -> day <= date)) AS first_date")
        .select(
            "first_date",
            F.col("date").alias("last_date"),
            *(
                F.hll_sketch_estimate(
                    _hll_union_if(condition).over(running_window)
                ).alias(name)
                for name, condition in audience_filters.items()
            ),
        )
        .distinct()
        .selectExpr(
            "first_date",
            "last_date",
            # Clamp the estimate to the bounds that exact counts satisfy, so no segment is negative.
            "greatest(least(anyone, feed + messenger), feed, messenger) AS users",
            "users - messenger AS feed_only",
            "users - feed AS messenger_only",
            "feed + messenger - users AS both_services",
        )
    )


def approx_active_users(
    spark: SparkSession,
    tables: Tables,
    *,
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate daily, weekly and four-week active users from stored daily sketches.

    A daily run passes yesterday as ``period`` and scans only that day of the logs.
    """
    return estimate_active_users(
        audience_sketches(spark, tables, period=period, output_dir=output_dir)
    )


def approx_audience_overlap(
    spark: SparkSession,
    tables: Tables,
    *,
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate feed and messenger audience overlap for every date range from daily sketches."""
    sketches = audience_sketches(spark, tables, period=period, output_dir=output_dir)
    return estimate_audience_overlap(sketches)


def get_panel_table(output: Folder, log_name: str) -> SnapshotTable:
    """Return the table holding the sampled users' rows from one log."""
    return SnapshotTable(output / f"panel_{log_name}", TABLES[log_name])


def sampled_user_panel(
    spark: SparkSession,
    tables: Tables,
    *,
    fraction: float = 0.1,
    panel_name: str = "panel",
    output_dir: str | None = None,
) -> DataFrame:
    """Store all feed events and sent messages for a ``fraction`` of users; return per-user totals.

    Users are sampled by a hash of the user id and ``panel_name``, so the sample is consistent
    across both logs and across runs. Divide panel sums by ``fraction`` to estimate overall totals.
    """
    output = output_folder(spark, output_dir)
    is_sampled = F.isnotnull("user_id") & (
        deterministic_uniform(F.lit(panel_name), "user_id") < fraction
    )
    sampled_logs = []
    for log_name in LOGS:
        table = get_panel_table(output, log_name)
        table.replace(read_table(spark, tables, log_name).where(is_sampled))
        sampled_logs.append(table.read())
    user_totals = (
        union_app_events(*sampled_logs).groupBy("user_id").agg(*user_usage_aggregates())
    )
    return user_totals.selectExpr(
        "user_id", "feed_events", "views", "likes", "message_events AS messages_sent"
    )


def _hll_union_if(condition: str) -> Column:
    return F.expr(f"hll_union_agg(IF({condition}, users, NULL))")
