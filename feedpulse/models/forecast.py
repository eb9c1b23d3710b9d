"""Day-ahead forecasts for every monitored time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL, DAY
from feedpulse.functions.times import to_event_date, moment, to_slot_index
from feedpulse.operators.series import SERIES_KEYS, valid_readings
from feedpulse.sources.tables import Tables, read_table
from feedpulse.storage import checkpoint

SLOTS_PER_DAY = DAY // BUCKET_INTERVAL

# A series is forecast only if it has at least half of the previous week's readings.
MIN_READINGS = 7 * SLOTS_PER_DAY // 2


def metric_forecast(
    spark: SparkSession,
    tables: Tables,
    *,
    day: date = date(2024, 1, 20),
    since: date = date.min,
) -> DataFrame:
    """Forecast each 15-minute slot of ``day`` from earlier readings, alongside the ``actual``.

    The forecast is the product of the series' daily seasonal profile, its latest daily level, and
    the metric's day-of-week factor across all apps. All three are based on medians, so past
    anomalies are not repeated as in a seasonal naive forecast. Days before ``since`` are excluded.
    """
    points = valid_readings(read_table(spark, tables, "metric_points"))
    days_ago = F.datediff(F.lit(day), to_event_date("ts"))
    ts = F.col("ts")
    train_df = points.where((ts >= moment(since)) & (ts < moment(day)))
    slot_averages = checkpoint(
        _with_daily_levels(
            train_df.groupBy(
                *SERIES_KEYS,
                days_ago.alias("days_ago"),
                (to_slot_index("ts", BUCKET_INTERVAL) % SLOTS_PER_DAY).alias("slot"),
            ).agg(F.avg("value").alias("value"), F.count("*").alias("readings"))
        )
    )
    series_stats = (
        slot_averages.groupBy(*SERIES_KEYS)
        .agg(
            F.expr("sum(IF(days_ago <= 7, readings, 0)) AS last_week"),
            F.expr("min_by(level, days_ago) AS level"),
            F.expr("median(value) AS typical"),
            F.expr(
                "try_divide(max(IF(days_ago = 7, level, NULL)), max(IF(days_ago = 8, level, NULL)))"
                " AS own_step"
            ),
        )
        .where(f"last_week >= {MIN_READINGS}")
    )
    weekday_factors = (
        series_stats.where("own_step BETWEEN 0.75 AND 1.33")
        .groupBy("metric")
        .agg(F.expr("round(avg(own_step), 6) AS step"))
    )
    forecast_slots = (
        series_stats.join(weekday_factors, "metric", "left")
        .selectExpr("*", f"explode(sequence(0L, {SLOTS_PER_DAY - 1})) AS slot")
        .join(_daily_seasonal_profiles(slot_averages), [*SERIES_KEYS, "slot"], "left")
        .withColumn("ts", moment(day) + F.lit(BUCKET_INTERVAL) * F.col("slot"))
    )
    actuals = points.where((ts >= moment(day)) & (ts < moment(day + DAY)))
    return forecast_slots.join(actuals, [*SERIES_KEYS, "ts"], "left").selectExpr(
        *SERIES_KEYS,
        "ts",
        "value AS actual",
        "coalesce(shape * level * coalesce(step, 1), typical) AS forecast",
    )


def _with_daily_levels(slot_averages: DataFrame) -> DataFrame:
    """Add each day's ``level``: the median ratio of its values to their slots' medians."""
    slot_median = F.median("value").over(Window.partitionBy(*SERIES_KEYS, "slot"))
    level = F.median("ratio").over(Window.partitionBy(*SERIES_KEYS, "days_ago"))
    # A series has at most 96 rows per calendar day, so one shuffle by series serves both windows.
    return (
        slot_averages.repartition(*SERIES_KEYS)
        .withColumn("ratio", F.try_divide("value", slot_median))
        .withColumn("level", F.coalesce(level, F.lit(1.0)))
    )


def _daily_seasonal_profiles(slot_averages: DataFrame) -> DataFrame:
    """Return each slot's level-adjusted median, smoothed over nearby slots, wrapping at midnight."""
    return (
        slot_averages.where("level != 0")
        .groupBy(*SERIES_KEYS, "slot")
        .agg(F.expr("median(value / level) AS shape"))
        .selectExpr("*", "explode(sequence(-2, 2)) AS shift")
        .groupBy(*SERIES_KEYS, F.expr(f"pmod(slot + shift, {SLOTS_PER_DAY}) AS slot"))
        .agg(F.expr("sum(shape * (3 - abs(shift))) / sum(3 - abs(shift)) AS shape"))
    )
