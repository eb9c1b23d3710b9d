"""Bands, anomaly flags and comparisons for the metric series of monitored apps.

A series is the time-ordered readings of one app and metric. Rows are deduplicated, NaN and infinite
values are treated as null, and rolling windows are row-based, so they span gaps in time.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL, DEFAULT_CLOCK, current_bucket_start
from feedpulse.functions.times import moment
from feedpulse.operators import bands
from feedpulse.operators.bands import DEFAULT_RULE, BandRule
from feedpulse.operators.ordered import WindowStep
from feedpulse.operators.series import (
    READING_COLUMNS,
    SERIES_KEYS,
    apply_over_readings,
    readings,
    time_of_day,
    with_pct_changes,
    with_previous,
)
from feedpulse.operators.skew import apply_with_skew_split
from feedpulse.sources.tables import Tables, read_table

_DEVIATION_COLUMNS = ("previous_ts", "previous_value", "deviation_pct")


def rolling_quartiles(
    spark: SparkSession, tables: Tables, *, rule: BandRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the quartiles over a trailing window for each reading."""
    return _compute_rolling_statistics(spark, tables, rule).select(
        *READING_COLUMNS, "q25", "q75"
    )


def rolling_mean_std(
    spark: SparkSession, tables: Tables, *, rule: BandRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the mean and sample standard deviation over a trailing window for each reading."""
    return _compute_rolling_statistics(spark, tables, rule).select(
        *READING_COLUMNS, "mean", "std"
    )


def centered_smoothing(
    spark: SparkSession, tables: Tables, *, rule: BandRule = DEFAULT_RULE
) -> DataFrame:
    """Smooth each reading with the centred moving average used for the bands, ignoring nulls."""

    def smooth(series: DataFrame, window: WindowSpec) -> DataFrame:
        unsmoothed = series.selectExpr("*", "value AS smoothed")
        return bands.with_rolling_mean(
            unsmoothed, window, ["smoothed"], rule, centred=True
        )

    step = WindowStep(smooth, before=rule.longest // 2, after=rule.lookahead)
    return apply_over_readings(_read_metric_points(spark, tables), step).select(
        *READING_COLUMNS, "smoothed"
    )


def iqr_bands(
    spark: SparkSession, tables: Tables, *, rule: BandRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the rolling quartiles and centred IQR band for each reading."""
    return _compute_band(spark, tables, rule, "iqr", "q25", "q75", "iqr")


def sigma_bands(
    spark: SparkSession, tables: Tables, *, rule: BandRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the rolling mean, standard deviation and centred sigma band for each reading."""
    return _compute_band(spark, tables, rule, "sigma", "mean", "std")


def anomaly_consensus(
    spark: SparkSession, tables: Tables, *, rule: BandRule = DEFAULT_RULE
) -> DataFrame:
    """Backtest the alert rule, evaluating each reading as if it were the latest."""
    flagged = apply_over_readings(
        _read_metric_points(spark, tables), bands.anomaly_flags_step(rule)
    )
    return flagged.select(
        *READING_COLUMNS, "iqr_flag", "sigma_flag", "is_alert", "deviation_pct"
    )


def previous_bucket_deviation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare each reading with the previous one. As in alerts, an increase is negative."""
    deviations = apply_over_readings(
        _read_metric_points(spark, tables), WindowStep(with_previous, before=1)
    )
    return deviations.select(*READING_COLUMNS, *_DEVIATION_COLUMNS)


def latest_bucket(
    spark: SparkSession, tables: Tables, *, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each series' latest closed-bucket reading and its deviation from the previous one.

    ``is_stale`` is true if the series has no reading for the last bucket closed before ``clock``.
    """
    ts = F.col("ts")
    cutoff = current_bucket_start(clock)
    window = Window.partitionBy(*SERIES_KEYS)
    # Duplicates share a dense rank, so Spark can apply the per-series limit before the shuffle.
    latest_two = (
        _read_metric_points(spark, tables)
        .where(ts < moment(cutoff))
        .withColumn("position", F.dense_rank().over(window.orderBy(ts.desc())))
        .where("position <= 2")
    )
    return (
        with_previous(
            readings(latest_two, [*SERIES_KEYS, "position"]), window.orderBy(ts)
        )
        .where("position = 1")
        .select(
            *READING_COLUMNS,
            *_DEVIATION_COLUMNS,
            (ts < moment(cutoff - BUCKET_INTERVAL)).alias("is_stale"),
        )
    )


def period_over_period(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute day-over-day and week-over-week percent changes at each reading's time of day."""

    def compare_periods(points: DataFrame, split: bool) -> DataFrame:
        series = readings(points).withColumn("time_of_day", time_of_day())
        return with_pct_changes(series, [*SERIES_KEYS, "time_of_day"], "ts").drop(
            "time_of_day"
        )

    return apply_with_skew_split(
        _read_metric_points(spark, tables), SERIES_KEYS, compare_periods
    )


def _read_metric_points(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "metric_points")


def _compute_rolling_statistics(
    spark: SparkSession, tables: Tables, rule: BandRule
) -> DataFrame:
    step = WindowStep(
        partial(bands.with_statistics, rule=rule), before=rule.longest - 1
    )
    return apply_over_readings(_read_metric_points(spark, tables), step)


def _compute_band(
    spark: SparkSession, tables: Tables, rule: BandRule, band: str, *stat_columns: str
) -> DataFrame:
    return (
        apply_over_readings(
            _read_metric_points(spark, tables), bands.centred_bands_step(rule)
        )
        .selectExpr(
            *READING_COLUMNS, *stat_columns, f"{band}_low AS low", f"{band}_up AS up"
        )
        .withColumn("is_alert", bands.is_outside_band("low", "up"))
    )
