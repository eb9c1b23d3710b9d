"""Anomaly detectors that complement the rolling bands, and a backtest for tuning the bands."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from feedpulse.functions.measures import sorted_quantile, totals
from feedpulse.operators import bands
from feedpulse.operators.bands import DEFAULT_RULE, BandRule
from feedpulse.operators.levels import (
    detect_level_shifts,
    candidate_change_points,
    sigma_clip,
)
from feedpulse.operators.ordered import WindowStep, number_sessions
from feedpulse.operators.series import (
    READING_COLUMNS,
    SERIES_KEYS,
    apply_over_readings,
    valid_readings,
    with_seasonal_peers,
)
from feedpulse.operators.skew import apply_with_skew_split
from feedpulse.operators.tickets import join_tickets, explode_ticket_days
from feedpulse.sources.tables import Tables, read_table


def seasonal_anomalies(
    spark: SparkSession,
    tables: Tables,
    *,
    days: int = 7,
    min_peers: int = 5,
    multiplier: float = 3.0,
) -> DataFrame:
    """Return outliers relative to readings at the same time of day over the previous ``days``.

    The rolling bands adapt to a fault once it has lasted an hour; this seasonal baseline does not.
    """
    q25, median, q75 = (sorted_quantile("peers", p) for p in (0.25, 0.5, 0.75))

    def with_peers(points: DataFrame, split: bool) -> DataFrame:
        return with_seasonal_peers(valid_readings(points), days)

    return (
        apply_with_skew_split(
            read_table(spark, tables, "metric_points"), SERIES_KEYS, with_peers
        )
        .select(
            *READING_COLUMNS,
            median.alias("expected"),
            (q25 - multiplier * (q75 - q25)).alias("low"),
            (q75 + multiplier * (q75 - q25)).alias("up"),
            F.size("peers").alias("peers"),
        )
        .where((F.col("peers") >= min_peers) & bands.is_outside_band("low", "up"))
    )


def robust_baselines(
    spark: SparkSession, tables: Tables, *, multiplier: float = 3.0
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per series and hour of day."""

    def clip_outliers(points: DataFrame, split: bool) -> DataFrame:
        by_hour = valid_readings(points).withColumn("hour_of_day", F.hour("ts"))
        return sigma_clip(
            by_hour, [*SERIES_KEYS, "hour_of_day"], multiplier, split=split
        )

    return apply_with_skew_split(
        read_table(spark, tables, "metric_points"), SERIES_KEYS, clip_outliers
    )


def metric_level_shifts(
    spark: SparkSession, tables: Tables, *, min_length: int = 96, min_gain: float = 0.1
) -> DataFrame:
    """Detect level shifts that last at least ``min_length`` readings in each series.

    A shift must explain more than the fraction ``min_gain`` of the series' variance.
    """

    def find_candidates(points: DataFrame, split: bool) -> DataFrame:
        return candidate_change_points(valid_readings(points), SERIES_KEYS, split=split)

    candidates = apply_with_skew_split(
        read_table(spark, tables, "metric_points"), SERIES_KEYS, find_candidates
    )
    return detect_level_shifts(candidates, SERIES_KEYS, min_length, min_gain)


def alert_episodes(
    spark: SparkSession,
    tables: Tables,
    *,
    gap: timedelta = timedelta(minutes=30),
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Sessionize each app's alerts across all metrics into episodes, one per on-call page.

    A new episode starts when consecutive alerts are more than ``gap`` apart.
    """
    points = read_table(spark, tables, "metric_points")
    alerts = apply_over_readings(points, bands.anomaly_flags_step(rule)).where(
        "is_alert"
    )
    partial_aggs = [
        F.count("*").alias("alerts"),
        F.collect_set("metric").alias("metrics"),
    ]
    return (
        number_sessions(alerts, "app_id", "ts", gap, partial_aggs)
        .selectExpr("*", "posexplode(metrics) AS (nth, metric)")
        .groupBy("app_id", "session_number")
        .agg(
            F.min("start_time").alias("start_ts"),
            F.max("end_time").alias("end_ts"),
            F.expr("sum(IF(nth = 0, alerts, 0)) AS alerts"),
            F.count_distinct("metric").alias("metrics"),
        )
        .drop("session_number")
    )


def detector_backtest(
    spark: SparkSession,
    tables: Tables,
    *,
    multipliers: Sequence[int] = (2, 3, 4),
    lengths: Sequence[int] = (5, 6, 12),
) -> DataFrame:
    """Compute the alert rule's precision and recall against on-call tickets over a parameter grid.

    ``true_alerts`` counts alerts within a ticket's time range, and ``caught`` counts tickets with
    at least one alert. All parameter combinations share a single sort of the readings.
    """
    points = read_table(spark, tables, "metric_points")
    incidents = read_table(spark, tables, "incidents")
    grid = [(int(multiplier), int(n)) for n in lengths for multiplier in multipliers]

    def with_alert_flags(df: DataFrame, window: WindowSpec) -> DataFrame:
        # Smoothing is linear, so each length's smoothed statistics are reused for all multipliers.
        for n in lengths:
            rule = BandRule(length=n, length_by_metric={})
            df = bands.with_statistics(df, window, rule)
            df = bands.with_rolling_mean(
                df, window, bands.STATISTICS, rule, centred=False
            )
            alert_flags = {
                f"fires_{multiplier}_{n}": bands.is_outside_both_bands(
                    [*bands.bound_expressions(multiplier).values()]
                )
                for multiplier in multipliers
            }
            df = df.withColumns(alert_flags).drop(*bands.STATISTICS)
        return df

    lookback = BandRule(length=max(lengths), length_by_metric={}).history
    stack_args = ", ".join(
        f"{multiplier}, {n}, fires_{multiplier}_{n}" for multiplier, n in grid
    )
    alerts = (
        apply_over_readings(points, WindowStep(with_alert_flags, before=lookback))
        .selectExpr(
            *SERIES_KEYS,
            "ts",
            f"stack({len(grid)}, {stack_args}) AS (multiplier, n, fires)",
        )
        .where("fires")
    )
    scores = (
        join_tickets(alerts, explode_ticket_days(incidents, points))
        .groupBy("multiplier", "n")
        .agg(
            F.count_distinct(*SERIES_KEYS, "ts").alias("alerts"),
            F.count_distinct(
                *SERIES_KEYS, F.expr("IF(incident_id IS NULL, NULL, ts)")
            ).alias("true_alerts"),
            F.count_distinct("incident_id").alias("caught"),
        )
    )
    all_settings = spark.sql(
        f"VALUES {', '.join(map(str, grid))} AS settings (multiplier, n)"
    )
    return (
        scores.unionByName(all_settings, allowMissingColumns=True)
        .groupBy("multiplier", "n")
        .agg(*totals("alerts", "true_alerts", "caught"))
        .withColumn("precision", F.try_divide("true_alerts", "alerts"))
        .withColumn(
            "recall", F.try_divide("caught", incidents.agg(F.count("*")).scalar())
        )
    )
