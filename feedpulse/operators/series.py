"""Operators for time series in long format: key columns, ``metric``, a timestamp and ``value``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedpulse.clock import WEEK
from feedpulse.functions.measures import (
    finite_or_null,
    percent_change,
    percent_decrease,
)
from feedpulse.operators.ordered import WindowStep, apply_window_step
from feedpulse.operators.skew import apply_with_skew_split

SERIES_KEYS = ("app_id", "metric")
READING_COLUMNS = (*SERIES_KEYS, "ts", "value")
COMPARISON_LAG_DAYS = (1, 7)

# A week has 672 readings at 15-minute intervals, so boundary rows are only a few percent of a block.
SERIES_BLOCK = WEEK


def unpivot_metrics(
    wide_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the metric columns into ``metric`` and ``value`` rows, keeping nulls."""
    cast_df = wide_df.selectExpr(
        *keys, *(f"double(`{name}`) AS `{name}`" for name in metrics)
    )
    return cast_df.unpivot(list(keys), None, "metric", "value")


def readings(points: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Deduplicate readings by key and ``ts``, keeping the largest finite value or null if none."""
    return points.groupBy(*keys, "ts").agg(
        F.max(finite_or_null(F.col("value"))).alias("value")
    )


def valid_readings(points: DataFrame) -> DataFrame:
    """Return the deduplicated readings that have a finite value."""
    return readings(points.where(finite_or_null(F.col("value")).isNotNull()))


def apply_over_readings(
    points: DataFrame, step: WindowStep, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Apply ``step`` to each series' :func:`readings` in ``ts`` order, splitting hot keys."""

    def apply_step(df: DataFrame, split: bool) -> DataFrame:
        series = readings(df, keys)
        return apply_window_step(
            series, keys, "ts", step, split=split, block=SERIES_BLOCK
        )

    return apply_with_skew_split(points, keys, apply_step)


def apply_over_buckets(
    series: DataFrame, step: WindowStep, keys: Sequence[str] = ("metric",)
) -> DataFrame:
    """Apply ``step`` to series of 15-minute totals.

    Their row count does not grow with traffic, so no skew handling is needed.
    """
    return apply_window_step(series, keys, "ts", step, split=False)


def with_previous(series: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the previous reading, regardless of its age, and the ``deviation_pct`` from it."""
    return series.withColumns(
        {
            "previous_ts": F.lag("ts").over(window),
            "previous_value": F.lag("value").over(window),
        }
    ).withColumn(
        "deviation_pct", percent_decrease(F.col("value"), F.col("previous_value"))
    )


def time_of_day(time_col: str = "ts") -> Column:
    """Return the interval from midnight to ``time_col``."""
    return F.expr(f"{time_col} - CAST(date({time_col}) AS TIMESTAMP_NTZ)")


def with_seasonal_peers(series: DataFrame, lookback_days: int) -> DataFrame:
    """Add ``peers``: the sorted values at the same time of day over the prior ``lookback_days``."""
    lookback_window = (
        Window.partitionBy(*SERIES_KEYS, time_of_day())
        .orderBy(F.expr("unix_date(date(ts))"))
        .rangeBetween(-lookback_days, -1)
    )
    return series.withColumn(
        "peers", F.sort_array(F.collect_list("value").over(lookback_window))
    )


def with_pct_changes(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lag_days: Sequence[int] = COMPARISON_LAG_DAYS,
) -> DataFrame:
    """Add ``pct_<n>d``: the percent change from the row with the same keys exactly n days earlier.

    Uses range frames over calendar days, so a missing day never shifts a comparison.
    """
    day_window = Window.partitionBy(*keys).orderBy("_day")
    value = F.col("value")
    changes = {
        f"pct_{n}d": percent_change(
            value, F.max(value).over(day_window.rangeBetween(-n, -n))
        )
        for n in lag_days
    }
    indexed = series.selectExpr("*", f"unix_date(date({time_col})) AS _day")
    return indexed.withColumns(changes).drop("_day")


def build_date_spine(
    df: DataFrame, column: str = "date", step: str = "1 DAY"
) -> DataFrame:
    """Generate dates or timestamps, ``step`` apart, from the min to the max of ``column``."""
    sequence_df = df.selectExpr(
        f"sequence(min({column}), max({column}), INTERVAL {step}) AS steps"
    )
    return sequence_df.select(F.explode("steps").alias(column))
