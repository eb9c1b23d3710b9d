"""Anomaly detection: a reading is anomalous when it falls outside both rolling bands.

Both bands are computed from a series' last n readings, including the current one. The IQR band
extends the quartiles by a multiple of the interquartile range, and the sigma band extends the
mean by a multiple of the standard deviation. Each bound is then smoothed with a rolling mean.
Without smoothing the sigma band could never trigger: no value in a sample of five can lie three
standard deviations from the sample mean.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from feedpulse.functions.measures import sorted_quantile
from feedpulse.operators.ordered import WindowStep
from feedpulse.operators.series import with_previous

# Minimum distance outside a band, so that floating-point error cannot trigger an alert.
TOLERANCE = 1e-9

# Relative tolerance: above a few million, the spacing between doubles exceeds TOLERANCE.
_MACHINE_EPSILON = 2.0**-52

STATISTICS = ("q25", "q75", "iqr", "mean", "std")
BOUNDS = ("iqr_low", "iqr_up", "sigma_low", "sigma_up")


@dataclass(frozen=True)
class BandRule:
    """Band configuration: the width multiplier and the rolling window length per metric."""

    multiplier: float = 3.0
    length: int = 5
    length_by_metric: Mapping[str, int] = field(default_factory=lambda: {"ctr": 6})

    def __post_init__(self) -> None:
        if min([self.length, *self.length_by_metric.values()]) < 2:
            raise ValueError("a band needs at least two readings")

    @property
    def longest(self) -> int:
        """The maximum window length across all metrics."""
        return max([self.length, *self.length_by_metric.values()])

    @property
    def history(self) -> int:
        """The number of preceding readings that a reading's bands can depend on."""
        return self.longest - 1 + self.longest // 2

    @property
    def lookahead(self) -> int:
        """The number of following readings that a reading's centred bands can depend on."""
        return (self.longest - 1) // 2

    def by_length(self, build_expr: Callable[[int], Column]) -> Column:
        """Return a column that applies ``build_expr`` to the window length of each row's metric."""
        expression = build_expr(self.length)
        for metric, length in self.length_by_metric.items():
            expression = F.when(
                F.col("metric") == metric, build_expr(length)
            ).otherwise(expression)
        return expression


DEFAULT_RULE = BandRule()


def with_statistics(series: DataFrame, window: WindowSpec, rule: BandRule) -> DataFrame:
    """Add ``q25``, ``q75``, ``iqr``, ``mean`` and ``std`` of the last n values.

    The statistics are null unless the window has n non-null values. They use plain arithmetic on
    lagged columns, which supports codegen, whereas a windowed percentile would be interpreted.
    Using offsets from the current value keeps them exact on a constant series of any magnitude.
    """
    lags = {
        f"_lag{i}": F.expr(f"lag(value, {i})").over(window)
        for i in range(1, rule.longest)
    }
    offsets = [f"IF(n > {i}, {lag} - value, 0D)" for i, lag in enumerate(lags, start=1)]
    window_values = f"slice(array(value, {', '.join(lags)}), 1, n)"
    return (
        series.withColumns({"n": rule.by_length(F.lit), **lags})
        .selectExpr(
            "*",
            f"{' + '.join(offsets)} AS _sum",
            f"{' + '.join(f'{offset} * {offset}' for offset in offsets)} AS _squares",
        )
        .selectExpr(
            "*", f"IF(_sum IS NULL, NULL, sort_array({window_values})) AS _sorted"
        )
        .withColumns(
            {
                "q25": sorted_quantile("_sorted", 0.25),
                "q75": sorted_quantile("_sorted", 0.75),
                "mean": F.expr("value + _sum / n"),
                "std": F.expr("sqrt((_squares - _sum * _sum / n) / (n - 1))"),
            }
        )
        .selectExpr(
            f"* EXCEPT (n, _sum, _squares, _sorted, {', '.join(lags)})",
            "q75 - q25 AS iqr",
        )
    )


def with_rolling_mean(
    series: DataFrame,
    window: WindowSpec,
    columns: Sequence[str],
    rule: BandRule,
    *,
    centred: bool,
) -> DataFrame:
    """Replace each of ``columns`` with its rolling mean, ignoring nulls.

    The frame spans n // 2 preceding rows and, if ``centred``, (n - 1) // 2 following rows.
    """

    def mean(name: str, length: int) -> Column:
        frame = window.rowsBetween(-(length // 2), (length - 1) // 2 if centred else 0)
        return F.expr(f"avg({name})").over(frame)

    return series.withColumns(
        {name: rule.by_length(partial(mean, name)) for name in columns}
    )


def bound_expressions(multiplier: float) -> dict[str, str]:
    """Return SQL expressions that compute the four ``BOUNDS`` from the statistics."""
    factor = f"{float(multiplier)}D"
    return {
        "iqr_low": f"(q25 - {factor} * iqr)",
        "iqr_up": f"(q75 + {factor} * iqr)",
        "sigma_low": f"(mean - {factor} * std)",
        "sigma_up": f"(mean + {factor} * std)",
    }


def with_bands(
    series: DataFrame, window: WindowSpec, rule: BandRule, *, centred: bool
) -> DataFrame:
    """Add the statistics and the four smoothed ``BOUNDS``."""
    bounds = (
        f"{bound} AS {name}"
        for name, bound in bound_expressions(rule.multiplier).items()
    )
    unsmoothed = with_statistics(series, window, rule).selectExpr("*", *bounds)
    return with_rolling_mean(unsmoothed, window, BOUNDS, rule, centred=centred)


def is_outside_band(lower: str, upper: str) -> Column:
    """Check whether ``value`` is outside the band beyond the tolerance; false if either is null."""
    tolerance = f"greatest({TOLERANCE}, abs(value) * {_MACHINE_EPSILON})"
    return F.expr(
        f"coalesce(greatest({lower} - value, value - {upper}) > {tolerance}, false)"
    )


def is_outside_both_bands(bounds: Sequence[str] = BOUNDS) -> Column:
    """Check whether ``value`` is outside both the IQR band and the sigma band."""
    return is_outside_band(*bounds[:2]) & is_outside_band(*bounds[2:])


def centred_bands_step(rule: BandRule = DEFAULT_RULE) -> WindowStep:
    """Build a step that adds the statistics and ``BOUNDS`` with centred smoothing, for charts."""
    return WindowStep(
        partial(with_bands, rule=rule, centred=True), rule.history, rule.lookahead
    )


def anomaly_flags_step(rule: BandRule = DEFAULT_RULE) -> WindowStep:
    """Build a step that flags anomalies using only the current and preceding readings.

    Adds the ``BOUNDS``, ``iqr_flag``, ``sigma_flag``, ``is_alert`` and the ``deviation_pct`` from
    the previous reading. Later readings do not affect these columns.
    """

    def flag_anomalies(series: DataFrame, window: WindowSpec) -> DataFrame:
        flags = {
            f"{band}_flag": is_outside_band(f"{band}_low", f"{band}_up")
            for band in ("iqr", "sigma")
        }
        banded = with_bands(with_previous(series, window), window, rule, centred=False)
        return banded.withColumns(flags | {"is_alert": is_outside_both_bands()})

    return WindowStep(flag_anomalies, rule.history)
