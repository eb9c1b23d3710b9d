"""Column expressions for the app's measures and ratios. Division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def view_and_like_counts() -> list[Column]:
    """Return aggregates that count ``view`` and ``like`` actions (exact match)."""
    return [
        F.expr("count_if(action = 'view') AS views"),
        F.expr("count_if(action = 'like') AS likes"),
    ]


def totals(*columns: str) -> list[Column]:
    """Return a sum aggregate per column, aliased to the column name. All-null input sums to 0."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in columns]


def ctr() -> Column:
    """Compute the click-through rate as ``likes`` divided by ``views``."""
    return F.expr("try_divide(likes, views) AS ctr")


def percent_change(value: Column, previous: Column) -> Column:
    """Compute the percent change from ``previous``. Reports show an increase as positive."""
    return F.try_divide(value * 100, previous) - 100


def percent_decrease(value: Column, previous: Column) -> Column:
    """Compute the percent decrease from ``previous``. Alerts show an increase as negative."""
    return 100 - F.try_divide(value * 100, previous)


def round_half_even(value: Column, places: int) -> Column:
    """Scale by ``10**places``, round half to even and scale back. Never returns negative zero."""
    scale = float(10**places)
    return F.rint(value * scale) / scale + 0.0


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def sorted_quantile(array_col: str, probability: float) -> Column:
    """Compute the linearly interpolated quantile of a sorted array column, or null if empty."""
    position = f"((size({array_col}) - 1) * {float(probability)}D)"
    lower, upper = (
        f"get({array_col}, int({round_fn}({position})))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)
