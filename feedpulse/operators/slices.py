"""Roll-ups by one user dimension at a time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.measures import totals
from feedpulse.sources.schemas import MEASURES

MART_DIMENSIONS = ("os", "gender", "age")
FEED_DIMENSIONS = ("os", "gender", "age", "source")
SLICE_KEYS = ("dimension", "dimension_value")


def explode_slices(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each row into one per dimension, adding the dimension's name and string value."""
    stack_args = ", ".join(f"'{name}', string(`{name}`)" for name in dimensions)
    return df.selectExpr(
        "*", f"stack({len(dimensions)}, {stack_args}) AS ({', '.join(SLICE_KEYS)})"
    )


def slice_totals(
    df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum measures per key and slice for all dimensions, in one shuffle with partial aggregation."""
    return (
        explode_slices(df, dimensions)
        .groupBy(*keys, *SLICE_KEYS)
        .agg(*totals(*measures))
    )


def build_audience_cells(
    users: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Pre-aggregate ``users`` into cells that can be rolled up to any slice.

    Expects one row per combination of keys, ``user_id`` and dimensions. Nearly all users keep the
    same attributes within a day, so they fall into a single cell and their counts are additive.
    Only users whose attributes change keep their ID. :func:`count_cell_users` counts both groups.
    """
    has_single_cell = F.count("*").over(Window.partitionBy(*keys, "user_id")) == 1
    return (
        users.withColumn("is_steady", has_single_cell)
        .groupBy(
            *keys, *dimensions, F.expr("IF(is_steady, NULL, user_id) AS changing_user")
        )
        .agg(
            F.expr("count(IF(is_steady, user_id, NULL)) AS steady_users"),
            *totals(*measures),
        )
    )


def count_cell_users() -> Column:
    """Return the exact distinct user count for a group of :func:`build_audience_cells` rows."""
    return F.expr("sum(steady_users) + count(DISTINCT changing_user)")


def build_mart_rows(
    users: DataFrame, dimensions: Sequence[str] = MART_DIMENSIONS
) -> DataFrame:
    """Aggregate per-user measures into mart rows by profile dimension.

    ``event_date`` is the day after the activity, which is the run date of the load job.
    """
    dated_users = users.withColumn("event_date", F.date_add("date", 1))
    return slice_totals(dated_users, ["event_date"], dimensions, MEASURES)
