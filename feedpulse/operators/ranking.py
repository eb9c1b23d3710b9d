"""Top-N rows and exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.ordered import with_running_totals


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Spark truncates each group to ``limit`` rows per task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *, split: bool, block: Column
) -> DataFrame:
    """Return cumulative row counts per key and distinct non-null value of ``value_col``.

    ``rank`` counts the rows at or below the value, out of the key's ``rank_total``. With ``split``,
    ``block`` partitions the values into ranges, which are sorted by separate tasks.
    """
    histogram = df.where(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    measures = {"rank": F.col("count")}
    return with_running_totals(
        histogram, keys, [value_col], measures, split=split, block=block
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *,
    block: Column,
) -> DataFrame:
    """Compute linearly interpolated quantiles per key, one column per named probability.

    Matches ``F.percentile`` without holding all of a group's distinct values in one task's memory.
    """

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("rank") > index, F.col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("rank_total") - 1) * float(probability)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return (
        cumulative_counts(df, keys, value_col, split=True, block=block)
        .groupBy(*keys)
        .agg(
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )
