"""Number formatting for chat messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedpulse.functions.measures import round_half_even

MISSING_PLACEHOLDER = "n/a"


def format_decimal(value: Column, places: int = 0) -> Column:
    """Format ``value`` with a fixed number of decimal places, e.g. ``1250`` or ``0.210``."""
    return F.coalesce(_to_decimal_string(value, places), F.lit(MISSING_PLACEHOLDER))


def format_signed_percent(value: Column) -> Column:
    """Format ``value`` as a signed percentage, e.g. ``+4.20%``, ``0.00%`` or ``-13.05%``."""
    sign = F.when(round_half_even(value, 2) > 0, "+").otherwise("")
    return F.coalesce(
        F.concat(sign, _to_decimal_string(value, 2), F.lit("%")),
        F.lit(MISSING_PLACEHOLDER),
    )


def format_metric_value(ctr_places: int) -> Column:
    """Format ``value`` by ``metric``: CTR with ``ctr_places`` decimals, counts as integers."""
    value = F.col("value")
    return F.when(
        F.col("metric") == "ctr", format_decimal(value, ctr_places)
    ).otherwise(format_decimal(value))


def _to_decimal_string(value: Column, places: int) -> Column:
    return (
        round_half_even(value, places).try_cast(f"decimal(38, {places})").cast("string")
    )
