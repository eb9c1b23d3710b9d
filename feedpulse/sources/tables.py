"""Schema-validated readers for the input tables.

``tables`` is either a directory containing ``<table name>.parquet`` for each table, or a mapping
from table names to DataFrames, which supports catalog tables and any other Spark source.

Spark's Parquet reader cannot skip row groups by a ``timestamp_ntz`` range, so large logs should be
partitioned by ``date`` (derived from ``time``), like all logs this library writes. If that column
exists, time range filters are also applied to it for partition pruning. They are likewise applied
to the integer ``quarter_hour`` column of those logs, which lets Spark skip most of a day's rows.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from itertools import pairwise
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL, Period
from feedpulse.functions.times import to_event_date, moment, to_slot_index
from feedpulse.sources.schemas import (
    INPUTS,
    QUARTER_HOUR,
    check_columns,
    empty_dataframe,
)

Tables = str | PathLike | Mapping[str, DataFrame]


def read_table(
    spark: SparkSession,
    tables: Tables,
    name: str,
    period: Period | None = None,
    *,
    days: Collection[date] | None = None,
    loaded_since: datetime | None = None,
    stored_where: Column | None = None,
    with_date: bool = False,
) -> DataFrame:
    """Read a table's declared columns, plus a log's event ``date`` if ``with_date`` is set.

    Logs can be filtered by ``period``, ``days`` or ``loaded_since``. The last applies to
    ``loaded_at`` and also prunes any ``load_date`` partitions. ``stored_where`` may reference
    undeclared columns.
    """
    df = (
        tables[name]
        if isinstance(tables, Mapping)
        else _read_parquet_table(spark, tables, name)
    )
    check_columns(df, INPUTS[name], name)
    event_date = F.col("date") if ("date", "date") in df.dtypes else to_event_date()
    if period is not None:
        bounds = period.start, period.end - period.end.resolution
        df = _filter_date_range(df, "time", "date", *bounds)
        if (QUARTER_HOUR, "bigint") in df.dtypes:
            # The column is null in any files that were written without it.
            slot_bounds = (
                to_slot_index(moment(bound), BUCKET_INTERVAL) for bound in bounds
            )
            df = df.where(
                F.col(QUARTER_HOUR).between(*slot_bounds) | F.isnull(QUARTER_HOUR)
            )
    if days is not None:
        df = df.where(null_safe_isin(event_date, days))
    if loaded_since is not None:
        df = _filter_date_range(
            df, "loaded_at", "load_date", loaded_since, datetime.max
        )
    if stored_where is not None:
        df = df.where(stored_where)
    return (
        df.select(*INPUTS[name], event_date)
        if with_date
        else df.selectExpr(*INPUTS[name])
    )


def read_feed(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Read the feed log: one row per action on a post."""
    return read_table(spark, tables, "feed_actions", period)


def read_messages(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Read the messenger log: one row per message, with the sender as ``user_id``."""
    return read_table(spark, tables, "message_actions", period)


def read_logs(
    spark: SparkSession, tables: Tables, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the feed log and the messenger log."""
    return read_feed(spark, tables, period=period), read_messages(
        spark, tables, period=period
    )


def null_safe_isin(column: Column, values: Collection) -> Column:
    """Like ``isin``, but also match nulls if ``values`` contains None."""
    is_match = column.isin([value for value in values if value is not None])
    return is_match | column.isNull() if None in values else is_match


def arrived_since(arrival_col: str, cutoff: datetime | int) -> Column:
    """Test whether ``arrival_col``, a timestamp or sequence number, is at or after ``cutoff``."""
    return F.col(arrival_col) >= (
        moment(cutoff) if isinstance(cutoff, datetime) else cutoff
    )


def split_into_loads(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` into batches by its non-null ``arrival_col``; each cutoff starts a new batch."""
    predicates = [arrived_since(arrival_col, cutoff) for cutoff in sorted(cutoffs)]
    bounds = pairwise([F.lit(True), *predicates, F.lit(False)])
    return [
        df.where(reached_start & ~reached_end) for reached_start, reached_end in bounds
    ]


def _read_parquet_table(
    spark: SparkSession, folder: str | PathLike, name: str
) -> DataFrame:
    try:
        return spark.read.parquet(f"{folder}/{name}.parquet")
    except AnalysisException as error:
        # An empty partitioned table has no data files to infer a schema from.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return empty_dataframe(spark, INPUTS[name])
        raise


def _filter_date_range(
    log_df: DataFrame, time_col: str, date_col: str, start: datetime, end: datetime
) -> DataFrame:
    df = log_df.where(F.col(time_col).between(moment(start), moment(end)))
    if (date_col, "date") in log_df.dtypes:
        df = df.where(
            f"{date_col} BETWEEN DATE '{start.date()}' AND DATE '{end.date()}'"
        )
    return df
