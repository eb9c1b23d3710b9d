"""On-call drill-down queries: the raw rows behind an alert and the most active accounts in them.

Both lookups are simple filters. On logs written by this library (see :mod:`feedpulse.sinks.logs`
for the layout), Parquet data skipping avoids reading nearly all non-matching rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL, DEFAULT_CLOCK, Period, current_bucket_start
from feedpulse.jobs.ingest import copy_logs
from feedpulse.sources.tables import Tables, read_logs
from feedpulse.storage import output_folder

DEFAULT_TOP_ACCOUNTS = 10


def quarter_hour_rows(
    spark: SparkSession, tables: Tables, moment: datetime
) -> DataFrame:
    """Return all feed and message rows in the 15-minute bucket that contains ``moment``."""
    start = current_bucket_start(moment)
    return _union_raw_logs(
        *read_logs(spark, tables, Period(start, start + BUCKET_INTERVAL))
    )


def account_rows(
    spark: SparkSession, tables: Tables, user_ids: Sequence[int]
) -> DataFrame:
    """Return all feed rows and sent messages for a few users, including rows with a null time."""
    return _union_raw_logs(*read_logs(spark, tables)).where(
        F.col("user_id").isin(list(user_ids))
    )


def query_drilldown(
    spark: SparkSession,
    store_dir: Tables,
    moment: datetime,
    accounts: int = DEFAULT_TOP_ACCOUNTS,
) -> DataFrame:
    """Return a 15-minute bucket's rows and the full history of its top ``accounts`` users by row
    count, labeled ``bucket`` and ``account`` in ``lookup``. Ties are broken by the lowest id.
    """
    bucket_df = quarter_hour_rows(spark, store_dir, moment)
    user_counts_df = bucket_df.where("user_id IS NOT NULL").groupBy("user_id").count()
    top_user_ids = [
        row.user_id
        for row in user_counts_df.orderBy(F.desc("count"), "user_id").take(accounts)
    ]
    history_df = account_rows(spark, store_dir, top_user_ids).selectExpr(
        "'account'", "*"
    )
    return bucket_df.selectExpr("'bucket' AS lookup", "*").union(history_df)


def alert_drilldown(
    spark: SparkSession,
    tables: Tables,
    *,
    clock: datetime = DEFAULT_CLOCK,
    bucket: datetime | None = None,
    accounts: int = DEFAULT_TOP_ACCOUNTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Look up a 15-minute bucket's raw rows and top accounts in a stored copy of the logs.

    The copy is written to ``output_dir`` if it does not exist yet, and can be reused for any
    ``bucket``. ``bucket`` defaults to the last closed bucket as of ``clock``.
    """
    store = output_folder(spark, output_dir)
    copy_logs(tables, store)
    return query_drilldown(
        spark, store.path, bucket or clock - BUCKET_INTERVAL, accounts
    )


def _union_raw_logs(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    feed_cols = ("'feed' AS log_name", "user_id", "post_id AS target_id", "action")
    message_cols = ("'message'", "user_id", "receiver_id", "string(NULL)")
    time_cols = ("time", "loaded_at")
    return feed_df.selectExpr(*feed_cols, *time_cols).union(
        messages_df.selectExpr(*message_cols, *time_cols)
    )
