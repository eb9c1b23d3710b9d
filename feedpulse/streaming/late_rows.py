"""Track every row of the streaming logs and backfill those that arrive late or early."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL
from feedpulse.functions.measures import ctr, totals
from feedpulse.functions.times import to_event_date, to_slot_index, slot_start
from feedpulse.operators.kpis import ALERT_METRICS
from feedpulse.sinks.partitioned import PartitionedTable
from feedpulse.sinks.snapshots import SnapshotTable
from feedpulse.sources.exports import EXPORTS
from feedpulse.sources.schemas import LOGS, QUARTER_HOUR, TABLES, union_by_name
from feedpulse.sources.tables import Tables
from feedpulse.storage import checkpoint
from feedpulse.streaming.job import ROUTES, StreamJob, route_counts, with_route

_BUCKET_COLUMNS = {"log_name": "string", QUARTER_HOUR: "bigint"}
_BUCKET_USER_COLUMNS = {**_BUCKET_COLUMNS, "user_id": "bigint"}
_PARTITION_COLUMNS = {"date": "date", "batch": "bigint"}
_MEASURES = ("users", "views", "likes")
_LIVE_MEASURES = tuple(f"live_{name}" for name in _MEASURES)
_RECOVERED_MEASURES = tuple(f"recovered_{name}" for name in _MEASURES)


class LateRowRecovery(StreamJob):
    """Aggregates on-time rows immediately and routes the rest to a side table for backfill.

    Rows can be days late, so per-bucket state is kept in tables rather than Spark's state store:

    - ``diverted`` holds every non-accepted row, with all of its columns and its ``route``;
    - ``batches`` holds row counts per batch, log and route;
    - the audience table holds each bucket's distinct accepted users, so that late rows do not
      double-count a user;
    - the history table holds one row per log and bucket.

    Each micro-batch reads the audience of only the few open buckets. Every ``recover_every``
    batches, :meth:`recover` corrects the changed buckets that have late or early rows.
    """

    name = "late_rows"
    inputs = LOGS

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        *,
        recover_every: int = 1,
    ):
        super().__init__(spark, output_dir)
        self.recover_every = recover_every
        diverted_schema = {
            **_BUCKET_COLUMNS,
            "route": "string",
            **TABLES[LOGS[0]],
            **TABLES[LOGS[1]],
            **_PARTITION_COLUMNS,
        }
        self.diverted = PartitionedTable(
            self.folder / "diverted", diverted_schema, list(_PARTITION_COLUMNS)
        )
        counts_schema = {
            "batch": "bigint",
            "log_name": "string",
            **dict.fromkeys(ROUTES, "bigint"),
        }
        self.batches = PartitionedTable(
            self.folder / "batches", counts_schema, ["batch"]
        )
        self._audience = PartitionedTable(
            self.folder / "audience",
            _BUCKET_USER_COLUMNS | _PARTITION_COLUMNS,
            list(_PARTITION_COLUMNS),
        )
        numeric_columns = dict.fromkeys(
            (*ROUTES, *_LIVE_MEASURES, *_RECOVERED_MEASURES, "batch"), "bigint"
        )
        self._history = SnapshotTable(
            self.folder / "history",
            {**_BUCKET_COLUMNS, **numeric_columns, "is_changed": "boolean"},
        )

    def transform(self, *logs: DataFrame) -> DataFrame:
        named_logs = zip(
            logs, (F.lit(export.log_name) for export in EXPORTS), strict=True
        )
        routed_df = with_route(
            union_by_name(log.withColumn("log_name", name) for log, name in named_logs)
        )
        return routed_df.withColumns(
            {
                QUARTER_HOUR: to_slot_index("time", BUCKET_INTERVAL),
                "date": to_event_date(),
            }
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        routed_df = checkpoint(
            batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
        )
        # The history table is written last, so any batch recorded in it has been fully stored.
        if self._history.read().where(F.col("batch") == batch_id).isEmpty():
            self.diverted.replace_partitions(routed_df.where("route != 'accepted'"))
            self.batches.replace_partitions(
                routed_df.groupBy("batch", "log_name").agg(*route_counts())
            )
            self._count(
                routed_df,
                self._newcomers(routed_df.where("route = 'accepted'"), batch_id),
            )
        if (batch_id + 1) % self.recover_every == 0:
            self.recover()

    def recover(self) -> None:
        """Backfill late and early rows from the stored tables, without rereading the logs.

        The job calls this automatically. Only call it externally while the job is stopped.
        """
        history_df = self._history.read()
        if not (
            stale_buckets := _listed(
                history_df.where("is_changed AND late + early > 0")
            )
        ):
            return
        recoverable_df = _read_bucket_rows(self.diverted, stale_buckets).where(
            "route != 'invalid'"
        )
        corrections_df = (
            union_by_name(
                [recoverable_df, _read_bucket_rows(self._audience, stale_buckets)]
            )
            .groupBy(*_BUCKET_USER_COLUMNS)
            .agg(
                F.expr("int(count(route) = count(*)) AS recovered_users"),
                F.expr("count_if(action = 'view') AS recovered_views"),
                F.expr("count_if(action = 'like') AS recovered_likes"),
            )
            .groupBy(*_BUCKET_COLUMNS)
            .agg(F.struct(*totals(*_RECOVERED_MEASURES)).alias("new"))
        )
        updated_measures = {
            name: F.coalesce(f"new.{name}", name) for name in _RECOVERED_MEASURES
        }
        joined_df = history_df.join(corrections_df, list(_BUCKET_COLUMNS), "left")
        self._history.replace(
            joined_df.withColumns({**updated_measures, "is_changed": F.lit(False)})
        )

    def result(self) -> DataFrame:
        """Return, per ``log_name`` and bucket ``ts``: row counts by route, ``live_users`` from accepted
        rows, and ``users``, ``views`` and ``likes`` including the rows recovered so far.
        """
        return self._history.read().select(
            "log_name",
            slot_start(QUARTER_HOUR, BUCKET_INTERVAL).alias("ts"),
            *ROUTES,
            "live_users",
            *(
                F.expr(f"live_{name} + recovered_{name} AS {name}")
                for name in _MEASURES
            ),
        )

    def alert_metrics(self) -> DataFrame:
        """Return the six alert metrics from the history. After recovery they match the batch job."""
        feed_df, messages_df = (
            self.result().where(F.col("log_name") == export.log_name).where("users > 0")
            for export in EXPORTS
        )
        message_count_expr = "accepted + late + early AS messages"
        return (
            feed_df.select(
                "ts", F.col("users").alias("active_users_feed"), "views", "likes", ctr()
            )
            .join(
                messages_df.selectExpr(
                    "ts", "users AS active_users_mess", message_count_expr
                ),
                "ts",
            )
            .select("ts", to_event_date("ts"), *ALERT_METRICS)
        )

    def _tables(self) -> list[PartitionedTable]:
        return [self.diverted, self._audience]

    def _newcomers(self, accepted_df: DataFrame, batch_id: int) -> DataFrame:
        """Write users who are new to their bucket to the audience table, and return them."""
        affected_buckets = _listed(accepted_df)
        existing_users_df = _read_bucket_rows(self._audience, affected_buckets).where(
            F.col("batch") < batch_id
        )
        batch_users_df = accepted_df.select(*self._audience.columns).distinct()
        self._audience.replace_partitions(
            batch_users_df.join(
                existing_users_df, list(_BUCKET_USER_COLUMNS), "left_anti"
            )
        )
        return _read_bucket_rows(self._audience, affected_buckets).where(
            F.col("batch") == batch_id
        )

    def _count(self, routed_df: DataFrame, new_users_df: DataFrame) -> None:
        increments = union_by_name([routed_df, new_users_df]).groupBy(
            *_BUCKET_COLUMNS, "batch"
        )
        increments = increments.agg(
            *route_counts(),
            F.expr("count_if(route IS NULL) AS live_users"),
            F.expr("count_if(route = 'accepted' AND action = 'view') AS live_views"),
            F.expr("count_if(route = 'accepted' AND action = 'like') AS live_likes"),
            F.expr("true AS is_changed"),
        )
        max_exprs = (F.max(name).alias(name) for name in ("batch", "is_changed"))
        by_bucket = union_by_name([self._history.read(), increments]).groupBy(
            *_BUCKET_COLUMNS
        )
        self._history.replace(
            by_bucket.agg(
                *totals(*ROUTES, *_LIVE_MEASURES, *_RECOVERED_MEASURES), *max_exprs
            )
        )


def stream_late_row_recovery(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the logs and return each bucket's route counts and measures, including late rows."""
    return LateRowRecovery(spark, output_dir).replay(tables)


def stream_recovered_metrics(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the logs and return the six 15-minute metrics after backfilling late rows."""
    job = LateRowRecovery(spark, output_dir)
    job.replay(tables)
    return job.alert_metrics()


def _listed(df: DataFrame) -> dict[tuple[str, str], list[int]]:
    """Collect the bucket indexes in ``df`` by log and date (only two short lists per day)."""
    date_col = to_event_date(slot_start(QUARTER_HOUR, BUCKET_INTERVAL)).cast("string")
    daily_buckets = (
        df.groupBy("log_name", date_col).agg(F.collect_set(QUARTER_HOUR)).collect()
    )
    return {(log, date): indexes for log, date, indexes in daily_buckets}


def _read_bucket_rows(
    table: PartitionedTable, buckets: Mapping[tuple[str, str], list[int]]
) -> DataFrame:
    """Read the table's rows for the given buckets, pruning all other date partitions."""
    bucket_filter = F.lit(False)
    for log in {log for log, _ in buckets}:
        index_literals = (
            str(n)
            for (name, _), indexes in buckets.items()
            if name == log
            for n in indexes
        )
        bucket_filter |= F.expr(
            f"log_name = '{log}' AND {QUARTER_HOUR} IN ({', '.join(index_literals)})"
        )
    return table.read(only={date for _, date in buckets}).where(bucket_filter)
