"""Base classes and helpers for starting streaming jobs and replaying historical data."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.times import format_duration, moment, to_instant
from feedpulse.lanes import POOL_PROPERTY, thread_properties
from feedpulse.session import session_settings, concurrent_partition_writers
from feedpulse.sinks.erased import ErasedUsers
from feedpulse.sinks.journal import BatchJournal
from feedpulse.sinks.partitioned import PartitionedTable, RewritableTable
from feedpulse.sources.schemas import INPUTS, LOGS, Columns, conform_to_schema, to_ddl
from feedpulse.sources.tables import Tables, arrived_since, read_table
from feedpulse.storage import Folder, output_folder

# Allowed lateness for streaming jobs. Rows that arrive later are picked up by the batch jobs.
ALLOWED_DELAY = timedelta(minutes=30)
ROUTES = ("accepted", "late", "early", "invalid")

CLOCK_TABLE = "clock_ticks"
EMPTY_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"

# The column that defines each input's arrival order.
_ARRIVAL_COLUMNS = {
    "feed_actions": "loaded_at",
    "message_actions": "loaded_at",
    "export_lines": "line_id",
    "metric_points": "ts",
    "send_requests": "queued_at",
    "delivery_receipts": "received_at",
    CLOCK_TABLE: "ticked_at",
}

# RocksDB keeps state off-heap and can spill to disk; changelog checkpoints upload only changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and results in one output folder.

    When restarted on the same folder, a job resumes from its checkpoint. Spark may then reprocess
    the last micro-batch, so every ``store`` implementation must be idempotent.

    On each start, users already erased from that folder are removed from the input logs.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]]
    pool: ClassVar[str] = "default"
    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output = output_folder(spark, output_dir)
        self.folder = self.output / self.name

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one stream per input."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def personal_tables(self) -> list[RewritableTable]:
        """Return the existing tables with user IDs, which erasure rewrites while the job is stopped."""
        existing_tables = (table for table in self._tables() if table.folder.exists())
        return [
            RewritableTable(**vars(table))
            for table in existing_tables
            if "user_id" in table.columns
        ]

    def start(
        self, streams: Mapping[str, DataFrame], **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query on ``streams`` from any source, keyed by input name.

        ``trigger`` options are passed to ``DataStreamWriter.trigger``.
        """
        # Recover interrupted erasure rewrites first; finishing them later would undo newer batches.
        for table in self.personal_tables():
            table.recover()
        erased_users = ErasedUsers.of(self.output)
        conformed_streams = (
            (name, conform_to_schema(streams[name], INPUTS[name], name))
            for name in self.inputs
        )
        filtered_streams = (
            erased_users.cleared(df) if name in LOGS else df
            for name, df in conformed_streams
        )
        writer = (
            self.transform(*filtered_streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self.store)
        )
        # A query captures the session config and its thread's scheduler pool when it starts.
        with (
            session_settings(self.spark, {**STATE_SETTINGS, **self.settings}),
            thread_properties(self.spark, {POOL_PROPERTY: self.pool}),
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def watch(
        self, landing_dir: str, batch_bytes: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query on Parquet files arriving in ``<landing_dir>/<input name>``.

        With ``batch_bytes``, a backlog is processed in batches of about that size, oldest files
        first. All inputs share one file source, so none can run ahead and make another's rows late.
        """
        landing = Folder(self.spark, str(landing_dir))
        for name in self.inputs:
            (landing / name).create()
        columns = reduce(or_, (INPUTS[name] for name in self.inputs))
        reader = self.spark.readStream.schema(to_ddl(columns)).option(
            "recursiveFileLookup", True
        )
        if batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        file_stream = reader.parquet((landing / f"{{{','.join(self.inputs)}}}").path)
        input_name = F.regexp_extract(
            "_metadata.file_path", f".*/({'|'.join(self.inputs)})/", 1
        )
        file_stream = file_stream.withColumn("origin", input_name)
        streams = {
            name: file_stream.where(F.col("origin") == name) for name in self.inputs
        }
        return self.start(streams, **trigger)

    def replay(self, tables: Tables, deliveries: int = 3) -> DataFrame:
        """Replay stored tables through the job in arrival order and return its result.

        Rows are split into ``deliveries`` chunks of roughly equal size, and each run of the job
        sees one additional chunk. The job therefore resumes from its checkpoint between chunks,
        exactly as it would after an outage.
        """
        if self.folder.exists():
            raise FileExistsError(
                f"a replay needs a fresh output folder: {self.folder.path}"
            )
        landing = self.folder / "landing"
        self._stage(tables, landing, deliveries)
        for num_chunks in range(1, deliveries + 1):
            partition_glob = f"delivery={{{','.join(map(str, range(num_chunks)))}}}"
            streams = {
                name: self._files(name, (landing / name / partition_glob).path)
                for name in self.inputs
            }
            # Windows closed by one chunk are emitted with the next; only the last needs a no-data batch.
            with session_settings(
                self.spark, {EMPTY_BATCHES_SETTING: str(num_chunks == deliveries)}
            ):
                query = self.start(streams, availableNow=True)
            query.awaitTermination()
        return self.result()

    def _tables(self) -> list[PartitionedTable]:
        return []

    def _files(self, name: str, path: str) -> DataFrame:
        return self.spark.readStream.schema(to_ddl(INPUTS[name])).parquet(path)

    def _stage(self, tables: Tables, landing: Folder, deliveries: int) -> None:
        input_dfs = {name: read_table(self.spark, tables, name) for name in self.inputs}
        probabilities = [(n + 1) / deliveries for n in range(deliveries)]
        quantiles = _union_arrival_times(input_dfs).agg(
            F.percentile_approx("arrival", probabilities, 100).alias("ends")
        )
        boundaries = (
            quantiles.select(F.slice("ends", 1, deliveries - 1)).first()[0] or []
        )
        for name, df in input_dfs.items():
            boundary_flags = (
                arrived_since(_ARRIVAL_COLUMNS[name], boundary).cast("int")
                for boundary in boundaries
            )
            chunk_index = sum(boundary_flags, F.lit(0))
            writer = df.withColumn("delivery", chunk_index).write.partitionBy(
                "delivery"
            )
            with concurrent_partition_writers(df.sparkSession):
                writer.parquet((landing / name).path)


class AppendOnlyJob(StreamJob):
    """A job whose output rows are final, stored in a journal that compacts older batches."""

    columns: ClassVar[Columns]
    batches_per_run: ClassVar[int] = BatchJournal.fan_in

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._journal().write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._journal().read().drop("batch")

    def _tables(self) -> list[PartitionedTable]:
        return self._journal().parts()

    def _journal(self) -> BatchJournal:
        return BatchJournal(self.folder / "rows", self.columns, self.batches_per_run)


class ClockDrivenJob(AppendOnlyJob):
    """A job that must make progress while its sources are idle, driven by clock ticks (heartbeats).

    Ticks are the job's last input; emit them with :func:`tick`. In a replay, a final tick advances
    the clock by ``runs_on`` past the last row.
    """

    runs_on: ClassVar[timedelta]

    def start(
        self, streams: Mapping[str, DataFrame], **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query, reading ticks from the job's own folder and from ``streams`` if present."""
        (self.folder / CLOCK_TABLE).create()
        ticks = self._files(CLOCK_TABLE, (self.folder / CLOCK_TABLE / "*").path)
        if CLOCK_TABLE in streams:
            ticks = ticks.union(
                conform_to_schema(
                    streams[CLOCK_TABLE], INPUTS[CLOCK_TABLE], CLOCK_TABLE
                )
            )
        return super().start({**streams, CLOCK_TABLE: ticks.dropna()}, **trigger)

    def replay(self, tables: Tables, deliveries: int = 3) -> DataFrame:
        input_dfs = {
            name: read_table(self.spark, tables, name) for name in self.inputs[:-1]
        }
        final_tick = _union_arrival_times(input_dfs).agg(
            (F.max("arrival") + self.runs_on).alias("ticked_at")
        )
        return super().replay({**input_dfs, CLOCK_TABLE: final_tick}, deliveries)


def tick(landing: Folder, now: datetime | None) -> None:
    """Signal to clock-driven jobs watching ``landing`` that all rows up to ``now`` have arrived.

    The tick is a regular input file, so a job processing a backlog reads it in arrival order.
    A tick without a timestamp only triggers a micro-batch.
    """
    tick_time = moment(now) if now else F.lit(None).cast("timestamp_ntz")
    tick_df = landing.spark.range(1, numPartitions=1).select(
        tick_time.alias("ticked_at")
    )
    tick_df.write.parquet((landing / CLOCK_TABLE / uuid.uuid4().hex).path)


def route_counts() -> list[Column]:
    """Return aggregate expressions that count the rows for each of the ``ROUTES``."""
    return [F.count_if(F.col("route") == route).alias(route) for route in ROUTES]


def with_route(
    events: DataFrame, required_cols: Sequence[str] = ("user_id", "time")
) -> DataFrame:
    """Add a ``route`` column that classifies each row by validity and lateness.

    A row is ``invalid`` if any of ``required_cols`` is null, ``early`` if loaded before its event
    time, ``late`` if loaded more than ``ALLOWED_DELAY`` after it, and ``accepted`` otherwise.

    Each micro-batch's progress report includes the counts as the ``routes`` observed metrics.
    """
    event_time = F.col("time")
    loaded_at = F.col("loaded_at")
    route = (
        F.when(reduce(or_, map(F.isnull, required_cols)), "invalid")
        .when(loaded_at < event_time, "early")
        .when(loaded_at <= event_time + F.lit(ALLOWED_DELAY), "accepted")
        .otherwise("late")
    )
    return events.withColumn("route", route).observe("routes", *route_counts())


def filter_on_time(
    events: DataFrame, required_cols: Sequence[str] = ("user_id", "time")
) -> DataFrame:
    """Return the rows that :func:`with_route` classifies as ``accepted``.

    Logs arrive in ``loaded_at`` order, so these rows never fall behind a watermark of
    ``ALLOWED_DELAY``, and a device whose clock runs fast cannot advance the watermark prematurely.
    The rows included are therefore independent of micro-batch boundaries.
    """
    return with_route(events, required_cols).where("route = 'accepted'").drop("route")


def with_watermark(events: DataFrame, delay: timedelta) -> DataFrame:
    """Derive the event-time column ``instant`` from ``time`` and set a watermark of ``delay``."""
    return events.withColumn("instant", to_instant("time")).withWatermark(
        "instant", format_duration(delay)
    )


def _union_arrival_times(input_dfs: Mapping[str, DataFrame]) -> DataFrame:
    arrival_dfs = (
        df.select(F.col(_ARRIVAL_COLUMNS[name]).alias("arrival"))
        for name, df in input_dfs.items()
    )
    return reduce(DataFrame.union, arrival_dfs)
