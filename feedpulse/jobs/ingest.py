"""Ingest rows into typed, date-partitioned logs."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import DEFAULT_CLOCK
from feedpulse.functions.measures import totals
from feedpulse.functions.times import to_event_date, moment
from feedpulse.sinks.erased import ErasedUsers, with_extracted_user_ids
from feedpulse.sinks.logs import LOG_LAYOUT, LogLayout, dated_log
from feedpulse.sinks.partitioned import PartitionedTable, as_they_lie
from feedpulse.sinks.snapshots import SnapshotTable
from feedpulse.sources.exports import STATUS_OK, FEED_EXPORT, ExportFormat, parse_lines
from feedpulse.sources.schemas import FEED_EVENT, LOGS, TABLES
from feedpulse.sources.tables import Tables, read_feed, read_logs, read_table
from feedpulse.storage import Folder, checkpoint, output_folder


class LogIngestor:
    """Write valid export lines to a typed log and invalid lines to a quarantine table.

    Both tables are partitioned by load name. Rerunning a load overwrites it, while a new load name
    appends. Records of erased users are excluded from both tables.
    """

    def __init__(self, output: Folder, export: ExportFormat):
        self._output, self._export = output, export
        self.log = PartitionedTable(
            output / f"{export.log_name}_log",
            {
                "line_id": "bigint",
                **TABLES[export.table],
                "date": "date",
                "load": "string",
            },
            ["date", "load"],
            LOG_LAYOUT,
        )
        self.quarantine = PartitionedTable(
            output / f"{export.log_name}_quarantine",
            {
                "line_id": "bigint",
                "line": "string",
                "status": "string",
                "load": "string",
            },
            ["load"],
        )

    def load(
        self, lines_df: DataFrame, load_name: str, loaded_at: datetime | None = None
    ) -> int:
        """Validate this log's export lines and write each to either the log or the quarantine.

        Returns the number of rows written to the log.
        """
        parsed_df = with_extracted_user_ids(
            parse_lines(lines_df, self._export), self._export
        )
        retained_df = ErasedUsers.of(self._output).cleared(parsed_df)
        observation = Observation()
        is_valid = F.col("status") == STATUS_OK
        batch_df = checkpoint(
            retained_df.observe(observation, F.count_if(is_valid).alias("rows"))
        )
        load_ts = moment(loaded_at) if loaded_at else F.lit(None).cast("timestamp_ntz")
        _write_load(
            self.log,
            batch_df.where(is_valid).withColumn("loaded_at", load_ts),
            load_name,
        )
        self.quarantine.replace_partition(batch_df.where(~is_valid), load=load_name)
        return observation.get["rows"]

    def load_rows(self, df: DataFrame, load_name: str) -> int:
        """Write already typed rows with a null ``line_id`` and return the number written.

        The input may be a log's full history, so it is only partitioned by date here. Clustering
        for lookups is left to compaction.
        """
        retained_df = ErasedUsers.of(self._output).cleared(
            df.select(*TABLES[self._export.table])
        )
        log = replace(self.log, layout=as_they_lie)
        observation = Observation()
        observed_df = retained_df.observe(observation, F.count("*").alias("rows"))
        _write_load(
            log,
            observed_df.withColumn("line_id", F.lit(None).cast("bigint")),
            load_name,
        )
        return observation.get["rows"]

    def outcomes(self) -> DataFrame:
        """Return the ``status`` of every stored line, with typed fields for the valid ones."""
        valid_df = self.log.read().select(
            "line_id", F.lit(STATUS_OK).alias("status"), *self._export.columns
        )
        quarantined_df = self.quarantine.read().select("line_id", "status")
        return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def copy_logs(tables: Tables, store: Folder, layout: LogLayout = LOG_LAYOUT) -> None:
    """Copy both logs, partitioned by date and clustered for lookups, unless already copied."""
    log_dfs = read_logs(store.spark, tables)
    if not (success_marker := store / "progress" / "logs_copied").exists():
        erased_users = ErasedUsers.of(store)
        for name, log_df in zip(LOGS, map(erased_users.cleared, log_dfs), strict=True):
            dated_log(store, name, layout).replace_partitions(
                log_df.select("*", to_event_date())
            )
        success_marker.touch()


def ingest_feed_log(
    spark: SparkSession,
    tables: Tables,
    *,
    load: str = "export",
    clock: datetime = DEFAULT_CLOCK,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest raw feed exports into the typed feed log and quarantine invalid lines.

    Returns each line's status. Use a unique ``load`` name for every new export.
    """
    ingestor = LogIngestor(output_folder(spark, output_dir), FEED_EXPORT)
    ingestor.load(read_table(spark, tables, "export_lines"), load, clock)
    return ingestor.outcomes()


def feed_log_compaction(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed log and partition it by date to enable partition pruning.

    Each event keeps its earliest ``loaded_at`` and its source row count in ``copies``. The new
    snapshot replaces the previous one only if ``copies`` sums to the log's row count.
    """
    feed_df = read_feed(spark, tables)

    def validate_row_count(snapshot_df: DataFrame) -> None:
        actual = snapshot_df.agg(*totals("copies")).first().copies
        expected = feed_df.count()
        if actual != expected:
            raise RuntimeError(
                f"the compacted log stands for {actual} rows instead of {expected}"
            )

    compacted_table = SnapshotTable(
        output_folder(spark, output_dir) / "compacted_feed_log",
        {**TABLES["feed_actions"], "copies": "bigint", "date": "date"},
        partition_by=["date"],
    )
    deduplicated_df = feed_df.groupBy(*FEED_EVENT).agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count("*").alias("copies"),
        to_event_date(),
    )
    compacted_table.replace(deduplicated_df, validate_row_count)
    return compacted_table.read()


def _write_load(log: PartitionedTable, df: DataFrame, load_name: str) -> None:
    load_df = df.withColumns({"date": to_event_date(), "load": F.lit(load_name)})
    log.replace_where(F.col("load") == load_name, load_df)
