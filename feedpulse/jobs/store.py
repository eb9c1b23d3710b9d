"""Incrementally loaded, deduplicated logs that serve as input to the recurring jobs."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import DEFAULT_CLOCK
from feedpulse.functions.times import to_event_date
from feedpulse.jobs.ingest import LogIngestor
from feedpulse.jobs.mart import open_mart
from feedpulse.jobs.reports import (
    ReportArchive,
    format_bucket_period,
    format_day_period,
)
from feedpulse.jobs.runs import JOBS, run_jobs
from feedpulse.operators.series import unpivot_metrics
from feedpulse.operators.sieve import bloom_prefilter
from feedpulse.operators.skew import repartition_args
from feedpulse.operators.slices import SLICE_KEYS
from feedpulse.plans.reports import FEED_REPORT_METRICS
from feedpulse.sinks.logs import LOG_LAYOUT, STRETCH
from feedpulse.sinks.partitioned import PartitionedTable
from feedpulse.sinks.progress import LoadRecord
from feedpulse.sources.exports import EXPORTS, ExportFormat
from feedpulse.sources.schemas import MEASURES, TABLES, union_by_name
from feedpulse.sources.tables import Tables, null_safe_isin, read_table
from feedpulse.storage import (
    Folder,
    content_digest,
    observe_digest,
    output_folder,
    scratch_space,
)


class StoredLog:
    """A log partitioned by ``date`` and ``load``, in a folder that jobs accept as ``tables``.

    ``intake`` retains every ingested row except those of erased users. A load appends to the
    compacted ``events`` table only the events absent from other loads, so existing files stay
    unchanged and readers can detect new data. Repeating an identical load is a no-op. If its
    content differs or its last attempt was interrupted, it overwrites the earlier load and the
    affected dates are recompacted.
    """

    def __init__(self, store: Folder, export: ExportFormat):
        self.intake = LogIngestor(store, export)
        schema = {**TABLES[export.table], "date": "date", "load": "string"}
        folder = store / f"{export.table}.parquet"
        self.events = PartitionedTable(folder, schema, ["date", "load"], LOG_LAYOUT)
        self._event = list(export.columns)
        self._records = store / "progress" / "loads" / export.table

    def add_rows(self, df: DataFrame, load_name: str) -> None:
        """Ingest already typed rows that have their own ``loaded_at``."""
        self._add(df, load_name, self.intake.load_rows)

    def add_lines(
        self, lines_df: DataFrame, load_name: str, loaded_at: datetime
    ) -> None:
        """Ingest this log's valid export lines and quarantine the invalid ones."""
        self._add(lines_df, load_name, partial(self.intake.load, loaded_at=loaded_at))

    def _add(
        self, df: DataFrame, load_name: str, ingest: Callable[[DataFrame, str], int]
    ) -> None:
        """Ingest and compact a load. A new load is written, counted and hashed in a single pass."""
        record = LoadRecord(self._records, load_name)
        observation = Observation()
        if (
            stored_digest := record.finished_with()
        ) and stored_digest == content_digest(df):
            return
        is_rerun = record.begin()
        row_count = ingest(observe_digest(df, observation), load_name)
        digest = content_digest(df, observation)
        self._compact(load_name, row_count, is_rerun)
        record.finish(digest)

    def _compact(self, load_name: str, row_count: int, is_rerun: bool) -> None:
        is_current_load = F.col("load") == load_name
        # A log's first load affects all of its dates, so the partition lookup can be skipped.
        raw_df = self.intake.log.read()
        date_filter = F.lit(True)
        if is_rerun or not raw_df.where(~is_current_load).isEmpty():
            load_df = raw_df.unionByName(
                self.events.read(), allowMissingColumns=True
            ).where(is_current_load)
            date_filter = null_safe_isin(
                F.col("date"), [day for day, _ in self.events.partitions_of(load_df)]
            )
        if is_rerun:
            min_exprs = (
                F.min(column).alias(column) for column in ("loaded_at", "load")
            )
            events_df = (
                raw_df.where(date_filter).groupBy(*self._event, "date").agg(*min_exprs)
            )
            self.events.replace_where(date_filter, events_df)
        else:
            self._add_events(
                raw_df.where(is_current_load),
                raw_df.where(date_filter & ~is_current_load),
                load_name,
                row_count,
            )

    def _add_events(
        self, load_df: DataFrame, existing_df: DataFrame, load_name: str, row_count: int
    ) -> None:
        """Write events found only in ``load_df``, deduplicating and clustering in one shuffle."""
        columns = [*self._event, "loaded_at"]
        tagged_df = load_df.selectExpr(*columns, "true AS is_own")
        with scratch_space(load_df.sparkSession) as materialize:
            if not existing_df.isEmpty():
                candidates_df = bloom_prefilter(
                    existing_df, load_df, self._event, row_count
                )
                if candidates_df is not existing_df:
                    # Materialize so the count, sampling and shuffle do not each rescan other loads.
                    candidates_df = materialize(candidates_df.select(*columns))
                tagged_df = tagged_df.union(candidates_df.selectExpr(*columns, "false"))
                row_count += candidates_df.count()
            new_events_df = (
                LOG_LAYOUT.in_ranges(
                    tagged_df, (), *repartition_args(tagged_df, row_count)
                )
                .groupBy(STRETCH, *self._event)
                .agg(
                    F.min("loaded_at").alias("loaded_at"),
                    F.bool_and("is_own").alias("is_new"),
                )
                .where("is_new")
                .withColumns({"date": to_event_date(), "load": F.lit(load_name)})
            )
            replace(self.events, layout=LOG_LAYOUT.in_place).replace_partitions(
                new_events_df
            )


def load_exports(
    store: Folder, lines_df: DataFrame, load_name: str, clock: datetime
) -> None:
    """Ingest a named batch of export lines into both logs, with ``loaded_at`` set to ``clock``."""
    for export in EXPORTS:
        StoredLog(store, export).add_lines(lines_df, load_name, clock)


def reports_from_exports(
    spark: SparkSession,
    tables: Tables,
    *,
    clock: datetime = DEFAULT_CLOCK,
    load: str = "export",
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest both logs' history and the raw exports, then run all four jobs on the stored logs.

    Returns all metrics from the mart, both reports and the alerts at ``clock``. Redelivered rows
    are deduplicated. All output goes to ``output_dir``, and reruns against it are idempotent.
    """
    lines_df = read_table(spark, tables, "export_lines")
    history_dfs = [read_table(spark, tables, export.table) for export in EXPORTS]
    store = output_folder(spark, output_dir)
    for export, history_df in zip(EXPORTS, history_dfs, strict=True):
        StoredLog(store, export).add_rows(history_df, "history")
    load_exports(store, lines_df, load, clock)
    options = {"jobs": JOBS, "incremental": True, "retry_delay": timedelta(0)}
    run_jobs(spark, store.path, store.path, clock, **options)
    return read_stored_metrics(store, clock)


def read_stored_metrics(output: Folder, clock: datetime) -> DataFrame:
    """Return the four jobs' stored metrics for ``clock``, one row per ``job`` and metric value."""

    def read_report(report: str, period: str) -> DataFrame:
        return (
            ReportArchive(output, report)
            .figures.read()
            .where(F.col("period") == period)
        )

    day_period = format_day_period(clock.date())
    mart_df = open_mart(output).read().withColumnRenamed("event_date", "date")
    metric_dfs = [
        unpivot_metrics(
            mart_df.where(F.col("date") == clock.date()),
            ["date", *SLICE_KEYS],
            MEASURES,
        ),
        unpivot_metrics(
            read_report("feed_report", day_period), ["date"], FEED_REPORT_METRICS
        ),
        read_report("app_report", day_period),
        read_report("anomaly_alerts", format_bucket_period(clock)).selectExpr(
            "*", "date(ts) AS date"
        ),
    ]
    tagged_dfs = (
        df.withColumn("job", F.lit(job))
        for job, df in zip(JOBS, metric_dfs, strict=True)
    )
    return union_by_name(tagged_dfs).select(
        "job", "date", *SLICE_KEYS, "metric", "value"
    )
