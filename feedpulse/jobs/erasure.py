"""Permanent user erasure from the stored logs and per-user tables, with an audit trail."""

from collections.abc import Iterator, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.measures import totals
from feedpulse.functions.times import to_event_date
from feedpulse.jobs.directory import UserDirectory
from feedpulse.jobs.ingest import LogIngestor, copy_logs
from feedpulse.jobs.store import StoredLog
from feedpulse.jobs.upkeep import get_first_seen_table, get_profile_table
from feedpulse.sinks.erased import ErasedUsers, with_extracted_user_ids
from feedpulse.sinks.logs import LOG_LAYOUT
from feedpulse.sinks.merged import MergeOnReadTable
from feedpulse.sinks.partitioned import PartitionedTable, RewritableTable, as_they_lie
from feedpulse.sinks.progress import LoadRecord
from feedpulse.sources.arrivals import partition_columns
from feedpulse.sources.exports import EXPORTS, ExportFormat
from feedpulse.sources.schemas import QUARTER_HOUR, ROLES, union_by_name
from feedpulse.sources.tables import (
    Tables,
    arrived_since,
    null_safe_isin,
    read_feed,
    read_logs,
    read_table,
)
from feedpulse.storage import (
    Folder,
    checkpoint,
    content_digest,
    output_folder,
    write_scratch_table,
)
from feedpulse.streaming.audience import NewUsers
from feedpulse.streaming.feed import FeedSessions
from feedpulse.streaming.late_rows import LateRowRecovery

_STREAMING_JOBS = (NewUsers, FeedSessions, LateRowRecovery)
_AUDIT_SCHEMA = {
    "table_name": "string",
    "date": "date",
    "removed": "bigint",
    "blanked": "bigint",
}


def erase_users(
    ids_df: DataFrame, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase every ``user_id`` in ``ids_df`` from the logs in ``store_dir`` and from the per-user
    tables in ``output_dir``, which defaults to ``store_dir``.

    The users' own rows are deleted, and ``receiver_id`` is set to null on messages sent to them. In
    a compacted log, messages that become identical as a result are deduplicated. Erasure also
    covers earlier table versions, and the intake and quarantine tables of logs loaded from exports.
    Only date partitions that contain one of the ids are rewritten. The ids are persisted in the
    store and erased from every later load before it is written. If interrupted, call this again
    with the same ids: it resumes and still returns the complete audit report.

    Streaming jobs in ``output_dir`` must be stopped during the erasure. Their tables are purged
    too, and after a restart they filter out these users' rows. Their stored counts and checkpoint
    state are left unchanged.

    Returns one row per ``table_name`` and ``date`` that had data, with the ``removed``, ``blanked``
    and ``remaining`` row counts and the number of distinct remaining ``users``.
    """
    store = Folder(ids_df.sparkSession, str(store_dir))
    output = Folder(store.spark, str(output_dir or store_dir))
    directory = UserDirectory(output).table
    ids_df = write_scratch_table(
        ids_df.selectExpr("bigint(user_id) AS user_id").dropna().distinct()
    )
    tables = list(_iter_user_tables(store, output))
    for table, _ in tables:
        table.recover()

    erased_users = ErasedUsers(ids_df)
    request_id = content_digest(ids_df)
    audit_table = PartitionedTable(
        store / "erasures", {**_AUDIT_SCHEMA, "request": "string"}, ["request"]
    )
    progress = LoadRecord(store / "progress" / "erasures", request_id)
    affected_partitions = {}
    if not progress.is_unfinished():
        erased_users.record(store, request_id)
        audit_df, affected_partitions = _find_affected_partitions(
            store, tables, directory, erased_users
        )
        audit_table.replace_partition(audit_df, request=request_id)
        progress.begin()
    if output != store:
        erased_users.record(output, request_id)
    for table, export in tables:
        _erase_from_table(
            table, export, erased_users, affected_partitions.get(table.folder)
        )
    for user_table in (
        directory,
        get_first_seen_table(output),
        get_profile_table(output),
    ):
        if user_table.folder.exists():
            user_table.replace(user_table.read().join(ids_df, "user_id", "left_anti"))
            user_table.empty_earlier_versions()
    progress.finish(request_id)

    stored_audit_df = audit_table.read().where(F.col("request") == request_id)
    return (
        stored_audit_df.unionByName(
            _collect_user_references(store, directory, {}), allowMissingColumns=True
        )
        .groupBy("table_name", "date")
        .agg(
            F.expr("ifnull(sum(removed), 0) AS removed"),
            F.expr("ifnull(sum(blanked), 0) AS blanked"),
            F.expr("count_if(request IS NULL) AS remaining"),
            F.expr("count(DISTINCT user_id) AS users"),
        )
    )


def user_erasure(
    spark: SparkSession,
    tables: Tables,
    *,
    least_age: int = 16,
    output_dir: str | None = None,
) -> DataFrame:
    """Erase users who ever reported an age below ``least_age`` from a stored copy of the logs.

    The copy and its user directory are created in ``output_dir`` if they do not exist yet.
    """
    store = output_folder(spark, output_dir)
    copy_logs(tables, store)
    if not (directory := UserDirectory(store)).table.part_sizes():
        directory.refresh(store.path)
    return erase_users(
        read_feed(spark, tables).where(F.col("age") < least_age), store.path
    )


def erasure_safe_load(
    spark: SparkSession,
    tables: Tables,
    *,
    least_age: int = 16,
    resent_from: datetime = datetime(2024, 1, 8),
    erased_at: datetime = datetime(2024, 1, 15),
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest both logs in two overlapping loads with an erasure in between, and count the events.

    The first load ends at ``erased_at``. Users with an age below ``least_age`` anywhere in the feed
    are then erased. The second load replays from ``resent_from`` and relies solely on the erased ids
    persisted in the store. Returns the stored ``events``, ``users`` and ``null_targets`` counts per
    log and date.
    """
    logs = list(zip(EXPORTS, read_logs(spark, tables), strict=True))
    store = output_folder(spark, output_dir)
    for export, log_df in logs:
        first_load_df = log_df.where(~arrived_since("loaded_at", erased_at))
        StoredLog(store, export).add_rows(first_load_df, "first")
    erase_users(read_feed(spark, tables).where(F.col("age") < least_age), store.path)
    event_dfs = []
    for export, log_df in logs:
        log = StoredLog(store, export)
        log.add_rows(log_df.where(arrived_since("loaded_at", resent_from)), "second")
        event_dfs.append(
            log.events.read().withColumn("log_name", F.lit(export.log_name))
        )
    return (
        union_by_name(event_dfs)
        .groupBy("log_name", "date")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count(DISTINCT user_id) AS users"),
            F.expr("count_if(coalesce(post_id, receiver_id) IS NULL) AS null_targets"),
        )
    )


def _iter_user_tables(
    store: Folder, output: Folder
) -> Iterator[tuple[RewritableTable, ExportFormat | None]]:
    for export in EXPORTS:
        log_folder = _get_log_folder(store, export)
        if partition_cols := partition_columns(log_folder):
            columns = dict(
                store.spark.read.parquet(log_folder.path).drop(QUARTER_HOUR).dtypes
            )
            # Read partition values as strings so they are written back to the same directories.
            columns |= dict.fromkeys(partition_cols, "string")
            yield RewritableTable(
                log_folder, columns, partition_cols, LOG_LAYOUT
            ), export
        elif not read_table(store.spark, store.path, export.table).isEmpty():
            raise ValueError(
                f"{log_folder.path} must be split by date before users can be erased from it"
            )
        ingestor = LogIngestor(store, export)
        # No repartitioning needed: each intake file holds one partition, and rows stay in it.
        for table in (replace(ingestor.log, layout=as_they_lie), ingestor.quarantine):
            if table.folder.exists():
                yield RewritableTable(**vars(table)), export
    for job_cls in _STREAMING_JOBS:
        for table in job_cls(output.spark, output.path).personal_tables():
            yield table, None


def _get_log_folder(store: Folder, export: ExportFormat) -> Folder:
    return store / f"{export.table}.parquet"


def _collect_user_references(
    store: Folder, directory: MergeOnReadTable, logs: Mapping[str, RewritableTable]
) -> DataFrame:
    """Return the user ids referenced by each row of the two logs and the user directory.

    The ``partition`` column is populated only for the tables passed in ``logs``, keyed by name.
    """
    dfs_by_name = dict(
        zip(("feed", "message"), read_logs(store.spark, store.path), strict=True)
    )
    for name, log in logs.items():
        user_id_cols = (col for col in ROLES if col in log.columns)
        partition = F.array(*log.partition_by).alias("partition")
        dfs_by_name[name] = log.read().select(*user_id_cols, "time", partition)
    dfs_by_name["directory"] = directory.read().withColumn(
        "partition", F.lit(None).cast("array<string>")
    )
    labeled_dfs = (
        df.withColumns({"table_name": F.lit(name), "date": to_event_date()})
        for name, df in dfs_by_name.items()
    )
    return union_by_name(labeled_dfs).select(
        "table_name", "date", *ROLES, "time", "partition"
    )


def _find_affected_partitions(
    store: Folder,
    tables: list[tuple[RewritableTable, ExportFormat | None]],
    directory: MergeOnReadTable,
    erased_users: ErasedUsers,
) -> tuple[DataFrame, dict[Folder, set[tuple]]]:
    """Compute the erasure's audit counts and each log's affected partitions in a single pass."""
    logs = {
        export.log_name: table
        for table, export in tables
        if export and table.folder == _get_log_folder(store, export)
    }
    changes_df = checkpoint(
        erased_users.changes_to(_collect_user_references(store, directory, logs))
        .groupBy("table_name", "date", "partition")
        .agg(*(F.count_if(f"is_{name}").alias(name) for name in ("removed", "blanked")))
    )
    affected_partitions = {log.folder: set() for log in logs.values()}
    for name, partition in (
        changes_df.select("table_name", "partition").dropna().collect()
    ):
        affected_partitions[logs[name].folder].add(tuple(partition))
    return (
        changes_df.groupBy("table_name", "date").agg(*totals("removed", "blanked")),
        affected_partitions,
    )


def _erase_from_table(
    table: RewritableTable,
    export: ExportFormat | None,
    erased_users: ErasedUsers,
    affected_partitions: set[tuple] | None,
) -> None:
    df = (
        with_extracted_user_ids(table.read(), export)
        if "line" in table.columns
        else table.read()
    )
    if affected_partitions is None:
        affected_partitions = table.partitions_of(erased_users.named_in(df))
    if not affected_partitions:
        return
    is_compacted = (
        list(table.partition_by) == ["date", "load"] and "line_id" not in table.columns
    )
    if is_compacted and "receiver_id" in table.columns:
        # Nulling receiver_id can create duplicates across loads, so deduplicate the whole date.
        affected_df = df.where(
            null_safe_isin(F.col("date"), {day for day, _ in affected_partitions})
        )
        min_aggs = (F.min(name).alias(name) for name in ("loaded_at", "load"))
        deduplicated_df = (
            erased_users.cleared(affected_df)
            .groupBy(*export.columns, "date")
            .agg(*min_aggs)
        )
        table.rewrite(deduplicated_df, table.partitions_of(affected_df))
    else:
        table.rewrite(
            erased_users.cleared(df.where(table.lies_in(affected_partitions))),
            affected_partitions,
        )
