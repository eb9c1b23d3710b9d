"""Jobs that load, backfill and deduplicate the dimension mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import (
    DAY,
    DEFAULT_RUN_DATE,
    trailing_days_period,
    period_from_dates,
)
from feedpulse.functions.times import to_event_date
from feedpulse.operators import activity
from feedpulse.operators.slices import SLICE_KEYS, build_mart_rows
from feedpulse.plans.users import user_activity_enriched
from feedpulse.sinks.mart import Mart
from feedpulse.sinks.progress import DayLedger
from feedpulse.sinks.snapshots import SnapshotTable
from feedpulse.sinks.tsv import TsvExport
from feedpulse.sources.schemas import FEED_EVENT, MART, MEASURES
from feedpulse.sources.tables import Tables, read_feed, read_logs, read_table
from feedpulse.storage import Folder, checkpoint, output_folder

USER_EXPORT_SCHEMA = {
    "user_id": "bigint",
    **dict.fromkeys(MEASURES, "bigint"),
    **{name: FEED_EVENT[name] for name in activity.PROFILE_COLUMNS},
}


def open_mart(output: Folder, table: str | None = None) -> Mart:
    """Open the mart in an output folder, creating it if it does not exist."""
    return Mart(output / "dimension_mart", table)


def get_user_export(output: Folder) -> TsvExport:
    """Return the per-user TSV export in an output folder."""
    return TsvExport(output / "user_activity", USER_EXPORT_SCHEMA)


def daily_dimension_mart(
    spark: SparkSession,
    tables: Tables,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    table: str | None = None,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the previous day's activity by os, gender and age, and load it under ``run_date``.

    Also exports the underlying per-user table. A rerun overwrites both outputs and leaves the
    mart's other dates unchanged. Returns the mart rows for ``run_date``.
    """
    period = trailing_days_period(run_date)
    users_df = checkpoint(
        user_activity_enriched(spark, tables, period=period, profiles=profiles)
    )
    output = output_folder(spark, output_dir)
    get_user_export(output).write(users_df, run_date)
    mart = open_mart(output, table)
    mart.load(build_mart_rows(users_df), [run_date])
    return mart.read().where(F.col("event_date") == run_date)


def user_activity_tsv(
    spark: SparkSession,
    tables: Tables,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the previous day's measures per user and profile as TSV, sorted by ``user_id``."""
    users_df = user_activity_enriched(
        spark, tables, period=trailing_days_period(run_date)
    )
    export = get_user_export(output_folder(spark, output_dir))
    export.write(users_df, run_date)
    return export.read(run_date)


def mart_append(
    spark: SparkSession,
    tables: Tables,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    table: str | None = None,
    attempts: int = 2,
) -> DataFrame:
    """Load one day into the mart ``attempts`` times to simulate retries, and return the mart.

    An empty mart is first seeded from ``mart_history``. The load is idempotent: each attempt
    overwrites only the ``run_date`` partition.
    """
    history_df = read_table(spark, tables, "mart_history")
    daily_df = checkpoint(
        build_mart_rows(
            user_activity_enriched(spark, tables, period=trailing_days_period(run_date))
        )
    )
    mart = open_mart(output_folder(spark, output_dir), table)
    if mart.read().isEmpty():
        mart.load(history_df)
    for _ in range(attempts):
        mart.load(daily_df, [run_date])
    return mart.read()


def mart_backfill(
    spark: SparkSession,
    tables: Tables,
    *,
    first_run_date: date | None = None,
    last_run_date: date | None = None,
    output_dir: str | None = None,
    table: str | None = None,
    run_name: str = "backfill",
    days_per_step: int = 31,
) -> DataFrame:
    """Backfill the mart for a range of run dates, by default all those covered by the logs.

    Dates are loaded in batches, and each completed batch is recorded under ``run_name``. Rerunning
    with the same name loads only the pending dates; a new name rebuilds the whole range.
    """
    start = first_run_date or date.min + DAY
    end = last_run_date or date.max
    events_df = activity.union_app_events(
        *read_logs(spark, tables, period_from_dates(start - DAY, end - DAY))
    )
    # Safe to collect: there is only one row per calendar day.
    run_dates = (
        events_df.select(F.date_add(to_event_date(), 1).alias("event_date"))
        .distinct()
        .collect()
    )
    output = output_folder(spark, output_dir)
    mart = open_mart(output, table)
    progress = DayLedger(output / "progress" / "mart" / run_name)
    profiles_df = None
    for batch_dates in progress.pending(
        (row.event_date for row in run_dates), days_per_step
    ):
        if profiles_df is None:
            profiles_df = checkpoint(activity.profiles(read_feed(spark, tables)))
        period = period_from_dates(batch_dates[0] - DAY, batch_dates[-1] - DAY)
        users_df = user_activity_enriched(
            spark, tables, period=period, profiles=profiles_df
        )
        mart.load(
            build_mart_rows(users_df).where(F.col("event_date").isin(*batch_dates)),
            batch_dates,
        )
        progress.record(batch_dates)
    return mart.read().where(f"event_date BETWEEN DATE '{start}' AND DATE '{end}'")


def mart_deduplicate(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Copy the mart without the duplicates appended by retries, keeping one row per date and slice.

    The entire row with the greatest measures is kept, since a later attempt saw more events.
    ``copies`` and ``variants`` hold the total and distinct row counts for each key.
    """
    key_columns = ["event_date", *SLICE_KEYS]
    deduplicated_table = SnapshotTable(
        output_folder(spark, output_dir) / "repaired_mart",
        {**MART, "copies": "bigint", "variants": "bigint"},
    )
    deduplicated_table.replace(
        read_table(spark, tables, "mart_history")
        .groupBy(*MART)
        .count()
        .groupBy(*key_columns)
        .agg(
            F.max(F.struct(*MEASURES)).alias("survivor"),
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
        )
        .select("*", "survivor.*")
    )
    return deduplicated_table.read()
