"""Tables that are maintained incrementally, without rescanning earlier events.

Each ``upsert_*`` function applies one load and is idempotent. The corresponding job builds the
table from a stored log, split into loads at the given arrival-time cutoffs. Per-user tables append
each load as a delta, so the write cost scales with the load size rather than the table size.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.times import to_event_date, is_loaded_before_report
from feedpulse.operators.activity import (
    union_app_events,
    attributable,
    first_seen,
    drop_null_times,
)
from feedpulse.operators.kpis import daily_usage
from feedpulse.sinks.merged import MergeOnReadTable
from feedpulse.sinks.outbox import RequestOutbox
from feedpulse.sinks.snapshots import SnapshotTable
from feedpulse.sources.schemas import FEED_EVENT, LOGS
from feedpulse.sources.tables import Tables, split_into_loads, read_feed, read_table
from feedpulse.storage import Folder, output_folder

# Tie-breakers between a user's rows: compared in this order, keeping the greatest value.
_ATTRIBUTES = ("gender", "age", "os", "source")
_RESTATED_METRICS = ["dau", "views", "likes", "messages"]


def get_first_seen_table(output: Folder) -> MergeOnReadTable:
    """Return the table of first feed dates per user and source, with the last load's outcome."""
    outcome_expr = """CASE WHEN previous_start_date IS NULL THEN 'inserted'
                      WHEN start_date < previous_start_date THEN 'moved' ELSE 'kept' END"""

    def merge_start_dates(start_dates: DataFrame) -> DataFrame:
        return (
            start_dates.groupBy("user_id", "source")
            .agg(
                F.expr("min(start_date) AS start_date"),
                F.expr(
                    "min(IF(in_last_load, NULL, start_date)) AS previous_start_date"
                ),
            )
            .withColumn("outcome", F.expr(outcome_expr))
        )

    schema = {"user_id": "bigint", "source": "string", "start_date": "date"}
    return MergeOnReadTable(output / "first_seen", schema, merge_start_dates)


def upsert_first_seen(table: MergeOnReadTable, load: DataFrame) -> None:
    """Insert new (user, source) pairs and backdate start dates when earlier events arrive late."""
    table.add(first_seen(load))


def first_seen_merge(
    spark: SparkSession,
    tables: Tables,
    *,
    cuts: Sequence[datetime] = (datetime(2024, 1, 8),),
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the first-seen table, which lets the app report avoid a full history scan."""
    table = get_first_seen_table(output_folder(spark, output_dir))
    for load in split_into_loads(read_feed(spark, tables), "loaded_at", cuts):
        upsert_first_seen(table, load)
    return table.read()


def get_profile_table(output: Folder) -> MergeOnReadTable:
    """Return the table of current user attributes, with the ``loaded_at`` of their source row."""
    schema = {
        **{name: FEED_EVENT[name] for name in ("user_id", *_ATTRIBUTES)},
        **dict.fromkeys(("first_seen", "last_seen", "loaded_at"), "timestamp_ntz"),
    }

    def merge_profiles(profile_versions: DataFrame) -> DataFrame:
        return (
            profile_versions.groupBy("user_id")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max(F.struct("last_seen", "loaded_at", *_ATTRIBUTES)).alias("latest"),
            )
            .select("user_id", "first_seen", "latest.*")
            .select(*schema)
        )

    return MergeOnReadTable(output / "latest_profiles", schema, merge_profiles)


def upsert_profiles(table: MergeOnReadTable, load: DataFrame) -> None:
    """Upsert a load, keeping the attributes of each user's latest row by event time."""
    table.add(
        attributable(load).selectExpr("*", "time AS first_seen", "time AS last_seen")
    )


def latest_profile_upsert(
    spark: SparkSession,
    tables: Tables,
    *,
    cuts: Sequence[datetime] = (datetime(2024, 1, 1), datetime(2024, 1, 15)),
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain one current profile per user. A late-arriving row never overwrites a newer one."""
    table = get_profile_table(output_folder(spark, output_dir))
    for load in split_into_loads(read_feed(spark, tables), "loaded_at", cuts):
        upsert_profiles(table, load)
    return table.read().drop("loaded_at")


def notification_outbox(
    spark: SparkSession,
    tables: Tables,
    *,
    cuts: Sequence[datetime] = (datetime(2024, 1, 15, 11, 2),),
    retries: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Keep the latest message per notification, deduplicating retries from the sending jobs.

    The last load is replayed ``retries`` times; the upsert is idempotent, so this has no effect.
    """
    outbox = RequestOutbox(output_folder(spark, output_dir))
    loads = split_into_loads(
        read_table(spark, tables, "send_requests"), "queued_at", cuts
    )
    for load in loads + loads[-1:] * retries:
        outbox.upsert(load)
    return outbox.read()


def get_restatement_table(output: Folder) -> SnapshotTable:
    """Return the table of daily metrics with their originally reported and current values."""
    schema = {
        "date": "date",
        "metric": "string",
        "reported_value": "bigint",
        "final_value": "bigint",
        "restated": "boolean",
    }
    return SnapshotTable(output / "daily_figures", schema)


def upsert_reported_metrics(table: SnapshotTable, events: DataFrame) -> None:
    """Upsert daily metrics computed from the rows loaded before each day's report cutoff."""
    is_on_time = is_loaded_before_report()
    # Null out late rows instead of dropping them, so days with only late rows are still included.
    masked_events = events.withColumns(
        {name: F.when(is_on_time, F.col(name)) for name in ("user_id", "action")}
    )
    reported = _compute_daily_metrics(masked_events).selectExpr(
        "*", "final_value AS reported_value", "false AS restated"
    )
    table.upsert(reported, ["date", "metric"])


def restate_metrics(table: SnapshotTable, events: DataFrame) -> None:
    """Recompute metrics only for the dates in ``events``, which must contain complete days."""
    corrected = _compute_daily_metrics(events).join(
        table.read().drop("final_value"), ["date", "metric"]
    )
    table.upsert(
        corrected.selectExpr(
            "* EXCEPT (restated)", "final_value != reported_value AS restated"
        ),
        ["date", "metric"],
    )


def late_row_restatement(
    spark: SparkSession,
    tables: Tables,
    *,
    loaded_since: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Restate daily DAU, views, likes and messages to include rows that missed the 11:00 report.

    Rows ``loaded_since`` the last run (all rows on the first run) determine which days are read.
    Reported metrics are computed for all of those days, and days with late rows are restated.
    """

    def read_events(**filters: object) -> DataFrame:
        return drop_null_times(
            union_app_events(
                *(read_table(spark, tables, log_name, **filters) for log_name in LOGS)
            )
        )

    # Safe to collect: the aggregate has one row per calendar day.
    new_events_by_day = read_events(loaded_since=loaded_since).groupBy(to_event_date())
    on_time_by_day = dict(
        new_events_by_day.agg(F.bool_and(is_loaded_before_report())).collect()
    )
    table = get_restatement_table(output_folder(spark, output_dir))
    restated_days = {
        row.date for row in table.read().where("restated").select("date").collect()
    }
    late_days = [
        day
        for day, is_on_time in on_time_by_day.items()
        if not is_on_time or day in restated_days
    ]
    upsert_reported_metrics(table, read_events(days=list(on_time_by_day)))
    restate_metrics(table, read_events(days=late_days))
    return table.read()


def _compute_daily_metrics(events: DataFrame) -> DataFrame:
    return daily_usage(events).unpivot(
        "date", _RESTATED_METRICS, "metric", "final_value"
    )
