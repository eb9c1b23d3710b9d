"""Full mart rebuilds, published atomically as releases that can be rolled back."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import DEFAULT_RUN_DATE, start_of_day
from feedpulse.functions.times import moment
from feedpulse.jobs.mart import open_mart
from feedpulse.operators.slices import MART_DIMENSIONS, build_mart_rows
from feedpulse.plans.users import user_activity_enriched
from feedpulse.sinks.mart import Mart
from feedpulse.sinks.releases import Validator
from feedpulse.sources.schemas import LOGS, MEASURES, union_by_name
from feedpulse.sources.tables import Tables, read_table
from feedpulse.storage import output_folder


class ReleaseValidationError(ValueError):
    """Raised when a written release fails validation and must not be published."""


def check_slices_agree(release: DataFrame) -> None:
    """Validate that every day has all dimensions and that their measure totals match."""
    measure_sums = F.array(*map(F.sum, MEASURES)).alias("sums")
    dimension_totals = release.groupBy("event_date", "dimension").agg(measure_sums)
    dimension_counts = dimension_totals.groupBy("event_date", "sums").count()
    mismatches = dimension_counts.where(F.col("count") != len(MART_DIMENSIONS))
    mismatch_count, first_day = mismatches.selectExpr(
        "count(*)", "string(min(event_date))"
    ).first()
    if mismatch_count:
        raise ReleaseValidationError(
            f"the dimensions of {first_day} do not add up to the same totals"
        )


def release_mart(
    mart: Mart,
    tables: Tables,
    *,
    loaded_before: datetime | None = None,
    check: Validator = check_slices_agree,
) -> None:
    """Rebuild the mart for all days and publish it once the written data passes ``check``.

    Until then, or if any step fails, readers see the complete previous release. If
    ``loaded_before`` is set, only log rows loaded before that cutoff are used, including profiles.
    """
    spark = mart.files.folder.spark
    cutoff_filter = (
        F.col("loaded_at") < moment(loaded_before) if loaded_before else F.lit(True)
    )
    logs = {name: read_table(spark, tables, name).where(cutoff_filter) for name in LOGS}
    mart.replace(build_mart_rows(user_activity_enriched(spark, logs)), check)


def mart_releases(
    spark: SparkSession,
    tables: Tables,
    *,
    first_cut: datetime = start_of_day(DEFAULT_RUN_DATE),
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a mart rebuild that fails, is retried and is then rolled back.

    The initial release is built from rows loaded before ``first_cut``. Returns a full snapshot of
    the mart after each step, read by table name and labeled in the ``moment`` column.
    """

    def fail_validation(release: DataFrame) -> None:
        raise ReleaseValidationError("this failure is part of a rehearsal")

    def read_snapshot(label: str) -> DataFrame:
        return spark.table(mart.name).select(F.lit(label).alias("moment"), "*")

    mart = open_mart(output_folder(spark, output_dir))
    release_mart(mart, tables, loaded_before=first_cut)
    with suppress(ReleaseValidationError):
        release_mart(mart, tables, check=fail_validation)
    snapshots = [read_snapshot("after_failure")]
    release_mart(mart, tables)
    snapshots.append(read_snapshot("after_retry"))
    mart.withdraw()
    return union_by_name([*snapshots, read_snapshot("after_rollback")])
