"""Idempotent entry point for running the four recurring jobs from any scheduler."""

import logging
import threading
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import (
    BUCKET_INTERVAL,
    DAY,
    DEFAULT_CLOCK,
    REPORT_DELAY,
    start_of_day,
    current_bucket_start,
)
from feedpulse.jobs.directory import UserDirectory
from feedpulse.jobs.mart import daily_dimension_mart, open_mart
from feedpulse.jobs.reports import (
    ReportArchive,
    anomaly_alerts,
    app_report,
    feed_report,
)
from feedpulse.lanes import ALERT_POOL, DAILY_POOL, SchedulerPool
from feedpulse.sinks.outbox import Outbox
from feedpulse.sinks.progress import RunRecord
from feedpulse.sources.tables import Tables, read_logs
from feedpulse.storage import Folder, output_folder

logger = logging.getLogger(__name__)

Job = Callable[[datetime], object]

DAILY_REPORTS = ("feed_report", "app_report")
DAILY_JOBS = ("daily_dimension_mart", *DAILY_REPORTS)
JOBS = (*DAILY_JOBS, "anomaly_alerts")

# Maximum number of retries for a failed job, and the delay between attempts.
RETRIES = 2
RETRY_DELAY = timedelta(minutes=3)

# Per-attempt timeouts are sized so that all attempts of a run fit in one schedule interval.
ALERT_LANE = SchedulerPool(ALERT_POOL, BUCKET_INTERVAL / (RETRIES + 1))
DAILY_LANE = SchedulerPool(DAILY_POOL, DAY / (RETRIES + 1))


def get_due_jobs(clock: datetime) -> list[str]:
    """Return the jobs due by ``clock``. Daily reports wait until 11:00 for late-arriving rows."""
    reports_are_due = clock - start_of_day(clock.date()) >= REPORT_DELAY
    return [job for job in JOBS if reports_are_due or job not in DAILY_REPORTS]


def run_jobs(
    spark: SparkSession,
    tables: Tables,
    output_dir: str,
    clock: datetime,
    *,
    jobs: Sequence[str] | None = None,
    channel: str | None = None,
    dashboard: str | None = None,
    incremental: bool = False,
    retry_delay: timedelta = RETRY_DELAY,
) -> list[str]:
    """Run ``jobs`` (by default all due jobs), skipping those already completed for ``clock``.

    Each job writes a success marker after all its output, so a restart runs only unfinished jobs.
    Alerts run first, and retries start only after every job has been attempted once. An attempt
    that exceeds its scheduler pool's timeout is cancelled and counts as failed. Errors that remain
    once retries are exhausted are raised together. Returns the names of the jobs that ran.
    """
    # Fail fast on a log schema mismatch, before anything is written or retried.
    read_logs(spark, tables)
    output = output_folder(spark, output_dir)
    job_fns = build_daily_jobs(
        spark, tables, output_dir, channel=channel, incremental=incremental
    )
    job_fns["anomaly_alerts"] = lambda run_at: anomaly_alerts(
        spark,
        tables,
        clock=run_at,
        channel=channel,
        dashboard=dashboard,
        output_dir=output_dir,
    )
    job_names = sorted(
        get_due_jobs(clock) if jobs is None else jobs,
        key=lambda name: name in DAILY_JOBS,
    )
    records = {name: get_run_record(output, name, clock) for name in job_names}
    pools = {
        name: DAILY_LANE if name in DAILY_JOBS else ALERT_LANE for name in job_names
    }
    pending_jobs = jobs_to_run = [
        name for name in job_names if not records[name].is_finished()
    ]
    for attempt in range(RETRIES + 1):
        if attempt:
            time.sleep(retry_delay.total_seconds())
        due_at = clock + attempt * retry_delay
        errors = {
            job: run_attempt(
                records[job], partial(job_fns[job], clock), due_at, pools[job]
            )
            for job in pending_jobs
        }
        if not (pending_jobs := [name for name, error in errors.items() if error]):
            return jobs_to_run
    raise ExceptionGroup(
        f"jobs failed at {clock}", [errors[name] for name in pending_jobs]
    )


def build_daily_jobs(
    spark: SparkSession,
    tables: Tables,
    output_dir: str,
    *,
    channel: str | None = None,
    incremental: bool = False,
) -> dict[str, Job]:
    """Return the daily jobs keyed by name. If ``incremental``, they share a user directory that
    is refreshed under a lock, instead of each scanning the full history."""
    directory = UserDirectory(output_folder(spark, output_dir))
    lock = threading.Lock()

    def run_job(
        job: Callable, clock: datetime, **lookup_readers: Callable[[], DataFrame]
    ) -> None:
        lookup_dfs = {}
        if incremental and lookup_readers:
            with lock:
                directory.refresh(tables)
                lookup_dfs = {name: reader() for name, reader in lookup_readers.items()}
        job(spark, tables, run_date=clock.date(), output_dir=output_dir, **lookup_dfs)

    return {
        "daily_dimension_mart": partial(
            run_job, daily_dimension_mart, profiles=directory.profiles
        ),
        "feed_report": partial(run_job, partial(feed_report, channel=channel)),
        "app_report": partial(
            run_job, partial(app_report, channel=channel), starts=directory.starts
        ),
    }


def get_run_record(output: Folder, job: str, clock: datetime) -> RunRecord:
    """Return the run record at ``clock``, keyed by date (daily jobs) or by 15-minute bucket."""
    run_id = (
        str(clock.date())
        if job in DAILY_JOBS
        else f"{current_bucket_start(clock):%Y-%m-%dT%H%M}"
    )
    return RunRecord(output, job, run_id)


def run_attempt(
    record: RunRecord, job: Callable[[], object], due_at: datetime, pool: SchedulerPool
) -> Exception | None:
    """Run ``job`` once in ``pool``, record the outcome, and return the exception, if any."""
    error = None
    try:
        with pool.running(record.output.spark, f"{record.job} for {record.turn}"):
            job()
    except Exception as exc:
        logger.warning("%s for %s failed: %r", record.job, record.turn, error := exc)
    record.note(due_at, error)
    return error


def count_stored_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the stored result rows and outbox messages for each of the four jobs."""
    output = output_folder(spark, output_dir)
    messages_df = Outbox(output).read()

    def count_job_output(job: str) -> DataFrame:
        is_mart = job == "daily_dimension_mart"
        result_table = (
            open_mart(output) if is_mart else ReportArchive(output, job).figures
        )
        job_messages_df = messages_df.where(F.col("report") == job).selectExpr(
            "true AS is_message"
        )
        return job_messages_df.union(result_table.read().selectExpr("false")).select(
            F.lit(job).alias("job"),
            F.expr("count_if(NOT is_message) AS stored_rows"),
            F.expr("count_if(is_message) AS outbox_messages"),
        )

    return reduce(DataFrame.union, map(count_job_output, JOBS))


def scheduled_runs(
    spark: SparkSession,
    tables: Tables,
    *,
    clock: datetime = DEFAULT_CLOCK,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a recovery: stop after the first job, restart, and count the stored output."""
    output_dir = output_folder(spark, output_dir).path
    run = partial(run_jobs, spark, tables, output_dir, clock, retry_delay=timedelta(0))
    run(jobs=JOBS[:1])
    run(jobs=JOBS)
    return count_stored_output(spark, output_dir)
