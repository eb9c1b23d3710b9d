"""Run each recurring job on its own schedule so that other jobs never block the alerts."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import (
    BUCKET_INTERVAL,
    DAY,
    DEFAULT_CLOCK,
    REPORT_DELAY,
    alert_lookback_period,
    trailing_days_period,
    start_of_day,
    current_bucket_start,
)
from feedpulse.functions.times import moment
from feedpulse.jobs.runs import (
    ALERT_LANE,
    DAILY_JOBS,
    DAILY_LANE,
    RETRIES,
    RETRY_DELAY,
    Job,
    run_attempt,
    build_daily_jobs,
    get_run_record,
)
from feedpulse.lanes import SchedulerPool, warn_if_not_fair_scheduler
from feedpulse.operators.activity import mart_activity
from feedpulse.operators.bands import anomaly_flags_step
from feedpulse.operators.kpis import ALERT_METRICS, bucket_metrics
from feedpulse.operators.series import apply_over_buckets, unpivot_metrics
from feedpulse.plans.reports import format_alert_message
from feedpulse.sinks.outbox import Outbox
from feedpulse.sinks.partitioned import PartitionedTable
from feedpulse.sources.tables import Tables, read_logs
from feedpulse.storage import Folder, checkpoint, output_folder, shared_folder

ALERT_JOB = "scheduled_alerts"

_VERDICT_SCHEMA = {
    "run_at": "timestamp_ntz",
    "metric": "string",
    "ts": "timestamp_ntz",
    "value": "double",
    "is_alert": "boolean",
    "sent": "boolean",
}


def get_verdict_table(output: Folder) -> PartitionedTable:
    """Return the table of anomaly check results for the six metrics, partitioned by ``run``."""
    return PartitionedTable(
        output / ALERT_JOB, {**_VERDICT_SCHEMA, "run": "string"}, ["run"]
    )


def judge_quarter_hour(
    tables: Tables,
    output: Folder,
    run_at: datetime,
    *,
    channel: str | None = None,
    dashboard: str | None = None,
) -> None:
    """Check each metric's latest closed bucket for anomalies and store the results.

    Uses rows loaded before ``run_at``. An alert is ``sent`` unless an earlier run alerted for the
    same bucket and metric. This deduplication reads only the runs since that bucket closed, and
    there are none unless a log has stopped receiving rows. There is one run per 15-minute
    interval, so a second call in the same interval overwrites the first.
    """
    table = get_verdict_table(output)
    run_name = _format_run_name(run_at)
    log_dfs = read_logs(output.spark, tables, alert_lookback_period(run_at))
    buckets_df = bucket_metrics(
        *(df.where(F.col("loaded_at") < moment(run_at)) for df in log_dfs)
    )
    latest_df = checkpoint(
        apply_over_buckets(
            unpivot_metrics(buckets_df, ["ts"], ALERT_METRICS), anomaly_flags_step()
        )
        .withColumn(
            "next_ts", F.lead("ts").over(Window.partitionBy("metric").orderBy("ts"))
        )
        .where("next_ts IS NULL")
    )
    max_age_expr = F.timestamp_diff("minute", F.min("ts"), moment(run_at))
    lookback_minutes = latest_df.where("is_alert").agg(max_age_expr).first()[0] or 0
    lags = range(1, timedelta(minutes=lookback_minutes) // BUCKET_INTERVAL)
    sent_df = table.read(
        only=[_format_run_name(run_at - lag * BUCKET_INTERVAL) for lag in lags]
    ).where("sent")
    results_df = (
        latest_df.join(
            sent_df.selectExpr("ts", "metric", "sent AS was_sent"),
            ["ts", "metric"],
            "left",
        )
        .withColumns(
            {"run_at": moment(run_at), "sent": F.expr("is_alert AND was_sent IS NULL")}
        )
        .select(*_VERDICT_SCHEMA, format_alert_message(dashboard))
    )
    table.replace_partition(results_df, run=run_name)
    messages_df = results_df.where("sent").selectExpr(
        f"'{run_name}' AS period", "concat(string(ts), '/', metric) AS item", "message"
    )
    Outbox(output).post(ALERT_JOB, run_name, messages_df, channel)


def keep_schedule(
    spark: SparkSession,
    tables: Tables,
    output_dir: str,
    start: datetime,
    end: datetime,
    *,
    channel: str | None = None,
    dashboard: str | None = None,
    daily: Mapping[str, Job] | None = None,
    wait_until: Callable[[datetime], None] = lambda due_at: None,
    alert_lane: SchedulerPool = ALERT_LANE,
    daily_lane: SchedulerPool = DAILY_LANE,
) -> list[tuple[str, datetime]]:
    """Run alerts every 15 minutes and ``daily`` jobs at 11:00, from ``start`` through ``end``.

    Each job runs in its own thread and calls ``wait_until`` before every attempt. The default
    returns immediately, which backfills a past time range. The alert scheduler pool has priority
    over the daily pool for free cores. A run that fails or exceeds its pool's timeout is retried
    up to twice, three minutes apart. Every attempt is recorded, and a restart skips completed
    runs. Returns the job name and scheduled time of each run that failed all its attempts.
    """
    read_logs(spark, tables)
    warn_if_not_fair_scheduler(spark)
    output = output_folder(spark, output_dir)
    # Initialize the checkpoint directory up front so that the threads do not each choose their own.
    shared_folder(spark)

    def run_schedule(
        name: str, job: Job, run_times: list[datetime], pool: SchedulerPool
    ) -> list[tuple[str, datetime]]:
        failed_runs = []
        for run_at in run_times:
            record = get_run_record(output, name, run_at)
            for attempt in range(RETRIES + 1):
                if not record.is_finished():
                    wait_until(due_at := run_at + attempt * RETRY_DELAY)
                    run_attempt(record, partial(job, run_at), due_at, pool)
            failed_runs += [] if record.is_finished() else [(name, run_at)]
        return failed_runs

    run_alerts = partial(
        judge_quarter_hour, tables, output, channel=channel, dashboard=dashboard
    )
    if daily is None:
        daily = build_daily_jobs(
            spark, tables, output_dir, channel=channel, incremental=True
        )
    with ThreadPoolExecutor(1 + len(daily)) as executor:
        futures = [
            executor.submit(
                run_schedule,
                ALERT_JOB,
                run_alerts,
                _get_scheduled_times(start, end, BUCKET_INTERVAL),
                alert_lane,
            )
        ]
        daily_times = _get_scheduled_times(start, end, DAY, REPORT_DELAY)
        futures += [
            executor.submit(run_schedule, *job, daily_times, daily_lane)
            for job in daily.items()
        ]
    return [run for future in futures for run in future.result()]


def alert_schedule(
    spark: SparkSession,
    tables: Tables,
    *,
    clock: datetime = DEFAULT_CLOCK,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate all daily jobs failing, and return the alert results from 11:00 through ``clock``.

    Before failing, each daily job attempt processes the previous day's logs alongside the alerts.
    """

    def run_failing_job(run_at: datetime) -> None:
        mart_activity(
            *read_logs(spark, tables, trailing_days_period(run_at.date()))
        ).count()
        raise RuntimeError("this failure is part of a rehearsal")

    output = output_folder(spark, output_dir)
    failing_jobs = dict.fromkeys(DAILY_JOBS, run_failing_job)
    start = start_of_day(clock.date()) + REPORT_DELAY
    failed_runs = keep_schedule(
        spark, tables, output.path, start, clock, daily=failing_jobs
    )
    if failed_alert_times := [
        str(run_at) for job, run_at in failed_runs if job == ALERT_JOB
    ]:
        raise RuntimeError(
            f"the alerts themselves failed at {', '.join(failed_alert_times)}"
        )
    return get_verdict_table(output).read().drop("run")


def _format_run_name(run_at: datetime) -> str:
    return f"{current_bucket_start(run_at):%Y-%m-%d %H:%M}"


def _get_scheduled_times(
    start: datetime,
    end: datetime,
    interval: timedelta,
    offset: timedelta = timedelta(0),
) -> list[datetime]:
    first_run_at = start + (datetime.min + offset - start) % interval
    return [
        first_run_at + n * interval for n in range((end - first_run_at) // interval + 1)
    ]
