"""Tests for scheduler pools: daily jobs cannot starve alerts, and timed-out runs are cancelled."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark import SparkConf

from feedpulse.jobs.runs import get_run_record
from feedpulse.jobs.schedule import ALERT_JOB, keep_schedule, get_verdict_table
from feedpulse.lanes import (
    ALERT_POOL,
    DAILY_POOL,
    POOL_PROPERTY,
    SchedulerPool,
    Overdue,
)
from feedpulse.storage import Folder
from feedpulse.streaming.alerts import SeriesAlerts
from tests.live import StreamJobHarness, make_log_rows
from tests.support import at, write_tables

ELEVEN, NEXT_TURN = at("21 11:00"), at("21 11:15")


def occupy(spark, tasks: int, milliseconds: int) -> None:
    """Run a Spark job in which each task blocks a core for `milliseconds`."""
    df = spark.range(tasks, numPartitions=tasks)
    df.selectExpr(f"reflect('java.lang.Thread', 'sleep', {milliseconds}L)").collect()


@pytest.fixture
def logs(tmp_path) -> str:
    return write_tables(
        tmp_path / "tables", **make_log_rows([at("21 10:30"), at("21 10:45")])
    )


def test_alerts_are_stored_while_daily_job_saturates_all_cores(spark, logs, tmp_path):
    sc = spark.sparkContext
    output = Folder(spark, str(tmp_path))
    num_tasks = 1200 * sc.defaultParallelism
    observed = {}
    cancel_event = threading.Event()

    def get_daily_stage():
        tracker = sc.statusTracker()
        stages = map(tracker.getStageInfo, tracker.getActiveStageIds())
        return next(
            (stage for stage in stages if stage and stage.numTasks == num_tasks), None
        )

    def run_two_minute_job(scheduled_run):
        if not cancel_event.is_set():
            sc.addJobTag("filler")
            occupy(spark, num_tasks, 100)

    def wait_until(due):
        if due == ELEVEN and threading.current_thread() is observed.get("alert_thread"):
            while get_daily_stage() is None:
                time.sleep(0.05)
        elif due == NEXT_TURN:
            observed["stage"] = get_daily_stage()
            cancel_event.set()
            sc.cancelJobsWithTag("filler")
        elif due < ELEVEN:
            observed["alert_thread"] = threading.current_thread()

    options = {"daily": {"feed_report": run_two_minute_job}, "wait_until": wait_until}
    assert (
        keep_schedule(spark, logs, output.path, at("21 10:45"), NEXT_TURN, **options)
        == []
    )
    assert observed["stage"] and observed["stage"].numCompletedTasks < 0.8 * num_tasks
    assert get_verdict_table(output).read().count() == 3 * 6


def test_timed_out_run_is_cancelled_recorded_and_retried(spark, logs, tmp_path):
    sleep_durations = iter([600_000, 0])
    output = Folder(spark, str(tmp_path))

    def hang_once(scheduled_run):
        if milliseconds := next(sleep_durations):
            occupy(spark, 1, milliseconds)

    pool = SchedulerPool(DAILY_POOL, timedelta(seconds=1))
    options = {"daily": {"feed_report": hang_once}, "daily_lane": pool}
    assert keep_schedule(spark, logs, output.path, ELEVEN, ELEVEN, **options) == []
    attempts = get_run_record(output, "feed_report", ELEVEN).attempts()
    assert attempts == [(ELEVEN, "Overdue"), (at("21 11:03"), "finished")]
    assert get_run_record(output, ALERT_JOB, ELEVEN).attempts() == [
        (ELEVEN, "finished")
    ]


def test_timeout_cancels_subsequent_jobs_of_same_run_only(spark):
    with ThreadPoolExecutor(1) as executor:
        unrelated_job = executor.submit(occupy, spark, 1, 2500)
        with pytest.raises(Overdue), SchedulerPool(ALERT_POOL, timedelta(0)).running(
            spark, "a test"
        ):
            time.sleep(0.5)
            occupy(spark, 1, 600_000)
        unrelated_job.result()
    sc = spark.sparkContext
    assert sc.getLocalProperty(POOL_PROPERTY) is None and not sc.getJobTags()
    occupy(spark, 1, 500)


def test_warns_when_session_has_no_scheduler_pools(spark, logs, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.sparkContext, "getConf", lambda: SparkConf(loadDefaults=False)
    )
    with pytest.warns(UserWarning, match="queue behind"):
        keep_schedule(spark, logs, str(tmp_path), at("21 11:01"), at("21 11:02"))


def test_streaming_alerts_run_in_alert_pool(spark, tmp_path, monkeypatch):
    def record_pool(job, batch, batch_id):
        pools.append(spark.sparkContext.getLocalProperty(POOL_PROPERTY))

    pools = []
    monkeypatch.setattr(SeriesAlerts, "store", record_pool)
    StreamJobHarness(spark, SeriesAlerts, tmp_path).deliver(
        metric_points=[(1, "views", ELEVEN, 1.0)]
    )
    assert pools == [ALERT_POOL]
