"""Scheduler pools that prioritize alert jobs and cancel runs that time out.

Spark schedules jobs in FIFO order by default, so an alert would wait for the last task of a daily
job. In FAIR mode, with the pools defined in ``pools.xml``, it waits only for the next free core.
Running tasks are never preempted; they are cancelled only when their own run times out.
"""

import threading
import uuid
import warnings
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

ALERT_POOL, DAILY_POOL = "alerts", "daily"
POOL_PROPERTY = "spark.scheduler.pool"

_SCHEDULER_MODE_KEY = "spark.scheduler.mode"
_POOLS_FILE = Path(__file__).resolve().with_name("pools.xml")
# Cancel repeatedly: a run spans many Spark jobs and may be between two of them when it times out.
_CANCEL_INTERVAL_SECONDS = 0.2


class Overdue(TimeoutError):
    """Raised when a run is cancelled for exceeding its pool's time limit."""


@dataclass(frozen=True)
class SchedulerPool:
    """The scheduler ``pool`` and per-attempt time limit for a type of job."""

    pool: str
    time_limit: timedelta

    @contextmanager
    def running(self, spark: SparkSession, label: str) -> Iterator[None]:
        """Run this thread's Spark jobs in the pool and cancel them at the time limit.

        Jobs are cancelled by a unique tag, so other threads are unaffected. A cancelled run raises
        :class:`Overdue`; a run that completes despite the timeout is treated as successful.
        """
        sc = spark.sparkContext
        tag = f"feedpulse-{uuid.uuid4().hex}"
        finished = threading.Event()
        timed_out = threading.Event()

        def cancel_on_timeout() -> None:
            wait_seconds = self.time_limit.total_seconds()
            while not finished.wait(wait_seconds):
                timed_out.set()
                sc.cancelJobsWithTag(tag)
                wait_seconds = _CANCEL_INTERVAL_SECONDS

        properties = {
            POOL_PROPERTY: self.pool,
            "spark.job.description": label,
            "spark.job.interruptOnCancel": "true",
        }
        watchdog = threading.Thread(target=cancel_on_timeout, daemon=True)
        sc.addJobTag(tag)
        watchdog.start()
        try:
            with thread_properties(spark, properties):
                yield
        except Exception as error:
            if timed_out.is_set():
                raise Overdue(f"{label} took longer than {self.time_limit}") from error
            raise
        finally:
            finished.set()
            watchdog.join()
            sc.removeJobTag(tag)


@contextmanager
def thread_properties(
    spark: SparkSession, properties: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark local properties for the jobs and streams started by this thread."""
    sc = spark.sparkContext
    previous_properties = {name: sc.getLocalProperty(name) for name in properties}
    try:
        for name, value in properties.items():
            sc.setLocalProperty(name, value)
        yield
    finally:
        for name, value in previous_properties.items():
            sc.setLocalProperty(name, value)


def get_fair_scheduler_conf() -> dict[str, str]:
    """Return the config a session needs at startup to enable the scheduler pools.

    Spark cannot read the allocation file from a zipped package, so pools then get equal shares.
    """
    allocation_conf = {"spark.scheduler.allocation.file": _POOLS_FILE.as_uri()}
    return {
        _SCHEDULER_MODE_KEY: "FAIR",
        **(allocation_conf if _POOLS_FILE.is_file() else {}),
    }


def warn_if_not_fair_scheduler(spark: SparkSession) -> None:
    """Warn if the session is not in FAIR mode and so ignores pools. The mode is fixed at startup."""
    if spark.sparkContext.getConf().get(_SCHEDULER_MODE_KEY, "FIFO").upper() != "FAIR":
        hint = f"start it with build_session, or with {get_fair_scheduler_conf()}"
        warnings.warn(
            f"alerts queue behind daily jobs in this session; {hint}", stacklevel=3
        )
