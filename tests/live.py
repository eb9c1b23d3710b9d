"""Test harness that feeds rows to a streaming job and simulates restarts and crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedpulse.sources.schemas import INPUTS
from feedpulse.storage import checkpoint
from feedpulse.streaming.job import StreamJob
from tests.support import arrow_table, feed_row, message_row, collect_sorted_rows


class StreamJobHarness:
    """Writes input files for a job, recreating the job on every run to simulate a restart."""

    def __init__(self, spark, job_type: type[StreamJob], folder: Path):
        self.new_job = lambda: job_type(spark, str(folder / "output"))
        self.landing = folder / "landing"
        self.progress = []

    def deliver(
        self, *, crash: bool = False, **rows_by_table: list[tuple]
    ) -> list[int]:
        """Process the rows and return the number of rows remaining in each state operator.

        With ``crash``, the first attempt stores a non-empty batch and fails before committing it.
        """
        for name, rows in rows_by_table.items():
            (folder := self.landing / name).mkdir(parents=True, exist_ok=True)
            file = folder / f"{len(list(folder.iterdir()))}.parquet"
            pq.write_table(arrow_table(INPUTS[name], rows), file)
        if crash:
            with pytest.raises(StreamingQueryException, match="ConnectionError"):
                self._run(self._doomed_job())
        return self._run(self.new_job())

    def rows(self, *columns: str) -> list[tuple]:
        return collect_sorted_rows(self.new_job().result().select(*columns))

    def _doomed_job(self) -> StreamJob:
        job = self.new_job()
        original_store = job.store

        def store_then_fail(batch, batch_id):
            original_store(batch := checkpoint(batch), batch_id)
            if not batch.isEmpty():
                raise ConnectionError

        job.store = store_then_fail
        return job

    def _run(self, job: StreamJob) -> list[int]:
        query = job.watch(str(self.landing), availableNow=True)
        query.awaitTermination()
        self.progress = query.recentProgress
        return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]


def make_log_rows(times: list, user: int = 1) -> dict[str, list[tuple]]:
    return {
        "feed_actions": [feed_row(user, time) for time in times],
        "message_actions": [message_row(user, 9, time) for time in times],
    }
