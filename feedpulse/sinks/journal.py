"""A journal of a streaming job's micro-batches, compacted so that reads stay fast as it grows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.sinks.partitioned import PartitionedTable
from feedpulse.sources.schemas import Columns
from feedpulse.storage import Folder


@dataclass(frozen=True)
class BatchJournal:
    """A table with one partition per batch, overwritten on retry, and tiered compaction.

    Every ``fan_in`` batches are compacted into a run, every ``fan_in`` runs into a larger run, and
    so on. With the default, reading a year of one batch per minute touches at most about a hundred
    folders, and no row is copied more than three times. ``fan_in`` must not change for an existing
    folder.

    A run becomes visible only once it is complete, and its inputs are retained for in-flight
    readers. Only a single writer is supported, and it may retry only its latest batch.
    """

    folder: Folder
    columns: Columns
    fan_in: int = 32

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("a run must merge at least two batches")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite a batch with ``df``. At most one compaction runs first, even after a gap."""
        merged_until = self._merged_until()
        target = batch_id - batch_id % self.fan_in
        if target > merged_until:
            self._merge(merged_until, target)
        self._batches.replace_partition(df, batch=batch_id)

    def read(self) -> DataFrame:
        """Return all stored rows with their ``batch`` column."""
        merged_until = self._merged_until()
        return self._rows(self._runs_before(merged_until), merged_until)

    def parts(self) -> list[PartitionedTable]:
        """Return the tables that hold every copy of every row, including compacted batches."""
        return [self._batches, self._runs]

    @property
    def _batches(self) -> PartitionedTable:
        return PartitionedTable(
            self.folder, {**self.columns, "batch": "bigint"}, ["batch"]
        )

    @property
    def _runs(self) -> PartitionedTable:
        columns = {**self._batches.columns, "run": "bigint"}
        return PartitionedTable(self._beside("runs"), columns, ["run"])

    def _merge(self, merged_until: int, target: int) -> None:
        target_runs = self._runs_before(target)
        batch = F.col("batch")
        df = self._rows(
            self._runs_before(merged_until) - target_runs, merged_until
        ).where(batch < target)
        run_id = F.coalesce(
            *(F.when(batch < run_end, run_end) for run_end in sorted(target_runs))
        )
        self._runs.replace_partitions(df.withColumn("run", run_id.cast("bigint")))
        (
            self._beside("merges") / f"{target // self.fan_in**2:012}" / f"{target:012}"
        ).touch()

    def _rows(self, runs: set[int], merged_until: int) -> DataFrame:
        """Read ``runs`` together with the uncompacted batches starting at ``merged_until``."""
        uncompacted = self._batches.read(
            only=(
                range(merged_until, merged_until + self.fan_in)
                if merged_until
                else None
            )
        )
        return (
            uncompacted.unionByName(self._runs.read(only=runs).drop("run"))
            if runs
            else uncompacted
        )

    def _runs_before(self, batch_id: int) -> set[int]:
        """Return the IDs of the runs that cover all batches before ``batch_id``.

        A run's ID is the exclusive end of its batch range. Its length is the largest power of
        ``fan_in`` that divides that ID.
        """
        runs = set()
        run_end = batch_id
        run_length = self.fan_in
        while run_end:
            while run_end % (run_length * self.fan_in) == 0:
                run_length *= self.fan_in
            runs.add(run_end)
            run_end -= run_length
        return runs

    def _merged_until(self) -> int:
        """Return the first uncompacted batch ID. Markers are grouped to keep listings short."""
        marker_dir = self._beside("merges")
        marker_groups = (
            (marker_dir / group).names() for group in reversed(marker_dir.names())
        )
        return next((int(markers[-1]) for markers in marker_groups if markers), 0)

    def _beside(self, suffix: str) -> Folder:
        return Folder(self.folder.spark, f"{self.folder.path}.{suffix}")
