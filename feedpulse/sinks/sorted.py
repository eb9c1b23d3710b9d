"""Exports whose rows are globally sorted and numbered across files."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.sinks.snapshots import SnapshotTable
from feedpulse.sources.schemas import Columns, conform_to_schema
from feedpulse.storage import Folder, checkpoint

ROWS_PER_FILE = 10_000_000

_MIN_FILES = 4
# Spark pads part-file numbers to five digits; beyond that, names no longer sort in order.
_MAX_FILES = 100_000
# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


class SortedExport:
    """A Parquet export sorted ascending by all ``columns``, with a ``position`` row number.

    Each write creates a new version, which replaces the previous one only once it is complete.
    """

    def __init__(self, folder: Folder, columns: Columns):
        self.columns = columns
        self._table = SnapshotTable(folder, {"position": "bigint", **columns})

    def write(self, df: DataFrame, files: int | None = None) -> None:
        """Overwrite the export with ``df``, split into files of roughly equal size.

        ``files`` sets the file count. The default is large enough to use all cores and to limit
        each file to about ``ROWS_PER_FILE`` rows.
        """
        df = conform_to_schema(df, self.columns, self._table.folder.path)
        if files is None:
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            files = max(_MIN_FILES, parallelism, -(-df.count() // ROWS_PER_FILE))
        self._table.replace(
            add_global_position(df, list(self.columns), min(files, _MAX_FILES))
        )

    def read(self) -> DataFrame:
        """Read the current export."""
        return self._table.read()

    def files(self) -> list[str]:
        """Return the current export's file paths in read order."""
        return sorted(self.read().inputFiles())


def add_global_position(
    df: DataFrame, sort_columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """Sort ``df`` into ``num_partitions`` ranges, nulls first, and add a 1-based ``position``.

    An unpartitioned window would run in a single task. Instead, rows are range-partitioned in one
    shuffle, and each partition's positions are offset by the row counts of the preceding ones.
    """
    # Salt with the source partition ID to limit skew: identical rows read by different tasks can
    # then go to different ranges.
    partitioned_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, *sort_columns, "_origin")
        .drop("_origin")
    )
    # Range boundaries are sampled, so checkpoint to keep them stable across later actions.
    sorted_df = checkpoint(partitioned_df.sortWithinPartitions(*sort_columns))
    row_counts = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(num_partitions)), initial=1
    )
    offsets_col = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    row_index = F.monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)
    return sorted_df.select(
        (F.get(offsets_col, F.spark_partition_id()) + row_index).alias("position"), "*"
    )
