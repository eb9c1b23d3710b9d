"""A Parquet table with partition-level overwrites."""

from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from feedpulse.session import concurrent_partition_writers
from feedpulse.sources.schemas import (
    Columns,
    conform_to_schema,
    to_ddl,
    empty_dataframe,
)
from feedpulse.storage import Folder

# Characters Spark escapes in partition paths (besides control characters), and its name for null.
_CHARS_TO_ESCAPE = "\"#%'*/:=?[\\]^{\x7f"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def rebalanced(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that emits one file per small partition and splits large ones over tasks."""
    return rows.hint("rebalance", *partition_by).write


def as_they_lie(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer with no shuffle or sort: each task writes a file per partition value."""
    return rows.write


def partition_dir_name(column: str, value: object) -> str:
    """Return the escaped ``column=value`` directory name that Spark uses for a partition."""
    text = _NULL_PARTITION if value in (None, "") else str(value)
    escaped = (
        f"%{ord(c):02X}" if c in _CHARS_TO_ESCAPE or c < " " else c for c in text
    )
    return f"{column}={''.join(escaped)}"


@dataclass(frozen=True)
class PartitionedTable:
    """A table whose writes overwrite whole partitions and are therefore idempotent.

    New files are staged and moved into place on commit, so a failed write changes nothing.
    ``layout`` controls how rows are distributed across files.
    """

    folder: Folder
    columns: Columns
    partition_by: Sequence[str]
    layout: Callable[[DataFrame, Sequence[str]], DataFrameWriter] = rebalanced

    def read(self, only: Iterable[object] | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if nothing has been written yet.

        ``only`` selects values of the first partition column; other directories are not listed.
        """
        folders = [self.folder]
        if only is not None:
            folders = [
                self.folder / partition_dir_name(self.partition_by[0], value)
                for value in only
            ]
        if not (paths := [folder.path for folder in folders if folder.exists()]):
            return empty_dataframe(self.folder.spark, self.columns)
        reader = self.folder.spark.read.schema(to_ddl(self.columns))
        return (
            reader.option("basePath", self.folder.path)
            .parquet(*paths)
            .select(*self.columns)
        )

    def partitions_of(self, rows: DataFrame) -> set[tuple]:
        """Return the distinct tuples of partition values in ``rows``."""
        return set(map(tuple, rows.select(*self.partition_by).distinct().collect()))

    def lies_in(self, partitions: Iterable[Sequence]) -> Column:
        """Build a partition-pruning predicate that matches only the given partitions."""

        def partition_key(values: Iterable[Column]) -> Column:
            return F.array(F.lit(""), *(value.cast("string") for value in values))

        keys = [partition_key(map(F.lit, values)) for values in partitions]
        return partition_key(map(F.col, self.partition_by)).isin(keys)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
        writer = self.layout(
            conform_to_schema(rows, self.columns, self.folder.path), self.partition_by
        )
        with (
            concurrent_partition_writers(rows.sparkSession)
            if self.layout is as_they_lie
            else nullcontext()
        ):
            self._swap_in(writer)

    def replace_partition(self, rows: DataFrame, **values: object) -> None:
        """Overwrite a single partition with ``rows``, truncating it if ``rows`` is empty."""
        partition = [values[name] for name in self.partition_by]
        previous_files = self._folder_of(partition).names()
        literals = {
            name: F.lit(value).cast(self.columns[name])
            for name, value in values.items()
        }
        self._swap_in(
            conform_to_schema(
                rows.withColumns(literals), self.columns, self.folder.path
            ).write
        )
        # File names are unique per write, so unchanged names mean that no rows were written.
        if previous_files and self._folder_of(partition).names() == previous_files:
            self.empty([partition])

    def replace_where(self, predicate: Column, rows: DataFrame) -> None:
        """Overwrite the partitions in ``rows`` and truncate any others matching ``predicate``."""
        existing_partitions = self.partitions_of(self.read().where(predicate))
        self.replace_partitions(rows)
        if existing_partitions:
            self.empty(existing_partitions - self.partitions_of(rows))

    def empty(self, partitions: Iterable[Sequence]) -> None:
        """Truncate the given partitions, skipping any that do not exist."""
        for values in partitions:
            if (target := self._folder_of(values)).exists():
                empty_df = empty_dataframe(target.spark, self.columns).drop(
                    *self.partition_by
                )
                self.layout(empty_df, ()).mode("overwrite").parquet(target.path)

    def _swap_in(self, writer: DataFrameWriter) -> None:
        dynamic_writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        dynamic_writer.partitionBy(*self.partition_by).parquet(self.folder.path)

    def _folder_of(self, values: Sequence) -> Folder:
        folder = self.folder
        for name, value in zip(self.partition_by, values, strict=True):
            folder /= partition_dir_name(name, value)
        return folder


class RewritableTable(PartitionedTable):
    """A table whose partitions can be overwritten with rows derived from those same partitions.

    Such rows cannot be recomputed after an interrupted overwrite, so they are first staged in a
    write-ahead journal next to the table directory. Only one writer may run at a time, and it must
    call :meth:`recover` before reading.
    """

    def rewrite(self, rows: DataFrame, partitions: Collection[Sequence] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the rest of ``partitions``."""
        journal_df = conform_to_schema(rows, self.columns, self.folder.path).withColumn(
            "_is_row", F.lit(True)
        )
        if partitions:
            markers_df = self._as_rows(partitions).withColumn("_is_row", F.lit(False))
            journal_df = journal_df.unionByName(markers_df, allowMissingColumns=True)
        journal_df.write.mode("overwrite").parquet(self._journal("rows").path)
        (self._journal("staged") / str(len(self._journal("staged").names()))).touch()
        self.recover()

    def recover(self) -> None:
        """Replay any rewrite that was staged but not applied."""
        pending_ids = set(self._journal("staged").names()) - set(
            self._journal("applied").names()
        )
        columns = {**self.columns, "_is_row": "boolean"}
        journal = PartitionedTable(self._journal("rows"), columns, partition_by=())
        for rewrite_id in pending_ids:
            journal_df = journal.read()
            partitions = (
                journal_df.where("NOT _is_row").select(*self.partition_by).collect()
            )
            previous_files = {p: self._folder_of(p).names() for p in partitions}
            self.replace_partitions(journal_df.where("_is_row"))
            # File names are unique per write, so unchanged names mean that no rows were written.
            self.empty(
                p for p in partitions if self._folder_of(p).names() == previous_files[p]
            )
            (self._journal("applied") / rewrite_id).touch()
        journal.empty([()])

    def _as_rows(self, partitions: Iterable[Sequence]) -> DataFrame:
        fields = to_ddl({name: self.columns[name] for name in self.partition_by})
        structs = (
            F.struct(*map(F.lit, values)).cast(f"struct<{fields}>")
            for values in partitions
        )
        return self.folder.spark.range(1, numPartitions=1).select(
            F.inline(F.array(*structs))
        )

    def _journal(self, subdir: str) -> Folder:
        return Folder(self.folder.spark, f"{self.folder.path}.journal") / subdir
