"""File discovery for incremental reads of a stored table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.sources.tables import null_safe_isin
from feedpulse.storage import Folder, checkpoint

FILE_COLUMNS = {"path": "string", "modificationTime": "timestamp", "length": "bigint"}


def list_files(table: Folder) -> DataFrame:
    """Snapshot the file listing: one row per data file, ``FILE_COLUMNS`` then partition columns."""
    return checkpoint(
        table.spark.read.format("binaryFile").load(table.path).drop("content")
    )


def partition_columns(table: Folder) -> list[str]:
    """Return the names of the table's partition columns."""
    columns = table.spark.read.format("binaryFile").load(table.path).columns
    return [name for name in columns if name not in (*FILE_COLUMNS, "content")]


def file_pruning_filter(files_df: DataFrame) -> Column:
    """Build a predicate that matches every row of the files in ``files_df`` and lets Spark prune
    all other partitions and all older files."""
    partition_cols = files_df.columns[len(FILE_COLUMNS) :]
    min_mtime_ms, *value_sets = files_df.agg(
        F.min(F.unix_millis("modificationTime")),
        *(F.collect_set(F.struct(name)) for name in partition_cols)
    ).first()
    predicate = F.col("_metadata.file_modification_time") >= F.timestamp_millis(
        F.lit(min_mtime_ms)
    )
    for name, values in zip(partition_cols, value_sets, strict=True):
        predicate &= null_safe_isin(F.col(name), [value for (value,) in values])
    return predicate
