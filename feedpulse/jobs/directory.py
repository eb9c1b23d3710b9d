"""A compact user dimension table that saves the daily jobs from scanning the full feed history.

The mart needs every historical profile of each user, and the app report needs each user's
first-seen date. All their other inputs are at most eight days old. With the directory, the cost of
a daily run scales with the new data rather than the size of the log. The table is bucketed by user,
so joining daily activity to it shuffles only the activity side.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import activity
from feedpulse.plans.users import user_activity_enriched
from feedpulse.sinks.merged import MergeOnReadTable
from feedpulse.sinks.snapshots import SnapshotTable
from feedpulse.sources.arrivals import FILE_COLUMNS, list_files, file_pruning_filter
from feedpulse.sources.schemas import TABLES, empty_dataframe
from feedpulse.sources.tables import Tables, split_into_loads, read_feed, read_table
from feedpulse.storage import Folder, output_folder

_KEY = ("user_id", *activity.PROFILE_COLUMNS, "source")
_COLUMNS = {name: TABLES["feed_actions"][name] for name in (*_KEY, "time", "loaded_at")}


class UserDirectory:
    """One row per user, profile and source, with the earliest ``time`` and latest ``loaded_at``."""

    def __init__(self, output: Folder):
        self.table = MergeOnReadTable(
            output / "user_directory", _COLUMNS, _aggregate_directory_entries
        )
        self._consumed = SnapshotTable(output / "user_directory_files", FILE_COLUMNS)

    def read(self) -> DataFrame:
        """Read the directory table."""
        return self.table.read()

    def merge(self, load: DataFrame) -> None:
        """Upsert a load of feed rows. Loads may arrive out of order, overlap or be replayed."""
        self.table.add(load)

    def refresh(self, tables: Tables) -> "UserDirectory":
        """Update the directory incrementally to match a full rebuild from the feed log.

        Processed files are tracked so that only new files are read, regardless of their rows'
        timestamps. If a processed file was modified or deleted, rows may have been removed, so the
        directory is rebuilt. It is also rebuilt when the log is passed as a DataFrame, since its
        source files are unknown.
        """
        spark = self.table.folder.spark
        current_files = empty_dataframe(spark, FILE_COLUMNS)
        processed_files = self._consumed.read()
        if not isinstance(tables, Mapping):
            current_files = list_files(Folder(spark, f"{tables}/feed_actions.parquet"))
        if (
            processed_files.isEmpty()
            or not processed_files.join(
                current_files, list(FILE_COLUMNS), "left_anti"
            ).isEmpty()
        ):
            self.table.replace(read_feed(spark, tables))
        elif not (
            new_files := current_files.join(
                processed_files, list(FILE_COLUMNS), "left_anti"
            )
        ).isEmpty():
            self.merge(
                read_table(
                    spark,
                    tables,
                    "feed_actions",
                    stored_where=file_pruning_filter(new_files),
                )
            )
        else:
            return self
        self._consumed.replace(current_files)
        return self

    def profiles(self) -> DataFrame:
        """Return all profiles of each user, in the schema the mart expects."""
        return activity.profiles(self.read())

    def starts(self) -> DataFrame:
        """Return when each user was first seen per source, in the schema the app report expects."""
        return activity.first_seen(self.read())


def user_directory(
    spark: SparkSession,
    tables: Tables,
    *,
    cuts: Sequence[datetime] = (datetime(2024, 1, 20),),
    output_dir: str | None = None,
) -> DataFrame:
    """Build the user directory incrementally, splitting the feed log into loads by arrival time."""
    directory = UserDirectory(output_folder(spark, output_dir))
    for load in split_into_loads(read_feed(spark, tables), "loaded_at", cuts):
        directory.merge(load)
    column_renames = {"time": "first_time", "loaded_at": "last_loaded_at"}
    return directory.read().withColumnsRenamed(column_renames)


def enriched_from_directory(
    spark: SparkSession, tables: Tables, *, output_dir: str | None = None
) -> DataFrame:
    """Join daily user measures to the stored directory's profiles without shuffling the latter."""
    directory = UserDirectory(output_folder(spark, output_dir)).refresh(tables)
    return user_activity_enriched(spark, tables, profiles=directory.profiles())


def _aggregate_directory_entries(rows: DataFrame) -> DataFrame:
    return (
        rows.where("user_id IS NOT NULL")
        .groupBy(*_KEY)
        .agg(F.min("time").alias("time"), F.max("loaded_at").alias("loaded_at"))
    )
