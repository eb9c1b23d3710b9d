"""A Parquet table with atomic snapshot commits, for merges and rewrites."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.sources.schemas import (
    Columns,
    conform_to_schema,
    to_ddl,
    empty_dataframe,
)
from feedpulse.storage import Folder, OwnFolder

_COMMITTED = "_COMMITTED"
_RETAINED_VERSIONS = 2


class VersionStore:
    """Numbered version directories, of which the latest committed one is current.

    Only one writer may run at a time. A writer deletes only its own older versions; versions from
    earlier runs are left to the storage retention policy.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._written: list[OwnFolder] = []

    def current(self) -> Folder | None:
        """Return the latest committed version, if any."""
        versions = map(self._version, reversed(self._numbers()))
        return next(
            (version for version in versions if (version / _COMMITTED).exists()), None
        )

    def claim(self) -> OwnFolder:
        """Allocate the path for the next version."""
        return self._version(max(self._numbers(), default=0) + 1).claim()

    def commit(self, version: OwnFolder) -> None:
        """Commit a fully written version, making it current."""
        (version / _COMMITTED).touch()
        self._written.append(version)
        if len(self._written) > _RETAINED_VERSIONS:
            self._written.pop(0).discard()

    def empty_all_but_current(self, columns: Columns) -> None:
        """Truncate every version except the current one, including uncommitted versions."""
        current = self.current()
        for version in map(self._version, self._numbers()):
            if version != current:
                empty_dataframe(version.spark, columns).write.mode("overwrite").parquet(
                    version.path
                )

    def _numbers(self) -> list[int]:
        return sorted(int(name) for name in self._folder.names() if name.isdecimal())

    def _version(self, number: int) -> Folder:
        return self._folder / f"{number:08d}"


class SnapshotTable:
    """A table that commits each write as a new version in a :class:`VersionStore`.

    Readers see the current version, so a write can read from the table it replaces, and an
    interrupted write leaves the table intact.
    """

    def __init__(
        self, folder: Folder, columns: Columns, partition_by: Sequence[str] = ()
    ):
        self.folder = folder
        self.columns = columns
        self.partition_by = tuple(partition_by)
        self._versions = VersionStore(folder)

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none yet."""
        current = self._versions.current()
        return (
            self._read(current)
            if current
            else empty_dataframe(self.folder.spark, self.columns)
        )

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table with ``df``, unless ``check`` raises on the written data."""
        version = self._versions.claim()
        df = conform_to_schema(df, self.columns, self.folder.path)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        df.write.parquet(version.path, partitionBy=list(self.partition_by) or None)
        if check is not None:
            check(self._read(version))
        self._versions.commit(version)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df`` into the table, matching on ``keys`` with null-safe equality."""
        values = F.struct(*(name for name in self.columns if name not in keys))
        existing_df = self.read().withColumn("_is_new", F.lit(False))
        self.replace(
            existing_df.unionByName(
                updates_df.select(*self.columns, F.lit(True).alias("_is_new"))
            )
            .groupBy(*keys)
            .agg(F.max_by(values, "_is_new").alias("_values"))
            .select(*keys, "_values.*")
        )

    def _read(self, version: Folder) -> DataFrame:
        reader = self.folder.spark.read.schema(to_ddl(self.columns))
        return reader.parquet(version.path).select(*self.columns)
