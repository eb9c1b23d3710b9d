"""An incrementally updated user table, bucketed so that joins on ``user_id`` do not shuffle it."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.sinks.snapshots import SnapshotTable, VersionStore
from feedpulse.sources.schemas import (
    Columns,
    conform_to_schema,
    to_ddl,
    empty_dataframe,
)
from feedpulse.storage import Folder, checkpoint

MOST_DELTAS = 30
ROWS_PER_BUCKET = 1_000_000

_LEAST_BUCKETS = 4
_BASE = 0


class MergeOnReadTable:
    """A base plus deltas from later loads, combined by ``merge`` at read time.

    ``merge`` groups rows by ``user_id`` and any additional keys. It must be commutative, idempotent
    and associative, like min and max. Its input includes an ``in_last_load`` flag.

    Each load writes only the users it contains. The base and deltas are partitions of one catalog
    table, bucketed and sorted by ``user_id``, so neither the merge nor a join on that column
    shuffles it. Once there are more than ``MOST_DELTAS`` deltas or they hold more rows than the
    base, the next load first compacts them into a new base, with a bucket count sized to the table.
    Writes become visible only when complete. An existing snapshot table in the folder is used as
    the initial data. Only one writer at a time is supported.
    """

    def __init__(
        self, folder: Folder, columns: Columns, merge: Callable[[DataFrame], DataFrame]
    ):
        self.folder = folder
        self.columns = columns
        self._merge = merge
        self._versions = VersionStore(folder)

    def read(self) -> DataFrame:
        """Return the merged rows, or an empty DataFrame if nothing has been written yet."""
        if not (sizes := self.part_sizes()):
            return self._merged(SnapshotTable(self.folder, self.columns).read())
        if not (non_empty_parts := [part for part, size in sizes.items() if size]):
            return self._merged(empty_dataframe(self.folder.spark, self.columns))
        spark = self.folder.spark
        table_name = self._registered(self._versions.current())
        partition_specs = " ".join(
            f"PARTITION (part = {part})" for part in non_empty_parts
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        df = spark.table(table_name).where(F.col("part").isin(non_empty_parts))
        in_last_load = f"part = {max(sizes)} AND part != {_BASE} AS in_last_load"
        return self._merge(df.selectExpr(*self.columns, in_last_load))

    def add(self, df: DataFrame) -> None:
        """Append one load as a delta."""
        delta = self._computed(df)
        size = delta.count()
        version = self._versions.current()
        sizes = self.part_sizes().values()
        required_buckets = _bucket_count_for_rows(sum(sizes) + size)
        if (
            not sizes
            or len(sizes) > MOST_DELTAS
            or sum(sizes) > 2 * max(sizes)
            or required_buckets > 2 * _bucket_count_of_version(version)
        ):
            version = self._begin_with(self.read() if version else None, room=size)
        self._write(version, delta, size)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._begin_with(df)

    def compact(self) -> None:
        """Compact all deltas into a new base immediately."""
        self.replace(self.read())

    def part_sizes(self) -> dict[int, int]:
        """Return the row counts of the base (part 0) and each committed delta."""
        version = self._versions.current()
        markers = (
            (name.split("_") for name in (version / "_PARTS").names())
            if version
            else ()
        )
        return {int(part): int(size[0]) for part, *size in markers if size}

    def empty_earlier_versions(self) -> None:
        """Truncate every base and delta written before the last replacement."""
        self._versions.empty_all_but_current(self.columns)

    def _merged(self, df: DataFrame) -> DataFrame:
        conformed = conform_to_schema(df, self.columns, self.folder.path)
        return self._merge(conformed.withColumn("in_last_load", F.lit(False)))

    def _computed(self, df: DataFrame) -> DataFrame:
        return checkpoint(self._merged(df).select(*self.columns))

    def _begin_with(self, df: DataFrame | None, room: int = 0) -> Folder:
        base = None if df is None else self._computed(df)
        size = 0 if base is None else base.count()
        version = self._versions.claim()
        (version / "_BUCKETS" / str(_bucket_count_for_rows(size + room))).touch()
        self._write(version, base, size)
        self._versions.commit(version)
        return version

    def _write(self, version: Folder, df: DataFrame | None, size: int) -> None:
        """Write a part, reserving its number first so that a failed write is never appended to."""
        marker_dir = version / "_PARTS"
        part = sum("_" not in name for name in marker_dir.names())
        (marker_dir / f"{part:04}").touch()
        if size:
            bucketed = df.repartition(_bucket_count_of_version(version), "user_id")
            bucketed.withColumn("part", F.lit(part)).write.insertInto(
                self._registered(version)
            )
        (marker_dir / f"{part:04}_{size}").touch()

    def _registered(self, version: Folder) -> str:
        """Register the version as a catalog table and return its name.

        Spark can only get bucketing metadata from the catalog.
        """
        location = version.create()
        num_buckets = _bucket_count_of_version(version)
        schema = to_ddl(self.columns)
        digest = hashlib.sha256(
            f"{location} {num_buckets} {schema}".encode()
        ).hexdigest()
        table_name = f"merged_{digest[:16]}"
        version.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}, part int) USING parquet"
            " PARTITIONED BY (part) CLUSTERED BY (user_id) SORTED BY (user_id)"
            f" INTO {num_buckets} BUCKETS LOCATION :location",
            {"location": location},
        )
        return table_name


def _bucket_count_for_rows(row_count: int) -> int:
    return max(_LEAST_BUCKETS, 1 << (row_count // ROWS_PER_BUCKET).bit_length())


def _bucket_count_of_version(version: Folder) -> int:
    (num_buckets,) = (version / "_BUCKETS").names()
    return int(num_buckets)
