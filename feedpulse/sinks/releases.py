"""A partitioned table with atomic publishing and rollback."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from feedpulse.sinks.partitioned import partition_dir_name, rebalanced
from feedpulse.sources.schemas import (
    Columns,
    conform_to_schema,
    to_ddl,
    empty_dataframe,
    union_by_name,
)
from feedpulse.storage import Folder

Validator = Callable[[DataFrame], None]

# Release number for partitions that were in the table directory before its first release.
ADOPTED_RELEASE = 0

_PUBLISHED, _WITHDRAWN = "published", "withdrawn"


@dataclass(frozen=True)
class ReleasedTable:
    """A table that stores each write as an immutable, numbered release in its own directory.

    A partition is read from the latest published release that includes it. Publishing and
    withdrawing each create one empty marker file, so all partitions of a release switch atomically
    and an interruption needs no recovery. A reader stays on the release it started with.

    Markers are grouped into directories, which are listed lazily, newest first. This keeps writes,
    rollbacks and reads of recent partitions fast even after years of releases every 15 minutes.
    ``releases_per_group`` must not change for an existing table.
    """

    folder: Folder
    columns: Columns
    partition_by: str
    releases_per_group: int = 128

    def read(self, *values: object) -> DataFrame:
        """Read the published rows, optionally limited to the given partition ``values``."""
        releases = (
            self._places_of(set(map(self._name, values))) if values else self.places()
        )
        adopted_dirs = [
            self.folder / name
            for name, release in releases.items()
            if release == ADOPTED_RELEASE
        ]
        released_dirs = [
            self._home(release) / name
            for name, release in releases.items()
            if release != ADOPTED_RELEASE
        ]
        scans = [
            self._scan(folders) for folders in (adopted_dirs, released_dirs) if folders
        ]
        return union_by_name(
            scans or [empty_dataframe(self.folder.spark, self.columns)]
        )

    def places(self) -> dict[str, int]:
        """Map each partition directory name to the release it is read from."""
        releases = dict.fromkeys(self._partitions_in(self.folder), ADOPTED_RELEASE)
        for release, partitions in self.published().items():
            releases |= dict.fromkeys(partitions, release)
        return releases

    def published(self) -> dict[int, set[str]]:
        """Map each published, non-withdrawn release to its partitions, oldest release first."""
        return dict(sorted(self._standing()))

    def stage(
        self,
        df: DataFrame,
        *,
        clear: Iterable[object] = (),
        whole: bool = False,
        check: Validator | None = None,
    ) -> int:
        """Write an unpublished release and return its number.

        The release replaces the partitions present in ``df``. Other partitions are truncated if
        their value is in ``clear`` or if ``whole`` is set. If ``check`` raises on the written
        data, the release is discarded.
        """
        df = conform_to_schema(df, self.columns, self.folder.path)
        release = self._claim()
        release_dir = self._home(release).claim()
        try:
            rebalanced(df, [self.partition_by]).partitionBy(self.partition_by).parquet(
                release_dir.path
            )
            if check is not None:
                check(self._scan([release_dir]))
        except Exception:
            release_dir.discard()
            raise
        written = self._partitions_in(release_dir)
        truncated = set(self.places() if whole else map(self._name, clear)).difference(
            written
        )
        for name in truncated:
            (release_dir / name).create()
        for name in (*written, *truncated):
            self._note(release, name)
        return release

    def publish(self, release: int) -> None:
        """Atomically make a staged release visible to readers."""
        self._note(release, _PUBLISHED)

    def withdraw(self) -> int:
        """Roll back the latest published release and return its number."""
        for release, _ in self._standing():
            self._note(release, _WITHDRAWN)
            return release
        raise LookupError(f"{self.folder.path} has no release to withdraw")

    @property
    def _log(self) -> Folder:
        return self.folder / "_releases"

    def _group(self, release: int) -> Folder:
        """Return a release's marker directory, named after the next group's first release."""
        upper_bound = (
            release - release % self.releases_per_group + self.releases_per_group
        )
        return self._log / f"{upper_bound:08}"

    def _notes(self) -> Iterator[tuple[int, str]]:
        """Yield ``(release, marker)`` for every marker file, newest release first."""
        for group in reversed(self._log.names()):
            for name in reversed((self._log / group).names()):
                release, _, marker = name.partition("_")
                yield int(release), marker

    def _standing(self) -> Iterator[tuple[int, set[str]]]:
        for release, entries in groupby(self._notes(), itemgetter(0)):
            markers = {marker for _, marker in entries}
            if _PUBLISHED in markers and _WITHDRAWN not in markers:
                yield release, markers - {"", _PUBLISHED}

    def _places_of(self, requested: set[str]) -> dict[str, int]:
        releases = {}
        for release, partitions in self._standing():
            releases = dict.fromkeys(partitions & requested, release) | releases
            if len(releases) == len(requested):
                return releases
        return {
            name: ADOPTED_RELEASE for name in requested if (self.folder / name).exists()
        } | releases

    def _claim(self) -> int:
        release = next((release for release, _ in self._notes()), 0) + 1
        while not (self._group(release) / f"{release:08}").touch():
            release += 1
        return release

    def _note(self, release: int, marker: str) -> None:
        (self._group(release) / f"{release:08}_{marker}").touch()

    def _home(self, release: int) -> Folder:
        return self.folder / f"release={release}"

    def _name(self, value: object) -> str:
        return partition_dir_name(self.partition_by, value)

    def _partitions_in(self, folder: Folder) -> list[str]:
        return [
            name for name in folder.names() if name.startswith(f"{self.partition_by}=")
        ]

    def _scan(self, folders: list[Folder]) -> DataFrame:
        reader = self.folder.spark.read.schema(to_ddl(self.columns))
        paths = (folder.path for folder in folders)
        return (
            reader.option("basePath", self.folder.path)
            .parquet(*paths)
            .select(*self.columns)
        )
