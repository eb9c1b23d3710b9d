"""The dimension mart, stored as versioned releases and registered in the catalog."""

import hashlib
import json
from collections.abc import Iterable
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame

from feedpulse.sinks.releases import ADOPTED_RELEASE, Validator, ReleasedTable
from feedpulse.sources.database import table_name
from feedpulse.sources.schemas import MART, check_columns, conform_to_schema, to_ddl
from feedpulse.storage import Folder

_STORAGE_SCHEMA = {**MART, "release": "int"}


class Mart:
    """A Parquet table partitioned by ``event_date`` and updated only through atomic releases.

    Opening the mart creates the typed catalog table ``<name>_releases`` if it does not exist, and
    registers any date partitions already in the folder. ``name`` itself is a view over that table's
    published partitions. It is swapped in a single statement, so catalog readers never see a
    partial release either. The default ``name`` is derived from the folder path, so marts in
    different folders do not collide.
    """

    def __init__(self, folder: Folder, name: str | None = None):
        digest = hashlib.sha256(folder.path.encode()).hexdigest()
        self.name = table_name(name or f"mart_{digest[:16]}")
        self.files = ReleasedTable(folder, MART, "event_date")
        self._spark, self._table = folder.spark, f"{self.name}_releases"
        self._location = folder.create()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({to_ddl(_STORAGE_SCHEMA)})"
            " USING parquet PARTITIONED BY (release, event_date) LOCATION :location",
            {"location": self._location},
        )
        metadata = self._spark.sql(f"DESC EXTENDED {self._table} AS JSON")
        actual_location = json.loads(metadata.first()[0])["location"]
        if urlsplit(unquote(actual_location)) != urlsplit(unquote(self._location)):
            raise ValueError(
                f"the mart {self.name} lies in {actual_location}, not in {self._location}"
            )
        check_columns(
            self._spark.table(self._table), _STORAGE_SCHEMA, self._table, exact=True
        )
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} AS {self._selection('false')}"
        )
        self._show_published()

    def read(self) -> DataFrame:
        """Return a snapshot of the currently published rows, unaffected by later releases."""
        return self._spark.table(self.name)

    def load(self, df: DataFrame, event_dates: Iterable[date] = ()) -> None:
        """Overwrite the date partitions in ``df`` and clear any ``event_dates`` missing from it."""
        self._publish(self.files.stage(_validate_schema(df), clear=event_dates))

    def replace(self, df: DataFrame, check: Validator | None = None) -> None:
        """Overwrite the whole mart with ``df``, unless ``check`` raises on the staged data."""
        self._publish(self.files.stage(_validate_schema(df), whole=True, check=check))

    def withdraw(self) -> int:
        """Roll back the latest active release and return its number."""
        release = self.files.withdraw()
        self._show_published()
        return release

    def _publish(self, release: int) -> None:
        self.files.publish(release)
        self._show_published()

    def _show_published(self) -> None:
        clauses = []
        partition_keys = ["''"]
        locations = {}
        for partition_name, release in self.files.places().items():
            event_date = unquote(partition_name.partition("=")[2])
            clauses.append(
                f"PARTITION (release = {release}, event_date = '{event_date}')"
            )
            partition_keys.append(f"'{release}/{event_date}'")
            if release == ADOPTED_RELEASE:
                clauses.append(f"LOCATION :day{len(locations)}")
                locations[f"day{len(locations)}"] = f"{self._location}/{partition_name}"
        if clauses:
            add_partitions_sql = (
                f"ALTER TABLE {self._table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
            self._spark.sql(add_partitions_sql, locations)
        is_published = (
            f"concat(release, '/', event_date) IN ({', '.join(partition_keys)})"
        )
        self._spark.sql(f"ALTER VIEW {self.name} AS {self._selection(is_published)}")

    def _selection(self, condition: str) -> str:
        return f"SELECT {', '.join(MART)} FROM {self._table} WHERE {condition}"


def _validate_schema(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, MART, "mart load", exact=True)
