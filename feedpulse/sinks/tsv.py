"""Daily TSV exports that round-trip losslessly."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.sources.exports import NULL_FIELD
from feedpulse.sources.schemas import Columns, conform_to_schema, to_ddl
from feedpulse.storage import Folder

_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    "nullValue": NULL_FIELD,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Characters written as backslash escape sequences, in addition to the backslash itself.
_ESCAPES = {"\t": "t", "\n": "n", "\r": "r", "\0": "0"}


@dataclass(frozen=True)
class TsvExport:
    r"""TSV files with a header row, in one subdirectory per run date.

    Null is written as ``\N`` and the empty string as ``""``. Tabs, line breaks and backslashes in
    strings are escaped, so each record is one line and large files can be read in parallel. Rows
    are globally sorted by all columns when the files are read in name order.
    """

    folder: Folder
    columns: Columns

    def write(self, df: DataFrame, run_date: date) -> None:
        """Overwrite the export for ``run_date`` with ``df``."""
        sorted_df = conform_to_schema(df, self.columns, "export").orderBy(*self.columns)
        escaped_df = self._on_text(sorted_df, _escape)
        escaped_df.write.mode("overwrite").options(**_OPTIONS).csv(self._path(run_date))

    def read(self, run_date: date) -> DataFrame:
        """Read the export for ``run_date`` with its declared schema, failing on malformed lines."""
        reader = self.folder.spark.read.schema(to_ddl(self.columns))
        df = reader.options(**_OPTIONS, mode="FAILFAST").csv(self._path(run_date))
        return self._on_text(df, _unescape)

    def _path(self, run_date: date) -> str:
        return (self.folder / f"run_date={run_date.isoformat()}").path

    def _on_text(
        self, df: DataFrame, transform: Callable[[Column], Column]
    ) -> DataFrame:
        string_columns = [
            name for name, dtype in self.columns.items() if dtype == "string"
        ]
        return df.withColumns({name: transform(F.col(name)) for name in string_columns})


def _escape(text: Column) -> Column:
    for character, escape_code in {"\\": "\\", **_ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit("\\" + escape_code))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape_code in _ESCAPES.items():
            segment = F.replace(segment, F.lit("\\" + escape_code), F.lit(character))
        return segment

    # After splitting on escaped backslashes, every remaining backslash starts another escape.
    return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_segment), "\\")
