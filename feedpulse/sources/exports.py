"""Validation of raw tab-separated export lines against a log's schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.sources.schemas import FEED_EVENT, MESSAGE_EVENT, Columns

STATUS_OK = "ok"
NULL_FIELD = r"\N"

# Casts alone would accept padding, plus signs, fractions and truncated dates.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}


@dataclass(frozen=True)
class ExportFormat:
    """The schema of a log's export lines, with the allowed values of its enumerated fields."""

    log_name: str
    columns: Columns
    choices: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def table(self) -> str:
        """The log's input table name."""
        return f"{self.log_name}_actions"


FEED_EXPORT = ExportFormat("feed", FEED_EVENT, {"action": ("view", "like")})
MESSAGE_EXPORT = ExportFormat("message", MESSAGE_EVENT)
EXPORTS = (FEED_EXPORT, MESSAGE_EXPORT)


def parse_lines(lines_df: DataFrame, export: ExportFormat) -> DataFrame:
    """Parse each line of the log into ``line_id``, ``line``, ``status`` and the typed fields.

    ``status`` is the first failed check, or ``ok``. Malformed lines never raise an error.
    The typed fields are only reliable on ``ok`` rows. Also supports streaming DataFrames.
    """
    fields = F.col("_fields")
    raw_fields = {
        name: F.nullif(F.get(fields, position), F.lit(NULL_FIELD))
        for position, name in enumerate(export.columns)
    }
    typed_df = (
        lines_df.where(F.col("log_name") == export.log_name)
        .withColumn("_fields", F.split("line", "\t"))
        .withColumns(
            {
                name: _strict_cast(raw_fields[name], dtype)
                for name, dtype in export.columns.items()
            }
        )
    )
    has_bad_number = F.lit(False)
    for name, dtype in export.columns.items():
        if _TYPE_PATTERNS.get(dtype) == _INTEGER_PATTERN:
            has_bad_number |= raw_fields[name].isNotNull() & F.isnull(name)
    status = (
        F.when(F.isnull("line") | (F.size(fields) != len(export.columns)), "bad_shape")
        .when(raw_fields["user_id"] == "user_id", "header")
        .when(has_bad_number, "bad_number")
        .when(F.isnull("time"), "bad_time")
        .when(F.isnull("user_id"), "no_user")
    )
    for name, allowed in export.choices.items():
        status = status.when(
            F.isnull(name) | ~F.col(name).isin(*allowed), f"bad_{name}"
        )
    return typed_df.select(
        "line_id", "line", status.otherwise(STATUS_OK).alias("status"), *export.columns
    )


def _strict_cast(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return text
    return F.when(text.rlike(_TYPE_PATTERNS[dtype]), text.try_cast(dtype))
