"""Required schemas of the input tables, and schema validation helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]

FEED_MEASURES = ("views", "likes")
MESSAGE_MEASURES = (
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
MEASURES = FEED_MEASURES + MESSAGE_MEASURES

FEED_EVENT = {
    "user_id": "bigint",
    "post_id": "bigint",
    "action": "string",
    "time": "timestamp_ntz",
    "gender": "int",
    "age": "int",
    "os": "string",
    "source": "string",
}
MESSAGE_EVENT = {"user_id": "bigint", "receiver_id": "bigint", "time": "timestamp_ntz"}
MART = {
    "event_date": "date",
    "dimension": "string",
    "dimension_value": "string",
    **dict.fromkeys(MEASURES, "bigint"),
}

TABLES: Mapping[str, Columns] = {
    "feed_actions": {**FEED_EVENT, "loaded_at": "timestamp_ntz"},
    "message_actions": {**MESSAGE_EVENT, "loaded_at": "timestamp_ntz"},
    "export_lines": {"line_id": "bigint", "log_name": "string", "line": "string"},
    "metric_points": {
        "app_id": "bigint",
        "metric": "string",
        "ts": "timestamp_ntz",
        "value": "double",
    },
    "incidents": {
        "incident_id": "bigint",
        "app_id": "bigint",
        "metric": "string",
        "start_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
    },
    "send_requests": {
        "request_id": "bigint",
        "report": "string",
        "period": "string",
        "item": "string",
        "channel": "string",
        "message": "string",
        "queued_at": "timestamp_ntz",
    },
    "mart_history": MART,
}
LOGS = ("feed_actions", "message_actions")

# Streaming jobs read two more inputs. A tick signals that all rows up to its time have arrived.
INPUTS: Mapping[str, Columns] = {
    **TABLES,
    "delivery_receipts": {"request_id": "bigint", "received_at": "timestamp_ntz"},
    "clock_ticks": {"ticked_at": "timestamp_ntz"},
}

# Log columns that hold a user ID.
ROLES = ("user_id", "receiver_id")
# Stored logs also have a 15-minute bucket index since the epoch, as integers allow data skipping.
QUARTER_HOUR = "quarter_hour"


class SchemaError(ValueError):
    """A required column is missing or has the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given ``columns``."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def check_columns(
    df: DataFrame, columns: Columns, label: str, *, exact: bool = False
) -> None:
    """Raise :class:`SchemaError` listing any missing, mistyped or (if ``exact``) extra columns."""
    actual_types = dict(df.dtypes)
    errors = [
        f"column {name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
    ]
    if exact:
        errors += [
            f"column {name} is unexpected"
            for name in actual_types
            if name not in columns
        ]
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")


def conform_to_schema(
    df: DataFrame, columns: Columns, label: str, *, exact: bool = False
) -> DataFrame:
    """Validate ``df`` against ``columns`` and select them in schema order."""
    check_columns(df, columns, label, exact=exact)
    return df.selectExpr(*(f"`{name}`" for name in columns))
