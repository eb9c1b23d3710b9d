"""Globally sorted export of every user's event history, for tools that read files sequentially."""

from pyspark.sql import DataFrame, SparkSession

from feedpulse.sinks.sorted import SortedExport
from feedpulse.sources.tables import Tables, read_logs
from feedpulse.storage import Folder, output_folder

_ENTRY_SCHEMA = {
    "user_id": "bigint",
    "time": "timestamp_ntz",
    "role": "string",
    "target_id": "bigint",
    "action": "string",
}


def get_timeline_export(output: Folder) -> SortedExport:
    """Return the timeline export in the given output folder."""
    return SortedExport(output / "user_timeline", _ENTRY_SCHEMA)


def build_timeline_entries(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build entries for each non-null user, with a ``role`` of ``feed``, ``sent`` or ``received``.

    A message yields one entry for the sender and one for the receiver, with the other user as
    ``target_id``. Feed entries use the post id. Duplicates, null times and null targets are kept.
    """
    feed_entries = feed.selectExpr(
        "user_id", "time", "'feed' AS role", "post_id AS target_id", "action"
    )
    stack_expr = (
        "stack(2, user_id, 'sent', receiver_id, receiver_id, 'received', user_id)"
    )
    message_entries = messages.selectExpr(
        f"{stack_expr} AS (user_id, role, target_id)", "time"
    )
    return feed_entries.unionByName(message_entries, allowMissingColumns=True).where(
        "user_id IS NOT NULL"
    )


def user_timeline_export(
    spark: SparkSession,
    tables: Tables,
    *,
    files: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export both logs to equally sized files, globally sorted and numbered by user and time.

    Ties are broken by role, target and action, with nulls first. A high-volume user may span
    consecutive files. A rerun overwrites the export. Returns the rows read back from the export.
    """
    export = get_timeline_export(output_folder(spark, output_dir))
    export.write(build_timeline_entries(*read_logs(spark, tables)), files)
    return export.read()
