"""Track the users erased from a store, and delete or redact the rows that reference them."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.skew import rows_per_task, salted_join
from feedpulse.sinks.partitioned import PartitionedTable
from feedpulse.sources.exports import STATUS_OK, ExportFormat
from feedpulse.sources.schemas import ROLES
from feedpulse.storage import Folder

_IDS_IN_PLAN = 1000
# IDs are small, so the broadcast threshold is this multiple of the target rows per task.
_IDS_PER_ROW = 10
# Hot keys cannot be detected up front in a stream, so every key is salted into this many shards.
_STREAM_SHARDS = 16


class ErasedUsers:
    """An arbitrarily large set of distinct, non-null ``user_id`` values to erase.

    Small sets are inlined as an IN predicate, which needs no shuffle and enables Parquet row group
    skipping. Larger sets are broadcast, and those too large to broadcast use a salted join. All
    three strategies give the same results.
    """

    def __init__(self, ids: DataFrame):
        self._ids = ids
        id_literals = [f"{row.user_id}L" for row in ids.take(_IDS_IN_PLAN + 1)]
        self._listed = (
            ", ".join(id_literals) if len(id_literals) <= _IDS_IN_PLAN else None
        )
        self._is_small = self._listed is not None or (
            ids.count() <= _IDS_PER_ROW * rows_per_task(ids)
        )

    @classmethod
    def of(cls, store: Folder) -> "ErasedUsers":
        """Load the users from all erasure requests recorded in ``store``."""
        return cls(
            _erased_users_table(store)
            .read()
            .selectExpr("erased_id AS user_id")
            .distinct()
        )

    def record(self, store: Folder, request: str) -> None:
        """Write these IDs to the partition for ``request`` so that later loads can find them."""
        ids = self._ids.selectExpr("user_id AS erased_id")
        _erased_users_table(store).replace_partition(ids, request=request)

    def marked(self, df: DataFrame) -> DataFrame:
        """Flag the users' own rows as ``is_removed`` and others sent to them as ``is_blanked``."""
        for role in ROLES:
            if role in df.columns and self._listed is None:
                ids = self._ids.selectExpr(f"user_id AS {role}", f"true AS has_{role}")
                df = _left_join_ids(df, ids, role, is_small=self._is_small)
            else:
                df = df.withColumn(f"has_{role}", self._is_listed(df, role))
        return df.selectExpr(
            "* EXCEPT (has_user_id, has_receiver_id)",
            "has_user_id IS TRUE AS is_removed",
            "has_receiver_id IS TRUE AND NOT is_removed AS is_blanked",
        )

    def named_in(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``user_id`` or ``receiver_id`` is an erased user."""
        if self._listed is None:
            return self.changes_to(df).select(*df.columns)
        return df.where(reduce(or_, (self._is_listed(df, role) for role in ROLES)))

    def changes_to(self, df: DataFrame) -> DataFrame:
        """Return only the rows that :meth:`marked` flags for deletion or redaction."""
        candidates = df if self._listed is None else self.named_in(df)
        return self.marked(candidates).where("is_removed OR is_blanked")

    def cleared(self, df: DataFrame) -> DataFrame:
        """Drop the erased users' own rows and null out ``receiver_id`` on rows sent to them.

        A raw line with a rejected ``status`` cannot be redacted reliably, so it is dropped if it
        references any erased user. An accepted line that is redacted keeps only its typed fields.
        ``df`` may be a streaming DataFrame.
        """
        if self._listed == "":
            return df
        retained = self.marked(df).where("NOT is_removed")
        if "status" in df.columns:
            retained = retained.where(f"NOT is_blanked OR status = '{STATUS_OK}'")
        for column in {"receiver_id", "line"}.intersection(df.columns):
            retained = retained.withColumn(
                column, F.expr(f"IF(is_blanked, NULL, {column})")
            )
        return retained.select(*df.columns)

    def _is_listed(self, df: DataFrame, role: str) -> Column:
        can_match = self._listed and role in df.columns
        return F.expr(f"{role} IN ({self._listed})") if can_match else F.lit(False)


def with_extracted_user_ids(lines: DataFrame, export: ExportFormat) -> DataFrame:
    """Extract the user ID columns from raw lines, including lines that fail validation."""
    fields = F.split("line", "\t")
    field_indexes = {
        name: index for index, name in enumerate(export.columns) if name in ROLES
    }
    ids = {
        name: F.get(fields, index).try_cast("bigint")
        for name, index in field_indexes.items()
    }
    return lines.withColumns(ids)


def _left_join_ids(
    df: DataFrame, ids: DataFrame, role: str, *, is_small: bool
) -> DataFrame:
    if is_small:
        return df.join(F.broadcast(ids), role, "left")
    if not df.isStreaming:
        return salted_join(df, ids, [role], "left")
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), _STREAM_SHARDS))
    replicated_ids = ids.selectExpr(
        "*", f"explode(sequence(0, {_STREAM_SHARDS - 1})) AS _salt"
    )
    return salted.join(replicated_ids, [role, "_salt"], "left").drop("_salt")


def _erased_users_table(store: Folder) -> PartitionedTable:
    columns = {"erased_id": "bigint", "request": "string"}
    return PartitionedTable(store / "erased_users", columns, ["request"])
