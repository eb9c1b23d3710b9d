"""Data skew handling: hot key detection, salted joins and partition sizing."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.storage import write_scratch_table

ROWS_PER_TASK_SETTING = "spark.feedpulse.skew.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000
ROWS_PER_PARTITION_SETTING = "spark.feedpulse.shuffle.rowsPerPartition"
DEFAULT_ROWS_PER_PARTITION = 250_000

# The hottest keys are inlined in the query plan. Any remaining hot keys are joined from a table.
_MAX_INLINED_KEYS = 1000


@dataclass(frozen=True)
class HotKeys:
    """Keys that exceed the per-task row limit. They affect the query plan, never the results.

    Keys are identified by hash, so a collision only treats a regular key as hot. In a join, each
    hot key's rows are salted into as many shards as needed, rounded up to a power of two.
    """

    keys: tuple[str, ...]
    hottest: Mapping[int, int]
    further: DataFrame | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], weight: str = "1"
    ) -> "HotKeys":
        """Detect hot keys by summing ``weight`` per key, reading only the key and weight columns."""
        row_limit = rows_per_task(df)
        shard_counts = (
            df.groupBy(F.xxhash64(*keys).alias("_hash"))
            .agg(
                F.expr(
                    f"int(pow(2, ceil(log2(sum({weight}) / {row_limit})))) AS _shards"
                )
            )
            .where("_shards > 1")
        )
        inlined_keys = dict(
            shard_counts.orderBy(F.desc("_shards")).take(_MAX_INLINED_KEYS)
        )
        shard_lookup = (
            write_scratch_table(shard_counts)
            if len(inlined_keys) == _MAX_INLINED_KEYS
            else None
        )
        return cls(tuple(keys), inlined_keys, shard_lookup)

    def __bool__(self) -> bool:
        return bool(self.hottest)

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt if there are hot keys."""
        return [*self.keys, "_salt"] if self else list(self.keys)

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        with_shards = self._with_shards(df)
        is_hot = F.col("_shards") > 1
        return with_shards.where(~is_hot).drop("_shards"), with_shards.where(
            is_hot
        ).drop("_shards")

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Add a salt that assigns each row to one shard of its key.

        The salt is a hash of the row's content, so it is deterministic across task retries.
        Duplicate rows therefore share a shard and should be aggregated beforehand.
        """
        if not self:
            return facts
        salt_expr = f"int(pmod({_content_hash(facts)}, _shards)) AS _salt"
        return self._with_shards(facts).selectExpr("* EXCEPT (_shards)", salt_expr)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self:
            return lookup
        salt_expr = "explode(sequence(0, _shards - 1)) AS _salt"
        return self._with_shards(lookup).selectExpr("* EXCEPT (_shards)", salt_expr)

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner- or left-join skewed ``facts`` to a ``lookup`` with few rows per key."""
        return (
            self.scatter(facts)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop("_salt")
        )

    def _with_shards(self, df: DataFrame) -> DataFrame:
        hash_expr = f"xxhash64({', '.join(self.keys)})"
        shards_expr = "1"
        for num_shards in sorted(set(self.hottest.values())):
            hashes = ", ".join(
                f"{key_hash}L"
                for key_hash, n in self.hottest.items()
                if n == num_shards
            )
            shards_expr = f"IF({hash_expr} IN ({hashes}), {num_shards}, {shards_expr})"
        if self.further is None:
            return df.selectExpr("*", f"{shards_expr} AS _shards")
        # Inlined keys need no lookup, so their rows join on a content hash to avoid skew here.
        return (
            df.selectExpr("*", f"{shards_expr} AS _known")
            .selectExpr(
                "*", f"IF(_known > 1, {_content_hash(df)}, {hash_expr}) AS _hash"
            )
            .join(self.further, "_hash", "left")
            .selectExpr(
                "* EXCEPT (_hash, _known, _shards)",
                "greatest(_known, _shards) AS _shards",
            )
        )


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup``, salting any hot keys detected in ``facts``."""
    return HotKeys.measure(facts, keys).join(facts, lookup, how)


def summary_join(
    facts: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``facts`` to a ``summary`` with a few aggregates per key, which is materialized once.

    The summary is broadcast if it is within the per-task row limit. Otherwise the join is salted,
    since many facts share each key.
    """
    summary = write_scratch_table(summary)
    if summary.count() <= rows_per_task(summary):
        return facts.join(F.broadcast(summary), list(keys))
    return salted_join(facts, summary, keys)


def apply_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, split)`` to regular and hot keys separately, and union the results.

    Regular keys are repartitioned by key once, with the partition count based on the row count, so
    ``transform`` can group and sort each key's rows without another shuffle. For hot keys ``split``
    is true, and ``transform`` must then pre-aggregate and never shuffle all rows of a key into one
    partition.
    """
    hot_keys = HotKeys.measure(df, keys)
    regular_rows, hot_rows = hot_keys.separate(df) if hot_keys else (df, None)
    regular_result = transform(
        regular_rows.repartition(*repartition_args(df), *keys), False
    )
    return (
        regular_result.unionByName(transform(hot_rows, True))
        if hot_keys
        else regular_result
    )


def repartition_args(df: DataFrame, row_count: int | None = None) -> tuple[int, ...]:
    """Return the leading ``repartition`` arguments that bound the rows per partition of ``df``.

    Spark sizes partitions by compressed bytes and never exceeds the configured partition count, so
    highly compressible rows need many times that size in memory to group and sort. Returns an empty
    tuple, letting Spark decide, if half the cores would get no partition. Runs a count on ``df``
    unless ``row_count`` is given.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    row_limit = int(
        spark.conf.get(ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION))
    )
    num_partitions = -(-row_count // row_limit)
    cores = spark.sparkContext.defaultParallelism
    return (max(num_partitions, cores),) if num_partitions > max(1, cores // 2) else ()


def rows_per_task(df: DataFrame) -> int:
    """Return the per-task row limit for a single key, from the Spark session of ``df``."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def _content_hash(df: DataFrame) -> str:
    """Return SQL that hashes all columns. Spark can hash maps and variants only as strings."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = f"`{name.replace('`', '``')}`"
        hash_inputs.append(
            f"string({column})" if "map<" in dtype or "variant" in dtype else column
        )
    return f"xxhash64({', '.join(hash_inputs)})"
