"""Shared helpers for corpus operators: materialization, size-aware joins and vector sums."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from feedpulse.llm.batches import Batches
from feedpulse.llm.ragged import Ragged
from feedpulse.operators.skew import salted_join
from feedpulse.session import session_settings
from feedpulse.storage import write_scratch_table

BROADCAST_BYTES_KEY = "spark.feedpulse.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_STEP_CONF = {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: each one sent to Python is copied several times, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_SLOTS_PER_BLOCK = 1 << 14
# Below this size, processing the text directly is faster than shuffling and materializing it.
_MIN_REBALANCE_BYTES = 8 << 20


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, so executor loss recomputes only one step."""
    with session_settings(rows.sparkSession, _STEP_CONF):
        return write_scratch_table(rows)


def rebalance_scan(
    scan: DataFrame, least_bytes: int = _MIN_REBALANCE_BYTES
) -> DataFrame:
    """Repartition and materialize a Parquet ``scan`` if it would leave most cores idle.

    Spark cannot split a row group, and processing text costs far more than shuffling it once. A
    table with enough files or row groups, or smaller than ``least_bytes``, is returned unchanged.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if 2 * len(scan.inputFiles()) >= num_cores:
        return scan
    file_metadata = scan.select(
        scan.metadataColumn("_metadata").alias("origin")
    ).select("origin.*")
    splits = file_metadata.select(
        "file_path", "file_size", "file_block_start"
    ).distinct()
    splits_per_file = splits.groupBy("file_path", "file_size").count()
    num_splits, total_bytes = splits_per_file.agg(
        F.sum("count"), F.sum("file_size")
    ).first()
    if not num_splits or 2 * num_splits >= num_cores or total_bytes < least_bytes:
        return scan
    return stored(scan.repartition(num_cores))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    skewed: bool = False,
) -> DataFrame:
    """Broadcast join a materialized ``lookup`` if its measured size allows, else shuffle join.

    If ``skewed`` is set, the shuffle join salts the hot keys in ``facts``.
    """
    broadcast_threshold = int(
        facts.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = sum(
        _estimate_bytes(lookup[i], field.dataType)
        for i, field in enumerate(lookup.schema)
    )
    lookup_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    if lookup_bytes <= broadcast_threshold:
        return facts.join(F.broadcast(lookup), list(join_keys), how)
    return (
        salted_join(facts, lookup, join_keys, how)
        if skewed
        else facts.join(lookup, list(join_keys), how)
    )


def sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample the ``text`` (empty if null) of about ``sample_size`` documents, and never more.

    Sampling uses a hash of id and text, so it is independent of partitioning and tolerates null or
    duplicate ids. Rows with the same id and text are deduplicated.
    """
    stride = max(1, -(-docs.count() // sample_size))
    hashed_texts = docs.selectExpr(
        "xxhash64(doc_id, text) AS draw", "coalesce(text, '') AS text"
    )
    candidates = hashed_texts.where(F.pmod("draw", stride) == 0)
    deduplicated = stored(candidates.groupBy("draw").agg(F.min("text").alias("text")))
    hash_cutoff = (
        deduplicated.select("draw")
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return deduplicated.where(F.col("draw") <= hash_cutoff).select("text")


def sum_vectors(
    rows: DataFrame, partition_fn: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Sum the integer vectors of size ``length`` that ``partition_fn`` returns for each partition.

    Vectors are summed in blocks on the executors; only the final sum is collected to the driver.
    """
    schema = "block int, slots array<int>, counts array<bigint>"

    def merge_partial_sums(batches: Batches) -> Batches:
        return _split_vector_into_blocks(_sum_blocks(batches, length))

    partial_sums = rows.mapInArrow(
        lambda batches: _split_vector_into_blocks(partition_fn(batches)), schema
    )
    block_sums = partial_sums.repartition("block").mapInArrow(
        merge_partial_sums, schema
    )
    with session_settings(rows.sparkSession, _STEP_CONF):
        return _sum_blocks(block_sums.toArrow().to_batches(), length)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes within a row, including nested values."""
    zero = F.lit(0).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            zero,
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        payload_bytes = key_bytes + _estimate_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = (F.array_size(value).cast("bigint") + 1) * 8
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    else:
        payload_bytes = zero
    return F.coalesce(payload_bytes, zero) + 16


def _split_vector_into_blocks(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    nonzero_indices = np.flatnonzero(vector).astype(np.int32)
    block_ids, block_sizes = np.unique(
        nonzero_indices // _SLOTS_PER_BLOCK, return_counts=True
    )
    yield pa.record_batch(
        {
            "block": block_ids,
            "slots": Ragged.of(nonzero_indices, block_sizes).to_lists(),
            "counts": Ragged.of(vector[nonzero_indices], block_sizes).to_lists(),
        }
    )


def _sum_blocks(batches: Batches, length: int) -> np.ndarray:
    total = np.zeros(length, np.int64)
    for batch in batches:
        np.add.at(
            total,
            batch["slots"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    return total
