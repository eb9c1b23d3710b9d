"""A Bloom filter that drops most rows with no match in another table, without shuffling either."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter, which bounds the broadcast size.
_WORDS = 2**20

# Above this many keys the filter is saturated and drops almost nothing.
_MOST_KEYS = 64 * _WORDS


def bloom_prefilter(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    count: int | None = None,
) -> DataFrame:
    """Return the ``probe_df`` rows that may match ``build_df`` on ``keys``, treating nulls as equal.

    This is a blocked Bloom filter: each key sets three bits of one word. The false positive rate
    grows with the number of keys, but there are no false negatives. Runs a count on ``build_df``
    unless its row ``count`` is given.
    """
    if (build_df.count() if count is None else count) > _MOST_KEYS:
        return probe_df
    key_hash = F.xxhash64(*keys).alias("_hash")
    bitmask = " | ".join(
        f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom_exprs = (f"_hash & {_WORDS - 1} AS _word", f"{bitmask} AS _bits")
    key_masks = build_df.select(key_hash).selectExpr(*bloom_exprs)
    bloom_filter = key_masks.groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    return (
        probe_df.select("*", key_hash)
        .selectExpr("*", *bloom_exprs)
        .join(F.broadcast(bloom_filter), "_word")
        .where("(_bits & _set) = _bits")
        .select(*probe_df.columns)
    )
