"""Exact top-k search over integer vectors, for any number of queries and candidates.

Both sides are hash-partitioned into blocks of bounded size, and each (query block, candidate block)
pair is processed as one tile. Nothing is broadcast or collected. Each tile prunes pairs with the
bounds in :mod:`feedpulse.llm.segment_bounds` and emits only the top matches for each query.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.dataflow import stored
from feedpulse.llm.segment_bounds import (
    TopKCandidates,
    Vectors,
    iter_candidate_chunks,
    iter_query_chunks,
)
from feedpulse.llm.tables import read_corpus
from feedpulse.operators.ranking import top_per_group
from feedpulse.sources.tables import Tables

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_MATCH_COLUMNS = ["row", "query_id", "vec_id", "merit"]


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding the top ``count`` matches by inner product, or nearest if ``by_distance``.

    The other settings only affect performance: ``segment_lengths`` defines the pruning levels from
    coarse to fine, and ``block_components`` is the approximate number of components per block.
    """

    count: int = 5
    by_distance: bool = False
    segment_lengths: Sequence[int] = (64, 16, 4, 2)
    block_components: int = 1 << 22

    def __post_init__(self) -> None:
        if min(self.count, self.block_components, *self.segment_lengths) < 1:
            raise ValueError(
                "the count, the segment lengths and the block size must be positive"
            )


def embedding_neighbours(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding."""
    embeddings = read_corpus(spark, tables, "embeddings")
    vectors = embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return find_top_matches(vectors.where("vec_id % 50 = 0"), vectors)


def quantise(embedding: Column, scale: int = 256) -> Column:
    """Multiply each component by ``scale`` and floor it; null if any is null, NaN or infinite.

    Integer scores are exact, so ties do not depend on summation order.
    """
    components = embedding.cast("array<double>")
    is_finite = F.forall(components, lambda value: F.abs(value) < math.inf)
    return F.when(
        is_finite, F.transform(components, lambda value: F.floor(value * scale))
    )


def find_top_matches(
    queries: DataFrame, candidates: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's top-k candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and
    ``score`` (inner product or squared distance). Both inputs need ``vec_id`` and ``vector``.

    Ties go to the smaller id, and a query never matches its own id. All candidates are returned if
    there are fewer than k, so an empty input on either side gives no rows. Rows with a null id,
    vector or component are dropped; duplicates are kept. Short and empty vectors are zero-padded,
    scores saturate at the 64-bit limit, and other columns are ignored.
    """
    inputs = [_with_row_ids(df) for df in (queries, candidates)]
    shapes = [
        df.selectExpr("count(*)", "ifnull(max(width), 0)").first() for df in inputs
    ]
    dim = max(1, *(max_dim for _, max_dim in shapes))
    rows_per_block = max(1, config.block_components // dim)
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(count / rows_per_block)) for count, _ in shapes
    )
    n_candidate_blocks = max(
        n_candidate_blocks,
        math.ceil(
            queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
        ),
    )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _top_matches_in_tile(query_block, candidate_block, dim, config)

    tiles = [
        _downcast_vectors(inputs[0]).withColumns(
            {
                "x": _assign_block(n_query_blocks),
                "y": _explode_blocks(n_candidate_blocks),
            }
        ),
        _downcast_vectors(inputs[1]).withColumns(
            {
                "x": _explode_blocks(n_query_blocks),
                "y": _assign_block(n_candidate_blocks),
            }
        ),
    ]
    tile_matches = (
        tiles[0]
        .groupBy("x", "y")
        .cogroup(tiles[1].groupBy("x", "y"))
        .applyInArrow(
            search_tile, ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
        )
    )
    top_matches = top_per_group(
        tile_matches, ["row"], [F.desc("merit"), "vec_id"], config.count
    )
    score_sql = "-merit" if config.by_distance else "merit"
    return top_matches.selectExpr(
        "query_id", "position AS rank", "vec_id", f"{score_sql} AS score"
    )


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Materialise the valid rows with unique row ids, so duplicates also partition evenly."""
    if dict(df.dtypes).get("vector") not in {
        f"array<{dtype}>" for dtype in _INTEGER_BITS
    }:
        raise ValueError(
            "the column vector must hold arrays of integers; see quantised"
        )
    is_valid = F.expr(
        "vec_id IS NOT NULL AND forall(vector, value -> value IS NOT NULL)"
    )
    # The explode makes Spark evaluate a derived vector once instead of once per reference.
    vectors = df.selectExpr("vec_id", "explode(array(vector)) AS vector").where(
        is_valid
    )
    return stored(
        vectors.selectExpr(
            "monotonically_increasing_id() AS row",
            "bigint(vec_id) AS id",
            "vector",
            "size(vector) AS width",
            "greatest(array_max(vector), ~array_min(vector)) AS peak",
        )
    )


def _downcast_vectors(df: DataFrame) -> DataFrame:
    """Cast vectors to the smallest integer type that fits, as they are shuffled to many tiles."""
    max_magnitude = df.agg(F.max("peak")).first()[0] or 0
    dtype = next(
        dtype
        for dtype, bits in _INTEGER_BITS.items()
        if max_magnitude.bit_length() < bits
    )
    return df.selectExpr("row", "id", f"CAST(vector AS array<{dtype}>) AS vector")


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.hash("row"), n_blocks)


def _explode_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _top_matches_in_tile(
    queries: pa.Table, candidates: pa.Table, dim: int, config: SearchConfig
) -> pa.Table:
    def to_vectors(table: pa.Table) -> Vectors:
        return Vectors.of(table, dim, config.segment_lengths)

    query_chunks = list(iter_query_chunks(queries))
    chunk_top_k = [
        TopKCandidates(to_vectors(chunk), config.count, config.by_distance)
        for chunk in query_chunks
    ]
    for candidate_vectors in map(to_vectors, iter_candidate_chunks(candidates)):
        for top_k in chunk_top_k:
            top_k.meet(candidate_vectors)
    matches = [
        pa.table(
            [
                chunk["row"].take(top_k.rows),
                top_k.queries.ids[top_k.rows],
                top_k.ids,
                top_k.merits,
            ],
            _MATCH_COLUMNS,
        )
        for chunk, top_k in zip(query_chunks, chunk_top_k, strict=True)
    ]
    return pa.concat_tables(
        [pa.schema(dict.fromkeys(_MATCH_COLUMNS, pa.int64())).empty_table(), *matches]
    )
