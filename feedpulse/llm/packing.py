"""Pack documents into training sequences that each follow a target mixture of sources.

Each source's documents are shuffled into a token queue, and the queues are interleaved by deficit
round-robin. Turns are scheduled from token counts alone, for any number of sources. Texts are
tokenized once, and their token ids cross the network once, in evenly sized blocks regardless of a
source's share. The result does not depend on how the input is partitioned.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.batches import Batches, slice_by_text_size
from feedpulse.llm.dataflow import join_lookup, stored
from feedpulse.llm.ragged import Ragged, expand_row_indices, run_start_mask
from feedpulse.llm.round_robin import WeightedRoundRobin
from feedpulse.llm.tables import read_corpus
from feedpulse.llm.tokens import ENCODE_BATCH_BYTES, BatchEncoder, broadcast_tokenizer
from feedpulse.operators.ordered import with_running_totals
from feedpulse.sources.tables import Tables

_PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)
_BLOCK_KEY = ["queue", "block"]
_TURN_COLUMNS = ["group", *_BLOCK_KEY, "begin", "length", "cycle"]
_BLOCKS_PER_TASK = 16
# Weight for a share of 0: too small to schedule a token until all other sources are exhausted.
_MIN_WEIGHT = 1e-30


@dataclass(frozen=True)
class PackingConfig:
    """Tokenization and source-mixing settings for sequence packing.

    ``targets`` maps sources to their share of each window. The remainder is split among the other
    sources in proportion to their token counts, so by default every window mirrors the corpus. When
    a source is exhausted the others take over, those with a share of 0 last. No data is dropped.

    Every source, including null, has its own queue and deficit counter. A source whose share of a
    window is below ``least_turn`` tokens (default: 1/512 of the window) accumulates its deficit over
    several windows. Larger values keep longer spans of text contiguous but converge on the target
    mixture more slowly. ``tokens_per_block`` only sets the size of a unit of work.
    """

    window: int = 4096
    tokenizer: str = "word_bpe_49k.json"
    end_id: int = 2
    targets: Mapping[str, float] = field(default_factory=dict)
    least_turn: int | None = None
    tokens_per_block: int = 1 << 20

    def __post_init__(self) -> None:
        shares = self.targets.values()
        if (
            self.window < 1
            or min(shares, default=0) < 0
            or math.fsum(shares) > 1 + 1e-9
        ):
            raise ValueError("the window must be positive, and targets be shares of 1")


def packed_pieces(spark: SparkSession, tables: Tables) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return the location of every document piece."""
    return build_manifest(pack_documents(read_corpus(spark, tables)))


def pack_documents(
    docs_df: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``source``, ``start`` and ``length`` within the
    document's ``doc_tokens``, ``sequence_id``, ``offset`` within that sequence, and ``ids`` as
    little-endian 32-bit integers.

    Each document is encoded as its token ids followed by ``end_id``; null or empty text gives only
    ``end_id``. Every row counts as a document, even if its id is null or duplicated. Sequences are
    numbered from 0 and all but the last are full. Texts of any length are split into as many pieces
    as needed. Each queue is ordered by a hash of id and text, and rows that tie are identical.
    Empty input gives empty output, and other columns are ignored.
    """
    encoded_df = stored(_encode_documents(docs_df, config))
    queue_sizes_df = encoded_df.groupBy("queue").agg(F.sum("doc_tokens").alias("size"))
    large_queues_df = stored(
        queue_sizes_df.where(F.col("size") > config.tokens_per_block)
    )
    block_id = F.floor(
        F.col("draw") / 2**53 * F.ceil(F.zeroifnull("size") / config.tokens_per_block)
    )
    queued_df = join_lookup(
        encoded_df, large_queues_df, ["queue"], "left", skewed=True
    ).withColumn("block", block_id)

    def split_documents(batches: Batches) -> Batches:
        for batch in batches:
            is_plan = batch["turns"].is_valid().to_numpy(zero_copy_only=False)
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(is_plan)), len(batch)]
            ):
                if is_plan[start]:
                    runs = _runs(batch["turns"][start].values, config.window)
                    token_offset = 0
                else:
                    yield _split_into_pieces(
                        batch[start:stop], token_offset, runs, config.window
                    )
                    token_offset += batch["doc_tokens"][start:stop].to_numpy().sum()

    # Each block's plan row has a null "draw" sort key, so it sorts just before the block's documents.
    combined_df = queued_df.drop("size", "group").unionByName(
        _plan_blocks(queued_df, config), True
    )
    sorted_df = combined_df.repartition(*_BLOCK_KEY).sortWithinPartitions(
        *_BLOCK_KEY, "draw", "doc_id", "ids"
    )
    return sorted_df.mapInArrow(split_documents, _PIECE_SCHEMA)


def build_manifest(pieces_df: DataFrame) -> DataFrame:
    """Return the pieces with their token ids replaced by a CRC32 checksum."""
    return pieces_df.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "source"),
    )


def assemble_sequences(
    pieces_df: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, ``piece_offsets`` (for attention masks) and ``ids`` per ``sequence_id``.

    A sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length_sql = f"IF(bit_count(n_tokens) = 1, 0, int({window} - n_tokens))"
    padding_sql = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length_sql}))"
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS piece_offsets",
        f"aggregate(pieces.ids, X'', (head, tail) -> head || tail) || {padding_sql} AS ids",
    )


def _encode_documents(docs_df: DataFrame, config: PackingConfig) -> DataFrame:
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, config.tokenizer)

    def encode_partition(batches: Batches) -> Batches:
        encoder = None
        for batch in slice_by_text_size(batches, ENCODE_BATCH_BYTES):
            encoder = encoder or BatchEncoder(tokenizer_broadcast.value)
            encoded = encoder.encode(batch["text"])
            dtype = np.promote_types(encoder.id_type, np.min_scalar_type(config.end_id))
            ids_with_eos = np.insert(
                encoded.values.astype(dtype), encoded.offsets[1:], config.end_id
            )
            token_ids = Ragged.of(ids_with_eos, encoded.sizes + 1)
            columns = [
                batch["doc_id"],
                batch["source"],
                token_ids.sizes,
                token_ids.to_binary(),
            ]
            yield pa.record_batch(columns, ["doc_id", "source", "doc_tokens", "ids"])

    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "string(source) AS source", "text"
    )
    schema = "doc_id bigint, source string, doc_tokens bigint, ids binary"
    target_sources = F.lit(list(config.targets)).cast("array<string>")
    return texts_df.mapInArrow(encode_partition, schema).withColumns(
        {
            "queue": F.xxhash64("source"),
            "group": F.zeroifnull(F.array_position(target_sources, F.col("source"))),
            "draw": F.shiftrightunsigned(F.xxhash64("doc_id", "ids"), 11),
        }
    )


def _build_round_robin(
    blocks_df: DataFrame, config: PackingConfig
) -> WeightedRoundRobin:
    """Build the scheduler, with one group per source in ``targets`` (from 1) and the rest in group 0."""
    tokens_by_group = dict(blocks_df.groupBy("group").agg(F.sum("tokens")).collect())
    shares = [1 - math.fsum(config.targets.values()), *config.targets.values()]
    totals = np.array(
        [tokens_by_group.get(group, 0) for group in range(len(shares))], np.int64
    )
    weights = np.maximum(np.where(totals > 0, shares, 0), _MIN_WEIGHT)
    return WeightedRoundRobin(
        totals, weights, config.window, config.least_turn or config.window // 512
    )


def _plan_blocks(queued_df: DataFrame, config: PackingConfig) -> DataFrame:
    """Schedule each block's ``turns``: block offset ``begin``, ``length`` and global offset ``place``."""
    block_sizes_df = queued_df.groupBy(*_BLOCK_KEY).agg(
        F.sum("doc_tokens").alias("tokens"), F.min("group").alias("group")
    )
    sum_cols = {"stop": F.col("tokens")}
    block_id = F.col("block")
    blocks_df = with_running_totals(
        block_sizes_df, ["queue"], [block_id], sum_cols, split=False, block=block_id
    )
    scheduler = _build_round_robin(blocks_df := stored(blocks_df), config)

    def schedule_turns(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            token_positions = np.arange(row["stop"] - row["tokens"], row["stop"])
            cycles = scheduler.cycles(
                row["group"], row["stop_total"], token_positions, row["queue"]
            )
            turn_starts = np.flatnonzero(run_start_mask(cycles))
            key_columns = (
                np.full(len(turn_starts), row[name]) for name in ("group", *_BLOCK_KEY)
            )
            lengths = np.diff(turn_starts, append=len(token_positions))
            yield pa.record_batch(
                [*key_columns, turn_starts, lengths, cycles[turn_starts]], _TURN_COLUMNS
            )

    tokens_per_task = _BLOCKS_PER_TASK * config.tokens_per_block
    total_tokens = int(scheduler.totals.sum())
    parallelism = queued_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = blocks_df.repartition(
        max(parallelism, total_tokens // tokens_per_task), *_BLOCK_KEY
    )
    turns_df = stored(
        repartitioned_df.mapInArrow(
            schedule_turns, ", ".join(f"{name} bigint" for name in _TURN_COLUMNS)
        )
    )
    # Deficits leave a cycle slightly short of a full window. Queues without a target fill the gap.
    order_cols = ["cycle", "group", *_BLOCK_KEY, "begin"]
    sum_cols = {"end": F.col("length")}
    num_partitions = int(
        queued_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tokens_per_range = min(
        tokens_per_task, total_tokens // (_BLOCKS_PER_TASK * num_partitions) + 1
    )
    range_id = F.floor(F.col("cycle") * config.window / tokens_per_range)
    turn_offsets_df = with_running_totals(
        turns_df, [], order_cols, sum_cols, split=True, block=range_id
    )
    collect_turns_sql = "sort_array(collect_list(struct(begin, length, end - length AS place))) AS turns"
    return turn_offsets_df.groupBy(*_BLOCK_KEY).agg(F.expr(collect_turns_sql))


def _runs(turns: pa.StructArray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Split turns into runs at window boundaries and return their block and global start offsets."""
    turn_starts, lengths, global_offsets = (
        column.to_numpy() for column in turns.flatten()
    )
    turn_idx, window_step = expand_row_indices(
        (global_offsets + lengths - 1) // window - global_offsets // window + 1
    )
    run_global_offsets = np.maximum(
        global_offsets[turn_idx],
        (global_offsets[turn_idx] // window + window_step) * window,
    )
    return (
        turn_starts[turn_idx] + run_global_offsets - global_offsets[turn_idx],
        run_global_offsets,
    )


def _split_into_pieces(
    batch: pa.RecordBatch, start: int, runs: tuple[np.ndarray, np.ndarray], window: int
) -> pa.RecordBatch:
    """Split a block's consecutive documents into pieces, beginning at token offset ``start``."""
    (run_starts, run_global_offsets), doc_lengths = runs, batch["doc_tokens"].to_numpy()
    doc_starts = start + np.cumsum(doc_lengths) - doc_lengths
    stop = start + doc_lengths.sum()
    piece_starts = np.union1d(
        run_starts[slice(*np.searchsorted(run_starts, [start, stop]))], doc_starts
    )
    doc_idx = np.searchsorted(doc_starts, piece_starts, side="right") - 1
    run_idx = np.searchsorted(run_starts, piece_starts, side="right") - 1
    sequence_id, offset = np.divmod(
        run_global_offsets[run_idx] + piece_starts - run_starts[run_idx], window
    )

    raw_bytes = Ragged.from_bytes(batch["ids"]).values
    values = raw_bytes.view(f"u{len(raw_bytes) // (stop - start)}").astype("<u4")
    token_ids = Ragged(values, np.append(piece_starts, stop) - start)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "source": batch["source"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": token_ids.sizes,
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": token_ids.to_binary(),
        }
    )
