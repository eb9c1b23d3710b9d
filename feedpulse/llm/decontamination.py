"""Benchmark decontamination using MinHash containment search followed by exact verification.

Containment is the fraction of an item's shingles that appear in a document. The Jaccard similarity
of a short item and a long document is too low for their sketches to collide, so only the items are
sketched, and their bottom-k MinHash samples are looked up among all of a document's shingles.

Items are partitioned by size, in powers of two. Each partition keeps a few more samples than the
number of missing shingles allowed for its largest item. An item is a candidate only if the number
of its samples missing from a document is within its own allowance, so there are no false negatives.

The corpus is scanned once and never shuffled. A bounded-size Bloom filter keeps only the shingles
that may occur in the benchmark, and all later steps operate on those.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.batches import Batches, slice_by_text_size
from feedpulse.llm.dataflow import join_lookup, stored
from feedpulse.llm.ragged import Ragged
from feedpulse.llm.shingles import to_exact_fraction, shingles, hash_words
from feedpulse.llm.tables import read_corpus
from feedpulse.llm.text_measures import WORD_PATTERN
from feedpulse.sources.tables import Tables

_EXTRA_SAMPLES = 3
_MAX_FILTER_WORDS = 1 << 22
_FILTER_SHIFTS = (32, 38, 44)
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)


@dataclass(frozen=True)
class ContainmentConfig:
    """Shingle size and the minimum fraction of an item's distinct shingles required for a match."""

    shingle_words: int = 5
    threshold: float = 0.8


@dataclass(frozen=True)
class _BloomFilter:
    """Blocked Bloom filter. Each hash sets three bits in one 64-bit word, so lookups read once."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "_BloomFilter":
        size = min(1 << (4 * hashes.count()).bit_length(), _MAX_FILTER_WORDS)
        mask = " | ".join(
            f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in _FILTER_SHIFTS
        )
        grouped = hashes.groupBy(F.expr(f"hash & {size - 1} AS word"))
        word_bits = grouped.agg(F.expr(f"bit_or({mask}) AS bits")).toArrow()
        words = np.zeros(size, np.int64)
        words[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words[hashes & (len(self.words) - 1)]
        candidates = np.flatnonzero(words)
        for shift in _FILTER_SHIFTS:
            candidates = candidates[
                words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        maybe_present = np.zeros(len(hashes), bool)
        maybe_present[candidates] = True
        return maybe_present


def contamination_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report whether each row's own text contains benchmark items, how many, and the best match.

    Ties in containment are broken by the lowest item id.
    """
    docs = read_corpus(spark, tables)
    leaks = _find_row_leaks(
        docs, read_corpus(spark, tables, "benchmark"), ContainmentConfig()
    )
    leak_stats = leaks.groupBy("text_hash").agg(
        F.expr("count(DISTINCT struct(item_id)) AS n_items"),
        F.expr("min(struct(-containment, item_id)).item_id AS item_id"),
        F.max("containment").alias("containment"),
    )
    doc_hashes = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash")
    return join_lookup(
        doc_hashes, stored(leak_stats), ["text_hash"], "left", skewed=True
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    versions: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows of ``docs`` that contain any of the benchmark ``items``, keeping all columns.

    ``versions`` provides additional texts per ``doc_id``. If any of them contains an item, all rows
    with that id are dropped.
    """
    if versions is not None:
        contaminated_ids = stored(
            _find_row_leaks(versions, items, config).select("doc_id").distinct()
        )
        docs = join_lookup(docs, contaminated_ids, ["doc_id"], "left_anti").to(
            docs.schema
        )
    leaks = _find_row_leaks(docs, items, config).selectExpr(
        "xxhash64(doc_id, text_hash) AS row_hash"
    )
    keyed_docs = docs.selectExpr(
        "struct(*) AS document", "xxhash64(bigint(doc_id), xxhash64(text)) AS row_hash"
    )
    clean_docs = join_lookup(
        keyed_docs, stored(leaks.distinct()), ["row_hash"], "left_anti"
    )
    return clean_docs.select("document.*")


def add_line_dedup_variants(items: DataFrame, min_words: int = 8) -> DataFrame:
    """Add the fragments of each item that may survive line deduplication, under the same id.

    Line deduplication removes the inner lines from every leak except the first. Each line of an
    item, and its first and last lines joined, are therefore added if at least ``min_words`` long.
    """
    lines = F.split("text", "\n")
    outer_lines = F.when(
        F.size(lines) > 2, F.concat_ws("\n", lines[0], F.element_at(lines, -1))
    )
    variants = F.filter(
        F.array_append(lines, outer_lines),
        lambda text: F.regexp_count(text, F.expr(WORD_PATTERN)) >= min_words,
    )
    return items.select(
        "item_id", F.explode(F.array_union(F.array("text"), variants)).alias("text")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the exact ``containment``.

    Case and ASCII punctuation are ignored, and shingles are compared by 64-bit hash. An item
    shorter than one shingle must appear in full. Null texts and texts without words never match.
    Null ids are treated as regular ids; duplicate ids get the highest containment. Texts are never
    truncated, the result is empty if either input is empty, and other columns are ignored.
    """
    pairs = _find_row_leaks(docs, items, config).groupBy("doc_id", "item_id")
    return pairs.agg(F.max("containment").alias("containment"))


def _find_row_leaks(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Find the items contained in each row of ``docs``, keyed by ``doc_id`` and ``text_hash``."""
    shingle_sets = stored(_build_item_shingle_sets(items, config.shingle_words))
    index = stored(
        _with_min_hash_samples(
            shingle_sets.drop("item_id").dropDuplicates(["item"]), config.threshold
        )
    )
    candidate_docs = stored(_filter_candidate_docs(docs, index))

    hits = join_lookup(
        candidate_docs.selectExpr("text_hash", "explode(found) AS hash").distinct(),
        index.selectExpr("explode(samples) AS hash", "item", "hits_needed"),
        ["hash"],
        skewed=True,
    )
    hit_counts = hits.groupBy("text_hash", "item", "hits_needed").agg(
        F.count("*").alias("hits")
    )
    candidate_pairs = stored(
        hit_counts.where("hits >= hits_needed").select("text_hash", "item")
    )

    doc_items = join_lookup(candidate_docs, candidate_pairs, ["text_hash"], skewed=True)
    containment = F.expr("size(array_intersect(shingles, found)) / size(shingles)")
    return (
        join_lookup(
            doc_items,
            shingle_sets.select("item", "item_id", "shingles"),
            ["item"],
            skewed=True,
        )
        .withColumn("containment", containment)
        .where(F.col("containment") >= config.threshold)
        .select("doc_id", "text_hash", "item_id", "containment")
    )


def _hash_normalized_words(texts: pa.Array) -> Ragged:
    lowercased = Ragged.from_bytes(pc.utf8_lower(texts))
    normalized = Ragged(
        _PUNCTUATION_TO_SPACE.take(lowercased.values), lowercased.offsets
    )
    return hash_words(normalized.to_binary().view(pa.string()))


def _build_item_shingle_sets(items: DataFrame, width: int) -> DataFrame:
    """Compute each item's sorted ``shingles`` and ``width``; equal sets share an ``item`` key."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            words = _hash_normalized_words(batch["text"])
            batch_sets = shingles(words, width).as_sets()
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "width": np.minimum(words.sizes, width),
                    "shingles": Ragged(
                        batch_sets.values.view(np.int64), batch_sets.offsets
                    ).to_lists(),
                }
            )

    texts = items.selectExpr("bigint(item_id) AS item_id", "text")
    shingle_sets = texts.mapInArrow(
        shingle_batches, "item_id bigint, width bigint, shingles array<bigint>"
    )
    return shingle_sets.where("width > 0").withColumn("item", F.xxhash64("shingles"))


def _with_min_hash_samples(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Add bottom-k MinHash samples, with k chosen per size partition, and the required hit count."""
    miss_ratio = 1 - to_exact_fraction(threshold)

    def max_misses_sql(size_sql: str) -> str:
        return (
            f"bigint({size_sql}) * {miss_ratio.numerator} DIV {miss_ratio.denominator}"
        )

    num_samples_sql = f"{max_misses_sql('partition_size')} + {_EXTRA_SAMPLES}"
    return (
        shingle_sets.withColumn(
            "partition_size", F.expr("pow(2, ceil(log2(size(shingles))))")
        )
        .withColumn("samples", F.expr(f"slice(shingles, 1, int({num_samples_sql}))"))
        .withColumn(
            "hits_needed", F.expr(f"size(samples) - {max_misses_sql('size(shingles)')}")
        )
    )


def _filter_candidate_docs(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Keep rows with enough Bloom filter hits to possibly contain the smallest benchmark item."""
    min_hits_by_width = dict(index.groupBy("width").agg(F.min("hits_needed")).collect())
    bloom = _BloomFilter.of(index.selectExpr("explode(shingles) AS hash"))
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom.words)

    def apply_bloom_filter(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            words = _hash_normalized_words(batch["text"])
            hits = [np.empty((2, 0), np.int64)]
            for width in min_hits_by_width:
                doc_shingles = shingles(words, width)
                hashes = doc_shingles.values.view(np.int64)
                hit_idx = np.flatnonzero(
                    _BloomFilter(bloom_broadcast.value).may_hold(hashes)
                )
                hits.append(
                    [
                        np.searchsorted(doc_shingles.offsets, hit_idx, side="right")
                        - 1,
                        hashes[hit_idx],
                    ]
                )
            hit_rows, hashes = np.unique(np.concatenate(hits, axis=1), axis=1)
            rows, hit_counts = np.unique(hit_rows, return_counts=True)
            matched_hashes = Ragged.of(hashes, hit_counts).to_lists()
            yield batch.drop_columns("text").take(rows).append_column(
                "found", matched_hashes
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    candidates = texts.mapInArrow(
        apply_bloom_filter, "doc_id bigint, text_hash bigint, found array<bigint>"
    )
    return candidates.where(
        F.size("found") >= min(min_hits_by_width.values(), default=1)
    )
