"""Remove exact and near-duplicate lines across the corpus using an exact set-similarity join.

1. Identical lines are deduplicated, keeping the first occurrence.
2. Corpus-wide token frequencies are counted in a fixed-size hash table to order tokens by rarity.
3. The filters in :mod:`feedpulse.llm.prefix_filter` generate a few earlier candidates per line,
   which are verified against the actual tokens.
4. One match is enough to remove a line, so only unmatched lines with a truncated candidate list
   are joined to their remaining candidates.

This avoids enumerating every pair in a large near-duplicate cluster, without capping or sampling.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.batches import Batches, slice_by_text_size
from feedpulse.llm.dataflow import join_lookup, stored, sum_vectors
from feedpulse.llm.prefix_filter import (
    MATCH_RESULT_SCHEMA,
    LINE_KEY,
    POSTING_BLOCK_SCHEMA,
    PrefixFilter,
    compute_rarity_grades,
)
from feedpulse.llm.ragged import expand_row_indices
from feedpulse.llm.shingles import to_exact_fraction, hash_words
from feedpulse.llm.tables import read_corpus
from feedpulse.llm.text_measures import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    ascii_lower,
    sql_let,
)
from feedpulse.operators.skew import salted_join
from feedpulse.sources.tables import Tables

_DOCUMENT_KEY = ["doc", "variant"]
_MATCH_KEY = tuple(f"match_{name}" for name in LINE_KEY)
# Passing a literal line feed instead of its escape sequence lets the JVM split without a regex.
_SPLIT_LINES_SQL = "split(text, chr(10))"
_POSTING_BATCH_BYTES = 4 << 20
# Spark has no codegen for lambdas, so unroll the comparison for enough words to cover most bitmaps.
_MAX_CODEGEN_WORDS = 4


@dataclass(frozen=True)
class LineDedupConfig:
    """Lines match if their token sets have a Jaccard similarity of at least ``threshold``.

    The other settings only affect performance: tokens are counted in ``2 ** rarity_bits`` hash
    slots, and a task matches about ``entries_per_shard`` postings, or ``block_size`` for one token.
    """

    threshold: float = 0.8
    rarity_bits: int = 22
    entries_per_shard: int = 200_000
    block_size: int = 50_000


def deduplicated_lines(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's text without duplicate lines, plus total and removed line counts."""
    cleaned_df = remove_repeated_lines(
        read_corpus(spark, tables).select("doc_id", "text")
    )
    return cleaned_df.select("document.doc_id", "text", "n_lines", "n_removed")


def drop_repeated_lines(
    docs_df: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    least_words: int = 1,
) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping all columns and recomputing any ``n_chars``.

    Documents that lose lines and end up with fewer than ``least_words`` words are dropped.
    Documents with no lines removed are returned unchanged.
    """
    min_words_pattern = (
        rf"r'\A(?:[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++){{{least_words}}}'"
    )
    cleaned_df = remove_repeated_lines(docs_df, config).where(
        f"n_removed = 0 OR text RLIKE {min_words_pattern}"
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs_df.columns:
        n_chars = F.expr("IF(n_removed = 0, document.n_chars, length(text))")
        document = document.withField("n_chars", n_chars)
    return cleaned_df.select(document.alias("document")).select("document.*")


def remove_repeated_lines(
    docs_df: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each row as a ``document`` struct with cleaned ``text``, ``n_lines`` and ``n_removed``.

    Text is split on line feeds and tokenized on ASCII whitespace, with A-Z lowercased. A line is
    removed if it matches any earlier line (ordered by ``doc_id``, then position), even one that is
    itself removed. Lines without tokens are kept. Null text stays null and has zero lines.

    Rows with the same id and text count as one document and get the same result. Different texts
    with the same id are ordered by text hash, which is also the fallback for a null id. Texts and
    lines are never truncated, empty input gives empty output, and column names cannot collide.
    """
    keyed_df = _with_document_key(docs_df)
    removed_lines_df = _collect_line_numbers(
        _find_duplicate_matches(keyed_df.drop("document"), config)
    )
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), numbers), at -> lines[at])"
    cleaned_text_sql = sql_let(
        "lines", _SPLIT_LINES_SQL, rf"array_join({retained_lines_sql}, '\n')"
    )
    fields_sql = (
        f"IF(numbers IS NULL, text, {cleaned_text_sql}) AS text,"
        f" bigint(coalesce(array_size({_SPLIT_LINES_SQL}), 0)) AS n_lines,"
        " bigint(coalesce(array_size(numbers), 0)) AS n_removed"
    )
    # The inline generator ensures the text is rebuilt once, however often it is used downstream.
    joined_df = join_lookup(keyed_df, removed_lines_df, _DOCUMENT_KEY, "left")
    return joined_df.selectExpr("document", f"inline(array(struct({fields_sql})))")


def find_repeated_lines(
    docs_df: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return one row per duplicate line: its ``doc_id`` and zero-based ``line``, plus the
    ``match_doc_id`` and ``match_line`` of one earlier line that it matches."""
    matches_df = _find_duplicate_matches(
        _with_document_key(docs_df).drop("document"), config
    )
    earliest_df = matches_df.groupBy(*LINE_KEY).agg(
        F.min(F.struct(*_MATCH_KEY)).alias("match")
    )
    return earliest_df.selectExpr(
        "doc AS doc_id", "line", "match.match_doc AS match_doc_id", "match.match_line"
    )


def get_original_texts(cleaned_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the original ``text`` for cleaned documents that had lines removed.

    Ids may not be unique, so one line of the cleaned text must also appear in the original text.
    Rows with a null id are excluded.
    """
    fingerprint_sql = f"struct(octet_length(text) AS bytes, xxhash64(array_max({_SPLIT_LINES_SQL})) AS line) AS marks"
    fingerprints_df = stored(cleaned_df.selectExpr("doc_id", fingerprint_sql))
    shortest_df = stored(
        fingerprints_df.groupBy("doc_id").agg(F.min("marks").alias("remnant"))
    )
    return (
        join_lookup(original_df.select("doc_id", "text"), shortest_df, ["doc_id"])
        .where("octet_length(text) > remnant.bytes")
        .where(f"exists({_SPLIT_LINES_SQL}, line -> xxhash64(line) = remnant.line)")
        .select("doc_id", "text")
    )


def _with_document_key(docs_df: DataFrame) -> DataFrame:
    """Key each row by ``doc`` and ``variant``, where ``variant`` is 0 unless the id is duplicated."""
    keyed_df = docs_df.selectExpr(
        "struct(*) AS document",
        "coalesce(bigint(doc_id), xxhash64(text)) AS doc",
        "text",
    )
    id_counts_df = (
        docs_df.where("doc_id IS NOT NULL")
        .groupBy(F.expr("bigint(doc_id) AS doc"))
        .count()
    )
    joined_df = join_lookup(
        keyed_df, stored(id_counts_df.where("count > 1")), ["doc"], "left"
    )
    return joined_df.selectExpr(
        "* EXCEPT (count)", "IF(count IS NULL, 0, hash(text)) AS variant"
    )


def _collect_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Collect each document's distinct line numbers into a ``numbers`` array."""
    return stored(
        lines_df.groupBy(*_DOCUMENT_KEY).agg(F.collect_set("line").alias("numbers"))
    )


def _alias_as_match_key(prefix: str = "") -> list[str]:
    return [f"{prefix}{name} AS match_{name}" for name in LINE_KEY]


def _find_duplicate_matches(texts_df: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return every duplicate line, paired with at least one earlier line that it matches."""
    threshold = to_exact_fraction(config.threshold)
    lines_df = stored(
        texts_df.selectExpr(
            *_DOCUMENT_KEY, f"posexplode({_SPLIT_LINES_SQL}) AS (line, content)"
        )
        .where(f"content RLIKE {WORD_PATTERN}")
        .selectExpr(
            *LINE_KEY, "xxhash64(content) AS digest", "hash(content) AS checksum"
        )
    )
    exact_duplicates_df = stored(_find_exact_duplicates(lines_df))
    annotated_df = join_lookup(
        texts_df, _collect_line_numbers(exact_duplicates_df), _DOCUMENT_KEY, "left"
    )
    token_counts = _count_tokens(texts_df, config.rarity_bits)
    estimated_postings = (
        int(token_counts.sum() * float(1 - threshold)) + lines_df.count()
    )
    num_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(num_partitions, estimated_postings // config.entries_per_shard)
    filter_results_df = stored(
        _run_prefix_filter(
            annotated_df,
            token_counts,
            PrefixFilter(threshold, num_shards, config.block_size),
        )
    )

    matches_df = _verify_pairs(
        stored(_get_listed_candidates(filter_results_df)), texts_df, config.threshold
    )
    remaining_pairs_df = stored(
        _find_unlisted_candidates(filter_results_df, matches_df, threshold)
    )
    if not remaining_pairs_df.isEmpty():
        matches_df = matches_df.unionByName(
            _verify_pairs(remaining_pairs_df, texts_df, config.threshold)
        )
    return exact_duplicates_df.unionByName(matches_df)


def _find_exact_duplicates(lines_df: DataFrame) -> DataFrame:
    join_keys = ["digest", "checksum"]
    first_occurrences_df = (
        lines_df.groupBy(*join_keys)
        .agg(F.min(F.struct(*LINE_KEY)).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .selectExpr(*join_keys, *_alias_as_match_key("first."))
    )
    is_later = " OR ".join(f"{name} != match_{name}" for name in LINE_KEY)
    return (
        join_lookup(lines_df, stored(first_occurrences_df), join_keys, skewed=True)
        .where(is_later)
        .drop(*join_keys)
    )


def _count_tokens(texts_df: DataFrame, hash_bits: int) -> np.ndarray:
    """Count token occurrences per hash slot. Collisions inflate counts but cause no missed matches."""

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(1 << hash_bits, np.int64)
        for batch in slice_by_text_size(batches):
            hashes = hash_words(batch["text"]).values.view(np.int64)
            np.add.at(counts, hashes & (len(counts) - 1), 1)
        return counts

    return sum_vectors(texts_df.select("text"), count_partition, 1 << hash_bits)


def _run_prefix_filter(
    texts_df: DataFrame, token_counts: np.ndarray, prefix_filter: PrefixFilter
) -> DataFrame:
    """Build and match postings for all lines except those listed in ``numbers``."""
    rarity_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        compute_rarity_grades(token_counts)
    )

    def build_postings(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches, _POSTING_BATCH_BYTES):
            lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
            row_indices, line_numbers = expand_row_indices(
                lines.value_lengths().to_numpy()
            )
            doc_offsets = lines.offsets.take(pc.list_parent_indices(batch["numbers"]))
            keep_mask = np.ones(len(row_indices), bool)
            keep_mask[
                doc_offsets.to_numpy() + batch["numbers"].flatten().to_numpy()
            ] = False
            doc_keys = {
                name: batch[name].to_numpy()[row_indices[keep_mask]]
                for name in _DOCUMENT_KEY
            }
            tokens = hash_words(lines.flatten().filter(keep_mask))
            yield from prefix_filter.post(
                doc_keys | {"line": line_numbers[keep_mask]},
                tokens,
                rarity_broadcast.value,
            )

    def match_shard(posting_blocks: pa.Table) -> pa.Table:
        return prefix_filter.match(posting_blocks)

    shards = texts_df.mapInArrow(build_postings, POSTING_BLOCK_SCHEMA).groupBy(
        "shard", "bits", "is_split"
    )
    return shards.applyInArrow(match_shard, MATCH_RESULT_SCHEMA)


def _get_listed_candidates(filter_results_df: DataFrame) -> DataFrame:
    """Return all candidates from complete lists, and each line's closest from truncated lists."""
    candidates_df = filter_results_df.selectExpr(
        *LINE_KEY, "is_open", "explode(matches) AS match"
    )
    closest_df = candidates_df.groupBy(
        *LINE_KEY, F.expr("IF(is_open, NULL, match)")
    ).agg(F.min("match").alias("closest"))
    return closest_df.selectExpr(*LINE_KEY, *_alias_as_match_key("closest.")).distinct()


def _find_unlisted_candidates(
    filter_results_df: DataFrame, matches_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find all candidates for unmatched lines with truncated lists, applying the same filters."""
    numerator, denominator = threshold.as_integer_ratio()
    join_keys = ["token", "bits"]
    filter_cols = ("size", "reach", "bitmap")
    probes_df = filter_results_df.where("is_open").select(
        *join_keys, *LINE_KEY, *filter_cols
    )
    probes_df = join_lookup(
        probes_df, matches_df.select(*LINE_KEY), LINE_KEY, "left_anti"
    )
    targets_df = filter_results_df.where("is_target").selectExpr(
        *join_keys,
        *_alias_as_match_key(),
        *(f"{name} AS match_{name}" for name in filter_cols),
    )
    distance_sql = "aggregate(zip_with(bitmap, match_bitmap, (a, b) -> bit_count(a ^ b)), 0L, (a, b) -> a + b)"
    leading_distance_sql = " + ".join(
        f"ifnull(bit_count(get(bitmap, {i}) ^ get(match_bitmap, {i})), 0)"
        for i in range(_MAX_CODEGEN_WORDS)
    )
    max_distance_sql = f"(bigint(size) + match_size) * {denominator - numerator} DIV {denominator + numerator}"
    pairs_df = salted_join(targets_df, probes_df, join_keys).where(
        f"""size <= match_reach AND match_size <= reach AND {leading_distance_sql} <= {max_distance_sql}
        AND array({", ".join(_MATCH_KEY)}) < array({", ".join(LINE_KEY)})
        AND (size(bitmap) <= {_MAX_CODEGEN_WORDS} OR {distance_sql} <= {max_distance_sql})"""
    )
    return pairs_df.select(*LINE_KEY, *_MATCH_KEY).distinct()


def _verify_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, threshold: float
) -> DataFrame:
    """Filter the materialized ``pairs_df`` by the exact Jaccard similarity of the lines' tokens."""
    line_keys_df = pairs_df.selectExpr(*LINE_KEY, "true AS is_later").union(
        pairs_df.selectExpr(*_MATCH_KEY, "false")
    )
    required_lines_df = line_keys_df.groupBy(*_DOCUMENT_KEY).agg(
        F.expr("collect_set(struct(line, is_later)) AS wanted")
    )
    extract_lines_sql = sql_let(
        "lines",
        _SPLIT_LINES_SQL,
        "transform(wanted, at -> (at.line, at.is_later, lines[at.line]))",
    )
    contents_df = stored(
        join_lookup(texts_df, stored(required_lines_df), _DOCUMENT_KEY)
        .selectExpr(
            *_DOCUMENT_KEY, f"inline({extract_lines_sql}) AS (line, is_later, content)"
        )
        .distinct()
    )
    earlier_lines_df = contents_df.where("NOT is_later").selectExpr(
        *_alias_as_match_key(), "content AS match_content"
    )
    match_contents_df = join_lookup(pairs_df, earlier_lines_df, _MATCH_KEY, skewed=True)
    pair_contents_df = join_lookup(
        match_contents_df, contents_df.where("is_later"), LINE_KEY
    )
    tokens_sql, match_tokens_sql = (
        f"array_distinct(regexp_extract_all({ascii_lower(name)}, {WORD_PATTERN}, 0))"
        for name in ("content", "match_content")
    )
    jaccard_sql = sql_let(
        "shared", "size(array_intersect(a, b))", "shared / (size(a) + size(b) - shared)"
    )
    similarity = F.expr(
        sql_let("a", tokens_sql, sql_let("b", match_tokens_sql, jaccard_sql))
    )
    return stored(
        pair_contents_df.where(similarity >= threshold).select(*LINE_KEY, *_MATCH_KEY)
    )
