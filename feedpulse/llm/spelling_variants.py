"""Map rare spelling variants to a frequent word at edit distance 1.

Words are blocked by pairs of adjacent lengths and compared by :mod:`feedpulse.llm.letter_grams`.
A single edit leaves half of a word unchanged, so each block is split once by first half and once
by second half. Oversized blocks are split recursively on the remaining half. Blocking loses no
pairs, and the cost stays proportional to the vocabulary size however similar the words are.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.batches import Batches, align_batches_to_groups
from feedpulse.llm.dataflow import join_lookup, stored
from feedpulse.llm.letter_grams import find_single_edit_pairs
from feedpulse.llm.text_measures import ascii_lower, sql_let
from feedpulse.sources.schemas import union_by_name

_BLOCK_MATCHES_SCHEMA = "word string, n_near bigint, form string, form_n bigint"
_NORMALISED_WORD_SQL = f"IF(run RLIKE '[A-Z]', {ascii_lower('run')}, run) AS word"
_TEXT_HASH_KEYS = {"digest": "xxhash64(text)", "checksum": "hash(text)"}


@dataclass(frozen=True)
class SpellingConfig:
    """Spelling normalisation settings. Words are runs of the regex character class ``letters``,
    with at least ``least_length`` code points and ``least_count`` occurrences. A preferred form
    must occur at least ``dominance`` times as often as its variant.

    ``block_words`` affects only performance: blocks with more words are split further.
    """

    letters: str = r"[A-Za-zÀ-ÿ]"
    least_length: int = 7
    least_count: int = 2
    dominance: int = 10
    block_words: int = 4096

    def __post_init__(self) -> None:
        if min(self.least_length, self.least_count, self.dominance - 1) < 1:
            raise ValueError(
                "length and count must be positive, and the dominance at least 2"
            )

    @property
    def pattern(self) -> str:
        """A regex matching a maximal run of at least ``least_length`` letters."""
        return f"{self.letters}{{{self.least_length},}}+"


def extract_word_occurrences(
    docs: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each match of ``config.pattern``, with A-Z lower-cased.

    Texts are never truncated; null or empty texts produce no words. Duplicate rows and rows with
    a null id are included. Other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(config.pattern), 0)
    return docs.select("doc_id", F.explode(matches).alias("run")).selectExpr(
        "doc_id", _NORMALISED_WORD_SQL
    )


def group_variants(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return each distinct ``word`` with its preferred ``form``, ``root``, count ``n``, number of
    neighbours ``n_near`` and the form's count ``form_n``.

    Neighbours differ by one inserted, deleted or substituted code point. A word's form is its most
    frequent neighbour that meets the dominance ratio, with ties broken in code point order. If none
    does, both form columns are null. The root is found by following forms transitively and may be
    the word itself. Null, short and rare words are excluded; there is no maximum word length. Empty
    input produces no rows, and other columns are ignored.
    """
    word_counts = stored(
        occurrences.where(F.length("word") >= config.least_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= config.least_count)
    )

    def match_partition(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, "block"):
            for length in pc.unique(batch["size"]).to_pylist():
                yield _match_words_in_block(
                    batch.filter(pc.equal(batch["size"], length)), length, config
                )

    blocks = _blocks(word_counts, config).repartition("block")
    matches = blocks.sortWithinPartitions("block", F.length("word")).mapInArrow(
        match_partition, _BLOCK_MATCHES_SCHEMA
    )
    word_forms = stored(
        union_by_name([word_counts, matches])
        .groupBy("word")
        .agg(
            F.expr("max(n) AS n"),
            F.expr("coalesce(sum(n_near), 0) AS n_near"),
            F.expr("min(IF(form IS NULL, NULL, struct(-form_n, form))).form AS form"),
            F.expr("max(form_n) AS form_n"),
        )
    )
    with_roots = join_lookup(
        word_forms, _resolve_transitive_roots(word_forms, config), ["word"], "left"
    )
    root = F.coalesce("root", "form", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def normalise_spelling(
    docs: DataFrame, groups: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Replace each variant listed in ``groups`` with its root. Return the original row as the struct
    ``document``, the normalised ``text`` and the replacement count ``n_respelt``.

    Replacements preserve initial or all-caps capitalisation (A-Z only). All other bytes are
    unchanged, regardless of text length, and null texts stay null. Identical texts give identical
    results regardless of id. Empty input produces no rows, and input column names cannot collide.
    """
    join_keys = {name: F.expr(sql) for name, sql in _TEXT_HASH_KEYS.items()}
    keyed_docs = docs.selectExpr("struct(*) AS document", "text").withColumns(
        {**join_keys, "pattern": F.lit(config.pattern)}
    )
    words_sql = "regexp_extract_all(text, pattern, 0)"
    # doc_id is included only to spread the words of a heavily duplicated text across tasks.
    words = keyed_docs.selectExpr(
        "document.doc_id", *join_keys, f"posexplode({words_sql}) AS (at, run)"
    )
    variants = stored(groups.where("word != root").select("word", "root"))
    matches = join_lookup(
        words.selectExpr("*", _NORMALISED_WORD_SQL), variants, ["word"], skewed=True
    )
    replacement_sql = f"struct(2 * at + 1 AS place, false AS is_given, {_case_matched_root_sql()} AS piece)"
    replacements = stored(
        matches.groupBy(*join_keys).agg(
            F.expr(f"collect_set({replacement_sql}) AS fixes")
        )
    )

    # Separators and words alternate. Each replacement sorts just before the word it replaces.
    piece_exprs = (
        f"transform({parts_sql}, (piece, at) -> struct({position_sql} AS place, true AS is_given, piece))"
        for parts_sql, position_sql in [
            ("split(text, pattern)", "2 * at"),
            (words_sql, "2 * at + 1"),
        ]
    )
    deduplicated_sql = (
        "filter(pieces, (own, at) -> NOT own.place <=> get(pieces, at - 1).place)"
    )
    sorted_sql = f"sort_array(concat(fixes, {', '.join(piece_exprs)}))"
    normalised_sql = sql_let(
        "pieces", sorted_sql, f"array_join({deduplicated_sql}.piece, '')"
    )
    return join_lookup(
        keyed_docs, replacements, list(join_keys), "left", skewed=True
    ).selectExpr(
        "document",
        f"IF(fixes IS NULL, text, {normalised_sql}) AS text",
        "bigint(ifnull(array_size(fixes), 0)) AS n_respelt",
    )


def _case_matched_root_sql() -> str:
    upper_sql = f"translate(root, '{ascii_lowercase}', '{ascii_uppercase}')"
    return (
        f"CASE WHEN run = word THEN root WHEN run NOT RLIKE '[a-z]' THEN {upper_sql}"
        f" WHEN run RLIKE '^[A-Z]' THEN left({upper_sql}, 1) || substr(root, 2) ELSE root END"
    )


def _blocks(words: DataFrame, config: SpellingConfig) -> DataFrame:
    """Assign each word to blocks whose ``size`` is its length or one less. Words in a ``block``
    share their first ``start`` and last ``size - stop`` characters."""
    entries = (
        words.selectExpr("*", "explode(array(length(word), length(word) - 1)) AS size")
        .where(F.col("size") >= config.least_length)
        .selectExpr("*", "0 AS start", "size AS stop")
    )
    final_blocks = []
    while True:
        entries = _block_by_word_halves(entries)
        block_counts = entries.where("stop - start > 1").groupBy("block").count()
        oversized_blocks = stored(
            block_counts.where(F.col("count") > config.block_words)
        )
        if oversized_blocks.isEmpty():
            return union_by_name([*final_blocks, entries])
        flagged = join_lookup(entries, oversized_blocks, ["block"], "left", skewed=True)
        final_blocks.append(flagged.where("count IS NULL").drop("count"))
        entries = stored(flagged.where("count IS NOT NULL").drop("count", "block"))


def _block_by_word_halves(entries: DataFrame) -> DataFrame:
    midpoint_sql = "int((start + stop) DIV 2)"
    halves_sql = (
        f"stack(2, start, {midpoint_sql}, {midpoint_sql}, stop) AS (start, stop)"
    )
    block_key_sql = (
        "xxhash64(size, start, left(word, start), right(word, size - stop)) AS block"
    )
    halves = entries.selectExpr("word", "n", "size", halves_sql).where("start < stop")
    return halves.selectExpr("*", block_key_sql)


def _match_words_in_block(
    entries: pa.RecordBatch, length: int, config: SpellingConfig
) -> pa.RecordBatch:
    """Aggregate each matched word's neighbour count and best form per block to avoid shuffling pairs."""
    counts = entries["n"].to_numpy()
    sort_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(sort_order)
    sentinel = len(entries)
    n_near = np.zeros(len(entries), np.int64)
    best_ranks = np.full(len(entries), sentinel)
    for pair in find_single_edit_pairs(entries, length):
        words = np.concatenate(pair)
        neighbours = np.concatenate(pair[::-1])
        np.add.at(n_near, words, 1)
        is_dominant = counts[neighbours] >= config.dominance * counts[words]
        np.minimum.at(best_ranks, words[is_dominant], ranks[neighbours[is_dominant]])
    matched = np.flatnonzero(n_near)
    forms = entries.take(
        pa.array(
            sort_order[best_ranks[matched] % sentinel],
            mask=best_ranks[matched] == sentinel,
        )
    )
    columns = [
        entries["word"].take(matched),
        n_near[matched],
        forms["word"],
        forms["n"],
    ]
    return pa.record_batch(columns, ["word", "n_near", "form", "form_n"])


def _resolve_transitive_roots(
    word_forms: DataFrame, config: SpellingConfig
) -> DataFrame:
    """Resolve the ``root`` of each ``word`` whose form is itself a variant, using pointer jumping.

    Each hop multiplies the word count by at least the dominance ratio, which bounds the chain
    depth. Each iteration doubles the number of hops an edge spans.
    """
    edges = word_forms.where("form IS NOT NULL").selectExpr(
        "word", "form", "form AS root"
    )
    max_count = word_forms.agg(F.max("form_n")).first()[0] or config.least_count
    max_depth = math.ceil(math.log(max_count / config.least_count, config.dominance))
    for _ in range(max(max_depth - 1, 0).bit_length()):
        targets = edges.selectExpr("root AS word").distinct()
        next_hops = edges.join(targets, "word").selectExpr(
            "word AS root", "root AS further"
        )
        if (next_hops := stored(next_hops)).isEmpty():
            break
        joined = join_lookup(edges, next_hops, ["root"], "left", skewed=True)
        edges = stored(
            joined.selectExpr("word", "form", "coalesce(further, root) AS root")
        )
    return edges.where("root != form").drop("form")
