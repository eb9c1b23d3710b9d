"""Tests for spelling variant grouping against a brute-force reference. All words are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Mapping

import pytest

from feedpulse.llm import spelling_variants
from feedpulse.llm.spelling_variants import (
    SpellingConfig,
    group_variants,
    normalise_spelling,
    extract_word_occurrences,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows


def is_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def reference_grouping(
    counts: Mapping[str | None, int], config: SpellingConfig
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word or "") >= config.least_length and n >= config.least_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit(word, other)] for word in counts
    }
    top_neighbours = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    parents = {
        w: parent
        for w, parent in top_neighbours.items()
        if counts[parent] >= config.dominance * counts[w]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def make_occurrences_df(spark, counts: Mapping[str | None, int]):
    counts_df = make_dataframe(spark, {"word": "string", "n": "int"}, counts.items())
    return counts_df.selectExpr(
        "word", "explode(sequence(1, n)) AS n", "'own' AS form", "0 AS block"
    )


@pytest.mark.parametrize("block_words", [4096, 6])
def test_grouping_matches_brute_force_on_dense_vocabulary(spark, block_words):
    rng = random.Random(12)
    words = ["".join(rng.choices("aab😀\0", k=rng.randrange(7))) for _ in range(900)]
    # These share a long prefix and use more distinct letters than there are letter-count columns.
    words += [f"commonstem{chr(0x4E00 + n % 90)}{'xy'[: n % 3]}" for n in range(200)]
    words += [
        "a" * 3000,
        "a" * 3001,
        "a" * 1500 + "b" + "a" * 1499,
        "b" + "a" * 2999,
        None,
    ]
    counts = {word: rng.choice([1, 1, 2, 2, 3, 6, 9, 27, 81]) for word in words}
    config = SpellingConfig(
        least_length=1, least_count=1, dominance=3, block_words=block_words
    )
    actual = group_variants(make_occurrences_df(spark, counts), config)
    assert collect_sorted_rows(actual) == reference_grouping(counts, config)


def test_grouping_handles_chains_ties_and_thresholds(spark, nothing_fits_a_broadcast):
    chain = {"abcdefg" + "h" * step: 2 * 10**step for step in range(6)}
    tied = {"zzzzzzm": 3, "zzzzzzé": 30, "zzzzzzz": 30, "qqqqqqq": 3, "qqqqqqr": 29}
    unmatched = {"abcdef": 900, "abcdefx": 1, "bacdefg": 50}
    counts = chain | tied | unmatched
    actual = collect_sorted_rows(group_variants(make_occurrences_df(spark, counts)))
    assert actual == reference_grouping(counts, SpellingConfig())
    assert actual[0] == ("abcdefg", "abcdefgh", "abcdefghhhhh", 2, 1, 20)
    assert ("zzzzzzm", "zzzzzzz", "zzzzzzz", 3, 2, 30) in actual
    assert ("qqqqqqq", None, "qqqqqqq", 3, 1, None) in actual


def test_block_size_is_bounded_when_words_share_a_prefix(spark):
    words_df = spark.range(3000).selectExpr(
        "'samestem' || lpad(id * 7, 5, '0') AS word", "2L AS n"
    )
    blocks_df = spelling_variants._blocks(words_df, SpellingConfig(block_words=200))
    sizes = [
        size for _, size in collect_sorted_rows(blocks_df.groupBy("block").count())
    ]
    assert max(sizes) <= 200 and sum(sizes) < 12 * 3000


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCLAIRÉS,Longword9longWORD short ×÷×÷×÷× naïvetéĀnother",
    ]
    rows = [*enumerate(texts), (None, "WithoutId"), (None, "WithoutId")]
    actual = collect_sorted_rows(
        extract_word_occurrences(
            with_conflicting_columns(documents(spark, rows))
        ).select("word")
    )
    singletons = [
        "Ünïcödé",
        "stanbul",
        "separators",
        "a" * 5000,
        "endoftext",
        "ÉclairÉs",
        "×÷×÷×÷×",
    ]
    expected = [*singletons, "naïveté", *["longword", "withoutid"] * 2]
    assert Counter(word for (word,) in actual) == Counter(expected)


@pytest.mark.parametrize("fits_a_broadcast", [True, False])
def test_normalisation_replaces_only_variants_and_preserves_case(
    spark, request, fits_a_broadcast
):
    if not fits_a_broadcast:
        request.getfixturevalue("nothing_fits_a_broadcast")
    # These words are deliberately misspelt.
    corrections = {
        "seperate": "separate",
        "Seperate": "Separate",
        "SEPARTE": "SEPARATE",
    }
    corrections |= {"separte": "separate", "général": "générale"}
    texts = [
        "seperate,Seperate\n😀SEPARTE inseperate 9separte",
        " général ",
        "separate " * 900,
    ]
    texts += ["générale. " * 30_000 + "général", *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (0, texts[1]), *[(None, texts[0])] * 30]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS pattern", "0 AS fixes"
    )

    def apply_corrections(text: str | None) -> tuple:
        parts = re.split("([A-Za-zÀ-ÿ]+)", text or "")
        corrected = "".join(corrections.get(part, part) for part in parts)
        return text and corrected, sum(part in corrections for part in parts)

    actual = normalise_spelling(
        docs_df, group_variants(extract_word_occurrences(docs_df))
    )
    actual = collect_sorted_rows(actual.select("document.doc_id", "text", "n_respelt"))
    assert Counter(actual) == Counter(
        (doc_id, *apply_corrections(text)) for doc_id, text in rows
    )


def test_empty_input_returns_empty_output(spark):
    groups_df = group_variants(
        extract_word_occurrences(empty_df := documents(spark, []))
    )
    assert groups_df.isEmpty() and normalise_spelling(empty_df, groups_df).isEmpty()
