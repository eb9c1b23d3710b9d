"""Tests that incremental token counts match a full re-encoding of the edited text."""

import random

import pytest
from pyspark.sql import functions as F

from feedpulse.llm.dataflow import stored
from feedpulse.llm.pseudonyms import trial_pseudonyms
from feedpulse.llm.tables import read_corpus
from feedpulse.llm.token_counts import (
    TokenCountConfig,
    apply_edits,
    count_tokens,
    tokens_after_pseudonyms,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_text,
    load_tokenizer,
    prose,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows

EDIT_COLUMNS = {
    "doc_id": "bigint",
    "start": "bigint",
    "length": "int",
    "replacement": "string",
}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_stay_exact_across_batches_of_random_edits(spark, name):
    rng = random.Random(13)
    tokenizer = load_tokenizer(name)
    config = TokenCountConfig(name, leaf_words=2)
    fragments = [
        "the",
        "ing",
        " ",
        " ",
        "  ",
        "\n",
        "'s",
        "'",
        "é",
        "😀",
        "\xa0",
        "12",
        ".",
        "\u0301",
    ]

    def generate_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(80) for _ in range(250))])
    )
    trees_df = count_tokens(
        with_conflicting_columns(documents(spark, texts.items(), 1)), counting=config
    )
    for _ in range(3):
        edits = []
        for doc_id, text in texts.items():
            text = text or ""
            offsets = sorted(
                {rng.randint(0, len(text)) for _ in range(4)}, reverse=True
            )
            for start, limit in zip(offsets, [len(text), *offsets]):
                length = min(rng.choice([0, 0, 1, 2, 50]), limit - start)
                edits.append(
                    (doc_id, start, length, generate_text(rng.choice([1, 2, 30])))
                )
                text = text[:start] + edits[-1][3] + text[start + length :]
            texts[doc_id] = text
        trees_df = stored(
            apply_edits(trees_df, make_dataframe(spark, EDIT_COLUMNS, edits), config)
        )
        expected = [
            (n, text, len(encode_text(tokenizer, text))) for n, text in texts.items()
        ]
        assert (
            collect_sorted_rows(trees_df.select("doc_id", "text", "n_tokens"))
            == expected
        )


def test_handles_edge_case_edits_and_reencodes_long_text_incrementally(spark):
    long_text = prose(random.Random(14), 50_000)
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (2, None),
        (3, None),
        (None, "no id"),
        (4, long_text),
    ]
    edits = [
        (1, -3, 4, "X"),
        (1, 2, 2, None),
        (1, 3, 2, "Y"),
        *[(1, 99, None, "!")] * 2,
    ]
    edits += [(2, 0, 0, "new"), (3, None, 1, "x"), (None, 0, 1, "x"), (9, 0, 1, "x")]
    edits += [(4, 9999, 3, " ")]
    counts_df = count_tokens(
        documents(spark, rows), make_dataframe(spark, EDIT_COLUMNS, edits)
    )
    *short_rows, long_row = collect_sorted_rows(
        counts_df.select("doc_id", "text", "n_tokens", "chars_reencoded")
    )
    assert [row[1] for row in short_rows] == ["no id", "XbYf!", "XbYf!", "new", None]
    assert (
        long_row[2]
        == len(encode_text(load_tokenizer("byte_bpe_50k.json"), long_row[1]))
        and long_row[3] < 500
    )


def test_apply_edits_raises_on_stale_tree(spark):
    trees_df = count_tokens(documents(spark, [(1, "some text")])).withColumn(
        "text", F.lit("other")
    )
    with pytest.raises(Exception, match="changed without its tree"):
        apply_edits(trees_df, None).collect()


def test_edits_apply_per_row_with_duplicate_or_null_ids(spark):
    # The email address is fictitious.
    pii_text = "write to someone@example.org"
    clean_text = "a clean text that shares the id"
    docs_df = documents(spark, [(1, pii_text), (1, clean_text), (None, pii_text)])
    null_id_row, *rows_with_id = collect_sorted_rows(
        tokens_after_pseudonyms(spark, {"documents": docs_df})
    )
    assert null_id_row[3] == 1 and set(rows_with_id) == {
        (1, *null_id_row[1:]),
        (1, 7, 7, 0, 0),
    }


def test_sample_corpus_counts_match_before_and_after_pseudonymisation(spark, sample):
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    before, after = (
        [
            len(encode_text(tokenizer, text))
            for _, text in collect_sorted_rows(docs_df.select("doc_id", "text"))
        ]
        for docs_df in (read_corpus(spark, sample), trial_pseudonyms(spark, sample))
    )
    actual = collect_sorted_rows(tokens_after_pseudonyms(spark, sample))
    assert before != after and [row[1:3] for row in actual] == list(
        zip(before, after, strict=True)
    )
