"""Tests that the rule cascade matches full evaluation and orders rules by rejections per cost."""

import random
from collections import Counter

import duckdb
import pytest

from feedpulse.llm.quality_rules import (
    RuleProfile,
    evaluate_rules,
    filter_by_rules,
    profile_rules,
    quality_verdicts,
)
from feedpulse.llm.quality_rules_sql import QUALITY_VERDICTS
from feedpulse.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def assert_verdicts_match_sql(spark, docs_df) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        expected = connection.sql(QUALITY_VERDICTS).to_arrow_table()
    actual = quality_verdicts(spark, {"documents": docs_df}).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    return collect_sorted_rows(actual)


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        *(
            len(words),
            sum(map(len, words)),
            sum(char in "#*$%&|<>" for char in text or ""),
        ),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_verdicts_match_sql_on_edge_case_texts(spark):
    rng = random.Random(10)
    handwritten_text = "a b c d e f\nx <y>\na b c d e f\n \n \nx <y>\r"
    texts = [
        handwritten_text,
        "a a a a a",
        "a a a a a a",
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000, 9),
    ]
    texts += [
        "".join(rng.choices("ab# \n\t", k=rng.randrange(200))) for _ in range(150)
    ]
    verdicts = assert_verdicts_match_sql(spark, documents(spark, enumerate(texts)))
    assert [row[1:7] for row in verdicts] == list(map(plain_counts, texts))
    assert verdicts[0] == (0, 16, 20, 4, 1, 16, True, False)
    assert [row[5] for row in verdicts[1:3]] == [0, 6]


def test_verdicts_match_sql_and_labels_on_sample_corpus(spark, sample):
    verdicts = assert_verdicts_match_sql(spark, read_corpus(spark, sample))
    labels = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample}/labels.parquet").select("doc_id", "quality")
        )
    )
    matches = [
        is_kept == labels[n]
        for n, *_, failed, is_kept in verdicts
        if n in labels and not failed
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_filter_returns_passing_rows_unchanged(spark):
    text = prose(random.Random(11), 60)
    # Synthetic low-quality texts: all uppercase, repeated words, and a symbol after each word.
    bad_texts = [
        text.upper(),
        "".join(2 * f"{word} " for word in text.split()),
        text.replace(" ", "# "),
    ]
    valid_rows = [(1, text), (1, text), (None, text)]
    filtered_df = filter_by_rules(
        with_conflicting_columns(
            documents(spark, [*valid_rows, *enumerate([*bad_texts, None, ""], 2)])
        )
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, valid_rows))
    )


def test_redundant_rule_is_ordered_last():
    outcomes = {
        frozenset("ab"): 50,
        frozenset("c"): 10,
        frozenset("d"): 10,
        frozenset(): 30,
    }
    profile = RuleProfile({"d": 900, "c": 100, "b": 20, "a": 10}, outcomes)
    assert profile.best_order() == ["a", "c", "d", "b"]


def test_profiling_orders_equally_selective_rules_by_cost(spark):
    sample_df = documents(
        spark, [(n, prose(random.Random(n), 3000, 5)) for n in range(10)]
    )
    profile = profile_rules(
        sample_df, {"dear": "{n_repeat_words} > 0", "cheap": "text != ''"}
    )
    assert profile.outcomes == {frozenset({"dear", "cheap"}): 10}
    assert profile.best_order() == ["cheap", "dear"]


def test_rule_evaluation_short_circuits_on_first_rejection(spark, monkeypatch):
    rules = {"trap": "assert_true(text != 'x') IS NOT NULL", "first": "text = 'x'"}
    docs_df = documents(spark, [(1, "x"), (2, "y")])
    monkeypatch.setattr(
        "feedpulse.llm.quality_rules.sample_texts", lambda *_: docs_df.limit(0)
    )
    monkeypatch.setattr(RuleProfile, "best_order", lambda _: ["first", "trap"])
    assert collect_sorted_rows(
        evaluate_rules(docs_df, rules).select("rejected_by")
    ) == [(None,), ("first",)]
    monkeypatch.setattr(RuleProfile, "best_order", lambda _: ["trap", "first"])
    with pytest.raises(Exception, match="is not true"):
        evaluate_rules(docs_df, rules).collect()
