"""Test rank-order n-gram profiles against a reference implementation and on held-out documents."""

import random
import unicodedata
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedpulse.llm.language_id import (
    identify_languages,
    language_predictions,
    fit_language_profiles,
)
from feedpulse.llm.tables import read_corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_sorted_rows


def build_ngram_profile(texts: list[str | None], size: int) -> dict[str, int]:
    counts = Counter()
    for text in texts:
        normalized_chars = (
            c.lower()[0] if unicodedata.category(c)[0] in "LM" else " "
            for c in text or ""
        )
        for word in "".join(normalized_chars).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
            )
            counts.update(word)
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_scores_match_reference_out_of_place_distance(spark):
    rng, size = random.Random(15), 60
    # Each synthetic language has its own alphabet.
    alphabets = {"aa": "aabbcde  É.", "bb": "bcddeeefß  1", "cc": "где漢字a  "}
    training_rows = [
        (n, "".join(rng.choices(alphabets[lang], k=200)), lang)
        for n, lang in enumerate([*alphabets] * 5)
    ]
    training_rows += [
        training_rows[0],
        (50, None, "aa"),
        (51, "zzz", None),
        (52, "123", "letterless"),
    ]
    profiles = {
        lang: build_ngram_profile(
            [text for _, text, label in training_rows if label == lang], size
        )
        for lang in alphabets
    }
    texts = [*EDGE_CASE_TEXTS, "\u0301", "ab cd " * 100_000]
    texts += [
        "".join(rng.choices(alphabet, k=rng.randrange(90)))
        for alphabet in [*alphabets.values()] * 20
    ]

    expected = []
    for text in texts:
        doc_profile = (
            build_ngram_profile([text], size)
            if any(map(str.isalpha, text or ""))
            else {}
        )
        distances = {
            lang: sum(
                abs(ranks[g] - rank) if g in ranks else size
                for g, rank in doc_profile.items()
            )
            for lang, ranks in profiles.items()
        }
        best_lang = min(distances, key=distances.get)
        score = 1 - distances[best_lang] / len(doc_profile) / size if doc_profile else 0
        expected.append((best_lang if doc_profile else "und", pytest.approx(score)))
    fitted_profiles = fit_language_profiles(
        with_conflicting_columns(documents(spark, training_rows)), size
    )
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, enumerate(texts))), fitted_profiles
    )
    predictions = collect_sorted_rows(
        predictions_df.select("document.doc_id", "lang_pred", "score")
    )
    assert [row[1:] for row in predictions] == expected


def test_classifies_held_out_documents_without_their_labels(spark, sample):
    docs_df = read_corpus(spark, sample)
    true_labels = dict(collect_sorted_rows(docs_df.select("doc_id", "lang")))
    masked_df = docs_df.withColumn(
        "lang", F.expr("IF(crc32(string(doc_id)) % 5 = 0, 'hidden', lang)")
    )
    predictions = collect_sorted_rows(
        language_predictions(spark, {"documents": masked_df})
    )
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for n in true_labels
    ]
    is_correct = [
        lang == true_labels[doc_id]
        for doc_id, held_out, lang, *_ in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) and all(
        0 <= row[3] <= 1 for row in predictions
    )


def test_predicts_undetermined_without_training_data(spark):
    docs_df = documents(spark, [(None, "some text"), (1, "more text")])
    predictions_df = language_predictions(spark, {"documents": docs_df}).select(
        "lang_pred", "score"
    )
    assert collect_sorted_rows(predictions_df) == [("und", 0.0)] * 2
