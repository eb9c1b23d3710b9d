"""Tests for label model accuracy estimation and quality scoring against held-out labels."""

import math
import random
from collections import Counter
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest

from feedpulse.llm.label_model import LabelModel
from feedpulse.llm.quality_classifier import (
    LABELLING_FUNCTIONS,
    QualityScorer,
    quality_scores,
    score,
    train_scorer,
    with_votes,
)
from feedpulse.llm.shingles import hash_strings, mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(16)
    accuracies = np.array([0.97, 0.9, 0.6, 0.55, 0.5, 0.3])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((len(true_labels), 6)) < accuracies, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < [0.6, 0.7, 1, 0.9, 0.9, 0.8]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.shares[1] == pytest.approx(0.7, abs=0.02)
    is_good = true_labels[:, 0] > 0
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert np.mean(model_preds == is_good) > np.mean(majority_preds == is_good) + 0.1


def test_fit_on_vote_counts_matches_reference_expectation_maximisation():
    rng = random.Random(21)
    vote_weights = ([1, 2, 7], [6, 3, 1])
    votes = [rng.choices([-1, 0, 1], vote_weights[n % 3 == 0], k=3) for n in range(90)]
    posteriors = [0.5 if sum(row) == 0 else float(sum(row) > 0) for row in votes]
    for _ in range(200):
        joint = []
        for weights, pseudocounts in [
            ([1 - p for p in posteriors], [2, 1, 0.5]),
            (posteriors, [0.5, 1, 2]),
        ]:
            vote_counts = [list(pseudocounts) for _ in range(3)]
            for row, weight in zip(votes, weights, strict=True):
                for labeller, vote in enumerate(row):
                    vote_counts[labeller][vote + 1] += weight
            vote_probs = [
                [count / sum(counts) for count in counts] for counts in vote_counts
            ]
            likelihoods = [
                [vote_probs[n][vote + 1] for n, vote in enumerate(row)] for row in votes
            ]
            joint.append(
                [(sum(weights) + 1) * math.prod(factors) for factors in likelihoods]
            )
        posteriors = [
            p_good / (p_bad + p_good) for p_bad, p_good in zip(*joint, strict=True)
        ]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.posterior(np.array(votes)) == pytest.approx(posteriors, abs=1e-5)


def reference_labeller_values(text: str) -> dict[str, float | None]:
    """Compute each labelling function's metric in plain Python, without regular expressions."""

    def safe_divide(numerator: int, denominator: float) -> float | None:
        return numerator / denominator if denominator else None

    def count_adjacent_repeats(words: list[str]) -> int:
        return sum(a == b for a, b in pairwise(words))

    def is_capitalised(word: str) -> bool:
        return word[0].isupper() and all(map(str.islower, word.removesuffix(",")[1:]))

    words = split_words(text)
    stripped = (word[:-1] if word[-1] in ".,;:?!" else word for word in words)
    prose_words = [
        word
        for word in stripped
        if word.isalpha() and not any(map(str.isupper, word[1:]))
    ]
    trigrams = zip(words, words[1:], words[2:], strict=False)
    sentence_breaks = sum(
        a[-1] in ".?!" and is_capitalised(b) and c[0].islower() for a, b, c in trigrams
    )
    return {
        "length": len(words),
        "symbols": safe_divide(sum(c in "#*$%&|<>" for c in text), len(words)),
        "letters": safe_divide(sum(category(c)[0] in "LM" for c in text), len(text)),
        "stutter": safe_divide(count_adjacent_repeats(words), len(words)),
        "prose": safe_divide(
            len(prose_words) - count_adjacent_repeats(prose_words), len(words) + 2
        ),
        "sentences": safe_divide(sentence_breaks, len(words) + 1),
        "variety": safe_divide(len(set(prose_words)), (len(words) + 4) ** 0.9),
    }


def reference_vote(name: str, value: float | None) -> int:
    good = LABELLING_FUNCTIONS[name].good
    bad = LABELLING_FUNCTIONS[name].bad
    if value is None:
        return 0
    return (
        (value >= good) - (value <= bad)
        if good > bad
        else (value <= good) - (value >= bad)
    )


def test_votes_match_reference_implementation(spark):
    rng = random.Random(23)
    texts = list(EDGE_CASE_TEXTS)
    # Deliberately apply one type of corruption to each text, at a random rate.
    for corrupt in [
        str.upper,
        str.lower,
        "{}#*".format,
        "{}1234".format,
        lambda _: "same",
    ] * 40:
        words, rate = prose(rng, rng.randint(1, 90)).split(), rng.random()
        texts.append(
            " ".join(corrupt(word) if rng.random() < rate else word for word in words)
        )
    expected = []
    for text in (text or "" for text in texts):
        expected.append(
            (
                text,
                [
                    reference_vote(*metric)
                    for metric in reference_labeller_values(text).items()
                ],
            )
        )
    assert collect_sorted_rows(
        with_votes(documents(spark, enumerate(texts)))
    ) == sorted(expected)
    assert all(
        set(column) == {-1, 0, 1}
        for column in np.array([votes for _, votes in expected]).T
    )


def reference_score(text: str | None, scorer: QualityScorer) -> float:
    """Evaluate the linear model word by word, reusing only the library's two hash functions."""
    words, counts = split_words(text), Counter()
    for prev_word, word in pairwise([None, *words]):
        encoded = word.encode()
        shape = len(encoded).bit_length()
        for flag in (word == prev_word, word.isupper(), word.islower()):
            shape = 2 * shape + flag
        features = np.array(
            [encoded[-1], 512 + shape, 1024 + len(words).bit_length()], np.uint64
        )
        counts.update(
            1024 + hashed % (2**14 - 1024) for hashed in mix64(features).tolist()
        )
        counts[hash_strings(pa.array([word])).item() % 1024] += 1
    total = sum(
        scorer.weights[bucket] * math.sqrt(n / len(words))
        for bucket, n in counts.items()
    )
    return 1 / (1 + math.exp(-total - scorer.intercept)) if words else 0


def test_scores_match_reference_implementation(spark):
    rng = random.Random(24)
    texts = [
        *EDGE_CASE_TEXTS,
        "same same SAME",
        "SAME",
        *(prose(rng, 3**n, 40) for n in range(8)),
    ]
    scorer = QualityScorer(np.random.default_rng(24).normal(0, 0.5, 2**14), 0.3, {})
    scored_df = score(documents(spark, enumerate(texts)).coalesce(1), scorer)
    actual = [
        value
        for _, value in collect_sorted_rows(
            scored_df.select("document.doc_id", "score")
        )
    ]
    assert actual == pytest.approx(
        [reference_score(text, scorer) for text in texts], abs=1e-6
    )


def test_scorer_handles_null_ids_and_logs_reaching_step_limit(spark, caplog):
    rng = random.Random(22)
    good_texts = [prose(rng, 60) for _ in range(150)]
    # These texts are deliberately corrupted.
    bad_texts = [prose(rng, 60).upper().replace(" ", "$$ ") for _ in range(50)]
    docs_df = documents(spark, [(None, text) for text in good_texts + bad_texts])
    accepted_df = score(docs_df, train_scorer(docs_df, most_steps=5)).where(
        "score >= 0.5"
    )
    assert collect_sorted_rows(accepted_df.select("document.text")) == sorted(
        zip(good_texts)
    )
    assert "cut off after 5 steps" in caplog.text


def test_predictions_agree_with_held_out_labels(spark, sample):
    labels = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample}/labels.parquet").select("doc_id", "quality")
        )
    )
    predictions = {
        doc_id: is_kept
        for doc_id, _, is_kept in collect_sorted_rows(quality_scores(spark, sample))
    }
    for label, min_recall in [(1, 0.96), (0, 0.9)]:
        assert (
            np.mean([predictions[n] == label for n in labels if labels[n] == label])
            >= min_recall
        )


def test_scorer_trained_on_sample_generalises_to_unseen_and_edge_case_texts(spark):
    rng = random.Random(17)

    def generate_mixed_texts(count: int) -> list[str]:
        # Every fourth text is deliberately corrupted.
        texts = (prose(rng, rng.randint(40, 200)) for _ in range(count))
        return [
            text if n % 4 else text.upper().replace(" ", "$$ ")
            for n, text in enumerate(texts)
        ]

    training_rows = [
        *enumerate([*generate_mixed_texts(300), *EDGE_CASE_TEXTS]),
        (None, None),
        (0, "again"),
    ]
    scorer = train_scorer(
        with_conflicting_columns(documents(spark, training_rows)), sample_size=100
    )
    texts = [*generate_mixed_texts(20), prose(rng, 100_000), *EDGE_CASE_TEXTS]
    scored_df = score(
        with_conflicting_columns(documents(spark, enumerate(texts))), scorer
    )
    scores = [
        value
        for _, value in collect_sorted_rows(
            scored_df.select("document.doc_id", "score")
        )
    ]
    assert [value > 0.5 for value in scores[:21]] == [n % 4 > 0 for n in range(20)] + [
        True
    ]
    assert scores[21:25] == [0] * 4 and all(0 <= value <= 1 for value in scores)
