"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from feedpulse.llm import near_duplicates
from feedpulse.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from feedpulse.llm.odd_sketch import Sketcher
from feedpulse.llm.ragged import hamming_distances, matrix_to_ragged
from feedpulse.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    meets_jaccard_threshold,
    documents,
    prose,
    make_shingles,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_groups(rows: list[tuple], width: int) -> list[tuple]:
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in rows}
    members = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        is_candidate = (
            5 * len(shingles[a]) >= 4 * len(shingles[b])
            and members[a] is not members[b]
        )
        if is_candidate and meets_jaccard_threshold(shingles[a], shingles[b]):
            merged = members[a] | members[b]
            members |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingles[n]), min(group), n == min(group))
        for n, group in members.items()
    )


def test_sample_corpus_groups_match_brute_force(spark, sample):
    rows = collect_sorted_rows(read_corpus(spark, sample).select("doc_id", "text"))
    assert collect_sorted_rows(
        near_duplicate_groups(spark, sample)
    ) == brute_force_groups(rows, 2)


def test_clusters_chains_and_threshold_ties_match_brute_force(
    spark, nothing_fits_a_broadcast
):
    rng = random.Random(2)
    original = prose(rng, 100)
    long_text = prose(rng, 20_000)
    chain = [prose(rng, 60)]
    for _ in range(30):
        chain.append(mutate_text(rng, chain[-1], 3))
    # The variants lie on both sides of the threshold, so many are linked only through the original.
    variants = [mutate_text(rng, original, rng.randint(1, 7)) for _ in range(150)]
    exactly_at_threshold = ["a b c d e f", "A B C D E", "a b c d"]
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *variants,
        original,
        *exactly_at_threshold,
        *["same again"] * 100,
    ]
    texts += [
        long_text,
        mutate_text(rng, long_text, 900),
        mutate_text(rng, long_text, 1400),
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts, strict=True))
    groups_df = group_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(shingle_words=2, tile_size=16)
    )
    assert collect_sorted_rows(groups_df.drop("n_rows")) == brute_force_groups(rows, 2)


@pytest.fixture
def texts_moved(monkeypatch) -> list[int]:
    """Record the number of texts shuffled to comparison tiles in each pass."""
    original_links = near_duplicates._links
    counts = []

    def count_and_link(texts_df, config):
        counts.append(texts_df.count())
        return original_links(texts_df, config)

    monkeypatch.setattr(near_duplicates, "_links", count_and_link)
    return counts


def test_templated_pages_are_fully_matched_with_bounded_shuffle(spark, texts_moved):
    rng = random.Random(5)
    template = prose(rng, 120)
    texts = [f"{template} {prose(rng, 20)}" for _ in range(2000)]
    rows = list(
        enumerate([*texts, *(mutate_text(rng, text, 1) for text in texts[:50])])
    )
    groups_df = group_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(shingle_words=2)
    )
    assert [row[2] for row in collect_sorted_rows(groups_df)] == [
        *range(2000),
        *range(50),
    ]
    assert sum(texts_moved) < 5 * len(rows)


def test_duplicate_ids_do_not_cause_join_fan_out(spark, texts_moved):
    rng = random.Random(6)
    text = prose(rng, 200)
    rows = [(1, text), *((2, mutate_text(rng, text, 2)) for _ in range(200))]
    assert [
        row[2]
        for row in collect_sorted_rows(group_near_duplicates(documents(spark, rows)))
    ] == [1, 1]
    assert sum(texts_moved) < 300


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rng = random.Random(3)
    text = prose(rng, 200)
    other_text = prose(rng, 200)
    retained_rows = [
        (None, text),
        (1, text),
        (3, other_text),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    duplicate_rows = [
        (2, mutate_text(rng, text, 2)),
        (1, text),
        (3, other_text),
        (7, text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, retained_rows + duplicate_rows))
    )
    expected_df = with_conflicting_columns(documents(spark, retained_rows))
    assert deduplicated_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        deduplicated_df
    ) == collect_sorted_rows(expected_df)


def test_row_kept_for_duplicate_id_is_independent_of_input_order(spark):
    rows = [
        (1, "one text", "en", "a"),
        (1, "one text", "en", "b"),
        (1, "another", None, None),
    ]
    forward, backward = (
        collect_sorted_rows(drop_near_duplicates(documents(spark, ordered_rows, 1)))
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward and len(forward) == 1


def test_odd_sketches_estimate_high_similarities_accurately():
    sketcher = Sketcher()
    rng = np.random.default_rng(4)
    pair_ids = np.arange(300)
    for n_shared, n_unique in [(160, 20), (190, 5)]:
        hashes = rng.integers(
            2**63, size=(len(pair_ids), n_shared + 2 * n_unique), dtype=np.uint64
        )
        sets = matrix_to_ragged(
            np.concatenate([hashes[:, n_unique:], hashes[:, :-n_unique]])
        )
        sketches = sketcher.fold(sketcher.sample(sets))
        estimates = sketcher.similarity(
            hamming_distances(sketches, pair_ids, pair_ids + len(pair_ids))
        )
        true_jaccard = n_shared / (n_shared + 2 * n_unique)
        assert abs(estimates.mean() - true_jaccard) < 0.004
        assert (
            4.3
            < (true_jaccard - sketcher.least_estimate(true_jaccard)) / estimates.std()
            < 5.7
        )
