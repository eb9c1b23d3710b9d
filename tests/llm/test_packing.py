"""Test that sequence packing is lossless and matches the target source mixture."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from feedpulse.llm.packing import (
    PackingConfig,
    build_manifest,
    pack_documents,
    packed_pieces,
    assemble_sequences,
)
from feedpulse.llm.round_robin import WeightedRoundRobin
from feedpulse.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_text,
    load_tokenizer,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def assert_pieces_tile_documents_and_sequences(
    pieces: list[tuple], texts: dict, window: int
):
    tokenizer = load_tokenizer("word_bpe_49k.json")
    token_ids = {
        doc_id: [*encode_text(tokenizer, text), 2] for doc_id, text in texts.items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (
            doc_offsets[doc_id],
            len(token_ids[doc_id]),
        ) and length > 0
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        doc_offsets[doc_id] += length
    for sequence, offset, length in sorted((row[5], row[6], row[2]) for row in pieces):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    n_full, remainder = divmod(doc_offsets.total(), window)
    assert list(sequence_lengths.items()) == list(
        enumerate([window] * n_full + [remainder] * (remainder > 0))
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 4000),
        *(prose(rng, rng.randrange(80)) for _ in range(200)),
    ]
    sources = rng.choices(
        ["web", "books", "code", "rare", None], [10, 5, 5, 1, 1], k=len(texts)
    )
    return [
        (n, text, None, source) for n, (text, source) in enumerate(zip(texts, sources))
    ]


def test_sample_corpus_packs_losslessly_and_windows_match_source_mixture(spark, sample):
    texts = dict(
        collect_sorted_rows(read_corpus(spark, sample).select("doc_id", "text"))
    )
    pieces = collect_sorted_rows(packed_pieces(spark, sample))
    assert_pieces_tile_documents_and_sequences(pieces, texts, 4096)
    source_totals = Counter()
    mixtures = defaultdict(Counter)
    for _, _, length, _, _, sequence, _, source in pieces:
        source_totals[source] += length
        mixtures[sequence][source] += length
    del mixtures[max(mixtures)]
    for source, n_tokens in source_totals.items():
        target = 4096 * n_tokens / source_totals.total()
        assert all(
            abs(mixture[source] - target) <= len(source_totals)
            for mixture in mixtures.values()
        )


def test_packing_meets_targets_regardless_of_block_size_and_partitioning(spark, rows):
    def collect_manifest(num_partitions: int, tokens_per_block: int) -> list[tuple]:
        settings = {"tokens_per_block": tokens_per_block}
        config = PackingConfig(
            window=100, targets={"books": 0.505, "code": 0.25}, **settings
        )
        return collect_sorted_rows(
            build_manifest(
                pack_documents(
                    with_conflicting_columns(documents(spark, rows, num_partitions)),
                    config,
                )
            )
        )

    pieces = collect_manifest(1, 10**6)
    assert pieces == collect_manifest(4, 500)
    assert_pieces_tile_documents_and_sequences(
        pieces, {row[0]: row[1] for row in rows}, 100
    )
    for n_windows in (1, 2, 9, 40):
        for source, tokens_per_window in [("books", 50.5), ("code", 25)]:
            packed_tokens = sum(
                row[2] for row in pieces if row[5] < n_windows and row[7] == source
            )
            assert abs(packed_tokens - n_windows * tokens_per_window) <= 2


def test_sequences_contain_token_ids_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    (cat_id,) = encode_text(load_tokenizer("word_bpe_49k.json"), "cat")
    for copies, last_sequence in [
        (4, [2, cat_id, cat_id, 2]),
        (5, [2, cat_id, cat_id, 2, cat_id, cat_id, 2, 9]),
    ]:
        pieces_df = pack_documents(
            documents(spark, [(None, "cat cat")] * copies), PackingConfig(window=8)
        )
        sequences = [
            np.frombuffer(row[-1], "<u4").tolist()
            for row in collect_sorted_rows(assemble_sequences(pieces_df, 8, 9))
        ]
        assert sequences == [([cat_id, cat_id, 2] * 3)[:8], last_sequence]


def test_closed_form_schedule_matches_round_robin_simulation():
    totals = [1000, 300, 0, 2000]
    weights = [Fraction(n, 64) for n in (13, 21, 1, 30)]
    schedule = WeightedRoundRobin(np.array(totals), np.array(weights, float), 10)
    deficits, scheduled_tokens = [0] * 4, [0] * 4
    cycles = {n: schedule.cycles(n, totals[n], np.arange(totals[n])) for n in (0, 1, 3)}
    for cycle in range(1, 90):
        for queue in (0, 1, 3):
            deficits[queue] += 10 * weights[queue]
            scheduled_tokens[queue] += math.floor(deficits[queue])
            deficits[queue] %= 1
            assert np.count_nonzero(cycles[queue] <= cycle) == scheduled_tokens[queue]


def test_schedule_preserves_queue_order_and_fills_windows_for_any_weights():
    rng = np.random.default_rng(9)
    for _ in range(100):
        totals, window = rng.integers(1, 300, 4), int(rng.integers(1, 40))
        schedule = WeightedRoundRobin(totals, rng.random(4) ** 3 + 1e-3, window)
        cycles = [
            schedule.cycles(n, total, np.arange(total))
            for n, total in enumerate(totals)
        ]
        assert all((np.diff(queue_cycles) >= 0).all() for queue_cycles in cycles)
        scheduled_tokens = np.cumsum(np.bincount(np.concatenate(cycles)))
        deficits = (
            np.minimum(np.arange(len(scheduled_tokens)) * window, totals.sum())
            - scheduled_tokens
        )
        assert (
            deficits.min() >= 0 and deficits.max() < len(totals) and deficits[-1] == 0
        )


def test_mixture_holds_for_500_sources_and_zero_weight_source_is_packed_last(spark):
    rng = random.Random(19)
    rows = [
        (n, prose(rng, rng.choice([5, 60])), None, f"source {n % 500}")
        for n in range(1500)
    ]
    pieces = collect_sorted_rows(
        build_manifest(
            pack_documents(
                documents(spark, rows), PackingConfig(targets={"source 0": 0})
            )
        )
    )
    assert_pieces_tile_documents_and_sequences(
        pieces, {row[0]: row[1] for row in rows}, 4096
    )
    packed_tokens = np.zeros((500, max(row[5] for row in pieces) + 1))
    for _, _, length, _, _, sequence, _, source in pieces:
        packed_tokens[int(source.split()[1]), sequence] += length
    assert (
        packed_tokens[0, :-2].sum() == 0
        and max(pieces, key=lambda row: row[5:7])[7] == "source 0"
    )
    quotas = (
        4096 * packed_tokens[1:].sum(axis=1, keepdims=True) / packed_tokens[1:].sum()
    )
    deficits = quotas * np.arange(1, packed_tokens.shape[1] - 1) - np.cumsum(
        packed_tokens[1:, :-2], axis=1
    )
    assert (np.abs(deficits) <= quotas + 8).all()


def test_larger_round_robin_quantum_reduces_document_fragmentation(spark, rows):
    pieces = collect_sorted_rows(
        build_manifest(
            pack_documents(
                documents(spark, rows), PackingConfig(window=100, least_turn=300)
            )
        )
    )
    assert_pieces_tile_documents_and_sequences(
        pieces, {row[0]: row[1] for row in rows}, 100
    )
    assert np.mean([row[2] for row in pieces if row[4] > 5000]) > 70
