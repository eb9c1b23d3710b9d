"""Test the vectorised helpers against simple reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from feedpulse.llm.batches import slice_by_text_size, align_batches_to_groups
from feedpulse.llm.components import find_connected_components
from feedpulse.llm.dataflow import (
    BROADCAST_BYTES_KEY,
    rebalance_scan,
    join_lookup,
    sample_texts,
    stored,
)
from feedpulse.llm.shingles import build_shingle_sets
from feedpulse.llm.tokens import BatchEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_text,
    load_tokenizer,
    make_shingles,
    to_string_array,
)
from tests.support import make_dataframe, collect_sorted_rows


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate random texts from the characters that are hardest to split correctly."""
    rng = random.Random(1)
    fragments = [
        *"ab A1.|'sé😀\t\n\r\x0b\x85\xa0\u1680\u2003\u2028\u3000\u0301",
        "  ",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashed_shingle_overlap_matches_reference(width):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(60),
        "a" * 4999 + "b",
        "abcdefgh12345678",
        "12345678abcdefgh",
    ]
    hashed = build_shingle_sets(to_string_array(["left out", *texts])[1:], width)
    actual = [set(hashed[i].tolist()) for i in range(len(texts))]
    expected = [make_shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_distinct_segment_encoding_matches_full_text_encoding(name):
    tokenizer = load_tokenizer(name)
    texts = [*EDGE_CASE_TEXTS, *generate_edge_case_texts(3000)]
    actual = BatchEncoder(tokenizer.to_str()).encode(to_string_array(texts))
    for i, text in enumerate(texts):
        assert actual[i].tolist() == encode_text(tokenizer, text), repr(text)


def test_rebatching_preserves_rows_and_does_not_split_groups():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 4]
    batch = pa.record_batch({"key": keys, "text": to_string_array(["xx", None] * 5)})
    slices = [batch[start:stop] for start, stop in pairwise([0, 2, 4, 5, 8, 10])]
    keys_per_batch = [
        aligned["key"].to_pylist() for aligned in align_batches_to_groups(slices, "key")
    ]
    assert sum(keys_per_batch, []) == keys and all(
        a[-1] != b[0] for a, b in pairwise(keys_per_batch)
    )
    assert pa.concat_batches(list(slice_by_text_size(slices, 3))) == batch


@pytest.mark.parametrize("links_per_task", [10_000, 300])
def test_connected_components_are_independent_of_partition_count(spark, links_per_task):
    chain = np.random.default_rng(1).permutation(np.arange(-5, 55)).tolist()
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(500, 1000)),
        (2000, 2000),
    ]
    edges_df = stored(make_dataframe(spark, {"src": "bigint", "dst": "bigint"}, edges))
    expected = [(n, -5) for n in range(-5, 55)] + [(n, 500) for n in range(500, 1001)]
    assert collect_sorted_rows(find_connected_components(edges_df, links_per_task)) == [
        *expected,
        (2000, 2000),
    ]


def test_lookup_is_broadcast_only_within_size_threshold(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES_KEY, "5000")
    for width, is_broadcast in [(10, True), (1000, False)]:
        for template in ("{}", "array(struct(id, {}))", "map(1, array({}))"):
            content = template.format(f"repeat('x', {width})")
            lookup_df = session.range(10).selectExpr("id", f"{content} AS content")
            join_lookup(session.range(20), lookup_df, ["id"]).explain()
            assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize(
    "ids", [range(1000), [None, 7] * 500], ids=["unique", "null or shared"]
)
def test_sample_is_bounded_and_independent_of_partitioning(spark, ids):
    rows = [(doc_id, f"text {n}") for n, doc_id in enumerate(ids)]
    first, second = (
        collect_sorted_rows(sample_texts(documents(spark, rows, n), 50)) for n in (1, 7)
    )
    assert first == second and 30 <= len(first) <= 50


def test_rebalance_scan_only_repartitions_underpartitioned_tables(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, "same again")] * 20]
    )
    single_file_df, multi_file_df, empty_df = map(
        stored, (docs_df.coalesce(1), docs_df.repartition(4), docs_df.limit(0))
    )
    rebalanced_df = rebalance_scan(single_file_df, least_bytes=0)
    assert len(rebalanced_df.inputFiles()) == 8
    assert rebalanced_df.dtypes == single_file_df.dtypes and collect_sorted_rows(
        rebalanced_df
    ) == collect_sorted_rows(single_file_df)
    assert rebalance_scan(single_file_df) is single_file_df
    assert all(
        rebalance_scan(df, least_bytes=0) is df for df in (multi_file_df, empty_df)
    )


def test_rebalance_scan_handles_user_defined_metadata_column(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    single_file_df = stored(
        documents(spark, enumerate(EDGE_CASE_TEXTS), 1).selectExpr(
            "*", "'own' AS _metadata"
        )
    )
    rebalanced_df = rebalance_scan(single_file_df, least_bytes=0)
    assert rebalanced_df is not single_file_df and collect_sorted_rows(
        rebalanced_df
    ) == collect_sorted_rows(single_file_df)
