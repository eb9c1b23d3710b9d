"""Tests for exact vector search against a brute-force reference. All vectors are synthetic."""

import math
import random
from itertools import zip_longest

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from feedpulse.llm.segment_bounds import (
    TopKCandidates,
    Vectors,
    iter_candidate_chunks,
    segment_statistics,
)
from feedpulse.llm.vector_search import (
    SearchConfig,
    embedding_neighbours,
    find_top_matches,
)
from feedpulse.llm.vector_search_sql import EMBEDDING_NEIGHBOURS
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows


def make_vectors_df(
    spark, rows: list[tuple], vector_col: str = "vector", kind: pa.DataType = pa.int64()
):
    columns = [[row[0] for row in rows], [row[1] for row in rows]]
    schema = pa.schema({"vec_id": pa.int64(), vector_col: pa.list_(kind)})
    return spark.createDataFrame(pa.table(columns, schema=schema))


def brute_force_search(
    queries: list[tuple], candidates: list[tuple], config: SearchConfig
) -> list[tuple]:
    def drop_nulls(rows: list[tuple]) -> list[tuple]:
        return [row for row in rows if None not in row and None not in row[1]]

    matches = []
    sign = 1 if config.by_distance else -1
    for query_id, query in drop_nulls(queries):
        scored = []
        for vec_id, vector in drop_nulls(candidates):
            pairs = zip_longest(query, vector, fillvalue=0)
            score = sum((a - b) ** 2 if config.by_distance else a * b for a, b in pairs)
            if vec_id != query_id:
                scored.append((sign * max(min(score, 2**63 - 1), 1 - 2**63), vec_id))
        top_k = enumerate(sorted(scored)[: config.count], start=1)
        matches += [
            (query_id, rank, vec_id, sign * cost) for rank, (cost, vec_id) in top_k
        ]
    return sorted(matches)


@pytest.mark.parametrize("by_distance", [False, True])
def test_tiled_search_matches_brute_force(spark, by_distance):
    rng = random.Random(11)
    rows = [(n, [rng.randrange(-3, 4) for _ in range(9)]) for n in range(-50, 250)]
    # A third of the rows share one vector, followed by null, short, long and duplicate edge cases.
    rows += [(n, [3, -3] * 4) for n in range(300, 450)]
    rows += [(None, [9] * 9), (500, None), (501, [9, None]), (502, []), (503, [0] * 9)]
    rows += [
        (504, [200]),
        (505, [1] * 70),
        *rows[:3],
        (rows[3][0], [2] * 9),
        (2**63 - 1, [4] * 9),
    ]
    queries = rows[::7] + rows[-12:]
    config = SearchConfig(count=4, by_distance=by_distance, block_components=70 * 50)
    actual = find_top_matches(
        make_vectors_df(spark, queries),
        with_conflicting_columns(make_vectors_df(spark, rows)),
        config,
    )
    assert collect_sorted_rows(actual) == brute_force_search(queries, rows, config)


@pytest.mark.parametrize("by_distance", [False, True])
def test_scores_are_exact_beyond_double_precision_and_clamped_to_int64(
    spark, by_distance
):
    rows = [(n, [2**30 + n % 7, 2**30 - n % 5, n % 3]) for n in range(400)]
    rows += [(400, [2**63 - 1, 2**63 - 1, 0]), (401, [-(2**63), 0, 0])]
    queries = rows[:2] + rows[-2:]
    config = SearchConfig(count=3, by_distance=by_distance)
    actual = find_top_matches(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), config
    )
    assert collect_sorted_rows(actual) == brute_force_search(queries, rows, config)


def test_quantisation_rounds_down_and_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [0.5, -0.001]),
        (-50, [1.0, 1.0]),
        (7, [0.0, 0.999]),
        (3, [0.001, 0.999]),
    ]
    rows += [(50 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)]
    tables = {"embeddings": make_vectors_df(spark, rows, "embedding", pa.float32())}
    assert collect_sorted_rows(embedding_neighbours(spark, tables)) == [
        *[(-50, 1, 3, 65280), (-50, 2, 7, 65280), (-50, 3, 0, 32512)],
        *[(0, 1, -50, 32512), (0, 2, 3, -255), (0, 3, 7, -255)],
    ]


def test_empty_input_returns_no_rows_and_float_vectors_are_rejected(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        find_top_matches(vectors_df, empty_df).isEmpty()
        and find_top_matches(empty_df, vectors_df).isEmpty()
    )
    with pytest.raises(ValueError, match="integers"):
        find_top_matches(
            make_vectors_df(spark, [(1, [0.5])], kind=pa.float32()), vectors_df
        )


def test_neighbours_match_sql_on_sample_embeddings(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(EMBEDDING_NEIGHBOURS).to_arrow_table()
    actual = embedding_neighbours(spark, sample).toArrow()
    assert actual.schema.types == expected.schema.types and collect_sorted_rows(
        actual
    ) == collect_sorted_rows(expected)


def test_lower_bounds_tighten_monotonically_to_exact_distance():
    left, right = np.random.default_rng(1).integers(-99, 99, (2, 500, 50))
    bounds = [
        (
            (segment_statistics(left, length) - segment_statistics(right, length)) ** 2
        ).sum(axis=1)
        for length in (64, 16, 4, 2, 1)
    ]
    assert (np.diff(bounds, axis=0) > -1e-6).all()
    assert np.allclose(bounds[-1], ((left - right) ** 2).sum(axis=1))


def test_prunes_most_candidate_pairs_for_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-80, 80, (40, 64))[rng.integers(40, size=8000)]
    vectors += rng.integers(-20, 20, vectors.shape)
    table = pa.table({"id": np.arange(len(vectors)), "vector": vectors.tolist()})
    lengths = SearchConfig().segment_lengths
    top_k = TopKCandidates(Vectors.of(table[:100], 64, lengths), 5, by_distance=False)
    n_scored = 0
    for chunk in iter_candidate_chunks(table):
        n_scored += top_k.survivors(candidates := Vectors.of(chunk, 64, lengths)).sum()
        top_k.meet(candidates)
    assert n_scored < 0.06 * 100 * len(table)
    dot_products = vectors[:100] @ vectors.T
    np.fill_diagonal(dot_products, -(10**9))
    assert top_k.merits.tolist() == np.sort(dot_products)[:, :-6:-1].ravel().tolist()
