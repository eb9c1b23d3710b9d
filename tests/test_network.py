"""Compare the iterative graph queries with single-machine reference algorithms."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from feedpulse.plans import network
from tests.support import (
    at,
    feed_row,
    message_row,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def load_contact_graph(input_dir: str) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for edge in collect_sorted_rows(
        run_sql("SELECT user_id, receiver_id FROM message_actions", input_dir)
    ):
        for user_id in set(edge) - {None}:
            adjacency[user_id] |= set(edge) - {None, user_id}
    return adjacency


def test_connected_components_match_breadth_first_search(spark, tables):
    adjacency = load_contact_graph(tables)
    expected = {}
    for root in sorted(adjacency):
        if root in expected:
            continue
        component, frontier = set(), {root}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(adjacency[user_id] for user_id in frontier)) - component
            )
        expected |= {user_id: (user_id, root, len(component)) for user_id in component}
    assert collect_sorted_rows(network.messenger_components(spark, tables)) == sorted(
        expected.values()
    )


def test_long_chain_is_one_connected_component(spark, tmp_path):
    chain = random.Random(1).sample(range(1, 401), 400)
    messages = [message_row(*edge) for edge in pairwise(chain)]
    components_df = network.messenger_components(
        spark, write_tables(tmp_path, message_actions=messages)
    )
    assert collect_sorted_rows(components_df) == [(n, 1, 400) for n in sorted(chain)]


def test_core_numbers_match_k_core_peeling(spark, tables):
    adjacency = load_contact_graph(tables)
    remaining, k, expected = (
        {user_id for user_id in adjacency if adjacency[user_id]},
        1,
        [],
    )
    while remaining:
        low_degree_users = {
            user_id for user_id in remaining if len(adjacency[user_id] & remaining) <= k
        }
        expected += [
            (user_id, len(adjacency[user_id]), k) for user_id in low_degree_users
        ]
        remaining -= low_degree_users
        k += not low_degree_users
    assert collect_sorted_rows(network.messenger_cores(spark, tables)) == sorted(
        expected
    )


def assert_scores_match_stationary_distribution(spark, input_dir: str) -> None:
    edges_sql = (
        "SELECT user_id, receiver_id FROM message_actions WHERE user_id != receiver_id"
    )
    edges = np.array(
        collect_sorted_rows(run_sql(edges_sql, input_dir)), dtype=np.int64
    ).reshape(-1, 2)
    user_ids, edge_index = np.unique(edges, return_inverse=True)
    num_nodes = max(len(user_ids), 1)
    out_degree = np.bincount(edge_index[:, 0], minlength=num_nodes)
    ranks = np.full(num_nodes, 1 / num_nodes)
    for _ in range(300):
        contribs = 0.85 * np.bincount(
            edge_index[:, 1],
            ranks[edge_index[:, 0]] / out_degree[edge_index[:, 0]],
            num_nodes,
        )
        ranks = contribs + (1 - contribs.sum()) / num_nodes
    scores = dict(collect_sorted_rows(network.messenger_influence(spark, input_dir)))
    assert scores == pytest.approx(
        dict(zip(user_ids.tolist(), ranks, strict=False)), rel=0.005
    )
    assert sum(scores.values()) == pytest.approx(1 if scores else 0)


def test_influence_matches_reference_pagerank(spark, tables):
    assert_scores_match_stationary_distribution(spark, tables)


def test_influence_converges_on_long_chain_downstream_of_hub(spark, tmp_path):
    edges = [(sender, 0) for sender in range(100, 600)] + [
        *pairwise(range(30)),
        (29, 27),
    ]
    input_dir = write_tables(
        tmp_path, message_actions=[message_row(*edge) for edge in edges]
    )
    assert_scores_match_stationary_distribution(spark, input_dir)


def test_word_of_mouth_matches_reference_temporal_reachability(spark, tables):
    seeds_sql = """SELECT user_id, min(time) AS start FROM feed_actions
             WHERE source = 'ads' AND user_id IS NOT NULL
             GROUP BY 1 HAVING start::DATE = '2024-01-05'"""
    seeds = dict(collect_sorted_rows(run_sql(seeds_sql, tables)))
    reached_at = dict(seeds)
    messages_sql = "SELECT time, user_id, receiver_id FROM message_actions WHERE COLUMNS(*) IS NOT NULL"
    for time, sender, receiver in collect_sorted_rows(run_sql(messages_sql, tables)):
        if reached_at.get(sender, time) < time:
            reached_at[receiver] = min(time, reached_at.get(receiver, time))
    expected = sorted(
        (user_id, time, user_id in seeds) for user_id, time in reached_at.items()
    )
    assert (
        collect_sorted_rows(network.campaign_word_of_mouth(spark, tables)) == expected
    )


def test_k_core_converges_on_long_chains_without_one_iteration_per_edge(
    spark, tmp_path
):
    path_edges = [*pairwise(range(1001))]
    cycle_edges = [*pairwise([0, *range(2000, 2200), 0])]
    # Interior nodes of this ladder graph have degree 3, but peeling from its ends leaves no 3-core.
    ladder_edges = [(n, n + 2) for n in range(3000, 3198)] + [
        (n, n + 1) for n in range(3000, 3200, 2)
    ]
    messages = [message_row(*edge) for edge in path_edges + cycle_edges + ladder_edges]
    cores_df = network.messenger_cores(
        spark, write_tables(tmp_path, message_actions=messages)
    )
    core_numbers = {user_id: core for user_id, _, core in collect_sorted_rows(cores_df)}
    assert core_numbers == {
        user_id: 1 if 1 <= user_id <= 1000 else 2
        for row in messages
        for user_id in row[:2]
    }


def test_word_of_mouth_finds_earliest_arrival_via_longer_path(spark, tmp_path):
    start = at("05 10:00")
    minute = timedelta(minutes=1)
    temporal_edges = [
        *((n, n + 1, n + 1) for n in range(10)),
        (0, 10, 50),
        (10, 11, 20),
        (11, 12, 20),
    ]
    input_dir = write_tables(
        tmp_path,
        feed_actions=[feed_row(0, start)],
        message_actions=[
            message_row(src, dst, start + offset * minute)
            for src, dst, offset in temporal_edges
        ],
    )
    expected = [(n, start + n * minute, n == 0) for n in range(11)] + [
        (11, at("05 10:20"), False)
    ]
    assert (
        collect_sorted_rows(network.campaign_word_of_mouth(spark, input_dir))
        == expected
    )
