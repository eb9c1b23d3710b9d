"""Compare the block-wise trie with a turn-by-turn reference, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict
from collections.abc import Mapping

import pytest

from feedpulse.llm import conversation_trie
from feedpulse.llm.conversation_trie import (
    build_trie,
    map_turns_to_nodes,
    with_end_digests,
)
from feedpulse.llm.tables import CORPUS_TABLES
from feedpulse.operators.skew import ROWS_PER_TASK_SETTING
from tests.support import make_dataframe, collect_sorted_rows


def reference_trie(conversations: Mapping[int, list[tuple]]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]] |= {path[: depth + 1]} - {path[:depth]}

    def collect_subtree(node: tuple) -> list[tuple]:
        return [node, *(n for child in children[node] for n in collect_subtree(child))]

    nodes = []
    for node, ids in members.items():
        subtree, end_ids = collect_subtree(node), [
            n for n in ids if len(conversations[n]) == len(node)
        ]
        saved_bytes = sum(
            (len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n
        )
        nodes.append(
            (
                *(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids)),
                *(
                    len(children[node]),
                    sum(not children[n] for n in subtree),
                    saved_bytes,
                ),
                hashlib.sha256(",".join(map(str, end_ids)).encode()).hexdigest(),
            )
        )
    return sorted(nodes)


def make_turns_df(spark, rows: list[tuple]):
    return make_dataframe(spark, CORPUS_TABLES["conversations"], rows)


def make_shuffled_turns_df(spark, conversations: Mapping[int, list[tuple]]):
    rows = [
        (conv_id, 3 * index - 9 if index else None, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    names = ("depth", "content", "size", "stem", "turns", "given", "owner", "n_convs")
    conflicting_cols = (f"'own' AS {name}" for name in names)
    return make_turns_df(spark, [*rows, (None, 0, "user", "lost")]).selectExpr(
        "*", *conflicting_cols
    )


def collect_trie_nodes(
    spark, conversations: Mapping[int, list[tuple]], block_turns: int
) -> list[tuple]:
    turns_df = make_shuffled_turns_df(spark, conversations)
    ids_df = make_dataframe(
        spark, {"conv_id": "bigint"}, [(None,), *((n,) for n in conversations)]
    )
    return collect_sorted_rows(
        with_end_digests(build_trie(turns_df, ids_df, block_turns))
    )


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    """Generate conversations with random shared prefixes. A third are identical; one is long."""
    rng = random.Random(13)
    choices = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("use", "rhi"),
        (None, "é😀"),
        ("", "é😀"),
    ]
    choices += [("user", None), ("user", ""), ("", ""), ("user", "long " * 2000)]
    paths = [[], rng.choices(choices, k=70)]
    for _ in range(120):
        base_path = rng.choice(paths)
        suffix = rng.choices(choices, k=rng.randrange(7))
        paths.append(base_path[: rng.randint(0, len(base_path))] + suffix)
    paths += [paths[9]] * 60
    return dict(
        zip(rng.sample([*range(-20, 900), 2**63 - 1], len(paths)), paths, strict=True)
    )


@pytest.fixture(scope="module")
def unskewed(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, str(10**9))
    return session


@pytest.mark.parametrize("block_turns", [1, 4, 100])
def test_trie_matches_reference_for_any_block_size(
    unskewed, conversations, block_turns
):
    assert collect_trie_nodes(unskewed, conversations, block_turns) == reference_trie(
        conversations
    )


def test_trie_matches_reference_when_long_and_frequent_conversations_are_split(
    spark, conversations, monkeypatch, nothing_fits_a_broadcast
):
    monkeypatch.setattr(conversation_trie, "_STRETCH_BITS", 3)
    assert collect_trie_nodes(spark, conversations, 2) == reference_trie(conversations)


def test_maps_every_turn_to_its_node(spark, conversations, nothing_fits_a_broadcast):
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        for depth, turn in enumerate(turns, start=1):
            members[path[:depth]].append((conv_id, depth, *turn))
    expected = [
        (*turn, node[0][0], len(node), turn is not node[0])
        for node in members.values()
        for turn in node
    ]
    turns_df = make_shuffled_turns_df(spark, conversations)
    mapped_df = map_turns_to_nodes(
        build_trie(turns_df, block_turns=3), turns_df
    ).select(
        "given.conv_id",
        "depth",
        "given.role",
        "given.text",
        "conv_id",
        "n_convs",
        "is_repeat",
    )
    assert collect_sorted_rows(mapped_df) == sorted(expected)


def test_duplicate_rows_count_as_turns_and_ties_break_deterministically(unskewed):
    tied_turns = [
        (0, "user", "a"),
        (0, "user", "b"),
        (1, "user", "c"),
        (1, "user", "c"),
    ]
    rows = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in reversed(tied_turns)
    ]
    trie = build_trie(make_turns_df(unskewed, rows))
    expected_nodes = [(1, depth, 1 if depth else None, 2) for depth in range(5)]
    assert [row[:4] for row in collect_sorted_rows(trie.nodes)] == expected_nodes
    assert collect_sorted_rows(trie.ends) == [(1, 1, 4), (2, 1, 4)]
    deduplicated_df = map_turns_to_nodes(trie, make_turns_df(unskewed, rows)).where(
        "NOT is_repeat"
    )
    assert collect_sorted_rows(deduplicated_df.select("given.*")) == rows[:4]


def test_empty_input_returns_no_nodes(spark):
    trie = build_trie(empty_df := make_turns_df(spark, []))
    assert (
        with_end_digests(trie).isEmpty()
        and map_turns_to_nodes(trie, empty_df).isEmpty()
    )
