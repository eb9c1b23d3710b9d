"""Conversation trie for finding shared prefixes and measuring the savings from prefix caching.

A prefix is identified by a digest: the sum of its turns' hashes, each keyed by depth. Text is
hashed map-side and never shuffled.

1. Split conversations into blocks of a few turns. ``stem`` is the prefix digest before a block and
   ``tip`` is the digest after it. Identical blocks are merged at all depths in a single pass.
2. A block without siblings is a run of nodes with the same member conversations. Only sibling
   blocks, which share a stem, are exploded into turns and merged again to find where they diverge.
3. Assign each node to its member with the smallest id. Subtree totals are then sums over the
   members of the subtree's root, which takes one more block aggregation instead of a pass per level.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.batches import Batches
from feedpulse.llm.dataflow import join_lookup, stored
from feedpulse.llm.ragged import Ragged, run_start_mask
from feedpulse.operators.ordered import with_running_totals
from feedpulse.operators.skew import HotKeys, apply_with_skew_split

BLOCK_TURNS = 4
NODE = ("conv_id", "depth")

# Conversations that are too long for one task are processed in chunks of 2 ** 14 turns.
_STRETCH_BITS = 14
# A digest consists of two 48-bit hashes, leaving headroom to sum them in 64-bit integers.
_LANES = ("xxhash64(depth, content) >> 16 AS a", "xxhash64(content, depth) >> 16 AS b")
_CONTENT = (
    "left(unhex(sha2(concat(length(ifnull(role, '')), ':', ifnull(role, ''), ifnull(text, '')),"
    " 256)), 16) AS content"
)
_RUN = ("stem", "tip", "turns")
_OVER_MEMBERS = {
    "conv_id": "min",
    "n_convs": "sum",
    "longest": "max",
    "n_leaves": "sum",
    "saved_tokens": "sum",
}
_LAST_DEPTH = "element_at(turns, -1).depth"


@dataclass(frozen=True)
class Trie:
    """Trie ``nodes``, and ``ends`` mapping each conversation (``member_id``) to its terminal node.

    A node is keyed by ``conv_id`` (its smallest member id) and ``depth``. It has ``parent_conv_id``
    (null for the root), ``n_convs`` members and ``n_children``. ``n_leaves`` and ``saved_tokens``
    (UTF-8 bytes of text, counted for all members but one) cover the node and its descendants.

    The other tables are materialized intermediate results used by :func:`map_turns_to_nodes`.
    """

    nodes: DataFrame
    ends: DataFrame
    blocks: DataFrame
    forks: DataFrame
    runs: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
) -> Trie:
    """Build a trie with an empty root from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are compared by role and full text, with nulls treated as empty. They are ordered by
    ``turn``, nulls first, with ties broken by content hash. Duplicate rows count as separate turns,
    and rows with a null ``conv_id`` are dropped. Ids in ``conversations`` are members of the root
    even if they have no turns. If there are no ids, the trie has no nodes. Other columns are
    ignored, and ``block_turns`` affects only performance.
    """
    if block_turns < 1:
        raise ValueError("a block must have at least one turn")
    blocks = stored(_blocks(_hash_turns(turns, conversations), block_turns))
    is_fork = F.expr("min(tip.a) != max(tip.a) OR min(tip.b) != max(tip.b) AS is_fork")
    forks = stored(blocks.groupBy("stem").agg(is_fork).where("is_fork"))

    owner_totals = (
        _runs(blocks, forks)
        .groupBy("conv_id")
        .agg(
            F.expr(f"count_if(longest = {_LAST_DEPTH}) AS n_leaves"),
            F.expr(f"sum({_saved_size_sql('turns')}) AS saved_tokens"),
        )
    )
    blocks_with_totals = join_lookup(
        blocks, stored(owner_totals), ["conv_id"], "left", skewed=True
    )
    runs = stored(_runs(blocks_with_totals, forks))

    last_blocks = blocks.where(f"longest = {_LAST_DEPTH}")
    terminal_digests = last_blocks.selectExpr(
        "conv_id AS member_id", "longest AS depth", "tip"
    )
    terminal_nodes = join_lookup(
        terminal_digests, runs.select("tip", "conv_id"), ["tip"], skewed=True
    )
    return Trie(
        _expand_runs_to_nodes(runs),
        terminal_nodes.select("member_id", *NODE),
        blocks,
        forks,
        runs,
    )


def map_turns_to_nodes(trie: Trie, turns: DataFrame) -> DataFrame:
    """Map the ``turns`` the trie was built from to their nodes. Each row has the input row as the
    struct ``given``, the node's ``conv_id``, ``depth`` and ``n_convs``, and an ``is_repeat`` flag.

    All turns at a node are repeats except the one from the smallest conversation id. Dropping them
    leaves exactly one copy of each shared prefix for storage or training. Rows with a null
    ``conv_id`` are dropped, empty input gives empty output, and column names cannot collide.
    """
    flagged_blocks = join_lookup(trie.blocks, trie.forks, ["stem"], "left", skewed=True)
    conversation_runs = flagged_blocks.selectExpr(
        "conv_id", f"inline({_split_runs_sql()})"
    )
    shared_runs = trie.runs.where("n_convs > 1").selectExpr(
        "tip", "conv_id AS owner", "n_convs"
    )
    matched_runs = join_lookup(conversation_runs, shared_runs, ["tip"], skewed=True)
    node_lookup = matched_runs.selectExpr(
        "conv_id", "explode(turns.depth) AS depth", "owner", "n_convs"
    )
    hashed_turns = turns.where("conv_id IS NOT NULL").selectExpr(
        "struct(*) AS given", "bigint(conv_id) AS conv_id", "turn", _CONTENT
    )
    numbered_turns = apply_with_skew_split(
        hashed_turns, ["conv_id"], lambda df, split: with_depths(df, ["content"], split)
    )
    return join_lookup(numbered_turns, stored(node_lookup), NODE, "left").selectExpr(
        "given",
        "ifnull(owner, conv_id) AS conv_id",
        "depth",
        "ifnull(n_convs, 1) AS n_convs",
        "(owner != given.conv_id) IS TRUE AS is_repeat",
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a checksum for comparing tries. It hashes the sorted,
    comma-separated ids of the conversations ending at the node, or the empty string if none do.
    """
    terminal_nodes = stored(trie.ends)
    hot_keys = HotKeys.measure(terminal_nodes, NODE)
    regular_rows, hot_rows = hot_keys.separate(terminal_nodes)
    member_ids_csv = F.array_join(F.sort_array(F.collect_list("member_id")), ",")
    digests = regular_rows.groupBy(*NODE).agg(
        F.sha2(member_ids_csv, 256).alias("ends_sha256")
    )
    if hot_keys:
        digests = digests.unionByName(_compute_streaming_digests(hot_rows))
    joined = trie.nodes.join(digests, list(NODE), "left")
    return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def with_depths(
    turns: DataFrame, tie_breakers: Sequence[str], split: bool
) -> DataFrame:
    """Add ``depth``, a 1-based row number per conversation, by ``turn`` then ``tie_breakers``.

    With ``split``, no single task sorts an entire conversation.
    """
    sum_exprs = {"depth": F.lit(1)}
    order_by = ["turn", *tie_breakers]
    return _with_conversation_totals(turns, order_by, sum_exprs, split).drop(
        "depth_total"
    )


def _with_conversation_totals(
    df: DataFrame, order_by: list[str], sum_exprs: dict[str, Column], split: bool
) -> DataFrame:
    chunk_id = F.expr(f"coalesce(bigint({order_by[0]}) >> {_STRETCH_BITS}, {-(2**63)})")
    return with_running_totals(
        df, ["conv_id"], order_by, sum_exprs, split=split, block=chunk_id
    )


def _hash_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Compute each turn's ``content`` hash and ``size``, and add a root row per conversation.

    The root row sorts before the conversation's turns.
    """
    size_expr = "ifnull(octet_length(text), 0) AS size"
    hashed_turns = stored(
        turns.selectExpr("bigint(conv_id) AS conv_id", "turn", _CONTENT, size_expr)
    )
    conv_ids = hashed_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id"))
    roots = conv_ids.distinct().selectExpr(
        "conv_id", "NULL AS turn", "X'' AS content", "0 AS size"
    )
    return hashed_turns.union(roots).where("conv_id IS NOT NULL")


def _blocks(hashed_turns: DataFrame, block_turns: int) -> DataFrame:
    """Group turns into one row per conversation and block. The root gets its own block."""

    def build_blocks(df: DataFrame, split: bool) -> DataFrame:
        blocks = (
            with_depths(df, ["content"], split)
            .withColumn("depth", F.col("depth") - 1)
            .selectExpr(
                "*", *_LANES, f"(depth + {block_turns - 1}) DIV {block_turns} AS number"
            )
            .groupBy("conv_id", "number")
            .agg(
                F.expr("sort_array(collect_list(struct(depth, a, b, size))) AS turns"),
                *(F.sum(hash_col).alias(hash_col) for hash_col in "ab"),
            )
        )
        sum_exprs = {
            "tip_a": F.col("a"),
            "tip_b": F.col("b"),
            "length": F.size("turns"),
        }
        return _with_conversation_totals(
            blocks, ["number"], sum_exprs, split
        ).selectExpr(
            "struct(tip_a - a AS a, tip_b - b AS b) AS stem",
            "struct(tip_a AS a, tip_b AS b) AS tip",
            "turns",
            "conv_id",
            "1L AS n_convs",
            "length_total - 1 AS longest",
        )

    return apply_with_skew_split(hashed_turns, ["conv_id"], build_blocks)


def _runs(blocks: DataFrame, forks: DataFrame) -> DataFrame:
    """Return runs of nodes with the same members: one per block, or one per turn after a fork."""
    agg_cols = [name for name in _OVER_MEMBERS if name in blocks.columns]
    agg_exprs = [
        F.expr(f"{_OVER_MEMBERS[name]}({name}) AS {name}") for name in agg_cols
    ]
    flagged_blocks = join_lookup(
        blocks.groupBy(*_RUN).agg(*agg_exprs), forks, ["stem"], "left", skewed=True
    )
    return (
        flagged_blocks.selectExpr(f"inline({_split_runs_sql()})", *agg_cols)
        .groupBy(*_RUN)
        .agg(*agg_exprs)
    )


def _split_runs_sql() -> str:
    """Return SQL for a block's runs: one per turn if ``is_fork``, otherwise the whole block."""

    def prefix_digest_sql(num_turns: str) -> str:
        merge_expr = "(at, next) -> struct(at.a + next.a AS a, at.b + next.b AS b)"
        return f"aggregate(slice(turns, 1, {num_turns}), stem, {merge_expr})"

    per_turn_expr = f"struct({prefix_digest_sql('i')} AS stem, {prefix_digest_sql('i + 1')} AS tip, array(turn) AS turns)"
    whole_block_expr = "array(struct(stem, tip, turns))"
    return f"IF(is_fork, transform(turns, (turn, i) -> {per_turn_expr}), {whole_block_expr})"


def _saved_size_sql(turns_expr: str) -> str:
    return f"(n_convs - 1) * aggregate({turns_expr}, 0L, (total, next) -> total + next.size)"


def _expand_runs_to_nodes(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per node. Only nodes with a child owned by another conversation
    need a lookup; every other node has at most one child, with the same ``conv_id``."""
    branch_points = stored(
        runs.selectExpr(
            "conv_id", "stack(2, tip, false, stem, true) AS (digest, is_child)"
        )
        .groupBy("digest")
        .agg(
            F.expr("min(conv_id) AS parent"),
            F.expr("max(conv_id) AS last_child"),
            F.expr("count_if(is_child) AS children"),
        )
        .where("last_child != parent")
    )

    def add_cumulative_savings(df: DataFrame, split: bool) -> DataFrame:
        run_savings = df.selectExpr(
            "*", f"{_LAST_DEPTH} AS last", f"{_saved_size_sql('turns')} AS own"
        )
        return _with_conversation_totals(
            run_savings, ["last"], {"so_far": F.col("own")}, split
        )

    runs = apply_with_skew_split(runs, ["conv_id"], add_cumulative_savings)
    for join_key, value_col in [("stem", "parent"), ("tip", "children")]:
        lookup = branch_points.selectExpr(f"digest AS {join_key}", value_col)
        runs = join_lookup(runs, lookup, [join_key], "left", skewed=join_key == "stem")
    # Only a node's smallest member can own its ancestors, so subtracting those ancestors' savings
    # from the total over all members gives the subtree total.
    ancestor_savings_expr = f"so_far - own + {_saved_size_sql('slice(turns, 1, at)')}"
    return runs.selectExpr("*", "posexplode(turns.depth) AS (at, depth)").selectExpr(
        *NODE,
        "IF(depth = 0, NULL, IF(at = 0, ifnull(parent, conv_id), conv_id)) AS parent_conv_id",
        "n_convs",
        "IF(depth < last, 1, ifnull(children, int(longest > depth))) AS n_children",
        "n_leaves",
        f"saved_tokens - ({ancestor_savings_expr}) AS saved_tokens",
    )


def _compute_streaming_digests(terminal_nodes: DataFrame) -> DataFrame:
    """Hash each node's ids incrementally. Sorting and serialization run in parallel, but SHA-256
    is sequential, so a single task per node then hashes the chunks in order."""

    def serialize_ids(batches: Batches) -> Batches:
        for batch in batches:
            conv_ids, depths = (batch[name].to_numpy() for name in NODE)
            group_starts = np.flatnonzero(
                run_start_mask(conv_ids) | run_start_mask(depths)
            )
            ids = Ragged(
                batch["member_id"].cast(pa.string()),
                np.append(group_starts, len(batch)),
            )
            yield batch.take(group_starts).append_column(
                "ids", pc.binary_join(ids.to_lists(), ",")
            )

    def hash_chunks(batches: Batches) -> Batches:
        chunks = (row for batch in batches for row in batch.to_pylist())
        for node_key, node_chunks in groupby(chunks, itemgetter(*NODE)):
            hasher = hashlib.sha256(next(node_chunks)["ids"].encode())
            for chunk in node_chunks:
                hasher.update(f",{chunk['ids']}".encode())
            values = (*node_key, hasher.hexdigest())
            yield pa.record_batch([[value] for value in values], [*NODE, "ends_sha256"])

    order_by = [*NODE, "member_id"]
    node_schema = "conv_id bigint, depth bigint"
    return (
        terminal_nodes.select(*order_by)
        .orderBy(*order_by)
        .mapInArrow(serialize_ids, f"{node_schema}, member_id bigint, ids string")
        .repartition(*NODE)
        .sortWithinPartitions(*order_by)
        .mapInArrow(hash_chunks, f"{node_schema}, ends_sha256 string")
    )
