"""Edge table helpers and message passing for iterative graph algorithms."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from feedpulse.operators.skew import HotKeys

SendMessages = Callable[[DataFrame], DataFrame]


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "* EXCEPT (src, dst)"
    )


@contextmanager
def sending_along(edges: DataFrame) -> Iterator[SendMessages]:
    """Yield ``send(state)``, which joins each edge to the state row whose ``id`` is its ``src``.

    The edges are salted, shuffled and sorted once and then cached, so each iteration shuffles only
    vertex state and messages, and a hub's edges are spread across tasks. ``edges`` should be backed
    by a checkpoint, from which lost cache blocks are recomputed. Checkpoint all results before
    exiting the context.
    """
    hot_keys = HotKeys.measure(edges, ["src"])
    join_keys = hot_keys.join_keys
    cached_edges = (
        hot_keys.scatter(edges)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def send(state: DataFrame) -> DataFrame:
        # Force a sort-merge join so that Spark does not rebroadcast the edges every iteration.
        return cached_edges.join(
            hot_keys.replicate(state.withColumnRenamed("id", "src")).hint("merge"),
            join_keys,
        )

    try:
        # Materialise the cache so that the planner knows how the edges are partitioned.
        cached_edges.count()
        yield send
    finally:
        cached_edges.unpersist()
