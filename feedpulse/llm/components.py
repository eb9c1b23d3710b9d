"""Connected components of a document graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.dataflow import stored
from feedpulse.operators.graph.groups import connected_components

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each vertex of the materialized ``links`` (``src``, ``dst``) as ``doc_id``, with the
    minimum id in its component as ``component_id``.

    Edges are hashed into buckets of about ``edges_per_task``, and one task contracts each bucket
    to star graphs. If there are multiple buckets, distributed contraction then merges the stars.
    """
    num_buckets = max(1, -(-links.count() // edges_per_task))
    bucketed_edges = links.withColumn(
        "share", F.pmod(F.xxhash64("src", "dst"), num_buckets)
    )
    labels = bucketed_edges.groupBy("share").applyInArrow(
        stars, "src bigint, dst bigint"
    )
    if num_buckets > 1:
        labels = connected_components(labels).select("id", "least_id")
    return stored(labels.toDF("doc_id", "component_id"))


def stars(links: pa.Table) -> pa.Table:
    """Return an edge from each vertex in ``links`` to the minimum id in its component.

    Uses union-find: each root is attached to its smallest adjacent root until none are adjacent.
    """
    endpoints = np.stack([links["src"].to_numpy(), links["dst"].to_numpy()])
    vertex_ids, roots = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(vertex_ids))
    while (roots := roots[:, roots[0] != roots[1]]).size:
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots = parents[roots]
    return pa.table({"src": vertex_ids, "dst": vertex_ids[parents]})
