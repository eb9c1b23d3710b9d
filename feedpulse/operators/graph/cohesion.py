"""Triangle counting and k-core decomposition for simple undirected graphs."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.graph.groups import connected_components
from feedpulse.operators.graph.journal import DeltaLog
from feedpulse.operators.graph.links import (
    SendMessages,
    symmetrise_edges,
    sending_along,
)
from feedpulse.operators.skew import HotKeys, salted_join
from feedpulse.storage import checkpoint, write_scratch_table

_ITERATIONS_PER_COMPACTION = 8


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each vertex ``id`` with its ``degree``."""
    return (
        symmetrise_edges(edges)
        .groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("degree"))
    )


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return each vertex ``id`` with its ``degree`` and its exact number of ``triangles``.

    Each edge is oriented towards its higher-degree endpoint, which bounds the out-degree at
    sqrt(2 * edges), even for hubs. Each triangle is then found once, by intersecting the adjacency
    lists of one edge's endpoints. Neighbour pairs are never enumerated.
    """
    edges = checkpoint(edges.select("src", "dst"))
    vertices = checkpoint(compute_degrees(edges))
    hot_keys = HotKeys.measure(symmetrise_edges(edges), ["src"])
    src_degrees = vertices.withColumnRenamed("id", "src")
    reversed_edges = hot_keys.join(edges, src_degrees).selectExpr(
        "dst AS src", "src AS dst", "degree AS dst_degree"
    )
    adjacency = checkpoint(
        hot_keys.join(reversed_edges, src_degrees)
        .selectExpr(
            "*", "degree < dst_degree OR degree = dst_degree AND src < dst AS outward"
        )
        .groupBy(F.expr("IF(outward, src, dst) AS id"))
        .agg(F.expr("sort_array(collect_list(IF(outward, dst, src))) AS targets"))
    )
    triangle_vertices = (
        hot_keys.join(
            adjacency.where("size(targets) > 1").selectExpr(
                "*", "explode(targets) AS src"
            ),
            adjacency.selectExpr("id AS src", "targets AS onward"),
        )
        .selectExpr("id", "src", "explode(array_intersect(targets, onward)) AS third")
        .selectExpr("explode(array(id, src, third)) AS id")
    )
    counts = triangle_vertices.groupBy("id").agg(F.count("*").alias("triangles"))
    return vertices.join(counts, "id", "left").fillna(0, ["triangles"])


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Return each vertex ``id`` with its ``degree`` and its exact ``core`` number.

    Each vertex's estimate starts at its degree and is updated to the largest k such that k of its
    neighbours have an estimate of at least k. Estimates decrease monotonically and converge to the
    core numbers (Montresor, De Pellegrini and Miorandi, 2013). Each vertex tracks a histogram of
    its neighbours' estimates rather than an adjacency list.

    Each iteration sends messages only from vertices whose estimate just decreased, and recomputes
    and stores state only for their neighbours. Decreases are periodically propagated along whole
    chains at once, instead of one edge per iteration.
    """
    symmetric_edges = symmetrise_edges(checkpoint(edges.select("src", "dst")))
    vertices = write_scratch_table(
        symmetric_edges.groupBy(F.expr("src AS id")).agg(F.expr("count(*) AS degree"))
    )
    cores = DeltaLog(vertices.toDF("id", "core"), _min_core_per_vertex)
    with sending_along(symmetric_edges) as send:
        messages = send(vertices).selectExpr(
            "dst AS id", "degree AS level", "1L AS neighbours"
        )
        histograms, affected = (
            DeltaLog(_merge_histograms(messages), _merge_histograms),
            None,
        )
        for iteration in count(1):
            if iteration % _ITERATIONS_PER_COMPACTION:
                estimates = _update_core_estimates(
                    cores.state(affected), histograms.state(affected)
                )
            else:
                estimates = _propagate_along_chains(
                    _update_core_estimates(cores.state(), histograms.state()), send
                )
            decreased = cores.add(
                estimates.where("core < was").select("id", "core", "was")
            )
            if decreased.isEmpty():
                return vertices.join(cores.state(), "id")
            deltas = "stack(2, was, -1L, core, 1L) AS (level, neighbours)"
            affected = histograms.add(
                _merge_histograms(send(decreased).selectExpr("dst AS id", deltas))
            )


def _min_core_per_vertex(entries: DataFrame) -> DataFrame:
    return entries.groupBy("id").agg(F.expr("min(core) AS core"))


def _merge_histograms(entries: DataFrame) -> DataFrame:
    level_counts = entries.groupBy("id", "level").agg(
        F.expr("sum(neighbours) AS neighbours")
    )
    return level_counts.where("neighbours != 0")


def _update_core_estimates(cores: DataFrame, histograms: DataFrame) -> DataFrame:
    """Return each vertex's new ``core`` estimate, previous estimate (``was``) and ``support``.

    ``support`` is the number of neighbours whose estimate is at least ``was``.
    """
    by_level_desc = Window.partitionBy("id").orderBy(F.desc("level"))
    return (
        histograms.join(cores.toDF("id", "was"), "id")
        .withColumn("above", F.sum("neighbours").over(by_level_desc))
        .groupBy("id", "was")
        .agg(
            F.expr("max(least(was, level, above)) AS core"),
            F.expr("sum(IF(level >= was, neighbours, 0)) AS support"),
        )
    )


def _propagate_along_chains(estimates: DataFrame, send: SendMessages) -> DataFrame:
    """Apply cascading decreases that would otherwise take many iterations to propagate.

    A vertex with no surplus support is critical: its estimate decreases as soon as that of a
    neighbour at the same level does. One decrease therefore lowers every vertex in a connected
    component of critical vertices at that level.
    """
    critical = write_scratch_table(estimates.where("support <= was"))
    messages = (
        send(critical.select("id", "was"))
        .where("src < dst")
        .select("src", "dst", "was")
    )
    edges = salted_join(
        messages, critical.selectExpr("id AS dst", "was"), ["dst", "was"]
    )
    members = write_scratch_table(
        critical.join(connected_components(edges), "id", "left")
    )
    decreasing_components = (
        members.where("core < was")
        .selectExpr("least_id", "true AS is_doomed")
        .distinct()
    )
    return salted_join(members, decreasing_components, ["least_id"], "left").selectExpr(
        "id", "was", "IF(is_doomed, least(core, was - 1), core) AS core"
    )
