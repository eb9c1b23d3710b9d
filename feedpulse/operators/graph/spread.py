"""PageRank and temporal reachability for directed graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.graph.journal import DeltaLog
from feedpulse.operators.graph.links import sending_along
from feedpulse.operators.skew import salted_join
from feedpulse.storage import checkpoint, write_scratch_table

# Must be even, so that scores oscillating between two vertices are compared in the same phase.
_ITERATIONS_PER_CONVERGENCE_CHECK = 6

_HOPS_PER_PRUNING = 4


def pagerank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Return each vertex ``id`` with its PageRank ``score``.

    ``edges`` must have a ``weight`` column and no self-loops.

    A random walk jumps from a dangling vertex to any vertex. This scales all scores by the same
    factor, so the iteration drops the dangling mass, avoiding a global sum per step, and normalises
    the scores to sum to 1 at the end. It stops when no score changes by more than the relative
    ``tolerance`` over six iterations; at a damping of 0.85, the remaining error is below that.
    """
    edges = checkpoint(edges)
    vertices = checkpoint(
        edges.selectExpr("stack(2, src, weight, dst, 0L) AS (src, weight)")
        .groupBy("src")
        .agg(F.sum("weight").alias("sent"))
    )
    transitions = salted_join(edges, vertices, ["src"]).selectExpr(
        "src", "dst", "weight / sent AS share"
    )
    # Zero-weight self-loops give every vertex a message and carry its last checked score forward.
    self_loops = vertices.selectExpr("src", "src AS dst", "0D AS share")
    receiver = F.col("dst").alias("id")
    score = (1 - damping + damping * F.expr("sum(share * score)")).alias("score")
    last_checked_score = F.expr("max(IF(src = dst, checked, NULL)) AS checked")
    scores = vertices.selectExpr("src AS id", "1D AS score")
    with sending_along(transitions.unionByName(self_loops)) as send:
        while True:
            scores = scores.selectExpr("id", "score", "score AS checked")
            for _ in range(_ITERATIONS_PER_CONVERGENCE_CHECK):
                scores = send(scores).groupBy(receiver).agg(score, last_checked_score)
            scores = checkpoint(scores)
            if scores.where(
                f"abs(score - checked) > {float(tolerance)}D * score"
            ).isEmpty():
                break
    total = scores.agg(F.sum("score")).scalar()
    return scores.select("id", (F.col("score") / total).alias("score"))


def earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each vertex ``id`` reachable from ``seeds`` with its earliest ``reached_at`` time.

    Seeds have an ``id`` and an initial ``reached_at``. An edge can be traversed at its ``time`` if
    its source was reached strictly earlier. Only vertices whose arrival time just improved send
    messages, and only improvements are stored. Every few hops, edges that can no longer improve an
    arrival time are pruned.
    """
    seeds = frontier = write_scratch_table(seeds.select("id", "reached_at"))
    reached = DeltaLog(seeds, _min_arrival_per_vertex)
    while True:
        with sending_along(edges := write_scratch_table(edges)) as send:
            for _ in range(_HOPS_PER_PRUNING):
                candidates = (
                    send(frontier).where("time > reached_at").select("dst", "time")
                )
                candidates = write_scratch_table(
                    _min_arrival_per_vertex(candidates.toDF("id", "reached_at"))
                )
                known_arrivals = reached.state(candidates).toDF("id", "known_at")
                candidates = candidates.join(known_arrivals, "id", "left")
                improved = candidates.where("known_at IS NULL OR reached_at < known_at")
                if (frontier := reached.add(improved.drop("known_at"))).isEmpty():
                    seed_flags = seeds.selectExpr("id", "true AS is_seed")
                    return (
                        reached.state()
                        .join(seed_flags, "id", "left")
                        .fillna(False, ["is_seed"])
                    )
        later_edges = edges.where(
            F.col("time") > frontier.agg(F.min("reached_at")).scalar()
        )
        edges = salted_join(
            later_edges, reached.state().toDF("dst", "known_at"), ["dst"], "left"
        )
        edges = edges.where("known_at IS NULL OR time < known_at").drop("known_at")


def _min_arrival_per_vertex(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("id").agg(F.expr("min(reached_at) AS reached_at"))
