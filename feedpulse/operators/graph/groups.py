"""Connected components and community detection for undirected graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.graph.links import symmetrise_edges, sending_along
from feedpulse.operators.skew import HotKeys, salted_join
from feedpulse.storage import checkpoint, write_scratch_table

_ITERATIONS_PER_CHECKPOINT = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex ``id`` with the ``least_id`` and ``size`` of its component.

    A self-loop includes a vertex in the result without connecting it to any other vertex.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every vertex merges into the
    neighbour with the lowest hash, which shrinks each component by a constant factor. The number
    of iterations is logarithmic in the component's size, regardless of its diameter.
    """
    remaining_edges = write_scratch_table(edges.select("src", "dst"))
    contractions = []
    while not contractions or not remaining_edges.isEmpty():
        neighbours = symmetrise_edges(remaining_edges)
        hot_keys = HotKeys.measure(neighbours, ["src"])
        leaders = checkpoint(_select_leaders(neighbours, seed=len(contractions)))
        contractions.append((leaders, hot_keys))
        # Keep the original endpoint as ``via`` so that salting still spreads out merged edges.
        half_contracted = hot_keys.join(remaining_edges, leaders).selectExpr(
            "dst AS src", "leader AS dst", "src AS via"
        )
        remaining_edges = write_scratch_table(
            hot_keys.join(half_contracted, leaders)
            .where("leader != dst")
            .selectExpr("least(leader, dst) AS src", "greatest(leader, dst) AS dst")
            .distinct()
        )

    labels = contractions.pop()[0].withColumnRenamed("leader", "label")
    for leaders, hot_keys in reversed(contractions):
        followers = leaders.selectExpr("src AS follower", "leader AS src")
        labels = hot_keys.join(followers, labels, "left").selectExpr(
            "follower AS src", "coalesce(label, src) AS label"
        )
    return _with_group_stats(checkpoint(labels.withColumnRenamed("src", "id"))).drop(
        "label"
    )


def label_propagation(edges: DataFrame, num_iterations: int) -> DataFrame:
    """Return each vertex ``id`` with its community ``label`` and that community's ``size``.

    In each iteration, all vertices synchronously adopt the label with the highest total ``weight``
    among their neighbours, breaking ties by the smallest label. A vertex also votes for its own
    label with its maximum edge weight, which prevents labels from oscillating between pairs.
    """
    symmetric_edges = symmetrise_edges(checkpoint(edges))
    self_loops = checkpoint(
        symmetric_edges.groupBy("src").agg(
            F.col("src").alias("dst"), F.max("weight").alias("weight")
        )
    )
    labels = self_loops.selectExpr("src AS id", "src AS label")
    with sending_along(symmetric_edges.unionByName(self_loops)) as send:
        for iteration in range(1, num_iterations + 1):
            labels = (
                send(labels)
                .groupBy(F.expr("dst AS id"), "label")
                .agg(F.expr("sum(weight) AS votes"))
                .groupBy("id")
                .agg(F.expr("min(struct(-votes, label)).label AS label"))
            )
            if (
                iteration % _ITERATIONS_PER_CHECKPOINT == 0
                or iteration == num_iterations
            ):
                labels = checkpoint(labels)
    return _with_group_stats(labels).drop("least_id")


def _select_leaders(neighbours: DataFrame, seed: int) -> DataFrame:
    """Select the lowest-hash vertex among each ``src`` and its neighbours as its ``leader``."""
    candidate = f"IF(xxhash64({seed}, dst) < xxhash64({seed}, src), dst, src)"
    return neighbours.groupBy("src").agg(
        F.expr(f"min_by({candidate}, xxhash64({seed}, {candidate})) AS leader")
    )


def _with_group_stats(labels: DataFrame) -> DataFrame:
    stats = labels.groupBy("label").agg(
        F.min("id").alias("least_id"), F.count("*").alias("size")
    )
    return salted_join(labels, stats, ["label"])
