"""Messenger graph analytics. Two users share an edge if either has messaged the other."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import DEFAULT_CAMPAIGN_DATE
from feedpulse.functions.times import moment
from feedpulse.operators.activity import first_seen
from feedpulse.operators.graph.cohesion import compute_core_numbers, count_triangles
from feedpulse.operators.graph.groups import connected_components, label_propagation
from feedpulse.operators.graph.spread import earliest_arrivals, pagerank
from feedpulse.plans.messenger import PAIR_KEYS, with_user_pair
from feedpulse.sources.tables import Tables, read_logs, read_messages


def messenger_triangles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient.

    Clustering tends to be high within friend groups and low for bots.
    """
    return count_triangles(_links(spark, tables)).selectExpr(
        "id AS user_id",
        "degree AS contacts",
        "triangles",
        "try_divide(triangles, degree * (degree - 1D) / 2) AS clustering",
    )


def messenger_cores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each user's core number: the largest k for which the user is in the k-core."""
    return compute_core_numbers(_links(spark, tables)).selectExpr(
        "id AS user_id", "degree AS contacts", "int(core) AS core"
    )


def messenger_components(spark: SparkSession, tables: Tables) -> DataFrame:
    """Assign each user to a connected component, identified by its lowest user id."""
    # least and greatest ignore nulls, so a message with one null id becomes a self-loop.
    edges = (
        read_messages(spark, tables)
        .selectExpr(
            "least(user_id, receiver_id) AS src",
            "greatest(user_id, receiver_id) AS dst",
        )
        .where("src IS NOT NULL")
        .distinct()
    )
    return connected_components(edges).selectExpr(
        "id AS user_id", "least_id AS component_id", "size AS component_size"
    )


def messenger_communities(
    spark: SparkSession, tables: Tables, *, passes: int = 10
) -> DataFrame:
    """Detect user communities using label propagation weighted by message count."""
    return label_propagation(_links(spark, tables), passes).selectExpr(
        "id AS user_id", "label AS community_id", "size AS community_size"
    )


def messenger_influence(
    spark: SparkSession,
    tables: Tables,
    *,
    damping: float = 0.85,
    tolerance: float = 0.003
) -> DataFrame:
    """Compute each user's PageRank over sender-to-receiver edges weighted by message count."""
    edges = (
        read_messages(spark, tables)
        .where("user_id != receiver_id")
        .groupBy("user_id", "receiver_id")
        .count()
        .toDF("src", "dst", "weight")
    )
    return pagerank(edges, damping, tolerance).withColumnRenamed("id", "user_id")


def campaign_word_of_mouth(
    spark: SparkSession, tables: Tables, *, campaign_date: date = DEFAULT_CAMPAIGN_DATE
) -> DataFrame:
    """Find the users a campaign could reach by word of mouth, with earliest arrival times.

    The seeds are the users acquired through ads on ``campaign_date``. Paths are time-respecting:
    each message must be sent after its sender was reached.
    """
    feed, messages = read_logs(spark, tables)
    seeds = (
        first_seen(feed.where("source = 'ads'"))
        .where(F.col("start_date") == campaign_date)
        .selectExpr("user_id AS id", "start_time AS reached_at")
    )
    edges = (
        messages.where(
            F.expr("user_id != receiver_id") & (F.col("time") > moment(campaign_date))
        )
        .selectExpr("user_id AS src", "receiver_id AS dst", "time")
        .distinct()
    )
    return earliest_arrivals(edges, seeds).withColumnRenamed("id", "user_id")


def _links(spark: SparkSession, tables: Tables) -> DataFrame:
    pairs = with_user_pair(read_messages(spark, tables))
    return pairs.groupBy(*PAIR_KEYS).count().toDF("src", "dst", "weight")
