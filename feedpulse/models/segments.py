"""Behavioural user segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.measures import view_and_like_counts
from feedpulse.functions.times import to_event_date
from feedpulse.operators.activity import union_app_events, attributable
from feedpulse.sources.tables import Tables, read_logs
from feedpulse.storage import checkpoint

BEHAVIOUR_FEATURES = ("active_days", "views", "likes", "messages_sent")


def user_segments(
    spark: SparkSession, tables: Tables, *, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster users on log-transformed counts of active days, views, likes and messages.

    Segments are numbered from least to most active. Many users have identical counts, so k-means
    runs on the deduplicated feature vectors, weighted by user count.
    """
    users = checkpoint(
        attributable(union_app_events(*read_logs(spark, tables)))
        .groupBy("user_id")
        .agg(
            F.count_distinct(to_event_date()).alias("active_days"),
            *view_and_like_counts(),
            F.expr("count_if(NOT in_feed) AS messages_sent"),
        )
    )
    features = array_to_vector(F.array(*map(F.log1p, BEHAVIOUR_FEATURES)))
    train_df = checkpoint(
        users.groupBy(*BEHAVIOUR_FEATURES)
        .count()
        .select(features.alias("features"), "count")
    )
    if train_df.isEmpty():
        return users.withColumn("segment", F.lit(0))
    model = KMeans(
        k=segments, seed=seed, weightCol="count", maxIter=100, tol=0.003
    ).fit(train_df)
    distances_sql = ", ".join(
        " + ".join(
            f"pow(log1p({name}) - {float(coord)}D, 2)"
            for name, coord in zip(BEHAVIOUR_FEATURES, centroid)
        )
        for centroid in sorted(model.clusterCenters(), key=sum)
    )
    nearest_sql = (
        f"array_position(array({distances_sql}), array_min(array({distances_sql})))"
    )
    return users.selectExpr("*", f"int({nearest_sql}) - 1 AS segment")
