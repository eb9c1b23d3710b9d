"""Supervised incident detection, using on-call tickets as labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from feedpulse.functions.measures import sorted_quantile
from feedpulse.functions.times import moment
from feedpulse.models.logistic import LogisticModel
from feedpulse.operators.ordered import WindowStep, apply_window_step
from feedpulse.operators.series import (
    READING_COLUMNS,
    SERIES_BLOCK,
    SERIES_KEYS,
    valid_readings,
    with_seasonal_peers,
)
from feedpulse.operators.skew import apply_with_skew_split
from feedpulse.operators.tickets import join_tickets, explode_ticket_days
from feedpulse.sources.tables import Tables, read_table
from feedpulse.storage import write_scratch_table

PEER_DAYS = 7

# Rolling window size (six hours) for estimating a series' current level and noise.
CONTEXT_READINGS = 24

# Noise is the mean relative change between readings. Larger changes are anomalies and are capped.
_SMALLEST_NOISE, _LARGEST_NOISE = 0.01, 0.3

# ``excess`` is the log ratio of a reading to the median of its seasonal peers; ``surprise`` is
# ``excess`` minus its rolling median.
_FEATURES = {
    "off_season": "least(abs(coalesce(excess, 0)), 1)",
    "off_level": "least(abs(coalesce(surprise, 0)), 1)",
    "off_level_in_noise": "ln(1 + abs(coalesce(surprise, 0)) / noise)",
    "far_off_level": "least(greatest(abs(coalesce(surprise, 0)) / noise - 2, 0), 3)",
    "still_off_level": "ln(1 + abs(coalesce(last_excess - level, 0)) / noise)",
    "jump_in_noise": "ln(1 + abs(coalesce(jump, 0)) / noise)",
    "is_stuck": "int(jump <=> 0)",
    "has_no_peers": "int(excess IS NULL)",
}


def incident_scores(
    spark: SparkSession, tables: Tables, *, cutoff: datetime = datetime(2024, 1, 18)
) -> DataFrame:
    """Score each reading from ``cutoff`` on with the probability that a ticket will cover it.

    The model is trained on readings before the cutoff, which no later ticket can cover, and its
    features never look ahead. ``in_incident`` is the label from the tickets, for evaluation.
    """
    points = read_table(spark, tables, "metric_points")
    tickets = explode_ticket_days(read_table(spark, tables, "incidents"), points)
    features_df = write_scratch_table(
        apply_with_skew_split(points, SERIES_KEYS, _with_features)
    )
    join_keys = [*SERIES_KEYS, "ts"]
    incident_readings = (
        join_tickets(features_df.select(*join_keys), tickets)
        .where("incident_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.lit(True).alias("in_incident"))
    )
    labelled_df = features_df.join(incident_readings, join_keys, "left").fillna(
        False, ["in_incident"]
    )
    is_train = F.col("ts") < moment(cutoff)
    model = LogisticModel.fit(
        labelled_df.where(is_train), list(_FEATURES), "in_incident"
    )
    score = model.probability().alias("score")
    return labelled_df.where(~is_train).select(*READING_COLUMNS, "in_incident", score)


def _with_features(points: DataFrame, split: bool) -> DataFrame:
    def with_rolling_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        lookback = window.rowsBetween(-CONTEXT_READINGS, -1)
        return df.withColumn(
            "jump", F.col("scaled") - F.lag("scaled").over(window)
        ).withColumns(
            {
                "last_excess": F.lag("excess").over(window),
                "recent_excess": F.sort_array(F.collect_list("excess").over(lookback)),
                "recent_jump": F.avg(
                    F.least(F.abs("jump"), F.lit(_LARGEST_NOISE))
                ).over(lookback),
            }
        )

    # Approximates a log transform above about 0.01, but is also defined for zero and negatives.
    scaled = F.asinh(F.col("value") * 100)
    residuals = with_seasonal_peers(valid_readings(points), PEER_DAYS).select(
        *READING_COLUMNS,
        scaled.alias("scaled"),
        (scaled - F.asinh(sorted_quantile("peers", 0.5) * 100)).alias("excess"),
    )
    step = WindowStep(with_rolling_stats, before=CONTEXT_READINGS + 1)
    return (
        apply_window_step(
            residuals, SERIES_KEYS, "ts", step, split=split, block=SERIES_BLOCK
        )
        .withColumn("level", sorted_quantile("recent_excess", 0.5))
        .withColumn("surprise", F.expr("excess - level"))
        .withColumn(
            "noise", F.coalesce("recent_jump", F.lit(_LARGEST_NOISE)) + _SMALLEST_NOISE
        )
        .selectExpr(
            *READING_COLUMNS, *(f"{sql} AS {name}" for name, sql in _FEATURES.items())
        )
    )
