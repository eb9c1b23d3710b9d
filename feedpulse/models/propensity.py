"""Propensity model for the probability that a view converts to a like."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.times import moment
from feedpulse.models.logistic import LogisticModel
from feedpulse.operators.activity import attributable
from feedpulse.operators.skew import HotKeys
from feedpulse.sources.tables import Tables, read_feed
from feedpulse.storage import write_scratch_table

# Smoothing prior: at this many views, a user's or post's like rate weighs as much as the global one.
PRIOR_VIEWS = 18

# Features of the first view event. Ages outside a plausible range are treated as missing.
_VIEW_FEATURES = {
    "decades_over_30": "IF(view.age BETWEEN 10 AND 100, (view.age - 30) / 10, 0)",
    "is_gender_1": "int(view.gender <=> 1)",
    "is_on_ios": "int(view.is_on_ios)",
    "is_from_ads": "int(view.is_from_ads)",
}


def like_propensity(
    spark: SparkSession, tables: Tables, *, cutoff: datetime = datetime(2024, 1, 17)
) -> DataFrame:
    """Predict the like probability of each user-post pair first viewed at or after ``cutoff``.

    The daily average is the expected CTR for that day's mix of users and posts. The features are
    the user's and the post's like rates before the cutoff, and the viewer's attributes. ``liked``
    is the observed outcome, for evaluation.
    """
    view_sql = "struct(time, age, gender, os <=> 'iOS' AS is_on_ios, source <=> 'ads' AS is_from_ads)"
    pairs = write_scratch_table(
        attributable(read_feed(spark, tables))
        .where("post_id IS NOT NULL AND action IN ('view', 'like')")
        .groupBy("user_id", "post_id")
        .agg(
            F.expr(f"min(IF(action = 'view', {view_sql}, NULL)) AS view"),
            F.expr("min(IF(action = 'like', time, NULL)) AS like_time"),
        )
        .where("view IS NOT NULL")
        .withColumns(
            {
                "is_past": F.col("view.time") < moment(cutoff),
                "was_liked": F.coalesce(
                    F.col("like_time") < moment(cutoff), F.lit(False)
                ),
            }
        )
    )
    train_df = pairs.where("is_past")
    global_rate = train_df.selectExpr(
        "(count_if(was_liked) + 1) / (count(*) + 2)"
    ).first()[0]
    counts_by_key = {
        key: write_scratch_table(
            train_df.groupBy(key).agg(
                F.count("*").alias("views"), F.count_if("was_liked").alias("likes")
            )
        )
        for key in ("user_id", "post_id")
    }
    hot_keys = {key: HotKeys.measure(pairs, [key]) for key in counts_by_key}

    def with_features(df: DataFrame) -> DataFrame:
        # Use leave-one-out rates for training rows to avoid target leakage.
        likes = f"coalesce(likes, 0) - int(is_past AND was_liked) + {PRIOR_VIEWS * global_rate}D"
        views = f"coalesce(views, 0) - int(is_past) + {PRIOR_VIEWS}"
        for key, counts_df in counts_by_key.items():
            df = hot_keys[key].join(df, counts_df, "left")
            df = df.selectExpr(
                "* EXCEPT (views, likes)",
                f"ln(({likes}) / ({views} - ({likes}))) AS {key}_odds",
            )
        return df.withColumns(
            {name: F.expr(sql) for name, sql in _VIEW_FEATURES.items()}
        )

    feature_cols = ["user_id_odds", "post_id_odds", *_VIEW_FEATURES]
    model = LogisticModel.fit(with_features(train_df), feature_cols, "was_liked")
    return with_features(pairs.where("NOT is_past")).select(
        "user_id",
        "post_id",
        F.col("view.time").alias("first_view"),
        F.isnotnull("like_time").alias("liked"),
        model.probability().alias("like_probability"),
    )
