"""Churn prediction for recently active users."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import DAY, period_from_dates
from feedpulse.functions.times import to_event_date
from feedpulse.models.logistic import LogisticModel
from feedpulse.operators.activity import union_app_events, attributable
from feedpulse.operators.kpis import user_usage_aggregates
from feedpulse.sources.tables import Tables, read_logs
from feedpulse.storage import write_scratch_table

RECENT_DAYS = 14
HORIZON_DAYS = 7

# Aggregates over a user's active days. ``days_ago`` is null on and after the cutoff.
_FEATURES = {
    "days_away": "ln(min(days_ago))",
    "days_known": "ln(max(days_ago))",
    "days_last_week": "ln(1 + count_if(days_ago <= 7))",
    "days_last_fortnight": "ln(1 + count_if(days_ago <= 14))",
    "days_in_all": "ln(count(days_ago))",
    "regularity": "count(days_ago) / (max(days_ago) + 3)",
    "momentum": "sum(pow(0.85D, days_ago))",
    "feed_use": "ln(1 + sum(IF(days_ago > 0, feed_events, 0)))",
    "messenger_use": "ln(1 + sum(IF(days_ago > 0, message_events, 0)))",
}


def churn_scores(
    spark: SparkSession,
    tables: Tables,
    *,
    cutoff: date = date(2024, 1, 17),
    since: date = date.min,
) -> DataFrame:
    """Predict the churn probability of users active in the two weeks before ``cutoff``.

    Churn means no activity in the week starting at the cutoff. The model is trained on a snapshot
    from one week earlier, whose labels were known by the cutoff. ``churned`` is the observed
    outcome, for evaluation only. All history is used unless ``since`` sets a start date.
    """
    last_day = cutoff + (HORIZON_DAYS - 1) * DAY
    user_days = write_scratch_table(
        attributable(
            union_app_events(
                *read_logs(spark, tables, period_from_dates(since, last_day))
            )
        )
        .groupBy("user_id", to_event_date())
        .agg(F.max("time").alias("last_time"), *user_usage_aggregates())
    )
    train_df = _user_features_as_of(user_days, cutoff - HORIZON_DAYS * DAY)
    model = LogisticModel.fit(train_df, list(_FEATURES), "churned")
    return _user_features_as_of(user_days, cutoff).select(
        "user_id",
        "last_active",
        "churned",
        model.probability().alias("churn_probability"),
    )


def _user_features_as_of(user_days: DataFrame, cutoff: date) -> DataFrame:
    days_before_cutoff = F.datediff(F.lit(cutoff), "date")
    return (
        user_days.where(days_before_cutoff > -HORIZON_DAYS)
        .withColumn("days_ago", F.when(days_before_cutoff > 0, days_before_cutoff))
        .groupBy("user_id")
        .agg(
            F.expr(f"min(days_ago) <= {RECENT_DAYS} AS is_recent"),
            F.expr("max(IF(days_ago > 0, last_time, NULL)) AS last_active"),
            F.expr("count(days_ago) = count(*) AS churned"),
            *(F.expr(f"{sql} AS {name}") for name, sql in _FEATURES.items()),
        )
        .where("is_recent")
    )
