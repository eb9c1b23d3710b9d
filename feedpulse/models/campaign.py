"""Estimate the incremental lift of an ad campaign on app metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import DAY, DEFAULT_CAMPAIGN_DATE
from feedpulse.functions.times import to_event_date
from feedpulse.operators.activity import union_app_events, attributable
from feedpulse.operators.kpis import user_usage_aggregates
from feedpulse.plans.estimates import Z_95
from feedpulse.sources.tables import Tables, read_logs
from feedpulse.storage import checkpoint


def campaign_impact(
    spark: SparkSession,
    tables: Tables,
    *,
    campaign_date: date = DEFAULT_CAMPAIGN_DATE,
    control_days: int = 7,
) -> DataFrame:
    """Return daily actual and counterfactual DAU, views and messages from ``campaign_date`` on.

    The treatment cohort is the users first acquired through an ad on the campaign date. Its
    counterfactual is the average of the ad cohorts from the preceding ``control_days``, at the same
    cohort age. Control values are first scaled by the ratio of active organic users (those never
    attributed to an ad) on the two days, which adjusts for weekends, growth and outages.

    ``expected`` is the app-wide ``actual`` with the cohort's contribution replaced by its
    counterfactual, and ``extra`` is the difference, or lift. ``extra_low`` and ``extra_up`` bound
    its 95% confidence interval (1.96 standard errors, estimated from the variance across control
    cohorts). ``total_extra`` is the cumulative lift since the first day.
    """
    user_days = (
        attributable(union_app_events(*read_logs(spark, tables)))
        .groupBy("user_id", to_event_date())
        .agg(F.expr("bool_or(source = 'ads') AS by_ad"), *user_usage_aggregates())
    )
    acquisition_date = F.expr("min(IF(by_ad, date, NULL))").over(
        Window.partitionBy("user_id")
    )
    # One row per metric, date and cohort acquisition date.
    cohorts = checkpoint(
        user_days.withColumn("won_on", acquisition_date)
        .selectExpr(
            "date",
            "won_on",
            "stack(3, 'dau', 1L, 'views', views, 'messages', message_events) AS (metric, value)",
        )
        .groupBy("metric", "date", "won_on")
        .agg(F.sum("value").alias("value"), F.expr("count_if(value > 0) AS users"))
    )
    is_campaign = F.col("won_on") == campaign_date
    daily_totals = cohorts.groupBy("metric", "date").agg(
        F.sum("value").alias("actual"),
        F.sum(F.when(is_campaign, F.col("value")).otherwise(0)).alias("brought"),
        # Count users rather than events so one heavy account cannot skew the organic baseline.
        F.expr("sum(IF(won_on IS NULL, users, 0)) AS pace"),
    )
    control_dates = [campaign_date - (n + 1) * DAY for n in range(control_days)]
    organic_baselines = daily_totals.selectExpr(
        "metric", "date AS then", "pace AS pace_then"
    )
    # ``then`` is the date when a control cohort was the same age as the campaign cohort on ``date``.
    matched_controls = (
        daily_totals.where(F.col("date") >= campaign_date)
        .withColumn("won_on", F.explode(F.lit(control_dates)))
        .withColumn(
            "then", F.date_sub("date", F.datediff(F.lit(campaign_date), "won_on"))
        )
        .join(organic_baselines, ["metric", "then"], "left")
        .join(
            cohorts.withColumnRenamed("date", "then"),
            ["metric", "then", "won_on"],
            "left",
        )
    )
    scaled_control = "coalesce(value, 0) * try_divide(pace, pace_then)"
    std_error = F.expr(
        f"stddev({scaled_control}) * sqrt(1 + try_divide(1, count({scaled_control})))"
    )
    cumulative_window = Window.partitionBy("metric").orderBy("date")
    return (
        matched_controls.groupBy("metric", "date", "actual", "brought")
        .agg(
            F.expr(f"brought - avg({scaled_control}) AS extra"),
            (Z_95 * std_error).alias("margin"),
        )
        .withColumn("total_extra", F.sum("extra").over(cumulative_window))
        .selectExpr(
            "metric",
            "date",
            "actual",
            "actual - extra AS expected",
            "extra",
            "extra - margin AS extra_low",
            "extra + margin AS extra_up",
            "total_extra",
        )
    )
