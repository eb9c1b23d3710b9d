"""Models outperform their baselines on held-out data, with no data leakage from after the cutoff."""

import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedpulse.clock import DAY, DEFAULT_CAMPAIGN_DATE, start_of_day
from feedpulse.functions.measures import deterministic_uniform
from feedpulse.functions.times import moment
from feedpulse.models.campaign import campaign_impact
from feedpulse.models.churn import churn_scores
from feedpulse.models.forecast import metric_forecast
from feedpulse.models.incidents import incident_scores
from feedpulse.models.logistic import LogisticModel
from feedpulse.models.propensity import like_propensity
from feedpulse.models.segments import BEHAVIOUR_FEATURES, user_segments
from feedpulse.operators.activity_sql import ACTIVITY_CTE, LIKE_COUNT, VIEW_COUNT
from feedpulse.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    feed_row,
    message_row,
    to_pandas,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

READINGS = "(SELECT DISTINCT * FROM metric_points WHERE isfinite(value))"
VALID_INTERACTIONS = "feed_actions WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND time IS NOT NULL"

# Each model's prediction column, and reference SQL for its other columns.
FACTS = {
    churn_scores: (
        "churn_probability",
        f"""WITH {ACTIVITY_CTE}
        SELECT user_id, max(time) FILTER (time < '2024-01-17') AS last, max(time) < '2024-01-17'
        FROM activity WHERE time < '2024-01-24' GROUP BY 1 HAVING last >= '2024-01-03'""",
    ),
    like_propensity: (
        "like_probability",
        f"""SELECT user_id, post_id, min(time) FILTER (action = 'view') AS first, {LIKE_COUNT} > 0
        FROM {VALID_INTERACTIONS} GROUP BY ALL HAVING first >= '2024-01-17'""",
    ),
    user_segments: (
        "segment",
        f"""WITH {ACTIVITY_CTE}
        SELECT user_id, count(DISTINCT date), {VIEW_COUNT}, {LIKE_COUNT}, count(*) FILTER (NOT in_feed)
        FROM activity GROUP BY ALL""",
    ),
    metric_forecast: (
        "forecast",
        f"""SELECT * FROM (
            SELECT app_id, metric,
                   unnest(range(DATE '2024-01-20', DATE '2024-01-21', INTERVAL 15 MINUTE)) AS ts
            FROM {READINGS} r WHERE r.ts >= '2024-01-13' AND r.ts < '2024-01-20'
            GROUP BY 1, 2 HAVING count(*) >= 336)
        LEFT JOIN {READINGS} USING (app_id, metric, ts)""",
    ),
    incident_scores: (
        "score",
        f"""SELECT *, EXISTS (FROM incidents i WHERE i.app_id = r.app_id AND i.metric = r.metric
                              AND ts BETWEEN start_ts AND greatest(start_ts, end_ts))
        FROM {READINGS} r WHERE ts >= '2024-01-18'""",
    ),
}


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def before(spark, input_dir: str, table_name: str, time_col: str, cutoff: datetime):
    return read_table(spark, input_dir, table_name).where(
        F.col(time_col) < moment(cutoff)
    )


@pytest.mark.parametrize("model", FACTS, ids=lambda model: model.__name__)
def test_every_row_gets_a_finite_prediction(spark, tables, model):
    prediction_col, reference_sql = FACTS[model]
    result = model(spark, tables).toArrow()
    assert collect_sorted_rows(
        result.drop_columns(prediction_col)
    ) == collect_sorted_rows(run_sql(reference_sql, tables))
    assert np.isfinite(result[prediction_col].to_numpy()).all()


def test_logistic_fit_converges_with_duplicate_examples_and_class_imbalance(spark):
    train_df = spark.range(400_000).selectExpr("IF(id % 50 = 0, id % 11, 0) AS x", "id")
    true_model = LogisticModel(-8.0, {"x": 1.5})
    train_df = train_df.withColumn(
        "outcome", deterministic_uniform("id") < true_model.probability()
    )
    model = LogisticModel.fit(train_df, ["x"], "outcome")
    assert (model.intercept, model.weights["x"]) == pytest.approx((-8, 1.5), rel=0.05)


def test_churn_scores_beat_recency_and_constant_baselines(spark, sample):
    users = to_pandas(churn_scores(spark, sample))
    recency_auc = area_under_curve(-users.last_active.rank(), users.churned)
    assert area_under_curve(users.churn_probability, users.churned) > recency_auc
    assert ((users.churn_probability - users.churned) ** 2).mean() < users.churned.var(
        ddof=0
    )

    table_names = ("feed_actions", "message_actions")
    truncated_tables = {
        name: before(spark, sample, name, "time", datetime(2024, 1, 17))
        for name in table_names
    }
    leak_free_df = churn_scores(spark, truncated_tables).select(
        "user_id", "churn_probability"
    )
    full_data_scores = sorted(zip(users.user_id, users.churn_probability, strict=True))
    assert_same_rows(collect_sorted_rows(leak_free_df), full_data_scores)


def test_like_propensity_meets_auc_threshold_and_is_calibrated(spark, sample):
    scored_df = like_propensity(spark, sample)
    pairs = to_pandas(scored_df)
    assert area_under_curve(pairs.like_probability, pairs.liked) >= 0.6
    assert pairs.like_probability.mean() == pytest.approx(pairs.liked.mean(), abs=0.02)

    feed_df = read_table(spark, sample, "feed_actions")
    no_future_likes_df = feed_df.where(
        "action = 'view' OR time < TIMESTAMP_NTZ '2024-01-17'"
    )
    leak_free_df = like_propensity(spark, {"feed_actions": no_future_likes_df})
    assert_same_rows(
        collect_sorted_rows(leak_free_df.drop("liked")),
        collect_sorted_rows(scored_df.drop("liked")),
    )


def test_segment_clusters_are_compact_and_converged(spark, sample):
    users = to_pandas(user_segments(spark, sample))
    features = np.log1p(users[list(BEHAVIOUR_FEATURES)])
    centroids = features.groupby(users.segment).mean()
    assert (
        list(centroids.index) == list(range(5))
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert (
        squared_distances[users.index, users.segment].mean()
        <= 0.35 * features.var(ddof=0).sum()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    forecast_df = metric_forecast(spark, sample)
    baseline_sql = f"SELECT app_id, metric, ts + INTERVAL 1 DAY AS ts, value AS repeated FROM {READINGS}"
    joined = (
        to_pandas(forecast_df).merge(run_sql(baseline_sql, sample).to_pandas()).dropna()
    )
    abs_errors = (
        joined[["forecast", "repeated"]]
        .sub(joined.actual, axis=0)
        .assign(size=joined.actual)
        .abs()
    )
    sums = abs_errors.groupby([joined.app_id, joined.metric]).sum().query("size > 0")
    assert (sums["forecast"] / sums["size"]).mean() < 0.8 * (
        sums["repeated"] / sums["size"]
    ).mean()

    history_df = before(spark, sample, "metric_points", "ts", datetime(2024, 1, 20))
    leak_free_df = metric_forecast(spark, {"metric_points": history_df})
    assert_same_rows(
        collect_sorted_rows(leak_free_df.drop("actual")),
        collect_sorted_rows(forecast_df.drop("actual")),
    )


def test_incident_scores_detect_labelled_incidents(spark, sample):
    scored_df = incident_scores(spark, sample)
    readings = to_pandas(scored_df)
    assert area_under_curve(readings.score, readings.in_incident) >= 0.85

    cutoff = datetime(2024, 1, 19, 12)
    truncated_tables = {
        "metric_points": before(spark, sample, "metric_points", "ts", cutoff),
        "incidents": before(
            spark, sample, "incidents", "start_ts", datetime(2024, 1, 18)
        ),
    }
    leak_free_df = incident_scores(spark, truncated_tables).drop("in_incident")
    full_data_df = scored_df.where(scored_df.ts < moment(cutoff)).drop("in_incident")
    assert_same_rows(
        collect_sorted_rows(leak_free_df), collect_sorted_rows(full_data_df)
    )


def test_campaign_impact_recovers_injected_effect(spark, tmp_path):
    rng, feed, messages = random.Random(1), [], []
    campaign_start = start_of_day(DEFAULT_CAMPAIGN_DATE)
    # Each user views two posts on their first day and sends a message on their second.
    for offset in range(-12, 4):
        new_users_by_source = {
            "organic": 200,
            "ads": rng.randint(45, 55) + 300 * (offset == 0),
        }
        for source, count in new_users_by_source.items():
            for _ in range(count):
                user_id = len(messages)
                first_seen = campaign_start + offset * DAY
                feed += [feed_row(user_id, first_seen, source=source)] * 2
                messages.append(message_row(user_id, None, first_seen + DAY))
    feed += [feed_row(None, campaign_start), feed_row(1, None)]
    input_dir = write_tables(tmp_path, feed_actions=feed, message_actions=messages)
    impact = to_pandas(campaign_impact(spark, input_dir)).sort_values("date")
    expected_lift = {"dau": 600, "views": 600, "messages": 300}
    assert impact.groupby("metric").total_extra.last().to_dict() == pytest.approx(
        expected_lift, rel=0.03
    )
    first_day = impact[impact.metric == "dau"].iloc[0]
    assert (
        first_day.date == DEFAULT_CAMPAIGN_DATE
        and first_day.extra_low <= 300 <= first_day.extra_up
    )


def test_placebo_campaign_date_shows_little_impact(spark, sample):
    treatment, placebo = (
        to_pandas(campaign_impact(spark, sample, campaign_date=day)).query(
            "metric == 'dau'"
        )
        for day in (DEFAULT_CAMPAIGN_DATE, date(2024, 1, 3))
    )
    assert abs(placebo.extra.sum()) < treatment.extra.sum() / 5


def test_campaign_impact_actuals_match_reference_sql(spark, tables):
    reference_sql = f"""WITH {ACTIVITY_CTE}
        SELECT unnest(['dau', 'views', 'messages']), date,
               unnest([count(DISTINCT user_id), {VIEW_COUNT}, count(*) FILTER (NOT in_feed)])
        FROM activity WHERE date >= '2024-01-05' GROUP BY date"""
    actuals_df = campaign_impact(spark, tables).select("metric", "date", "actual")
    assert collect_sorted_rows(actuals_df) == collect_sorted_rows(
        run_sql(reference_sql, tables)
    )


def test_logistic_fit_handles_small_scale_features(spark):
    train_df = spark.range(4000).select((F.col("id") % 50 / 1000).alias("x"), "id")
    train_df = train_df.withColumn(
        "outcome", deterministic_uniform("id") < 20 * F.col("x")
    )
    assert LogisticModel.fit(train_df, ["x"], "outcome").weights["x"] > 80


def test_churn_scores_use_full_history(spark, tmp_path):
    # Only users who were active months ago return; recent activity alone cannot distinguish them.
    feed = [feed_row(user_id, datetime(2024, 1, 9)) for user_id in range(200)]
    feed += [feed_row(user_id, datetime(2023, 6, 1)) for user_id in (*range(100), 1000)]
    feed += [
        feed_row(user_id, datetime(2024, 1, 16))
        for user_id in (*range(100), 1000, 1001)
    ]
    scored_df = churn_scores(spark, write_tables(tmp_path, feed_actions=feed))
    tenured_user_score, new_user_score = (
        row[-1] for row in collect_sorted_rows(scored_df.where("user_id >= 1000"))
    )
    assert tenured_user_score < 0.2 and new_user_score > 0.8


def test_forecast_uses_full_history(spark, tmp_path):
    # The most recent afternoon readings are two months old.
    slots = [(days_ago, slot) for days_ago in range(1, 8) for slot in range(48)]
    slots += [(60, slot) for slot in range(96)]
    points = [
        (
            1,
            "views",
            datetime(2024, 1, 20) + (slot / 96 - days_ago) * DAY,
            10.0 + slot // 48 * 40,
        )
        for days_ago, slot in slots
    ]
    forecast_df = metric_forecast(spark, write_tables(tmp_path, metric_points=points))
    assert (
        collect_sorted_rows(forecast_df.where("hour(ts) = 18").select("forecast"))
        == [(50.0,)] * 4
    )
