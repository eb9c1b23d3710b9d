"""Root cause analysis attributes injected anomalies to the correct slice."""

import pytest

from feedpulse.clock import BUCKET_INTERVAL, Period
from feedpulse.operators.bands_sql import bucket_metrics_sql, judged, unpivot_cte
from feedpulse.plans.root_causes import CANDIDATE_COLUMNS, alert_root_causes
from feedpulse.storage import checkpoint
from tests.support import (
    assert_same_rows,
    at,
    feed_row,
    message_row,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

BOT, VIRAL, BROKEN_BUTTON, EVERYONE, SPAM = (
    at("20 00:00") + 12 * n * BUCKET_INTERVAL for n in range(1, 6)
)


def test_injected_root_causes_rank_first(spark, tmp_path):
    feed, messages = [], []
    for time in (at("20 00:00") + n * BUCKET_INTERVAL for n in range(62)):
        for user in range(24):
            os = ["iOS", "Android"][user % 2]
            gender = user // 2 % 2
            age = 20 + user % 3
            profile = {"os": os, "gender": gender, "age": age}
            views = 4 if time == EVERYONE else 2
            likes = 0 if (time, os, gender) == (BROKEN_BUTTON, "iOS", 1) else 1
            feed += [feed_row(user, time, "view", user % 7, **profile)] * views
            feed += [feed_row(user, time, "like", user % 7, **profile)] * likes
            feed += [feed_row(user, time, "view", 99, **profile)] * (time == VIRAL)
            feed += [feed_row(5, time, "view", user, os="Android", age=22)] * (
                time == BOT
            )
            messages += [message_row(user, 0, time)] * (
                4 if (time, age) == (SPAM, 21) else 1
            )
    tables = write_tables(tmp_path, feed_actions=feed, message_actions=messages)
    causes_df = alert_root_causes(spark, tables)
    top_causes = {
        (row.ts, row.metric): row for row in causes_df.where("position = 1").collect()
    }
    for alert_key, expected in {
        (BOT, "views"): {"user_id": 5},
        (VIRAL, "views"): {"post_id": 99},
        (VIRAL, "ctr"): {"post_id": 99},
        (BROKEN_BUTTON, "likes"): {"os": "iOS", "gender": 1},
        (BROKEN_BUTTON, "ctr"): {"os": "iOS", "gender": 1},
        (EVERYONE, "views"): {},
        (SPAM, "messages"): {"age": 21},
    }.items():
        cause = top_causes[alert_key]
        actual = {
            name: cause[name] for name in CANDIDATE_COLUMNS if cause[name] is not None
        }
        assert actual == expected
        assert cause.sliced_by == (",".join(expected) or "all")
        assert cause.explained == pytest.approx(1)


def test_every_alert_has_a_root_cause(spark, tables):
    alerts_sql = f"""WITH {unpivot_cte(bucket_metrics_sql())}, {judged("metric")}
                 SELECT ts, metric, value FROM judged WHERE is_alert"""
    top_causes_df = alert_root_causes(spark, tables).where("position = 1")
    explained_df = top_causes_df.select("ts", "metric", "value")
    assert collect_sorted_rows(explained_df) == collect_sorted_rows(
        run_sql(alerts_sql, tables)
    )


def test_multidimensional_root_causes_rank_first_in_any_period(spark, tmp_path):
    feed, messages = [], []
    for time in (at("20 00:00") + n * BUCKET_INTERVAL for n in range(62)):
        for user in range(32):
            os = ["iOS", "Android"][user % 2]
            source = ["ads", "organic"][user // 4 % 2]
            # Half of the users turn 21 just after the spam and must not count toward its age slice.
            age = 21 if user < 8 or (time > SPAM and user < 24) else 20
            profile = {"os": os, "gender": user // 2 % 2, "source": source, "age": age}
            feed += [feed_row(user, time, "view", user % 3, **profile)] * 2
            likes = time != BROKEN_BUTTON or user % 8 != 2
            feed += [feed_row(user, time, "like", user % 3, **profile)] * likes
            extra_views = 5 * ((time, os, user % 3) == (VIRAL, "Android", 1))
            feed += [feed_row(user, time, "view", 1, **profile)] * extra_views
            messages += [message_row(user, 0, time)] * (
                4 if (time, age) == (SPAM, 21) else 1
            )
    tables = write_tables(tmp_path, feed_actions=feed, message_actions=messages)
    causes_df = checkpoint(alert_root_causes(spark, tables))
    top_causes = {
        row[:2]: row[5:12]
        for row in collect_sorted_rows(causes_df.where("position = 1"))
    }
    assert top_causes[BROKEN_BUTTON, "likes"] == (
        "os,gender,source",
        "iOS",
        1,
        None,
        "ads",
        None,
        None,
    )
    assert top_causes[VIRAL, "views"] == (
        "os,post_id",
        "Android",
        None,
        None,
        None,
        1,
        None,
    )
    spam_df = causes_df.where("metric = 'messages' AND position = 1")
    assert collect_sorted_rows(spam_df.select("sliced_by", "age", "usual_share")) == [
        ("age", 21, 0.25)
    ]

    period = Period(VIRAL, BROKEN_BUTTON + BUCKET_INTERVAL / 15)
    expected = [
        row
        for row in collect_sorted_rows(causes_df)
        if period.start <= row[0] < period.end
    ]
    assert_same_rows(
        collect_sorted_rows(alert_root_causes(spark, tables, period=period)), expected
    )
