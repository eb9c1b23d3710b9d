"""Tests of daily and 15-minute metrics against hand-computed values for a small two-day dataset."""

from datetime import date

import pytest

from feedpulse.clock import BUCKET_INTERVAL
from feedpulse.plans.logs import (
    filter_closed_buckets,
    filter_report_day,
    filter_trailing_days,
)
from tests.support import (
    assert_same_rows,
    at,
    feed_row,
    message_row,
    collect_sorted_rows,
    write_tables,
)

FRI = date(2024, 1, 19)
SAT = date(2024, 1, 20)
SUN = date(2024, 1, 21)
EVE = at("19 23:59:59")
TEN = at("20 10:00")
LATER = at("20 10:15")


@pytest.fixture(scope="module")
def two_days(tmp_path_factory) -> str:
    """User 1 changes OS and source overnight, 2 is new on Saturday, and 3 only receives messages."""
    new_profile = {"os": "Android", "source": "organic"}
    feed = [feed_row(1, EVE), *[feed_row(1, TEN, **new_profile)] * 2, feed_row(2, None)]
    feed += [
        feed_row(2, TEN, "like", 2),
        feed_row(2, LATER, "View", 3),
        feed_row(None, TEN),
    ]
    messages = [
        message_row(1, 2, TEN),
        message_row(1, 2, TEN),
        message_row(1, None, TEN),
    ]
    messages += [message_row(2, 1, at("20 10:01")), message_row(1, 2, at("20 10:04"))]
    messages += [message_row(None, 3, TEN)]
    tables_dir = tmp_path_factory.mktemp("two days")
    return write_tables(tables_dir, feed_actions=feed, message_actions=messages)


FRIDAYS_TOTALS = (1, 0, 0, 0, 0, 0)
SATURDAYS_TOTALS = (2, 1, 4, 5, 2, 2)
ONE_RECEIVED = (0, 0, 1, 0, 0, 0)
EXPECTED = {
    "feed_daily_kpis": [(FRI, 1, 0, 1, 0.0, 1), (SAT, 2, 1, 3, 1 / 3, 3)],
    "messenger_daily_kpis": [(SAT, 5, 2, 2, 2, 1)],
    "intraday_metrics": [(TEN, SAT, 2, 2, 2, 1, 0.5, 5)],
    "activity_union": [
        (1, FRI, True),
        *[(1, SAT, False)] * 4,
        *[(1, SAT, True)] * 2,
        (2, SAT, False),
        *[(2, SAT, True)] * 2,
    ],
    "feed_daily_content": [(FRI, 0, 1, 0.0, 1), (SAT, 1, 3, 1 / 3, 3)],
    "messages_daily": [(SAT, 5)],
    "app_daily_metrics": [(SAT, 1, 3, 1 / 3, 5, 3)],
    "feed_only_users": [(FRI, 1), (SAT, 0)],
    "messenger_only_users": [(FRI, 0), (SAT, 0)],
    "feed_intraday": [
        (at("19 23:45"), FRI, 1, 1, 0, 0.0),
        (TEN, SAT, 2, 2, 1, 0.5),
        (LATER, SAT, 1, 0, 0, None),
    ],
    "messages_intraday": [(TEN, SAT, 2, 5)],
    "metrics_long": [
        (TEN, "active_users_feed", 2.0),
        (TEN, "active_users_mess", 2.0),
        (TEN, "ctr", 0.5),
        (TEN, "likes", 1.0),
        (TEN, "messages", 5.0),
        (TEN, "views", 2.0),
    ],
    "user_message_activity": [(SAT, 1, 1, 4, 1, 1), (SAT, 2, 3, 1, 1, 1)],
    # The mart stores each day's metrics under the next date and counts user 1 once per OS.
    "slice_by_age": [
        (SAT, "age", "20", 2, 0, 0, 0, 0, 0),
        (SUN, "age", "20", 4, 1, 5, 9, 3, 3),
    ],
    "slice_by_gender": [
        (SAT, "gender", "0", 2, 0, 0, 0, 0, 0),
        (SUN, "gender", "0", 4, 1, 5, 9, 3, 3),
    ],
    "user_profiles": [
        (1, 20, 0, "Android", 2, TEN, TEN, 2),
        (1, 20, 0, "iOS", 1, EVE, EVE, 2),
        (2, 20, 0, "iOS", 3, TEN, LATER, 1),
    ],
    "user_first_seen": [(1, "ads", FRI), (1, "organic", SAT), (2, "ads", SAT)],
    "new_users_by_source": [
        (FRI, "ads", 1, 1, 1),
        (SAT, "ads", 1, 2, 2),
        (SAT, "organic", 1, 2, 1),
    ],
    "new_users_total": [(FRI, 1), (SAT, 2)],
    "user_feed_activity": [(FRI, 1, 1, 0), (SAT, 1, 2, 0), (SAT, 2, 0, 1)],
    "user_messages_sent": [(SAT, 1, 4, 1), (SAT, 2, 1, 1)],
    "user_messages_received": [(SAT, 1, 1, 1), (SAT, 2, 3, 1), (SAT, 3, 1, 0)],
    "corrected_dimension_mart": [
        (FRI, "age", "20", *FRIDAYS_TOTALS),
        (FRI, "gender", "0", *FRIDAYS_TOTALS),
        (FRI, "os", "iOS", *FRIDAYS_TOTALS),
        (SAT, "age", None, *ONE_RECEIVED),
        (SAT, "age", "20", *SATURDAYS_TOTALS),
        (SAT, "gender", None, *ONE_RECEIVED),
        (SAT, "gender", "0", *SATURDAYS_TOTALS),
        (SAT, "os", None, *ONE_RECEIVED),
        (SAT, "os", "Android", 2, 0, 1, 4, 1, 1),
        (SAT, "os", "iOS", 0, 1, 3, 1, 1, 1),
    ],
    # Of the three distinct messages, two get replies (after 60 and 180 seconds) and one does not.
    "message_reply_times": [(SAT, 3, 2, 2 / 3, 120.0, 168.0)],
    "metric_change_drivers": [
        (SAT, "likes", "age", 1, "20", 1, 0, 1, None),
        (SAT, "likes", "gender", 1, "0", 1, 0, 1, None),
        (SAT, "likes", "os", 1, "iOS", 1, 0, 1, None),
        (SAT, "likes", "source", 1, "ads", 1, 0, 1, None),
        (SAT, "views", "age", 1, "20", 3, 1, 2, 200.0),
        (SAT, "views", "gender", 1, "0", 3, 1, 2, 200.0),
        (SAT, "views", "os", 1, "Android", 2, 0, 2, 200.0),
        (SAT, "views", "source", 1, "organic", 2, 0, 2, 200.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(result_of, two_days, name):
    assert_same_rows(collect_sorted_rows(result_of(name, two_days)), EXPECTED[name])


DOUBLING_SERIES = [(1, "views", TEN + n * BUCKET_INTERVAL, 2.0**n) for n in range(5)]
EXPECTED_FOR_DOUBLING = {
    "rolling_quartiles": [*[(None, None)] * 4, (2.0, 8.0)],
    "rolling_mean_std": [*[(None, None)] * 4, (6.2, 37.2**0.5)],
    "centered_smoothing": [(7 / 3,), (15 / 4,), (31 / 5,), (30 / 4,), (28 / 3,)],
    "previous_bucket_deviation": [
        (None,) * 3,
        *((*row[2:], -100.0) for row in DOUBLING_SERIES[:-1]),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_FOR_DOUBLING)
def test_window_functions_on_doubling_series(result_of, tmp_path, name):
    actual = result_of(name, write_tables(tmp_path, metric_points=DOUBLING_SERIES))
    expected = [
        (*row, *stats)
        for row, stats in zip(DOUBLING_SERIES, EXPECTED_FOR_DOUBLING[name], strict=True)
    ]
    assert_same_rows(collect_sorted_rows(actual), expected)


def test_period_filters_include_start_and_exclude_end(spark, tmp_path):
    boundaries = [
        "13 23:59:59",
        "14 00:00",
        "19 23:59:59",
        "20 00:00",
        "20 23:59:59",
        "21 00:00",
    ]
    times = [at(text) for text in (*boundaries, "21 13:59:59", "21 14:00")]
    tables = write_tables(tmp_path, feed_actions=[feed_row(1, time) for time in times])
    for actual_df, expected in [
        (filter_trailing_days(spark, tables, run_date=SUN), times[1:5]),
        (filter_report_day(spark, tables, run_date=SUN), times[3:5]),
        (filter_closed_buckets(spark, tables, clock=at("21 14:07")), times[3:7]),
    ]:
        assert collect_sorted_rows(actual_df.select("time")) == list(zip(expected))


def test_only_users_beyond_three_iqrs_are_outliers(result_of, tmp_path):
    # Both metrics have Q1 = 2 and Q3 = 4, so the outlier threshold is 10.
    counts_by_action = {"view": [1, 2, 3, 4, 11], "like": [1, 2, 3, 4, 10]}
    feed = [
        feed_row(user, TEN, action)
        for action, user_counts in counts_by_action.items()
        for user, count in enumerate(user_counts)
        for _ in range(count)
    ]
    actual = result_of("heavy_user_outliers", write_tables(tmp_path, feed_actions=feed))
    assert collect_sorted_rows(actual) == [(SAT, "views", 4, 11, 10.0, 11 / 21)]


def test_spikes_are_grouped_into_episodes_and_scored_against_incidents(
    result_of, tmp_path
):
    times = [TEN + n * BUCKET_INTERVAL for n in range(35)]
    spikes = {"views": (10, 30), "likes": (12,)}
    points = [
        (1, metric, time, 100.0 if n in spikes[metric] else 10.0)
        for metric in spikes
        for n, time in enumerate(times)
    ]
    incidents = [(1, 1, "views", times[10], None), (2, 1, "likes", times[0], times[5])]
    tables = write_tables(tmp_path, metric_points=points, incidents=incidents)
    episodes = [(1, times[10], times[12], 2, 2), (1, times[30], times[30], 1, 1)]
    assert collect_sorted_rows(result_of("alert_episodes", tables)) == episodes
    # A 12-point window is not yet full at the first spike, the only one that matches an incident.
    scores = {
        5: (3, 1, 1, 1 / 3, 0.5),
        6: (3, 1, 1, 1 / 3, 0.5),
        12: (2, 0, 0, 0.0, 0.0),
    }
    expected = [(multiplier, n, *scores[n]) for multiplier in (2, 3, 4) for n in scores]
    assert_same_rows(
        collect_sorted_rows(result_of("detector_backtest", tables)), expected
    )
