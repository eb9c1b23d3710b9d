"""Tests for analytics queries on small datasets with hand-computed expected results."""

from datetime import date, timedelta
from itertools import combinations

import pytest

from feedpulse.clock import BUCKET_INTERVAL
from feedpulse.plans import audience, cohorts, dimensions, intraday, logs, network
from tests.support import at, feed_row, message_row, collect_sorted_rows, write_tables


def january(day: int) -> date:
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def newcomers(tmp_path_factory) -> str:
    """Write logs with a three-user cohort starting Monday 1 January. User 1 completes the funnel,
    user 2 messages before liking, and user 3 likes before viewing and just outside the window.
    """
    feed = [feed_row(user, at("01 10:00")) for user in (1, 2)]
    feed += [feed_row(1, at("01 10:00"), "like"), feed_row(2, at("03 10:00"), "like")]
    feed += [feed_row(3, at("01 09:00"), "like"), feed_row(3, at("01 10:00"))]
    feed += [
        feed_row(3, at("08 09:00"), "like"),
        feed_row(4, at("22 10:00"), source=None),
    ]
    messages = [message_row(user, 3, at("02 10:00")) for user in (1, 2)]
    messages += [message_row(1, 3, at("22 10:00"))]
    data_dir = tmp_path_factory.mktemp("newcomers")
    return write_tables(data_dir, feed_actions=feed, message_actions=messages)


def test_retention_cohorts(spark, newcomers):
    retained_by_day = [(0, 3), (1, 2), (2, 1), (7, 1), (21, 1)]
    assert collect_sorted_rows(cohorts.retention_cohorts(spark, newcomers)) == [
        *(
            (january(1), "ads", day, 3, users, users / 3)
            for day, users in retained_by_day
        ),
        (january(22), None, 0, 1, 1, 1.0),
    ]


def test_activation_funnel(spark, newcomers):
    actual = collect_sorted_rows(cohorts.activation_funnel(spark, newcomers))
    assert actual == [(january(1), "ads", 3, 3, 2, 1), (january(22), None, 1, 1, 0, 0)]


def test_weekly_user_flows(spark, newcomers):
    assert collect_sorted_rows(audience.weekly_user_flows(spark, newcomers)) == [
        (january(1), 3, 3, 0, 0, 0),
        (january(8), 1, 0, 1, 0, 2),
        (january(15), 0, 0, 0, 0, 1),
        (january(22), 2, 1, 0, 1, 0),
    ]


def test_service_outages(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_actions=[
            feed_row(None, at(f"20 {time}")) for time in ("10:00", "10:20", "11:05")
        ],
        message_actions=[
            message_row(1, 2, at(f"20 {time}")) for time in ("10:14", "10:45")
        ],
    )
    assert collect_sorted_rows(logs.service_outages(spark, data_dir)) == [
        ("feed", at("20 10:30"), at("20 11:00"), 2, 1),
        ("messenger", at("20 10:15"), at("20 10:45"), 2, 1),
        ("messenger", at("20 11:00"), at("20 11:15"), 1, 1),
    ]


def test_mart_reconciliation(spark, tmp_path):
    # User 1 has two profiles, user 2 has none, and user 3 only sends messages.
    feed = [
        feed_row(user, at("20 10:00"), age=age)
        for user, age in [(1, 20), (1, 21), (None, 9)]
    ]
    messages = [message_row(*pair) for pair in [(1, 2), (2, 1), (3, 1), (1, None)]]
    data_dir = write_tables(tmp_path, feed_actions=feed, message_actions=messages)
    assert [
        row[1:]
        for row in collect_sorted_rows(dimensions.mart_reconciliation(spark, data_dir))
    ] == [
        ("likes", 0, 0, 0, 0, 0, 0),
        ("messages_received", 4, 1, 0, 1, 2, 4),
        ("messages_sent", 4, 0, 1, 1, 2, 4),
        ("views", 3, 1, 0, 0, 2, 4),
    ]


def test_audience_shift_is_mix_effect_by_source_and_rate_effect_by_os(spark, tmp_path):
    # CTR is 50% for organic users and 10% for users from ads on both days.
    feed = [
        feed_row(1, at(f"{day} 10:00"), action, source=source)
        for day, source, views, likes in [
            (19, "organic", 10, 5),
            (19, "ads", 10, 1),
            (20, "organic", 10, 5),
            (20, "ads", 30, 3),
        ]
        for action in ["view"] * views + ["like"] * likes
    ]
    decomposition_df = dimensions.ctr_change_decomposition(
        spark, write_tables(tmp_path, feed_actions=feed)
    )
    effects = {row[1]: row[2:] for row in collect_sorted_rows(decomposition_df)}
    assert effects["source"] == pytest.approx((0.2, -0.1, 0, -0.1))
    assert effects["os"] == pytest.approx((0.2, -0.1, -0.1, 0))


def test_short_wait_for_late_data_causes_false_and_missed_alerts(spark, tmp_path):
    buckets = [at("20 00:00") + n * BUCKET_INTERVAL for n in range(40)]
    feed = []
    for index, time in enumerate(buckets):
        n_on_time, n_late = {10: (1, 4), 20: (5, 20), 30: (25, 0)}.get(index, (5, 0))
        feed += [feed_row(1, time)] * n_on_time
        feed += [feed_row(1, time, delay=timedelta(minutes=25))] * n_late
    messages = [message_row(1, 2, time) for time in buckets]
    data_dir = write_tables(tmp_path, feed_actions=feed, message_actions=messages)
    actual = collect_sorted_rows(
        intraday.alert_wait_backtest(spark, data_dir, waits=(5, 30))
    )
    assert actual == [(5, "views", 1, 1, 1), (30, "views", 2, 0, 0)]


def test_triangles_and_communities_for_two_cliques_with_bridge_edge(spark, tmp_path):
    edges = [*combinations((1, 2, 3, 4), 2), *combinations((5, 6, 7), 2)] * 2 + [
        (5, 4),
        (8, 8),
    ]
    data_dir = write_tables(
        tmp_path, message_actions=[message_row(*edge) for edge in edges]
    )
    assert collect_sorted_rows(network.messenger_triangles(spark, data_dir)) == [
        *((user, 3, 3, 1.0) for user in (1, 2, 3)),
        (4, 4, 3, 0.5),
        (5, 3, 1, 1 / 3),
        *((user, 2, 1, 1.0) for user in (6, 7)),
    ]
    communities = [(user, 1, 4) for user in (1, 2, 3, 4)] + [
        (user, 5, 3) for user in (5, 6, 7)
    ]
    assert (
        collect_sorted_rows(network.messenger_communities(spark, data_dir))
        == communities
    )
