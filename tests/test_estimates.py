"""Tests that approximate results stay within their stated error bounds."""

import math
from collections import defaultdict
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pytest

from feedpulse.clock import period_from_dates
from feedpulse.jobs import summaries
from feedpulse.operators.activity_sql import (
    ACTIVITY_CTE,
    EVENTS_CTE,
    LIKE_COUNT,
    VIEW_COUNT,
)
from feedpulse.plans import estimates
from feedpulse.plans.audience_sql import ROLLING_ACTIVE_USERS
from feedpulse.storage import Folder
from tests.support import (
    at,
    feed_row,
    message_row,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def test_active_users_are_within_five_percent(spark, tables):
    exact_sql = f"""WITH {ACTIVITY_CTE} SELECT date, count(*), dau, wau, mau
                FROM activity JOIN ({ROLLING_ACTIVE_USERS}) USING (date) GROUP BY ALL"""
    actual = collect_sorted_rows(summaries.approx_active_users(spark, tables))
    for row, expected in zip(
        actual, collect_sorted_rows(run_sql(exact_sql, tables)), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_incremental_sketches_match_full_recompute(spark, awkward, tmp_path):
    for start_date, end_date in [
        (date.min, date(2024, 1, 20)),
        (date(2024, 1, 20), date(2024, 2, 1)),
    ]:
        period = period_from_dates(start_date, end_date)
        incremental_df = summaries.approx_active_users(
            spark, awkward, period=period, output_dir=tmp_path
        )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        summaries.approx_active_users(spark, awkward)
    )


def test_audience_overlap_is_within_five_percent_for_every_date_range(spark, tables):
    users = defaultdict(set)
    statement = (
        f"WITH {ACTIVITY_CTE} SELECT DISTINCT date, in_feed, user_id FROM activity"
    )
    for day, in_feed, user in collect_sorted_rows(run_sql(statement, tables)):
        users[day, in_feed].add(user)
    days = sorted({day for day, _ in users})
    actual = collect_sorted_rows(summaries.approx_audience_overlap(spark, tables))
    assert [row[:2] for row in actual] == list(combinations_with_replacement(days, 2))
    for start_date, end_date, total, *segment_counts in actual:
        feed, messenger = (
            set().union(
                *(users[day, in_feed] for day in days if start_date <= day <= end_date)
            )
            for in_feed in (True, False)
        )
        audiences = (
            feed | messenger,
            feed - messenger,
            messenger - feed,
            feed & messenger,
        )
        exact = [len(audience) for audience in audiences]
        assert [total, *segment_counts] == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )
        assert min(segment_counts) >= 0 and sum(segment_counts) == total


def test_load_delay_quantiles_are_within_rank_error(spark, tables):
    statement = f"""WITH {EVENTS_CTE}
        SELECT if(in_feed, 'feed', 'message'), time::DATE,
               list((epoch_us(loaded_at) - epoch_us(time)) / 1e6)
        FROM events WHERE time IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted_rows(estimates.approx_load_delays(spark, tables))
    for row, (*key, delays) in zip(
        actual, collect_sorted_rows(run_sql(statement, tables)), strict=True
    ):
        assert row[:4] == (*key, len(delays), max(delays))
        for probability, quantile in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            assert np.mean(np.less(delays, quantile)) <= probability + 0.002
            assert np.mean(np.less_equal(delays, quantile)) >= probability - 0.002


def assert_heavy_hitters_are_found(spark, tables: str) -> None:
    statement = f"""WITH {EVENTS_CTE}
        SELECT date, role, id, count(*), (sum(count(*)) OVER (PARTITION BY date, role))::BIGINT
        FROM (SELECT time::DATE AS date, unnest([user_id, coalesce(post_id, receiver_id)]) AS id,
                     unnest(if(in_feed, ['feed_user', 'post'], ['sender', 'receiver'])) AS role
              FROM events WHERE time IS NOT NULL)
        WHERE id IS NOT NULL GROUP BY date, role, id"""
    exact = {
        row[:3]: row[3:] for row in collect_sorted_rows(run_sql(statement, tables))
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(estimates.approx_heavy_hitters(spark, tables))
    }
    assert {
        key for key, (events, total) in exact.items() if events >= total / 100
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        events = exact[key][0]
        assert total == exact[key][1] and events >= total / 200 >= abs(
            estimate - events
        )


def test_heavy_hitters_are_found(spark, tables):
    assert_heavy_hitters_are_found(spark, tables)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    users = [1] * 300 + list(range(10, 29_561)) + [2] * 149
    feed = [feed_row(user, at("20 12:00")) for user in users]
    assert_heavy_hitters_are_found(spark, write_tables(tmp_path, feed_actions=feed))


def assert_errors_match_resampling(spark, tables: str) -> None:
    statement = f"""WITH {ACTIVITY_CTE}
        SELECT date, source, list(views), list(likes)
        FROM (SELECT date, source, {VIEW_COUNT} AS views, {LIKE_COUNT} AS likes FROM activity
              WHERE action IN ('view', 'like') GROUP BY date, source, user_id)
        GROUP BY ALL HAVING sum(views) > 0"""
    rng = np.random.default_rng(1)
    actual = collect_sorted_rows(estimates.ctr_confidence_intervals(spark, tables))
    for row, (*key, views, likes) in zip(
        actual, collect_sorted_rows(run_sql(statement, tables)), strict=True
    ):
        ctr, std_error, lower, upper = row[3:]
        assert row[:4] == (*key, len(views), sum(likes) / sum(views))
        if len(views) < 100:
            assert (std_error, lower, upper) == (None, None, None)
            continue
        indices = rng.integers(len(views), size=(3000, len(views)))
        indices = indices[np.take(views, indices).any(axis=1)]
        bootstrap_ctrs = np.take(likes, indices).sum(axis=1) / np.take(
            views, indices
        ).sum(axis=1)
        assert std_error == pytest.approx(bootstrap_ctrs.std(), rel=0.2, abs=1e-12)
        assert (lower, upper) == pytest.approx(
            (ctr - 1.96 * std_error, ctr + 1.96 * std_error)
        )


def test_ctr_standard_errors_match_bootstrap(spark, tables):
    assert_errors_match_resampling(spark, tables)


def test_ctr_standard_errors_match_bootstrap_on_realistic_logs(spark, sample):
    assert_errors_match_resampling(spark, sample)


def test_ctr_standard_error_handles_views_skewed_to_one_user(spark, tmp_path):
    noon = at("20 12:00")
    feed = [feed_row(0, noon)] * 2000 + [feed_row(user, noon) for user in range(1, 150)]
    feed += [feed_row(user, noon, "like") for user in range(1, 60)]
    assert_errors_match_resampling(spark, write_tables(tmp_path, feed_actions=feed))


def test_panel_samples_ten_percent_of_users_with_all_their_events(
    spark, tables, tmp_path
):
    statement = f"""WITH {EVENTS_CTE}
        SELECT user_id, count(*) FILTER (in_feed), {VIEW_COUNT}, {LIKE_COUNT}, count(*) FILTER (NOT in_feed)
        FROM events WHERE user_id IS NOT NULL GROUP BY ALL"""
    all_users = collect_sorted_rows(run_sql(statement, tables))
    panel = collect_sorted_rows(
        summaries.sampled_user_panel(spark, tables, output_dir=tmp_path)
    )
    assert set(panel) <= set(all_users)
    assert abs(len(panel) - len(all_users) / 10) <= 1.2 * math.sqrt(len(all_users)) + 1
    stored_df = summaries.get_panel_table(
        Folder(spark, str(tmp_path)), "feed_actions"
    ).read()
    assert stored_df.count() == sum(row[1] for row in panel)


def test_panel_membership_depends_only_on_user_id(spark, tmp_path):
    feed_tables = write_tables(
        tmp_path / "a", feed_actions=[feed_row(n, None) for n in range(300)]
    )
    message_tables = write_tables(
        tmp_path / "b", message_actions=[message_row(n, 1) for n in range(600)]
    )
    feed_panel, message_panel = (
        {
            row[0]
            for row in collect_sorted_rows(
                summaries.sampled_user_panel(spark, tables_dir)
            )
        }
        for tables_dir in (feed_tables, message_tables)
    )
    assert feed_panel and feed_panel == {user for user in message_panel if user < 300}


@pytest.mark.parametrize(
    "figures",
    [
        [(3 + n % 5, n % 3) for n in range(100)] + [(1000, 0)] * 5,
        [(0, 1)] * 95 + [(1, 0)] * 5,
    ],
    ids=["five equal bots", "five equal viewers"],
)
def test_ctr_standard_error_handles_resamples_omitting_all_tied_users(
    spark, tmp_path, figures
):
    feed = [
        feed_row(user, at("20 12:00"), action)
        for user, (views, likes) in enumerate(figures)
        for action in ["view"] * views + ["like"] * likes
    ]
    assert_errors_match_resampling(spark, write_tables(tmp_path, feed_actions=feed))
