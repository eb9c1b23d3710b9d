"""Tests that each send request is reported once, as delivered or overdue. All data is synthetic."""

import random
from datetime import datetime, timedelta

import duckdb

from feedpulse.sources.schemas import INPUTS
from feedpulse.streaming.delivery import DeliveryTracking, track_deliveries
from feedpulse.streaming.delivery_sql import DELIVERY_OUTCOMES
from tests.live import StreamJobHarness
from tests.support import arrow_table, at, make_dataframe, collect_sorted_rows

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
NOON = at("20 12:00")


def request(request_id: int, queued_at: datetime) -> tuple:
    return (request_id, "feed_report", "2024-01-19", "text", None, "hello", queued_at)


def test_pending_requests_survive_restarts_and_time_out_without_receipts(
    narrow, tmp_path
):
    harness = StreamJobHarness(narrow, DeliveryTracking, tmp_path)
    # The request stream is an hour ahead of the receipts; that alone must not emit any outcome.
    harness.deliver(
        send_requests=[
            request(1, NOON),
            request(2, NOON),
            request(3, NOON + 60 * MINUTE),
        ]
    )
    assert harness.rows("*") == []
    receipts = [(1, NOON + MINUTE), (1, NOON + 2 * MINUTE), (2, NOON + 10 * MINUTE)]
    later_request = request(4, NOON + 60 * MINUTE)
    harness.deliver(
        delivery_receipts=receipts, send_requests=[later_request], crash=True
    )
    assert harness.rows("request_id", "delivered_at") == [(1, NOON + MINUTE), (2, None)]
    state = harness.deliver(clock_ticks=[(NOON + 64 * MINUTE,)])
    assert harness.rows("request_id", "status") == [
        (1, "delivered"),
        *zip((2, 3, 4), ["overdue"] * 3),
    ]
    assert state == [0, 0]


def test_matches_receipts_that_arrive_before_their_requests(narrow, tmp_path):
    harness = StreamJobHarness(narrow, DeliveryTracking, tmp_path)
    receipts = [(0, NOON + MINUTE), (7, NOON + 60 * MINUTE)]
    harness.deliver(delivery_receipts=receipts, send_requests=[request(5, NOON)])
    harness.deliver(
        send_requests=[request(0, NOON)], clock_ticks=[(NOON + 4 * MINUTE,)]
    )
    assert harness.rows("request_id", "status") == [(0, "delivered"), (5, "overdue")]


def test_processes_receipts_in_batch_with_clock_tick_but_no_requests(narrow):
    requests_df = make_dataframe(
        narrow, INPUTS["send_requests"], [request(n, NOON) for n in (1, 2, 3)]
    )
    receipts = [(n, NOON + n * MINUTE) for n in (1, 2, 3)]
    receipts_df = make_dataframe(narrow, INPUTS["delivery_receipts"], receipts)
    outcomes_df = track_deliveries(narrow, requests_df, receipts_df)
    assert (
        collect_sorted_rows(outcomes_df.select("request_id", "delivered_at"))
        == receipts
    )


def test_stream_replay_matches_batch_join_at_time_boundaries(narrow):
    rng = random.Random(8)
    start_times = [
        datetime(1969, 12, 31, 23, 59),
        datetime(1970, 1, 1),
        NOON,
        datetime(2400, 1, 1),
    ]
    delays = [
        -TICK,
        0 * TICK,
        MINUTE,
        3 * MINUTE - TICK,
        3 * MINUTE,
        3 * MINUTE + TICK,
        9 * MINUTE,
    ]
    queued_times = [
        rng.choice(start_times) + rng.randrange(9) * (MINUTE + 333 * TICK)
        for _ in range(300)
    ]
    rows_by_table = {
        "send_requests": [request(n - 9, time) for n, time in enumerate(queued_times)],
        "delivery_receipts": [
            (n - 9, time + delay)
            for n, time in enumerate([*queued_times, NOON])
            for delay in rng.choices(delays, k=n % 4)
        ]
        + [(None, NOON), (1, None)],
    }
    with duckdb.connect() as connection:
        for name, rows in rows_by_table.items():
            connection.register(name, arrow_table(INPUTS[name], rows))
        expected = collect_sorted_rows(
            connection.sql(DELIVERY_OUTCOMES).to_arrow_table()
        )
    input_dfs = (
        make_dataframe(narrow, INPUTS[name], rows)
        for name, rows in rows_by_table.items()
    )
    assert collect_sorted_rows(track_deliveries(narrow, *input_dfs)) == expected
