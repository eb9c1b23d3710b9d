"""An idle log stream raises exactly one alert, even without new input and across restarts."""

import time
from datetime import datetime, timedelta

from feedpulse.sinks.outbox import Outbox
from feedpulse.streaming.silence import SilenceAlerts
from feedpulse.streaming.silence_sql import STREAM_SILENCE_ALERTS
from tests.live import StreamJobHarness
from tests.support import (
    assert_matches_sql,
    at,
    feed_row,
    message_row,
    collect_sorted_rows,
)

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
LAST = at("20 10:07")
START = at("20 10:15")
DUE = at("20 11:00")


def items_sent(harness: StreamJobHarness) -> list[str]:
    return [
        item
        for (item,) in collect_sorted_rows(
            Outbox(harness.new_job().output).read().select("item")
        )
    ]


def test_timer_fires_pending_alert_once_after_restart(narrow, tmp_path):
    harness = StreamJobHarness(narrow, SilenceAlerts, tmp_path)
    # An invalid row advances the clock to two seconds before the deadline. No more input follows.
    null_user_row = message_row(None, 1, DUE - timedelta(seconds=2))
    harness.deliver(feed_actions=[feed_row(1, LAST)], message_actions=[null_user_row])
    assert harness.rows("*") == []
    query = harness.new_job().watch(
        str(harness.landing), processingTime="500 milliseconds"
    )
    try:
        poll_deadline = time.monotonic() + 40
        while not items_sent(harness) and time.monotonic() < poll_deadline:
            query.awaitTermination(0.3)
        batches_at_alert = len(query.recentProgress)
        while (
            len(query.recentProgress) < batches_at_alert + 2
            and time.monotonic() < poll_deadline
        ):
            query.awaitTermination(0.3)
    finally:
        query.stop()
    assert harness.rows("*") == [("feed", START, LAST, None)]
    assert items_sent(harness) == ["2024-01-20 10:15:00/feed"]


def test_alert_fires_at_exact_deadline_and_resolves_at_earliest_event(narrow, tmp_path):
    harness = StreamJobHarness(narrow, SilenceAlerts, tmp_path)
    harness.deliver(
        feed_actions=[feed_row(1, LAST)],
        message_actions=[message_row(1, 2, DUE - TICK)],
    )
    assert harness.rows("*") == []
    harness.deliver(message_actions=[message_row(1, 2, DUE)], crash=True)
    assert harness.rows("*") == [("feed", START, LAST, None)]
    harness.deliver(feed_actions=[feed_row(1, DUE + MINUTE)])
    assert harness.rows("resumed_at") == [(DUE + MINUTE,)]
    late_rows = [
        feed_row(1, DUE - n * MINUTE, delay=(n + 2) * MINUTE) for n in (28, 29)
    ]
    harness.deliver(feed_actions=late_rows)
    assert (
        harness.rows("resumed_at") == [(DUE - 28 * MINUTE,)]
        and len(items_sent(harness)) == 1
    )


def test_alert_is_retracted_when_delayed_events_arrive(narrow, tmp_path):
    harness = StreamJobHarness(narrow, SilenceAlerts, tmp_path)
    far_future = datetime(2400, 1, 1) + TICK
    harness.deliver(feed_actions=[feed_row(1, LAST)], clock_ticks=[(DUE,)])
    assert harness.rows("start_ts") == [(START,)]
    harness.deliver(feed_actions=[feed_row(1, START), feed_row(1, far_future)])
    assert harness.rows("*") == [("feed", at("20 10:30"), START, far_future)]


def test_single_batch_replay_matches_sql_and_notifies_once_per_alert(narrow, awkward):
    job = SilenceAlerts(narrow)
    assert_matches_sql(
        alerts_df := job.replay(awkward, 1), STREAM_SILENCE_ALERTS, awkward
    )
    assert Outbox(job.output).read().count() == alerts_df.count()
