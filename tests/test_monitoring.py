"""Outages trigger alerts, and alert runs are scheduled independently of the daily jobs."""

import threading
from datetime import date, timedelta
from functools import partial

from feedpulse.clock import BUCKET_INTERVAL
from feedpulse.jobs.runs import get_run_record
from feedpulse.jobs.schedule import judge_quarter_hour, keep_schedule, get_verdict_table
from feedpulse.plans.intraday import gap_filled_alerts
from feedpulse.sinks.outbox import Outbox
from feedpulse.storage import Folder
from tests.support import (
    at,
    feed_row,
    get_file_mtimes,
    message_row,
    collect_sorted_rows,
    write_tables,
)


def test_silence_alerts_detect_overnight_and_ongoing_outages_but_ignore_low_traffic(
    spark, tmp_path
):
    feed, messages = [], []
    for bucket_index in range(4 * 96 + 7):
        time = at("10 00:00") + bucket_index * BUCKET_INTERVAL
        # Overnight traffic varies enough that zero falls within the anomaly bands.
        user_ids = range(
            [0, 0, 3, 1, 0, 2][bucket_index % 6]
            if time.hour < 6
            else 5 + bucket_index % 3
        )
        feed += [feed_row(user_id, time) for user_id in user_ids]
        if not at("12 01:00") <= time < at("12 09:00"):
            messages += [message_row(user_id, 9, time) for user_id in user_ids]
    input_dir = write_tables(tmp_path, feed_actions=feed, message_actions=messages)
    alerts_df = gap_filled_alerts(spark, input_dir, clock=at("14 08:07")).where(
        "reason = 'silence'"
    )
    assert collect_sorted_rows(alerts_df.select("ts", "metric")) == [
        (at("12 03:45"), "active_users_mess"),
        (at("14 04:15"), "active_users_feed"),
        (at("14 04:15"), "active_users_mess"),
    ]


def test_message_outage_in_sample_data_triggers_alert(spark, sample):
    alerts_df = gap_filled_alerts(spark, sample).where(
        "metric = 'active_users_mess' AND value = 0"
    )
    assert date(2024, 1, 16) in {ts.date() for ts, *_ in collect_sorted_rows(alerts_df)}


def test_hung_daily_job_does_not_block_alerts_and_restart_is_idempotent(
    spark, tmp_path
):
    buckets = [at("21 10:45") - n * BUCKET_INTERVAL for n in range(10)]
    # The last bucket's second view arrives after the first run. Neither log has any later events.
    late_row = feed_row(1, buckets[0], delay=timedelta(minutes=20))
    input_dir = write_tables(
        tmp_path / "tables",
        feed_actions=[*(feed_row(1, time) for time in buckets), late_row],
        message_actions=[message_row(1, 2, time) for time in buckets],
    )
    output = Folder(spark, str(tmp_path))
    last_run_is_due = threading.Event()

    def hang_and_fail(scheduled_run):
        raise ConnectionError if last_run_is_due.wait(120) else TimeoutError

    def wait_until(scheduled_time):
        if scheduled_time == at("21 11:30"):
            last_run_is_due.set()

    run_schedule = partial(
        keep_schedule, spark, input_dir, output.path, at("21 10:46"), at("21 11:44")
    )
    failed_runs = run_schedule(
        daily={"feed_report": hang_and_fail}, wait_until=wait_until
    )
    assert failed_runs == [("feed_report", at("21 11:00"))]
    attempts = get_run_record(output, "feed_report", at("21 11:00")).attempts()
    assert attempts == [
        (at(f"21 11:0{minute}"), "ConnectionError") for minute in (0, 3, 6)
    ]
    views_df = (
        get_verdict_table(output).read().where("metric = 'views'").drop("metric", "run")
    )
    assert collect_sorted_rows(views_df) == [
        (at("21 11:00"), buckets[0], 1.0, False, False),
        (at("21 11:15"), buckets[0], 2.0, True, True),
        (at("21 11:30"), buckets[0], 2.0, True, False),
    ]
    assert collect_sorted_rows(Outbox(output).read().select("item")) == [
        ("2024-01-21 10:45:00/views",)
    ]
    mtimes = get_file_mtimes(tmp_path)
    assert run_schedule(daily={}) == [] and get_file_mtimes(tmp_path) == mtimes


def test_alert_run_does_not_read_runs_from_before_bucket_end(spark, tmp_path):
    buckets = [at("21 10:45") - n * BUCKET_INTERVAL for n in range(10)]
    input_dir = write_tables(
        tmp_path / "tables",
        feed_actions=[feed_row(1, time) for time in (buckets[0], *buckets)],
        message_actions=[message_row(1, 2, time) for time in buckets],
    )
    output = Folder(spark, str(tmp_path / "output"))
    judge_quarter_hour(input_dir, output, at("21 10:45"))
    # Corrupt the first run's files so that any later read of them fails.
    for file in get_file_mtimes(tmp_path / "output", "*.parquet"):
        file.write_bytes(b"ruined")
    for time in ("21 11:00", "21 11:07", "21 11:52"):
        judge_quarter_hour(input_dir, output, at(time))
    outbox_df = Outbox(output).read().select("period", "item")
    assert collect_sorted_rows(outbox_df) == [
        ("2024-01-21 11:00", "2024-01-21 10:45:00/views")
    ]
