"""End-to-end tests for the scheduled jobs: stored output, failure handling and restarts."""

from datetime import date, datetime, timedelta
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL, DAY, DEFAULT_CLOCK, DEFAULT_RUN_DATE
from feedpulse.jobs import (
    ingest,
    mart,
    mart_sql,
    reports,
    reports_sql,
    runs,
    upkeep,
    upkeep_sql,
)
from feedpulse.plans import reports_sql as charts_sql
from feedpulse.plans.logs import log_quality_audit, sql_source
from feedpulse.plans.reports import app_chart_series
from feedpulse.sinks.mart import Mart
from feedpulse.sinks.outbox import Outbox
from feedpulse.sources.exports import FEED_EXPORT
from feedpulse.sources.schemas import SchemaError
from feedpulse.sources.tables import read_feed, read_messages
from feedpulse.storage import Folder
from tests.support import (
    assert_matches_sql,
    at,
    feed_row,
    get_file_mtimes,
    message_row,
    collect_sorted_rows,
    write_tables,
)

NO_DELAY = timedelta(0)


@pytest.fixture(scope="module")
def five_users(tmp_path_factory) -> str:
    """User 2 has two profiles, 5 has no feed events; on Jan 20, 2 only sends and 3 only receives."""
    user_2_profile = {"gender": 1, "os": "Android", "source": "organic"}
    feed = [
        feed_row(1, at("13 09:00"), post_id=10),
        feed_row(4, at("13 09:30"), post_id=10, gender=1, age=40, source="organic"),
        feed_row(2, at("19 23:59:59"), post_id=10, age=30, **user_2_profile),
        feed_row(1, at("20 00:00"), post_id=10),
        feed_row(1, at("20 00:14:59"), "like", 10),
        feed_row(1, at("20 00:15"), post_id=11),
        feed_row(2, at("20 10:00"), post_id=11, age=31, **user_2_profile),
        feed_row(3, at("20 12:00"), "like", 12, os="Android"),
        feed_row(1, at("21 00:00"), post_id=13),
    ]
    pairs = [(1, 4), (1, 4), (4, 1), (2, 1), (5, 1), (1, 5), (1, 3)]
    messages = [
        message_row(1, 2, at("19 08:00")),
        *(message_row(*pair) for pair in pairs),
    ]
    tables_dir = tmp_path_factory.mktemp("five")
    return write_tables(tables_dir, feed_actions=feed, message_actions=messages)


def test_daily_mart_aggregates_by_dimension_and_exports_users(
    spark, five_users, tmp_path
):
    mart_df = mart.daily_dimension_mart(spark, five_users, output_dir=tmp_path)
    assert collect_sorted_rows(mart_df.drop("event_date")) == [
        ("age", "20", 2, 2, 3, 4, 3, 3),
        ("age", "30", 1, 0, 0, 0, 0, 0),
        ("age", "31", 1, 0, 0, 0, 0, 0),
        ("age", "40", 0, 0, 2, 1, 1, 1),
        ("gender", "0", 2, 2, 3, 4, 3, 3),
        ("gender", "1", 2, 0, 2, 1, 1, 1),
        ("os", "Android", 2, 1, 0, 0, 0, 0),
        ("os", "iOS", 2, 1, 5, 5, 4, 4),
    ]
    export_df = mart.get_user_export(Folder(spark, str(tmp_path))).read(
        DEFAULT_RUN_DATE
    )
    assert [row[0] for row in collect_sorted_rows(export_df)] == [1, 2, 2, 3, 4]


def test_repeated_daily_reports_send_one_message_each(spark, five_users, tmp_path):
    for _ in range(2):
        reports.feed_report(spark, five_users, output_dir=tmp_path)
        reports.app_report(spark, five_users, output_dir=tmp_path, channel="product")
    output = Folder(spark, str(tmp_path))
    app_message, feed_message = collect_sorted_rows(Outbox(output).read())
    assert feed_message[:4] == ("feed_report", "2024-01-20", "text", "default")
    assert (
        feed_message[4]
        == "<b>Feed report for 2024-01-20</b>\nDAU: 3\nLikes: 2\nViews: 3\nCTR: 0.667"
    )
    assert app_message[:4] == ("app_report", "2024-01-20", "text", "product")
    assert app_message[4].splitlines() == [
        "<b>App report for 2024-01-20</b>",
        "Active users: <b>5</b> (+150.00% on the day, +150.00% on the week)",
        "Only in the feed: <b>1</b>",
        "Only in the messenger: <b>2</b>",
        "In both: <b>2</b>",
        "New users: <b>1</b> (0.00% on the day, -50.00% on the week)",
        "New from ads: <b>1</b> (n/a on the day, 0.00% on the week)",
        "New organic: <b>0</b> (-100.00% on the day, -100.00% on the week)",
        "CTR: <b>0.667</b> (n/a on the day, n/a on the week)",
        "Views: <b>3</b> (+200.00% on the day, n/a on the week)",
        "Likes: <b>2</b> (n/a on the day, n/a on the week)",
        "Posts with any action: <b>3</b> (+200.00% on the day, n/a on the week)",
        "Messages: <b>7</b> (+600.00% on the day, n/a on the week)",
    ]
    for report, panel_count in [("feed_report", 4), ("app_report", 8)]:
        charts_df = reports.ReportArchive(output, report).charts.read()
        assert charts_df.select("panel").distinct().count() == panel_count


def test_latest_bucket_alerts_only_once_across_runs(spark, tmp_path):
    buckets = [at("21 13:45") - n * BUCKET_INTERVAL for n in range(10)]
    tables = write_tables(
        tmp_path / "tables",
        feed_actions=[feed_row(1, time) for time in buckets + buckets[:1]],
        message_actions=[message_row(1, 2, time) for time in buckets],
    )
    output = Folder(spark, str(tmp_path))
    # Placeholder URL for the test.
    dashboard_url = "https://dashboard.example/alerts"
    run_alerts = partial(
        reports.anomaly_alerts,
        spark,
        tables,
        dashboard=dashboard_url,
        output_dir=tmp_path,
    )
    assert (
        run_alerts(clock=DEFAULT_CLOCK - BUCKET_INTERVAL).isEmpty()
        and Outbox(output).read().isEmpty()
    )
    for clock in (DEFAULT_CLOCK, DEFAULT_CLOCK + BUCKET_INTERVAL):
        assert collect_sorted_rows(run_alerts(clock=clock).drop("message")) == [
            (buckets[0], "views", 2.0, -100.0)
        ]
    ((*metadata, message),) = collect_sorted_rows(Outbox(output).read())
    assert metadata == ["anomaly_alerts", "2024-01-21 13:45", "views", "default"]
    assert message.endswith(dashboard_url)
    charts_df = reports.ReportArchive(output, "anomaly_alerts").charts.read()
    assert charts_df.where("period = '2024-01-21 13:45'").count() == 10


def test_restart_runs_only_incomplete_jobs(spark, five_users, tmp_path, monkeypatch):
    attempts = []

    def fail(*args, **kwargs):
        attempts.append(kwargs)
        raise ConnectionError

    run = partial(runs.run_jobs, spark, five_users, str(tmp_path), retry_delay=NO_DELAY)
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(runs, "feed_report", fail)
        run(DEFAULT_CLOCK)
    assert len(attempts) == 3
    assert run(DEFAULT_CLOCK) == ["feed_report"]
    mtimes_before = get_file_mtimes(tmp_path)
    assert run(DEFAULT_CLOCK) == [] and get_file_mtimes(tmp_path) == mtimes_before
    assert run(DEFAULT_CLOCK + BUCKET_INTERVAL) == ["anomaly_alerts"]


def test_reports_become_due_at_11am():
    assert runs.get_due_jobs(at("21 10:59")) == [
        "daily_dimension_mart",
        "anomaly_alerts",
    ]
    assert runs.get_due_jobs(at("21 11:00")) == list(runs.JOBS)


def test_incremental_runs_match_full_recompute(spark, awkward, tmp_path):
    options = {
        "output_dir": str(tmp_path),
        "incremental": True,
        "retry_delay": NO_DELAY,
    }
    run = partial(runs.run_jobs, spark, **options)
    initial_tables = {
        "feed_actions": read_feed(spark, awkward).where(
            "loaded_at < TIMESTAMP_NTZ '2024-01-14'"
        ),
        "message_actions": read_messages(spark, awkward),
    }
    run(initial_tables, clock=DEFAULT_CLOCK - 7 * DAY, jobs=["daily_dimension_mart"])
    run(awkward, clock=DEFAULT_CLOCK, jobs=["daily_dimension_mart", "app_report"])
    output = Folder(spark, str(tmp_path))
    mart_df = (
        mart.open_mart(output).read().where(F.col("event_date") == DEFAULT_RUN_DATE)
    )
    assert_matches_sql(mart_df, mart_sql.DAILY_DIMENSION_MART, awkward)
    metrics_df = (
        reports.ReportArchive(output, "app_report").figures.read().drop("period")
    )
    assert_matches_sql(metrics_df, reports_sql.APP_REPORT, awkward)


def test_schema_validation_reports_invalid_column_before_any_write(
    spark, five_users, tmp_path
):
    feed_df = read_feed(spark, five_users)
    messages_df = read_messages(spark, five_users)
    missing_column_tables = {
        "feed_actions": feed_df,
        "message_actions": messages_df.drop("receiver_id"),
    }
    with pytest.raises(
        SchemaError, match="message_actions: column receiver_id is missing"
    ):
        runs.run_jobs(spark, missing_column_tables, str(tmp_path), DEFAULT_CLOCK)
    assert not list(tmp_path.iterdir())
    wrong_type_tables = {
        "feed_actions": feed_df.withColumn("age", F.lit("20")),
        "message_actions": messages_df,
    }
    with pytest.raises(SchemaError, match="column age is string, expected int"):
        log_quality_audit(spark, wrong_type_tables)


def test_resumed_backfill_loads_each_day_once(spark, five_users, tmp_path, monkeypatch):
    original_load, attempted_batches = Mart.load, []

    def load_but_fail_once(self, rows, days):
        attempted_batches.append([day.day for day in days])
        if len(attempted_batches) == 2:
            raise ConnectionError
        original_load(self, rows, days)

    monkeypatch.setattr(Mart, "load", load_but_fail_once)
    backfill = partial(
        mart.mart_backfill, spark, five_users, output_dir=tmp_path, days_per_step=2
    )
    with pytest.raises(ConnectionError):
        backfill(first_run_date=date(2024, 1, 20))
    assert_matches_sql(backfill(), mart_sql.MART_BACKFILL, five_users)
    assert attempted_batches == [[20, 21], [22], [14, 22]]


def test_ingest_overwrites_existing_load_and_appends_new_load(spark, tmp_path):
    # The second line is intentionally truncated.
    lines = [
        (1, "feed", "1\t2\tview\t2024-01-20 10:00:00\t0\t30\t\t\\N"),
        (2, "feed", "1\t2\tvi"),
    ]
    tables = write_tables(tmp_path / "tables", export_lines=lines)
    for load_id in ("first", "first", "second/2"):
        ingest.ingest_feed_log(spark, tables, load=load_id, output_dir=tmp_path)
    ingestor = ingest.LogIngestor(Folder(spark, str(tmp_path)), FEED_EXPORT)
    load_ids = ("first", "second/2")
    rejected_df = ingestor.quarantine.read()
    assert collect_sorted_rows(rejected_df) == [
        (2, "1\t2\tvi", "bad_shape", name) for name in load_ids
    ]
    parsed_df = ingestor.log.read().select("os", "source", "date", "load")
    assert collect_sorted_rows(parsed_df) == [
        ("", None, date(2024, 1, 20), name) for name in load_ids
    ]


def test_upserts_are_idempotent_and_order_independent(spark, awkward, tmp_path):
    output = Folder(spark, str(tmp_path))
    profile_table = upkeep.get_profile_table(output)
    first_seen_table = upkeep.get_first_seen_table(output)
    feed_df = read_feed(spark, awkward)
    for batch_df in (
        feed_df.where("day(loaded_at) > 10"),
        feed_df.where("day(loaded_at) < 21"),
        feed_df,
    ):
        upkeep.upsert_profiles(profile_table, batch_df)
        upkeep.upsert_first_seen(first_seen_table, batch_df)
    assert_matches_sql(
        profile_table.read().drop("loaded_at"),
        upkeep_sql.LATEST_PROFILE_UPSERT,
        awkward,
    )
    unchanged_sql = f"""SELECT * REPLACE (start_date AS previous_start_date, 'kept' AS outcome)
                    FROM ({upkeep_sql.FIRST_SEEN_MERGE})"""
    assert_matches_sql(first_seen_table.read(), unchanged_sql, awkward)


def test_restatement_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        restated_df = upkeep.late_row_restatement(spark, awkward, output_dir=tmp_path)
    assert_matches_sql(restated_df, upkeep_sql.LATE_ROW_RESTATEMENT, awkward)


def test_parameter_binding_prevents_sql_injection(spark, five_users):
    statement = "SELECT count(*) FROM feed_actions WHERE os = :os AND time >= :since"
    for os, count in [("Android", 2), ("x' OR 'a' = 'a", 0)]:
        parameters = {"os": os, "since": datetime(2024, 1, 20)}
        actual_df = sql_source(
            spark, five_users, statement=statement, parameters=parameters
        )
        assert collect_sorted_rows(actual_df) == [(count,)]


def test_corrected_load_removes_stale_rows_from_old_date_partition(spark, tmp_path):
    for day in (19, 20):
        lines = [(1, "feed", f"1\t2\tview\t2024-01-{day} 10:00:00\t0\t30\tiOS\tads")]
        tables = write_tables(tmp_path / str(day), export_lines=lines)
        stored_df = ingest.ingest_feed_log(
            spark, tables, load="é, 1:2", output_dir=tmp_path
        )
    assert collect_sorted_rows(stored_df.select("line_id", "time")) == [
        (1, at("20 10:00"))
    ]


def test_backfill_loads_late_arriving_day_between_completed_days(spark, tmp_path):
    for days in (["01", "03"], ["01", "02", "03"]):
        feed = [feed_row(1, at(f"{day} 10:00")) for day in days]
        tables = write_tables(tmp_path / str(len(days)), feed_actions=feed)
        stored_df = mart.mart_backfill(spark, tables, output_dir=tmp_path)
    assert {row[0].day for row in collect_sorted_rows(stored_df)} == {2, 3, 4}


def test_rerun_removes_stale_alert_from_outbox(spark, tmp_path):
    buckets = [at("21 13:45") - n * BUCKET_INTERVAL for n in range(10)]
    outbox_counts = []
    for extra_times in (buckets[:1], []):
        tables = write_tables(
            tmp_path / str(len(extra_times)),
            feed_actions=[feed_row(1, time) for time in buckets + extra_times],
            message_actions=[message_row(1, 2, time) for time in buckets],
        )
        reports.anomaly_alerts(spark, tables, output_dir=tmp_path)
        outbox_counts.append(Outbox(Folder(spark, str(tmp_path))).read().count())
    assert outbox_counts == [1, 0]


def test_alerts_finish_before_daily_job_retry_delay(
    spark, five_users, tmp_path, monkeypatch
):
    calls = []
    monkeypatch.setattr(runs, "anomaly_alerts", lambda *_, **__: calls.append("alerts"))
    monkeypatch.setattr(runs, "time", SimpleNamespace(sleep=calls.append))
    for job in runs.DAILY_JOBS:
        monkeypatch.setattr(runs, job, lambda *_, **__: 1 / 0)
    with pytest.raises(ExceptionGroup) as exc_info:
        runs.run_jobs(spark, five_users, str(tmp_path), DEFAULT_CLOCK)
    assert calls == ["alerts", 180, 180] and len(exc_info.value.exceptions) == 3


def test_app_report_compiles_without_codegen_fallback(spark, awkward):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.codegen.fallback", "false")
    assert_matches_sql(
        reports.app_report(strict_session, awkward), reports_sql.APP_REPORT, awkward
    )
    assert_matches_sql(
        app_chart_series(strict_session, awkward), charts_sql.APP_CHART_SERIES, awkward
    )


def test_restatement_recomputes_only_days_with_new_rows(spark, tmp_path):
    initial_rows = [
        feed_row(n, at(f"{day} 10:00"), delay=n * DAY)
        for day in (10, 11)
        for n in (0, 2)
    ]
    restate = partial(upkeep.late_row_restatement, spark, output_dir=tmp_path)
    restate(write_tables(tmp_path / "a", feed_actions=initial_rows))
    # Omit one row from Jan 10, so recomputing that day would change its metrics.
    updated_rows = [*initial_rows[1:], feed_row(3, at("11 10:00"), delay=9 * DAY)]
    restated_df = restate(
        write_tables(tmp_path / "b", feed_actions=updated_rows),
        loaded_since=at("20 00:00"),
    )
    assert [
        row[2:4] for row in collect_sorted_rows(restated_df.where("metric = 'dau'"))
    ] == [(1, 2), (1, 3)]
