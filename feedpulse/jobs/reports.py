"""Reporting and notification jobs: the feed report, the app report and the anomaly alerts.

Each job writes its metrics and chart data under its reporting period, then posts its messages to
the outbox as the last step. Rerunning a period overwrites all three outputs.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.clock import (
    BUCKET_INTERVAL,
    DAY,
    DEFAULT_CLOCK,
    DEFAULT_RUN_DATE,
    current_bucket_start,
)
from feedpulse.functions.measures import round_half_even
from feedpulse.operators.bands import BOUNDS, DEFAULT_RULE, BandRule
from feedpulse.plans import reports
from feedpulse.sinks.outbox import Outbox
from feedpulse.sinks.releases import ReleasedTable
from feedpulse.sources.schemas import Columns
from feedpulse.sources.tables import Tables
from feedpulse.storage import Folder, checkpoint, output_folder

_PANEL_SCHEMA = {"panel": "string", "series": "string", "x": "string", "y": "double"}
_METRIC_SCHEMA = {"ts": "timestamp_ntz", "metric": "string", "value": "double"}

# Report name -> (metrics schema, chart data schema).
_REPORT_SCHEMAS: Mapping[str, tuple[Columns, Columns]] = {
    "feed_report": (
        {
            "date": "date",
            **dict.fromkeys(("dau", "likes", "views"), "bigint"),
            "ctr": "double",
            "message": "string",
        },
        _PANEL_SCHEMA,
    ),
    "app_report": (
        {
            "date": "date",
            "metric": "string",
            **dict.fromkeys(("value", "pct_1d", "pct_7d"), "double"),
        },
        _PANEL_SCHEMA,
    ),
    "anomaly_alerts": (
        {**_METRIC_SCHEMA, "deviation_pct": "double", "message": "string"},
        {**_METRIC_SCHEMA, **dict.fromkeys(BOUNDS, "double")},
    ),
}


class ReportArchive:
    """A report's metrics (``figures``) and chart data (``charts``), partitioned by ``period``."""

    def __init__(self, output: Folder, report: str):
        self.figures, self.charts = (
            ReleasedTable(
                output / report / name, {**schema, "period": "string"}, "period"
            )
            for name, schema in zip(
                ("figures", "charts"), _REPORT_SCHEMAS[report], strict=True
            )
        )

    def store(
        self, period: str, metrics_df: DataFrame, charts_df: DataFrame
    ) -> DataFrame:
        """Overwrite one period and return its metrics as read back from storage.

        Readers see the previous version until both the metrics and the chart data are staged.
        """
        staged_releases = [
            (table, table.stage(df.withColumn("period", F.lit(period)), clear=[period]))
            for table, df in [(self.figures, metrics_df), (self.charts, charts_df)]
        ]
        for table, release in staged_releases:
            table.publish(release)
        return self.figures.read(period).drop("period")


def format_day_period(run_date: date) -> str:
    """Return the period key for a daily job: the day before ``run_date``."""
    return str(run_date - DAY)


def format_bucket_period(clock: datetime) -> str:
    """Return the period key for alerts: the latest closed bucket as of ``clock``."""
    return f"{current_bucket_start(clock) - BUCKET_INTERVAL:%Y-%m-%d %H:%M}"


def feed_report(
    spark: SparkSession,
    tables: Tables,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    channel: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the previous day's feed DAU, likes, views and CTR; return them with the weekly trend.

    No message is posted for a day without feed rows.
    """
    trend_df = checkpoint(reports.build_feed_trend(spark, tables, run_date=run_date))
    output = output_folder(spark, output_dir)
    archive = ReportArchive(output, "feed_report")
    stored_df = archive.store(
        format_day_period(run_date), trend_df, reports.build_feed_charts(trend_df)
    )
    messages_df = _to_daily_text_items(stored_df.dropna(subset="message"))
    Outbox(output).post(
        "feed_report", format_day_period(run_date), messages_df, channel
    )
    return stored_df


def app_report(
    spark: SparkSession,
    tables: Tables,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    channel: str | None = None,
    output_dir: str | None = None,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Report the previous day's audience, new users and content, with daily and weekly changes.

    Returns one row per metric. ``starts`` is an optional, incrementally updated first-seen table.
    """
    overview_df = checkpoint(
        reports.build_app_overview(spark, tables, run_date=run_date, starts=starts)
    )
    output = output_folder(spark, output_dir)
    stored_df = ReportArchive(output, "app_report").store(
        format_day_period(run_date),
        reports.build_app_figures(overview_df, run_date),
        reports.build_app_charts(overview_df, run_date),
    )
    messages_df = _to_daily_text_items(reports.format_app_message(stored_df))
    Outbox(output).post("app_report", format_day_period(run_date), messages_df, channel)
    return stored_df


def anomaly_alerts(
    spark: SparkSession,
    tables: Tables,
    *,
    clock: datetime = DEFAULT_CLOCK,
    channel: str | None = None,
    dashboard: str | None = None,
    rule: BandRule = DEFAULT_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Post and return an alert for each metric whose latest closed bucket is outside both bands.

    Messages end with the ``dashboard`` link. They are keyed by the anomalous bucket, so later runs
    do not post duplicates while a log has no new rows and its latest bucket stays the same.
    """
    series_df = checkpoint(
        reports.alerting_series(spark, tables, clock=clock, rule=rule)
    )
    alerts_df = series_df.where("is_latest").select(
        "ts",
        "metric",
        "value",
        round_half_even(F.col("deviation_pct"), 2).alias("deviation_pct"),
        reports.format_alert_message(dashboard),
    )
    output = output_folder(spark, output_dir)
    archive = ReportArchive(output, "anomaly_alerts")
    stored_df = archive.store(
        format_bucket_period(clock), alerts_df, reports.build_alert_charts(series_df)
    )
    messages_df = stored_df.selectExpr(
        "left(string(ts), 16) AS period", "metric AS item", "message"
    )
    Outbox(output).post(
        "anomaly_alerts", format_bucket_period(clock), messages_df, channel
    )
    return stored_df


def _to_daily_text_items(messages_df: DataFrame) -> DataFrame:
    return messages_df.selectExpr("string(date) AS period", "'text' AS item", "message")
