"""Metrics, message text and chart data for the two daily reports and the alerts."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import (
    DAY,
    DEFAULT_CLOCK,
    DEFAULT_RUN_DATE,
    alert_lookback_period,
    trailing_days_period,
)
from feedpulse.functions.measures import round_half_even
from feedpulse.functions.text import (
    format_decimal,
    format_metric_value,
    format_signed_percent,
)
from feedpulse.operators import bands, kpis
from feedpulse.operators.activity import first_seen
from feedpulse.operators.bands import BOUNDS, DEFAULT_RULE, BandRule
from feedpulse.operators.kpis import AUDIENCE_SPLIT_METRICS, NEW_USER_METRICS
from feedpulse.operators.series import unpivot_metrics, with_pct_changes, with_previous
from feedpulse.plans.intraday import metrics_long
from feedpulse.sources.tables import Tables, read_feed, read_logs

FEED_REPORT_DAYS = 7
FEED_REPORT_METRICS = ("dau", "likes", "views", "ctr")

# Yesterday plus the preceding seven days, for the week-over-week comparison.
APP_REPORT_DAYS = 8

# Display labels for the app report metrics, in message order.
APP_REPORT_LABELS = {
    "dau": "Active users",
    "feed_only": "Only in the feed",
    "messenger_only": "Only in the messenger",
    "both_services": "In both",
    "new_users": "New users",
    "new_users_ads": "New from ads",
    "new_users_organic": "New organic",
    "ctr": "CTR",
    "views": "Views",
    "likes": "Likes",
    "uniq_posts": "Posts with any action",
    "messages": "Messages",
}


def build_feed_trend(
    spark: SparkSession, tables: Tables, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return feed KPIs for the week before ``run_date``, with ``message`` on yesterday's row."""
    message = F.format_string(
        "<b>Feed report for %s</b>\nDAU: %d\nLikes: %d\nViews: %d\nCTR: %s",
        F.col("date").cast("string"),
        "dau",
        "likes",
        "views",
        format_decimal(F.col("ctr"), 3),
    )
    feed = read_feed(
        spark, tables, period=trailing_days_period(run_date, FEED_REPORT_DAYS)
    )
    return kpis.feed_kpis(feed).select(
        "date",
        *FEED_REPORT_METRICS,
        F.when(_is_report_day(run_date), message).alias("message"),
    )


def build_feed_charts(trend: DataFrame) -> DataFrame:
    """Build chart data for the feed report's four panels from :func:`build_feed_trend` output."""
    return unpivot_metrics(trend, ["date"], FEED_REPORT_METRICS).selectExpr(
        "metric AS panel", "metric AS series", "string(date) AS x", "value AS y"
    )


def feed_chart_series(
    spark: SparkSession, tables: Tables, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the feed report's chart data: DAU, likes, views and CTR over seven days."""
    return build_feed_charts(build_feed_trend(spark, tables, run_date=run_date))


def build_app_overview(
    spark: SparkSession,
    tables: Tables,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Return eight days of app report metrics in wide format, omitting days with no events.

    Only the new-user metrics need earlier data. Pass the maintained first-seen table as ``starts``
    to avoid a full history scan.
    """
    if starts is None:
        starts = first_seen(read_feed(spark, tables))
    feed, messages = read_logs(
        spark, tables, trailing_days_period(run_date, APP_REPORT_DAYS)
    )
    return kpis.daily_overview(feed, messages, starts)


def build_app_figures(overview: DataFrame, run_date: date) -> DataFrame:
    """Return yesterday's 12 metrics with rounded percent changes, even if it had no events."""
    daily = _ensure_report_day_row(overview, run_date).fillna(
        0, ["dau", *NEW_USER_METRICS]
    )
    is_compared = ~F.col("metric").isin(*AUDIENCE_SPLIT_METRICS)
    rounded_changes = {
        name: F.when(is_compared, round_half_even(F.col(name), 2))
        for name in ("pct_1d", "pct_7d")
    }
    metrics = unpivot_metrics(daily, ["date"], list(APP_REPORT_LABELS))
    metrics_with_changes = with_pct_changes(metrics, ["metric"], "date")
    return metrics_with_changes.where(_is_report_day(run_date)).withColumns(
        rounded_changes
    )


def format_app_message(metrics: DataFrame) -> DataFrame:
    """Format the 12 rows from :func:`build_app_figures` as a single ``message`` row."""
    position = F.array_position(F.lit(list(APP_REPORT_LABELS)), F.col("metric")).cast(
        "int"
    )
    changes = F.format_string(
        " (%s on the day, %s on the week)",
        format_signed_percent(F.col("pct_1d")),
        format_signed_percent(F.col("pct_7d")),
    )
    line = F.format_string(
        "%s: <b>%s</b>%s",
        F.element_at(F.lit(list(APP_REPORT_LABELS.values())), position),
        format_metric_value(ctr_places=3),
        F.when(F.col("metric").isin(*AUDIENCE_SPLIT_METRICS), "").otherwise(changes),
    )
    lines = F.sort_array(F.collect_list(F.struct(position, line.alias("line"))))["line"]
    heading = F.format_string("<b>App report for %s</b>", F.col("date").cast("string"))
    return metrics.groupBy("date").agg(
        F.concat_ws("\n", heading, lines).alias("message")
    )


def build_app_charts(overview: DataFrame, run_date: date) -> DataFrame:
    """Build chart data for the app report's eight panels from :func:`build_app_overview` output."""
    # Each spec is (panel, series, x, y, predicate); the predicate selects the days to plot.
    day = "string(date)"
    has_content = "views IS NOT NULL"
    series_specs = [
        ("dau", "dau", day, "dau", "dau IS NOT NULL"),
        *(
            ("overlap", "overlap", f"'{name}'", name, "is_reported")
            for name in AUDIENCE_SPLIT_METRICS
        ),
        *((name, name, day, name, f"{name} > 0") for name in NEW_USER_METRICS[1:]),
        *(("likes_views", name, day, name, has_content) for name in ("likes", "views")),
        *(
            (name, name, day, name, has_content)
            for name in ("ctr", "uniq_posts", "messages")
        ),
    ]
    stack_args = ", ".join(
        "'{}', '{}', {}, double({}), {}".format(*spec) for spec in series_specs
    )
    return (
        _ensure_report_day_row(overview, run_date)
        .withColumn("is_reported", _is_report_day(run_date))
        .selectExpr(
            f"stack({len(series_specs)}, {stack_args}) AS (panel, series, x, y, is_drawn)"
        )
        .where("is_drawn")
        .drop("is_drawn")
    )


def app_chart_series(
    spark: SparkSession, tables: Tables, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the app report's chart data: audience, new users and content over eight days."""
    return build_app_charts(
        build_app_overview(spark, tables, run_date=run_date), run_date
    )


def alerting_series(
    spark: SparkSession,
    tables: Tables,
    *,
    clock: datetime = DEFAULT_CLOCK,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the time series of each metric whose latest bucket is outside both bands.

    Each series starts at 00:00 yesterday and has at most 192 buckets. The bands use a centred
    window. The latest bucket has no following rows, so its bands match those of the alert rule
    and one computation serves both the alert and its chart.
    """
    metric_window = Window.partitionBy("metric").orderBy("ts")
    series = metrics_long(spark, tables, period=alert_lookback_period(clock))
    series = with_previous(series, metric_window).withColumn(
        "is_latest", F.lead("ts").over(metric_window).isNull()
    )
    is_alerting = F.bool_or(F.col("is_latest") & bands.is_outside_both_bands()).over(
        Window.partitionBy("metric")
    )
    return (
        bands.with_bands(series, metric_window, rule, centred=True)
        .withColumn("alerts", is_alerting)
        .where("alerts")
        .select("metric", "ts", "value", *BOUNDS, "deviation_pct", "is_latest")
    )


def build_alert_charts(series: DataFrame) -> DataFrame:
    """Select the alert chart columns from :func:`alerting_series` output."""
    return series.select("metric", "ts", "value", *BOUNDS)


def alert_chart_series(
    spark: SparkSession,
    tables: Tables,
    *,
    clock: datetime = DEFAULT_CLOCK,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Return chart data for each alert at ``clock``: the metric and both bands since yesterday."""
    return build_alert_charts(alerting_series(spark, tables, clock=clock, rule=rule))


def format_alert_message(dashboard: str | None) -> Column:
    """Format the alert message from ``ts``, ``metric``, ``value`` and ``deviation_pct``."""
    text = F.format_string(
        "<b>Anomaly in %s</b>\nValue: %s\nDeviation from the previous bucket: %s\nBucket: %s",
        "metric",
        format_metric_value(ctr_places=2),
        format_signed_percent(F.col("deviation_pct")),
        F.col("ts").cast("string"),
    )
    return F.concat_ws("\n", text, F.lit(dashboard or None)).alias("message")


def _is_report_day(run_date: date) -> Column:
    return F.col("date") == run_date - DAY


def _ensure_report_day_row(overview: DataFrame, run_date: date) -> DataFrame:
    """Add a report day row with zero audience split counts if neither log has events that day."""
    report_day = overview.sparkSession.sql(
        "SELECT :day AS date", {"day": run_date - DAY}
    )
    return (
        overview.unionByName(report_day, allowMissingColumns=True)
        .groupBy("date")
        .agg(*(F.expr(f"max({name}) AS {name}") for name in APP_REPORT_LABELS))
        .fillna(0, list(AUDIENCE_SPLIT_METRICS))
    )
