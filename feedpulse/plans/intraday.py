"""Alerting metrics per 15-minute bucket over all history. Rows without a user are excluded."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL, DAY, WEEK, Period, current_bucket_start
from feedpulse.functions.measures import (
    ctr,
    sorted_quantile,
    totals,
    view_and_like_counts,
)
from feedpulse.functions.times import (
    to_bucket_start,
    to_event_date,
    epoch_seconds,
    moment,
    to_slot_index,
)
from feedpulse.operators.activity import union_app_events, attributable
from feedpulse.operators.bands import DEFAULT_RULE, BandRule, anomaly_flags_step
from feedpulse.operators.kpis import (
    ALERT_METRICS,
    BOTH_LOGS_HAVE_EVENTS,
    USAGE_COLUMNS,
    bucket_metrics,
    aggregate_usage,
    audience_usage_aggregates,
    user_usage_aggregates,
)
from feedpulse.operators.series import apply_over_buckets, time_of_day, unpivot_metrics
from feedpulse.operators.slices import (
    FEED_DIMENSIONS,
    SLICE_KEYS,
    build_audience_cells,
    count_cell_users,
    explode_slices,
)
from feedpulse.sources.schemas import FEED_MEASURES
from feedpulse.sources.tables import Tables, read_feed, read_logs, read_messages

FEED_METRICS = ("active_users_feed", "views", "likes", "ctr")


def feed_intraday(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Compute the feed's active users, views, likes and CTR per 15-minute bucket."""
    return (
        attributable(read_feed(spark, tables, period=period))
        .groupBy(to_bucket_start())
        .agg(
            F.count_distinct("user_id").alias("active_users_feed"),
            *view_and_like_counts(),
        )
        .select("ts", to_event_date("ts"), "active_users_feed", *FEED_MEASURES, ctr())
    )


def messages_intraday(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Count messages and distinct senders per 15-minute bucket."""
    return (
        attributable(read_messages(spark, tables, period=period))
        .groupBy(to_bucket_start())
        .agg(
            F.count_distinct("user_id").alias("active_users_mess"),
            F.count("*").alias("messages"),
        )
        .select("ts", to_event_date("ts"), "active_users_mess", "messages")
    )


def intraday_metrics(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Compute all six metrics for the 15-minute buckets in which both logs have events."""
    buckets = bucket_metrics(*read_logs(spark, tables, period))
    return buckets.select("ts", to_event_date("ts"), *ALERT_METRICS)


def metrics_long(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Unpivot :func:`intraday_metrics` into six (``ts``, ``value``) series for the detectors."""
    return unpivot_metrics(
        intraday_metrics(spark, tables, period=period), ["ts"], ALERT_METRICS
    )


def segment_anomaly_alerts(
    spark: SparkSession,
    tables: Tables,
    *,
    dimensions: Sequence[str] = FEED_DIMENSIONS,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the alerts the feed metrics would have raised per OS, gender, age and source segment.

    A fault on one platform can be masked in the totals but still show in that platform's series.
    """
    users = (
        attributable(read_feed(spark, tables))
        .groupBy(to_bucket_start(), "user_id", *dimensions)
        .agg(*view_and_like_counts())
    )
    segments = (
        explode_slices(
            build_audience_cells(users, ["ts"], dimensions, FEED_MEASURES), dimensions
        )
        .groupBy(*SLICE_KEYS, "ts")
        .agg(count_cell_users().alias("active_users_feed"), *totals(*FEED_MEASURES))
        .select("*", ctr())
    )
    series = unpivot_metrics(segments, [*SLICE_KEYS, "ts"], FEED_METRICS)
    flagged = apply_over_buckets(
        series, anomaly_flags_step(rule), [*SLICE_KEYS, "metric"]
    )
    return flagged.where("is_alert").select(*SLICE_KEYS, "metric", "ts", "value")


def gap_filled_alerts(
    spark: SparkSession,
    tables: Tables,
    *,
    clock: datetime | None = None,
    rule: BandRule = DEFAULT_RULE,
    missed_users: int = 12,
) -> DataFrame:
    """Return alerts over all history, filling empty buckets with zeros to detect outages.

    ``reason`` is ``bands`` for the standard rule. At night zero lies inside the bands, so each gap
    in a log also raises one ``silence`` alert when its cumulative expected user count reaches
    ``missed_users``. The expected count is the median for the same time of day over the previous
    week, so a single spike cannot inflate it.

    If ``clock`` is set, buckets closed by then are evaluated, even if both logs stopped earlier.
    The baseline is zero after a week of zeros, so longer gaps are only filled for a week plus the
    rule's lookback.
    """
    ts = F.col("ts")
    bucket_width = F.lit(BUCKET_INTERVAL)
    metric_window = Window.partitionBy("metric").orderBy("ts")
    events = attributable(union_app_events(*read_logs(spark, tables))).withColumn(
        "ts", to_bucket_start()
    )
    end = ts + bucket_width if clock is None else moment(current_bucket_start(clock))
    gap_length = (F.coalesce(F.lead(ts).over(metric_window), end) - ts).cast(
        "long"
    ) / BUCKET_INTERVAL.seconds - 1
    series = (
        unpivot_metrics(
            aggregate_usage(events.where(ts < end), "ts"), ["ts"], ALERT_METRICS
        )
        .withColumn(
            "filled",
            F.least(
                gap_length.cast("long"), F.lit(WEEK // BUCKET_INTERVAL + rule.history)
            ),
        )
        .selectExpr("*", "explode(sequence(0, filled)) AS step")
        .select(
            (ts + bucket_width * F.col("step")).alias("ts"),
            "metric",
            F.expr(
                "CASE WHEN step = 0 THEN value WHEN metric != 'ctr' THEN 0 END AS value"
            ),
        )
    )
    previous_week_window = (
        Window.partitionBy("metric", time_of_day())
        .orderBy(F.expr("unix_date(date(ts))"))
        .rangeBetween(-WEEK.days, -1)
    )
    history_days = F.floor(
        (ts - F.min(ts).over(metric_window)).cast("long") / DAY.total_seconds()
    )
    missing_peers = F.least(history_days, F.lit(WEEK.days)).cast("int") - F.size(
        "peers"
    )
    has_no_users = F.expr(
        "value = 0 AND metric IN ('active_users_feed', 'active_users_mess')"
    )
    gap_window = Window.partitionBy("metric", "last_heard").orderBy(ts)
    crosses_threshold = f"missed >= {missed_users} AND missed - usual < {missed_users}"
    return (
        apply_over_buckets(series, anomaly_flags_step(rule))
        .withColumn("peers", F.collect_list("value").over(previous_week_window))
        .withColumn(
            "peers",
            F.sort_array(F.concat("peers", F.array_repeat(F.lit(0.0), missing_peers))),
        )
        .withColumn("usual", F.when(has_no_users, sorted_quantile("peers", 0.5)))
        .withColumn("last_heard", F.max(F.when(~has_no_users, ts)).over(metric_window))
        .withColumn("missed", F.sum("usual").over(gap_window))
        .selectExpr(
            *("ts", "metric", "value", "deviation_pct"),
            f"CASE WHEN is_alert THEN 'bands' WHEN {crosses_threshold} THEN 'silence' END AS reason",
        )
        .where("reason IS NOT NULL")
    )


def alert_wait_backtest(
    spark: SparkSession,
    tables: Tables,
    *,
    waits: Sequence[int] = (0, 5, 30, 120),
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Measure how late data affects alerts if buckets are finalized ``waits`` minutes after ending.

    Per wait and metric, alerts are ``confirmed`` if the complete logs also raise them and
    ``spurious`` otherwise; ``missed`` alerts are raised only by the complete logs.
    """
    waits_sql = f"array({', '.join(str(int(wait)) for wait in waits)})"
    bucket_end = (to_slot_index("time", BUCKET_INTERVAL) + 1) * BUCKET_INTERVAL.seconds
    lateness = epoch_seconds("loaded_at") - bucket_end
    min_wait = F.coalesce(
        *(F.when(lateness < 60 * wait, wait) for wait in sorted(waits))
    )
    # A null wait represents the complete logs. Pre-aggregate rows before exploding them per wait.
    usage = (
        attributable(union_app_events(*read_logs(spark, tables)))
        .groupBy(to_bucket_start(), "user_id", min_wait.alias("needed"))
        .agg(*user_usage_aggregates())
        .selectExpr("*", f"explode(array_append({waits_sql}, NULL)) AS wait")
        .where("wait IS NULL OR wait >= needed")
        .groupBy("wait", "ts", "user_id")
        .agg(*totals(*USAGE_COLUMNS))
        .groupBy("wait", "ts")
        .agg(*audience_usage_aggregates())
        .where(BOTH_LOGS_HAVE_EVENTS)
    )
    series = unpivot_metrics(usage.select("*", ctr()), ["wait", "ts"], ALERT_METRICS)
    return (
        apply_over_buckets(series, anomaly_flags_step(rule), ["wait", "metric"])
        .where("is_alert")
        .groupBy("ts", "metric")
        .agg(
            F.expr("collect_set(wait) AS raised_at"),
            F.expr("bool_or(wait IS NULL) AS is_real"),
        )
        .selectExpr("*", f"explode({waits_sql}) AS wait_minutes")
        .selectExpr("*", "array_contains(raised_at, wait_minutes) AS is_raised")
        .groupBy("wait_minutes", "metric")
        .agg(
            F.expr("count_if(is_raised AND is_real) AS confirmed"),
            F.expr("count_if(is_raised AND NOT is_real) AS spurious"),
            F.expr("count_if(is_real AND NOT is_raised) AS missed"),
        )
    )
