"""Root cause analysis: attribute each alert to the traffic slices that explain it."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL, Period
from feedpulse.functions.measures import totals, view_and_like_counts
from feedpulse.functions.times import to_bucket_start, moment
from feedpulse.operators.activity import union_app_events, attributable
from feedpulse.operators.bands import DEFAULT_RULE, BandRule, anomaly_flags_step
from feedpulse.operators.kpis import ALERT_METRICS, bucket_metrics
from feedpulse.operators.ranking import top_per_group
from feedpulse.operators.series import apply_over_buckets, unpivot_metrics
from feedpulse.operators.skew import salted_join
from feedpulse.operators.slices import (
    FEED_DIMENSIONS,
    build_audience_cells,
    count_cell_users,
)
from feedpulse.sources.tables import Tables, read_logs
from feedpulse.storage import write_scratch_table

BASELINE_BUCKETS = 4
CANDIDATE_COLUMNS = (*FEED_DIMENSIONS, "post_id", "user_id")

# A slice can filter on any subset of the user attributes, in addition to a post, a user or both.
ATTRIBUTE_SETS = [
    subset
    for size in range(len(FEED_DIMENSIONS) + 1)
    for subset in combinations(FEED_DIMENSIONS, size)
]

# Score penalty per slice condition, so that simpler slices rank higher.
CONDITION_PENALTY = 0.1

_ALERT_KEYS = ["alert_ts", "metric"]
_BUCKET_KEYS = ["ts", "in_feed"]
_VOLUME_COLUMNS = ["views", "likes", "messages"]
_METRIC_VOLUME_SQL = """CASE WHEN metric IN ('views', 'ctr') THEN views WHEN metric = 'likes' THEN likes
                  WHEN metric = 'messages' THEN messages ELSE users END AS volume"""


def alert_root_causes(
    spark: SparkSession,
    tables: Tables,
    *,
    period: Period | None = None,
    count: int = 3,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the slices that best explain each alert in ``period`` (default: all history).

    An alert's ``change`` is its bucket's value minus the baseline from the four preceding buckets.
    ``explained`` is the slice's share of that change, and ``usual_share`` is its share of baseline
    traffic. ``score`` is highest for slices with a small baseline share that account for the change
    without overshooting it. ``sliced_by`` lists the columns that define the slice, or is ``all``
    if no slice stands out, for example when the change affects all users equally.

    For CTR, a slice's change is its actual likes minus the likes expected at the baseline CTR.
    Messages take the attributes of the sender's latest feed event as of the end of their bucket.
    A slice is dropped if a simpler one has the same ``explained`` and ``usual_share``. ``period``
    only filters the alerts; detection and attribution still use all preceding history.
    """
    history_period = period and Period(datetime.min, period.end + BUCKET_INTERVAL)
    feed, messages = map(attributable, read_logs(spark, tables, history_period))
    comparisons = _build_comparison_buckets(bucket_metrics(feed, messages), rule)
    if period is not None:
        ts = F.col("alert_ts")
        comparisons = comparisons.where(
            (ts >= moment(period.start)) & (ts < moment(period.end))
        )
    comparisons = write_scratch_table(comparisons)
    volumes = _aggregate_by_scope(
        feed, messages, comparisons.select(*_BUCKET_KEYS).distinct()
    )
    search_space = write_scratch_table(
        comparisons.join(_prune_scopes(volumes, comparisons), _ALERT_KEYS)
    )
    dedup_window = Window.partitionBy(
        *_ALERT_KEYS, F.round("explained", 9), F.round("usual_share", 9)
    )
    candidates = (
        _aggregate_slices(volumes, search_space)
        .join(search_space, [*_BUCKET_KEYS, "scope"])
        .selectExpr("*", "scope.*", _METRIC_VOLUME_SQL)
        .groupBy(*_ALERT_KEYS, "value", "change", "sliced_by", *CANDIDATE_COLUMNS)
        .agg(
            F.expr(
                "sum(weight * IF(metric = 'ctr', likes - usual * views, volume)) AS own_change"
            ),
            F.expr("coalesce(sum(share_weight * volume), 0) AS usual_share"),
            F.expr("max(conditions) AS conditions"),
        )
        .selectExpr(
            "*", "IF(conditions = 0, 1, try_divide(own_change, change)) AS explained"
        )
        .selectExpr(
            "*",
            f"""IF(conditions = 0, 0, round(least(explained, 2 - explained) - usual_share
                                            - conditions * {CONDITION_PENALTY}D, 9)) AS score""",
        )
        .where("score > 0 OR conditions = 0")
        .withColumn("simplest", F.min("conditions").over(dedup_window))
        .where("conditions = simplest")
    )
    sort_order = [F.desc("score"), "sliced_by", *CANDIDATE_COLUMNS]
    return (
        top_per_group(candidates, _ALERT_KEYS, sort_order, count)
        .where("conditions > 0 OR position = 1")
        .selectExpr(
            "alert_ts AS ts",
            "metric",
            "value",
            "change",
            "position",
            "sliced_by",
            *CANDIDATE_COLUMNS,
            "explained",
            "usual_share",
            "score",
        )
    )


def _build_comparison_buckets(buckets: DataFrame, rule: BandRule) -> DataFrame:
    """Return one row per alert and bucket ``ts``, covering the alert bucket and its baseline.

    The sum of a slice's measure weighted by ``weight`` is its change, and weighted by
    ``share_weight`` its baseline share. Both are linear, so a slice that is missing from a bucket
    needs no zero-filling.
    """
    baseline_window = (
        Window.partitionBy("metric").orderBy("ts").rowsBetween(-BASELINE_BUCKETS, -1)
    )
    wide_metrics = buckets.selectExpr("*", "views AS all_views", "likes AS all_likes")
    series = unpivot_metrics(
        wide_metrics, ["ts", "all_views", "all_likes"], ALERT_METRICS
    )
    # Express each metric as amount / units: likes / views for CTR, value / 1 bucket for the rest.
    series = series.selectExpr(
        "ts",
        "metric",
        "value",
        "IF(metric = 'ctr', all_likes, value) AS amount",
        "IF(metric = 'ctr', all_views, 1) AS units",
    ).withColumns(
        {
            "earlier": F.collect_list("ts").over(baseline_window),
            "amount_before": F.sum("amount").over(baseline_window),
            "units_before": F.sum("units").over(baseline_window),
        }
    )
    return (
        apply_over_buckets(series, anomaly_flags_step(rule))
        .where("is_alert")
        .withColumnRenamed("ts", "alert_ts")
        .selectExpr("*", "explode(array_append(earlier, alert_ts)) AS ts")
        .selectExpr(
            "ts",
            "metric NOT IN ('active_users_mess', 'messages') AS in_feed",
            "alert_ts",
            "metric",
            "value",
            "try_divide(amount_before, units_before) AS usual",
            "value - usual AS change",
            "try_divide(1, IF(ts = alert_ts, units, -units_before)) AS weight",
            "try_divide(int(ts != alert_ts), IF(metric = 'ctr', units_before, amount_before))"
            " AS share_weight",
        )
    )


def _aggregate_by_scope(
    feed: DataFrame, messages: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Aggregate volumes by bucket, user, post and attributes, then explode to one row per
    ``scope``: global, post, user, and user-post pair."""
    feed, messages = (
        log.withColumn("ts", to_bucket_start()) for log in (feed, messages)
    )
    user_window = Window.partitionBy("user_id").orderBy("ts")
    # Pre-aggregating limits each user's window partition to one row per 15-minute bucket.
    message_counts = (
        union_app_events(
            feed.withColumn("profile", F.struct("time", *FEED_DIMENSIONS)), messages
        )
        .groupBy("user_id", "ts")
        .agg(
            F.max("profile").alias("profile"),
            F.expr("count_if(NOT in_feed) AS messages"),
        )
        .withColumn("profile", F.max("profile").over(user_window))
        .where("messages > 0")
        .select(
            "ts",
            "user_id",
            "messages",
            *(f"profile.{name}" for name in FEED_DIMENSIONS),
        )
    )
    feed_counts = (
        feed.join(write_scratch_table(buckets.where("in_feed")), "ts", "left_semi")
        .groupBy("ts", "user_id", "post_id", *FEED_DIMENSIONS)
        .agg(*view_and_like_counts())
    )
    volumes = union_app_events(
        feed_counts,
        message_counts.join(buckets.where("NOT in_feed"), "ts", "left_semi"),
    )
    scope_exprs = (
        f"struct({post_expr} AS post_id, {user_expr} AS user_id)"
        for post_expr in ("post_id", "bigint(NULL)")
        for user_expr in ("user_id", "bigint(NULL)")
    )
    return write_scratch_table(volumes).selectExpr(
        "*", f"explode(array_distinct(array({', '.join(scope_exprs)}))) AS scope"
    )


def _prune_scopes(volumes: DataFrame, comparisons: DataFrame) -> DataFrame:
    """For each alert, keep only the scopes that could contain a slice with a positive score.

    The sum of a scope's contributions in the alert's direction is an upper bound on what any of
    its slices can explain. This prunes nearly all posts and users before slicing by attribute.
    """

    def bound_sql(term: str) -> str:
        return f"greatest(0, try_divide(weight * {term}, change))"

    upper_bound = f"IF(metric = 'ctr', {bound_sql('likes')} + {bound_sql('-usual * views')}, {bound_sql('volume')})"
    condition_count = "int(isnotnull(scope.post_id)) + int(isnotnull(scope.user_id))"
    return (
        volumes.groupBy(*_BUCKET_KEYS, "scope")
        .agg(
            F.expr("IF(scope.user_id IS NULL, count(*), 1) AS users"),
            *totals(*_VOLUME_COLUMNS),
        )
        .join(comparisons, _BUCKET_KEYS)
        .selectExpr("*", _METRIC_VOLUME_SQL)
        .groupBy(*_ALERT_KEYS, "scope")
        .agg(F.expr(f"sum({upper_bound}) AS reach"))
        .where(f"reach >= ({condition_count}) * {CONDITION_PENALTY}D")
        .drop("reach")
    )


def _aggregate_slices(volumes: DataFrame, search_space: DataFrame) -> DataFrame:
    """Compute additive alert metrics per slice for the buckets and scopes in ``search_space``."""
    keys = [*_BUCKET_KEYS, "scope"]
    user_volumes = (
        salted_join(
            volumes, write_scratch_table(search_space.select(*keys).distinct()), keys
        )
        .groupBy(*keys, "user_id", *FEED_DIMENSIONS)
        .agg(*totals(*_VOLUME_COLUMNS))
    )
    name_exprs = [F.when(F.grouping(name) == 0, name) for name in FEED_DIMENSIONS]
    name_exprs += [
        F.when(F.isnotnull(f"scope.{name}"), name) for name in ("post_id", "user_id")
    ]
    slice_columns = F.array_compact(F.array(*name_exprs)).alias("named")
    return (
        build_audience_cells(user_volumes, keys, FEED_DIMENSIONS, _VOLUME_COLUMNS)
        .groupingSets(
            [[*keys, *subset] for subset in ATTRIBUTE_SETS], *keys, *FEED_DIMENSIONS
        )
        .agg(
            slice_columns, count_cell_users().alias("users"), *totals(*_VOLUME_COLUMNS)
        )
        .selectExpr(
            "* EXCEPT (named)",
            "size(named) AS conditions",
            "IF(conditions = 0, 'all', array_join(named, ',')) AS sliced_by",
        )
    )
