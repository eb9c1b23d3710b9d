"""Engagement metrics by OS, gender, age and source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.clock import Period
from feedpulse.functions.measures import ctr, totals, view_and_like_counts
from feedpulse.functions.times import to_event_date
from feedpulse.operators import activity
from feedpulse.operators.activity import (
    PROFILE_COLUMNS,
    TWO_WAY_CONDITION,
    attributable,
    drop_null_times,
)
from feedpulse.operators.ranking import top_per_group
from feedpulse.operators.skew import summary_join
from feedpulse.operators.slices import (
    FEED_DIMENSIONS,
    MART_DIMENSIONS,
    SLICE_KEYS,
    build_audience_cells,
    count_cell_users,
    build_mart_rows,
    slice_totals,
)
from feedpulse.plans.users import user_activity_enriched
from feedpulse.sources.schemas import FEED_MEASURES, MEASURES
from feedpulse.sources.tables import Tables, read_feed, read_logs
from feedpulse.storage import checkpoint


def slice_by_os(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Build the mart rows grouped by operating system."""
    return build_mart_rows(user_activity_enriched(spark, tables, period=period), ["os"])


def slice_by_gender(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Build the mart rows grouped by gender."""
    return build_mart_rows(
        user_activity_enriched(spark, tables, period=period), ["gender"]
    )


def slice_by_age(
    spark: SparkSession, tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Build the mart rows grouped by age in years."""
    return build_mart_rows(
        user_activity_enriched(spark, tables, period=period), ["age"]
    )


def corrected_dimension_mart(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the mart for all dates, correcting its known discrepancies.

    Rows use the activity date and include one-way messaging. Each user is counted once, using the
    profile from their latest feed row as of that date, or nulls if there is none yet.
    """
    feed, messages = read_logs(spark, tables)
    # Pre-aggregate to one row per profile to keep most of the work in a hash aggregation.
    daily_feed = (
        attributable(feed)
        .groupBy(to_event_date(), "user_id", *PROFILE_COLUMNS)
        .agg(
            F.struct(F.max("time"), *PROFILE_COLUMNS).alias("profile"),
            *view_and_like_counts(),
        )
    )
    as_of_window = Window.partitionBy("user_id").orderBy("event_date")
    users = (
        daily_feed.unionByName(
            activity.message_pair_contributions(messages), allowMissingColumns=True
        )
        .where("user_id IS NOT NULL")
        .groupBy(F.col("date").alias("event_date"), "user_id")
        .agg(F.max("profile").alias("profile"), *totals(*MEASURES))
        .withColumn("profile", F.max("profile").over(as_of_window))
        .select("event_date", "profile.*", *MEASURES)
    )
    return slice_totals(users, ["event_date"], MART_DIMENSIONS, MEASURES)


def mart_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile log totals with mart totals per day and measure.

    The mart drops rows without a user, the messages of users who did not both send and receive
    that day, and users without a profile. Users with multiple profiles are counted once for each.
    """
    feed, messages = read_logs(spark, tables)
    profile_counts = (
        activity.profiles(feed).groupBy("user_id").agg(F.count("*").alias("profiles"))
    )
    measures = [*FEED_MEASURES, "messages_sent", "messages_received"]
    drop_reason = (
        F.when(F.isnull("user_id"), "no_user")
        .when(~F.col("measure").isin(*FEED_MEASURES) & ~F.col("two_way"), "one_way")
        .when(F.isnull("profiles"), "no_profile")
    )
    return (
        activity.daily_activity(feed, messages)
        .join(profile_counts, "user_id", "left")
        .withColumn("two_way", F.expr(TWO_WAY_CONDITION))
        .unpivot(
            ["date", "user_id", "two_way", "profiles"], measures, "measure", "events"
        )
        .withColumn("loss", drop_reason)
        .groupBy("date", "measure")
        .agg(
            F.sum("events").alias("log_total"),
            *(
                F.expr(f"sum(IF(loss = '{reason}', events, 0)) AS {reason}")
                for reason in ("no_user", "one_way", "no_profile")
            ),
            F.expr(
                "sum(IF(loss IS NULL, events * (profiles - 1), 0)) AS double_counted"
            ),
            F.expr("sum(IF(loss IS NULL, events * profiles, 0)) AS mart_total"),
        )
    )


def engagement_cube(
    spark: SparkSession, tables: Tables, *, dimensions: Sequence[str] = FEED_DIMENSIONS
) -> DataFrame:
    """Compute daily feed users, views, likes and CTR for every subset of the dimensions.

    ``sliced_by`` names the grouping set, distinguishing a null value from a rolled-up dimension.
    """
    users = (
        drop_null_times(read_feed(spark, tables))
        .groupBy(to_event_date(), "user_id", *dimensions)
        .agg(*view_and_like_counts())
    )
    cells = build_audience_cells(users, ["date"], dimensions, FEED_MEASURES)
    grouping_sets = [["date"]]
    for name in dimensions:
        grouping_sets += [[*grouping_set, name] for grouping_set in grouping_sets]
    grouping_label = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    return (
        cells.groupingSets(grouping_sets, "date", *dimensions)
        .agg(
            F.when(grouping_label == "", "all")
            .otherwise(grouping_label)
            .alias("sliced_by"),
            count_cell_users().alias("users"),
            *totals(*FEED_MEASURES),
        )
        .select("date", "sliced_by", *dimensions, "users", *FEED_MEASURES, ctr())
    )


def metric_change_drivers(
    spark: SparkSession, tables: Tables, *, count: int = 3
) -> DataFrame:
    """Return the slices with the largest absolute day-over-day change per metric and dimension.

    ``pct_points`` is the slice's contribution to the metric's overall percent change. A slice
    present on only one of the two days counts as 0 on the other.
    """
    slices = _slices_with_previous_day(read_feed(spark, tables)).selectExpr(
        "date",
        *SLICE_KEYS,
        "stack(2, 'views', views, views_before, all_views_before,"
        " 'likes', likes, likes_before, all_likes_before)"
        " AS (metric, value, previous_value, previous_total)",
    )
    group_keys = ["date", "metric", "dimension"]
    changed = slices.withColumn("change", F.expr("value - previous_value")).where(
        "change != 0"
    )
    order_by = [F.abs("change").desc(), "dimension_value"]
    return top_per_group(changed, group_keys, order_by, count).selectExpr(
        *group_keys,
        "position",
        "dimension_value",
        "value",
        "previous_value",
        "change",
        "try_divide(change * 100, previous_total) AS pct_points",
    )


def ctr_change_decomposition(spark: SparkSession, tables: Tables) -> DataFrame:
    """Decompose the day-over-day CTR change into rate and mix effects.

    Per dimension, ``ctr_change`` is exactly the sum of ``rate_effect`` (each slice's CTR change,
    weighted by its average share of views) and ``mix_effect`` (the shift of views between slices).
    An ad campaign can lower the app's CTR through the mix alone. A slice with views on only one of
    the two days contributes only to the mix effect.
    """
    avg_share = "(try_divide(views, all_views) + try_divide(views_before, all_views_before)) / 2"
    slice_ctr_change = (
        "try_divide(likes, views) - try_divide(likes_before, views_before)"
    )
    return (
        _slices_with_previous_day(read_feed(spark, tables))
        .where("all_views > 0 AND all_views_before > 0")
        .groupBy("date", "dimension")
        .agg(
            F.expr("sum(likes) / sum(views) AS ctr"),
            F.expr(
                "sum(likes) / sum(views) - sum(likes_before) / sum(views_before) AS ctr_change"
            ),
            F.expr(
                f"coalesce(sum({avg_share} * ({slice_ctr_change})), 0) AS rate_effect"
            ),
        )
        .selectExpr("*", "ctr_change - rate_effect AS mix_effect")
    )


def _slices_with_previous_day(feed: DataFrame) -> DataFrame:
    """Return daily views and likes per slice, with totals (``all_``) and lags (``_before``).

    Only includes dates where the feed has rows for both that day and the previous day.
    """
    measures = ["views", "likes", "views_before", "likes_before"]
    # Emit each cell twice: for its own date, and as the next date's previous-day values.
    cells = checkpoint(
        drop_null_times(feed)
        .groupBy(to_event_date(), *FEED_DIMENSIONS)
        .agg(*view_and_like_counts())
        .selectExpr(
            *FEED_DIMENSIONS,
            "stack(2, date, true, views, likes, 0L, 0L, date + 1, false, 0L, 0L, views, likes)"
            f" AS (date, is_own_day, {', '.join(measures)})",
        )
    )
    daily_totals = (
        cells.groupBy("date")
        .agg(
            F.expr("bool_or(is_own_day) AND bool_or(NOT is_own_day) AS has_both_days"),
            *(F.expr(f"sum({name}) AS all_{name}") for name in measures),
        )
        .where("has_both_days")
    )
    return summary_join(
        slice_totals(cells, ["date"], FEED_DIMENSIONS, measures), daily_totals, ["date"]
    )
