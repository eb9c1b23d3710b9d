"""Estimates with known error bounds: load delays, heavy hitters and CTR confidence intervals."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.measures import deterministic_uniform, view_and_like_counts
from feedpulse.functions.times import to_event_date, seconds_between
from feedpulse.operators.activity import union_app_events, attributable, drop_null_times
from feedpulse.sources.schemas import FEED_MEASURES
from feedpulse.sources.tables import Tables, read_feed, read_logs
from feedpulse.storage import write_scratch_table

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96


def approx_load_delays(
    spark: SparkSession, tables: Tables, *, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quantiles of the event-to-load delay in seconds, per log and day.

    The quantiles indicate how long alerting should wait before closing a bucket. They come from a
    mergeable sketch whose rank error is at most the fraction ``rank_error`` of the day's rows.
    """
    delay = seconds_between("time", "loaded_at")
    quantiles = F.percentile_approx(delay, [0.5, 0.95, 0.99], math.ceil(1 / rank_error))
    return (
        drop_null_times(union_app_events(*read_logs(spark, tables)))
        .groupBy(F.expr("IF(in_feed, 'feed', 'message') AS log_name"), to_event_date())
        .agg(
            F.count("*").alias("events"),
            F.max(delay).alias("max_delay"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, tables: Tables, *, share: float = 0.01
) -> DataFrame:
    """Find feed users, posts, senders and receivers with at least ``share`` of a day's traffic.

    Each task keeps a fixed-size frequent-items sketch per day and role, and only the sketches
    are shuffled. The count error is less than a quarter of ``share``, so every id at or above
    ``share`` is reported and no id below half of it is.
    """
    feed, messages = read_logs(spark, tables)
    ids = feed.selectExpr(
        "time", "stack(2, 'feed_user', user_id, 'post', post_id) AS (role, id)"
    )
    ids = ids.union(
        messages.selectExpr(
            "time", "stack(2, 'sender', user_id, 'receiver', receiver_id)"
        )
    )
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(15 / share)
    return (
        drop_null_times(ids)
        .where("id IS NOT NULL")
        .groupBy(to_event_date(), "role")
        .agg(
            F.expr(f"approx_top_k(id, {top_k}, {max_tracked}) AS top"),
            F.count("*").alias("total"),
        )
        .selectExpr("date", "role", "inline(top) AS (id, events)", "total")
        .where(F.col("events") >= F.col("total") * (0.75 * share))
    )


def ctr_confidence_intervals(
    spark: SparkSession, tables: Tables, *, draws: int = 1000, min_users: int = 100
) -> DataFrame:
    """Compute daily CTR per source with a 95% confidence interval from a user-level bootstrap.

    A user's actions are not independent, and one kiosk account can skew a whole day, which a
    binomial interval would miss. This is a Poisson bootstrap with hash-based weights, so it is
    deterministic. The weights of k users with equal views and likes sum to a Poisson variate with
    mean k, which is drawn once, so cost scales with distinct (views, likes) pairs, not users.
    """
    group_keys = ["date", "source"]
    user_groups = write_scratch_table(
        attributable(read_feed(spark, tables))
        .where("action IN ('view', 'like')")
        .groupBy(to_event_date(), "source", "user_id")
        .agg(*view_and_like_counts())
        .groupBy(*group_keys, *FEED_MEASURES)
        .agg(
            F.count("*").alias("users"),
            F.xxhash64(*group_keys, *FEED_MEASURES).alias("seed"),
        )
    )
    cdfs = write_scratch_table(
        _build_poisson_cdfs(user_groups.select("users").distinct())
    )
    max_cdf_length = cdfs.agg(F.max(F.size("cumulative"))).first()[0] or 0
    replicates = (
        user_groups.join(cdfs, "users")
        # A few rows explode into many draws, so stop Spark from coalescing them into one task.
        .repartition(spark.sparkContext.defaultParallelism, *group_keys).withColumn(
            "draw", F.explode(F.sequence(F.lit(0), F.lit(draws)))
        )
    )
    return (
        _with_poisson_variate(
            replicates, deterministic_uniform("seed", "draw"), max_cdf_length
        )
        # Draw 0 is the original sample.
        .withColumn("weight", F.expr("IF(draw > 0, variate, users)"))
        .groupBy(*group_keys, "draw")
        .agg(
            F.sum("users").alias("users"),
            F.expr("try_divide(sum(weight * likes), sum(weight * views)) AS drawn_ctr"),
        )
        .groupBy(*group_keys, "users")
        .agg(
            F.expr("max(IF(draw = 0, drawn_ctr, NULL)) AS ctr"),
            # Round to remove floating-point noise from nondeterministic summation order.
            F.expr("round(stddev_samp(IF(draw > 0, drawn_ctr, NULL)), 9) AS std_error"),
        )
        .where("ctr IS NOT NULL")
        .withColumn(
            "std_error", F.when(F.col("users") >= min_users, F.col("std_error"))
        )
        .selectExpr(
            "*", f"ctr - {Z_95}D * std_error AS low", f"ctr + {Z_95}D * std_error AS up"
        )
    )


def _build_poisson_cdfs(means: DataFrame) -> DataFrame:
    """Build a Poisson CDF (``cumulative``) for each mean ``users``, starting at value ``least``.

    The CDFs are unnormalized and cover all values with non-negligible mass at double precision.
    """
    radius = "9 * sqrt(users) + 12"
    values = f"explode(sequence(greatest(0, floor(users - ({radius}))), ceil(users + {radius})))"
    cumulative_window = Window.partitionBy("users").orderBy("value")
    return (
        means.selectExpr("users", f"{values} AS value")
        .withColumn(
            "mass",
            F.exp(
                F.expr("sum(ln(users / greatest(value, 1)))").over(cumulative_window)
            ),
        )
        .withColumn("mass", F.sum("mass").over(cumulative_window))
        .groupBy("users")
        .agg(
            F.expr("min(value) AS least"),
            F.expr("sort_array(collect_list(mass)) AS cumulative"),
        )
    )


def _with_poisson_variate(
    df: DataFrame, uniform: Column, max_cdf_length: int
) -> DataFrame:
    """Add a ``variate`` column by inverting each row's CDF at ``uniform`` with a binary search."""
    df = df.withColumns(
        {"goal": uniform * F.element_at("cumulative", -1), "passed": F.lit(0)}
    )
    for power in reversed(range(max_cdf_length.bit_length())):
        probe_offset = f"passed + {2**power}"
        next_offset = (
            f"IF(get(cumulative, {probe_offset} - 1) <= goal, {probe_offset}, passed)"
        )
        df = df.withColumn("passed", F.expr(next_offset))
    return df.withColumn("variate", F.expr("least + passed"))
