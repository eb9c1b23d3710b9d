"""Sigma-clipped baselines and change point detection for time series."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.times import to_slot_index
from feedpulse.operators.bands import TOLERANCE
from feedpulse.operators.ordered import with_running_totals
from feedpulse.operators.series import SERIES_BLOCK
from feedpulse.storage import checkpoint, write_scratch_table

# The search for a segment's best split is parallelised in blocks of this many readings.
_SEARCH_BLOCK_SIZE = 1024

_MAX_BROADCAST_GROUPS = 100_000

_BASELINE_COLUMNS = ("readings", "kept", "mean", "std")


def sigma_clip(
    values: DataFrame, keys: Sequence[str], multiplier: float, *, split: bool
) -> DataFrame:
    """Remove each group's outliers beyond ``multiplier`` standard deviations until none remain.

    Returns each group's initial count (``readings``) and its final ``kept``, ``mean`` and ``std``.
    Without ``split``, each group is collected into a single array, so groups must be small.
    """
    clip = _clip_iteratively if split else _clip_in_array
    return clip(values, keys, f"{float(multiplier)}D").select(*keys, *_BASELINE_COLUMNS)


def candidate_change_points(
    series: DataFrame, keys: Sequence[str], *, split: bool
) -> DataFrame:
    """Return each reading with the count (``cut``) and sum (``cut_sum``) of earlier readings."""
    increments = {"position": F.lit(1), "sum": F.col("value")}
    return with_running_totals(
        series,
        keys,
        ["ts"],
        increments,
        split=split,
        block=to_slot_index("ts", SERIES_BLOCK),
    ).selectExpr(*keys, "ts", "value", "position - 1 AS cut", "sum - value AS cut_sum")


def detect_level_shifts(
    candidates: DataFrame, keys: Sequence[str], min_length: int, min_gain: float
) -> DataFrame:
    """Detect shifts in the mean of each series using binary segmentation.

    A segment is split at the point that most reduces its squared error, provided that each side has
    at least ``min_length`` readings and the reduction exceeds the fraction ``min_gain`` of the whole
    series' error. Each series therefore has fewer than 1 / ``min_gain`` change points. Each
    iteration scores the :func:`candidate_change_points` of all open segments in one join. Returns
    one row per change point with the first ``ts`` after it, ``mean_before`` and ``mean_after``.
    """
    candidates = write_scratch_table(candidates)
    open_segments = write_scratch_table(
        candidates.groupBy(*keys)
        .agg(
            F.expr(f"var_pop(value) * count(*) * {float(min_gain)}D AS threshold"),
            F.expr("named_struct('cut', 0L, 'cut_sum', 0D, 'ts', min(ts)) AS head"),
            F.expr(
                "named_struct('cut', count(*), 'cut_sum', sum(value), 'ts', max(ts)) AS tail"
            ),
        )
        .where("threshold > 0")
    )
    closed_segments = []
    while True:
        segments = write_scratch_table(
            _split_segments(open_segments, candidates, keys, min_length)
        )
        closed_segments.append(segments.where("NOT is_open"))
        open_segments = segments.where("is_open").drop("is_open")
        if open_segments.isEmpty():
            break
    window = Window.partitionBy(*keys).orderBy("ts")
    return (
        reduce(DataFrame.unionByName, closed_segments)
        .selectExpr(
            *keys,
            "head.ts",
            "(tail.cut_sum - head.cut_sum) / (tail.cut - head.cut) AS mean_after",
        )
        .withColumn("mean_before", F.lag("mean_after").over(window))
        .where("mean_before IS NOT NULL")
        .select(*keys, "ts", "mean_before", "mean_after")
    )


def _split_segments(
    segments: DataFrame, candidates: DataFrame, keys: Sequence[str], min_length: int
) -> DataFrame:
    """Split each segment in two if its best gain exceeds the threshold; otherwise close it."""
    gain = f"""IF(
        least(before, length - before) >= {int(min_length)},
        pow(length * sum_before - before * sum, 2) / (double(before) * (length - before) * length),
        NULL)"""
    block_ids = f"sequence(head.cut DIV {_SEARCH_BLOCK_SIZE}, tail.cut DIV {_SEARCH_BLOCK_SIZE})"
    return (
        candidates.selectExpr("*", f"cut DIV {_SEARCH_BLOCK_SIZE} AS run")
        .join(segments.selectExpr("*", f"explode({block_ids}) AS run"), [*keys, "run"])
        .where("cut >= head.cut AND cut < tail.cut")
        .selectExpr(
            "*",
            "tail.cut - head.cut AS length",
            "tail.cut_sum - head.cut_sum AS sum",
            "cut - head.cut AS before",
            "cut_sum - head.cut_sum AS sum_before",
        )
        .selectExpr("*", f"{gain} AS gain")
        .where("gain > threshold OR before = 0")
        .groupBy(*keys, "threshold", "head", "tail")
        .agg(F.expr("max(struct(gain, -cut, struct(cut, cut_sum, ts) AS at)) AS best"))
        .selectExpr("*", "coalesce(best.gain > threshold, false) AS is_cut")
        .selectExpr(
            *keys,
            "threshold",
            "is_cut",
            """inline(IF(is_cut,
                array(struct(head, best.at AS tail), struct(best.at AS head, tail)),
                array(struct(head, tail))))""",
        )
        .selectExpr(
            "* EXCEPT (is_cut)",
            f"is_cut AND tail.cut - head.cut >= {2 * min_length} AS is_open",
        )
    )


def _clip_in_array(
    values: DataFrame, keys: Sequence[str], multiplier: str
) -> DataFrame:
    """Sigma-clip each group by folding over its array; steps after convergence are no-ops."""

    def build_stats_sql(sample: str, previous_size: str) -> str:
        # Transforming a one-element array binds an intermediate result to a name.
        return f"""transform(array({sample}), xs -> aggregate(
            xs, 0D, (sum, x) -> sum + (x - xs[0]), sum -> named_struct(
                'sample', xs,
                'kept', bigint(size(xs)),
                'mean', xs[0] + sum / size(xs),
                'std', sqrt(try_divide(
                    aggregate(xs, 0D, (squares, x) -> squares + pow(x - xs[0] - sum / size(xs), 2)),
                    size(xs) - 1)),
                'settled', size(xs) IN (1, {previous_size}))))[0]"""

    inliers = (
        f"filter(s.sample, x -> abs(x - s.mean) <= {multiplier} * s.std + {TOLERANCE})"
    )
    clip_step = f"(s, unused) -> IF(s.settled, s, {build_stats_sql(inliers, 's.kept')})"
    return (
        values.groupBy(*keys)
        .agg(F.sort_array(F.collect_list("value")).alias("sample"))
        .selectExpr(
            *keys,
            "bigint(size(sample)) AS readings",
            f"aggregate(sample, {build_stats_sql('sample', '0')}, {clip_step}) AS clipped",
        )
        .select("*", "clipped.*")
    )


def _clip_iteratively(
    values: DataFrame, keys: Sequence[str], multiplier: str
) -> DataFrame:
    """Sigma-clip by alternating aggregation and filtering, without shuffling the values.

    A group's retained values always form a contiguous range, so their minimum and maximum
    determine both which values remain and whether another iteration is needed.
    """
    values = write_scratch_table(values.select(*keys, "value"))
    inliers = values.withColumn("readings", F.lit(None).cast("long"))
    max_deviation = f"{multiplier} * std + {TOLERANCE}"
    converged = []
    while True:
        group_stats = checkpoint(
            inliers.groupBy(*keys)
            .agg(
                F.expr("coalesce(max(readings), count(*)) AS readings"),
                F.expr("count(*) AS kept"),
                F.expr("avg(value) AS mean"),
                F.expr("stddev_samp(value) AS std"),
                F.expr("min(value) AS least"),
                F.expr("max(value) AS most"),
            )
            .selectExpr(
                "*",
                f"most > least AND greatest(most - mean, mean - least) > {max_deviation} AS unsettled",
            )
        )
        converged.append(group_stats.where("NOT unsettled"))
        unconverged = group_stats.where("unsettled")
        if (num_unconverged := unconverged.count()) == 0:
            return reduce(DataFrame.unionByName, converged)
        bounds = (
            F.broadcast(unconverged)
            if num_unconverged <= _MAX_BROADCAST_GROUPS
            else unconverged
        )
        inliers = values.join(bounds, list(keys)).where(
            f"value BETWEEN least AND most AND abs(value - mean) <= {max_deviation}"
        )
