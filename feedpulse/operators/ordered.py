"""Order-dependent operators that avoid sorting all rows of a key in a single task.

A plain window partitioned by user puts a kiosk account's whole history on one executor. With
``split``, these operators sub-partition each key into blocks, do most of the work per block, and
combine only a few rows per block at the key level. Without it they use a plain window, which is
cheaper; :func:`feedpulse.operators.skew.apply_with_skew_split` picks the strategy for each key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL
from feedpulse.functions.times import to_slot_index


@dataclass(frozen=True)
class WindowStep:
    """A function that adds columns over a window, with its lookback and lookahead in rows."""

    apply: Callable[[DataFrame, WindowSpec], DataFrame]
    before: int = 0
    after: int = 0


def apply_window_step(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step: WindowStep,
    *,
    split: bool,
    block: timedelta = BUCKET_INTERVAL,
) -> DataFrame:
    """Apply ``step`` per key, ordered by ``time_col``, which must be non-null and unique per key.

    With ``split``, rows whose window frame fits inside their block are computed within that block.
    The remaining boundary rows are computed in a per-key window over only the rows near block
    boundaries, so the result is exact across gaps of any length.
    """
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    if not split:
        return step.apply(df, key_window)
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)

    def is_near_boundary(before: int, after: int) -> Column:
        lag_time = F.lag(time_col, before).over(block_window)
        lead_time = F.lead(time_col, after).over(block_window)
        return lag_time.isNull() | lead_time.isNull()

    margin = step.before + step.after
    flagged = df.withColumn("_block", to_slot_index(time_col, block)).withColumns(
        {
            "_at_seam": is_near_boundary(step.before, step.after),
            "_by_seam": is_near_boundary(margin, margin),
        }
    )
    interior_rows = step.apply(flagged, block_window).where("NOT _at_seam")
    boundary_rows = step.apply(flagged.where("_by_seam"), key_window).where("_at_seam")
    return interior_rows.unionByName(boundary_rows).drop(
        "_block", "_at_seam", "_by_seam"
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    *,
    split: bool,
    block: Column,
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its per-key total as ``<name>_total``.

    ``block`` must be non-decreasing in ``order_by`` order. It and the keys must be non-null.
    """
    df = df.withColumns(dict(measures))
    key_window = Window.partitionBy(*keys)
    key_totals = {f"{name}_total": F.sum(name).over(key_window) for name in measures}
    if not split:
        running_window = _cumulative_frame(
            key_window.orderBy(*order_by), Window.currentRow
        )
        return df.withColumns(
            {name: F.sum(name).over(running_window) for name in measures} | key_totals
        )

    df = df.withColumn("_block", block)
    preceding_blocks = _cumulative_frame(key_window.orderBy("_block"), -1)
    offsets = {
        f"_{name}_offset": F.sum(name).over(preceding_blocks) for name in measures
    }
    block_offsets = (
        df.groupBy(*keys, "_block")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns(offsets | key_totals)
        .drop(*measures)
    )
    running_window = _cumulative_frame(
        Window.partitionBy(*keys, "_block").orderBy(*order_by), Window.currentRow
    )
    running_totals = {
        name: F.sum(name).over(running_window) + F.zeroifnull(f"_{name}_offset")
        for name in measures
    }
    return (
        df.join(block_offsets, [*keys, "_block"])
        .withColumns(running_totals)
        .drop("_block", *offsets)
    )


def match_as_of(
    events: DataFrame,
    keys: Sequence[str],
    *,
    is_probe: Column,
    tolerance: timedelta,
    split: bool,
    forward: bool = False,
    strict: bool = False,
    block: timedelta = BUCKET_INTERVAL,
) -> DataFrame:
    """As-of join each probe to its key's nearest target (non-probe event) within ``tolerance``.

    Searches backward in ``time`` unless ``forward`` is set; ``strict`` excludes equal timestamps.
    Returns one row per key and probe ``time``, with the number of ``probes`` at that time and the
    ``matched_time``, which is null if unmatched. Uses a window over a shared timeline instead of a
    range join. With ``split``, each block is seeded with the nearest target from the blocks that
    precede it in window order.
    """
    nearest_agg, sort_order = (F.min, F.desc) if forward else (F.max, F.asc)
    event_time = F.col("time")
    candidate_time = F.col("_match")
    timeline = events.groupBy(*keys, "time").agg(
        F.count_if(is_probe).alias("probes"),
        F.max(F.when(~is_probe, event_time)).alias("_target"),
    )
    base_window = Window.partitionBy(*keys)
    if split:
        timeline = timeline.withColumn("_block", to_slot_index(event_time, block))
        preceding_blocks = _cumulative_frame(
            base_window.orderBy(sort_order("_block")), -1
        )
        seed_targets = (
            timeline.groupBy(*keys, "_block")
            .agg(
                nearest_agg("_target").alias("_target"), F.sum("probes").alias("probes")
            )
            .withColumn("_target", nearest_agg("_target").over(preceding_blocks))
            .where("probes > 0 AND _target IS NOT NULL")
            .selectExpr("* EXCEPT (probes)", "_target AS time", "0L AS probes")
        )
        timeline = timeline.unionByName(seed_targets)
        base_window = Window.partitionBy(*keys, "_block")
    search_window = _cumulative_frame(
        base_window.orderBy(sort_order("time")), -1 if strict else Window.currentRow
    )
    matched_time = F.when(
        F.abs(candidate_time - event_time) <= F.lit(tolerance), candidate_time
    ).alias("matched_time")
    return (
        timeline.withColumn("_match", nearest_agg("_target").over(search_window))
        .where("probes > 0")
        .select(*keys, "time", "probes", matched_time)
    )


def number_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    partial_aggs: Sequence[Column],
) -> DataFrame:
    """Sessionize each key's events, starting a new session after inactivity longer than ``gap``.

    Events in the same time slot of width ``gap`` always share a session, so each slot is
    pre-aggregated to one row with ``start_time``, ``end_time`` and the ``partial_aggs``. This bounds
    the rows per key by the number of slots, regardless of event volume. Returns these rows with a
    1-based ``session_number``, for the caller to finish the aggregation.
    """
    key_window = Window.partitionBy(key).orderBy("start_time")
    idle_time = F.col("start_time") - F.lag("end_time").over(key_window)
    return (
        events.groupBy(key, to_slot_index(time_col, gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("start_time"),
            F.max(time_col).alias("end_time"),
            *partial_aggs,
        )
        .withColumn("_resumes", idle_time > F.lit(gap))
        .withColumn(
            "session_number", (F.count_if("_resumes").over(key_window) + 1).cast("int")
        )
        .drop("_slot", "_resumes")
    )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
