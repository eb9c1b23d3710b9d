"""Tests of baselines and level shifts against per-series NumPy reference implementations."""

from collections import defaultdict
from itertools import pairwise

import numpy as np

from feedpulse.clock import BUCKET_INTERVAL
from feedpulse.plans.detectors import metric_level_shifts, robust_baselines
from tests.support import (
    assert_same_rows,
    at,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

READINGS = "SELECT DISTINCT * FROM metric_points WHERE isfinite(value)"


def clipped(values: np.ndarray) -> tuple:
    while len(values) > 1:
        inliers = values[abs(values - values.mean()) <= 3 * values.std(ddof=1) + 1e-9]
        if len(inliers) == len(values):
            return len(inliers), inliers.mean(), inliers.std(ddof=1)
        values = inliers
    return 1, values[0], None


def error(values: np.ndarray) -> float:
    return values.var() * len(values)


def reference_change_points(values: np.ndarray, threshold: float) -> list[int]:
    split_errors = {
        n: error(values[:n]) + error(values[n:]) for n in range(96, len(values) - 95)
    }
    split = min(split_errors, key=split_errors.get, default=None)
    if (
        split is None
        or np.ptp(values) == 0
        or error(values) - split_errors[split] <= threshold
    ):
        return []
    right_splits = [
        split + n for n in reference_change_points(values[split:], threshold)
    ]
    return [*reference_change_points(values[:split], threshold), split, *right_splits]


def test_baselines_match_per_group_sigma_clipping(spark, tables):
    groups = defaultdict(list)
    for app, metric, ts, value in collect_sorted_rows(run_sql(READINGS, tables)):
        groups[app, metric, ts.hour].append(value)
    expected = [
        (*key, len(values), *clipped(np.array(values)))
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(robust_baselines(spark, tables)), sorted(expected)
    )


def test_level_shifts_match_brute_force_binary_segmentation(spark, tables):
    series, expected = defaultdict(dict), []
    for app, metric, ts, value in collect_sorted_rows(run_sql(READINGS, tables)):
        series[app, metric][ts] = value
    for key, points in series.items():
        times, values = list(points), np.array(list(points.values()))
        splits = reference_change_points(values, error(values) / 10)
        mean_pairs = pairwise(segment.mean() for segment in np.split(values, splits))
        expected += [
            (*key, times[split], *pair)
            for split, pair in zip(splits, mean_pairs, strict=True)
        ]
    assert_same_rows(
        collect_sorted_rows(metric_level_shifts(spark, tables)), sorted(expected)
    )


def test_level_shift_ties_resolve_to_earliest_split(spark, tmp_path):
    values = [0.0] * 96 + [5.0] * 10 + [10.0] * 96
    points = [
        (1, "views", at("08 00:00") + n * BUCKET_INTERVAL, value)
        for n, value in enumerate(values)
    ]
    shifts_df = metric_level_shifts(spark, write_tables(tmp_path, metric_points=points))
    assert collect_sorted_rows(shifts_df) == [
        (1, "views", at("09 00:00"), 0.0, 1010 / 106)
    ]
