"""Unit tests for operators and column functions, using small, easily verified inputs."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL, alert_lookback_period, trailing_days_period
from feedpulse.functions import times
from feedpulse.functions.measures import round_half_even
from feedpulse.functions.text import format_decimal, format_signed_percent
from feedpulse.operators.bands import (
    BOUNDS,
    BandRule,
    centred_bands_step,
    anomaly_flags_step,
)
from feedpulse.operators.levels import sigma_clip
from feedpulse.operators.ordered import (
    match_as_of,
    apply_window_step,
    with_running_totals,
)
from feedpulse.operators.ranking import exact_quantiles
from feedpulse.operators.series import apply_over_buckets
from feedpulse.operators.skew import HotKeys
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    to_pandas,
    collect_sorted_rows,
)

SERIES_COLUMNS = {
    "case": "string",
    "metric": "string",
    "ts": "timestamp_ntz",
    "value": "double",
}
BASELINE_VALUES = [100, 102, 98, 101, 99, 100, 103, 97, 100]

# Each case holds the input values, then the last reading's expected bounds and (IQR, sigma) flags.
DETECTOR_CASES = {
    "steady": (
        [*BASELINE_VALUES, 101],
        (95.3333, 104.6667, 93.428, 106.572),
        (False, False),
    ),
    "spike": (
        [*BASELINE_VALUES, 200],
        (93.3333, 107.3333, 57.4243, 155.7757),
        (True, True),
    ),
    "drop": (
        [*BASELINE_VALUES, 20],
        (92.3333, 106.3333, 54.3561, 134.8439),
        (True, True),
    ),
    "marginal": (
        [*BASELINE_VALUES, 110],
        (93.3333, 107.3333, 91.2462, 109.9538),
        (True, True),
    ),
    "on the bound": ([100] * 7, (100, 100, 100, 100), (False, False)),
    "flat, then a step": (
        [100] * 6 + [101],
        (100, 100, 99.6195, 100.5139),
        (True, True),
    ),
    "too short": ([100] * 3 + [900], (None,) * 4, (False, False)),
    "nothing to smooth": (
        [100] * 4 + [900],
        (100, 100, -813.3126, 1333.3126),
        (True, False),
    ),
    "ctr": (
        [0.20, 0.21, 0.19, 0.20, 0.22, 0.20, 0.21, 0.19, 0.20, 0.60],
        (0.1606, 0.2481, 0.0741, 0.3659),
        (True, True),
    ),
}


def make_series_df(spark, values_by_case: dict):
    rows = [
        (
            case,
            "ctr" if case == "ctr" else "views",
            at("20 00:00") + n * BUCKET_INTERVAL,
            float(value),
        )
        for case, values in values_by_case.items()
        for n, value in enumerate(values)
    ]
    return make_dataframe(spark, SERIES_COLUMNS, rows)


def test_anomaly_flags_and_bounds_on_known_series(spark):
    series_df = make_series_df(
        spark, {case: values for case, (values, _, _) in DETECTOR_CASES.items()}
    )
    flagged_df = apply_over_buckets(series_df, anomaly_flags_step(), ["case"])
    rows = collect_sorted_rows(
        flagged_df.select("case", "ts", "iqr_flag", "sigma_flag", *BOUNDS)
    )
    latest_by_case = {row[0]: row[2:] for row in rows}
    for case, (_, bounds, flags) in DETECTOR_CASES.items():
        assert latest_by_case[case][:2] == flags, case
        assert latest_by_case[case][2:] == pytest.approx(bounds, abs=1e-4), case


def test_constant_series_of_any_magnitude_has_zero_spread_and_no_anomalies(spark):
    rng = random.Random(1)
    series_df = make_series_df(
        spark, {str(n): [rng.random() * 10 ** (n % 20)] * 16 for n in range(400)}
    )
    for rule in (BandRule(), BandRule(length=6), BandRule(length=12)):
        flagged_df = apply_over_buckets(series_df, anomaly_flags_step(rule), ["case"])
        assert flagged_df.where(
            "iqr_flag OR sigma_flag OR std != 0 OR iqr != 0"
        ).isEmpty()


@pytest.mark.parametrize("split", [False, True])
@pytest.mark.parametrize("n", [2, 5, 8])
def test_centred_bands_match_pandas_rolling_windows(spark, n, split):
    rng = np.random.default_rng(n)
    values = pd.Series(rng.normal(50, 5, 300)).mask(rng.random(300) < 0.03)
    bucket_offsets = np.cumsum(rng.choice([1] * 12 + [30, 400], 300))
    rows = [
        (
            "a",
            "views",
            at("01 00:00") + int(offset) * BUCKET_INTERVAL,
            None if math.isnan(value) else value,
        )
        for offset, value in zip(bucket_offsets, values, strict=True)
    ]
    step = centred_bands_step(BandRule(2.5, n))
    bands_df = apply_window_step(
        make_dataframe(spark, SERIES_COLUMNS, rows),
        ["case"],
        "ts",
        step,
        split=split,
        block=96 * BUCKET_INTERVAL,
    )
    window = values.rolling(n)
    q1 = window.quantile(0.25)
    q3 = window.quantile(0.75)
    sigma_margin = 2.5 * window.std()
    raw_bounds = [3.5 * q1 - 2.5 * q3, 3.5 * q3 - 2.5 * q1]
    raw_bounds += [window.mean() - sigma_margin, window.mean() + sigma_margin]
    expected = (
        pd.concat(raw_bounds, axis=1).rolling(n, center=True, min_periods=1).mean()
    )
    np.testing.assert_allclose(
        to_pandas(bands_df.orderBy("ts").select(*BOUNDS)), expected
    )


def test_band_rule_requires_at_least_two_readings():
    with pytest.raises(ValueError, match="two readings"):
        BandRule(length_by_metric={"ctr": 1})


@pytest.mark.parametrize("split", [False, True])
@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_brute_force(spark, split, forward, strict):
    rng = random.Random(1)
    tolerance = timedelta(minutes=50)
    events = [
        (
            rng.randrange(3),
            at("20 00:00") + timedelta(minutes=5 * rng.randrange(200)),
            n % 3 > 0,
        )
        for n in range(300)
    ]
    expected = []
    for key, time, _ in sorted({event for event in events if event[2]}):
        targets_by_gap = {
            (t - time) * (1 if forward else -1): t
            for k, t, is_probe in events
            if k == key and not is_probe
        }
        valid_gaps = [
            gap
            for gap in targets_by_gap
            if timedelta(seconds=strict) <= gap <= tolerance
        ]
        matched_time = targets_by_gap[min(valid_gaps)] if valid_gaps else None
        expected.append((key, time, events.count((key, time, True)), matched_time))
    matched_df = match_as_of(
        make_dataframe(
            spark,
            {"key": "int", "time": "timestamp_ntz", "is_probe": "boolean"},
            events,
        ),
        ["key"],
        is_probe=F.col("is_probe"),
        tolerance=tolerance,
        split=split,
        forward=forward,
        strict=strict,
    )
    assert collect_sorted_rows(matched_df) == expected


@pytest.mark.parametrize("split", [False, True])
def test_running_totals(spark, split):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    totals_df = with_running_totals(
        df, ["key"], ["id"], {"sum": F.col("id")}, split=split, block=F.expr("id DIV 7")
    )
    expected = [
        (n % 2, n, sum(range(n % 2, n + 1, 2)), 2450 + 50 * (n % 2)) for n in range(100)
    ]
    assert collect_sorted_rows(totals_df) == sorted(expected)


def test_exact_quantiles_match_numpy(spark):
    values = np.random.default_rng(1).exponential(10, 501).round(1)
    rows = [*((1, x) for x in values), (1, None), (2, 7.0)]
    df = make_dataframe(spark, {"key": "int", "x": "double"}, rows)
    probabilities = {"least": 0, "third": 1 / 3, "median": 0.5, "most": 1}
    actual = collect_sorted_rows(
        exact_quantiles(df, ["key"], "x", probabilities, block=F.floor("x"))
    )
    assert_same_rows(
        actual,
        [(1, *np.quantile(values, list(probabilities.values()))), (2, *[7.0] * 4)],
    )


@pytest.mark.parametrize("split", [False, True])
def test_sigma_clip_iterates_until_convergence(spark, split):
    values = [0.0, 2.0] * 15 + [100.0**n for n in range(1, 25)]
    df = make_dataframe(
        spark, {"key": "int", "value": "double"}, [(1, x) for x in values] + [(2, 5.0)]
    )
    actual = collect_sorted_rows(sigma_clip(df.coalesce(1), ["key"], 3, split=split))
    assert_same_rows(
        actual, [(1, 54, 30, 1.0, math.sqrt(30 / 29)), (2, 1, 1, 5.0, None)]
    )


def test_salting_distributes_hot_key_and_preserves_join_result(spark):
    facts_df = spark.range(900).selectExpr("IF(id < 300, -1L, id) AS key", "id")
    lookup_df = spark.range(-1, 800).selectExpr("id AS key", "id * 2 AS doubled")
    hot_keys = HotKeys.measure(facts_df, ["key"])
    assert len(hot_keys.hottest) == 1
    assert (
        hot_keys.scatter(facts_df)
        .groupBy(hot_keys.join_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 50
    )
    assert collect_sorted_rows(
        hot_keys.join(facts_df, lookup_df, "left")
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", "left"))


def test_time_conversions_are_exact_before_epoch_and_in_dst_gap(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2023, 3, 12, 2, 44, 59, 1),
    ]
    df = make_dataframe(spark, {"time": "timestamp_ntz"}, zip(timestamps)).select(
        times.from_instant(times.to_instant("time")),
        times.to_bucket_start(),
        times.epoch_seconds("time"),
        times.to_local_date("time", "Asia/Kolkata").cast("string"),
    )
    assert collect_sorted_rows(df) == [
        (timestamps[0], datetime(1969, 12, 31, 23, 45), -1, "1970-01-01"),
        (timestamps[1], datetime(2023, 3, 12, 2, 30), 1_678_589_099, "2023-03-12"),
    ]


def test_period_boundaries():
    assert trailing_days_period(at("21 00:00").date(), 7).start == at("14 00:00")
    for run_time in ("21 14:00", "21 14:14:59"):
        assert alert_lookback_period(at(run_time)).end == at("21 14:00")
    assert alert_lookback_period(at("21 00:00")).start == at("20 00:00")


def test_number_rounding_and_formatting(spark):
    df = make_dataframe(
        spark, {"x": "double"}, zip([None, -0.004, 0.125, 0.375, 12_345_678.0])
    )
    x = F.col("x")
    formatted_df = df.select(
        round_half_even(x, 2).cast("string"),
        format_decimal(x, 2),
        format_signed_percent(x),
    )
    assert collect_sorted_rows(formatted_df) == [
        (None, "n/a", "n/a"),
        ("0.0", "0.00", "0.00%"),
        ("0.12", "0.12", "+0.12%"),
        ("0.38", "0.38", "+0.38%"),
        ("1.2345678E7", "12345678.00", "+12345678.00%"),
    ]
