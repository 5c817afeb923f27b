"""Tests that results sensitive to floating-point summation error do not depend on slice size."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.rows import at, trade
from tickloom.operators import profiles, signals, speed, tape
from tickloom.operators.exact_sums import ExactSum
from tickloom.operators.lead_bars import delta_bars
from tickloom.operators.slices import DEFAULT_SLICE_ROWS, SLICE_ROWS_CONF
from tickloom.runtime import create_local_dataframe

RNG = random.Random(7)
DELTAS = {
    "tenths": RNG.choices([0.1, 0.8, -0.1], k=4000),
    "thirds": [1 / 3] * 700,
    "mixed": RNG.choices(
        [0.1, -0.8, 1 / 3, 49.9999999996, -1e12], [50, 50, 50, 5, 1], k=700
    ),
}


@pytest.fixture(params=[4, 1000, DEFAULT_SLICE_ROWS])
def ticks(request, spark, tiny_slices):
    """Build ticks for each symbol that span midnight and cycle through seven prices."""
    spark.conf.set(SLICE_ROWS_CONF, request.param)
    return rows.ticks(
        spark,
        [
            trade(at(179 + i / 100), delta, symbol, price=i % 7)
            for symbol, deltas in DELTAS.items()
            for i, delta in enumerate(deltas)
        ],
    )


def test_exact_sum_matches_fsum_across_double_range(spark):
    groups = [
        [1e300, 5e-324, -1e300],
        [0.1] * 10,
        [1e12, 0.001, -1e12],
        [0.0],
        DELTAS["mixed"],
    ]
    input_rows = [(g, x) for g, group in enumerate(groups) for x in group]
    df = create_local_dataframe(spark, "g int, x double", input_rows)
    exact_sum = ExactSum(df, "x")
    sums_df = (
        exact_sum.split(df)
        .groupBy("g")
        .agg(*(F.sum(limb).alias(limb) for limb in exact_sum.limbs))
    )
    actual_df = exact_sum.rounded(sums_df, "total").select("g", "total")
    assert to_sorted_rows(actual_df) == list(enumerate(map(math.fsum, groups)))


def test_volume_bars(ticks):
    expected = Counter(
        (symbol, math.floor(float(prior_volume) / 5))
        for symbol, deltas in DELTAS.items()
        for prior_volume in accumulate(
            (abs(Fraction(delta)) for delta in deltas[:-1]), initial=0
        )
    )
    actual_df = tape.volume_bars(ticks, 5).select("symbol", "bar_no", "trades_count")
    assert_rows_equal(
        actual_df, [(*bar_key, count) for bar_key, count in expected.items()]
    )


def test_delta_bars(ticks):
    expected = []
    for symbol, deltas in DELTAS.items():
        bar_no, bar_deltas = 0, []
        for remaining, delta in zip(reversed(range(len(deltas))), deltas):
            bar_deltas.append(delta)
            net_delta = math.fsum(bar_deltas)
            if abs(net_delta) >= 50 or not remaining:
                expected.append(
                    (symbol, bar_no, abs(net_delta) >= 50, len(bar_deltas), net_delta)
                )
                bar_no, bar_deltas = bar_no + 1, []
    columns = ("symbol", "bar_no", "closed", "trades_count", "delta_contracts")
    assert sorted(to_sorted_rows(delta_bars(ticks).select(*columns))) == sorted(
        expected
    )


def test_value_area(ticks):
    expected = []
    for symbol, deltas in DELTAS.items():
        for day in (range(100), range(100, len(deltas))):
            exact_vol = [
                sum(abs(Fraction(deltas[i])) for i in day if i % 7 == p)
                for p in range(7)
            ]
            vol = [*map(float, exact_vol), -1]
            low = high = poc = vol.index(max(vol))
            while 10 * float(sum(exact_vol[low : high + 1])) < 7 * float(
                sum(exact_vol)
            ):
                low, high = (
                    (low - 1, high)
                    if vol[low - 1] >= vol[high + 1]
                    else (low, high + 1)
                )
            expected.append((symbol, float(sum(exact_vol)), poc, low, high))
    columns = ("symbol", "day_contracts", "poc_price", "area_low", "area_high")
    assert sorted(
        to_sorted_rows(profiles.value_area(ticks).select(*columns))
    ) == sorted(expected)


def test_peak_trade_rate_preserves_precision_after_huge_trade(spark):
    trades = [trade(at(59.5), 1e12), trade(at(59.500001), 0.25), trade(at(60.5), 0.001)]
    peaks_df = speed.peak_trade_rate(rows.ticks(spark, trades)).select(
        "peak_trades", "peak_contracts"
    )
    assert to_sorted_rows(peaks_df) == [(2, 0.251), (2, 1e12 + 0.25)]


def test_ema_uses_full_history(spark):
    history = [("A", at(minutes=i), 0.0 if i else 1e300, 0.0) for i in range(301)]
    schema = "symbol string, minute timestamp_ntz, delta_contracts double, contracts_total double"
    smoothed_df = signals.smoothed_flow(
        create_local_dataframe(spark, schema, history), alpha=0.9
    )
    assert smoothed_df.agg(F.min("delta_ema")).first()[0] == pytest.approx(1)
