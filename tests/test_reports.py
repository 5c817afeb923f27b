"""Tests for diagnostic thresholds, exact quantiles, leaderboards and charts."""

import math
import random

import pytest

from tests.compare import assert_rows_equal
from tests.rows import at
from tickloom.operators import charts, diagnostics, leaderboards, quantiles, summary
from tickloom.operators.diagnostics import Thresholds
from tickloom.runtime import create_local_dataframe

QUIET_BAR = {
    "contracts_total": 100,
    "contracts_buy": 0,
    "contracts_sell": 0,
    "delta_contracts": 0,
    "spread_avg": None,
    "imbalance_avg": None,
}


def features(spark, cases: dict[str, list[dict]]):
    """Build a feature DataFrame with one symbol per case, applying each bar's overrides to ``QUIET_BAR``."""
    schema = "symbol string, minute timestamp_ntz, " + ", ".join(
        f"{c} double" for c in QUIET_BAR
    )
    bars = [
        (symbol, at(minutes=minute), *(QUIET_BAR | overrides).values())
        for symbol, bar_overrides in cases.items()
        for minute, overrides in enumerate(bar_overrides)
    ]
    return create_local_dataframe(spark, schema, bars)


def run_diagnostic(spark, diagnostic, cases, thresholds=Thresholds()):
    result = diagnostic(features(spark, cases), thresholds, by=["symbol"])
    return {row.symbol: row[diagnostic.__name__] for row in result.collect()}


def series(column: str, values, **constant_columns) -> list[dict]:
    return [{column: value, **constant_columns} for value in values]


def test_dominance_requires_share_above_threshold(spark):
    cases = {
        "at": [{"contracts_buy": 55}],
        "buy": [{"contracts_buy": 56}],
        "sell": [{"contracts_sell": 56}],
        "none": [{"contracts_total": 0}],
    }
    expected = {
        "at": "balanced",
        "buy": "buyers",
        "sell": "sellers",
        "none": "balanced",
    }
    assert run_diagnostic(spark, diagnostics.dominance, cases) == expected


def test_delta_bias_treats_zero_as_non_positive(spark):
    cases = {
        str(n): series("delta_contracts", [1] * n + [0] * (10 - n))
        for n in (3, 4, 6, 7)
    }
    expected = {"3": "negative", "4": "mixed", "6": "mixed", "7": "positive"}
    assert run_diagnostic(spark, diagnostics.delta_bias, cases) == expected


def test_spread_is_wide_only_above_threshold(spark):
    cases = {str(spread): [{"spread_avg": spread}] for spread in (None, 1.5, 1.51)}
    expected = {"None": "stable", "1.5": "stable", "1.51": "wide"}
    assert run_diagnostic(spark, diagnostics.spread_state, cases) == expected


def test_compression_requires_enough_low_volume_bars_and_non_null_narrow_spread(spark):
    cases = {
        "quarter": series("contracts_total", [1, 2, 3, 4], spread_avg=1),
        "half": series("contracts_total", [1, 1, 3, 4], spread_avg=1.5),
        "wide": series("contracts_total", [1, 1, 3, 4], spread_avg=1.6),
        "unquoted": series("contracts_total", [1, 1, 3, 4]),
    }
    expected = {"quarter": False, "half": True, "wide": False, "unquoted": False}
    assert run_diagnostic(spark, diagnostics.compression, cases) == expected


@pytest.mark.parametrize("share, flagged", [(0.10, True), (0.19, True), (0.2, False)])
def test_volume_spike_respects_share_threshold(spark, share, flagged):
    cases = {"A": series("contracts_total", range(1, 11))}
    thresholds = Thresholds(spike_share=share)
    assert run_diagnostic(spark, diagnostics.volume_spike, cases, thresholds) == {
        "A": flagged
    }


def test_imbalance_is_extreme_beyond_either_threshold(spark):
    cases = {
        str(imbalance): [{"imbalance_avg": imbalance}]
        for imbalance in (None, 0.4, -0.4, 0.41, -0.41)
    }
    expected = {"None": False, "0.4": False, "-0.4": False, "0.41": True, "-0.41": True}
    assert run_diagnostic(spark, diagnostics.extreme_imbalance, cases) == expected


def test_regime_change_counts_only_sign_flips_in_last_ten_bars(spark):
    cases = {
        "inside": series("delta_contracts", [1, -1, 1] + [0] * 7),
        "aged": series("delta_contracts", [1, -1, 1] + [0] * 8),
    }
    assert run_diagnostic(spark, diagnostics.regime_change, cases) == {
        "inside": True,
        "aged": False,
    }


def test_empty_dataset_returns_null_metrics_and_default_diagnostics(spark):
    report = diagnostics.market_report(features(spark, {})).first().asDict()
    assert {name: value for name, value in report.items() if value is not None} == {
        "row_count": 0,
        "dominance": "balanced",
        "delta_bias": "mixed",
        "spread_state": "stable",
        "compression": False,
        "volume_spike": False,
        "extreme_imbalance": False,
        "flips": 0,
        "regime_change": False,
    }


def test_quantile_index_rounds_half_up(spark):
    df = create_local_dataframe(
        spark, "x double", [(x,) for x in [*range(1, 11), None]]
    )
    assert_rows_equal(quantiles.nearest_quantiles(df, ["x"]), [("x", 10, 2, 6, 9)])


def test_sliced_quantiles_match_python_reference(spark, tiny_slices):
    rng = random.Random(1)
    probabilities = (0, 0.1, 0.5, 0.999, 1)
    groups = {
        None: [rng.gauss(0, 1e6) for _ in range(900)],
        "ties": [float(rng.choice([1] * 50 + list(range(80)))) for _ in range(900)],
        "one": [-0.5],
    }
    rows = [(g, x) for g, xs in groups.items() for x in xs]
    df = create_local_dataframe(spark, "g string, x double", rows)
    expected = [
        (
            g,
            "x",
            len(xs),
            *(sorted(xs)[math.floor((len(xs) - 1) * q + 0.5)] for q in probabilities),
        )
        for g, xs in groups.items()
    ]
    assert_rows_equal(
        quantiles.nearest_quantiles(df, ["x"], probabilities, by=["g"]), expected
    )


def test_summary_includes_available_metrics_ordered_by_statistic_then_metric(spark):
    bars = features(spark, {"A": series("contracts_total", [1, 3])})
    stats = summary.summary_stats(bars.select("contracts_total", "spread_avg"))
    assert stats.columns[:3] == [
        "contracts_total_mean",
        "spread_avg_mean",
        "contracts_total_std",
    ]
    expected_stats = (2, math.sqrt(2), 1, 3, 1, 3, 3)
    assert_rows_equal(
        stats, [tuple(value for stat in expected_stats for value in (stat, None))]
    )


def test_leaderboards_break_ties_by_symbol_and_minute_and_sort_nulls_last(spark):
    bars = features(
        spark, {s: series("delta_contracts", [None, 5, 5]) for s in ("b", "B")}
    )
    expected_order = [("B", 1), ("B", 2), ("b", 1), ("b", 2), ("B", 0)]
    expected = [
        (rank, symbol, at(minutes=m))
        for rank, (symbol, m) in enumerate(expected_order, start=1)
    ]
    for rank_bars in (leaderboards.top_positive_delta, leaderboards.top_negative_delta):
        assert_rows_equal(
            rank_bars(bars.repartition(5)).select("rank", "symbol", "minute"), expected
        )


def test_charts_scale_to_canvas_and_handle_constant_and_single_point_series(spark):
    bars = features(
        spark, {"A": series("spread_avg", [9, None, 1, 4]), "B": [{"spread_avg": 7}]}
    )
    points = charts.chart_series(
        bars.select("symbol", "minute", "spread_avg"), 3, by=["symbol"]
    )
    assert_rows_equal(
        charts.scale_series(points, by=["symbol"]).select(
            "symbol", "idx", "value", "x", "y"
        ),
        [
            ("A", 0, 0, 20, 200),
            ("A", 1, 1, 450, 155),
            ("A", 2, 4, 880, 20),
            ("B", 0, 7, 20, 200),
        ],
    )
