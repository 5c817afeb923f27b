"""Rule-based diagnostics for the sequential dataset.

Each diagnostic returns one row per ``by`` group, with its measures and its label or flag. An empty
``by`` aggregates across all symbols. A measure with no values is null and meets no threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, try_divide, when

from tickloom.functions.columns import named
from tickloom.operators.frames import merge_aggregates
from tickloom.operators.leaderboards import latest_rows
from tickloom.operators.quantiles import at_quantile, quantile_rows
from tickloom.operators.regime import RegimeRule, sign_flip


@dataclass(frozen=True)
class Thresholds:
    """Classification thresholds for the diagnostics."""

    dominant_share: float = 0.55
    positive_bias: float = 0.6
    negative_bias: float = 0.4
    wide_spread: float = 1.5
    low_quantile: float = 0.1
    high_quantile: float = 0.9
    compression_share: float = 0.25
    spike_share: float = 0.10
    extreme_imbalance: float = 0.4
    regime_bars: int = RegimeRule.bars
    regime_flips: int = RegimeRule.min_flips


DEFAULT_THRESHOLDS = Thresholds()

COVERAGE_COLUMNS = ("row_count", "first_minute", "last_minute")

# Maps each diagnostic, in report order, to the measure columns that precede it.
SECTIONS = {
    "dominance": ("buy_ratio", "sell_ratio"),
    "delta_bias": ("positive_share",),
    "spread_state": ("spread_mean",),
    "compression": ("spread_mean", "volume_p10", "low_volume_share"),
    "volume_spike": ("volume_p90", "high_volume_share"),
    "extreme_imbalance": ("imbalance_p10", "imbalance_p90"),
    "regime_change": ("flips",),
}

# Input columns required by the diagnostics.
DIAGNOSTIC_INPUTS = (
    "symbol",
    "minute",
    "contracts_total",
    "contracts_buy",
    "contracts_sell",
    "delta_contracts",
    "spread_avg",
    "imbalance_avg",
)


def _aggregate_measures() -> dict[str, Column]:
    """Return the measures that can be computed in a single aggregation."""
    volume = F.sum("contracts_total")
    return {
        "row_count": F.count("*"),
        "first_minute": F.min("minute"),
        "last_minute": F.max("minute"),
        "buy_ratio": try_divide(F.sum("contracts_buy"), volume),
        "sell_ratio": try_divide(F.sum("contracts_sell"), volume),
        "positive_share": avg((col("delta_contracts") > 0).cast("int")),
        "spread_mean": avg("spread_avg"),
    }


def _quantile_measures(limits: Thresholds) -> dict[str, tuple[str, float, Column]]:
    """Map each quantile-based measure to its source column, quantile and output expression."""
    low = limits.low_quantile
    high = limits.high_quantile
    value, count, cumulative_count, n = map(col, ("value", "count", "through", "n"))
    return {
        "volume_p10": ("contracts_total", low, value),
        "low_volume_share": ("contracts_total", low, cumulative_count / n),
        "volume_p90": ("contracts_total", high, value),
        "high_volume_share": (
            "contracts_total",
            high,
            (n - cumulative_count + count) / n,
        ),
        "imbalance_p10": ("imbalance_avg", low, value),
        "imbalance_p90": ("imbalance_avg", high, value),
    }


def _compute_measures(
    features: DataFrame,
    measures: Sequence[str],
    limits: Thresholds,
    by: Sequence[str],
    quantiles_df: DataFrame | None = None,
) -> DataFrame:
    """Compute the requested measures per group, skipping scans that none of them needs."""
    # Always count rows so that a group with only null values is still classified.
    agg_exprs = {
        name: expr
        for name, expr in _aggregate_measures().items()
        if name in (*measures, "row_count")
    }
    aggregates = [features.groupBy(*by).agg(*named(**agg_exprs))]
    if quantile_specs := {
        name: spec
        for name, spec in _quantile_measures(limits).items()
        if name in measures
    }:
        if quantiles_df is None:
            columns, quantiles, _ = zip(*quantile_specs.values())
            quantiles_df = quantile_rows(
                features, sorted(set(columns)), sorted(set(quantiles)), by
            )
        quantile_exprs = {
            name: at_quantile(q, when(col("measure") == column, expr))
            for name, (column, q, expr) in quantile_specs.items()
        }
        aggregates.append(quantiles_df.groupBy(*by).agg(*named(**quantile_exprs)))
    if "flips" in measures:
        flip = sign_flip(Window.partitionBy(*by).orderBy("idx"))
        recent_bars = latest_rows(features, limits.regime_bars, by).withColumn(
            "flip", flip
        )
        aggregates.append(recent_bars.groupBy(*by).agg(count_if("flip").alias("flips")))
    return merge_aggregates(aggregates, by)


def _classification_columns(limits: Thresholds) -> dict[str, Column]:
    spread = col("spread_mean")
    flags = {
        "compression": (col("low_volume_share") > limits.compression_share)
        & (spread <= limits.wide_spread),
        "volume_spike": col("high_volume_share") > limits.spike_share,
        "extreme_imbalance": (col("imbalance_p90") > limits.extreme_imbalance)
        | (col("imbalance_p10") < -limits.extreme_imbalance),
        "regime_change": col("flips") >= limits.regime_flips,
    }
    return {
        "dominance": when(col("buy_ratio") > limits.dominant_share, "buyers")
        .when(col("sell_ratio") > limits.dominant_share, "sellers")
        .otherwise("balanced"),
        "delta_bias": when(col("positive_share") > limits.positive_bias, "positive")
        .when(col("positive_share") < limits.negative_bias, "negative")
        .otherwise("mixed"),
        "spread_state": when(spread > limits.wide_spread, "wide").otherwise("stable"),
        **{name: flag.eqNullSafe(True) for name, flag in flags.items()},
    }


def _diagnose(
    features: DataFrame,
    sections: Sequence[str],
    limits: Thresholds,
    by: Sequence[str],
    leading_columns: Sequence[str] = (),
    quantiles_df: DataFrame | None = None,
) -> DataFrame:
    output_columns = [
        *leading_columns,
        *(name for section in sections for name in (*SECTIONS[section], section)),
    ]
    classifications = _classification_columns(limits)
    return (
        _compute_measures(features, output_columns, limits, by, quantiles_df)
        .withColumns({section: classifications[section] for section in sections})
        .select(*by, *dict.fromkeys(output_columns))
    )


def coverage(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the bar count and the first and last minute."""
    return _compute_measures(features, COVERAGE_COLUMNS, DEFAULT_THRESHOLDS, by)


def dominance(
    features: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Classify which side initiated most volume. Ratios sum to under 1 if any side is unknown."""
    return _diagnose(features, ["dominance"], limits, by)


def delta_bias(
    features: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Classify bias by the share of bars with a positive delta. Zero counts as not positive."""
    return _diagnose(features, ["delta_bias"], limits, by)


def spread_state(
    features: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Classify the mean per-minute spread, in price units, as ``wide`` or ``stable``."""
    return _diagnose(features, ["spread_state"], limits, by)


def compression(
    features: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Flag groups with many bars at or below the low volume quantile and a stable spread."""
    return _diagnose(features, ["compression"], limits, by)


def volume_spike(
    features: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Flag groups with many bars at or above the high volume quantile.

    More than 10% of any sample is at or above its own 0.9 quantile, so the flag is always set with
    the default thresholds. Check ``high_volume_share`` instead, or raise ``spike_share``.
    """
    return _diagnose(features, ["volume_spike"], limits, by)


def extreme_imbalance(
    features: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Flag groups where either tail of the per-minute book imbalance exceeds the threshold."""
    return _diagnose(features, ["extreme_imbalance"], limits, by)


def regime_change(
    features: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Flag repeated delta sign changes in the latest bars, regardless of time gaps between them."""
    return _diagnose(features, ["regime_change"], limits, by)


def market_report(
    features: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
    quantiles_df: DataFrame | None = None,
) -> DataFrame:
    """Compute coverage and all seven diagnostics.

    ``features`` is scanned three times, so materialize it first. Pass ``quantiles_df`` to reuse
    precomputed ``quantile_rows`` for volume and imbalance.
    """
    return _diagnose(
        features, list(SECTIONS), limits, by, COVERAGE_COLUMNS, quantiles_df
    )
