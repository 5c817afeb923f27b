"""Regime detection: frequent delta sign flips indicate that neither buyers nor sellers dominate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from tickloom.operators.frames import so_far, union_all
from tickloom.schemas import MINUTE_KEY


@dataclass(frozen=True)
class RegimeRule:
    """Triggers when delta flips sign at least ``min_flips`` times in ``bars`` consecutive bars."""

    bars: int = 10
    min_flips: int = 3


def sign_flip(window: WindowSpec) -> Column:
    """Return whether exactly one of the current and previous bars has a positive delta."""
    is_positive = col("delta_contracts") > 0
    return (is_positive != lag(is_positive).over(window)).eqNullSafe(True)


def with_regime(bars: DataFrame, rule: RegimeRule = RegimeRule()) -> DataFrame:
    """Add ``flip``, ``recent_flips`` and ``regime_change`` to each symbol's bars."""
    symbol_window = Window.partitionBy("symbol").orderBy("minute")
    # Exclude the oldest bar's flip, which compares against a bar outside the lookback.
    lookback_window = symbol_window.rowsBetween(2 - rule.bars, 0)
    return (
        bars.withColumn("flip", sign_flip(symbol_window))
        .withColumn("recent_flips", count_if("flip").over(lookback_window))
        .withColumn("regime_change", col("recent_flips") >= rule.min_flips)
    )


def delta_sign_flips(bars: DataFrame, rule: RegimeRule = RegimeRule()) -> DataFrame:
    """Flag delta sign flips and evaluate the regime rule at every bar."""
    return with_regime(bars.select(*MINUTE_KEY, "delta_contracts"), rule)


def with_alert(
    bars: DataFrame, rule: RegimeRule = RegimeRule(), lead_in: DataFrame | None = None
) -> DataFrame:
    """Add ``alert``: the bar that triggered the active alert, or null if the rule is not met.

    Pass ``lead_in`` to resume an earlier run. It contains each symbol's last ``rule.bars`` rows of
    that run's output, which are passed through and flagged ``is_lead_in``.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("minute")
    is_active = col("regime_change")
    is_lead_in = col("is_lead_in")
    lookback_start = F.min("minute").over(symbol_window.rowsBetween(1 - rule.bars, 0))
    is_alert_start = (
        is_active & ~is_lead_in & ~lag(is_active, default=False).over(symbol_window)
    )
    new_alert = when(
        is_alert_start,
        struct("minute", "delta_contracts", lookback_start.alias("since_minute")),
    )
    latest_alert = last(coalesce("raised", "alert"), True).over(
        so_far(["symbol"], ["minute"])
    )

    df = bars.withColumns({"is_lead_in": lit(False), "alert": lit(None)})
    if lead_in is not None:
        df = union_all([df, lead_in.withColumn("is_lead_in", lit(True))])
    return (
        with_regime(df, rule)
        .withColumn("raised", new_alert)
        .withColumn(
            "alert", when(is_lead_in, col("alert")).when(is_active, latest_alert)
        )
        .select(*bars.columns, "alert", "is_lead_in")
    )


def build_alert_intervals(bars_with_alerts: DataFrame) -> DataFrame:
    """Return one row per alert from ``with_alert``, with the minute it cleared, if any."""
    symbol_window = Window.partitionBy("symbol").orderBy("minute")
    lead_exprs = {"goes_on": lead("alert"), "cleared_minute": lead("minute")}
    return (
        bars_with_alerts.withColumns(
            {name: expr.over(symbol_window) for name, expr in lead_exprs.items()}
        )
        .filter(col("alert").isNotNull() & col("goes_on").isNull())
        .select("symbol", "alert.*", "cleared_minute")
    )
