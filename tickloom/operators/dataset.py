"""The sequential dataset: bars, quote pressure and trade speed joined on symbol and minute."""

from pyspark.sql import DataFrame

from tickloom.functions.numbers import total
from tickloom.operators.bars import (
    BAR_MEASURES,
    assemble_bars,
    build_partial_bars,
    cumulative_delta,
)
from tickloom.operators.quotes import PRESSURE_MEASURES, quote_pressure
from tickloom.operators.speed import LARGE_TRADE_THRESHOLD, size_counts, speed_measures
from tickloom.operators.ticks import filter_symbol
from tickloom.schemas import MINUTE_KEY

# Trade speed has its own volume column, renamed to avoid colliding with the bar's.
_SPEED_COLUMN_RENAMES = {"contracts_total": "contracts_total_right"}


def join_features(bars: DataFrame, pressure: DataFrame, speed: DataFrame) -> DataFrame:
    """Left-join quote pressure and trade speed onto bars.

    Pressure is null for bars without quotes, and minutes with only quotes are dropped.
    """
    speed = speed.withColumnsRenamed(_SPEED_COLUMN_RENAMES)
    return bars.join(pressure, list(MINUTE_KEY), "left").join(
        speed, list(MINUTE_KEY), "left"
    )


def bars_with_size_counts(
    ticks: DataFrame, large_trade_threshold: float = LARGE_TRADE_THRESHOLD
) -> DataFrame:
    """Build bars and the size counts for trade speed in one pass, without cumulative delta."""
    counts = size_counts(large_trade_threshold)
    partial_bars = build_partial_bars(ticks, **counts)
    return assemble_bars(
        partial_bars, extra=[total(name).alias(name) for name in counts]
    )


def minute_features(
    ticks: DataFrame,
    quotes: DataFrame,
    large_trade_threshold: float = LARGE_TRADE_THRESHOLD,
) -> DataFrame:
    """Build the unsorted dataset in one pass over ticks and one over quotes.

    Trade speed is aggregated with the bars. Pressure is joined before cumulative delta is added,
    while both sides are still partitioned by minute and symbol, so the join needs no shuffle.
    """
    bars = bars_with_size_counts(ticks, large_trade_threshold)
    joined = cumulative_delta(
        bars.join(quote_pressure(quotes), list(MINUTE_KEY), "left")
    )
    speed = (
        expr.alias(_SPEED_COLUMN_RENAMES.get(name, name))
        for name, expr in speed_measures().items()
    )
    return joined.select(*MINUTE_KEY, *BAR_MEASURES, *PRESSURE_MEASURES, *speed)


def sort_by_symbol_and_minute(features: DataFrame) -> DataFrame:
    """Sort by symbol, then minute. Range partitioning keeps the sort distributed across tasks."""
    return features.orderBy(*MINUTE_KEY)


def preview(features: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows ordered by symbol, then minute."""
    return sort_by_symbol_and_minute(features).limit(n)


def sequential_dataset(
    bars: DataFrame, pressure: DataFrame, speed: DataFrame, symbol: str | None = None
) -> DataFrame:
    """Join the feature tables, optionally filter to one symbol, and sort by symbol and minute."""
    return sort_by_symbol_and_minute(
        filter_symbol(join_features(bars, pressure, speed), symbol)
    )
