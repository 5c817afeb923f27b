"""Time series signals computed from each symbol's bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, signals
from tickloom.queries import inputs
from tickloom.queries.features import BARS_SQL
from tickloom.queries.reports import EXTREMES, quantile_sql


def cvd_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars whose new high or low is not confirmed by cumulative delta."""
    flow = bars.minute_flow(inputs.ticks(spark, folder))
    return signals.cvd_divergences(bars.cumulative_delta(flow))


CVD_DIVERGENCES_SQL = f"""
WITH judged AS (
    SELECT *, max(high_price) OVER back AS top, max(cvd_contracts) OVER back AS top_cvd,
           min(low_price) OVER back AS bottom, min(cvd_contracts) OVER back AS bottom_cvd
    FROM ({BARS_SQL})
    WINDOW back AS (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER back = 10)
SELECT symbol, minute, 'bearish' AS kind, high_price AS price, cvd_contracts, top AS prior_price,
       top_cvd AS prior_cvd
FROM judged WHERE high_price > top AND cvd_contracts < top_cvd
UNION ALL
SELECT symbol, minute, 'bullish', low_price, cvd_contracts, bottom, bottom_cvd
FROM judged WHERE low_price < bottom AND cvd_contracts > bottom_cvd
"""


def extreme_follow_through(spark: SparkSession, folder: str) -> DataFrame:
    """Measure price continuation or reversal after heavy volume at a bar's high or low."""
    return signals.extreme_follow_through(bars.minute_bars(inputs.ticks(spark, folder)))


EXTREME_FOLLOW_THROUGH_SQL = f"""
WITH bars AS ({BARS_SQL}),
readings AS (
    SELECT a.symbol, b.close_price - a.close_price AS change, unnest({list(EXTREMES)}) AS board,
           unnest([{", ".join(f"a.contracts_{board}" for board in EXTREMES)}]) AS value
    FROM bars a
    LEFT JOIN bars b ON b.symbol = a.symbol AND b.minute = a.minute + INTERVAL 5 MINUTE),
thresholds AS (
    SELECT symbol, board, {quantile_sql("value", 0.9)} AS threshold
    FROM readings GROUP BY symbol, board)
SELECT symbol, board, threshold, count(*) FILTER (heavy) AS heavy_bars,
       count(change) FILTER (heavy) AS followed_bars,
       count(*) FILTER (heavy AND change > 0) AS up_bars,
       count(*) FILTER (heavy AND change < 0) AS down_bars,
       avg(change) FILTER (heavy) AS mean_change
FROM (SELECT *, value > 0 AND value >= threshold AS heavy
      FROM readings JOIN thresholds USING (symbol, board))
GROUP BY ALL
"""


def dense_minute_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample sparse bars to a regular one-minute grid within each trading day."""
    return signals.dense_minute_grid(bars.features_1m(inputs.ticks(spark, folder)))


DENSE_MINUTE_GRID_SQL = f"""
WITH bars AS ({BARS_SQL}),
grid AS (
    SELECT symbol, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS at_minute
    FROM bars GROUP BY symbol, minute::DATE)
SELECT symbol, minute, trades_count IS NOT NULL AS traded,
       coalesce(contracts_total, 0) AS contracts_total,
       coalesce(delta_contracts, 0) AS delta_contracts, coalesce(trades_count, 0) AS trades_count,
       last_value(cvd_contracts IGNORE NULLS) OVER so_far AS cvd_contracts,
       last_value(close_price IGNORE NULLS) OVER so_far AS last_price
FROM grid AS g (symbol, minute) LEFT JOIN bars USING (symbol, minute)
WINDOW so_far AS (PARTITION BY symbol ORDER BY minute)
"""


def relative_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each minute's volume with the average for that time of day on previous days."""
    return signals.relative_volume(bars.minute_flow(inputs.ticks(spark, folder)))


RELATIVE_VOLUME_SQL = f"""
SELECT symbol, minute, contracts_total, count(*) OVER baseline AS baseline_days,
       avg(contracts_total) OVER baseline AS baseline_volume,
       contracts_total / nullif(baseline_volume, 0) AS relative_volume
FROM ({BARS_SQL})
WINDOW baseline AS (
    PARTITION BY symbol, minute::TIME ORDER BY minute ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def smoothed_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages of each symbol's delta and volume."""
    return signals.smoothed_flow(bars.minute_flow(inputs.ticks(spark, folder)))


SMOOTHED_FLOW_SQL = f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT symbol, minute, delta_contracts, contracts_total,
           row_number() OVER (PARTITION BY symbol ORDER BY minute) AS i
    FROM ({BARS_SQL})),
smoothed (symbol, minute, delta_ema, volume_ema, i) AS (
    SELECT * FROM bars WHERE i = 1
    UNION ALL
    SELECT b.symbol, b.minute, 0.1 * delta_contracts + 0.9 * delta_ema,
           0.1 * contracts_total + 0.9 * volume_ema, b.i
    FROM smoothed s JOIN bars b ON b.symbol = s.symbol AND b.i = s.i + 1)
SELECT * EXCLUDE (i) FROM smoothed
"""
