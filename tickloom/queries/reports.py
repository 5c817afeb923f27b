"""Report queries: diagnostics, statistics, leaderboards and charts."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import (
    bars,
    charts,
    diagnostics,
    leaderboards,
    regime,
    sizes,
    summary,
)
from tickloom.plans import features, reports
from tickloom.queries import inputs
from tickloom.queries.features import BARS_SQL, DATASET_SQL, TAPE_SQL
from tickloom.schemas import MINUTE_KEY
from tickloom.sources.lake import Lake


def quantile_sql(column: str, q: float) -> str:
    """Build a SQL aggregate that picks the sorted non-null value nearest to quantile ``q``."""
    index = f"floor((count({column}) - 1) * {q}::DOUBLE + 0.5)::BIGINT"
    return (
        f"(list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL))[{index} + 1]"
    )


def diagnostics_sql(dataset_sql: str, group_expr: str) -> str:
    """Build SQL for coverage and all diagnostics, grouped by ``group_expr`` aliased as ``grp``."""
    return f"""
WITH bars AS (SELECT {group_expr} AS grp, * FROM ({dataset_sql})),
totals AS (
    SELECT grp, count(*) AS row_count, min(minute) AS first_minute, max(minute) AS last_minute,
           sum(contracts_buy) / nullif(sum(contracts_total), 0) AS buy_ratio,
           sum(contracts_sell) / nullif(sum(contracts_total), 0) AS sell_ratio,
           count(*) FILTER (delta_contracts > 0) / count(*) AS positive_share,
           avg(spread_avg) AS spread_mean,
           {quantile_sql("contracts_total", 0.1)} AS volume_p10,
           {quantile_sql("contracts_total", 0.9)} AS volume_p90,
           {quantile_sql("imbalance_avg", 0.1)} AS imbalance_p10,
           {quantile_sql("imbalance_avg", 0.9)} AS imbalance_p90
    FROM bars GROUP BY grp),
shares AS (
    SELECT grp, count(*) FILTER (contracts_total <= volume_p10) / count(*) AS low_volume_share,
           count(*) FILTER (contracts_total >= volume_p90) / count(*) AS high_volume_share
    FROM bars JOIN totals USING (grp) GROUP BY grp),
recent AS (
    SELECT grp, delta_contracts > 0 AS up,
           row_number() OVER (PARTITION BY grp ORDER BY minute DESC, symbol DESC) AS age
    FROM bars QUALIFY age <= 10),
changes AS (
    SELECT a.grp, count(*) FILTER (a.up <> b.up) AS flips
    FROM recent a LEFT JOIN recent b ON a.grp = b.grp AND b.age = a.age + 1 GROUP BY a.grp)
SELECT grp, row_count, first_minute, last_minute, buy_ratio, sell_ratio,
       CASE WHEN buy_ratio > 0.55 THEN 'buyers' WHEN sell_ratio > 0.55 THEN 'sellers'
            ELSE 'balanced' END AS dominance,
       positive_share,
       CASE WHEN positive_share > 0.6 THEN 'positive' WHEN positive_share < 0.4 THEN 'negative'
            ELSE 'mixed' END AS delta_bias,
       spread_mean, CASE WHEN spread_mean > 1.5 THEN 'wide' ELSE 'stable' END AS spread_state,
       volume_p10, low_volume_share,
       coalesce(low_volume_share > 0.25 AND spread_mean <= 1.5, false) AS compression,
       volume_p90, high_volume_share, high_volume_share > 0.10 AS volume_spike,
       imbalance_p10, imbalance_p90,
       coalesce(imbalance_p90 > 0.4 OR imbalance_p10 < -0.4, false) AS extreme_imbalance,
       flips, flips >= 3 AS regime_change
FROM totals JOIN shares USING (grp) JOIN changes USING (grp)
"""


def market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report pooled across all symbols and return its coverage and diagnostics."""
    feature_folder = inputs.create_output_path(spark, "features")
    features.build_features(Lake(spark, folder), feature_folder)
    report = reports.build_market_report(
        spark, feature_folder, inputs.create_output_path(spark, "report")
    )
    return report["diagnostics"]


MARKET_REPORT_SQL = f"SELECT * EXCLUDE (grp) FROM ({diagnostics_sql(DATASET_SQL, '0')})"


def market_report_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Compute coverage and the seven diagnostics for each symbol."""
    dataset = inputs.materialize_dataset(spark, folder, *diagnostics.DIAGNOSTIC_INPUTS)
    return diagnostics.market_report(dataset, by=["symbol"])


MARKET_REPORT_BY_SYMBOL_SQL = f"""
SELECT grp AS symbol, * EXCLUDE (grp) FROM ({diagnostics_sql(DATASET_SQL, "symbol")})
"""


def summary_stats_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the report's summary statistics, one row per symbol and measure."""
    dataset = inputs.materialize_dataset(
        spark, folder, "symbol", *summary.SUMMARY_MEASURES
    )
    return summary.measure_stats(dataset, by=["symbol"])


# The dataset unpivoted to long format: one row per bar and summary measure.
MEASURE_VALUES_SQL = f"""
SELECT symbol, unnest({list(summary.SUMMARY_MEASURES)}) AS measure,
       unnest([{", ".join(summary.SUMMARY_MEASURES)}]::DOUBLE[]) AS value
FROM ({DATASET_SQL})
"""
SUMMARY_STATS_BY_SYMBOL_SQL = f"""
SELECT symbol, measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max, {quantile_sql("value", 0.1)} AS p10,
       {quantile_sql("value", 0.5)} AS p50, {quantile_sql("value", 0.9)} AS p90
FROM ({MEASURE_VALUES_SQL}) GROUP BY symbol, measure
"""


def leaderboard_sql(
    board: str, order_by: str, top_n: int, columns: str = "*", partition_by: str = "0"
) -> str:
    """Build SQL for the top N rows of ``bars`` per partition, breaking ties by symbol and minute."""
    return f"""
SELECT '{board}' AS board,
       row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by} NULLS LAST, symbol, minute) AS rank,
       {columns}
FROM bars QUALIFY rank <= {top_n}
"""


def highlow_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write top-ten leaderboards of aggressive buy and sell volume at the bar high and low."""
    bars_path = inputs.create_output_path(spark, "bars")
    features.build_bars(Lake(spark, folder), bars_path)
    return reports.build_highlow_report(
        spark, bars_path, inputs.create_output_path(spark, "highlow")
    )


EXTREMES = ("buy_at_high", "sell_at_high", "buy_at_low", "sell_at_low")
HIGHLOW_VIEW_SQL = f"""
SELECT symbol, minute, high_price, low_price, COLUMNS('_at_') FROM ({BARS_SQL})
"""
HIGHLOW_REPORT_SQL = f"WITH bars AS ({HIGHLOW_VIEW_SQL})" + "UNION ALL".join(
    leaderboard_sql(board, f"contracts_{board} DESC", 10) for board in EXTREMES
)


def report_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report's volume and delta leaderboards and its preview rows."""
    return leaderboards.report_leaderboards(inputs.materialize_dataset(spark, folder))


REPORT_LEADERBOARDS_SQL = f"""
WITH bars AS ({DATASET_SQL})
{leaderboard_sql("top_volume", "contracts_total DESC", 5)} UNION ALL
{leaderboard_sql("top_positive_delta", "delta_contracts DESC", 5)} UNION ALL
{leaderboard_sql("top_negative_delta", "delta_contracts", 5)} UNION ALL
{leaderboard_sql("preview", "symbol", 20)}
"""


def leaderboards_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven leaderboards for each symbol."""
    return leaderboards.leaderboards_by_symbol(
        bars.minute_bars(inputs.ticks(spark, folder))
    )


_SYMBOL_LEADERBOARDS_SQL = "UNION ALL".join(
    leaderboard_sql(
        board,
        f"{measure} {direction}",
        top_n,
        f"symbol, minute, {measure} AS value",
        "symbol",
    )
    for board, measure, direction, top_n in (
        ("top_volume", "contracts_total", "DESC", 5),
        ("top_positive_delta", "delta_contracts", "DESC", 5),
        ("top_negative_delta", "delta_contracts", "ASC", 5),
        *((board, f"contracts_{board}", "DESC", 10) for board in EXTREMES),
    )
)
LEADERBOARDS_BY_SYMBOL_SQL = f"""
WITH bars AS ({BARS_SQL}) SELECT symbol, board, rank, minute, value FROM ({_SYMBOL_LEADERBOARDS_SQL})
"""


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the report's eight series to canvas coordinates, both pooled and per symbol."""
    dataset = inputs.materialize_dataset(
        spark, folder, *MINUTE_KEY, *charts.CHART_SERIES
    )
    return charts.pooled_and_symbol_charts(dataset)


CHART_SERIES_SQL = f"""
WITH shown AS (
    SELECT *, CASE WHEN NOT pooled THEN symbol END AS chart
    FROM (SELECT unnest([true, false]) AS pooled, * FROM ({DATASET_SQL}))
    QUALIFY row_number() OVER (PARTITION BY chart ORDER BY minute DESC, symbol DESC) <= 500),
points AS (
    SELECT pooled, chart, symbol, minute,
           row_number() OVER (PARTITION BY chart ORDER BY minute, symbol) - 1 AS idx,
           unnest({list(charts.CHART_SERIES)}) AS series,
           unnest([{", ".join(f"coalesce({s}, 0)" for s in charts.CHART_SERIES)}]::DOUBLE[])
               AS value
    FROM shown),
frames AS (
    SELECT *, max(idx) OVER line AS last_idx, min(value) OVER line AS bottom,
           coalesce(nullif(max(value) OVER line, bottom), bottom + 1) AS top
    FROM points WINDOW line AS (PARTITION BY chart, series))
SELECT pooled, symbol, minute, series, idx, value,
       20 + coalesce(860 * idx / nullif(last_idx, 0), 0) AS x,
       20 + 180 * (top - value) / (top - bottom) AS y
FROM frames
"""


def delta_sign_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Flag delta sign changes and evaluate the regime change rule at every bar."""
    return regime.delta_sign_flips(bars.minute_flow(inputs.ticks(spark, folder)))


DELTA_SIGN_FLIPS_SQL = f"""
SELECT *, count(*) FILTER (flip) OVER (PARTITION BY symbol ORDER BY minute ROWS 8 PRECEDING)
              AS recent_flips,
       recent_flips >= 3 AS regime_change
FROM (SELECT symbol, minute, delta_contracts,
             coalesce((delta_contracts > 0) <> lag(delta_contracts > 0)
                          OVER (PARTITION BY symbol ORDER BY minute), false) AS flip
      FROM ({BARS_SQL}))
"""


def trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact trade size quantiles, per symbol and overall."""
    return sizes.trade_size_quantiles(inputs.ticks(spark, folder))


TRADE_SIZE_QUANTILES_SQL = f"""
SELECT symbol, count(*) AS n, {quantile_sql("size", 0.1)} AS p10,
       {quantile_sql("size", 0.5)} AS p50, {quantile_sql("size", 0.9)} AS p90,
       {quantile_sql("size", 0.99)} AS p99, count(*) FILTER (size >= 5) / count(*) AS large_share
FROM ticks WHERE size IS NOT NULL GROUP BY ROLLUP (symbol) HAVING count(*) > 0
"""


def min_size_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the order flow retained at each candidate minimum trade size."""
    return sizes.min_size_sweep(inputs.ticks(spark, folder))


MIN_SIZE_SWEEP_SQL = f"""
SELECT symbol, min_size, count(*) FILTER (kept) AS trades_count,
       count(DISTINCT minute) FILTER (kept) AS minutes_count,
       coalesce(sum(vol) FILTER (kept), 0) AS contracts_total,
       coalesce(sum(buy - sell) FILTER (kept), 0) AS delta_contracts,
       contracts_total / nullif(sum(vol), 0) AS volume_share
FROM (SELECT *, min_size = 0 OR size IS NULL OR size >= min_size AS kept
      FROM (SELECT *, unnest([0, 2, 5, 10, 50]::BIGINT[]) AS min_size FROM ({TAPE_SQL})))
GROUP BY symbol, min_size
"""
