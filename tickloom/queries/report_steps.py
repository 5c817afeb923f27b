"""Individual report sections. Diagnostics are per symbol; other sections pool all symbols."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import (
    bars,
    charts,
    diagnostics,
    leaderboards,
    quantiles,
    summary,
)
from tickloom.queries import inputs
from tickloom.queries.features import DATASET_SQL
from tickloom.queries.reports import (
    CHART_SERIES_SQL,
    HIGHLOW_REPORT_SQL,
    MARKET_REPORT_BY_SYMBOL_SQL,
    MEASURE_VALUES_SQL,
    REPORT_LEADERBOARDS_SQL,
    quantile_sql,
)
from tickloom.schemas import MINUTE_KEY

BY_SYMBOL = ("symbol",)


def _section_sql(*columns: str) -> str:
    return f"SELECT symbol, {', '.join(columns)} FROM ({MARKET_REPORT_BY_SYMBOL_SQL})"


def _load_minute_flow(spark: SparkSession, folder: str) -> DataFrame:
    return bars.minute_flow(inputs.ticks(spark, folder))


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bar count and the first and last minute for each symbol."""
    return diagnostics.coverage(_load_minute_flow(spark, folder), by=BY_SYMBOL)


COVERAGE_SQL = _section_sql("row_count", "first_minute", "last_minute")


def dominance(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each symbol by its share of buyer- and seller-initiated volume."""
    return diagnostics.dominance(
        bars.bar_volumes(inputs.ticks(spark, folder)), by=BY_SYMBOL
    )


DOMINANCE_SQL = _section_sql("buy_ratio", "sell_ratio", "dominance")


def delta_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each symbol by its share of bars with a positive delta."""
    return diagnostics.delta_bias(_load_minute_flow(spark, folder), by=BY_SYMBOL)


DELTA_BIAS_SQL = _section_sql("positive_share", "delta_bias")


def spread_state(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each symbol's mean spread over traded minutes as wide or stable."""
    return diagnostics.spread_state(inputs.dataset(spark, folder), by=BY_SYMBOL)


SPREAD_STATE_SQL = _section_sql("spread_mean", "spread_state")


def compression(spark: SparkSession, folder: str) -> DataFrame:
    """Flag symbols with frequent low-volume bars and a narrow mean spread."""
    dataset = inputs.materialize_dataset(
        spark, folder, "symbol", "contracts_total", "spread_avg"
    )
    return diagnostics.compression(dataset, by=BY_SYMBOL)


COMPRESSION_SQL = _section_sql(
    "spread_mean", "volume_p10", "low_volume_share", "compression"
)


def volume_spike(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each symbol's volume is at or above its 0.9 quantile."""
    dataset = inputs.materialize_dataset(spark, folder, "symbol", "contracts_total")
    return diagnostics.volume_spike(dataset, by=BY_SYMBOL)


VOLUME_SPIKE_SQL = _section_sql("volume_p90", "high_volume_share", "volume_spike")


def extreme_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Flag symbols with frequent extreme order book imbalance."""
    dataset = inputs.materialize_dataset(spark, folder, "symbol", "imbalance_avg")
    return diagnostics.extreme_imbalance(dataset, by=BY_SYMBOL)


EXTREME_IMBALANCE_SQL = _section_sql(
    "imbalance_p10", "imbalance_p90", "extreme_imbalance"
)


def regime_change(spark: SparkSession, folder: str) -> DataFrame:
    """Flag symbols whose delta changed sign repeatedly over their last ten bars."""
    return diagnostics.regime_change(_load_minute_flow(spark, folder), by=BY_SYMBOL)


REGIME_CHANGE_SQL = _section_sql("flips", "regime_change")


def nearest_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact 0.1, 0.5 and 0.9 quantiles of each summary measure."""
    dataset = inputs.materialize_dataset(spark, folder, *summary.SUMMARY_MEASURES)
    return quantiles.nearest_quantiles(dataset, summary.SUMMARY_MEASURES)


POOLED_QUANTILES_SQL = f"""
SELECT measure, count(*) AS n, {quantile_sql("value", 0.1)} AS p10,
       {quantile_sql("value", 0.5)} AS p50, {quantile_sql("value", 0.9)} AS p90
FROM ({MEASURE_VALUES_SQL}) WHERE value IS NOT NULL GROUP BY measure
"""


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row with seven statistics for each of the ten summary measures."""
    return summary.summary_stats(
        inputs.materialize_dataset(spark, folder, *summary.SUMMARY_MEASURES)
    )


_STATISTICS_SQL = ", ".join(
    f"({agg_template.format(measure)})::DOUBLE AS {measure}_{statistic}"
    for statistic, agg_template in {
        "mean": "avg({0})",
        "std": "stddev_samp({0})",
        "min": "min({0})",
        "max": "max({0})",
        "p10": quantile_sql("{0}", 0.1),
        "p50": quantile_sql("{0}", 0.5),
        "p90": quantile_sql("{0}", 0.9),
    }.items()
    for measure in summary.SUMMARY_MEASURES
)
SUMMARY_STATS_SQL = f"SELECT {_STATISTICS_SQL} FROM ({DATASET_SQL})"


def _select_leaderboard_sql(leaderboards_sql: str, board: str) -> str:
    return f"SELECT * EXCLUDE (board) FROM ({leaderboards_sql}) WHERE board = '{board}'"


def top_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five minute bars with the highest volume."""
    return leaderboards.top_volume(inputs.dataset(spark, folder))


TOP_VOLUME_SQL = _select_leaderboard_sql(REPORT_LEADERBOARDS_SQL, "top_volume")


def top_positive_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five minute bars with the highest delta."""
    return leaderboards.top_positive_delta(inputs.dataset(spark, folder))


TOP_POSITIVE_DELTA_SQL = _select_leaderboard_sql(
    REPORT_LEADERBOARDS_SQL, "top_positive_delta"
)


def top_negative_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five minute bars with the lowest delta."""
    return leaderboards.top_negative_delta(inputs.dataset(spark, folder))


TOP_NEGATIVE_DELTA_SQL = _select_leaderboard_sql(
    REPORT_LEADERBOARDS_SQL, "top_negative_delta"
)


def highlow_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar's high and low with the volumes traded at those prices."""
    return leaderboards.highlow_view(bars.minute_bars(inputs.ticks(spark, folder)))


def top_at_extreme(
    spark: SparkSession, folder: str, side: str = "buy", extreme: str = "high"
) -> DataFrame:
    """Return the top ten bars by the given side's volume at the bar's high or low."""
    return leaderboards.top_at_extreme(
        bars.minute_bars(inputs.ticks(spark, folder)), side, extreme
    )


TOP_BUY_AT_HIGH_SQL = _select_leaderboard_sql(HIGHLOW_REPORT_SQL, "buy_at_high")


def latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 500 rows of the dataset, oldest first."""
    return leaderboards.latest_rows(
        inputs.dataset(spark, folder), charts.CHART_ROWS
    ).orderBy("idx")


LATEST_ROWS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY minute, symbol) - 1 AS idx
FROM (SELECT * FROM ({DATASET_SQL}) ORDER BY minute DESC, symbol DESC LIMIT 500)
"""


def fill_series_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight chart series over the full history, with nulls replaced by zero."""
    series = inputs.dataset(spark, folder).select(*MINUTE_KEY, *charts.CHART_SERIES)
    return charts.fill_series_nulls(series)


FILLED_SERIES_SQL = f"""
SELECT symbol, minute, {", ".join(f"coalesce({s}, 0) AS {s}" for s in charts.CHART_SERIES)}
FROM ({DATASET_SQL})
"""


def scale_series(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the pooled chart series to canvas coordinates."""
    return charts.scale_series(charts.chart_series(inputs.dataset(spark, folder)))


POOLED_CHART_SQL = f"SELECT * EXCLUDE (pooled) FROM ({CHART_SERIES_SQL}) WHERE pooled"
