"""Queries for the one-minute feature tables and the dataset that joins them."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, quotes, speed
from tickloom.plans import features
from tickloom.plans.end_to_end import analyse_lake
from tickloom.queries import inputs
from tickloom.schemas import QUOTES
from tickloom.sources.lake import Lake

# Ticks enriched with minute, day, volume by side and a chronological row number per symbol.
TAPE_SQL = """
SELECT *, date_trunc('minute', utc_now) AS minute, utc_now::DATE AS day,
       coalesce(size, 0) AS vol,
       CASE WHEN side = 'BUY' THEN vol ELSE 0 END AS buy,
       CASE WHEN side = 'SELL' THEN vol ELSE 0 END AS sell,
       row_number() OVER (PARTITION BY symbol ORDER BY utc_now, source_file, seq) AS place
FROM ticks
"""


def bars_sql(tape_sql: str) -> str:
    """Build SQL that computes bars per ``minute`` of ``tape_sql`` by joining separate aggregates."""
    return f"""
WITH tape AS ({tape_sql}),
base AS (
    SELECT symbol, minute, first(price ORDER BY place) AS open_price, max(price) AS high_price,
           min(price) AS low_price, last(price ORDER BY place) AS close_price,
           sum(vol) AS contracts_total, sum(buy) AS contracts_buy, sum(sell) AS contracts_sell,
           count(*) AS trades_count, sum(buy) - sum(sell) AS delta_contracts
    FROM tape GROUP BY ALL),
extremes AS (
    SELECT symbol, minute,
           sum(buy) FILTER (price = high_price) AS contracts_buy_at_high,
           sum(sell) FILTER (price = high_price) AS contracts_sell_at_high,
           sum(buy) FILTER (price = low_price) AS contracts_buy_at_low,
           sum(sell) FILTER (price = low_price) AS contracts_sell_at_low
    FROM tape JOIN base USING (symbol, minute) GROUP BY ALL),
control AS (
    SELECT symbol, minute, first(price ORDER BY vol DESC, price NULLS LAST) AS poc_price,
           max(vol) AS poc_contracts, count(*) AS tpo_levels
    FROM (SELECT symbol, minute, price, sum(vol) AS vol FROM tape GROUP BY ALL) GROUP BY ALL)
SELECT base.*, extremes.* EXCLUDE (symbol, minute),
       sum(delta_contracts) OVER (PARTITION BY symbol ORDER BY minute) AS cvd_contracts,
       control.* EXCLUDE (symbol, minute)
FROM base JOIN extremes USING (symbol, minute) JOIN control USING (symbol, minute)
"""


def decimal_sql(string_expr: str) -> str:
    """Build SQL that casts a string to DOUBLE, or NULL if it is not a finite decimal number."""
    cast_expr = f"try_cast(trim({string_expr}) AS DOUBLE)"
    format_check = rf"regexp_full_match({string_expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    return f"CASE WHEN {format_check} AND isfinite({cast_expr}) THEN {cast_expr} END"


def features_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the order-flow bars, including prices, volumes, delta and point of control."""
    return features.build_bars(
        Lake(spark, folder), inputs.create_output_path(spark, "bars")
    )


BARS_SQL = bars_sql(TAPE_SQL)


def multi_timeframe_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return order-flow bars at 5-minute, 15-minute, hourly and daily intervals."""
    return bars.multi_timeframe_bars(inputs.ticks(spark, folder))


MULTI_TIMEFRAME_BARS_SQL = " UNION ALL ".join(
    f"SELECT symbol, {width_minutes}::BIGINT AS width_minutes, minute AS bucket_start, "
    "* EXCLUDE (symbol, minute) FROM ("
    + bars_sql(
        f"SELECT * REPLACE (time_bucket(INTERVAL {width_minutes} MINUTE, utc_now) AS minute) "
        f"FROM ({TAPE_SQL})"
    )
    + ")"
    for width_minutes in (5, 15, 60, 1440)
)


def volume_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the volume footprint: volumes and delta per minute and price level."""
    return bars.volume_by_price(inputs.ticks(spark, folder))


VOLUME_BY_PRICE_SQL = f"""
SELECT symbol, minute, price, sum(vol) AS vol, sum(buy) AS vol_buy, sum(sell) AS vol_sell,
       sum(buy) - sum(sell) AS delta
FROM ({TAPE_SQL}) GROUP BY ALL
"""


def ticks_with_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trade with its minute's high and low prices."""
    return bars.ticks_with_extremes(inputs.ticks(spark, folder))


TICKS_WITH_EXTREMES_SQL = f"""
SELECT source_file, seq, symbol, minute, price, size, side,
       max(price) OVER bar AS high_price, min(price) OVER bar AS low_price,
       coalesce(price = high_price, false) AS at_high, coalesce(price = low_price, false) AS at_low
FROM ({TAPE_SQL}) WINDOW bar AS (PARTITION BY symbol, minute)
"""


def parse_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse quote dumps into typed prices and sizes, adding mid, spread and book imbalance."""
    columns = ("source_file", "seq", *QUOTES.columns)
    return quotes.parse_quotes(inputs.quotes(spark, folder).select(*columns))


PARSED_QUOTES_SQL = rf"""
SELECT source_file, seq, utc_now, symbol,
       {decimal_sql("run.b")} AS bid, {decimal_sql("run.bs")} AS bid_size,
       {decimal_sql("run.a")} AS ask, {decimal_sql("run.az")} AS ask_size,
       (bid + ask) / 2 AS mid, ask - bid AS spread,
       (bid_size - ask_size) / nullif(bid_size + ask_size, 0) AS book_imbalance
FROM (SELECT *, regexp_extract(quote_dump,
                    'Bid=([^,]+),\s*BidSize=([^,]+),\s*Ask=([^,]+),\s*AskSize=([^,]+)',
                    ['b', 'bs', 'a', 'az']) AS run
      FROM quotes)
"""


def quote_pressure_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write the spread, book imbalance and depth per minute."""
    return features.build_quote_pressure(
        Lake(spark, folder), inputs.create_output_path(spark, "pressure")
    )


QUOTE_PRESSURE_SQL = f"""
SELECT symbol, date_trunc('minute', utc_now) AS minute, avg(spread) AS spread_avg,
       avg(book_imbalance) AS imbalance_avg, max(book_imbalance) AS imbalance_max,
       min(book_imbalance) AS imbalance_min, avg(bid_size) AS bid_size_avg,
       avg(ask_size) AS ask_size_avg, count(*) AS quotes_count
FROM ({PARSED_QUOTES_SQL}) GROUP BY ALL
"""


def trade_speed_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write the trade rate, mean trade size and large-trade count per minute."""
    return features.build_trade_speed(
        Lake(spark, folder), inputs.create_output_path(spark, "speed")
    )


TRADE_SPEED_SQL = """
SELECT symbol, date_trunc('minute', utc_now) AS minute, count(*) AS trades_per_min,
       avg(size) AS avg_contract_size, coalesce(sum(size), 0) AS contracts_total,
       count(*) FILTER (size >= 5) AS large_trades_count
FROM ticks GROUP BY ALL
"""


def sequential_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build and join the feature tables, export in every format and return the Parquet copy."""
    feature_folder = inputs.create_output_path(spark, "features")
    features.build_features(Lake(spark, folder), feature_folder)
    return features.export_dataset(
        spark, feature_folder, inputs.create_output_path(spark, "dataset")
    )


DATASET_SQL = f"""
SELECT bars.*, pressure.* EXCLUDE (symbol, minute), trades_per_min, avg_contract_size,
       speed.contracts_total AS contracts_total_right, large_trades_count
FROM ({BARS_SQL}) AS bars
LEFT JOIN ({QUOTE_PRESSURE_SQL}) AS pressure USING (symbol, minute)
LEFT JOIN ({TRADE_SPEED_SQL}) AS speed USING (symbol, minute)
"""


def single_symbol_run(
    spark: SparkSession, folder: str, symbol: str = inputs.PRIMARY_SYMBOL
) -> DataFrame:
    """Write the features, dataset and reports for one symbol, and return the dataset."""
    return analyse_lake(
        Lake(spark, folder), inputs.create_output_path(spark, "analysis"), symbol
    ).dataset


SINGLE_SYMBOL_DATASET_SQL = (
    f"SELECT * FROM ({DATASET_SQL}) WHERE symbol = '{inputs.PRIMARY_SYMBOL}'"
)


def peak_trade_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each minute's peak rolling one-second trade rate and longest gap between trades."""
    return speed.peak_trade_rate(inputs.ticks(spark, folder))


PEAK_TRADE_RATE_SQL = f"""
SELECT symbol, minute, count(*) AS trades_per_min, max(trades) AS peak_trades,
       max(contracts) AS peak_contracts, max(pause) AS longest_pause_micros
FROM (SELECT symbol, minute, count(*) OVER recent AS trades, sum(vol) OVER recent AS contracts,
             epoch_us(utc_now)
                 - lag(epoch_us(utc_now)) OVER (PARTITION BY symbol, minute ORDER BY place) AS pause
      FROM ({TAPE_SQL})
      WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(utc_now) RANGE 999999 PRECEDING))
GROUP BY ALL
"""
