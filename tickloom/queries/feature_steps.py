"""Individual steps of the feature tables and the dataset export, exposed as standalone queries.

A single step is cheaper than the full table because Spark prunes unused columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, dataset, quotes, speed
from tickloom.plans import features
from tickloom.queries import inputs
from tickloom.queries.features import (
    BARS_SQL,
    DATASET_SQL,
    TRADE_SPEED_SQL,
    VOLUME_BY_PRICE_SQL,
)
from tickloom.schemas import MINUTE_KEY
from tickloom.sources import exports
from tickloom.sources.lake import Lake


def _select_from_bars_sql(*columns: str) -> str:
    return f"SELECT symbol, minute, {', '.join(columns)} FROM ({BARS_SQL})"


def _load_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    return bars.price_levels(inputs.ticks(spark, folder))


def ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open, high, low and close prices per minute."""
    return bars.ohlc(inputs.ticks(spark, folder))


OHLC_SQL = _select_from_bars_sql(*bars.PRICE_COLUMNS)


def bar_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the volumes, trade count and volume delta per minute."""
    return bars.bar_volumes(inputs.ticks(spark, folder))


BAR_VOLUMES_SQL = _select_from_bars_sql(*bars.VOLUME_COLUMNS)


def volume_at_high(spark: SparkSession, folder: str) -> DataFrame:
    """Return the buy and sell volume at each minute's high."""
    return bars.volume_at_high(inputs.ticks(spark, folder))


VOLUME_AT_HIGH_SQL = _select_from_bars_sql(*bars.AT_HIGH_COLUMNS)


def volume_at_low(spark: SparkSession, folder: str) -> DataFrame:
    """Return the buy and sell volume at each minute's low."""
    return bars.volume_at_low(inputs.ticks(spark, folder))


VOLUME_AT_LOW_SQL = _select_from_bars_sql(*bars.AT_LOW_COLUMNS)


def point_of_control(spark: SparkSession, folder: str) -> DataFrame:
    """Return each minute's highest-volume price and the volume traded at it."""
    return bars.point_of_control(_load_price_levels(spark, folder))


POINT_OF_CONTROL_SQL = _select_from_bars_sql(*bars.POC_COLUMNS)


def tpo_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct price levels traded per minute."""
    return bars.tpo_levels(_load_price_levels(spark, folder))


TPO_LEVELS_SQL = _select_from_bars_sql("tpo_levels")


def volume_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return buy volume minus sell volume per minute and price level."""
    return bars.volume_delta(_load_price_levels(spark, folder)).select(
        *MINUTE_KEY, "price", "delta"
    )


LEVEL_DELTAS_SQL = f"SELECT symbol, minute, price, delta FROM ({VOLUME_BY_PRICE_SQL})"


def assemble_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return all bar metrics that do not depend on the symbol's earlier bars."""
    return bars.assemble_bars(bars.build_partial_bars(inputs.ticks(spark, folder)))


STANDALONE_BARS_SQL = f"SELECT * EXCLUDE (cvd_contracts) FROM ({BARS_SQL})"


def cumulative_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return each minute's volume delta and its running total per symbol."""
    order_flow_df = bars.minute_flow(inputs.ticks(spark, folder))
    return bars.cumulative_delta(order_flow_df.select(*MINUTE_KEY, "delta_contracts"))


CUMULATIVE_DELTA_SQL = _select_from_bars_sql("delta_contracts", "cvd_contracts")


def business_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars with their output column names and order, without writing them."""
    return bars.select_output_columns(
        bars.cumulative_delta(assemble_bars(spark, folder))
    )


def quote_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spread, book imbalance and depth per minute, without writing them."""
    return quotes.quote_pressure(inputs.quotes(spark, folder))


def trade_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trade count, mean trade size and total volume per minute."""
    return speed.trade_speed(inputs.ticks(spark, folder))


TRADE_RATE_SQL = f"SELECT * EXCLUDE (large_trades_count) FROM ({TRADE_SPEED_SQL})"


def large_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trades of at least five contracts in each minute."""
    return speed.large_trades(inputs.ticks(spark, folder))


LARGE_TRADES_SQL = f"SELECT symbol, minute, large_trades_count FROM ({TRADE_SPEED_SQL})"


def join_features(spark: SparkSession, folder: str) -> DataFrame:
    """Join the three feature tables without sorting or writing them."""
    ticks_df = inputs.ticks(spark, folder)
    pressure_df = quote_pressure(spark, folder)
    return dataset.join_features(
        bars.features_1m(ticks_df), pressure_df, speed.trade_speed_1m(ticks_df)
    )


def load_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three feature tables, then read them back and join them."""
    feature_folder = inputs.create_output_path(spark, "features")
    features.build_features(Lake(spark, folder), feature_folder)
    return features.load_features(spark, feature_folder).joined()


def chronological(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset sorted by symbol, then minute."""
    return dataset.sort_by_symbol_and_minute(inputs.dataset(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 500 rows of the dataset."""
    return dataset.preview(inputs.dataset(spark, folder), features.DATASET_PREVIEW_ROWS)


PREVIEW_SQL = f"SELECT * FROM ({DATASET_SQL}) ORDER BY symbol, minute LIMIT 500"


def export_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dataset to Parquet and read it back."""
    return exports.export_parquet(
        inputs.dataset(spark, folder), inputs.create_output_path(spark, "dataset")
    )


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dataset to CSV and read it back."""
    dataset_df = inputs.dataset(spark, folder)
    path = inputs.create_output_path(spark, "dataset.csv")
    exports.export_csv(dataset_df, path)
    return exports.load_csv(spark, path, dataset_df.schema)


def export_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dataset to newline-delimited JSON and read it back."""
    dataset_df = inputs.dataset(spark, folder)
    path = inputs.create_output_path(spark, "dataset.json")
    exports.export_ndjson(dataset_df, path)
    return exports.load_ndjson(spark, path, dataset_df.schema)
