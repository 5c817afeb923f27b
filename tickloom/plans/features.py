"""Build the three one-minute feature tables, and export the dataset that joins them."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.bars import select_output_columns, cumulative_delta, features_1m
from tickloom.operators.dataset import (
    bars_with_size_counts,
    join_features,
    preview,
    sequential_dataset,
)
from tickloom.operators.quotes import quote_pressure_1m
from tickloom.operators.speed import (
    LARGE_TRADE_THRESHOLD,
    speed_from_sums,
    trade_speed_1m,
)
from tickloom.operators.ticks import filter_symbol
from tickloom.runtime import cached, run_concurrently
from tickloom.schemas import QUOTES, TICKS, LogKind
from tickloom.sources.exports import (
    export_csv,
    export_ndjson,
    export_parquet,
    load_parquet,
)
from tickloom.sources.lake import Lake

# The tables of a feature folder: bars, quote pressure and trade speed.
FEATURE_TABLES = (
    "features_1m_alias.parquet",
    "quote_pressure_1m_alias.parquet",
    "trade_speed_1m_alias.parquet",
)

DATASET_PREVIEW_ROWS = 500


class FeatureTables(NamedTuple):
    """The three stored tables of a feature folder."""

    bars: DataFrame
    pressure: DataFrame
    speed: DataFrame

    def joined(self) -> DataFrame:
        return join_features(*self)


def read_records_with_symbol(lake: Lake, kind: LogKind) -> DataFrame:
    """Read ticks or quotes from the lake, dropping records with a null symbol."""
    return lake.records(kind).dropna(subset=["symbol"])


def build_bars(lake: Lake, out: str, symbol: str | None = None) -> DataFrame:
    """Write order-flow bars for one or all symbols and return the stored table."""
    return export_parquet(
        features_1m(read_records_with_symbol(lake, TICKS), symbol), out
    )


def build_quote_pressure(lake: Lake, out: str, symbol: str | None = None) -> DataFrame:
    """Write quote pressure for one or all symbols and return the stored table."""
    return export_parquet(
        quote_pressure_1m(read_records_with_symbol(lake, QUOTES), symbol), out
    )


def build_trade_speed(
    lake: Lake,
    out: str,
    symbol: str | None = None,
    large_trade: float = LARGE_TRADE_THRESHOLD,
) -> DataFrame:
    """Write trade speed for one or all symbols and return the stored table."""
    return export_parquet(
        trade_speed_1m(read_records_with_symbol(lake, TICKS), symbol, large_trade), out
    )


def build_features(
    lake: Lake,
    folder: str,
    symbol: str | None = None,
    large_trade: float = LARGE_TRADE_THRESHOLD,
) -> FeatureTables:
    """Write all three tables into a feature folder, reading ticks and quotes once each."""
    spark = lake.spark
    ticks = filter_symbol(read_records_with_symbol(lake, TICKS), symbol)
    bars_path, pressure_path, speed_path = (
        f"{folder}/{table}" for table in FEATURE_TABLES
    )

    def build_from_ticks() -> list[DataFrame]:
        with cached(
            cumulative_delta(bars_with_size_counts(ticks, large_trade))
        ) as minute_bars:
            return run_concurrently(
                spark,
                partial(export_parquet, select_output_columns(minute_bars), bars_path),
                partial(export_parquet, speed_from_sums(minute_bars), speed_path),
            )

    build_from_quotes = partial(build_quote_pressure, lake, pressure_path, symbol)
    (bars, speed), pressure = run_concurrently(
        spark, build_from_ticks, build_from_quotes
    )
    return FeatureTables(bars, pressure, speed)


def load_features(spark: SparkSession, folder: str) -> FeatureTables:
    """Load the tables of a feature folder, raising an error if any is missing."""
    loaders = [
        partial(load_parquet, spark, f"{folder}/{t}", "feature table")
        for t in FEATURE_TABLES
    ]
    return FeatureTables(*run_concurrently(spark, *loaders))


def export_dataset(
    spark: SparkSession, feature_folder: str, out_base: str, symbol: str | None = None
) -> DataFrame:
    """Write the sequential dataset in three formats with a preview, and return the Parquet copy.

    The outputs are ``<out_base>.parquet``, ``.csv``, ``.json`` and ``.preview.csv``. Each is a
    folder whose part files, read in filename order, are sorted by symbol and then minute. The rows
    are sorted once, and all formats are written from those partitions.
    """
    with cached(
        sequential_dataset(*load_features(spark, feature_folder), symbol)
    ) as dataset:
        parquet_df, *_ = run_concurrently(
            spark,
            partial(export_parquet, dataset, f"{out_base}.parquet"),
            partial(export_csv, dataset, f"{out_base}.csv"),
            partial(export_ndjson, dataset, f"{out_base}.json"),
            partial(
                export_csv,
                preview(dataset, DATASET_PREVIEW_ROWS),
                f"{out_base}.preview.csv",
            ),
        )
    return parquet_df
