"""Approximate queries based on sketches. Their tests check error bounds instead of equality."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import sketches
from tickloom.queries import inputs
from tickloom.sources.exports import export_parquet


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the report's quantiles over the pooled dataset in a single pass."""
    return sketches.approx_feature_quantiles(inputs.dataset(spark, folder))


def approx_spread_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches of quoted spreads, and estimate daily and all-time quantiles."""
    daily_sketches = sketches.daily_spread_sketches(inputs.quotes(spark, folder))
    return sketches.spread_quantiles(
        export_parquet(
            daily_sketches, inputs.create_output_path(spark, "spread_sketches")
        )
    )


def approx_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each symbol's daily and cumulative count of distinct traded prices."""
    return sketches.approx_price_levels(inputs.ticks(spark, folder))


def approx_heavy_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each symbol's most frequently traded prices (heavy hitters)."""
    return sketches.heavy_levels(inputs.ticks(spark, folder))


HEAVY_LEVELS_SQL = """
SELECT symbol, price, (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS symbol_trades,
       count(*) AS trades_estimate
FROM ticks WHERE price IS NOT NULL GROUP BY symbol, price
QUALIFY trades_estimate / symbol_trades >= 0.015
"""
