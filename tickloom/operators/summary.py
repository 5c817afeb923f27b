"""Summary statistics of the sequential dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from tickloom.operators.frames import as_measures, existing_columns, merge_aggregates
from tickloom.operators.quantiles import (
    DEFAULT_QUANTILES,
    quantile_rows,
    extract_quantiles,
)

# The dataset columns that a report summarises.
SUMMARY_MEASURES = (
    "contracts_total",
    "contracts_buy",
    "contracts_sell",
    "delta_contracts",
    "cvd_contracts",
    "spread_avg",
    "imbalance_avg",
    "trades_per_min",
    "avg_contract_size",
    "large_trades_count",
)
STATISTICS = ("mean", "std", "min", "max", "p10", "p50", "p90")


def measure_stats(
    features: DataFrame,
    cols: Sequence[str] = SUMMARY_MEASURES,
    by: Sequence[str] = (),
    ranked: DataFrame | None = None,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quantiles per group and measure.

    Measures missing from the table are skipped; an all-null measure still gets a row. Pass
    ``ranked`` to reuse precomputed ``quantile_rows`` for the measures.
    """
    cols = existing_columns(features, cols)
    moments = (
        as_measures(features, cols, by)
        .groupBy(*by, "measure")
        .agg(
            count("value").alias("n"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
    ranked = (
        quantile_rows(features, cols, DEFAULT_QUANTILES, by)
        if ranked is None
        else ranked
    )
    return merge_aggregates(
        [moments, extract_quantiles(ranked, DEFAULT_QUANTILES, by)], [*by, "measure"]
    )


def summary_stats(
    features: DataFrame,
    cols: Sequence[str] = SUMMARY_MEASURES,
    by: Sequence[str] = (),
    ranked: DataFrame | None = None,
) -> DataFrame:
    """Pivot ``measure_stats`` to one row per group, with columns named ``<measure>_<statistic>``."""
    pivot_exprs = [
        F.max(when(col("measure") == name, col(statistic))).alias(f"{name}_{statistic}")
        for statistic in STATISTICS
        for name in existing_columns(features, cols)
    ]
    return measure_stats(features, cols, by, ranked).groupBy(*by).agg(*pivot_exprs)
