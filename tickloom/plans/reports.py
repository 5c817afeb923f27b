"""Write the market report and the high/low report as Parquet tables for dashboards."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.charts import chart_series, scale_series
from tickloom.operators.diagnostics import DEFAULT_THRESHOLDS, Thresholds, market_report
from tickloom.operators.frames import existing_columns
from tickloom.operators.leaderboards import (
    EXTREME_TOP_K,
    highlow_report,
    report_leaderboards,
)
from tickloom.operators.quantiles import DEFAULT_QUANTILES, quantile_rows
from tickloom.operators.summary import SUMMARY_MEASURES, summary_stats
from tickloom.plans.features import load_features
from tickloom.runtime import ScratchTables, run_concurrently
from tickloom.sources.exports import export_parquet, load_parquet


def write_market_report(
    dataset: DataFrame,
    out: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write a materialized dataset's report tables under ``out`` and return them by name."""
    spark = dataset.sparkSession

    def write(**tables: DataFrame) -> dict[str, DataFrame]:
        jobs = (
            partial(export_parquet, tables[name], f"{out}/{name}.parquet")
            for name in tables
        )
        return dict(zip(tables, run_concurrently(spark, *jobs)))

    def write_statistics() -> dict[str, DataFrame]:
        quantiles = sorted(
            {*DEFAULT_QUANTILES, limits.low_quantile, limits.high_quantile}
        )
        ranked_df = quantile_rows(
            dataset, existing_columns(dataset, SUMMARY_MEASURES), quantiles, by
        )
        return write(
            diagnostics=market_report(dataset, limits, by, ranked_df),
            summary_stats=summary_stats(dataset, by=by, ranked=ranked_df),
        )

    def write_leaderboards_and_charts() -> dict[str, DataFrame]:
        return write(
            leaderboards=report_leaderboards(dataset, by=by),
            chart_series=scale_series(chart_series(dataset, by=by), by=by),
        )

    stats_tables, display_tables = run_concurrently(
        spark, write_statistics, write_leaderboards_and_charts
    )
    return stats_tables | display_tables


def build_market_report(
    spark: SparkSession,
    feature_folder: str,
    out: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the market report from a feature folder, overall or per symbol (``by=["symbol"]``)."""
    with ScratchTables() as scratch:
        dataset = scratch.store(load_features(spark, feature_folder).joined())
        return write_market_report(dataset, out, limits, by)


def build_highlow_report(
    spark: SparkSession,
    bars_path: str,
    out: str,
    k: int = EXTREME_TOP_K,
    by: Sequence[str] = (),
) -> DataFrame:
    """Write the four high/low top-k leaderboards for stored bars and return the written table."""
    return export_parquet(
        highlow_report(load_parquet(spark, bars_path, "bar table"), k, by), out
    )
