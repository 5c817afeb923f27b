"""End-to-end pipeline from raw logs to reports.

A stage starts only after its upstream stages succeed. Ingestion skips completed work and every
later stage overwrites its output, so an interrupted run can safely be restarted.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.operators.catalog import IngestPolicy
from tickloom.operators.diagnostics import DEFAULT_THRESHOLDS, Thresholds
from tickloom.operators.speed import LARGE_TRADE_THRESHOLD
from tickloom.plans.features import FEATURE_TABLES, build_features, export_dataset
from tickloom.plans.ingest import ingest_logs
from tickloom.plans.reports import build_highlow_report, build_market_report
from tickloom.runtime import run_concurrently
from tickloom.sources.exports import CODEC
from tickloom.sources.lake import Lake, Load
from tickloom.sources.logs import LogSource


class AnalysisResult(NamedTuple):
    """The stored results of a run."""

    dataset: DataFrame
    market_report: dict[str, DataFrame]
    highlow_report: DataFrame
    conversion: Load | None = None


def analyse_lake(
    lake: Lake,
    out: str,
    symbol: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
    large_trade: float = LARGE_TRADE_THRESHOLD,
) -> AnalysisResult:
    """Write the features, the dataset and both reports under ``out``, for one symbol or for all."""
    spark = lake.spark
    feature_folder = f"{out}/features"
    build_features(lake, feature_folder, symbol, large_trade)
    bars_path = f"{feature_folder}/{FEATURE_TABLES[0]}"
    return AnalysisResult(
        *run_concurrently(
            spark,
            partial(export_dataset, spark, feature_folder, f"{out}/dataset"),
            partial(
                build_market_report,
                spark,
                feature_folder,
                f"{out}/market_report",
                thresholds,
                by,
            ),
            partial(
                build_highlow_report,
                spark,
                bars_path,
                f"{out}/highlow_report.parquet",
                by=by,
            ),
        )
    )


def logs_to_reports(
    logs: LogSource,
    lake: Lake,
    out: str,
    policy: IngestPolicy,
    symbol: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
    large_trade: float = LARGE_TRADE_THRESHOLD,
    compression: str = CODEC,
) -> AnalysisResult:
    """Ingest new logs into the lake, then analyse the whole lake."""
    load = ingest_logs(logs, lake, policy, compression)
    return analyse_lake(lake, out, symbol, thresholds, by, large_trade)._replace(
        conversion=load
    )
