"""Check that every query with a reference SQL statement returns the same schema and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from tests.compare import assert_tables_equal, run_sql
from tickloom.operators.slices import SLICE_ROWS_CONF
from tickloom.queries import (
    capture,
    feature_steps,
    features,
    find_queries,
    lake,
    learning,
    logs,
    profiles,
    record_steps,
    report_steps,
    reports,
    sessions,
    signals,
    tape,
    upserts,
)

SQL_BY_JOB = {
    capture.capture_ticks: capture.CAPTURED_TICKS_SQL,
    capture.capture_quotes: capture.CAPTURED_QUOTES_SQL,
    capture.capture_events: capture.CAPTURED_EVENTS_SQL,
    capture.capture_sessions: capture.CAPTURED_LOGS_SQL,
    logs.session_catalog: logs.SESSION_CATALOG_SQL,
    logs.bad_log_lines: logs.BAD_LOG_LINES_SQL,
    logs.read_ticks_csv: logs.TICK_RECORDS_SQL,
    logs.read_quotes_csv: logs.QUOTE_RECORDS_SQL,
    logs.read_events_csv: logs.EVENT_RECORDS_SQL,
    logs.infer_log_types: logs.INFERRED_LOG_TYPES_SQL,
    lake.ingest_logs: lake.INGEST_OUTCOMES_SQL,
    lake.ingest_resume: lake.RESUMED_OUTCOMES_SQL,
    lake.ingest_summary: lake.INGEST_TOTALS_SQL,
    lake.reconcile_counts: lake.RECONCILED_COUNTS_SQL,
    lake.lake_repair: lake.REPAIRED_LAKE_SQL,
    lake.lake_compaction: lake.DAILY_INVENTORY_SQL,
    lake.logs_to_reports: lake.DIAGNOSTICS_AFTER_INGEST_SQL,
    features.features_1m: features.BARS_SQL,
    features.quote_pressure_1m: features.QUOTE_PRESSURE_SQL,
    features.trade_speed_1m: features.TRADE_SPEED_SQL,
    features.sequential_dataset: features.DATASET_SQL,
    features.single_symbol_run: features.SINGLE_SYMBOL_DATASET_SQL,
    features.parse_quotes: features.PARSED_QUOTES_SQL,
    features.volume_by_price: features.VOLUME_BY_PRICE_SQL,
    features.ticks_with_extremes: features.TICKS_WITH_EXTREMES_SQL,
    features.multi_timeframe_bars: features.MULTI_TIMEFRAME_BARS_SQL,
    features.peak_trade_rate: features.PEAK_TRADE_RATE_SQL,
    upserts.features_upsert: upserts.BARS_WITH_LAST_LOAD_SQL,
    upserts.dataset_upsert: features.DATASET_SQL,
    reports.market_report: reports.MARKET_REPORT_SQL,
    reports.market_report_by_symbol: reports.MARKET_REPORT_BY_SYMBOL_SQL,
    reports.highlow_report: reports.HIGHLOW_REPORT_SQL,
    reports.summary_stats_by_symbol: reports.SUMMARY_STATS_BY_SYMBOL_SQL,
    reports.report_leaderboards: reports.REPORT_LEADERBOARDS_SQL,
    reports.leaderboards_by_symbol: reports.LEADERBOARDS_BY_SYMBOL_SQL,
    reports.chart_series: reports.CHART_SERIES_SQL,
    reports.delta_sign_flips: reports.DELTA_SIGN_FLIPS_SQL,
    reports.trade_size_quantiles: reports.TRADE_SIZE_QUANTILES_SQL,
    reports.min_size_sweep: reports.MIN_SIZE_SWEEP_SQL,
    sessions.session_audit: sessions.SESSION_AUDIT_SQL,
    sessions.session_overlaps: sessions.SESSION_OVERLAPS_SQL,
    sessions.single_source_bars: sessions.SINGLE_SOURCE_BARS_SQL,
    sessions.feed_gaps: sessions.FEED_GAPS_SQL,
    sessions.data_quality_daily: sessions.DATA_QUALITY_SQL,
    profiles.daily_volume_profile: profiles.DAILY_VOLUME_PROFILE_SQL,
    profiles.developing_poc: profiles.DEVELOPING_POC_SQL,
    profiles.poc_revisits: profiles.POC_REVISITS_SQL,
    profiles.value_area: profiles.VALUE_AREA_SQL,
    profiles.running_vwap: profiles.RUNNING_VWAP_SQL,
    signals.cvd_divergences: signals.CVD_DIVERGENCES_SQL,
    signals.extreme_follow_through: signals.EXTREME_FOLLOW_THROUGH_SQL,
    signals.dense_minute_grid: signals.DENSE_MINUTE_GRID_SQL,
    signals.relative_volume: signals.RELATIVE_VOLUME_SQL,
    signals.smoothed_flow: signals.SMOOTHED_FLOW_SQL,
    tape.cvd_candles: tape.CVD_CANDLES_SQL,
    tape.aggressor_runs: tape.AGGRESSOR_RUNS_SQL,
    tape.volume_bars: tape.VOLUME_BARS_SQL,
    tape.trades_with_quotes: tape.TRADES_WITH_QUOTES_SQL,
    tape.trade_costs_daily: tape.TRADE_COSTS_SQL,
    tape.time_weighted_pressure: tape.TIME_WEIGHTED_PRESSURE_SQL,
    tape.book_flow_1m: tape.BOOK_FLOW_SQL,
    learning.symbol_correlations: learning.SYMBOL_CORRELATIONS_SQL,
    learning.comoving_groups: learning.CORRELATED_GROUPS_SQL,
    learning.price_impact_fit: learning.PRICE_IMPACT_SQL,
}
SQL_BY_STEP = {
    capture.write_sessions: capture.TRADES_PER_SESSION_SQL,
    capture.capture_to_lake: capture.CAPTURED_LAKE_TICKS_SQL,
    record_steps.label_side: record_steps.LABELLED_TRADES_SQL,
    record_steps.mask_non_finite: record_steps.FINITE_TRADES_SQL,
    record_steps.flatten_text: record_steps.ONE_LINE_SETTINGS_SQL,
    record_steps.session_keys: capture.SESSION_KEYS_SQL,
    record_steps.encode_quotes: record_steps.ENCODED_QUOTES_SQL,
    record_steps.idle_files: record_steps.IDLE_FILES_SQL,
    record_steps.pending_files: record_steps.PENDING_FILES_SQL,
    record_steps.changed_files: record_steps.CHANGED_FILES_SQL,
    record_steps.csv_row_counts: lake.CSV_ROW_COUNTS_SQL,
    record_steps.parquet_row_counts: lake.PARQUET_ROW_COUNTS_SQL,
    record_steps.ingest_status: record_steps.PLANNED_OUTCOMES_SQL,
    record_steps.compact_to_parquet: record_steps.VALID_RECORD_COUNTS_SQL,
    record_steps.scan_lake: record_steps.LAKE_TICKS_SQL,
    record_steps.normalize_ticks: record_steps.LAKE_TICKS_SQL,
    record_steps.filter_symbol: record_steps.PRIMARY_SYMBOL_TICKS_SQL,
    record_steps.filter_min_size: record_steps.MIN_SIZE_TICKS_SQL,
    record_steps.split_side_volume: record_steps.SIDE_VOLUMES_SQL,
    record_steps.minute_bucket: record_steps.TICK_MINUTES_SQL,
    record_steps.quote_mid: record_steps.QUOTE_MIDS_SQL,
    record_steps.quote_spread: record_steps.QUOTE_SPREADS_SQL,
    record_steps.book_imbalance: record_steps.BOOK_IMBALANCES_SQL,
    feature_steps.ohlc: feature_steps.OHLC_SQL,
    feature_steps.bar_volumes: feature_steps.BAR_VOLUMES_SQL,
    feature_steps.volume_at_high: feature_steps.VOLUME_AT_HIGH_SQL,
    feature_steps.volume_at_low: feature_steps.VOLUME_AT_LOW_SQL,
    feature_steps.point_of_control: feature_steps.POINT_OF_CONTROL_SQL,
    feature_steps.tpo_levels: feature_steps.TPO_LEVELS_SQL,
    feature_steps.volume_delta: feature_steps.LEVEL_DELTAS_SQL,
    feature_steps.assemble_bars: feature_steps.STANDALONE_BARS_SQL,
    feature_steps.cumulative_delta: feature_steps.CUMULATIVE_DELTA_SQL,
    feature_steps.business_columns: features.BARS_SQL,
    feature_steps.quote_pressure: features.QUOTE_PRESSURE_SQL,
    feature_steps.trade_speed: feature_steps.TRADE_RATE_SQL,
    feature_steps.large_trades: feature_steps.LARGE_TRADES_SQL,
    feature_steps.join_features: features.DATASET_SQL,
    feature_steps.load_features: features.DATASET_SQL,
    feature_steps.chronological: features.DATASET_SQL,
    feature_steps.preview: feature_steps.PREVIEW_SQL,
    feature_steps.export_parquet: features.DATASET_SQL,
    feature_steps.export_csv: features.DATASET_SQL,
    feature_steps.export_ndjson: features.DATASET_SQL,
    report_steps.coverage: report_steps.COVERAGE_SQL,
    report_steps.dominance: report_steps.DOMINANCE_SQL,
    report_steps.delta_bias: report_steps.DELTA_BIAS_SQL,
    report_steps.spread_state: report_steps.SPREAD_STATE_SQL,
    report_steps.compression: report_steps.COMPRESSION_SQL,
    report_steps.volume_spike: report_steps.VOLUME_SPIKE_SQL,
    report_steps.extreme_imbalance: report_steps.EXTREME_IMBALANCE_SQL,
    report_steps.regime_change: report_steps.REGIME_CHANGE_SQL,
    report_steps.nearest_quantiles: report_steps.POOLED_QUANTILES_SQL,
    report_steps.summary_stats: report_steps.SUMMARY_STATS_SQL,
    report_steps.top_volume: report_steps.TOP_VOLUME_SQL,
    report_steps.top_positive_delta: report_steps.TOP_POSITIVE_DELTA_SQL,
    report_steps.top_negative_delta: report_steps.TOP_NEGATIVE_DELTA_SQL,
    report_steps.highlow_view: reports.HIGHLOW_VIEW_SQL,
    report_steps.top_at_extreme: report_steps.TOP_BUY_AT_HIGH_SQL,
    report_steps.latest_rows: report_steps.LATEST_ROWS_SQL,
    report_steps.fill_series_nulls: report_steps.FILLED_SERIES_SQL,
    report_steps.scale_series: report_steps.POOLED_CHART_SQL,
}

# Other test modules check these against iterative implementations, error bounds or held-out data.
QUERIES_WITHOUT_SQL = {
    "approx_feature_quantiles",
    "approx_heavy_levels",
    "approx_price_levels",
    "approx_spread_quantiles",
    "delta_bars",
    "hidden_regimes",
    "next_delta_model",
    "regime_clusters",
    "unusual_minutes",
    "volume_forecast",
}


def test_all_queries_are_covered():
    assert (
        set(find_queries())
        == {query.__name__ for query in SQL_BY_JOB | SQL_BY_STEP} | QUERIES_WITHOUT_SQL
    )


@pytest.fixture(scope="module")
def results(request, spark, market, odd_market):
    """Run the selected cases concurrently, since a single query leaves most cores idle.

    The ``odd_market`` cases use a small slice size so that even small groups are split.
    """
    slicing_session = spark.newSession()
    slicing_session.conf.set(SLICE_ROWS_CONF, 4)
    args_by_fixture = {
        "market": (spark, market),
        "odd_market": (slicing_session, odd_market),
    }
    selected_items = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [item.callspec.params for item in selected_items]

    def run_query(query, tables):
        return query(*args_by_fixture[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query, tables",
    [
        *product(SQL_BY_JOB, ["market", "odd_market"]),
        *product(SQL_BY_STEP, ["odd_market"]),
    ],
)
def test_query_matches_reference_sql(request, results, query, tables):
    expected = run_sql(
        (SQL_BY_JOB | SQL_BY_STEP)[query], request.getfixturevalue(tables)
    )
    assert_tables_equal(results[query, tables].result(), expected)
