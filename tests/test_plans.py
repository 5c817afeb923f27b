"""Tests for the physical plan properties that keep queries efficient at scale."""

import re

import pytest
from pyspark.sql.functions import col

from tickloom import runtime
from tickloom.operators import bars, book, leaderboards, quantiles, quotes, speed, tape
from tickloom.operators.frames import join_group_aggregates
from tickloom.operators.lead_bars import delta_bars
from tickloom.plans import features, reports
from tickloom.queries import inputs
from tickloom.sources.lake import Lake


@pytest.fixture
def plan(spark, capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{node_name}", plan_text, re.MULTILINE))


def test_bars_use_single_scan_and_no_join(spark, market, plan):
    text = plan(bars.features_1m(inputs.ticks(spark, market), "A"))
    assert (
        count_plan_nodes(text, "Scan"),
        count_plan_nodes(text, "Join"),
        count_plan_nodes(text, "Python"),
    ) == (1, 0, 0)
    assert count_plan_nodes(text, "Exchange") <= 3
    assert "EqualTo(symbol,A)" in text


def test_trade_speed_prunes_scan_to_three_columns(spark, market, plan):
    text = plan(speed.trade_speed_1m(inputs.ticks(spark, market)))
    assert "ReadSchema: struct<utc_now:timestamp_ntz,symbol:string,size:double>" in text
    assert count_plan_nodes(text, "Exchange") == 1


def test_order_independent_bar_metrics_avoid_sort(spark, market, plan):
    text = plan(bars.volume_at_high(inputs.ticks(spark, market)))
    assert count_plan_nodes(text, "Sort") == 0
    assert "source_file" not in text


def test_filtering_parsed_quotes_does_not_reparse(spark, market, plan):
    raw_quotes = inputs.quotes(spark, market)
    text = plan(quotes.two_sided_quotes(raw_quotes).filter("symbol = 'A'"))
    assert text.count("regexp_") == plan(quotes.parse_book(raw_quotes)).count("regexp_")
    assert not any(
        "quote_dump" in line for line in text.splitlines() if "Condition" in line
    )
    assert "EqualTo(symbol,A)" in text


@pytest.mark.parametrize(
    "operator", [tape.cvd_candles, tape.volume_bars, tape.aggressor_runs]
)
def test_tick_windows_are_not_partitioned_by_symbol_alone(
    spark, market, plan, operator
):
    text = plan(operator(inputs.ticks(spark, market)))
    windows = re.findall(r"windowspecdefinition\((.*?)specified", text)
    tick_windows = [window for window in windows if "seq#" in window]
    assert tick_windows
    assert all("minute#" in window for window in tick_windows)


def test_trades_with_quotes_plan_has_no_join(spark, market, plan):
    text = plan(
        book.trades_with_quotes(
            inputs.ticks(spark, market), inputs.quotes(spark, market)
        )
    )
    assert count_plan_nodes(text, "Join") == 0


def test_top_n_limit_is_applied_before_shuffle(spark, market, plan):
    bars_df = runtime.materialize(bars.minute_bars(inputs.ticks(spark, market)))
    assert (
        count_plan_nodes(
            plan(leaderboards.top_volume(bars_df)), "TakeOrderedAndProject"
        )
        == 1
    )
    assert "row_number(), 10, Partial" in plan(
        leaderboards.leaderboards_by_symbol(bars_df)
    )


def test_only_small_tables_get_broadcast_hint(spark, plan, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 10)
    large_df = spark.range(10**9)
    overestimated_df = spark.range(10**7)
    for row_count, expected_broadcasts in ((10, 1), (11, 0)):
        lookup_df = runtime.broadcast_if_small(
            overestimated_df.filter(col("id") < row_count)
        )
        assert (
            count_plan_nodes(plan(large_df.join(lookup_df, "id")), "BroadcastExchange")
            == expected_broadcasts
        )


def with_symbol_totals(ticks):
    return join_group_aggregates(ticks, ticks.groupBy("symbol").count(), ["symbol"])


@pytest.mark.parametrize("operator", [bars.ticks_with_extremes, with_symbol_totals])
def test_joining_group_aggregates_splits_skewed_partition(
    spark, plan, monkeypatch, operator
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(20_000).selectExpr(
        "TIMESTAMP_NTZ '2025-03-03 14:30:00' AS utc_now",
        "'A' AS symbol",
        "id / 4 AS price",
        "1D AS size",
        "'BUY' AS side",
        "'a.csv' AS source_file",
        "id AS seq",
    )
    joined_df = operator(runtime.materialize(skewed_df))
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan(joined_df)


def test_bars_hash_aggregate_ticks_without_sorting(spark, market, plan):
    text = plan(bars.features_1m(inputs.ticks(spark, market)))
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", text, re.MULTILINE)
    pre_shuffle_nodes = plan_nodes[: plan_nodes.index("Exchange")]
    assert "HashAggregate" in pre_shuffle_nodes
    assert "Sort" not in pre_shuffle_nodes


def test_dataset_scans_each_table_once_and_joins_without_extra_shuffle(
    spark, market, plan
):
    text = plan(inputs.dataset(spark, market))
    assert (count_plan_nodes(text, "Scan"), count_plan_nodes(text, "Join")) == (2, 1)
    assert (
        count_plan_nodes(text, "Exchange") - count_plan_nodes(text, "BroadcastExchange")
        == 4
    )


def test_delta_bars_do_not_shuffle_ticks_by_symbol_alone(
    spark, odd_market, plan, tiny_slices, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        text = plan(delta_bars(inputs.ticks(spark, odd_market)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = re.findall(r"Exchange\nInput (.*)\nArguments: (.*)", text)
    assert all(
        "day#" in key or "_group#" in key
        for input_columns, key in shuffles
        if "seq#" in input_columns
    )
    assert all(
        "day" in fields for fields in re.findall(r"struct\((.*?)\) AS _group", text)
    )


def with_row_counter(df, accumulator):
    """Return the rows unchanged, adding their count to an accumulator on each evaluation."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_jobs_scan_sort_and_rank_only_once(spark, odd_market, tmp_path, monkeypatch):
    rows_read, rows_sorted, rows_ranked = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )
    for module, name, accumulator in (
        (features, "filter_symbol", rows_read),
        (features, "sequential_dataset", rows_sorted),
        (quantiles, "as_measures", rows_ranked),
    ):
        original = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda *args, f=original, acc=accumulator: with_row_counter(f(*args), acc),
        )
    n_bars = features.build_features(Lake(spark, odd_market), tmp_path).bars.count()
    features.export_dataset(spark, tmp_path, f"{tmp_path}/dataset")
    reports.build_market_report(spark, tmp_path, f"{tmp_path}/report")
    assert rows_read.value == inputs.ticks(spark, odd_market).count()
    assert (rows_sorted.value, rows_ranked.value) == (n_bars, 10 * n_bars)
