"""Compare distributed sequential and pairwise algorithms with loop-based reference implementations."""

import itertools
import random
from collections import defaultdict
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import rows
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.rows import at, format_quote_dump, trade
from tickloom.operators import bars, book, correlation, signals, tape
from tickloom.operators.components import connected_components
from tickloom.operators.lead_bars import delta_bars
from tickloom.operators.ranges import range_join
from tickloom.operators.slices import SLICE_ROWS_CONF, TAPE_SLICE_KEY, with_tape_slices
from tickloom.queries import inputs
from tickloom.queries import tape as tape_queries
from tickloom.queries.learning import SYMBOL_CORRELATIONS_SQL
from tickloom.runtime import create_local_dataframe
from tickloom.schemas import TAPE_ORDER


def test_skewed_timestamp_is_split_into_small_contiguous_slices(spark, tiny_slices):
    skewed_df = rows.ticks(spark, [trade(at(0), 1)] * 3000)
    assignments = sorted(
        (row.seq, row.slice) for row in with_tape_slices(skewed_df).collect()
    )
    slice_ids = [slice_id for _, slice_id in assignments]
    assert len(slice_ids) == 3000
    assert slice_ids == sorted(slice_ids)
    assert max(np.bincount(slice_ids)) < 60


def test_unskewed_minutes_are_not_split(spark, market):
    slices = (
        with_tape_slices(inputs.ticks(spark, market)).select(*TAPE_SLICE_KEY).distinct()
    )
    assert slices.filter("slice > 0").isEmpty()


def reference_delta_bars(ticks, threshold: float) -> list[tuple]:
    by_symbol = defaultdict(list)
    for tick in sorted(ticks.toArrow().to_pylist(), key=itemgetter(*TAPE_ORDER)):
        by_symbol[tick["symbol"]].append(tick)
    result = []
    for symbol, symbol_ticks in by_symbol.items():
        bar_index, bar_ticks, delta = 0, [], 0
        for tick in symbol_ticks:
            bar_ticks.append(tick)
            delta += {"BUY": 1, "SELL": -1}.get(tick["side"], 0) * (tick["size"] or 0)
            if abs(delta) >= threshold or tick is symbol_ticks[-1]:
                prices = [t["price"] for t in bar_ticks if t["price"] is not None]
                volume = sum(t["size"] or 0 for t in bar_ticks)
                span = bar_ticks[0]["utc_now"], tick["utc_now"], len(bar_ticks)
                high_low = max(prices, default=None), min(prices, default=None)
                result.append(
                    (
                        symbol,
                        bar_index,
                        abs(delta) >= threshold,
                        *span,
                        volume,
                        delta,
                        *high_low,
                    )
                )
                bar_index, bar_ticks, delta = bar_index + 1, [], 0
    return result


def test_delta_bars_match_reference_on_realistic_ticks(spark, market):
    expected = reference_delta_bars(inputs.ticks(spark, market), 50)
    assert_rows_equal(tape_queries.delta_bars(spark, market), expected)


@pytest.mark.parametrize("slice_rows", [4, 100])
def test_delta_bars_are_independent_of_slice_size(
    spark, odd_market, tiny_slices, slice_rows
):
    # With one-lot trades, bar sequences that start one trade apart never realign.
    rng = random.Random(2)
    one_lot_trades = [
        trade(at(i // 3), rng.choice([1, 1, -1]), "one lots") for i in range(3000)
    ]
    ticks = inputs.ticks(spark, odd_market).union(rows.ticks(spark, one_lot_trades))
    spark.conf.set(SLICE_ROWS_CONF, slice_rows)
    assert_rows_equal(delta_bars(ticks, 30), reference_delta_bars(ticks, 30))


def test_aggressor_run_spans_slice_minute_and_day_boundaries(spark, tiny_slices):
    buy_run = [trade(at(100 + i / 10), 1, price=i % 7) for i in range(1000)]
    buy_after_gap = trade(at(200.000001), 1)
    sell_trade = trade(at(200.000002), -1)
    assert_rows_equal(
        tape.aggressor_runs(rows.ticks(spark, [*buy_run, buy_after_gap, sell_trade])),
        [("t.csv", 1, "A", "BUY", at(100), at(199.9), 1000, 1000, 0, 6, 7)],
    )


def test_asof_join_uses_latest_two_sided_quote_within_one_minute(spark):
    quote_rows = [
        (at(30), "A", format_quote_dump(1, 1, 2, 1)),
        (at(30), "A", format_quote_dump(3, "null", 4, 1)),
        (at(40), "A", format_quote_dump("null", 1, 6, 1)),
        (at(80), "B", format_quote_dump(7, 1, 8, 1)),
    ]
    trades = [trade(at(seconds), 1) for seconds in (29.999999, 30, 90, 90.000001)]
    joined_df = book.trades_with_quotes(
        rows.ticks(spark, trades), rows.quotes(spark, quote_rows, "z.csv")
    )
    assert_rows_equal(
        joined_df.select("seq", "bid", "bid_size", "quote_age_micros"),
        [
            (1, None, None, None),
            (2, 3, None, 0),
            (3, 3, None, 60_000_000),
            (4, None, None, None),
        ],
    )


def test_range_join_matches_points_to_containing_ranges(spark, tiny_slices):
    rng = random.Random(3)
    values = [None, *range(30)]
    points = [(rng.choice("ab"), i, rng.choice(values)) for i in range(80)]
    ranges = [
        (rng.choice("bc"), i, rng.choice(values), rng.choice(values))
        for i in range(120)
    ]
    joined_df = range_join(
        create_local_dataframe(spark, "g string, id int, x int", points),
        create_local_dataframe(spark, "g string, id int, low int, high int", ranges),
        ["g"],
        "x",
        "low",
        "high",
    )
    expected = [
        (point_id, range_id)
        for (point_key, point_id, x), (
            range_key,
            range_id,
            low,
            high,
        ) in itertools.product(points, ranges)
        if point_key == range_key and None not in (x, low, high) and low <= x <= high
    ]
    assert_rows_equal(
        joined_df.select(col("point.id").alias("point"), "range.id"), expected
    )


@pytest.mark.parametrize("alpha, length", [(0.1, 5000), (0.9, 350)])
def test_ewma_matches_recurrence_across_blocks(spark, alpha, length):
    rng = random.Random(4)
    bar_rows = [
        ("A", at(minutes=i), rng.gauss(0, 50), rng.uniform(0, 1e6))
        for i in range(length)
    ]
    expected = [bar_rows[0]]
    for symbol, minute, *values in bar_rows[1:]:
        averages = (
            alpha * new + (1 - alpha) * old
            for new, old in zip(values, expected[-1][2:])
        )
        expected.append((symbol, minute, *averages))
    schema = "symbol string, minute timestamp_ntz, delta_contracts double, contracts_total double"
    assert_rows_equal(
        signals.smoothed_flow(create_local_dataframe(spark, schema, bar_rows), alpha),
        expected,
    )


def test_correlations_are_independent_of_tile_size(spark, market):
    minute_bars = bars.minute_bars(inputs.ticks(spark, market))
    tiled_df = correlation.symbol_correlations(minute_bars, tile_symbols=3)
    assert_tables_equal(tiled_df, run_sql(SYMBOL_CORRELATIONS_SQL, market))


def test_correlation_is_null_for_series_constant_only_in_overlapping_minutes(spark):
    rng = random.Random(5)
    bar_rows = []
    for week, minute in itertools.product(range(2), range(40)):
        timestamp = at(days=7 * week, minutes=minute)
        bar_rows.append(
            (
                "A:V",
                timestamp,
                minute * (week + 1),
                0.1 if minute < 12 else rng.random(),
            )
        )
        if minute < 12:
            bar_rows.append(("B:V", timestamp, -3 * minute * (week + 1), rng.random()))
    schema = "symbol string, minute timestamp_ntz, close_price double, delta_contracts double"
    actual_df = correlation.symbol_correlations(
        create_local_dataframe(spark, schema, bar_rows)
    )
    assert_rows_equal(actual_df, [("A:V", "B:V", "V", 22, -1, None)])


def test_connected_components_on_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(6).sample(range(100), 100)
    star = [(250, leaf) for leaf in range(200, 250)]
    edges = [
        *itertools.pairwise(chain),
        *star,
        (301, 302),
        (302, 300),
        (300, 301),
        (400, 400),
    ]
    expected = [(n, n - n % 100) for n in [*range(1, 100), *range(201, 251), 301, 302]]
    assert_rows_equal(
        connected_components(
            create_local_dataframe(spark, "a int, b int", edges), "a", "b"
        ),
        expected,
    )
