"""Tests for the feature tables and market report against hand-computed results on small inputs."""

import pytest

from tests import rows
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.rows import at, format_quote_dump
from tickloom.operators import bars, dataset, diagnostics, quotes, speed
from tickloom.operators.ticks import filter_min_size, filter_symbol


@pytest.fixture
def ticks(spark):
    return rows.ticks(
        spark,
        [
            (at(0), "A", 100, 2, "BUY"),
            (at(10), "A", 100.5, 5, "BUY"),
            (at(20), "A", 100.5, 1, "SELL"),
            (at(30), "A", 99.75, 3, "SELL"),
            (at(59.999999), "A", 100.25, 4, "UNKNOWN"),
            (at(60), "A", 101, 3, "SELL"),
            (at(60), "A", 100.75, 3, "SELL"),
            (at(245), "A", 102, 7, "BUY"),
            (at(15), "B", 50, 1, "BUY"),
            (at(45), "B", 50, 1, "SELL"),
        ],
    )


@pytest.fixture
def dumps(spark):
    return rows.quotes(
        spark,
        [
            (at(1), "A", format_quote_dump(100, 6, 100.25, 2)),
            (at(2), "A", format_quote_dump(100, 1, 100.5, 3)),
            (at(3), "A", "null"),
            (at(61), "A", format_quote_dump(101, 0, 101.25, 0)),
            (at(62), "A", format_quote_dump(101.25, 3, 101, 1)),
            (at(63), "A", format_quote_dump("100,25", 3, "100,5", 1)),
            (at(120), "A", format_quote_dump(101, 2, 101.5, 2)),
        ],
    )


def test_bars(ticks):
    assert_rows_equal(
        bars.features_1m(ticks),
        [
            (
                "A",
                at(0),
                100,
                100.5,
                99.75,
                100.25,
                15,
                7,
                4,
                5,
                3,
                5,
                1,
                0,
                3,
                3,
                100.5,
                6,
                4,
            ),
            (
                "A",
                at(60),
                101,
                101,
                100.75,
                100.75,
                6,
                0,
                6,
                2,
                -6,
                0,
                3,
                0,
                3,
                -3,
                100.75,
                3,
                2,
            ),
            ("A", at(240), 102, 102, 102, 102, 7, 7, 0, 1, 7, 7, 0, 7, 0, 4, 102, 7, 1),
            ("B", at(0), 50, 50, 50, 50, 2, 1, 1, 2, 0, 1, 1, 1, 1, 0, 50, 2, 1),
        ],
    )


def test_bars_do_not_depend_on_row_order(ticks):
    assert_tables_equal(bars.features_1m(ticks.repartition(7)), bars.features_1m(ticks))


def test_null_price_counts_as_open_and_price_level_but_ranks_last_in_ties(spark):
    trades = [
        (at(0), "A", None, 2, "BUY"),
        (at(1), "A", 7, 2, "SELL"),
        (at(0), "B", None, None, "BUY"),
    ]
    nulls = [None] * 4
    assert_rows_equal(
        bars.features_1m(rows.ticks(spark, trades)),
        [
            ("A", at(0), None, 7, 7, 7, 4, 2, 2, 2, 0, 0, 2, 0, 2, 0, 7, 2, 2),
            ("B", at(0), *nulls, 0, 0, 0, 1, 0, *nulls, 0, None, 0, 1),
        ],
    )


def test_timestamp_ties_are_ordered_by_source_file_then_seq(spark):
    later_log_df = rows.ticks(spark, [(at(0), "A", 1, 1, "BUY")], log="b.csv")
    earlier_log_df = rows.ticks(
        spark, [(at(0), "A", p, 1, "BUY") for p in (3, 2)], log="a.csv"
    )
    assert_rows_equal(
        bars.ohlc(later_log_df.union(earlier_log_df)), [("A", at(0), 3, 3, 1, 1)]
    )


def test_quote_pressure(dumps):
    assert_rows_equal(
        quotes.quote_pressure_1m(dumps),
        [
            ("A", at(0), 0.375, 0, 0.5, -0.5, 3.5, 2.5, 3),
            ("A", at(60), 0, 0.5, 0.5, 0.5, 1.5, 0.5, 3),
            ("A", at(120), 0.5, 0, 0, 0, 2, 2, 1),
        ],
    )


def test_trade_speed(ticks):
    assert_rows_equal(
        speed.trade_speed_1m(ticks),
        [
            ("A", at(0), 5, 3, 15, 1),
            ("A", at(60), 2, 3, 6, 0),
            ("A", at(240), 1, 7, 7, 1),
            ("B", at(0), 2, 1, 2, 0),
        ],
    )
    assert_rows_equal(
        speed.trade_speed_1m(ticks, "B", large_trade=1), [("B", at(0), 2, 1, 2, 2)]
    )


def test_dataset_has_one_row_per_bar_and_excludes_quote_only_minutes(ticks, dumps):
    joined_df = dataset.minute_features(ticks, dumps)
    assert len(joined_df.columns) == 30
    assert_rows_equal(
        joined_df.select("symbol", "minute", "quotes_count", "contracts_total_right"),
        [
            ("A", at(0), 3, 15),
            ("A", at(60), 3, 6),
            ("A", at(240), None, 7),
            ("B", at(0), None, 2),
        ],
    )


def test_market_report_aggregates_across_symbols(ticks, dumps):
    coverage = (4, at(0), at(240))
    flow = (15 / 30, 11 / 30, "balanced", 0.5, "mixed", 0.1875, "stable")
    tails = (2, 0.25, False, 15, 0.25, True, 0, 0.5, True)
    report_df = diagnostics.market_report(dataset.minute_features(ticks, dumps))
    assert_rows_equal(report_df, [(*coverage, *flow, *tails, 2, False)])


def test_quote_dump_fields_are_parsed_individually(spark):
    # Synthetic quote dumps, most of them deliberately malformed.
    cases = {
        format_quote_dump("-1.5e1", " 2 ", "+.5", "3."): (-15, 2, 0.5, 3),
        format_quote_dump("NaN", "∞", "null", "[unreadable]"): (None, None, None, None),
        format_quote_dump("1d", "0x1p3", "1e999", 4): (None, None, None, 4),
        format_quote_dump("x=1", "1 2", "--3", 4): (None, None, None, 4),
        format_quote_dump(1, 2, 3, "4,5"): (1, 2, 3, 4),
        format_quote_dump(1, "2,5", 3, 4): (None, None, None, None),
        "Quote {Bid=1, BidSize=2, Ask=3, AskSize=4 }": (1, 2, 3, None),
        "Quote {Bid=1, Ask=3} | ToString=Bid=5,BidSize=6,Ask=7,AskSize=8": (5, 6, 7, 8),
        "note, " * 4000
        + format_quote_dump(1, 2, 3, 4)
        + format_quote_dump(5, 6, 7, 8): (1, 2, 3, 4),
        None: (None, None, None, None),
    }
    parsed_df = quotes.parse_book(
        rows.quotes(spark, [(at(0), "A", text) for text in cases])
    )
    expected = [(seq, *book) for seq, book in enumerate(cases.values(), start=1)]
    assert_rows_equal(parsed_df.select("seq", *quotes.BOOK_FIELDS), expected)


@pytest.mark.parametrize(
    "symbol, kept", [(None, 10), ("", 10), ("B", 2), ("b", 0), ("%", 0)]
)
def test_filter_symbol_matches_exactly(ticks, symbol, kept):
    assert filter_symbol(ticks, symbol).count() == kept


@pytest.mark.parametrize("min_size, kept", [(0, [1, 2, 3, 4, 5]), (2, [3, 4, 5])])
def test_filter_min_size_drops_only_sizes_below_positive_minimum(spark, min_size, kept):
    sizes = (-1, 1.9, 2, None, float("nan"))
    trades_df = rows.ticks(spark, [(at(0), "A", 1, size, "BUY") for size in sizes])
    assert (
        sorted(row.seq for row in filter_min_size(trades_df, min_size).collect())
        == kept
    )


def test_trailing_one_second_window_excludes_start_and_crosses_minute_boundary(spark):
    trades = [
        (at(s), "A", 1, size, "BUY")
        for s, size in ((59, 100), (59.5, 1), (60, 2), (90, 4))
    ]
    assert_rows_equal(
        speed.peak_trade_rate(rows.ticks(spark, trades)),
        [("A", at(0), 2, 2, 101, 500_000), ("A", at(60), 2, 2, 4, 30_000_000)],
    )
