"""Tests that approximate queries stay within their error bounds, even far beyond sketch size."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_tables_equal, run_sql
from tests.rows import START, format_quote_dump
from tickloom.queries import estimates
from tickloom.queries.features import PARSED_QUOTES_SQL
from tickloom.queries.reports import MEASURE_VALUES_SQL


@pytest.fixture(scope="module")
def varied_market(tmp_path_factory) -> str:
    """Write ticks and quotes for one symbol with high-cardinality prices and spreads."""
    folder = tmp_path_factory.mktemp("varied")
    rng = np.random.default_rng(1)
    n = 60_000
    times = np.datetime64(START, "us") + rng.integers(0, 3 * 86400, n).astype(
        "timedelta64[s]"
    )
    base_cols = {
        "utc_now": times,
        "symbol": ["A"] * n,
        "source_file": ["a"] * n,
        "seq": np.arange(n),
    }
    prices = np.where(rng.random(n) < 0.03, 100, rng.normal(100, 9, n).round(3))
    trade_cols = dict(
        price=prices, size=rng.exponential(3, n), side=rng.choice(["BUY", "SELL"], n)
    )
    dumps = [
        format_quote_dump(100, 1, 100 + spread, 2) for spread in rng.exponential(1, n)
    ]
    pq.write_table(pa.table(base_cols | trade_cols), folder / "ticks.parquet")
    pq.write_table(
        pa.table(base_cols | {"quote_dump": dumps}), folder / "quotes.parquet"
    )
    return str(folder)


@pytest.fixture(params=["odd_market", "varied_market"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    row, values: pd.Series, quantiles: dict[str, float], rank_error: float
) -> None:
    sorted_values = np.sort(values.dropna())
    last_index = len(sorted_values) - 1
    assert row.n == len(sorted_values)
    for name, q in quantiles.items():
        lower_bound = sorted_values[
            max(math.floor(last_index * (q - rank_error)) - 1, 0)
        ]
        upper_bound = sorted_values[
            min(math.ceil(last_index * (q + rank_error)) + 1, last_index)
        ]
        assert lower_bound - 1e-9 <= row[name] <= upper_bound + 1e-9


def test_feature_quantiles(spark, folder):
    values = run_sql(MEASURE_VALUES_SQL, folder).to_pandas().groupby("measure").value
    actual = estimates.approx_feature_quantiles(spark, folder).collect()
    assert {row.measure for row in actual} == set(values.groups)
    for row in actual:
        quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
        assert_within_rank_error(row, values.get_group(row.measure), quantiles, 0.005)


def test_daily_and_overall_spread_quantiles(spark, folder):
    sql = f"SELECT symbol, utc_now::DATE AS day, spread FROM ({PARSED_QUOTES_SQL})"
    spreads = run_sql(sql, folder).to_pandas().dropna()
    groups = dict(list(spreads.groupby(["symbol", "day"]).spread))
    groups |= {
        (symbol, None): values for symbol, values in spreads.groupby("symbol").spread
    }
    actual = estimates.approx_spread_quantiles(spark, folder).collect()
    assert len(actual) == len(groups)
    for row in actual:
        quantiles = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
        assert_within_rank_error(row, groups[row.symbol, row.day], quantiles, 0.02)


def test_price_levels(spark, folder):
    sql = (
        "SELECT symbol, utc_now::DATE AS day, price FROM ticks WHERE price IS NOT NULL"
    )
    trades = run_sql(sql, folder).to_pandas()
    actual = estimates.approx_price_levels(spark, folder).collect()
    assert len(actual) == trades.groupby(["symbol", "day"]).ngroups
    for row in actual:
        trades_to_date = trades[(trades.symbol == row.symbol) & (trades.day <= row.day)]
        daily_trades = trades_to_date[trades_to_date.day == row.day]
        assert row.trades_count == len(daily_trades)
        assert row.day_levels == pytest.approx(daily_trades.price.nunique(), rel=0.03)
        assert row.levels_to_date == pytest.approx(
            trades_to_date.price.nunique(), rel=0.03
        )


def test_heavy_levels_are_counted_exactly(spark, folder):
    expected = run_sql(estimates.HEAVY_LEVELS_SQL, folder)
    assert_tables_equal(estimates.approx_heavy_levels(spark, folder), expected)
