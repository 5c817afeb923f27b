"""Check first/last record selection and the settings as-of join against plain Python on edge cases."""

import random
from itertools import product

import pytest

from tests.compare import assert_rows_equal
from tests.rows import at
from tickloom.operators import activity, bars, feed, tape
from tickloom.runtime import create_local_dataframe
from tickloom.schemas import QUOTES, TABLE_SCHEMAS, TICKS


def test_first_and_last_trades_are_ordered_by_time_source_file_and_seq(spark):
    timestamps = [at(0), at(0.000001), at(59.999999)]
    seq_numbers = [-(2**63), -1, 0, 2**37 - 1, 2**37, 2**63 - 1]
    sort_keys = list(product(timestamps, ["B.csv", "a.csv", "é.csv"], seq_numbers))
    rng = random.Random(1)
    keys_by_symbol = {f"S{i}": rng.sample(sort_keys, 6) for i in range(40)}

    def get_price(key) -> float:
        return float(sort_keys.index(key))

    trades = [
        (key[0], symbol, get_price(key), 1.0, "BUY", *key[1:])
        for symbol, keys in keys_by_symbol.items()
        for key in keys
    ]
    ticks = create_local_dataframe(spark, TICKS.lake_schema, trades)
    expected = [
        (symbol, get_price(min(keys)), get_price(max(keys)))
        for symbol, keys in keys_by_symbol.items()
    ]
    for bars_df in (bars.features_1m(ticks), tape.volume_bars(ticks)):
        assert_rows_equal(
            bars_df.select("symbol", "open_price", "close_price"), expected
        )

    updates = activity.build_snapshot_updates(
        ticks, create_local_dataframe(spark, QUOTES.lake_schema)
    )
    snapshot = activity.finalize_symbol_snapshot(activity.merge_board(updates))
    assert_rows_equal(
        snapshot.select("symbol", "last_price"),
        [(symbol, last) for symbol, _, last in expected],
    )


@pytest.mark.parametrize("change_count", [12, 300])
def test_feed_rows_join_settings_as_of_their_timestamp(
    spark, tiny_slices, change_count
):
    rng = random.Random(change_count)

    def sample_logger_and_time() -> tuple:
        return rng.randint(1, 2), at(rng.randrange(150))

    changes = [
        (*sample_logger_and_time(), change_id) for change_id in range(change_count)
    ]
    feed_rows = [
        *(sample_logger_and_time() for _ in range(200)),
        (1, at(-1)),
        (2, at(days=3)),
        (3, at(0)),
    ]
    # Set min_trade_size to the change ID to identify which settings change each row matched.
    settings = [
        (
            change_id,
            logger_id,
            time,
            "INIT",
            None,
            "A",
            True,
            True,
            None,
            float(change_id),
        )
        for logger_id, time, change_id in changes
    ]
    expected = [
        (logger_id, time, max(prior_changes)[2])
        for logger_id, time in feed_rows
        if (
            prior_changes := [
                change
                for change in changes
                if change[0] == logger_id and change[1] <= time
            ]
        )
    ]
    joined_df = feed.with_settings(
        create_local_dataframe(
            spark, "logger_id bigint, utc_now timestamp_ntz", feed_rows
        ),
        create_local_dataframe(spark, TABLE_SCHEMAS["logger_settings"], settings),
    )
    assert_rows_equal(
        joined_df.select("logger_id", "utc_now", "min_trade_size"), expected
    )
