"""Incrementally maintained tables match a full rebuild, regardless of arrival order."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests import rows
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.rows import at, format_quote_dump, trade
from tickloom.functions.clock import utc_literal
from tickloom.operators.bars import assemble_bars, features_1m
from tickloom.operators.dataset import minute_features
from tickloom.operators.frames import union_all
from tickloom.plans import incremental
from tickloom.plans.maintenance import compact_lake
from tickloom.runtime import create_local_dataframe
from tickloom.schemas import TABLE_SCHEMAS, TICKS
from tickloom.sources.lake import Lake
from tickloom.sources.periods import PeriodTables
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.control import await_all
from tickloom.streaming.log_ingest import ingest_line_stream


def apply_loads(table, *loads):
    for load_id, input_dfs in enumerate(loads):
        table.apply(load_id, *input_dfs)
    return table.read()


@pytest.mark.parametrize(
    "kind",
    [
        incremental.SequentialDataset,
        incremental.RollingTradeSpeed,
        incremental.RegimeAlerts,
        incremental.ActivitySpans,
    ],
)
def test_incremental_loads_with_late_data_match_full_rebuild(
    spark, odd_market, tmp_path, kind
):
    input_dfs = [read_table(spark, odd_market, name) for name in kind.inputs]
    before_cutoff = col("utc_now") < utc_literal(datetime(2025, 3, 6))
    is_late = (col("utc_now").cast("date") == "2025-03-04") & (col("seq") % 2 == 0)
    load_filters = [before_cutoff & ~is_late, ~before_cutoff, is_late]
    loads = [[df.filter(condition) for df in input_dfs] for condition in load_filters]
    expected_df = apply_loads(kind(spark, f"{tmp_path}/whole"), input_dfs)
    assert_tables_equal(
        apply_loads(kind(spark, f"{tmp_path}/parts", grain="hour"), *loads), expected_df
    )


@pytest.mark.parametrize("kind", incremental.IncrementalTable.__subclasses__())
def test_empty_load_is_noop(spark, tmp_path, kind):
    dfs_by_name = {
        "ticks": rows.ticks(spark, [trade(at(minutes=i), (-1) ** i) for i in range(6)]),
        "quotes": rows.quotes(spark, [(at(0), "A", format_quote_dump(1, 2, 3, 4))]),
    }
    input_dfs = [dfs_by_name[name] for name in kind.inputs]
    empty_dfs = [df.filter("seq < 0") for df in input_dfs]
    table = kind(spark, tmp_path)
    assert apply_loads(table, empty_dfs).isEmpty()
    table.apply(1, *input_dfs)
    before = table.read().toArrow()
    table.apply(2, *empty_dfs)
    assert len(before) > 0
    assert_tables_equal(table.read(), before)


def get_data_files(table) -> set[str]:
    tables = table.tables()
    names = set(tables.names()) - {incremental.APPLIED_FILES}
    return {file for name in names for file in tables.read(name).inputFiles()}


def test_late_log_updates_later_days_without_rewriting_earlier_partitions(
    spark, tmp_path
):
    initial_df = rows.ticks(
        spark, [trade(at(days=day), 1) for day in (0, 2, 3)], "known.csv"
    )
    late_df = rows.ticks(
        spark, [trade(at(days=1), 10), trade(at(days=2), -5)], "late.csv"
    )
    table = incremental.Bars(spark, tmp_path)
    table.apply_new_files(initial_df)
    first_day_files = {
        file for file in get_data_files(table) if "/day=2024-01-01/" in file
    }
    for _ in range(2):
        table.apply_new_files(initial_df.union(late_df))
    assert_rows_equal(
        table.read().select("minute", "cvd_contracts", "last_load"),
        [
            (at(days=0), 1, 1),
            (at(days=1), 11, 2),
            (at(days=2), 7, 2),
            (at(days=3), 8, 1),
        ],
    )
    assert first_day_files and first_day_files < get_data_files(table)
    applied_by_file = (
        table.tables().read(incremental.APPLIED_FILES).groupBy("input", "source_file")
    )
    expected = [("ticks", "known.csv", 3, 1), ("ticks", "late.csv", 2, 2)]
    assert_rows_equal(applied_by_file.max("last_seq", "load"), expected)


@pytest.mark.parametrize(
    "kind",
    [
        incremental.SequentialDataset,
        incremental.RegimeAlerts,
        incremental.ActivitySpans,
    ],
)
def test_late_tick_rewrites_only_its_bucket(spark, tmp_path, kind):
    def make_load(trades):
        return [rows.ticks(spark, trades), rows.quotes(spark, [])][: len(kind.inputs)]

    table = kind(spark, tmp_path)
    table.apply(
        1,
        *make_load(
            [trade(at(minutes=i), (-1) ** i, s) for s in "ABCDE" for i in range(6)]
        ),
    )
    files_before = get_data_files(table)
    table.apply(2, *make_load([trade(at(days=-1), 1, "A")]))
    assert len({re.search("/bucket=(.)", file)[1] for file in files_before}) > 1
    assert (
        len(
            {
                re.search("/bucket=(.)", file)[1]
                for file in files_before ^ get_data_files(table)
            }
        )
        == 1
    )


def test_appended_log_applies_only_new_records(spark, tmp_path):
    full_log_df = rows.ticks(
        spark, [trade(at(seconds), seconds) for seconds in (-9, 1, 2, 70)]
    )
    table = incremental.Bars(spark, tmp_path)
    table.apply_new_files(full_log_df.filter("seq <= 2"))
    table.apply_new_files(full_log_df)
    assert_tables_equal(table.read().drop("last_load"), features_1m(full_log_df))
    assert_rows_equal(table.read().select("last_load"), [(1,), (2,), (2,)])


def test_late_log_rebuilds_only_bars_for_affected_symbol_and_hour(
    spark, tmp_path, monkeypatch
):
    hourly_trades = [
        trade(at(minutes=60 * hour), hour, symbol)
        for symbol in "AB"
        for hour in (1, 2, 3)
    ]
    initial_df = rows.ticks(spark, hourly_trades, "known.csv")
    late_df = rows.ticks(spark, [trade(at(minutes=120), -5, "A")], "late.csv")
    quotes = rows.quotes(spark, [(at(minutes=120), "A", format_quote_dump(1, 1, 2, 1))])
    rebuilt_keys = []
    table = incremental.SequentialDataset(spark, tmp_path, buckets=1)
    table.apply_new_files(initial_df, quotes)

    def spy_assemble_bars(parts, **options):
        rebuilt_keys.extend(
            map(tuple, parts.select("symbol", "minute").distinct().collect())
        )
        return assemble_bars(parts, **options)

    monkeypatch.setattr(incremental.bars, "assemble_bars", spy_assemble_bars)
    table.apply_new_files(initial_df.union(late_df), quotes)
    assert rebuilt_keys == [("A", at(minutes=120))]
    assert_tables_equal(
        table.read(), minute_features(initial_df.union(late_df), quotes)
    )


def test_price_levels_are_compacted_only_after_max_unmerged_loads(spark, tmp_path):
    trades = [
        trade(at(n), n + 1, price=n % 2)
        for n in range(incremental.MAX_UNMERGED_LOADS + 1)
    ]
    logs = [rows.ticks(spark, [row], f"{n}.csv") for n, row in enumerate(trades)]
    table = incremental.Bars(spark, tmp_path)
    files_per_load = []
    for load_id, log in enumerate(logs):
        table.apply(load_id, log)
        files_per_load.append(set(table.tables().read("parts").inputFiles()))
        assert_tables_equal(
            table.read().drop("last_load"), features_1m(union_all(logs[: load_id + 1]))
        )
        unused_folders = table.tables().unused_folders()
        assert not any(
            folder in file for folder in unused_folders for file in files_per_load[-1]
        )
    assert files_per_load[0] < files_per_load[-2]
    assert len(files_per_load[-1]) == 1


def test_logs_are_scanned_only_twice_above_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    logs = [
        rows.ticks(spark, [trade(at(n), n), trade(at(99), 1)], f"{n}.csv")
        for n in (1, 2, 3)
    ]
    table = incremental.Bars(spark, tmp_path)
    all_ticks = union_all(logs)
    table.apply_new_files(logs[0].union(logs[1].filter("seq = 1")))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr("tickloom.plans.applied.BROADCAST_ROWS", 0, raising=False)
    table.apply_new_files(all_ticks.mapInArrow(count_rows, all_ticks.schema))
    assert rows_read.value == 2 * all_ticks.count()
    table.apply_new_files(all_ticks)
    assert_tables_equal(table.read().drop("last_load"), features_1m(all_ticks))
    applied_by_file = (
        table.tables().read(incremental.APPLIED_FILES).groupBy("source_file")
    )
    expected = [("1.csv", 2, 1), ("2.csv", 2, 2), ("3.csv", 2, 2)]
    assert_rows_equal(applied_by_file.agg(F.sum("records"), F.max("load")), expected)


def test_reprocessing_modified_log_requires_overlapping_logs(spark, tmp_path):
    first_df, second_df = (
        rows.ticks(spark, [trade(at(0), 1)], name) for name in ("1.csv", "2.csv")
    )
    table = incremental.FeedBars(spark, tmp_path)
    table.apply_new_files(first_df.union(second_df))
    with pytest.raises(FileNotFoundError, match="2.csv"):
        table.apply_new_files(first_df.withColumn("size", lit(9.0)))


def test_interrupted_or_retried_load_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    first_df, second_df = (
        rows.ticks(spark, [trade(at(n), n)], f"{n}.csv") for n in (1, 2)
    )
    table = incremental.Bars(spark, tmp_path)
    table.apply(1, first_df)

    def interrupt_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PeriodTables, "commit", interrupt_commit)
        table.apply(2, second_df)
    assert_tables_equal(table.read().drop("last_load"), features_1m(first_df))
    for _ in range(2):
        table.apply(2, second_df)
    assert_tables_equal(
        table.read().drop("last_load"), features_1m(first_df.union(second_df))
    )


def test_early_quotes_are_buffered_and_late_quotes_are_weighted_equally(
    spark, tmp_path
):
    ticks = rows.ticks(spark, [trade(at(0), 1)])
    early_quotes = rows.quotes(
        spark, [(at(1), "A", format_quote_dump(1, 1, 2, 1))] * 3, "early.csv"
    )
    late_quotes = rows.quotes(
        spark, [(at(2), "A", format_quote_dump(1, 1, 6, 3))], "late.csv"
    )
    table = incremental.SequentialDataset(spark, tmp_path)
    table.apply_new_files(ticks.limit(0), early_quotes)
    assert table.read().isEmpty()
    table.apply_new_files(ticks, early_quotes)
    table.apply_new_files(ticks, early_quotes.union(late_quotes))
    assert table.read().first().spread_avg == 2
    assert_tables_equal(
        table.read(), minute_features(ticks, early_quotes.union(late_quotes))
    )


def test_late_tick_merges_adjacent_spans(spark, tmp_path):
    initial_df = rows.ticks(
        spark, [trade(at(seconds), 1) for seconds in (0, 600, 900.000001)]
    )
    late_df = rows.ticks(spark, [trade(at(minutes=5), -4)])
    assert_rows_equal(
        apply_loads(
            incremental.ActivitySpans(spark, tmp_path), [initial_df], [late_df]
        ),
        [
            ("A", at(0), at(600), 3, 6, -2),
            ("A", at(900.000001), at(900.000001), 1, 1, 1),
        ],
    )


def test_alert_is_raised_cleared_on_later_day_and_retracted(spark, tmp_path):
    table = incremental.RegimeAlerts(spark, tmp_path)
    table.apply(
        1, rows.ticks(spark, [trade(at(minutes=i - 9), (-1) ** i) for i in range(4)])
    )
    alert = ("A", at(minutes=-6), -1, at(minutes=-9))
    assert_rows_equal(table.read(), [(*alert, None)])
    table.apply(
        2, rows.ticks(spark, [trade(at(days=2, minutes=i), -1) for i in range(9)])
    )
    assert_rows_equal(table.read(), [(*alert, at(days=2, minutes=6))])
    table.apply(3, rows.ticks(spark, [trade(at(minutes=-8), 5)]))
    assert table.read().isEmpty()


def test_late_record_does_not_overwrite_newer_record_in_symbol_board(spark, tmp_path):
    def make_load(seconds, price):
        trade_rows = [trade(at(seconds), 2, price=price), trade(at(99), 1, price=None)]
        quote_rows = [
            (at(seconds), "A", format_quote_dump(price, 1, 9, 1)),
            (at(0), "B", "null"),
        ]
        return rows.ticks(spark, trade_rows), rows.quotes(spark, quote_rows)

    assert_rows_equal(
        apply_loads(
            incremental.SymbolBoard(spark, tmp_path), make_load(5, 7), make_load(1, 3)
        ),
        [("A", at(5), 7, at(5), 7, 1, 9, 1, 4, 6), ("B", *[None] * 7, 0, 0)],
    )


def test_each_tick_falls_in_five_sliding_windows(spark, tmp_path):
    ticks = rows.ticks(spark, [trade(at(59), 5), (at(0), "A", 1, None, "BUY")])
    expected = [("A", at(minutes=-offset), 2, 0.4, 5, 5, 1) for offset in range(5)]
    assert_rows_equal(
        apply_loads(incremental.RollingTradeSpeed(spark, tmp_path), [ticks]), expected
    )


def test_feed_bars_break_timestamp_ties_by_price_nulls_first(spark, tmp_path):
    def make_load(*prices):
        return [rows.ticks(spark, [trade(at(0), 1, price=price) for price in prices])]

    bars = apply_loads(
        incremental.FeedBars(spark, tmp_path), make_load(5, 9), make_load(None, 7)
    )
    assert_rows_equal(bars, [("A", at(0), None, 9, 5, 9, 4, 4, 0, 4, 4)])


def publish(lake: Lake, ticks, *repaired_files: str) -> None:
    load = lake.begin_load()
    load.write(TICKS.table, ticks)
    for name in ("replaced", "lake_files") if repaired_files else ():
        file_rows = [(file_name, None) for file_name in repaired_files]
        load.write(
            name, create_local_dataframe(lake.spark, TABLE_SCHEMAS[name], file_rows)
        )
    load.publish()


def test_log_days_can_be_backfilled_in_any_order(spark, tmp_path):
    ticks = rows.ticks(
        spark, [trade(at(minutes=minutes), minutes) for minutes in (1, 2, 5)]
    )
    lake = Lake(spark, tmp_path / "lake")
    table = incremental.Bars(spark, tmp_path / "bars")
    publish(lake, ticks)
    for day in (1, 0):
        table.catch_up(
            compact_lake(lake, tmp_path / "compacted", [at(days=day).date()])
        )
    assert_tables_equal(table.read().drop("last_load"), features_1m(ticks))


@pytest.mark.parametrize("kind", [incremental.Bars, incremental.ActivitySpans])
def test_repair_retracts_modified_and_deleted_records(spark, tmp_path, kind):
    def make_log(name, *deltas):
        return rows.ticks(
            spark, [trade(at(days=d), n) for d, n in enumerate(deltas) if n], name
        )

    lake = Lake(spark, tmp_path / "lake")
    table = kind(spark, tmp_path / "table", grain="hour")
    unchanged_df = make_log("steady", 1, 0, 0, 2)
    repaired_df = make_log("altered", 7)
    publish(
        lake,
        union_all(
            [unchanged_df, make_log("altered", 10, 20), make_log("emptied", 0, 0, 300)]
        ),
    )
    table.catch_up(lake)
    publish(lake, repaired_df, "altered", "emptied")
    table.catch_up(lake)
    rebuilt_df = apply_loads(
        kind(spark, tmp_path / "rebuilt"), [unchanged_df.union(repaired_df)]
    )
    assert_tables_equal(table.read().drop("last_load"), rebuilt_df.drop("last_load"))


def test_catch_up_reads_only_new_lake_files(spark, tmp_path):
    logs = [
        rows.ticks(spark, [trade(at(days=-n), 10**n)], f"{n}.csv") for n in range(3)
    ]
    history_lake = Lake(spark, tmp_path / "history")
    publish(history_lake, logs[0])
    compact_lake(history_lake, tmp_path / "compacted")
    lake = Lake(spark, tmp_path / "lake", base=tmp_path / "compacted")
    publish(lake, logs[1])
    table = incremental.Bars(spark, tmp_path / "bars")
    table.catch_up(lake)

    # Deliberately corrupt the already applied files so that rereading any of them fails.
    for name in ("compacted", "lake"):
        for path in (tmp_path / name).rglob("part-*.parquet"):
            path.write_bytes(b"not Parquet")
    publish(lake, logs[2])
    for _ in range(2):
        table.catch_up(lake)
    assert_tables_equal(table.read().drop("last_load"), features_1m(union_all(logs)))


def test_catch_up_from_compacted_copy_does_not_double_count(spark, tmp_path):
    ticks = rows.ticks(spark, [trade(at(0), 1), trade(at(days=1), 2)])
    lake = Lake(spark, tmp_path / "lake")
    table = incremental.Bars(spark, tmp_path / "bars")
    with pytest.raises(FileNotFoundError):
        table.catch_up(lake)
    publish(lake, ticks)
    table.catch_up(lake)
    table.catch_up(compact_lake(lake, tmp_path / "compacted"))
    assert_tables_equal(table.read().drop("last_load"), features_1m(ticks))
    with pytest.raises(FileNotFoundError):
        table.catch_up(Lake(spark, tmp_path / "mistyped"))


def test_catch_up_applies_late_arriving_line(spark, tmp_path):
    file_name = "mdlog__A__20250309_010203__ticks_simple.csv"
    lines = rows.format_tick_log(3).splitlines(keepends=True)
    lines_df = create_local_dataframe(
        spark, TABLE_SCHEMAS["log_lines"], [(file_name, *t) for t in enumerate(lines)]
    )
    lake = Lake(spark, tmp_path / "lake")
    table = incremental.Bars(spark, tmp_path / "bars")
    for batch_filter in ("line_no != 2", "line_no = 2"):
        lines_df.filter(batch_filter).write.parquet(
            f"{tmp_path}/log_lines.parquet", "append"
        )
        await_all(
            [ingest_line_stream(stream_table(spark, tmp_path, "log_lines"), lake)]
        )
        table.catch_up(lake)
    assert_rows_equal(table.read().select("trades_count", "contracts_total"), [(3, 6)])
