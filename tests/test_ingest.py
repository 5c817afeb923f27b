"""Tests for ingesting on-disk CSV files into the lake."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.rows import (
    LOG_TIME,
    SUNDAY_NOON,
    at,
    format_tick_log,
    ticks,
    trade,
    write_log,
)
from tickloom.operators.catalog import IngestPolicy, parquet_row_counts
from tickloom.operators.log_lines import csv_row_counts
from tickloom.plans import ingest, maintenance
from tickloom.runtime import materialize
from tickloom.schemas import EVENTS, QUOTES, TICKS
from tickloom.sources.files import BLOCK_BYTES_KEY
from tickloom.sources.lake import Lake, Load
from tickloom.sources.logs import FolderLogSource, read_csv_inferred, read_ticks_csv
from tickloom.sources.tables import read_table

SUNDAY_POLICY = IngestPolicy(SUNDAY_NOON)
MONDAY_POLICY = IngestPolicy(SUNDAY_NOON + timedelta(days=1))
NEXT_SUNDAY_POLICY = IngestPolicy(SUNDAY_NOON + timedelta(days=7))


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "logs"


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")


def get_ingest_results(load: Load) -> dict[str, tuple]:
    ledger = load.read("ledger").collect()
    return {
        row.file_name: (row.status, row.csv_rows, row.published_rows) for row in ledger
    }


def test_missing_log_folder_raises(spark, folder):
    with pytest.raises(FileNotFoundError, match="log folder"):
        FolderLogSource(spark, folder)


def test_lines_round_trip_when_files_are_split_across_tasks(spark, odd_market, folder):
    lines_df = read_table(spark, odd_market, "log_lines")
    folder.mkdir()
    for row in lines_df.orderBy("line_no").collect():
        with open(folder / row.file_name, "ab") as file:
            file.write(row.line.encode())
    logs = FolderLogSource(spark, folder)
    spark.conf.set(BLOCK_BYTES_KEY, 997)
    try:
        actual_df = logs.lines(logs.listing())
        counts_df = logs.row_counts(logs.listing())
    finally:
        spark.conf.unset(BLOCK_BYTES_KEY)
    assert_tables_equal(actual_df.drop("kind"), lines_df)
    assert_tables_equal(counts_df, csv_row_counts(lines_df))


def test_reads_log_with_colon_in_key(spark, folder, lake):
    names = [
        write_log(folder, key, format_tick_log(1)) for key in ("NQ:X", "NQ:[X]", "NQ")
    ]
    logs = FolderLogSource(spark, folder)
    expected = [(name, 1) for name in names]
    assert_rows_equal(logs.row_counts(logs.listing()), expected)
    assert_rows_equal(parquet_row_counts(read_ticks_csv(logs)), expected)
    ingest.ingest_logs(logs, lake, SUNDAY_POLICY)
    assert_rows_equal(parquet_row_counts(lake.records(TICKS)), expected)


def test_unreadable_log_is_never_silently_dropped(spark, folder, lake, tmp_path):
    valid, deleted, truncated = (
        write_log(folder, key, format_tick_log(2)) for key in ("sound", "gone", "cut")
    )
    logs = FolderLogSource(spark, folder)
    listing_df = materialize(logs.listing())
    logs.listing = lambda: listing_df
    (folder / deleted).unlink()
    write_log(folder, "cut", format_tick_log(1))

    unreadable_rows = [(name, 0, "unreadable", None) for name in (deleted, truncated)]
    assert_rows_equal(logs.bad_lines(), unreadable_rows)
    assert_rows_equal(
        logs.row_counts(listing_df), [(valid, 2), (deleted, None), (truncated, None)]
    )
    with pytest.raises(Exception, match="cannot read mdlog__"):
        read_ticks_csv(logs).count()
    compacted_lake = ingest.compact_to_parquet(logs, f"{tmp_path}/salvage")
    assert_rows_equal(parquet_row_counts(compacted_lake.records(TICKS)), [(valid, 2)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/salvage/quarantine/ticks.parquet"),
        unreadable_rows,
    )
    assert get_ingest_results(ingest.ingest_logs(logs, lake, SUNDAY_POLICY)) == {
        valid: ("archivable", 2, 2),
        deleted: ("error", 0, 0),
        truncated: ("error", 0, 0),
    }


def test_withdraw_rewrites_only_files_containing_the_log(spark, lake):
    separate_df, colocated_df, failed_df = (
        ticks(spark, [trade(at(0), 1)], name) for name in "abf"
    )
    load = lake.begin_load()
    unaffected_files = load.write(TICKS.table, separate_df).inputFiles()
    load.write(TICKS.table, colocated_df.union(failed_df).coalesce(1))
    remaining_df = load.withdraw(TICKS.table, failed_df.select("source_file"))
    assert_tables_equal(remaining_df, separate_df.union(colocated_df))
    assert set(unaffected_files) < set(remaining_df.inputFiles())


def test_ingest_statuses_on_first_run_and_rerun(spark, folder, lake):
    # Synthetic logs, some deliberately malformed.
    bom_csv = (
        f"\N{BYTE ORDER MARK}{QUOTES.header}\r\n" + f'{LOG_TIME},NA,"a ""b"", Ø"\r\n'
    )
    valid = write_log(folder, "_NQ_XCME", format_tick_log(3), idle_seconds=5400)
    quote_log = write_log(folder, "a, b [1] 100%", bom_csv, QUOTES)
    header_only = write_log(folder, "bare", f"{EVENTS.header}\n", EVENTS)
    active = write_log(folder, "busy", format_tick_log(2), idle_seconds=5399)
    truncated = write_log(folder, "torn", format_tick_log(2)[:-2])
    empty = write_log(folder, "empty", "")
    (folder / "other__X__20250309_010203__quotes.csv").write_text(bom_csv)
    logs = FolderLogSource(spark, folder)

    first_load = ingest.ingest_logs(logs, lake, SUNDAY_POLICY)
    assert get_ingest_results(first_load) == {
        valid: ("archivable", 3, 3),
        quote_log: ("archivable", 1, 1),
        header_only: ("archivable", 0, 0),
        active: ("active", None, 0),
        truncated: ("count_mismatch", 1, 0),
        empty: ("error", 0, 0),
    }
    assert_rows_equal(first_load.read("totals"), [(3, 2, 1, 3, 4, 2)])
    timestamp = datetime(2025, 3, 9, 2, 39, 10, 130089)
    assert_rows_equal(
        lake.records(QUOTES), [(timestamp, "NA", 'a "b", Ø', quote_log, 1)]
    )
    part_file = next(
        Path(lake.folder.path).glob("loads/*/table=ticks/day=2025-03-09/*.parquet")
    )
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"

    write_log(folder, "torn", format_tick_log(2))
    rerun_results = get_ingest_results(ingest.ingest_logs(logs, lake, MONDAY_POLICY))
    assert (
        rerun_results[valid]
        == rerun_results[header_only]
        == ("already_converted", None, 0)
    )
    assert rerun_results[truncated] == rerun_results[active] == ("deferred", 2, 2)
    assert_rows_equal(
        parquet_row_counts(lake.records(TICKS)),
        [(valid, 3), (truncated, 2), (active, 2)],
    )
    assert len(list(folder.iterdir())) == 7


def test_retained_log_is_converted_once_and_archivable_unless_appended(
    spark, folder, lake
):
    unchanged, appended = (
        write_log(folder, key, format_tick_log(2)) for key in ("steady", "growing")
    )
    logs = FolderLogSource(spark, folder)
    first_load = ingest.ingest_logs(
        logs, lake, IngestPolicy(SUNDAY_NOON, keep_csv=True)
    )
    assert get_ingest_results(first_load) == {
        unchanged: ("kept", 2, 2),
        appended: ("kept", 2, 2),
    }

    write_log(folder, "growing", format_tick_log(5), idle_seconds=0)
    rerun_results = get_ingest_results(
        ingest.ingest_logs(logs, lake, NEXT_SUNDAY_POLICY)
    )
    assert rerun_results == {
        unchanged: ("archivable", 2, 0),
        appended: ("changed", 2, 0),
    }
    audit_df = maintenance.audit_lake(logs, lake)
    assert_rows_equal(audit_df, [(unchanged, 2, 2, "ok"), (appended, 2, 5, "mismatch")])

    assert_rows_equal(
        maintenance.repair_lake(logs, lake, NEXT_SUNDAY_POLICY), [(appended, 2)]
    )
    assert maintenance.repair_lake(logs, lake, NEXT_SUNDAY_POLICY).isEmpty()
    assert_rows_equal(
        maintenance.audit_lake(logs, lake),
        [(unchanged, 2, 2, "ok"), (appended, 5, 5, "ok")],
    )
    archivable_df = (
        lake.ledger().filter("status = 'archivable'").select("file_name", "csv_rows")
    )
    assert_rows_equal(archivable_df, [(unchanged, 2), (appended, 5)])
    status_df = ingest.dry_run(logs, lake, NEXT_SUNDAY_POLICY).select(
        "file_name", "status"
    )
    assert_rows_equal(
        status_df, [(unchanged, "already_converted"), (appended, "already_converted")]
    )


def test_log_modified_during_ingest_is_excluded(spark, folder, lake, monkeypatch):
    unchanged, modified = (
        write_log(folder, key, format_tick_log(2)) for key in ("steady", "restless")
    )
    original_write = Load.write

    def write_and_append(load, table, *args):
        if table == TICKS.table:
            write_log(folder, "restless", format_tick_log(3), idle_seconds=0)
        return original_write(load, table, *args)

    monkeypatch.setattr(Load, "write", write_and_append)
    load = ingest.ingest_logs(FolderLogSource(spark, folder), lake, SUNDAY_POLICY)
    assert get_ingest_results(load) == {
        unchanged: ("archivable", 2, 2),
        modified: ("changed", 2, 0),
    }
    assert_rows_equal(parquet_row_counts(lake.records(TICKS)), [(unchanged, 2)])


def test_log_with_row_count_mismatch_is_excluded(spark, folder, lake, monkeypatch):
    short = write_log(folder, "short", format_tick_log(2))
    long = write_log(folder, "long", format_tick_log(3))
    original_typed_records = ingest.typed_records
    monkeypatch.setattr(
        ingest,
        "typed_records",
        lambda *args: original_typed_records(*args).filter("seq < 3"),
    )
    load = ingest.ingest_logs(FolderLogSource(spark, folder), lake, SUNDAY_POLICY)
    assert get_ingest_results(load) == {
        short: ("archivable", 2, 2),
        long: ("count_mismatch", 3, 0),
    }
    assert_rows_equal(parquet_row_counts(lake.records(TICKS)), [(short, 2)])


def test_staged_loads_are_invisible_and_only_one_concurrent_load_publishes(
    spark, folder, lake
):
    write_log(folder, "A", format_tick_log(2))
    logs = FolderLogSource(spark, folder)
    first_load, second_load = (
        ingest.stage_ingest(logs, lake, SUNDAY_POLICY) for _ in range(2)
    )
    assert lake.records(TICKS, missing_ok=True).isEmpty()
    assert lake.files().isEmpty()
    first_load.publish()
    with pytest.raises(FileExistsError):
        second_load.publish()
    assert lake.records(TICKS).count() == 2


def test_empty_folder_converts_nothing(spark, folder, lake):
    folder.mkdir()
    load = ingest.ingest_logs(FolderLogSource(spark, folder), lake, SUNDAY_POLICY)
    assert_rows_equal(load.read("totals"), [(0, 0, 0, 0, 0, 0)])


def test_prefix_is_matched_literally(spark, folder):
    folder.mkdir()
    for prefix in ("desk.1", "deskX1"):
        (folder / f"{prefix}__A__20250309_010203__ticks_simple.csv").write_text(
            format_tick_log(1)
        )
    assert read_ticks_csv(FolderLogSource(spark, folder, prefix="desk.1")).count() == 1


def test_schema_is_inferred_from_first_records_only(spark, folder):
    extra_lines = f"{LOG_TIME},A,100.5,4,BUY\r\n{LOG_TIME},A,100,3000000000,BUY\r\n"
    path = str(folder / write_log(folder, "A", format_tick_log(3) + extra_lines))
    inferred_df = read_csv_inferred(spark, path, sample_records=4)
    assert [t for _, t in inferred_df.dtypes] == [
        "timestamp",
        "string",
        "double",
        "bigint",
        "string",
    ]
    assert [row.size for row in inferred_df.collect()] == [1, 2, 3, 4, 3_000_000_000]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv_inferred(spark, path, sample_records=3).collect()


def test_reader_quarantines_malformed_line_and_continues(spark, folder, tmp_path):
    # Synthetic log with a deliberately unclosed quote.
    malformed_line = f'{LOG_TIME},"A,100,2,BUY\n'
    name = write_log(
        folder, "A", format_tick_log(1) + malformed_line + f"{LOG_TIME},NA,NA,3,\n"
    )
    records = read_ticks_csv(
        FolderLogSource(spark, folder), quarantine=f"{tmp_path}/bad"
    )
    assert_rows_equal(
        records.select("seq", "symbol", "price", "size", "side"),
        [(1, "A", 100, 1, "BUY"), (3, "NA", None, 3, None)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bad"), [(name, 2, "fields", malformed_line)]
    )


def test_log_already_in_legacy_lake_is_not_reconverted(spark, folder, tmp_path):
    old, new = (write_log(folder, key, format_tick_log(2)) for key in ("old", "new"))
    pq.write_table(
        pyarrow.csv.read_csv(folder / old), (tmp_path / old).with_suffix(".parquet")
    )
    lake = Lake(spark, tmp_path)
    load = ingest.ingest_logs(FolderLogSource(spark, folder), lake, SUNDAY_POLICY)
    assert get_ingest_results(load) == {
        old: ("already_converted", None, 0),
        new: ("archivable", 2, 2),
    }
    timestamp = datetime(2025, 3, 9, 2, 39, 10, 130089)
    expected = [
        (timestamp, "A", 100, seq, "BUY", log, seq)
        for log in (old, new)
        for seq in (1, 2)
    ]
    assert_rows_equal(lake.records(TICKS), expected)
