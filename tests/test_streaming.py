"""Check that streaming jobs match their batch equivalents across restarts and replayed micro-batches."""

import uuid
from datetime import UTC, datetime, timedelta
from functools import partial
from math import inf
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.rows import at
from tickloom.operators import feed
from tickloom.operators.catalog import IngestPolicy
from tickloom.operators.dataset import minute_features
from tickloom.operators.quotes import quote_pressure_1m
from tickloom.plans import incremental
from tickloom.plans.ingest import ingest_logs
from tickloom.runtime import create_local_dataframe
from tickloom.schemas import EVENTS, LOG_KINDS, QUOTES, TABLE_SCHEMAS, TICKS
from tickloom.sources.lake import Lake
from tickloom.sources.logs import CapturedLogSource, TableLogSource
from tickloom.sources.periods import PeriodTables
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.capture import SessionLogs
from tickloom.streaming.control import await_all
from tickloom.streaming.live import start_table_refresh
from tickloom.streaming.log_ingest import ingest_line_stream

FEED_TABLES = ("trade_feed", "quote_feed", "logger_settings")


def write_stream_file(input_dir: Path, name: str, table) -> None:
    """Add a file to a table directory atomically, so a running stream never reads a partial file."""
    staged_file = input_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(table, staged_file)
    (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
    staged_file.rename(input_dir / f"{name}.parquet" / staged_file.name)


def write_table_half(input_dir: Path, market_dir: str, name: str, half: int) -> None:
    table = pq.read_table(f"{market_dir}/{name}.parquet")
    midpoint = len(table) // 2
    write_stream_file(input_dir, name, table[midpoint:] if half else table[:midpoint])


def remove_last_commits(checkpoint_root: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in checkpoint_root.glob("**/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_logger_resumes_without_data_loss_or_duplicates(spark, odd_market, tmp_path):
    logs = SessionLogs(spark, f"{tmp_path}/logs")
    trades, quotes, settings = (
        read_table(spark, odd_market, name) for name in FEED_TABLES
    )
    write_stream_file(tmp_path, "logger_settings", settings.toArrow())
    for half in (0, 1):
        for name in ("trade_feed", "quote_feed"):
            write_table_half(tmp_path, odd_market, name, half)
        await_all(logs.capture_all(tmp_path))
        remove_last_commits(tmp_path / "logs" / "_checkpoints")
    assert_tables_equal(logs.read(TICKS), feed.capture_ticks(trades, settings))
    assert_tables_equal(logs.read(QUOTES), feed.capture_quotes(quotes, settings))
    assert_tables_equal(logs.read(EVENTS), feed.capture_events(settings))


def test_running_logger_applies_new_settings_and_writes_ingestible_logs(
    spark, tmp_path
):
    def append_rows(table: str, *rows: tuple) -> None:
        write_stream_file(
            tmp_path,
            table,
            create_local_dataframe(spark, TABLE_SCHEMAS[table], rows).toArrow(),
        )

    def change_settings(change_id: int, seconds: float) -> None:
        change = (change_id, 1, at(seconds), "INIT", None, "/A:X", True, True, None, 0)
        append_rows("logger_settings", change)

    change_settings(1, 0.5)
    append_rows(
        "trade_feed",
        (1, at(2), None, 7, 1, "Buy"),
        (1, at(1.000001), ' a,"b"\n', inf, 2, "Sell"),
    )
    logs = SessionLogs(spark, f"{tmp_path}/logs", every="100 milliseconds")
    load_settings = partial(read_table, spark, tmp_path, "logger_settings")
    query = logs.capture_ticks(
        stream_table(spark, tmp_path, "trade_feed"), load_settings
    )
    try:
        query.processAllAvailable()
        change_settings(2, 10)
        append_rows(
            "trade_feed", (1, at(10), "A", 8, 1, "Buy"), (1, at(1), "late", 9, 1, "Buy")
        )
        query.processAllAvailable()
    finally:
        query.stop()

    first_log, second_log = (
        f"mdlog___A_X__20240101_2357{s}__ticks_simple.csv" for s in ("00", "10")
    )
    part_files = sorted(tmp_path.glob(f"logs/*/batch=0/*/*{first_log}/part-*"))
    assert {part_file.read_text().splitlines()[0] for part_file in part_files} == {
        TICKS.header
    }
    assert [
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ] == [
        '2024-01-01T23:57:01.0000010Z," a,""b"" ",NA,2,SELL',
        "2024-01-01T23:57:02.0000000Z,_A_X,7,1,BUY",
    ]

    lake = Lake(spark, tmp_path / "lake")
    tomorrow = datetime.now(UTC) + timedelta(days=1)
    ingest_logs(
        CapturedLogSource(spark, tmp_path / "logs"), lake, IngestPolicy(tomorrow)
    )
    assert_rows_equal(
        lake.records(TICKS).select("source_file", "seq", "price"),
        [
            (first_log, 1, None),
            (first_log, 2, 7),
            (first_log, 3, 9),
            (second_log, 1, 8),
        ],
    )


def test_missing_timestamps_default_to_processing_time_and_empty_logs_are_ingested(
    spark, tmp_path
):
    change = (1, 1, at(0), "INIT", None, "A", True, True, None, 0)
    settings = create_local_dataframe(spark, TABLE_SCHEMAS["logger_settings"], [change])
    trades = create_local_dataframe(
        spark, TABLE_SCHEMAS["trade_feed"], [(1, None, "A", 7, 1, "Buy")]
    )
    for name, table in (("logger_settings", settings), ("trade_feed", trades)):
        write_stream_file(tmp_path, name, table.toArrow())
    logs = SessionLogs(spark, f"{tmp_path}/logs")
    start_time = datetime.now(UTC)
    trade_stream = stream_table(spark, tmp_path, "trade_feed").drop("utc_now")
    settings_stream = stream_table(spark, tmp_path, "logger_settings")
    await_all(
        [
            logs.capture_ticks(trade_stream, lambda: settings),
            logs.register_logs(settings_stream),
        ]
    )

    lake = Lake(spark, tmp_path / "lake")
    policy = IngestPolicy(start_time + timedelta(days=1))
    ledger = ingest_logs(
        CapturedLogSource(spark, tmp_path / "logs"), lake, policy
    ).read("ledger")
    expected = [(kind.name, int(kind == TICKS)) for kind in LOG_KINDS]
    assert_rows_equal(ledger.select("kind", "published_rows"), expected)
    assert lake.files().count() == 3
    assert (
        start_time
        <= lake.records(TICKS).first().utc_now.replace(tzinfo=UTC)
        <= datetime.now(UTC)
    )


def test_streaming_line_ingest_matches_batch_readers(spark, odd_market, tmp_path):
    lake = Lake(spark, tmp_path / "lake")
    for half in (0, 1):
        write_table_half(tmp_path, odd_market, "log_lines", half)
        await_all(
            [ingest_line_stream(stream_table(spark, tmp_path, "log_lines"), lake)]
        )
        remove_last_commits(tmp_path / "lake")
    batch_source = TableLogSource(spark, odd_market)
    for kind in LOG_KINDS:
        assert_tables_equal(
            lake.records(kind), batch_source.records(kind).select(kind.lake_columns)
        )
    assert_tables_equal(lake.table("quarantine"), batch_source.bad_lines())


def test_live_table_skips_already_committed_batch_on_restart(
    spark, odd_market, tmp_path, monkeypatch
):
    table = incremental.QuotePressure(spark, f"{tmp_path}/live")
    for half in (0, 1):
        write_table_half(tmp_path, odd_market, "quotes", half)
    stream = stream_table(spark, tmp_path, "quotes", files_per_batch=1)
    original_commit = PeriodTables.commit

    def commit_then_fail(tables, load):
        original_commit(tables, load)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(PeriodTables, "commit", commit_then_fail)
        await_all([start_table_refresh(table, stream)])
    await_all([start_table_refresh(table, stream)])
    assert table.tables().last_load == 1
    assert_tables_equal(
        table.read(), quote_pressure_1m(read_table(spark, odd_market, "quotes"))
    )


def test_live_table_handles_lagging_input_stream(spark, odd_market, tmp_path):
    table = incremental.SequentialDataset(spark, f"{tmp_path}/live")
    for name in table.inputs:
        (tmp_path / f"{name}.parquet").mkdir()
    streams = [stream_table(spark, tmp_path, name) for name in table.inputs]
    for name in ("quotes", "ticks"):
        write_stream_file(tmp_path, name, pq.read_table(f"{odd_market}/{name}.parquet"))
        await_all([start_table_refresh(table, *streams)])
    batch_inputs = [read_table(spark, odd_market, name) for name in table.inputs]
    assert_tables_equal(table.read(), minute_features(*batch_inputs))


def test_streaming_refresh_rejects_batch_loaded_table(spark, odd_market, tmp_path):
    table = incremental.QuotePressure(spark, tmp_path)
    table.apply_new_files(read_table(spark, odd_market, "quotes"))
    with pytest.raises(ValueError, match="did not come from a stream"):
        start_table_refresh(table, stream_table(spark, odd_market, "quotes"))
