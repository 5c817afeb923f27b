"""Builders for small hand-written inputs."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime import create_local_dataframe
from tickloom.schemas import QUOTES, TICKS, LogKind

# Three minutes before midnight.
START = datetime(2024, 1, 1, 23, 57)

SUNDAY_NOON = datetime(2025, 3, 9, 12)
LOG_TIME = "2025-03-09T02:39:10.1300899Z"


def at(seconds: float = 0, minutes: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def _make_records_df(
    spark: SparkSession, kind: LogKind, rows: list[tuple], log: str
) -> DataFrame:
    numbered_rows = [(*row, log, seq) for seq, row in enumerate(rows, start=1)]
    return create_local_dataframe(spark, kind.lake_schema, numbered_rows)


def ticks(spark: SparkSession, rows: list[tuple], log: str = "t.csv") -> DataFrame:
    """Build a ticks DataFrame for one log file from ``(time, symbol, price, size, side)`` rows."""
    return _make_records_df(spark, TICKS, rows, log)


def quotes(spark: SparkSession, rows: list[tuple], log: str = "q.csv") -> DataFrame:
    """Build a quotes DataFrame for one log file from ``(time, symbol, dump)`` rows."""
    return _make_records_df(spark, QUOTES, rows, log)


def format_quote_dump(bid, bid_size, ask, ask_size) -> str:
    return (
        f"Quote {{Bid={bid}, BidSize={bid_size}, Ask={ask}, AskSize={ask_size}, Id=1 }}"
    )


def trade(
    time: datetime, delta: float, symbol: str = "A", price: float | None = 100
) -> tuple:
    """Build a tick row of size ``abs(delta)``: a buy if ``delta`` is positive, otherwise a sell."""
    return time, symbol, price, abs(delta), "BUY" if delta > 0 else "SELL"


def format_tick_log(num_records: int) -> str:
    lines = [
        TICKS.header,
        *(f"{LOG_TIME},A,100,{size},BUY" for size in range(1, num_records + 1)),
    ]
    return "".join(f"{line}\r\n" for line in lines)


def write_log(
    folder: Path,
    key: str,
    content: str,
    kind: LogKind = TICKS,
    idle_seconds: int = 86400,
) -> str:
    """Write a log file last modified ``idle_seconds`` before ``SUNDAY_NOON``; return its name."""
    folder.mkdir(exist_ok=True)
    path = folder / f"mdlog__{key}__20250309_010203__{kind.name}.csv"
    path.write_bytes(content.encode())
    mtime = SUNDAY_NOON.replace(tzinfo=UTC).timestamp() - idle_seconds
    os.utime(path, (mtime, mtime))
    return path.name
