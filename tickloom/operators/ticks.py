"""Row-level preprocessing of log records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tickloom.functions.clock import from_epoch_micros, instant_to_utc
from tickloom.functions.numbers import finite_or_null, parse_decimal
from tickloom.functions.trades import BUY, SELL, meets_min_size, side_volume
from tickloom.operators.frames import existing_columns, union_all


def filter_symbol(rows: DataFrame, symbol: str | None = None) -> DataFrame:
    """Filter by exact symbol match. Return all rows if ``symbol`` is None or empty."""
    return rows.filter(col("symbol") == symbol) if symbol else rows


def filter_min_size(ticks: DataFrame, min_size: Column | float = 0) -> DataFrame:
    """Drop trades smaller than ``min_size``, if ``min_size`` is positive."""
    return ticks.filter(meets_min_size(min_size))


def normalize_ticks(records: DataFrame) -> DataFrame:
    """Cast the timestamp, and price and size if present, to the types declared in the schema.

    Non-numeric strings, such as ``NA``, become null.
    """
    dtypes = dict(records.dtypes)
    if dtypes["utc_now"] == "timestamp":
        casts = {"utc_now": instant_to_utc("utc_now")}
    else:
        casts = {"utc_now": col("utc_now").cast("timestamp_ntz")}
    for name in existing_columns(records, ("price", "size")):
        column = col(name)
        is_string = dtypes[name] == "string"
        casts[name] = (
            parse_decimal(column)
            if is_string
            else finite_or_null(column.cast("double"))
        )
    return records.withColumns(casts)


def union_sessions(*sessions: DataFrame) -> DataFrame:
    """Normalize the column types of each session and union them, keeping duplicate trades."""
    return union_all(normalize_ticks(session) for session in sessions)


def split_side_volume(ticks: DataFrame) -> DataFrame:
    """Add ``buy_vol`` and ``sell_vol``. Trades with an unknown side count toward neither."""
    return ticks.withColumns(
        {"buy_vol": side_volume(BUY), "sell_vol": side_volume(SELL)}
    )


def minute_bucket(records: DataFrame) -> DataFrame:
    """Add ``minute``, the start of the record's UTC minute."""
    time = col("utc_now")
    # A tumbling window is plain arithmetic, but drops null timestamps unless they are coalesced.
    window = F.window(coalesce(time, from_epoch_micros(lit(0))), "1 minute")
    return records.withColumn("minute", when(time.isNotNull(), window["start"]))
