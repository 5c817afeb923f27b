"""Queries that capture the live feed to session logs. Each streams all available input data."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tickloom.operators.catalog import IngestPolicy
from tickloom.operators.feed import SESSION_KEY
from tickloom.plans.ingest import ingest_logs
from tickloom.queries import inputs
from tickloom.schemas import EVENTS, QUOTES, TICKS
from tickloom.sources.lake import Lake
from tickloom.sources.logs import CapturedLogSource
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.capture import SessionLogs
from tickloom.streaming.control import await_all


def _path_safe_sql(expr: str, default: str) -> str:
    return rf"""CASE WHEN regexp_full_match(coalesce({expr}, ''), '[\s\v\x85\pZ]*')
                     THEN '{default}'
                     ELSE regexp_replace({expr}, '[\x00-\x1f"<>|:*?\\/]', '_', 'g') END"""


def one_line_sql(expr: str) -> str:
    return f"replace(replace(coalesce({expr}, ''), chr(13), ' '), chr(10), ' ')"


# Each settings row with the file name components of the logs that it opens.
SESSION_KEYS_SQL = f"""
SELECT *, {_path_safe_sql("file_prefix", "mdlog")} AS prefix,
       {_path_safe_sql("instrument", "UNKNOWN_SYMBOL")} AS symbol_key,
       strftime(utc_now, '%Y%m%d_%H%M%S') AS session
FROM logger_settings
"""


def _logged_sql(feed_table: str, condition: str) -> str:
    return f"""
SELECT f.* REPLACE ({one_line_sql("coalesce(f.symbol, symbol_key)")} AS symbol),
       prefix, symbol_key, session
FROM {feed_table} f ASOF JOIN (
    SELECT * FROM ({SESSION_KEYS_SQL})
    QUALIFY row_number() OVER (PARTITION BY logger_id, utc_now ORDER BY change_id DESC) = 1) s
  ON f.logger_id = s.logger_id AND f.utc_now >= s.utc_now
WHERE enable_logging AND ({condition})
"""


_LOGGED_TRADES_SQL = _logged_sql(
    "trade_feed",
    "min_trade_size <= 0 OR size IS NULL OR isnan(size) OR size >= min_trade_size",
)
_LOGGED_QUOTES_SQL = _logged_sql("quote_feed", "log_quotes")


def capture_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Capture the trade feed using each logger's settings, and read the tick logs back."""
    logs = SessionLogs(spark, inputs.create_output_path(spark, "logs"))
    read_settings = partial(read_table, spark, folder, "logger_settings")
    await_all(
        [logs.capture_ticks(stream_table(spark, folder, "trade_feed"), read_settings)]
    )
    return logs.read(TICKS).drop("file_name")


_TICK_RECORDS_SQL = f"""
SELECT prefix, symbol_key, session, utc_now, symbol,
       CASE WHEN isfinite(price) THEN price END AS price,
       CASE WHEN isfinite(size) THEN size END AS size,
       CASE aggressor WHEN 'Buy' THEN 'BUY' WHEN 'Sell' THEN 'SELL' ELSE 'UNKNOWN' END AS side
FROM ({_LOGGED_TRADES_SQL})
"""
CAPTURED_TICKS_SQL = f"SELECT * EXCLUDE (prefix) FROM ({_TICK_RECORDS_SQL})"


def capture_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Capture the quote feed as single-line dumps, and read the quote logs back."""
    logs = SessionLogs(spark, inputs.create_output_path(spark, "logs"))
    read_settings = partial(read_table, spark, folder, "logger_settings")
    await_all(
        [logs.capture_quotes(stream_table(spark, folder, "quote_feed"), read_settings)]
    )
    return logs.read(QUOTES).drop("file_name")


def _number_sql(expr: str) -> str:
    return rf"""CASE WHEN {expr} IS NULL THEN 'null' WHEN isnan({expr}) THEN 'NaN'
                     WHEN isinf({expr}) THEN if({expr} > 0, 'Infinity', '-Infinity')
                     ELSE regexp_replace({expr}::VARCHAR::DECIMAL(38, 20)::VARCHAR, '\.?0*$', '')
                END"""


QUOTE_DUMP_SQL = f"""
CASE WHEN quote IS NULL THEN 'null'
     ELSE 'Quote {{Bid=' || {_number_sql("quote.bid")}
          || ', BidSize=' || {_number_sql("quote.bid_size")}
          || ', Ask=' || {_number_sql("quote.ask")}
          || ', AskSize=' || {_number_sql("quote.ask_size")}
          || ', Id=' || coalesce(quote.quote_no::VARCHAR, 'null') || ' }}' END
"""
CAPTURED_QUOTES_SQL = f"""
SELECT symbol_key, session, utc_now, symbol, {QUOTE_DUMP_SQL} AS quote_dump
FROM ({_LOGGED_QUOTES_SQL})
"""


def capture_events(spark: SparkSession, folder: str) -> DataFrame:
    """Capture every logger start and settings change, and read the event logs back."""
    logs = SessionLogs(spark, inputs.create_output_path(spark, "logs"))
    await_all([logs.capture_events(stream_table(spark, folder, "logger_settings"))])
    return logs.read(EVENTS).drop("file_name")


CAPTURED_EVENTS_SQL = f"""
SELECT symbol_key, session, utc_now, {one_line_sql("event")} AS event,
       {one_line_sql("details")} AS details
FROM ({SESSION_KEYS_SQL}) WHERE enable_logging
"""


def capture_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Run all capture streams, and count the records in each log that was opened."""
    logs = SessionLogs(spark, inputs.create_output_path(spark, "logs"))
    await_all(logs.capture_all(folder))
    return logs.summary()


CAPTURED_LOGS_SQL = f"""
WITH opened AS (SELECT * FROM ({SESSION_KEYS_SQL}) WHERE enable_logging),
records AS (
    SELECT prefix, symbol_key, session, 'events' AS kind, utc_now FROM opened
    UNION ALL
    SELECT prefix, symbol_key, session, unnest(['ticks_simple', 'quotes']), NULL FROM opened
    UNION ALL
    SELECT prefix, symbol_key, session, 'ticks_simple', utc_now FROM ({_LOGGED_TRADES_SQL})
    UNION ALL
    SELECT prefix, symbol_key, session, 'quotes', utc_now FROM ({_LOGGED_QUOTES_SQL}))
SELECT concat_ws('__', prefix, symbol_key, session, kind) || '.csv' AS file_name, kind,
       count(utc_now) AS records, min(utc_now) AS first_utc, max(utc_now) AS last_utc
FROM records GROUP BY ALL
"""


def write_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Route the trade feed to session logs, and count the trades per session."""
    return (
        capture_ticks(spark, folder)
        .groupBy(*SESSION_KEY)
        .agg(count("*").alias("trades"))
    )


TRADES_PER_SESSION_SQL = f"""
SELECT symbol_key, session, count(*) AS trades FROM ({CAPTURED_TICKS_SQL}) GROUP BY ALL
"""


def capture_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Capture the trade feed, ingest the logs into a lake, and return the lake's ticks."""
    logs = SessionLogs(spark, inputs.create_output_path(spark, "logs"))
    read_settings = partial(read_table, spark, folder, "logger_settings")
    await_all(
        [logs.capture_ticks(stream_table(spark, folder, "trade_feed"), read_settings)]
    )
    lake = Lake(spark, inputs.create_output_path(spark, "lake"))
    next_day = datetime.now(UTC) + timedelta(days=1)
    ingest_logs(
        CapturedLogSource(spark, logs.folder.path), lake, IngestPolicy(next_day)
    )
    return lake.records(TICKS).drop("seq")


CAPTURED_LAKE_TICKS_SQL = f"""
SELECT utc_now, nullif(symbol, '') AS symbol, price, size, side,
       concat_ws('__', prefix, symbol_key, session, 'ticks_simple.csv') AS source_file
FROM ({_TICK_RECORDS_SQL}) WHERE prefix = 'mdlog'
"""
