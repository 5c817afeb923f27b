"""Individual feed-to-lake pipeline steps, for tracing where a record was modified or blocked."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import catalog, feed, quotes, ticks
from tickloom.operators.catalog import IngestPolicy
from tickloom.plans import ingest
from tickloom.queries import inputs
from tickloom.queries.capture import QUOTE_DUMP_SQL, one_line_sql
from tickloom.queries.features import PARSED_QUOTES_SQL, TAPE_SQL
from tickloom.queries.inputs import LISTING_INGEST_POLICY
from tickloom.queries.lake import INGEST_OUTCOMES_SQL
from tickloom.queries.logs import VALIDATED_LINES_SQL, SESSION_CATALOG_SQL
from tickloom.schemas import LOG_KINDS, TICKS
from tickloom.sources import lake
from tickloom.sources.exports import load_parquet
from tickloom.sources.logs import TableLogSource
from tickloom.sources.tables import read_table


def label_side(spark: SparkSession, folder: str) -> DataFrame:
    """Label each trade in the feed with its aggressor side."""
    return feed.label_side(read_table(spark, folder, "trade_feed"))


LABELLED_TRADES_SQL = """
SELECT *, CASE aggressor WHEN 'Buy' THEN 'BUY' WHEN 'Sell' THEN 'SELL' ELSE 'UNKNOWN' END AS side
FROM trade_feed
"""


def mask_non_finite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace NaN and infinite values in the trade feed with null."""
    return feed.mask_non_finite(read_table(spark, folder, "trade_feed"))


FINITE_TRADES_SQL = """
SELECT * REPLACE (if(isfinite(price), price, NULL) AS price, if(isfinite(size), size, NULL) AS size)
FROM trade_feed
"""


def flatten_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the settings changes with ``event`` and ``details`` each flattened to one line."""
    return feed.flatten_text(
        read_table(spark, folder, "logger_settings"), ("event", "details")
    )


ONE_LINE_SETTINGS_SQL = f"""
SELECT * REPLACE ({one_line_sql("event")} AS event, {one_line_sql("details")} AS details)
FROM logger_settings
"""


def session_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each settings change with the prefix, symbol key and session of the logs it opens."""
    return feed.session_keys(read_table(spark, folder, "logger_settings"))


def encode_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each quote in the feed to the text format used in the logs."""
    return feed.encode_quotes(read_table(spark, folder, "quote_feed")).drop("quote")


ENCODED_QUOTES_SQL = f"""
SELECT * EXCLUDE (quote), {QUOTE_DUMP_SQL} AS quote_dump FROM quote_feed
"""


def idle_files(
    spark: SparkSession, folder: str, policy: IngestPolicy = LISTING_INGEST_POLICY
) -> DataFrame:
    """Return the logs that have been unmodified long enough to be eligible for conversion."""
    return catalog.idle_files(TableLogSource(spark, folder).catalog(), policy)


IDLE_FILES_SQL = (
    f"SELECT * EXCLUDE (idle, pending) FROM ({SESSION_CATALOG_SQL}) WHERE idle"
)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logs that have not been converted, whether or not they are idle."""
    lake_files_df = read_table(spark, folder, "lake_files")
    return catalog.pending_files(TableLogSource(spark, folder).catalog(), lake_files_df)


PENDING_FILES_SQL = f"""
SELECT * EXCLUDE (idle, pending) FROM ({SESSION_CATALOG_SQL})
WHERE file_name NOT IN (SELECT source_file FROM lake_files)
"""


def changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return all listed files, flagging those modified or deleted between the two listings."""
    log_source = TableLogSource(spark, folder)
    return catalog.changed_files(log_source.listing(), log_source.relisting())


CHANGED_FILES_SQL = (
    "SELECT *, mtime IS DISTINCT FROM mtime_after AS changed FROM log_files"
)


def csv_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the newline-terminated lines in each listed file, excluding the header."""
    log_source = TableLogSource(spark, folder)
    return log_source.row_counts(log_source.listing())


def parquet_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the lake per source log."""
    return catalog.parquet_row_counts(
        *(lake.scan_lake(spark, folder, kind) for kind in LOG_KINDS)
    )


def ingest_status(
    spark: SparkSession, folder: str, policy: IngestPolicy = LISTING_INGEST_POLICY
) -> DataFrame:
    """Return each log's expected outcome from an ingest dry run."""
    return ingest.dry_run(
        TableLogSource(spark, folder), lake.Lake(spark, folder), policy
    )


PLANNED_OUTCOMES_SQL = f"SELECT * EXCLUDE (published_rows) FROM ({INGEST_OUTCOMES_SQL})"


def compact_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid records of all logs to Parquet and return the output row count per log."""
    output_lake = ingest.compact_to_parquet(
        TableLogSource(spark, folder), inputs.create_output_path(spark, "lake")
    )
    return catalog.parquet_row_counts(
        *(output_lake.records(kind) for kind in LOG_KINDS)
    )


VALID_RECORD_COUNTS_SQL = f"""
SELECT file_name AS source_file, count(*) AS lake_rows FROM ({VALIDATED_LINES_SQL})
WHERE reason IS NULL AND line_no > 0 GROUP BY file_name
"""


def scan_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ticks from the lake, regardless of storage layout."""
    return lake.scan_lake(spark, folder, TICKS)


LAKE_TICKS_SQL = "SELECT * FROM ticks"


def normalize_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ticks without an explicit schema and cast them to the declared types."""
    return ticks.normalize_ticks(
        load_parquet(spark, f"{folder}/ticks.parquet", "tick table")
    )


def filter_symbol(
    spark: SparkSession, folder: str, symbol: str = inputs.PRIMARY_SYMBOL
) -> DataFrame:
    """Return the ticks for one symbol."""
    return ticks.filter_symbol(inputs.ticks(spark, folder), symbol)


PRIMARY_SYMBOL_TICKS_SQL = (
    f"SELECT * FROM ticks WHERE symbol = '{inputs.PRIMARY_SYMBOL}'"
)


def filter_min_size(spark: SparkSession, folder: str, min_size: float = 2) -> DataFrame:
    """Apply the logger's minimum trade size filter, keeping ticks with a null size."""
    return ticks.filter_min_size(inputs.ticks(spark, folder), min_size)


MIN_SIZE_TICKS_SQL = "SELECT * FROM ticks WHERE size IS NULL OR size >= 2"


def split_side_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Add buy and sell volume columns based on each tick's size and side."""
    return ticks.split_side_volume(inputs.ticks(spark, folder))


SIDE_VOLUMES_SQL = f"""
SELECT {", ".join(TICKS.lake_columns)}, buy AS buy_vol, sell AS sell_vol FROM ({TAPE_SQL})
"""


def minute_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Add a ``minute`` column by truncating each tick's timestamp."""
    return ticks.minute_bucket(inputs.ticks(spark, folder))


TICK_MINUTES_SQL = "SELECT *, date_trunc('minute', utc_now) AS minute FROM ticks"


def _book_measure_sql(metric_column: str) -> str:
    book_columns = "utc_now, symbol, source_file, seq, bid, bid_size, ask, ask_size"
    return f"SELECT {book_columns}, {metric_column} FROM ({PARSED_QUOTES_SQL})"


def quote_mid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quote with its mid price."""
    return quotes.quote_mid(quotes.parse_book(inputs.quotes(spark, folder)))


QUOTE_MIDS_SQL = _book_measure_sql("mid")


def quote_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quote with its bid-ask spread."""
    return quotes.quote_spread(quotes.parse_book(inputs.quotes(spark, folder)))


QUOTE_SPREADS_SQL = _book_measure_sql("spread")


def book_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quote with its order book imbalance, positive when bid size exceeds ask size."""
    return quotes.book_imbalance(quotes.parse_book(inputs.quotes(spark, folder)))


BOOK_IMBALANCES_SQL = _book_measure_sql("book_imbalance")
