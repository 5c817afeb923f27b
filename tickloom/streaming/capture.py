"""Capture the live feed as CSV logs, three per instrument and session.

Each micro-batch appends a time-ordered part file, with a header, to every log it has records for:
``kind=<kind>/batch=<n>/symbol_key=<key>/file_name=<log name>/part-*.csv``. Batches are written to a
staging folder and published with a single rename. Already published batches are skipped, so an
interrupted capture resumes without losing or duplicating records.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import LOG_TIME_FORMAT
from tickloom.functions.numbers import MISSING, plain_decimal
from tickloom.functions.text import extract_log_session
from tickloom.operators import feed
from tickloom.operators.frames import union_all
from tickloom.operators.log_lines import cast_to_schema
from tickloom.runtime import create_local_dataframe, get_shuffle_partitions
from tickloom.schemas import EVENTS, LOG_KINDS, QUOTES, TICKS, LogKind
from tickloom.sources.exports import CSV_OPTIONS
from tickloom.sources.folder import Folder, TemporaryFolder, escape_glob
from tickloom.sources.logs import OPENED_LOGS
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.control import start

# Loads the logger settings. Called once per micro-batch, so changes apply without a restart.
Settings = Callable[[], DataFrame]

_LOG_OPTIONS = {
    **CSV_OPTIONS,
    "timestampNTZFormat": LOG_TIME_FORMAT,
    "emptyValue": "",
    # Avoid Hadoop's checksum files, which would double the number of small files on a local disk.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_LOG_PARTITION_COLUMNS = ("symbol_key", "file_name")


def _create_log_writer(records: DataFrame, kind: LogKind) -> DataFrameWriter:
    double_cols = [name for name, data_type in kind.fields if data_type == "double"]
    formatted_cols = {
        name: coalesce(plain_decimal(name), lit(MISSING)) for name in double_cols
    }
    sort_cols = (*_LOG_PARTITION_COLUMNS, *kind.columns)
    # Range partitioning gives a low-volume log one part file per batch, and spreads a skewed log
    # or timestamp across tasks.
    return (
        records.select(*sort_cols)
        .repartitionByRange(get_shuffle_partitions(records.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(formatted_cols)
        .write.partitionBy(*_LOG_PARTITION_COLUMNS)
    )


class SessionLogs:
    """Writes and reads session logs in one folder.

    If the trigger interval ``every`` is set, queries run until they are stopped.
    """

    def __init__(self, spark: SparkSession, folder: str, every: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.every = every

    def _append(
        self,
        stream: DataFrame,
        table: str,
        create_writer: Callable[[DataFrame], DataFrameWriter],
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            target = self.folder / f"{table}/batch={batch_id}"
            if not target.exists():
                with TemporaryFolder(self.folder / "_staging", "batch") as staging:
                    create_writer(batch_df).options(**_LOG_OPTIONS).csv(
                        staging.path, "append"
                    )
                    staging.publish(target)

        return start(
            stream, write_batch, f"{self.folder.path}/_checkpoints/{table}", self.every
        )

    def _stored(self, table: str, columns: tuple[str, ...]) -> DataFrame:
        schema = ", ".join(f"{name} string" for name in columns)
        folder = self.folder / table
        if not folder.exists():
            return create_local_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).options(**CSV_OPTIONS)
        return reader.csv(escape_glob(folder.path)).select(*columns)

    def write_sessions(
        self,
        stream: DataFrame,
        kind: LogKind,
        to_records: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Convert each micro-batch to records and append them to their session logs."""
        timestamped_df = feed.with_receipt_time(stream)
        table = f"kind={kind.name}"
        return self._append(
            timestamped_df, table, lambda df: _create_log_writer(to_records(df), kind)
        )

    def capture_ticks(
        self, trades: DataFrame, load_settings: Settings
    ) -> StreamingQuery:
        return self.write_sessions(
            trades, TICKS, lambda df: feed.capture_ticks(df, load_settings())
        )

    def capture_quotes(
        self, quotes: DataFrame, load_settings: Settings
    ) -> StreamingQuery:
        return self.write_sessions(
            quotes, QUOTES, lambda df: feed.capture_quotes(df, load_settings())
        )

    def capture_events(self, settings_changes: DataFrame) -> StreamingQuery:
        return self.write_sessions(settings_changes, EVENTS, feed.capture_events)

    def register_logs(self, settings_changes: DataFrame) -> StreamingQuery:
        """Register every opened log, since a log with no records has no partition folder."""
        return self._append(
            settings_changes, OPENED_LOGS, lambda df: feed.opened_logs(df).write
        )

    def capture_all(
        self, tables_dir: str, files_per_batch: int | None = None
    ) -> list[StreamingQuery]:
        """Start all capture queries on ``trade_feed``, ``quote_feed`` and ``logger_settings``."""
        table_names = ("trade_feed", "quote_feed", "logger_settings")
        streams = (
            stream_table(self.spark, tables_dir, name, files_per_batch)
            for name in table_names
        )
        trades, quotes, settings_changes = streams
        load_settings = partial(read_table, self.spark, tables_dir, "logger_settings")
        return [
            self.capture_ticks(trades, load_settings),
            self.capture_quotes(quotes, load_settings),
            self.capture_events(settings_changes),
            self.register_logs(settings_changes),
        ]

    def read(self, kind: LogKind) -> DataFrame:
        """Return the records written so far, cast to the schema of ``kind``.

        The logger never writes null strings, so empty text fields are read as empty strings.
        """
        raw_df = self._stored(
            f"kind={kind.name}", (*kind.columns, *_LOG_PARTITION_COLUMNS)
        ).fillna("")
        typed_df = cast_to_schema(raw_df, kind).withColumn(
            "session", extract_log_session("file_name")
        )
        return typed_df.select("file_name", *feed.SESSION_KEY, *kind.columns)

    def summary(self) -> DataFrame:
        """Return the record count and time range of every opened log."""
        record_dfs = [
            self.read(kind).select("file_name", lit(kind.name).alias("kind"), "utc_now")
            for kind in LOG_KINDS
        ]
        return (
            union_all([*record_dfs, self._stored(OPENED_LOGS, ("file_name", "kind"))])
            .groupBy("file_name", "kind")
            .agg(
                count("utc_now").alias("records"),
                F.min("utc_now").alias("first_utc"),
                F.max("utc_now").alias("last_utc"),
            )
        )
