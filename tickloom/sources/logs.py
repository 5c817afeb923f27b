"""CSV log sources: plain files, streaming logger output and log shipper tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, LongType

from tickloom.functions.clock import instant_to_utc
from tickloom.functions.columns import named
from tickloom.functions.text import extract_file_name, parse_log_name
from tickloom.operators import log_lines
from tickloom.operators.catalog import session_catalog
from tickloom.operators.frames import union_all
from tickloom.runtime import (
    broadcast_if_small,
    create_local_dataframe,
    materialize,
    spread,
)
from tickloom.schemas import DEFAULT_PREFIX, EVENTS, LOG_KINDS, QUOTES, TICKS, LogKind
from tickloom.sources.exports import CSV_OPTIONS, export_parquet
from tickloom.sources.files import count_records, list_entries, plan_blocks, read_lines
from tickloom.sources.folder import Folder, escape_glob
from tickloom.sources.tables import read_table

# Relative path of the streaming logger's index of opened logs.
OPENED_LOGS = "_index/opened"

# Maps catalog rows to ``file_name``, ``kind``, ``line_no`` and ``line`` (with its terminator).
LineReader = Callable[[DataFrame], DataFrame]


class LogSource(ABC):
    """A set of files; those named ``<prefix>__<key>__<session>__<kind>.csv`` are logs."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX):
        self.spark, self.prefix = spark, prefix
        self.folder = Folder(spark, folder).require("log folder")

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return the ``file_name``, ``length`` and ``mtime`` of every file."""

    def relisting(self) -> DataFrame:
        """Return each file's ``file_name`` and ``mtime`` as observed after reading."""
        return self.listing()

    @abstractmethod
    def reader(self, logs_df: DataFrame) -> LineReader:
        """Build a reusable line reader for the given catalog rows or any subset of them."""

    @abstractmethod
    def row_counts(self, files_df: DataFrame) -> DataFrame:
        """Return ``csv_rows`` for each given file: 0 if empty, null if unreadable."""

    def catalog(self) -> DataFrame:
        return session_catalog(self.listing(), self.prefix)

    def lines(self, logs_df: DataFrame) -> DataFrame:
        """Read the lines for the given catalog rows. An unreadable block yields a null line."""
        return self.reader(logs_df)(logs_df)

    def records(self, kind: LogKind, quarantine: str | None = None) -> DataFrame:
        """Read all logs of one kind as typed records.

        Invalid lines are dropped, and written with their rejection reasons to ``quarantine`` if
        it is set. An unreadable log is an error unless it is recorded in the quarantine.
        """
        lines_df = self.lines(self.catalog().filter(col("kind") == kind.name))
        if quarantine:
            invalid_df = export_parquet(
                log_lines.bad_lines(log_lines.validate_lines(lines_df)), quarantine
            )
            # Replace quarantined null lines with empty strings, which validation then rejects.
            unreadable_df = invalid_df.filter(col("line").isNull()).select(
                "file_name", lit("").alias("blank")
            )
            lines_df = lines_df.join(
                broadcast_if_small(unreadable_df.distinct()), "file_name", "left"
            )
            lines_df = lines_df.withColumn("line", coalesce("line", "blank"))
        validated_df = log_lines.validate_lines(log_lines.require_readable(lines_df))
        return log_lines.typed_records(log_lines.filter_valid_lines(validated_df), kind)

    def bad_lines(self) -> DataFrame:
        return log_lines.bad_lines(log_lines.validate_lines(self.lines(self.catalog())))


class TableLogSource(LogSource):
    """Logs stored in the tables ``log_files`` (pre- and post-read listings) and ``log_lines``."""

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder.path, name)

    def listing(self) -> DataFrame:
        return self._table("log_files").drop("mtime_after")

    def relisting(self) -> DataFrame:
        files_df = self._table("log_files")
        return files_df.select("file_name", col("mtime_after").alias("mtime")).dropna()

    def reader(self, logs_df: DataFrame) -> LineReader:
        lines_df = self._table("log_lines")
        return lambda df: lines_df.join(
            broadcast_if_small(df["file_name", "kind"]), "file_name"
        )

    def row_counts(self, files_df: DataFrame) -> DataFrame:
        counts_df = log_lines.csv_row_counts(self._table("log_lines"))
        return (
            files_df.select("file_name").join(counts_df, "file_name", "left").fillna(0)
        )


def _with_kind(lines_df: DataFrame) -> DataFrame:
    cases = (
        when(col("file_name").endswith(f"__{k.name}.csv"), k.name) for k in LOG_KINDS
    )
    return lines_df.withColumn("kind", coalesce(*cases))


class FolderLogSource(LogSource):
    """CSV logs in one folder, listed and read on executors. Only selected files are opened."""

    def listing(self) -> DataFrame:
        files_df = list_entries(self.folder).filter("NOT is_folder")
        return files_df.select(col("path").alias("file_name"), "length", "mtime")

    def _parts(self, files_df: DataFrame) -> DataFrame:
        """Return the ``batch``, ``path`` and ``length`` of each listed file's parts."""
        return files_df.select(
            "file_name", "length", *named(batch=lit(0), path=col("file_name"))
        )

    def reader(self, logs_df: DataFrame) -> LineReader:
        blocks_df = plan_blocks(self.folder, self._parts(logs_df))

        def read_subset(df: DataFrame) -> DataFrame:
            return _with_kind(
                read_lines(self.folder, blocks_df.join(df, "file_name", "left_semi"))
            )

        return read_subset

    def lines(self, logs_df: DataFrame) -> DataFrame:
        # Materialize the listing so that a log deleted later is reported as unreadable.
        return super().lines(materialize(logs_df))

    def row_counts(self, files_df: DataFrame) -> DataFrame:
        files_df = materialize(files_df)
        counts_df = files_df.join(
            count_records(self.folder, self._parts(files_df)), "file_name", "left"
        )
        row_count = when(col("length") == 0, 0).otherwise(col("csv_rows"))
        return counts_df.select("file_name", row_count.alias("csv_rows"))


class CapturedLogSource(FolderLogSource):
    """Logs written by the streaming logger. A log's part files are treated as one logical file.

    A log that was opened but has no records yet has a length of 0 and yields only its header.
    """

    def _all_parts(self) -> DataFrame:
        kinds_df = create_local_dataframe(
            self.spark, "path string", [(f"kind={kind.name}",) for kind in LOG_KINDS]
        )
        batches_df = spread(
            list_entries(self.folder, kinds_df).filter("is_folder"), "path"
        )
        path_pattern = r"/batch=(\d+)/[^/]*/file_name=([^/]*)/part-[^/]*\z"
        batch, log = (regexp_extract("path", path_pattern, group) for group in (1, 2))
        parts_df = list_entries(self.folder, batches_df, recursive=True).filter(
            batch != ""
        )
        return parts_df.withColumns(
            {"batch": batch.cast("bigint"), "file_name": extract_file_name(log)}
        )

    def _parts(self, files_df: DataFrame) -> DataFrame:
        listing_df = files_df.select("file_name", col("length").alias("listed"))
        parts_df = (
            listing_df.join(self._all_parts(), "file_name", "left").fillna(0).fillna("")
        )
        # If parts were deleted since the listing, inflate the remaining lengths so reads fail.
        missing_bytes = col("listed") - F.sum("length").over(
            Window.partitionBy("file_name")
        )
        return parts_df.withColumn(
            "length", col("length") + greatest(missing_bytes, lit(0))
        )

    def listing(self) -> DataFrame:
        dfs = [self._all_parts()]
        if (index := self.folder / OPENED_LOGS).has("*/part-*"):
            reader = self.spark.read.schema("file_name string, kind string").options(
                **CSV_OPTIONS
            )
            opened_at = instant_to_utc("_metadata.file_modification_time").alias(
                "mtime"
            )
            dfs.append(
                reader.csv(f"{escape_glob(index.path)}/*").select(
                    "file_name", opened_at
                )
            )
        aggregations = named(length=zeroifnull(F.sum("length")), mtime=F.max("mtime"))
        return union_all(dfs).groupBy("file_name").agg(*aggregations)

    def reader(self, logs_df: DataFrame) -> LineReader:
        read_parts = super().reader(logs_df)
        header = log_lines.case_by_kind(lambda kind: lit(f"{kind.header}\n"))
        header_columns = ["file_name", "kind", *named(line_no=lit(0), line=header)]
        return lambda df: read_parts(df).unionByName(
            df.filter("length = 0").select(header_columns)
        )


def read_ticks_csv(source: LogSource, quarantine: str | None = None) -> DataFrame:
    """Read tick records with their source file and position. Unparseable numbers become null."""
    return source.records(TICKS, quarantine)


def read_quotes_csv(source: LogSource, quarantine: str | None = None) -> DataFrame:
    """Read quote records with their source file and position, preserving the raw dumps."""
    return source.records(QUOTES, quarantine)


def read_events_csv(source: LogSource, quarantine: str | None = None) -> DataFrame:
    """Read event records, adding the symbol key and session parsed from the file name."""
    name_parts = parse_log_name("source_file", source.prefix)
    events_df = source.records(EVENTS, quarantine).withColumns(name_parts)
    return events_df.select(
        "source_file", "seq", "symbol_key", "session", *EVENTS.columns
    )


def read_csv_inferred(
    spark: SparkSession, path: str, sample_records: int = 1000
) -> DataFrame:
    """Read a CSV log, inferring its schema from the first ``sample_records`` records.

    Integers are widened to 64 bits. A later value that does not match the schema fails the read;
    use ``infer_log_types`` to detect such values beforehand.
    """
    options = {"header": True, "escape": '"'}
    head = spark.read.text(escape_glob(path)).head(sample_records + 1)
    sample = spark.sparkContext.parallelize([line.value for line in head], 1)
    schema = spark.read.csv(sample, inferSchema=True, **options).schema
    for field in schema:
        if field.dataType == IntegerType():
            field.dataType = LongType()
    reader = spark.read.option("timeZone", "UTC")
    return reader.csv(escape_glob(path), schema, mode="FAILFAST", **options)
