"""The Parquet data lake of converted logs.

A lake folder may contain any mix of these layouts, and is read as one table per log kind:

- ``loads/load=<n>/table=<table>/day=<day>``: the output of each conversion run, with its ledger;
- ``daily/<table>/day=<day>``: compacted tables;
- ``<table>.parquet``: a standalone table;
- ``*__<kind>.parquet``: the legacy layout with one file per log.
"""

from collections.abc import Iterator, Sequence
from copy import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from tickloom.functions.clock import to_day
from tickloom.operators.frames import union_all
from tickloom.runtime import broadcast_if_small, create_local_dataframe
from tickloom.schemas import TABLE_SCHEMAS, LogKind
from tickloom.sources.exports import CODEC
from tickloom.sources.folder import Folder, TemporaryFolder, escape_glob
from tickloom.sources.periods import PeriodTables
from tickloom.sources.session_files import (
    read_session_files,
    list_converted_logs,
    session_file_pattern,
)
from tickloom.sources.tables import read_table

# A lake's high-water marks: the latest load or version number of each versioned folder.
Position = dict[str, int]


class Load:
    """A set of staged tables, published to the lake together by a single folder rename.

    An unpublished load is invisible to readers. If two loads start from the same lake state, only
    the first to publish succeeds, so concurrent runs cannot ingest a log twice.
    """

    def __init__(self, lake_folder: Folder, number: int):
        self._staging = TemporaryFolder(lake_folder / "_staging", "load")
        self._target = lake_folder / f"loads/load={number}"
        self._folder = self._staging

    def _append(self, table: str, df: DataFrame, compression: str) -> None:
        if "utc_now" in df.columns:
            writer = df.withColumn("day", to_day("utc_now")).write.partitionBy("day")
        else:
            writer = df.write
        writer.parquet(
            f"{self._staging.path}/table={table}", "append", compression=compression
        )

    def write(self, table: str, df: DataFrame, compression: str = CODEC) -> DataFrame:
        """Append rows to a staged table and read the table back."""
        self._append(table, df, compression)
        return self.read(table)

    def _scan(self, table: str) -> DataFrame:
        reader = self._folder.spark.read.schema(TABLE_SCHEMAS[table])
        return reader.parquet(f"{escape_glob(self._folder.path)}/table={table}")

    def read(self, table: str) -> DataFrame:
        return self._scan(table).drop("day")

    def withdraw(
        self, table: str, logs_df: DataFrame, compression: str = CODEC
    ) -> DataFrame:
        """Delete rows whose ``source_file`` is in ``logs_df``, rewriting only affected files."""
        file = substring_index("_metadata.file_path", "/", -2)
        staged_df = self._scan(table).withColumn("file", file)
        logs_df = broadcast_if_small(logs_df)
        affected_df = (
            staged_df.join(logs_df, "source_file", "left_semi")
            .select("file")
            .distinct()
        )
        if files := [row.file for row in affected_df.collect()]:
            retained_df = staged_df.filter(col("file").isin(files)).join(
                logs_df, "source_file", "left_anti"
            )
            self._append(
                table, retained_df.select(self.read(table).columns), compression
            )
            for name in files:
                (self._staging / f"table={table}/{name}").discard()
        return self.read(table)

    def publish(self) -> None:
        self._staging.publish(self._target)
        self._folder = self._target

    def __enter__(self) -> "Load":
        return self

    def __exit__(self, exc_type: type | None, *details) -> None:
        """Delete the staging folder if the ``with`` block raises."""
        if exc_type:
            self._staging.discard()


class Lake:
    """A data lake in ``folder``, optionally layered on a read-only ``base`` lake read in place."""

    def __init__(self, spark: SparkSession, folder: str, base: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._base = Lake(spark, base) if base else None
        self._only_loads: range | None = None
        self._skips_daily = False

    def _load_numbers(self) -> list[int]:
        return [
            int(path.rpartition("=")[2]) for path in self.folder.find("loads/load=*")
        ]

    def has_load(self, number: int) -> bool:
        return (self.folder / f"loads/load={number}").exists()

    def begin_load(self, number: int | None = None) -> Load:
        """Start a load with the given number, defaulting to the next in sequence."""
        if number is None:
            number = max(self._load_numbers(), default=0) + 1
        return Load(self.folder, number)

    def daily_tables(self) -> PeriodTables:
        return PeriodTables(self.spark, f"{self.folder.path}/daily")

    def position(self) -> Position:
        """Return the latest load number and compaction version of this lake and its base."""
        position = {
            f"{self.folder.path}/loads": max(self._load_numbers(), default=-1),
            f"{self.folder.path}/daily": self.daily_tables().version,
        }
        return position | (self._base.position() if self._base else {})

    def between(self, start: Position, end: Position) -> "Lake":
        """Return an incremental view that reads only what changed between two positions.

        Standalone tables and per-log files are unversioned, so they are always included.
        """
        loads, daily = (
            f"{self.folder.path}/{subfolder}" for subfolder in ("loads", "daily")
        )
        if end[loads] < start.get(loads, -1):
            raise FileNotFoundError(
                f"load {start[loads]} is no longer in {self.folder.path}"
            )
        changes = copy(self)
        changes._only_loads = range(start.get(loads, -1) + 1, end[loads] + 1)
        changes._skips_daily = start.get(daily) == end[daily]
        changes._base = self._base and self._base.between(start, end)
        return changes

    def is_filled_line_by_line(self) -> bool:
        """Return whether loads ingest individual lines rather than whole logs.

        Such lines may arrive out of order, but each arrives only once.
        """
        return (
            self._base is None and (self.folder / "loads/load=0/table=headers").exists()
        )

    def _loaded(self, table: str, loads: range | None = None) -> DataFrame | None:
        patterns = (
            f"loads/load={n}/table={table}" for n in (["*"] if loads is None else loads)
        )
        paths = [path for pattern in patterns for path in self.folder.paths(pattern)]
        if not paths:
            return None
        reader = self.spark.read.schema(
            f"{TABLE_SCHEMAS[table]}, load bigint, day date"
        )
        return (
            reader.option("basePath", f"{self.folder.path}/loads")
            .parquet(*paths)
            .drop("table")
        )

    def _settled(
        self, table: str, kind: LogKind | None, days: list[str] | None
    ) -> Iterator[DataFrame]:
        """Yield a table's data from each source that predates all of this lake's loads."""
        if self._base and (base_df := self._base._table(table, kind, days)) is not None:
            yield base_df
        if (self.folder / f"{table}.parquet").exists():
            yield read_table(self.spark, self.folder.path, table)
        if not self._skips_daily and (daily := self.daily_tables()).has(table):
            yield daily.read(table, daily.parts(table, days))
        if kind and self.folder.has(session_file_pattern(kind)):
            yield read_session_files(self.spark, self.folder.path, kind)
        if table == "lake_files":
            yield list_converted_logs(self.spark, self.folder.path)

    def _table(
        self, table: str, kind: LogKind | None = None, days: list[str] | None = None
    ) -> DataFrame | None:
        dfs = [df.withColumn("load", lit(0)) for df in self._settled(table, kind, days)]
        if days is not None:
            dfs = [df.withColumn("day", to_day("utc_now")) for df in dfs]
        if (loaded_df := self._loaded(table, self._only_loads)) is not None:
            dfs.append(loaded_df)
        if not dfs:
            return None
        df = union_all(dfs)
        if days is not None:
            df = df.filter(col("day").isin([date.fromisoformat(day) for day in days]))
        stop_load = None if self._only_loads is None else self._only_loads.stop
        if (
            "source_file" in df.columns
            and (replaced_df := self._loaded("replaced")) is not None
        ):
            replaced_df = (
                replaced_df
                if stop_load is None
                else replaced_df.filter(col("load") < stop_load)
            )
            # A load that marks a log as replaced supersedes all earlier rows from that log.
            tombstones_df = replaced_df.select(
                col("source_file").alias("log"), col("load").alias("since")
            )
            is_stale = (col("source_file") == col("log")) & (col("load") < col("since"))
            df = df.join(broadcast_if_small(tombstones_df), is_stale, "left_anti")
        return df.drop("load", "day")

    def _or_empty(self, df: DataFrame | None, table: str) -> DataFrame:
        return (
            create_local_dataframe(self.spark, TABLE_SCHEMAS[table])
            if df is None
            else df
        )

    def records(
        self,
        kind: LogKind,
        days: Sequence[date] | None = None,
        missing_ok: bool = False,
    ) -> DataFrame:
        """Read the records of one kind, optionally filtered to the given UTC days.

        Raise ``FileNotFoundError`` if there are no files, unless ``missing_ok`` is set.
        """
        df = self._table(
            kind.table, kind, None if days is None else [str(day) for day in days]
        )
        if df is None and not missing_ok:
            raise FileNotFoundError(f"no {kind.name} files in {self.folder.path}")
        return self._or_empty(df, kind.table).select(kind.lake_columns)

    def table(self, name: str) -> DataFrame:
        """Read an auxiliary table, which is empty until a load has written it."""
        return self._or_empty(self._table(name), name)

    def files(self) -> DataFrame:
        """Return the converted logs and their conversion timestamps."""
        return self.table("lake_files")

    def ledger(self) -> DataFrame:
        """Return the outcome of every log in every conversion run."""
        return self.table("ledger")


def scan_lake(spark: SparkSession, folder: str, kind: LogKind) -> DataFrame:
    """Read all lake records of one kind. Raise ``FileNotFoundError`` if the kind has no files."""
    return Lake(spark, folder).records(kind)
