"""Parquet tables with partition-level overwrites and atomic multi-table commits.

Plain Parquet cannot update rows, and an interrupted overwrite corrupts the table. Each table is
therefore partitioned by day or hour and by a hash of the symbol, and every update writes its
partitions (*parts*) to new folders: ``<table>/day=2025-03-04/bucket=3/version=<id>``. A small JSON
state file, written last, records the current versions. Until then readers see the previous
snapshot, and an interrupted job can simply be rerun.

Only one writer is supported at a time. A reader's snapshot stays valid for ``RETENTION_SECONDS``
after it is superseded. A running job then deletes the expired folders that it wrote; those from
earlier runs are only reported, by ``unused_folders``.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from contextlib import suppress
from copy import deepcopy
from time import monotonic
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat,
    concat_ws,
    hour,
    lit,
    lpad,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.functions.clock import to_day
from tickloom.functions.columns import ColumnLike
from tickloom.sources.exports import CODEC
from tickloom.sources.folder import Folder, OwnFolder, escape_glob

GRAINS = ("day", "hour")
RETENTION_SECONDS = 3600

# The period for rows with a null timestamp. It sorts after all other periods.
UNDATED = "undated"

# Per root folder, the folders written by this run and when each became unreferenced, if it has.
_written: dict[str, dict[str, float | None]] = defaultdict(dict)


class Part(NamedTuple):
    period: str
    bucket: int = 0

    def __str__(self) -> str:
        return f"{self.period}/{self.bucket}"

    @classmethod
    def named(cls, name: str) -> "Part":
        period, bucket = name.split("/")
        return cls(period, int(bucket))


class PeriodTables:
    """The last committed snapshot of a folder's tables, plus this instance's uncommitted changes.

    ``grain`` and ``buckets`` apply only to a new folder; an existing one keeps its stored settings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grain: str = "day", buckets: int = 1
    ):
        if grain not in GRAINS or buckets < 1:
            raise ValueError(
                f"the grain is one of {GRAINS}, and there is at least one bucket"
            )
        self.spark = spark
        self.folder = Folder(spark, folder)
        initial_state = {"version": 0, "grain": grain, "buckets": buckets, "tables": {}}
        self._committed = self._read_state() or initial_state
        self._state = deepcopy(self._committed)
        self.grain, self.buckets = self._state["grain"], self._state["buckets"]

    def _read_state(self) -> dict | None:
        # Commits alternate between two state files, so one stays valid if a write is interrupted.
        states = []
        for name in self.folder.find("_state-[01].json"):
            with suppress(ValueError):
                states.append(json.loads((self.folder / name).read_text()))
        return max(states, key=lambda state: state["version"], default=None)

    def _require_sole_writer(self) -> None:
        if (self._read_state() or self._committed)["version"] != self.version:
            raise RuntimeError(f"another job has written to {self.folder.path}")

    @property
    def last_load(self) -> int | None:
        """The load number recorded by the latest commit."""
        return self._committed.get("load")

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._committed["version"]

    @property
    def source_position(self) -> dict[str, int]:
        """The most recently committed high-water marks of the tables' source."""
        return self._committed.get("source_position", {})

    def names(self) -> list[str]:
        return list(self._state["tables"])

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    def _versions(self, table: str) -> dict[str, str]:
        return self._state["tables"].get(table, {}).get("versions", {})

    def parts(self, table: str, periods: Collection[str] | None = None) -> set[Part]:
        """Return a table's partitions, optionally filtered to the given periods."""
        existing_parts = map(Part.named, self._versions(table))
        return {
            part for part in existing_parts if periods is None or part.period in periods
        }

    def bucket(self) -> Column:
        """Return the hash bucket of a row's symbol."""
        return pmod(xxhash64("symbol"), lit(self.buckets)).cast("int")

    def period_of(self, time_col: ColumnLike) -> Column:
        """Return a timestamp's period name, such as ``2025-03-04`` or ``2025-03-04T16``."""
        name = to_day(time_col).cast("string")
        if self.grain == "hour":
            name = concat(name, lit("T"), lpad(hour(time_col).cast("string"), 2, "0"))
        return coalesce(name, lit(UNDATED))

    def parts_of(self, df: DataFrame, time_col: ColumnLike) -> set[Part]:
        """Collect the partitions of ``df``. The result is bounded by periods times buckets."""
        parts_df = df.select(self.period_of(time_col), self.bucket()).distinct()
        return {Part(*row) for row in parts_df.collect()}

    def _folder_of(self, table: str, part: Part, version: str) -> str:
        return (
            f"{table}/{self.grain}={part.period}/bucket={part.bucket}/version={version}"
        )

    def folders_of(self, table: str, part: Part) -> list[str]:
        """Return a partition's current folders: one for the initial write plus one per append."""
        versions = self._versions(table)[str(part)].split(",")
        return [self._folder_of(table, part, version) for version in versions]

    def _read_folders(self, table: str, folders: Iterable[str]) -> DataFrame:
        paths = [escape_glob(f"{self.folder.path}/{folder}") for folder in folders]
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        return self.spark.read.schema(schema).parquet(*sorted(paths))

    def read(self, table: str, parts: Iterable[Part] | None = None) -> DataFrame:
        """Read the given partitions of a table (all by default), listing only their folders."""
        if not self.has(table):
            raise FileNotFoundError(f"no table {table} in {self.folder.path}")
        selected = (
            self.parts(table) if parts is None else self.parts(table) & set(parts)
        )
        return self._read_folders(
            table, (f for p in selected for f in self.folders_of(table, p))
        )

    def clear(self, table: str, parts: Iterable[Part]) -> None:
        """Drop the given partitions from a table."""
        for part in parts:
            self._versions(table).pop(str(part), None)

    def replace(
        self,
        table: str,
        df: DataFrame,
        time_col: str | None = None,
        parts: Collection[Part] = (),
        sort_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and read the written rows back.

        Without ``time_col`` the table has a single period, and without a symbol column a single
        bucket. Any of ``parts`` that receives no rows is dropped. With ``sort_cols``, rows are
        sorted within their existing Spark partitions; otherwise they are rebalanced by period
        and bucket.
        """
        version, written_parts = self._write(table, df, time_col, sort_cols)
        self.clear(table, [*parts, *written_parts])
        return self._enter(table, df.schema, version, written_parts)

    def append(self, table: str, df: DataFrame, time_col: str) -> DataFrame:
        """Append rows without rewriting their partitions, and read the appended rows back."""
        return self._enter(table, df.schema, *self._write(table, df, time_col))

    def _write(
        self,
        table: str,
        df: DataFrame,
        time_col: str | None,
        sort_cols: Sequence[str] = (),
    ) -> tuple[str, list[Part]]:
        self._require_sole_writer()
        is_bucketed = self.buckets > 1 and "symbol" in df.columns
        version = f"{self.version + 1}-{uuid.uuid4().hex[:12]}"
        partition_cols = {
            self.grain: self.period_of(time_col or lit(None)),
            "bucket": self.bucket() if is_bucketed else lit(0),
            "version": lit(version),
        }
        output_df = df.withColumns(partition_cols)
        observation = Observation()
        (
            (
                output_df
                if sort_cols
                else output_df.hint("rebalance", self.grain, "bucket")
            )
            .observe(
                observation,
                collect_set(concat_ws("/", self.grain, "bucket")).alias("parts"),
            )
            .sortWithinPartitions(*partition_cols, *sort_cols)
            .write.partitionBy(*partition_cols)
            .parquet(f"{self.folder.path}/{table}", "append", compression=CODEC)
        )
        return version, [Part.named(name) for name in observation.get["parts"]]

    def _enter(
        self, table: str, schema: StructType, version: str, parts: list[Part]
    ) -> DataFrame:
        versions = dict(self._versions(table))
        for name in map(str, parts):
            versions[name] = (
                f"{versions[name]},{version}" if name in versions else version
            )
        self._state["tables"][table] = {
            "schema": schema.jsonValue(),
            "versions": versions,
        }
        folders = [self._folder_of(table, part, version) for part in parts]
        _written[self.folder.path].update(dict.fromkeys(folders))
        return self._read_folders(table, folders)

    def commit(
        self, load: int | None = None, source_position: dict | None = None
    ) -> None:
        """Atomically make all pending changes visible to readers."""
        self._require_sole_writer()
        position = source_position or self.source_position
        self._state.update(
            version=self.version + 1, load=load, source_position=position
        )
        (self.folder / f"_state-{self.version % 2}.json").write_text(
            json.dumps(self._state)
        )
        self._committed = deepcopy(self._state)
        self._retire_own_folders()

    def _current_folders(self) -> set[str]:
        parts = [(name, part) for name in self.names() for part in self.parts(name)]
        return {
            folder for name, part in parts for folder in self.folders_of(name, part)
        }

    def _retire_own_folders(self) -> None:
        unreferenced_since = _written[self.folder.path]
        now = monotonic()
        for name in unreferenced_since.keys() - self._current_folders():
            unreferenced_since[name] = unreferenced_since[name] or now
            if now - unreferenced_since[name] > RETENTION_SECONDS:
                OwnFolder(self.spark, f"{self.folder.path}/{name}").discard()
                del unreferenced_since[name]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which are safe to delete when no reader or writer is active."""
        return sorted(
            set(self.folder.find("*/*/bucket=*/version=*")) - self._current_folders()
        )
