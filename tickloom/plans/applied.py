"""Checkpointing and change detection for incremental loads of log records.

For each log, day and symbol bucket, the ``applied_files`` table stores the record count, last
sequence number and checksum. Records above that high-water mark are new. If the remaining records
no longer match the count and checksum, the log was modified and that day must be rebuilt.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.clock import to_day
from tickloom.functions.columns import named
from tickloom.operators.frames import union_all
from tickloom.runtime import (
    BROADCAST_ROWS,
    ScratchTables,
    broadcast_if_small,
    create_local_dataframe,
)
from tickloom.schemas import LOG_KINDS
from tickloom.sources.periods import Part, PeriodTables

APPLIED_FILES = "applied_files"

# Input records keyed by table name.
RecordsByInput = dict[str, DataFrame]

_CHECKPOINT_KEY = ["input", "source_file", "day_part"]
_CHECKPOINT_SCHEMA = (
    "input string, source_file string, day_part string, "
    "records bigint, last_seq bigint, checksum bigint, load bigint"
)
_COLUMNS_BY_TABLE = {kind.table: kind.lake_columns for kind in LOG_KINDS}


def filter_by_source_logs(
    rows: DataFrame, logs: DataFrame, predicate: Column, scratch: ScratchTables
) -> DataFrame:
    """Return the rows whose source log matches ``predicate``.

    ``logs`` is a materialized table listing every source log in ``rows``. The smaller of the
    included and excluded sets of log names is broadcast. If both are too large, the rows are
    shuffled once and stored in ``scratch`` so that later reads do not repeat the shuffle.
    """
    predicate = predicate.eqNullSafe(True)
    num_included, num_excluded = logs.agg(
        count_if(predicate), count_if(~predicate)
    ).first()
    if not num_excluded:
        return rows
    log_filter, join_type = (
        (predicate, "left_semi")
        if num_included <= num_excluded
        else (~predicate, "left_anti")
    )
    log_names = logs.filter(log_filter).select(col("source_file").alias("_log"))
    join_condition = col("source_file").eqNullSafe(col("_log"))
    if min(num_included, num_excluded) <= BROADCAST_ROWS:
        return rows.join(broadcast(log_names), join_condition, join_type)
    return scratch.store(rows.join(log_names, join_condition, join_type))


def _collect_day_partitions(checkpoint: DataFrame) -> set[Part]:
    return {
        Part.named(name)
        for (name,) in checkpoint.select("day_part").distinct().collect()
    }


class ChangeSet(NamedTuple):
    """A load's new records, their checkpoint statistics, and the day partitions to rebuild."""

    fresh: RecordsByInput
    tally: DataFrame
    redone: set[Part]


class LogCheckpoint:
    def __init__(self, tables: PeriodTables):
        self._tables = tables
        self._is_empty = not tables.has(APPLIED_FILES)
        if self._is_empty and tables.last_load is not None:
            raise ValueError(
                f"{tables.folder.path} holds loads whose logs were not noted"
            )
        self._notes = (
            create_local_dataframe(tables.spark, _CHECKPOINT_SCHEMA)
            if self._is_empty
            else tables.read(APPLIED_FILES)
        )

    def day_part(self) -> Column:
        """Return a record's partition name (day and bucket) in the format used by :class:`Part`."""
        return concat_ws("/", to_day("utc_now"), self._tables.bucket())

    def _marked(
        self, input_name: str, rows: DataFrame, high_water_marks: DataFrame
    ) -> DataFrame:
        is_applied = (col("seq") <= col("last_seq")).eqNullSafe(True)
        keyed = rows.withColumns(
            {"input": lit(input_name), "day_part": self.day_part()}
        )
        return keyed.join(high_water_marks, _CHECKPOINT_KEY, "left").select(
            *rows.columns, is_applied.alias("is_known")
        )

    def _tally(self, input_name: str, rows: DataFrame) -> DataFrame:
        checksum = bit_xor(xxhash64(*_COLUMNS_BY_TABLE[input_name]))
        aggregates = {
            "records": F.count("*"),
            "last_seq": F.max("seq"),
            "checksum": checksum,
        }
        partition_cols = named(day=to_day("utc_now"), bucket=self._tables.bucket())
        return (
            rows.groupBy("source_file", *partition_cols)
            .agg(*named(**aggregates))
            .withColumns(
                {"input": lit(input_name), "day_part": concat_ws("/", "day", "bucket")}
            )
            .select(*_CHECKPOINT_KEY, *aggregates)
        )

    def adding(
        self, records: RecordsByInput, days_to_rebuild: Collection[Part] = ()
    ) -> ChangeSet:
        """Build a change set that treats all of ``records`` as new."""
        return ChangeSet(
            records,
            union_all(self._tally(*item) for item in records.items()),
            set(days_to_rebuild),
        )

    def compare(
        self, records: RecordsByInput, logs: DataFrame | None, scratch: ScratchTables
    ) -> ChangeSet:
        """Find new records, and partitions whose applied records were modified or deleted.

        ``logs`` lists additional logs that ``records`` is expected to cover. One aggregation over
        all records, without a row-level join, identifies unchanged and entirely new logs. Only the
        remaining logs are compared by sequence number.
        """
        full_load = self.adding(records)
        if self._is_empty:
            return full_load
        checkpoint = self._notes.select(
            *_CHECKPOINT_KEY, *named(noted=struct("records", "last_seq", "checksum"))
        )
        deltas = {
            "records": col("records") - zeroifnull("noted.records"),
            "checksum": col("checksum").bitwiseXOR(zeroifnull("noted.checksum")),
        }
        differs = (deltas["records"] != 0) | (deltas["checksum"] != 0)
        log_differs = F.max(differs).over(Window.partitionBy("source_file", "input"))
        current_stats = full_load.tally.join(
            checkpoint, _CHECKPOINT_KEY, "left"
        ).withColumn("log_differs", log_differs)
        current_stats = scratch.store(current_stats)

        new_records, stats_dfs = {}, [current_stats]
        for input_name, rows in records.items():
            stats = current_stats.filter(col("input") == input_name)
            new_records[input_name] = filter_by_source_logs(
                rows, stats, col("log_differs"), scratch
            )
            high_water_marks = stats.filter("log_differs AND noted IS NOT NULL").select(
                *_CHECKPOINT_KEY, "noted.last_seq"
            )
            if count := high_water_marks.count():
                flagged = self._marked(
                    input_name,
                    new_records[input_name],
                    broadcast_if_small(high_water_marks, count),
                )
                new_records[input_name] = flagged.filter("NOT is_known").drop(
                    "is_known"
                )
                stats_dfs.append(self._tally(input_name, flagged.filter("is_known")))

        checked_logs = union_all(
            df.select("source_file") for df in (current_stats, logs) if df is not None
        )
        expected = self._notes.join(checked_logs, "source_file", "left_semi")
        mismatched = expected.join(
            union_all(stats_dfs), [*_CHECKPOINT_KEY, "records", "checksum"], "left_anti"
        )
        delta_stats = (
            current_stats.filter(differs)
            .withColumns(deltas)
            .select(full_load.tally.columns)
        )
        return ChangeSet(new_records, delta_stats, _collect_day_partitions(mismatched))

    def days(self) -> set[Part]:
        """Return all partitions (day and bucket) that have applied records."""
        return _collect_day_partitions(self._notes)

    def require_logs(self, days: Collection[Part], logs: DataFrame) -> None:
        """Raise ``FileNotFoundError`` if any log applied to ``days`` is missing from ``logs``."""
        required = self._notes.filter(col("day_part").isin(*map(str, days)))
        if missing := required.join(logs, "source_file", "left_anti").first():
            raise FileNotFoundError(
                f"cannot redo {missing.day_part} without {missing.source_file}"
            )

    def note(self, load_id: int, changes: ChangeSet) -> None:
        """Merge a load's statistics into the checkpoint, replacing the entries of rebuilt days."""
        retained = self._notes.filter(
            ~col("day_part").isin([str(day) for day in changes.redone])
        )
        added = changes.tally.withColumn("load", lit(load_id))
        aggregates = named(
            records=F.sum("records"),
            last_seq=F.max("last_seq"),
            checksum=bit_xor("checksum"),
            load=F.max("load"),
        )
        self._tables.replace(
            APPLIED_FILES,
            union_all([retained, added]).groupBy(_CHECKPOINT_KEY).agg(*aggregates),
        )
