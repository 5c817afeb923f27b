"""Lake maintenance: audit, repair and compaction."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tickloom.functions.clock import to_day
from tickloom.functions.numbers import total
from tickloom.operators.catalog import (
    IngestPolicy,
    idle_files,
    parquet_row_counts,
    reconcile_counts,
    with_in_lake,
)
from tickloom.operators.frames import union_all
from tickloom.plans.ingest import audit_logs, convert_audited
from tickloom.runtime import ScratchTables, run_concurrently
from tickloom.schemas import LOG_KINDS, TAPE_ORDER, TICKS, LogKind
from tickloom.sources.lake import Lake
from tickloom.sources.logs import LogSource
from tickloom.sources.periods import PeriodTables


def audit_lake(logs: LogSource, lake: Lake) -> DataFrame:
    """Reconcile each ingested log's row count with its source CSV before that file is retired."""
    ingested_logs = with_in_lake(logs.listing(), lake.files()).filter("in_lake")
    lake_counts = parquet_row_counts(
        *(lake.records(kind, missing_ok=True) for kind in LOG_KINDS)
    )
    return reconcile_counts(lake.files(), logs.row_counts(ingested_logs), lake_counts)


def repair_lake(
    logs: LogSource, lake: Lake, policy: IngestPolicy, kind: LogKind = TICKS
) -> DataFrame:
    """Re-ingest the valid, idle logs whose row count in the lake differs from the source CSV.

    Only those logs are written; their new rows atomically replace the old ones.
    Returns each replaced ``source_file`` with its ``rows_before``.
    """
    with lake.begin_load() as load, ScratchTables() as scratch:
        idle_logs = idle_files(with_in_lake(logs.catalog(), lake.files()), policy)
        lake_counts = parquet_row_counts(lake.records(kind)).toDF(
            "file_name", "rows_before"
        )
        candidates = scratch.store(
            idle_logs.filter(col("in_lake") & (col("kind") == kind.name))
        )
        read_lines = logs.reader(candidates)
        mismatched = scratch.store(
            audit_logs(candidates, read_lines(candidates), logs)
            .join(lake_counts, "file_name", "left")
            .fillna(0, subset=["csv_rows", "rows_before"])
            .filter(col("csv_rows") != col("rows_before"))
            .withColumns({"retired": lit(False), "convert": lit(True)})
        )
        converted = convert_audited(
            mismatched, read_lines, logs, load, policy, kinds=[kind]
        )
        source_file = col("file_name").alias("source_file")
        replaced = mismatched.select(source_file, "rows_before").join(
            converted, "source_file", "left_semi"
        )
        load.write("replaced", replaced)
        load.publish()
    return load.read("replaced")


def repair_report(ticks: DataFrame, replaced: DataFrame) -> DataFrame:
    """Return each tick log's pre- and post-repair row counts, current volume and last timestamp."""
    return (
        ticks.groupBy("source_file")
        .agg(
            count("*").alias("rows_after"),
            total("size").alias("contracts_total"),
            F.max("utc_now").alias("last_utc"),
        )
        .join(replaced, "source_file", "left")
        .select(
            "source_file",
            col("rows_before").isNotNull().alias("replaced"),
            coalesce("rows_before", "rows_after").alias("rows_before"),
            "rows_after",
            "contracts_total",
            "last_utc",
        )
    )


def _compact_kind(
    lake: Lake, kind: LogKind, days: Sequence[date] | None, target: PeriodTables
) -> None:
    records = lake.records(kind, days, missing_ok=True)
    target_partitions = target.parts(kind.table, [str(day) for day in days or ()])
    # Range-partition on the full sort key for evenly sized files and data skipping by symbol.
    sort_columns = [*(["symbol"] if "symbol" in kind.columns else []), *TAPE_ORDER]
    clustered = records.repartitionByRange(to_day("utc_now"), *sort_columns)
    written = target.replace(
        kind.table, clustered, "utc_now", target_partitions, sort_columns
    )
    signed_rows = union_all(
        df.select("source_file", lit(sign).alias("sign"))
        for df, sign in ((records, 1), (written, -1))
    )
    mismatch = (
        signed_rows.groupBy("source_file")
        .agg(F.sum("sign").alias("rows"))
        .filter("rows != 0")
        .first()
    )
    if mismatch:
        raise RuntimeError(
            f"compaction changed the row count of {mismatch.source_file}"
        )


def compact_lake(lake: Lake, out: str, days: Sequence[date] | None = None) -> Lake:
    """Compact a lake, or selected days of it, into the lake ``out``, partitioned by kind and day.

    Nothing is published unless every log's row count is preserved. A rerun overwrites those days.
    """
    compacted = Lake(lake.spark, out)
    if compacted.folder.path == lake.folder.path:
        raise ValueError("a lake cannot be compacted into itself")
    target = compacted.daily_tables()
    run_concurrently(
        lake.spark,
        *(partial(_compact_kind, lake, kind, days, target) for kind in LOG_KINDS),
        partial(target.replace, "lake_files", lake.files()),
        partial(target.replace, "ledger", lake.ledger()),
    )
    target.commit()
    return compacted


def daily_inventory(lake: Lake) -> DataFrame:
    """Return row count, log count, time range and a checksum (sum of ``seq``) per kind and day."""
    records = union_all(
        lake.records(kind, missing_ok=True).select(
            lit(kind.name).alias("kind"), *TAPE_ORDER
        )
        for kind in LOG_KINDS
    )
    return records.groupBy("kind", to_day("utc_now").alias("day")).agg(
        count("*").alias("row_count"),
        count_distinct("source_file").alias("source_files"),
        F.min("utc_now").alias("first_utc"),
        F.max("utc_now").alias("last_utc"),
        F.sum("seq").alias("seq_sum"),
    )
