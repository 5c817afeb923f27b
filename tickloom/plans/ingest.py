"""Ingest idle CSV logs into the lake.

A run validates the lines of the eligible logs, stages the valid logs, verifies their row counts and
modification times, and publishes the rows and the ledger together. Each log is ingested atomically,
and a log that fails is retried on the next run. Source logs are never moved or deleted: the ledger
records which are ``archivable``.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, zeroifnull

from tickloom.functions.clock import utc_literal
from tickloom.functions.columns import named
from tickloom.operators.catalog import (
    VERIFIED_STATUSES,
    IngestPolicy,
    changed_files,
    idle_files,
    ingest_status,
    ingest_summary,
    parquet_row_counts,
    with_in_lake,
)
from tickloom.operators.frames import union_all
from tickloom.operators.log_lines import validate_lines, line_audit, typed_records
from tickloom.runtime import ScratchTables, materialize, run_concurrently
from tickloom.schemas import LOG_KINDS, LogKind
from tickloom.sources.exports import CODEC, export_parquet
from tickloom.sources.lake import Lake, Load
from tickloom.sources.logs import LineReader, LogSource


def _build_catalog_with_history(logs: LogSource, lake: Lake) -> DataFrame:
    """Return the catalog joined with each log's ingestion history.

    A log is ``retired`` once it is in the lake, unless it was only kept or deferred. Such a log is
    not read again, but stays pending until a run is allowed to archive it.
    """
    pending_archive = (
        lake.ledger()
        .filter(col("status").isin(*VERIFIED_STATUSES))
        .groupBy("file_name")
        .agg(
            F.max(struct("as_of", "mtime", "csv_rows")).alias("verified"),
            bool_or(col("status") == "archivable").alias("archived"),
        )
        .filter(~col("archived"))
        .drop("archived")
    )
    return (
        with_in_lake(logs.catalog(), lake.files())
        .join(pending_archive, "file_name", "left")
        .withColumn("retired", col("in_lake") & col("verified").isNull())
    )


def audit_logs(catalog: DataFrame, lines: DataFrame, logs: LogSource) -> DataFrame:
    """Add the audit columns that determine each log's ingest status to a catalog.

    ``csv_rows``, ``has_header`` and ``counts_match`` (false if any line is invalid) are derived
    from the lines. ``mtime_after`` and ``changed`` come from a second file listing.
    """
    audit = catalog.join(line_audit(validate_lines(lines)), "file_name", "left")
    checks = {
        "has_header": col("has_header").eqNullSafe(True),
        "counts_match": col("bad_lines").eqNullSafe(0),
    }
    return changed_files(audit.withColumns(checks), logs.relisting())


def _audit_due_logs(
    logs: LogSource, lake: Lake, policy: IngestPolicy, scratch: ScratchTables
) -> tuple[DataFrame, LineReader]:
    """Return the full catalog's audit and a reader for the eligible logs. No others are read."""
    catalog = scratch.store(_build_catalog_with_history(logs, lake))
    eligible_logs = idle_files(catalog, policy).filter(~col("in_lake"))
    read_lines = logs.reader(eligible_logs)
    is_verified = col("verified").isNotNull()
    audit = audit_logs(catalog, read_lines(eligible_logs), logs).withColumns(
        {
            "convert": ~col("in_lake"),
            "csv_rows": coalesce("csv_rows", "verified.csv_rows", lit(0)),
            "has_header": is_verified | col("has_header"),
            "counts_match": is_verified | col("counts_match"),
            "changed": col("changed")
            | (is_verified & (col("mtime") != col("verified.mtime"))),
        }
    )
    return audit, read_lines


def _verify_staged_logs(
    audit: DataFrame, staged_dfs: Sequence[DataFrame], logs: LogSource
) -> DataFrame:
    """Update the audit with row count and file change checks after writing the ``staged`` logs."""
    row_counts = parquet_row_counts(*staged_dfs).withColumnRenamed(
        "source_file", "file_name"
    )
    previous_audit = audit.drop("mtime_after", "lake_rows").withColumnRenamed(
        "changed", "had_changed"
    )
    is_complete = ~col("staged") | (zeroifnull("lake_rows") == col("csv_rows"))
    return (
        changed_files(previous_audit, logs.relisting())
        .join(row_counts, "file_name", "left")
        .withColumn("changed", col("changed") | col("had_changed"))
        .withColumn("counts_match", col("counts_match") & is_complete)
        .drop("had_changed")
    )


def _write_ledger(load: Load, audit: DataFrame, policy: IngestPolicy) -> None:
    as_of = utc_literal(policy.as_of)
    statuses = ingest_status(audit, policy)
    ledger = statuses.withColumns(
        {"published_rows": zeroifnull("lake_rows"), "as_of": as_of}
    )
    ledger_columns = (
        "file_name",
        "kind",
        "status",
        "csv_rows",
        "published_rows",
        "mtime",
        "as_of",
    )
    lake_file_columns = named(source_file=col("file_name"), converted_at=as_of)
    run_concurrently(
        audit.sparkSession,
        partial(load.write, "ledger", ledger.select(*ledger_columns)),
        partial(load.write, "totals", ingest_summary(statuses)),
        partial(
            load.write, "lake_files", audit.filter("staged").select(*lake_file_columns)
        ),
    )


def convert_audited(
    audit: DataFrame,
    read_lines: LineReader,
    logs: LogSource,
    load: Load,
    policy: IngestPolicy,
    compression: str = CODEC,
    kinds: Sequence[LogKind] = LOG_KINDS,
) -> DataFrame:
    """Write the valid logs flagged ``convert`` to a load, with a ledger of all audited logs.

    A log that fails post-write verification is removed from the load. Returns the
    ``lake_files`` rows of the converted logs.
    """
    should_convert = col("convert") & policy.status.isin(*VERIFIED_STATUSES)

    def stage_records(kind: LogKind) -> DataFrame:
        lines = read_lines(audit.filter(should_convert & (col("kind") == kind.name)))
        return load.write(kind.table, typed_records(lines, kind), compression)

    staged_dfs = run_concurrently(
        logs.spark, *(partial(stage_records, kind) for kind in kinds)
    )
    with ScratchTables() as scratch:
        while True:
            audit = scratch.store(
                _verify_staged_logs(
                    audit.withColumn("staged", should_convert), staged_dfs, logs
                )
            )
            failed_logs = audit.filter(col("staged") & ~should_convert).selectExpr(
                "file_name AS source_file"
            )
            if failed_logs.isEmpty():
                _write_ledger(load, audit, policy)
                return load.read("lake_files")
            staged_dfs = [
                load.withdraw(kind.table, failed_logs, compression) for kind in kinds
            ]


def stage_ingest(
    logs: LogSource, lake: Lake, policy: IngestPolicy, compression: str = CODEC
) -> Load:
    """Stage an ingestion run without publishing it."""
    with lake.begin_load() as load, ScratchTables() as scratch:
        audit, read_lines = _audit_due_logs(logs, lake, policy, scratch)
        convert_audited(
            scratch.store(audit), read_lines, logs, load, policy, compression
        )
    return load


def ingest_logs(
    logs: LogSource, lake: Lake, policy: IngestPolicy, compression: str = CODEC
) -> Load:
    """Stage and publish an ingestion run. The returned load holds its ``ledger`` and ``totals``."""
    with stage_ingest(logs, lake, policy, compression) as load:
        load.publish()
    return load


def _materialize_audit(logs: LogSource, lake: Lake, policy: IngestPolicy) -> DataFrame:
    with ScratchTables() as scratch:
        return materialize(_audit_due_logs(logs, lake, policy, scratch)[0])


def dry_run(logs: LogSource, lake: Lake, policy: IngestPolicy) -> DataFrame:
    """Return the status that each log would have in a run, without writing to the lake."""
    audit = _materialize_audit(logs, lake, policy)
    return ingest_status(audit, policy).select(
        "file_name", "kind", "status", "csv_rows"
    )


def preview_ingest(
    logs: LogSource, lake: Lake, policies: Mapping[str, IngestPolicy]
) -> DataFrame:
    """Return the totals that a run would produce under each named policy, reading the logs once."""
    broadest_policy = max(policies.values(), key=lambda policy: policy.idle_since)
    audit = _materialize_audit(logs, lake, broadest_policy)
    return union_all(
        ingest_summary(ingest_status(audit, policy)).select(
            lit(name).alias("policy"), "*"
        )
        for name, policy in policies.items()
    )


def quarantine_bad_lines(logs: LogSource, out: str) -> DataFrame:
    """Write every line that blocks a conversion, with the reason, and return the stored table."""
    return export_parquet(logs.bad_lines(), out)


def compact_to_parquet(logs: LogSource, out: str, compression: str = CODEC) -> Lake:
    """Copy the valid records of every log, idle or not, into a separate lake.

    This writes no ledger and accepts corrupt logs, which is useful for inspecting today's data or
    for data recovery. Rejected lines are written to ``quarantine/<table>.parquet`` under ``out``.
    """

    def convert(kind: LogKind) -> None:
        records = logs.records(
            kind, quarantine=f"{out}/quarantine/{kind.table}.parquet"
        )
        export_parquet(records, f"{out}/{kind.table}.parquet", compression)

    run_concurrently(logs.spark, *(partial(convert, kind) for kind in LOG_KINDS))
    return Lake(logs.spark, out)
