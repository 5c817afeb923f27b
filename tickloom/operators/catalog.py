"""Log file catalog: discovery, conversion backlog and ingest status."""

import calendar
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from tickloom.functions.clock import to_utc, utc_literal
from tickloom.functions.columns import named
from tickloom.functions.numbers import total
from tickloom.functions.text import parse_log_name, log_name_pattern
from tickloom.operators.frames import union_all
from tickloom.schemas import DEFAULT_PREFIX

IDLE_MINUTES = 90

# Statuses of a log whose records are verified and in the lake.
VERIFIED_STATUSES = ("archivable", "kept", "deferred")


@dataclass(frozen=True)
class IngestPolicy:
    """The run time of a conversion, in UTC, and the rules for archiving converted logs."""

    as_of: datetime
    idle_minutes: float = IDLE_MINUTES
    keep_csv: bool = False
    sunday_only: bool = True

    @property
    def idle_since(self) -> datetime:
        return to_utc(self.as_of) - timedelta(minutes=self.idle_minutes)

    @property
    def is_idle(self) -> Column:
        """Whether a listed file has been unmodified long enough to be considered complete."""
        return col("mtime") <= utc_literal(self.idle_since)

    @property
    def verified_status(self) -> str:
        if self.keep_csv:
            return "kept"
        is_sunday = to_utc(self.as_of).weekday() == calendar.SUNDAY
        return "archivable" if is_sunday or not self.sunday_only else "deferred"

    @property
    def status(self) -> Column:
        """The status of an audited log, determined by the first matching condition."""
        is_unreadable = col("mtime_after").isNull() | ~col("has_header")
        return (
            when(~self.is_idle, "active")
            .when(col("retired"), "already_converted")
            .when(is_unreadable, "error")
            .when(col("changed"), "changed")
            .when(~col("counts_match"), "count_mismatch")
            .otherwise(self.verified_status)
        )


def session_catalog(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Filter a file listing to session logs and parse their kind, symbol key and session."""
    return listing.filter(col("file_name").rlike(log_name_pattern(prefix))).select(
        "file_name", *named(**parse_log_name("file_name", prefix)), "length", "mtime"
    )


def idle_files(catalog: DataFrame, policy: IngestPolicy) -> DataFrame:
    """Return the logs considered complete. The idle threshold is inclusive."""
    return catalog.filter(policy.is_idle)


def with_in_lake(catalog: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Add ``in_lake``: whether the log has a converted copy."""
    converted = lake_files.select(
        *named(file_name=col("source_file"), in_lake=lit(True))
    )
    return catalog.join(converted, "file_name", "left").fillna(
        False, subset=["in_lake"]
    )


def pending_files(catalog: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Return the logs that have not been converted yet."""
    return catalog.join(lake_files, col("file_name") == col("source_file"), "left_anti")


def conversion_backlog(
    catalog: DataFrame, lake_files: DataFrame, policy: IngestPolicy
) -> DataFrame:
    """Add the ``idle`` and ``pending`` (idle but not yet converted) flags to the catalog."""
    flags = {"idle": policy.is_idle, "pending": policy.is_idle & ~col("in_lake")}
    return with_in_lake(catalog, lake_files).withColumns(flags).drop("in_lake")


def changed_files(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two listings, adding ``mtime_after`` (null for a missing file) and ``changed``."""
    mtimes_after = after.select("file_name", col("mtime").alias("mtime_after"))
    is_changed = ~col("mtime").eqNullSafe(col("mtime_after"))
    return before.join(mtimes_after, "file_name", "left").withColumn(
        "changed", is_changed
    )


def parquet_row_counts(*tables: DataFrame) -> DataFrame:
    """Count rows per source file across all the given tables."""
    source_files = union_all(table.select("source_file") for table in tables)
    return source_files.groupBy("source_file").agg(count("*").alias("lake_rows"))


def reconcile_counts(
    lake_files: DataFrame, csv_counts: DataFrame, parquet_counts: DataFrame
) -> DataFrame:
    """Reconcile lake and CSV row counts per converted log: ``ok``, ``mismatch`` or ``no_log``."""
    csv_rows = col("csv_rows")
    lake_rows = zeroifnull("lake_rows")
    verdict = when(csv_rows.isNull(), "no_log").when(csv_rows == lake_rows, "ok")
    return (
        lake_files.join(parquet_counts, "source_file", "left")
        .join(
            csv_counts.withColumnRenamed("file_name", "source_file"),
            "source_file",
            "left",
        )
        .select(
            "source_file",
            lake_rows.alias("lake_rows"),
            "csv_rows",
            verdict.otherwise("mismatch").alias("verdict"),
        )
    )


def ingest_status(audit: DataFrame, policy: IngestPolicy) -> DataFrame:
    """Add each log's ``status``, and set ``csv_rows`` to null for logs that need not be read."""
    needs_read = ~col("status").isin("active", "already_converted")
    with_status = audit.withColumn("status", policy.status)
    return with_status.withColumn("csv_rows", when(needs_read, col("csv_rows")))


def ingest_summary(statuses: DataFrame) -> DataFrame:
    """Aggregate the result of ``ingest_status`` into run totals.

    Only an archivable log counts as converted, and only an error as failed. A log that an earlier
    run kept or deferred is already in the lake, so it does not count as published again.
    """
    status = col("status")
    converted = count_if(status == "archivable")
    failed = count_if(status == "error")
    is_published = status.isin(*VERIFIED_STATUSES) & col("convert")
    return statuses.agg(
        *named(
            converted=converted,
            skipped=count("*") - converted - failed,
            failed=failed,
            published_files=count_if(is_published),
            published_rows=total(when(is_published, col("csv_rows"))),
            exit_code=when(failed > 0, 2).otherwise(0).cast("bigint"),
        )
    )
