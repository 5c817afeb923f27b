"""Queries for log ingestion and lake maintenance. The input tables are never modified."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from tickloom.operators.catalog import IngestPolicy, parquet_row_counts
from tickloom.plans import end_to_end, ingest, maintenance
from tickloom.queries import inputs
from tickloom.queries.inputs import LISTING_INGEST_POLICY
from tickloom.queries.logs import (
    VALIDATED_LINES_SQL,
    QUOTE_RECORDS_SQL,
    SESSION_CATALOG_SQL,
    TICK_RECORDS_SQL,
)
from tickloom.queries.reports import MARKET_REPORT_BY_SYMBOL_SQL
from tickloom.schemas import LOG_KINDS, TICKS
from tickloom.sources.lake import Lake
from tickloom.sources.logs import TableLogSource

_SUNDAY_MORNING = "2025-03-09 06:00"
_SUNDAY = "2025-03-09 12:00"
_MONDAY = "2025-03-10 12:00"


def outcomes_sql(
    as_of: str, verified_status: str = "archivable", known: str = "true"
) -> str:
    """Build SQL for each log's outcome in an ingest run at ``as_of``.

    ``known`` is a SQL boolean that controls whether already converted files are skipped.
    """
    return f"""
SELECT file_name, kind,
       CASE WHEN c.mtime > TIMESTAMP '{as_of}:00' - INTERVAL 90 MINUTE THEN 'active'
            WHEN {known} AND converted_at IS NOT NULL THEN 'already_converted'
            WHEN mtime_after IS NULL OR has_header IS NOT TRUE THEN 'error'
            WHEN mtime_after <> c.mtime THEN 'changed'
            WHEN bad > 0 THEN 'count_mismatch' ELSE '{verified_status}' END AS status,
       CASE WHEN status NOT IN ('active', 'already_converted')
            THEN greatest(coalesce(finished, 0) - 1, 0) END AS csv_rows,
       CASE WHEN status = '{verified_status}' THEN csv_rows ELSE 0 END AS published_rows
FROM ({SESSION_CATALOG_SQL}) c JOIN log_files USING (file_name)
LEFT JOIN (SELECT file_name, count(*) FILTER (ends_with(line, chr(10))) AS finished,
                  bool_or(line_no = 0 AND reason IS NULL) AS has_header, count(reason) AS bad
           FROM ({VALIDATED_LINES_SQL}) GROUP BY file_name) USING (file_name)
LEFT JOIN lake_files ON source_file = file_name
"""


def ingest_logs(
    spark: SparkSession, folder: str, policy: IngestPolicy = LISTING_INGEST_POLICY
) -> DataFrame:
    """Ingest idle logs into the lake and return each file's outcome from the ledger."""
    lake = inputs.create_scratch_lake(spark, folder)
    load = ingest.ingest_logs(TableLogSource(spark, folder), lake, policy)
    return load.read("ledger").drop("mtime", "as_of")


INGEST_OUTCOMES_SQL = outcomes_sql(_SUNDAY)


def ingest_resume(
    spark: SparkSession,
    folder: str,
    first: IngestPolicy = IngestPolicy(
        LISTING_INGEST_POLICY.as_of - timedelta(hours=6)
    ),
    second: IngestPolicy = IngestPolicy(
        LISTING_INGEST_POLICY.as_of + timedelta(days=1)
    ),
) -> DataFrame:
    """Simulate failure recovery across two scheduled ingest runs.

    The first run is interrupted after staging its files, then retried. Return each log's
    status in both runs and the number of rows published to the lake.
    """
    log_source = TableLogSource(spark, folder)
    lake = inputs.create_scratch_lake(spark, folder)
    ingest.stage_ingest(log_source, lake, first)
    first_run_df, second_run_df = (
        ingest.ingest_logs(log_source, lake, policy)
        .read("ledger")
        .select("file_name", "status")
        for policy in (first, second)
    )
    lake_without_base = Lake(spark, lake.folder.path)
    published_counts_df = parquet_row_counts(
        *(lake_without_base.records(kind) for kind in LOG_KINDS)
    )
    return (
        first_run_df.toDF("file_name", "first_status")
        .join(second_run_df.toDF("file_name", "second_status"), "file_name")
        .join(
            published_counts_df.toDF("file_name", "published_rows"), "file_name", "left"
        )
        .withColumn("published_rows", zeroifnull("published_rows"))
    )


RESUMED_OUTCOMES_SQL = f"""
SELECT file_name, a.status AS first_status,
       CASE WHEN a.status = 'archivable' THEN 'already_converted' ELSE b.status END
           AS second_status,
       greatest(a.published_rows, b.published_rows) AS published_rows
FROM ({outcomes_sql(_SUNDAY_MORNING)}) a JOIN ({outcomes_sql(_MONDAY, "deferred")}) b
     USING (file_name)
"""


def ingest_summary(
    spark: SparkSession, folder: str, sunday: IngestPolicy = LISTING_INGEST_POLICY
) -> DataFrame:
    """Return dry-run ingest totals under each retention policy."""
    monday = replace(sunday, as_of=sunday.as_of + timedelta(days=1))
    policies = {
        "sunday": sunday,
        "keep": replace(sunday, keep_csv=True),
        "weekday": monday,
        "any_day": replace(monday, sunday_only=False),
    }
    return ingest.preview_ingest(
        TableLogSource(spark, folder), Lake(spark, folder), policies
    )


INGEST_TOTALS_SQL = "UNION ALL".join(
    f"""
SELECT '{policy_name}' AS policy, count(*) FILTER (status = 'archivable') AS converted,
       count(*) FILTER (status NOT IN ('archivable', 'error')) AS skipped,
       count(*) FILTER (status = 'error') AS failed,
       count(*) FILTER (status = '{verified_status}') AS published_files,
       coalesce(sum(published_rows), 0)::BIGINT AS published_rows,
       CASE WHEN failed > 0 THEN 2 ELSE 0 END::BIGINT AS exit_code
FROM ({outcomes_sql(as_of, verified_status)})
"""
    for policy_name, as_of, verified_status in (
        ("sunday", _SUNDAY, "archivable"),
        ("keep", _SUNDAY, "kept"),
        ("weekday", _MONDAY, "deferred"),
        ("any_day", _MONDAY, "archivable"),
    )
)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each converted file's row count against its source CSV log."""
    return maintenance.audit_lake(TableLogSource(spark, folder), Lake(spark, folder))


# All records in the lake, tagged with their log kind.
LAKE_RECORDS_SQL = """
SELECT 'ticks_simple' AS kind, utc_now, source_file, seq FROM ticks
UNION ALL SELECT 'quotes', utc_now, source_file, seq FROM quotes
UNION ALL SELECT 'events', utc_now, source_file, seq FROM session_events
"""
PARQUET_ROW_COUNTS_SQL = f"""
SELECT source_file, count(*) AS lake_rows FROM ({LAKE_RECORDS_SQL}) GROUP BY source_file
"""
CSV_ROW_COUNTS_SQL = """
SELECT file_name, greatest(count(*) FILTER (ends_with(line, chr(10))) - 1, 0) AS csv_rows
FROM log_files LEFT JOIN log_lines USING (file_name) GROUP BY file_name
"""
RECONCILED_COUNTS_SQL = f"""
SELECT source_file, coalesce(p.lake_rows, 0) AS lake_rows, csv_rows,
       CASE WHEN csv_rows IS NULL THEN 'no_log' WHEN csv_rows = coalesce(p.lake_rows, 0) THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM lake_files LEFT JOIN ({PARQUET_ROW_COUNTS_SQL}) p USING (source_file)
LEFT JOIN ({CSV_ROW_COUNTS_SQL}) ON file_name = source_file
"""


def lake_repair(
    spark: SparkSession, folder: str, policy: IngestPolicy = LISTING_INGEST_POLICY
) -> DataFrame:
    """Re-ingest tick logs that grew after conversion, replacing their stale copies in the lake."""
    lake = inputs.create_scratch_lake(spark, folder)
    replaced_files = maintenance.repair_lake(
        TableLogSource(spark, folder), lake, policy
    )
    return maintenance.repair_report(lake.records(TICKS), replaced_files)


REPAIRED_LAKE_SQL = f"""
WITH before AS (SELECT source_file, count(*) AS n FROM ticks GROUP BY source_file),
stale AS (
    SELECT file_name FROM ({outcomes_sql(_SUNDAY, known="false")})
    LEFT JOIN before ON source_file = file_name
    WHERE kind = 'ticks_simple' AND status = 'archivable' AND csv_rows <> coalesce(n, 0)
      AND file_name IN (SELECT source_file FROM lake_files)),
repaired AS (
    SELECT *, false AS replaced FROM ticks WHERE source_file NOT IN (FROM stale)
    UNION ALL BY NAME
    SELECT *, true AS replaced FROM ({TICK_RECORDS_SQL}) WHERE source_file IN (FROM stale))
SELECT source_file, replaced, coalesce(n, 0) AS rows_before, count(*) AS rows_after,
       coalesce(sum(size), 0) AS contracts_total, max(utc_now) AS last_utc
FROM repaired LEFT JOIN before USING (source_file) GROUP BY ALL
"""


def lake_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the lake into daily partitions per log kind and return statistics for each."""
    compacted_lake = maintenance.compact_lake(
        Lake(spark, folder), inputs.create_output_path(spark, "lake")
    )
    return maintenance.daily_inventory(compacted_lake)


DAILY_INVENTORY_SQL = f"""
SELECT kind, utc_now::DATE AS day, count(*) AS row_count,
       count(DISTINCT source_file) AS source_files, min(utc_now) AS first_utc,
       max(utc_now) AS last_utc, sum(seq)::BIGINT AS seq_sum
FROM ({LAKE_RECORDS_SQL}) GROUP BY ALL
"""


def logs_to_reports(
    spark: SparkSession, folder: str, policy: IngestPolicy = LISTING_INGEST_POLICY
) -> DataFrame:
    """Run the full pipeline from new logs to reports and return diagnostics per symbol."""
    log_source = TableLogSource(spark, folder)
    lake = inputs.create_scratch_lake(spark, folder)
    output_path = inputs.create_output_path(spark, "analysis")
    analysis = end_to_end.logs_to_reports(
        log_source, lake, output_path, policy, by=["symbol"]
    )
    return analysis.market_report["diagnostics"]


DIAGNOSTICS_AFTER_INGEST_SQL = f"""
WITH published AS (SELECT file_name FROM ({INGEST_OUTCOMES_SQL}) WHERE status = 'archivable'),
all_ticks AS (
    FROM ticks UNION ALL BY NAME
    FROM ({TICK_RECORDS_SQL}) WHERE symbol IS NOT NULL AND source_file IN (FROM published)),
all_quotes AS (
    FROM quotes UNION ALL BY NAME
    FROM ({QUOTE_RECORDS_SQL}) WHERE symbol IS NOT NULL AND source_file IN (FROM published))
SELECT * FROM (WITH ticks AS (FROM all_ticks), quotes AS (FROM all_quotes)
               {MARKET_REPORT_BY_SYMBOL_SQL})
"""
