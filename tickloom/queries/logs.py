"""Queries for listing, validating and reading the raw CSV logs."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import catalog, log_lines
from tickloom.operators.catalog import IngestPolicy
from tickloom.plans import ingest
from tickloom.queries import inputs
from tickloom.queries.features import decimal_sql
from tickloom.sources import logs
from tickloom.sources.logs import TableLogSource
from tickloom.sources.tables import read_table


def session_catalog(
    spark: SparkSession,
    folder: str,
    policy: IngestPolicy = inputs.LISTING_INGEST_POLICY,
) -> DataFrame:
    """List the session logs in the log folder and flag those pending conversion."""
    lake_files_df = read_table(spark, folder, "lake_files")
    return catalog.conversion_backlog(
        TableLogSource(spark, folder).catalog(), lake_files_df, policy
    )


SESSION_CATALOG_SQL = r"""
SELECT file_name, name.kind, name.symbol_key, name.session, length, mtime,
       mtime <= TIMESTAMP '2025-03-09 10:30:00' AS idle,
       idle AND file_name NOT IN (SELECT source_file FROM lake_files) AS pending
FROM (SELECT *, regexp_extract(file_name,
                    '(?s)^mdlog__(.+)__(\d{8}_\d{6})__(ticks_simple|quotes|events)\.csv$',
                    ['symbol_key', 'session', 'kind']) AS name
      FROM log_files)
WHERE name.kind <> ''
"""


def _parse_timestamp_sql(string_expr: str) -> str:
    format_check = rf"regexp_full_match({string_expr}, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{{7}}Z')"
    return f"CASE WHEN {format_check} THEN try_cast(left({string_expr}, 26) AS TIMESTAMP) END"


# All session log lines with their unquoted fields, timestamp and rejection reason, if any.
VALIDATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT *, regexp_replace(line, '\r?\n$', '') AS body,
           regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS quoted,
           CASE kind WHEN 'ticks_simple' THEN 'utc_now,symbol,price,size,side'
                     WHEN 'quotes' THEN 'utc_now,symbol,quote_dump'
                     ELSE 'utc_now,event,details' END AS header
    FROM log_lines JOIN ({SESSION_CATALOG_SQL}) USING (file_name)),
unquoted AS (
    SELECT *, [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN quoted] AS fields
    FROM lines)
SELECT *, {_parse_timestamp_sql("fields[1]")} AS utc_now,
       CASE WHEN NOT ends_with(line, chr(10)) THEN 'torn'
            WHEN line_no = 0 THEN
                CASE WHEN body NOT IN (header, chr(65279) || header) THEN 'header' END
            WHEN array_to_string(quoted, ',') <> body
                 OR len(quoted) <> len(string_split(header, ',')) THEN 'fields'
            WHEN utc_now IS NULL THEN 'time' END AS reason
FROM unquoted
"""
_RECORDS_SQL = f"""
SELECT file_name AS source_file, line_no AS seq, * FROM ({VALIDATED_LINES_SQL})
WHERE reason IS NULL AND line_no > 0
"""


def bad_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the invalid lines that block conversion, with their rejection reasons."""
    quarantine_path = inputs.create_output_path(spark, "quarantine")
    return ingest.quarantine_bad_lines(TableLogSource(spark, folder), quarantine_path)


BAD_LOG_LINES_SQL = f"""
SELECT file_name, line_no, reason, line FROM ({VALIDATED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def read_ticks_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw tick logs as typed rows with their source file and line number."""
    return logs.read_ticks_csv(
        TableLogSource(spark, folder), inputs.create_output_path(spark, "quarantine")
    )


TICK_RECORDS_SQL = f"""
SELECT source_file, seq, utc_now, fields[2] AS symbol, {decimal_sql("fields[3]")} AS price,
       {decimal_sql("fields[4]")} AS size, fields[5] AS side
FROM ({_RECORDS_SQL}) WHERE kind = 'ticks_simple'
"""


def read_quotes_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw quote logs as typed rows, leaving ``quote_dump`` unparsed."""
    return logs.read_quotes_csv(
        TableLogSource(spark, folder), inputs.create_output_path(spark, "quarantine")
    )


QUOTE_RECORDS_SQL = f"""
SELECT source_file, seq, utc_now, fields[2] AS symbol, fields[3] AS quote_dump
FROM ({_RECORDS_SQL}) WHERE kind = 'quotes'
"""


def read_events_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw event logs as typed rows, with the symbol key and session from the file name."""
    return logs.read_events_csv(
        TableLogSource(spark, folder), inputs.create_output_path(spark, "quarantine")
    )


EVENT_RECORDS_SQL = f"""
SELECT source_file, seq, symbol_key, session, utc_now, fields[2] AS event, fields[3] AS details
FROM ({_RECORDS_SQL}) WHERE kind = 'events'
"""


def infer_log_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each log's column types from its first 1,000 records and count later mismatches."""
    log_source = TableLogSource(spark, folder)
    return log_lines.infer_log_types(
        log_lines.validate_lines(log_source.lines(log_source.catalog()))
    )


INFERRED_LOG_TYPES_SQL = rf"""
WITH cells AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 1000 AS early,
           unnest(string_split(header, ',')) AS column_name, unnest(fields) AS value
    FROM ({_RECORDS_SQL})),
fits AS (
    SELECT *, regexp_full_match(value, '[+-]?\d{{1,18}}') AS whole,
           regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS number,
           CASE WHEN value IS NOT NULL THEN {_parse_timestamp_sql("value")} IS NOT NULL END AS clock
    FROM cells)
SELECT file_name, column_name,
       CASE WHEN bool_and(whole) FILTER (early) THEN 'bigint'
            WHEN bool_and(number) FILTER (early) THEN 'double'
            WHEN bool_and(clock) FILTER (early) THEN 'timestamp' ELSE 'string' END AS inferred_type,
       CASE inferred_type WHEN 'bigint' THEN count(*) FILTER (NOT whole)
                          WHEN 'double' THEN count(*) FILTER (NOT number)
                          WHEN 'timestamp' THEN count(*) FILTER (NOT clock) ELSE 0 END AS misfits
FROM fits GROUP BY file_name, column_name
"""
