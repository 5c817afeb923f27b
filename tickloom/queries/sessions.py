"""Session and data quality audits of the lake."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import quality, sessions
from tickloom.queries import inputs
from tickloom.queries.features import PARSED_QUOTES_SQL, TAPE_SQL
from tickloom.sources.tables import read_table


def session_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each session in the lake logged its start event, ticks and quotes."""
    tables = ("lake_files", "session_events", "ticks", "quotes")
    return sessions.session_audit(*(read_table(spark, folder, name) for name in tables))


SESSION_AUDIT_SQL = r"""
WITH found AS (
    SELECT 'file' AS what, source_file FROM lake_files
    UNION ALL BY NAME SELECT 'event' AS what, source_file, utc_now, seq, event FROM session_events
    UNION ALL BY NAME SELECT 'tick' AS what, source_file, utc_now FROM ticks
    UNION ALL BY NAME SELECT 'quote' AS what, source_file, utc_now FROM quotes)
SELECT regexp_replace(source_file, '__(ticks_simple|quotes|events)\.csv$', '') AS session_name,
       count(*) FILTER (what = 'file') AS files,
       first(event ORDER BY utc_now, source_file, seq) FILTER (what = 'event') AS start_event,
       min(utc_now) FILTER (what = 'event') AS started_at,
       count(*) FILTER (what = 'tick') AS ticks_count,
       count(*) FILTER (what = 'quote') AS quotes_count,
       max(utc_now) FILTER (what IN ('tick', 'quote')) AS last_utc,
       files = 3 AND started_at IS NOT NULL AND ticks_count > 0 AND quotes_count > 0 AS complete
FROM found WHERE regexp_matches(source_file, '__(ticks_simple|quotes|events)\.csv$')
GROUP BY session_name
"""


def session_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of tick logs with overlapping time ranges for the same symbol."""
    return sessions.session_overlaps(inputs.ticks(spark, folder))


_SPANS_SQL = """
SELECT symbol, source_file, min(utc_now) AS starts, max(utc_now) AS ends FROM ticks GROUP BY ALL
"""
SESSION_OVERLAPS_SQL = f"""
WITH spans AS ({_SPANS_SQL})
SELECT a.symbol, a.source_file AS file_a, b.source_file AS file_b,
       greatest(a.starts, b.starts) AS overlap_start, least(a.ends, b.ends) AS overlap_end,
       epoch_us(overlap_end) - epoch_us(overlap_start) AS overlap_micros,
       (a.starts <= b.starts AND b.ends <= a.ends) OR (b.starts <= a.starts AND a.ends <= b.ends)
           AS contained
FROM spans a JOIN spans b
  ON a.symbol = b.symbol AND a.source_file < b.source_file
 AND a.starts <= b.ends AND b.starts <= a.ends
"""


def single_source_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume and cumulative delta without double counting overlapping sessions."""
    return sessions.single_source_bars(inputs.ticks(spark, folder))


SINGLE_SOURCE_BARS_SQL = f"""
WITH spans AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY starts, source_file) AS rank
    FROM ({_SPANS_SQL})),
judged AS (
    SELECT t.*, EXISTS (SELECT 1 FROM spans s
                        WHERE s.symbol = t.symbol AND s.rank < own.rank
                          AND t.utc_now BETWEEN s.starts AND s.ends) AS dropped
    FROM ({TAPE_SQL}) t JOIN spans own USING (symbol, source_file))
SELECT *, sum(delta_contracts) OVER (PARTITION BY symbol ORDER BY minute) AS cvd_contracts
FROM (SELECT symbol, minute, count(*) FILTER (dropped) AS dropped_count,
             count(*) FILTER (NOT dropped) AS trades_count,
             coalesce(sum(vol) FILTER (NOT dropped), 0) AS contracts_total,
             coalesce(sum(buy - sell) FILTER (NOT dropped), 0) AS delta_contracts
      FROM judged GROUP BY ALL)
"""


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each symbol's feed, both within and between sessions."""
    return sessions.feed_gaps(inputs.ticks(spark, folder), inputs.quotes(spark, folder))


FEED_GAPS_SQL = """
WITH heard AS (
    SELECT symbol, source_file, utc_now FROM ticks
    UNION ALL SELECT symbol, source_file, utc_now FROM quotes),
spans AS (
    SELECT symbol, min(utc_now) AS starts, max(utc_now) AS ends FROM heard
    GROUP BY symbol, source_file),
gaps AS (
    SELECT symbol, lag(utc_now) OVER (PARTITION BY symbol ORDER BY utc_now) AS gap_start,
           utc_now AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_micros
    FROM heard QUALIFY gap_micros > 120000000)
SELECT *, EXISTS (SELECT 1 FROM spans s WHERE s.symbol = g.symbol AND s.starts <= g.gap_start
                                          AND s.ends >= g.gap_end) AS within_session
FROM gaps g
"""


def data_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count incomplete, duplicate, out-of-order and unparseable records per symbol and day."""
    return quality.data_quality_daily(
        inputs.ticks(spark, folder), inputs.quotes(spark, folder)
    )


DATA_QUALITY_SQL = f"""
WITH traded AS (
    SELECT symbol, utc_now::DATE AS day, count(*) AS ticks_count,
           count(*) - count(price) AS missing_price, count(*) - count(size) AS missing_size,
           count(*) FILTER (side NOT IN ('BUY', 'SELL')) AS unknown_side,
           count(*) - count(DISTINCT (utc_now, price, size, side)) AS repeated_ticks,
           count(*) FILTER (utc_now < before) AS clock_reversals
    FROM (SELECT *, lag(utc_now) OVER (PARTITION BY source_file ORDER BY seq) AS before FROM ticks)
    GROUP BY ALL),
quoted AS (
    SELECT symbol, utc_now::DATE AS day, count(*) AS quotes_count,
           count(*) FILTER (bid IS NULL OR bid_size IS NULL OR ask IS NULL OR ask_size IS NULL)
               AS unreadable_quotes,
           count(*) FILTER (ask < bid) AS crossed_quotes,
           count(*) FILTER (bid_size = 0 AND ask_size = 0) AS zero_depth_quotes
    FROM ({PARSED_QUOTES_SQL}) GROUP BY ALL)
SELECT symbol, day, coalesce(COLUMNS(* EXCLUDE (symbol, day)), 0)
FROM (SELECT * FROM traded FULL JOIN quoted USING (symbol, day))
"""
