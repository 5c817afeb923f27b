"""Recorded session coverage: completeness, overlaps, deduplication and feed gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_replace,
    struct,
    when,
)

from tickloom.functions.clock import SECOND_MICROS, micros_between
from tickloom.functions.numbers import total
from tickloom.functions.trades import signed_volume
from tickloom.operators.bars import cumulative_delta
from tickloom.operators.frames import (
    preceding_rows_window,
    union_all,
    with_columns_no_pushdown,
)
from tickloom.operators.ranges import range_join
from tickloom.operators.slices import running_before
from tickloom.operators.ticks import minute_bucket
from tickloom.runtime import broadcast_if_small, materialize
from tickloom.schemas import LOG_KINDS, MINUTE_KEY, TAPE_ORDER

_LOG_SUFFIX_PATTERN = rf"__(?:{'|'.join(kind.name for kind in LOG_KINDS)})\.csv\z"


def session_audit(
    lake_files: DataFrame, events: DataFrame, ticks: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return one audit row per session found anywhere in the lake.

    A session is ``complete`` if it has all three logs, a start event, ticks and quotes.
    """

    def count_by_file(records: DataFrame, count_col: str) -> DataFrame:
        aggregates = count("*").alias(count_col), F.max("utc_now").alias("last_utc")
        return records.groupBy("source_file").agg(*aggregates)

    file_stats = [
        lake_files.select("source_file", lit(1).alias("files")),
        events.select("source_file", struct(*TAPE_ORDER, "event").alias("start")),
        count_by_file(ticks, "ticks_count"),
        count_by_file(quotes, "quotes_count"),
    ]
    has_records = (col("ticks_count") > 0) & (col("quotes_count") > 0)
    is_complete = (
        (col("files") == len(LOG_KINDS)) & col("started_at").isNotNull() & has_records
    )
    return (
        with_columns_no_pushdown(
            union_all(file_stats), is_log=col("source_file").rlike(_LOG_SUFFIX_PATTERN)
        )
        .filter("is_log")
        .groupBy(
            regexp_replace("source_file", _LOG_SUFFIX_PATTERN, "").alias("session_name")
        )
        .agg(
            total("files").alias("files"),
            F.min("start")["event"].alias("start_event"),
            F.min("start")["utc_now"].alias("started_at"),
            total("ticks_count").alias("ticks_count"),
            total("quotes_count").alias("quotes_count"),
            F.max("last_utc").alias("last_utc"),
        )
        .withColumn("complete", is_complete)
    )


def session_spans(ticks: DataFrame) -> DataFrame:
    """Return the first and last tick timestamps per symbol and log."""
    return ticks.groupBy("symbol", "source_file").agg(
        F.min("utc_now").alias("started_at"), F.max("utc_now").alias("ended_at")
    )


def session_overlaps(ticks: DataFrame) -> DataFrame:
    """Find pairs of logs that overlap in time for a symbol and may double-count its volume.

    Two spans overlap if and only if the later one starts within the earlier one, so the range join
    never pairs non-overlapping spans.
    """
    spans = session_spans(ticks)
    pairs = range_join(spans, spans, ["symbol"], "started_at", "started_at", "ended_at")
    earlier, later = col("range"), col("point")
    same_start = earlier["started_at"] == later["started_at"]
    overlap_end = least(earlier["ended_at"], later["ended_at"])
    return pairs.filter(
        ~same_start | (earlier["source_file"] < later["source_file"])
    ).select(
        "symbol",
        least(earlier["source_file"], later["source_file"]).alias("file_a"),
        greatest(earlier["source_file"], later["source_file"]).alias("file_b"),
        later["started_at"].alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        micros_between(later["started_at"], overlap_end).alias("overlap_micros"),
        (same_start | (later["ended_at"] <= earlier["ended_at"])).alias("contained"),
    )


def single_source_bars(ticks: DataFrame) -> DataFrame:
    """Compute per-minute volume and delta, deduplicating periods covered by multiple logs.

    Where logs overlap, the one that started first takes priority. All higher-priority logs have
    started by a log's first tick, so only their latest end time is needed.
    """
    spans = materialize(session_spans(ticks))
    priority_cols = ("started_at", "source_file")
    overlap_cutoffs = (
        running_before(
            spans, ["symbol"], priority_cols, F.max, covered_until=col("ended_at")
        )
        .filter(col("covered_until") >= col("started_at"))
        .select("symbol", "source_file", "covered_until")
    )
    is_covered = (col("utc_now") <= col("covered_until")).eqNullSafe(True)
    return cumulative_delta(
        minute_bucket(ticks)
        .join(
            broadcast_if_small(overlap_cutoffs, spans.count()),
            ["symbol", "source_file"],
            "left",
        )
        .groupBy(*MINUTE_KEY)
        .agg(
            count_if(is_covered).alias("dropped_count"),
            count_if(~is_covered).alias("trades_count"),
            total(when(~is_covered, col("size"))).alias("contracts_total"),
            total(when(~is_covered, signed_volume())).alias("delta_contracts"),
        )
    )


def feed_gaps(
    ticks: DataFrame, quotes: DataFrame, min_gap_seconds: float = 120
) -> DataFrame:
    """Find gaps longer than ``min_gap_seconds``; set ``within_session`` if one log spans the gap.

    A gap of a minute or more crosses a minute boundary, so only each minute's first and last
    timestamps are compared.
    """
    if min_gap_seconds < 60:
        raise ValueError("gaps shorter than a minute are not detected")
    records = union_all(
        df.select("symbol", "source_file", "utc_now") for df in (ticks, quotes)
    )
    preceding_window = preceding_rows_window(["symbol"], ["minute"])
    return (
        minute_bucket(records)
        .groupBy(*MINUTE_KEY, "source_file")
        .agg(F.min("utc_now").alias("first"), F.max("utc_now").alias("last"))
        .withColumn(
            "log_end", F.max("last").over(Window.partitionBy("symbol", "source_file"))
        )
        .groupBy(*MINUTE_KEY)
        .agg(
            F.min("first").alias("first"),
            *(F.max(c).alias(c) for c in ("last", "log_end")),
        )
        .select(
            "symbol",
            F.max("last").over(preceding_window).alias("gap_start"),
            col("first").alias("gap_end"),
            micros_between(F.max("last").over(preceding_window), "first").alias(
                "gap_micros"
            ),
            (F.max("log_end").over(preceding_window) >= col("first")).alias(
                "within_session"
            ),
        )
        .filter(col("gap_micros") > min_gap_seconds * SECOND_MICROS)
    )
