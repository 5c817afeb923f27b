"""Benchmark decontamination: detect and remove overlap between training text and test items.

The hashes of the benchmark's word windows (n-grams) are broadcast, and every document window is
looked up during the text scan. Hash matches are then verified word by word, so a hash collision
cannot cause a false positive. Everything runs as Spark expressions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tickloom.llm.documents import (
    doc_key,
    to_keyed_rows,
    lower_ascii,
    null_to_empty,
    unpack_with_text,
    without,
)
from tickloom.llm.spans import total_span_length, merged, outside, span
from tickloom.runtime import ScratchTables, materialize

WINDOW_WORDS = 10
BROADCAST_BYTES = 128 << 20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Estimated broadcast table overhead per row and per word, excluding the word's characters.
_ROW_BYTES, _WORD_BYTES = 48, 16


def _extract_words() -> Column:
    lowered = lower_ascii(null_to_empty("text"))
    return regexp_extract_all(lowered, lit(f"[^{_SEPARATORS}]+"), 0).alias("words")


def _explode_window_starts(length: int) -> Column:
    """Explode to one row per start offset where ``length`` words fit, always including 0."""
    last_start = greatest(size("words") - length, lit(0))
    return explode_outer(sequence(lit(0), last_start)).alias("start")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    return (
        benchmark.select("item_id", _extract_words())
        .select("*", _explode_window_starts(window_words))
        .select(
            "item_id", F.slice("words", col("start") + 1, window_words).alias("window")
        )
        .filter(size("window") > 0)
        .distinct()
        .withColumn("hash", xxhash64("window"))
    )


def _document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    window = F.slice("words", col("start") + 1, col("length"))
    return (
        docs.select(doc_key(), _extract_words())
        .select("*", _explode_window_starts(min(lengths)))
        .select("*", explode(lit(lengths)).alias("length"))
        .select(
            "doc_key", "start", size("words").alias("n_words"), window.alias("window")
        )
        .withColumn("hash", xxhash64("window"))
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Returns ``doc_key``, ``doc_id``, ``n_words``, the matched words as ``spans``, their count
    ``n_hit``, and the sorted matching ``item_ids``. The hash set and the windows are each
    broadcast only up to ``broadcast_bytes``; beyond that they fall back to a shuffle join.

    Null or empty text has no words in either input, and text is never truncated. An item without
    an id still matches but is omitted from ``item_ids``. Duplicate rows are reported once;
    distinct texts with the same or a null ``doc_id`` are reported separately. An empty benchmark
    matches nothing. Other columns are ignored.
    """
    with ScratchTables() as scratch:
        windows = scratch.store(_benchmark_windows(benchmark, window_words))
        n_windows, text_bytes, lengths = windows.agg(
            count("*"),
            F.sum(
                octet_length(array_join("window", "")) + size("window") * _WORD_BYTES
            ),
            collect_set(size("window")),
        ).first()

        hashes = windows.select("hash", lit(True).alias("listed")).distinct()
        if n_windows * _ROW_BYTES <= broadcast_bytes:
            hashes = broadcast(hashes)
        if n_windows * _ROW_BYTES + (text_bytes or 0) <= broadcast_bytes:
            windows = broadcast(windows)

        # Always keep each document's first window, so clean documents need no second scan.
        matches = (
            _document_windows(docs, sorted(lengths) or [window_words])
            .join(hashes, "hash", "left")
            .filter(col("listed") | (col("start") == 0))
            .join(windows.withColumn("verified", lit(True)), ["hash", "window"], "left")
        )
        matched_span = when(
            col("verified"), span("start", col("start") + size("window"))
        )
        overlaps = matches.groupBy("doc_key").agg(
            F.max("n_words").cast("long").alias("n_words"),
            merged(collect_set(matched_span)).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        return materialize(overlaps).select(
            "doc_key.doc_id", "*", total_span_length("spans").alias("n_hit")
        )


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which :func:`find_overlaps` finds a match, preserving all columns."""
    return without(
        docs, find_overlaps(docs, benchmark, window_words).filter("n_hit > 0")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from the text, keeping all rows."""
    overlaps = find_overlaps(docs, benchmark, window_words).filter("n_hit > 0")
    prefix = regexp_extract("row.text", f"^[{_SEPARATORS}]*", 0)
    segments = regexp_extract_all(
        "row.text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    cleaned_text = concat(prefix, array_join(outside(segments, col("spans")), ""))
    text = when(col("spans").isNull(), col("row.text")).otherwise(cleaned_text)
    rows = to_keyed_rows(docs).join(
        overlaps.select("doc_key", "spans"), "doc_key", "left"
    )
    return unpack_with_text(rows.select("row", text.alias("text")))
