"""Remove repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. A *window* is a
qualifying run of at most ``min_lines`` lines, and its fingerprint is its minimum line hash.
Identical windows select the same line, so no duplicate is missed. Each occurrence of a repeated
fingerprint is joined to the first occurrence selected by an identical window, which keeps the work
linear no matter how often a passage repeats. Each match is then extended in both directions, and
overlapping matches are merged into runs of any length.

Only hashes are shuffled until the runs are removed. All steps use native Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_min,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.documents import (
    doc_key,
    to_keyed_rows,
    null_to_empty,
    unpack_with_text,
)
from tickloom.llm.spans import total_span_length, let, merged, outside, span
from tickloom.operators.frames import join_group_aggregates, with_columns_no_pushdown
from tickloom.runtime import ScratchTables, materialize

MIN_LINES = 3
MIN_WORDS = 50


def _strip_whitespace(line: Column) -> Column:
    return btrim(line, lit(" \t\r\v\f"))


def _hash_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Compute the hash and word count (capped at ``min_words``) of each non-blank line."""
    lines = array_remove(transform(split("text", "\n"), _strip_whitespace), "")
    word_counts = transform("lines", lambda line: size(split(line, r"\s+", min_words)))
    return docs.select(doc_key(), lines.alias("lines")).select(
        "doc_key",
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        word_counts.alias("words"),
    )


def _build_context_windows(lines_df: DataFrame, reach: int) -> DataFrame:
    """Explode to one row per line, with ``hashes`` and ``words`` centered on that line.

    Positions outside the document are null.
    """

    def slice_context(col_name: str) -> Column:
        offsets = range(-reach, reach + 1)
        return array(*(get(col_name, col("line") + i) for i in offsets)).alias(col_name)

    return lines_df.select(
        "*", posexplode_outer("hashes").alias("line", "fingerprint")
    ).select(
        "doc_key",
        "line",
        "fingerprint",
        slice_context("hashes"),
        slice_context("words"),
    )


def _winnow(lines_df: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Select lines whose hash is the leftmost minimum of a window, with those windows' hashes."""
    reach = min_lines - 1

    def hash_if_selected(lookback: int, length: int) -> Column:
        window = F.slice("hashes", reach - lookback + 1, length)
        word_count = sum(col("words")[reach - lookback + i] for i in range(length))
        qualifies = word_count >= (1 if length == min_lines else min_words)
        is_leftmost_min = array_position(window, array_min(window)) == lookback + 1
        return when(qualifies & is_leftmost_min, xxhash64(window))

    frames = [
        (lookback, length)
        for length in range(1, min_lines + 1)
        for lookback in range(length)
    ]
    window_hashes = array_except(
        array(*(hash_if_selected(*frame) for frame in frames)), lit([None])
    )
    return (
        with_columns_no_pushdown(
            _build_context_windows(lines_df, reach), windows=window_hashes
        )
        .filter(size("windows") > 0)
        .select(
            "fingerprint", "windows", struct("doc_key", "line", "hashes").alias("here")
        )
    )


def _matches(fingerprints_df: DataFrame) -> DataFrame:
    """Pair each later occurrence of a window (``here``) with its ``first`` occurrence."""
    repeated_df = (
        fingerprints_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    positions_df = join_group_aggregates(
        fingerprints_df, repeated_df, ["fingerprint"]
    ).select("fingerprint", explode("windows").alias("window"), "here")
    first_seen_df = positions_df.groupBy("fingerprint", "window").agg(
        F.min("here").alias("first")
    )
    return join_group_aggregates(
        positions_df, first_seen_df, ["fingerprint", "window"]
    ).filter("here != first")


def _count_matching_lines(indices: range) -> Column:
    """Count matching context lines outward along ``indices``, stopping at the first mismatch."""
    comparisons = (col("here.hashes")[i] == col("first.hashes")[i] for i in indices)
    flags = array(*(flag.eqNullSafe(True) for flag in comparisons), lit(False))
    return array_position(flags, False) - 1


def _find_repeated_runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return the repeated runs of each document that has any, indexed by non-blank line."""
    reach = min_lines - 1
    run = span(
        col("here.line") - _count_matching_lines(range(reach - 1, -1, -1)),
        col("here.line") + _count_matching_lines(range(reach + 1, 2 * reach + 1)) + 1,
    )
    with ScratchTables() as scratch:
        lines_df = scratch.store(_hash_lines(docs, min_words))
        matches_df = _matches(_winnow(lines_df, min_lines, min_words))
        runs_by_doc = matches_df.select("here.doc_key", run.alias("run")).groupBy(
            "doc_key"
        )
        return materialize(runs_by_doc.agg(merged(collect_set("run")).alias("runs")))


def _to_original_line_spans(runs: Column, lines: Column) -> Column:
    line_numbers = transform(
        lines, lambda line, i: when(_strip_whitespace(line) != "", i)
    )
    return let(
        array_compact(line_numbers),
        lambda indices: transform(
            runs, lambda r: span(indices[r.start], indices[r.end - 1] + 1)
        ),
    )


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove every qualifying run of lines that occurred earlier in any document.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, the removed
    ``runs`` as line number spans, their line count ``n_removed``, and the original ``row``.

    Lines are compared after trimming whitespace. Blank lines neither count toward nor break a run,
    and are removed only between removed lines. Occurrences are ordered by ``doc_id``, nulls first,
    then by line; different texts with the same id are ordered by hash. Duplicate rows are treated
    as one document and get the same result. Null or empty text is unchanged, long text is never
    truncated, and empty input produces an empty result.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    runs = when(
        col("runs").isNotNull(), _to_original_line_spans(col("runs"), col("lines"))
    )
    remaining_text = array_join(outside(col("lines"), col("runs")), "\n")
    # Runs grow with the corpus, so don't broadcast them. A hash join avoids sorting the text.
    runs_df = _find_repeated_runs(docs, min_lines, min_words).hint("shuffle_hash")
    return (
        to_keyed_rows(docs)
        .join(runs_df, "doc_key", "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("runs", coalesce(runs, array()))
        .select(
            "row.doc_id",
            when(size("runs") > 0, remaining_text)
            .otherwise(col("row.text"))
            .alias("text"),
            when(null_to_empty("row.text") == "", 0)
            .otherwise(size("lines").cast("long"))
            .alias("n_lines"),
            total_span_length("runs").alias("n_removed"),
            "runs",
            "row",
        )
    )


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Apply :func:`remove_repeated_runs` and drop rows that become blank as a result."""
    deduped_df = remove_repeated_runs(docs, min_lines, min_words)
    rows_df = deduped_df.select(inline(array(struct("row", "text", "n_removed"))))
    return unpack_with_text(
        rows_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    )
