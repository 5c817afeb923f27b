"""Column expressions for arrays of zero-based, end-exclusive ``(start, end)`` spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tickloom.functions.columns import ColumnLike, as_column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return transform(F.array(value), body)[0]


def span(start: ColumnLike, end: ColumnLike) -> Column:
    return struct(
        as_column(start).cast("int").alias("start"),
        as_column(end).cast("int").alias("end"),
    )


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans.

    Starts and ends are sorted independently; a gap exists where a start exceeds the previous end.
    """

    def split_at_gaps(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(struct(starts.alias("starts"), ends.alias("ends")), split_at_gaps)


def total_span_length(spans: ColumnLike) -> Column:
    """Return the number of positions covered by ``spans``, which must be disjoint."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def outside(items: Column, spans: Column) -> Column:
    """Return the array elements not covered by ``spans``, which must be sorted and disjoint."""

    def slice_gaps(array: Column) -> Column:
        return zip_with(
            concat(F.array(lit(0)), spans["end"]),
            concat(spans["start"], F.array(size(array))),
            lambda start, end: F.slice(array, start + 1, end - start),
        )

    return flatten(let(items, slice_gaps))
