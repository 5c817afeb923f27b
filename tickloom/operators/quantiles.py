"""Exact quantiles without interpolation.

Quantile ``q`` of ``n`` ascending values is the value at zero-based index ``floor((n-1)*q + 0.5)``.
None of Spark's percentile functions follows this rule, and the exact ones collect a whole group in
one task. This module ranks value counts instead, splitting large groups into slices.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, when

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.operators.frames import as_measures, so_far
from tickloom.operators.slices import SlicePartitioner
from tickloom.runtime import cached, materialize

DEFAULT_QUANTILES = (0.1, 0.5, 0.9)


def quantile_name(q: float) -> str:
    """Return a quantile's column name, e.g. ``p10`` for 0.1 and ``p99_9`` for 0.999."""
    return f"p{100 * q:g}".replace(".", "_")


def nearest_index(n: Column, q: float) -> Column:
    """Return the zero-based index of quantile ``q`` among ``n`` ascending values."""
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {q}")
    return floor((n - 1) * float(q) + 0.5)


def _contains_quantile(q: float) -> Column:
    index = nearest_index(col("n"), q)
    return (col("through") - col("count") <= index) & (index < col("through"))


def at_quantile(q: float, column: ColumnLike = "value") -> Column:
    """Build an aggregate that selects ``column`` from the ``rank_counts`` row at quantile ``q``."""
    return F.max(when(_contains_quantile(q), as_column(column)))


def _with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    full_window = Window.partitionBy(*group_cols).orderBy(order_col)
    full_window = full_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = so_far(group_cols, [order_col])
    return counts.withColumns(
        {
            "n": F.sum("count").over(full_window),
            "through": F.sum("count").over(running_window),
        }
    )


def value_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Count occurrences of each non-null ``value`` per group and ``measure``."""
    values = as_measures(df, cols, by).dropna(subset=["value"])
    return values.groupBy(*by, "measure", "value").count()


def rank_counts(
    counts: DataFrame, group_cols: Sequence[str], qs: Sequence[float]
) -> DataFrame:
    """Rank each group's distinct values, or at least those around the quantiles ``qs``.

    Adds the inclusive cumulative count (``through``) and the group total (``n``) to each ``value``
    and ``count`` row.
    """
    partitioner = SlicePartitioner(counts, group_cols, ["value"])
    if not partitioner.needed:
        return _with_cumulative_counts(counts, group_cols, "value")

    # Rank whole slices first, then rank values only within slices that contain a quantile.
    counts = materialize(partitioner.assign(counts)).withColumn(
        "_key", struct(*group_cols, "slice")
    )
    slice_counts = counts.groupBy(*group_cols, "slice", "_key").agg(
        F.sum("count").alias("count")
    )
    quantile_slices = (
        _with_cumulative_counts(slice_counts, group_cols, "slice")
        .filter(reduce(or_, map(_contains_quantile, qs)))
        .select("_key", "n", (col("through") - col("count")).alias("below"))
    )
    cumulative_count = col("below") + F.sum("count").over(so_far(["_key"], ["value"]))
    return (
        counts.join(quantile_slices, "_key")
        .withColumn("through", cumulative_count)
        .drop("_key", "slice", "below")
    )


def quantile_rows(
    df: DataFrame, cols: Sequence[str], qs: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``rank_counts`` rows that contain a quantile, materialized for reuse."""
    with cached(value_counts(df, cols, by)) as counts:
        ranked = rank_counts(counts, [*by, "measure"], qs)
        return materialize(ranked.filter(reduce(or_, map(_contains_quantile, qs))))


def extract_quantiles(
    ranked: DataFrame, qs: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return the value count ``n`` and each quantile per non-empty group and ``measure``."""
    quantiles = (at_quantile(q).alias(quantile_name(q)) for q in qs)
    return ranked.groupBy(*by, "measure").agg(F.max("n").alias("n"), *quantiles)


def nearest_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    qs: Sequence[float] = DEFAULT_QUANTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles of ``cols``, with the output schema of ``extract_quantiles``."""
    return extract_quantiles(quantile_rows(df, cols, qs, by), qs, by)
