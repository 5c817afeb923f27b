"""General-purpose helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from tickloom.functions.columns import ColumnLike, named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_aggregates(dfs: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge DataFrames that have one row per group. Unlike a join, this also works without keys."""
    union_df = union_all(dfs)
    return union_df.groupBy(*by).agg(
        *(F.max(c).alias(c) for c in union_df.columns if c not in by)
    )


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to each row, allowing for skewed join keys.

    Spark's skew join optimization applies only if both sides come directly from a shuffle. An
    aggregate on the join key would need no further shuffle, so a rebalance hint forces one.
    """
    return df.join(aggregates.hint("rebalance"), list(on), how)


def time_first_key(key: Sequence[str]) -> list[str]:
    """Move a key's trailing time column to the front for faster grouping and joins.

    Spark sorts on an eight-byte prefix of the first column and compares full rows only on ties,
    so a key that starts with the symbol is slowest for the most active symbols.
    """
    return [key[-1], *key[:-1]]


def existing_columns(df: DataFrame, candidates: Iterable[str]) -> list[str]:
    """Return the candidate columns that exist in the DataFrame."""
    return [column for column in candidates if column in df.columns]


def as_measures(
    df: DataFrame, measures: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into ``measure`` and ``value`` rows, preserving nulls."""
    wide_df = df.select(
        *id_columns, *(col(measure).cast("double") for measure in measures)
    )
    return wide_df.unpivot(list(id_columns), list(measures), "measure", "value")


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown for expensive expressions.

    Spark pushes a filter below a projection by inlining its expressions, which evaluates them
    again. It does not push one below a generator, so the values pass through a one-row generator.
    """
    other_columns = [column for column in df.columns if column not in columns]
    packed_df = df.select(*other_columns, struct(*named(**columns)).alias("_packed"))
    return packed_df.select(*other_columns, inline(array("_packed")))


def so_far(by: Sequence[ColumnLike], order_by: Sequence[ColumnLike]) -> WindowSpec:
    """Return a cumulative window from the start of the partition through the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def preceding_rows_window(
    by: Sequence[ColumnLike], order_by: Sequence[ColumnLike]
) -> WindowSpec:
    """Return a window over all rows in the partition before the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
