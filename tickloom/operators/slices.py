"""Skew-resistant ordered operations on groups of any size.

A window partitioned by symbol would send all of a symbol's ticks to one task. Ordered operators
partition by *slice* instead: a range of consecutive rows small enough for one task. Windows run
within each slice, and only one summary row per slice is carried across the symbol.

A slice is normally a whole group, such as one symbol's minute. A group with many times more rows
than ``spark.tickloom.sliceRows`` is range-partitioned on its full sort key, so that even a single
hot timestamp is spread across tasks. The choice of split points affects only the rounding error of
floating-point sums; sums that drive decisions use exact arithmetic (see ``exact_sums``).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    last,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tickloom.functions.columns import ColumnLike
from tickloom.operators.frames import (
    preceding_rows_window,
    union_all,
    with_columns_no_pushdown,
)
from tickloom.operators.ticks import minute_bucket
from tickloom.runtime import broadcast_if_small, cached, materialize
from tickloom.schemas import MINUTE_KEY, TAPE_ORDER

SLICE_ROWS_CONF = "spark.tickloom.sliceRows"
DEFAULT_SLICE_ROWS = 250_000

# Sampling can give a small group one or two split points by chance. Such groups are not split.
MIN_SPLIT_POINTS = 3

TAPE_SLICE_KEY = ("minute", "symbol", "slice")

CombineFn = Callable[[ColumnLike], Column]


def latest(value: ColumnLike) -> Column:
    """Return the last non-null value. Intended for use as a ``combine`` function."""
    return last(value, ignorenulls=True)


def window_before(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    combine: CombineFn,
    **values: Column,
) -> DataFrame:
    """Add each value aggregated over the preceding rows of its ``by`` group, or null if none exist.

    ``combine`` is a sum, min, max or ``latest``. Each group must fit in a single task.
    """
    window = preceding_rows_window(by, order)
    return rows.withColumns(
        {name: combine(value).over(window) for name, value in values.items()}
    )


def carry_forward(
    rows: DataFrame,
    by: Sequence[str],
    slices: Sequence[str],
    order: Sequence[str],
    combine: CombineFn,
    **values: Column,
) -> DataFrame:
    """Compute ``window_before`` for sliced groups. ``slices`` must increase with ``order``.

    Each slice gets a leading seed row holding the aggregate of all preceding slices, so the input
    rows are shuffled and sorted only once.
    """

    def aggregate_slice(name: str) -> Column:
        if combine is latest:
            return max_by(name, when(col(name).isNotNull(), struct(*order)))
        return combine(name)

    # Sorting is faster when the key starts with a high-cardinality column.
    slice_key = [*slices, *by]
    value_cols = {name: col(name) for name in values}
    rows = rows.withColumns({**values, "_is_row": lit(True)})
    per_slice = rows.groupBy(*slice_key).agg(
        *(aggregate_slice(name).alias(name) for name in values)
    )
    seeds = window_before(per_slice, by, slices, combine, **value_cols)
    seeded = union_all([rows, seeds.withColumn("_is_row", lit(False))])
    result = window_before(
        seeded, slice_key, ["_is_row", *order], combine, **value_cols
    )
    return result.filter("_is_row").drop("_is_row")


class SlicePartitioner:
    """Splits oversized groups into slices, using split points sampled in one pass over the keys.

    Split points are sampled by hashing each row's sort key, so they are evenly spread for any key
    distribution and deterministic across task retries. Every row is assigned to a slice.
    """

    def __init__(self, rows: DataFrame, group: Sequence[str], order: Sequence[str]):
        self.group, self.order = group, order
        slice_rows = int(
            rows.sparkSession.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS))
        )
        is_split_point = pmod(xxhash64(*order), lit(slice_rows)) == 0
        split_points = (
            self._keyed(rows.filter(is_split_point))
            .groupBy("_group")
            .agg(sort_array(collect_set(struct(*order))).alias("_cuts"))
            .filter(size("_cuts") >= MIN_SPLIT_POINTS)
        )
        with cached(split_points):
            self._longest, count = split_points.agg(
                F.max(size("_cuts")), F.sum(size("_cuts"))
            ).first()
            self.needed = count is not None
            # Materialize so that every use sees the same split points without rescanning the input.
            self._cuts = (
                broadcast_if_small(materialize(split_points), count)
                if self.needed
                else None
            )

    def _keyed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_group", struct(*self.group))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``slice``: the count of the group's split points at or before a row, by binary search."""
        rows = rows.withColumn("slice", lit(0))
        if not self.needed:
            return rows
        rows = self._keyed(rows).join(self._cuts, "_group", "left")
        for bit in reversed(range(self._longest.bit_length())):
            candidate = col("slice") + (1 << bit)
            at_or_after_split = try_element_at("_cuts", candidate) <= struct(
                *self.order
            )
            rows = rows.withColumn(
                "slice", when(at_or_after_split, candidate).otherwise(col("slice"))
            )
        return with_columns_no_pushdown(
            rows.drop("_group", "_cuts"), slice=col("slice")
        )

    def running_before(
        self, rows: DataFrame, combine: CombineFn, **values: Column
    ) -> DataFrame:
        """Compute ``window_before``, using slices if any group is too large for one task."""
        if not self.needed:
            return window_before(rows, self.group, self.order, combine, **values)
        sliced = self.assign(rows)
        result = carry_forward(
            sliced, self.group, ["slice"], self.order, combine, **values
        )
        return result.drop("slice")


def running_before(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    combine: CombineFn,
    **values: Column,
) -> DataFrame:
    """Compute ``window_before`` for groups of any size."""
    return SlicePartitioner(rows, by, order).running_before(rows, combine, **values)


def with_slices(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``slice``, which is 0 for every row of a group that fits in one task."""
    return SlicePartitioner(rows, group, order).assign(rows)


def build_tape_partitioner(records: DataFrame) -> SlicePartitioner:
    """Build a partitioner that splits oversized minutes of ticks or quotes."""
    return SlicePartitioner(minute_bucket(records), MINUTE_KEY, TAPE_ORDER)


def with_tape_slices(records: DataFrame) -> DataFrame:
    """Add ``minute`` and ``slice`` to ticks or quotes."""
    return build_tape_partitioner(records).assign(minute_bucket(records))


def tape_slice_window() -> WindowSpec:
    """Return a window partitioned by tape slice and sorted in tape order."""
    return Window.partitionBy(*TAPE_SLICE_KEY).orderBy(*TAPE_ORDER)
