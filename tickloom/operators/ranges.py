"""Range join whose cost scales with the number of matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, sequence, struct

from tickloom.operators.frames import union_all
from tickloom.operators.slices import running_before
from tickloom.runtime import materialize, spread

# On ties, range starts sort before points and range ends after, so both bounds are inclusive.
_OPENS, _POINT, _CLOSES = 0, 1, 2


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    by: Sequence[str],
    point_col: str,
    low_col: str,
    high_col: str,
) -> DataFrame:
    """Join each range to the points in its group that lie between ``low_col`` and ``high_col``.

    Returns ``by`` and two structs, ``point`` and ``range``, with each side's remaining columns.
    The rows of each side must be distinct.

    An inequality join would compare every point in a group with every range. Instead, points are
    indexed in sort order, each range is exploded into the indices it covers, and the two sides are
    equi-joined on the index.
    """

    def to_sweep_events(
        df: DataFrame, side: str, cols_by_role: dict[int, str]
    ) -> DataFrame:
        payload = struct(*(column for column in df.columns if column not in by))
        event_structs = [
            struct(col(c).alias("mark"), lit(r).alias("role"))
            for r, c in cols_by_role.items()
        ]
        return df.dropna(subset=list(cols_by_role.values())).select(
            *by, payload.alias(side), inline(array(*event_structs))
        )

    events = union_all(
        [
            to_sweep_events(points, "point", {_POINT: point_col}),
            to_sweep_events(ranges, "range", {_OPENS: low_col, _CLOSES: high_col}),
        ]
    )
    order_cols = ("mark", "role", "point", "range")
    role = col("role")
    is_point = (role == _POINT).cast("bigint")
    indexed = running_before(
        materialize(events), by, order_cols, F.sum, number=is_point
    )
    indexed = indexed.fillna(0, subset=["number"])
    exploded_ranges = (
        spread(
            indexed.filter(role != _POINT).select(*by, "range", "number"), *by, "range"
        )
        .groupBy(*by, "range")
        .agg(F.min("number").alias("first"), (F.max("number") - 1).alias("last"))
        .filter(
            (col("first") <= col("last"))
            & (col("range")[low_col] <= col("range")[high_col])
        )
        .select(*by, "range", explode(sequence("first", "last")).alias("number"))
    )
    indexed_points = indexed.filter(role == _POINT).select(*by, "point", "number")
    return exploded_ranges.join(indexed_points, [*by, "number"]).select(
        *by, "point", "range"
    )
