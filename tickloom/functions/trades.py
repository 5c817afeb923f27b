"""Column expressions for tick data. An unknown trade side is never inferred."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, lit, struct, when

from tickloom.schemas import TAPE_ORDER

BUY, SELL, UNKNOWN = "BUY", "SELL", "UNKNOWN"


def event_order_key() -> Column:
    """Return a sort key that orders a symbol's records chronologically."""
    return struct(*TAPE_ORDER)


def side_volume(side: str) -> Column:
    """Return the trade size if the trade is on the given side, otherwise 0."""
    return coalesce(when(col("side") == side, col("size")), lit(0.0))


def side_sign() -> Column:
    """Return 1 for a buy, -1 for a sell and 0 otherwise."""
    return when(col("side") == BUY, 1).when(col("side") == SELL, -1).otherwise(0)


def signed_volume() -> Column:
    """Return the trade's contribution to volume delta: buy volume minus sell volume."""
    return side_volume(BUY) - side_volume(SELL)


def has_priced_volume() -> Column:
    return col("price").isNotNull() & (col("size") > 0)


def meets_min_size(min_size: Column | float) -> Column:
    """Return false only for a size strictly below a positive threshold; null and NaN sizes pass."""
    threshold = lit(min_size).cast("double")
    is_below_min = (threshold > 0) & ~isnan(threshold) & (col("size") < threshold)
    return col("size").isNull() | ~is_below_min
