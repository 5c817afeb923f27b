"""Approximate aggregates using fixed-size sketches, for data too large to rank or count exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from tickloom.functions.clock import to_day
from tickloom.operators.frames import (
    join_group_aggregates,
    existing_columns,
    so_far,
    union_all,
)
from tickloom.operators.quantiles import DEFAULT_QUANTILES, quantile_name
from tickloom.operators.quotes import parse_quotes
from tickloom.operators.summary import SUMMARY_MEASURES

# KLL quantile sketch size. Gives a rank error of about 0.3%.
SPREAD_SKETCH_SIZE = 1024

# Base-2 logarithm of the HyperLogLog register count. Gives a distinct-count error of about 0.6%.
LEVEL_SKETCH_BITS = 15


def approx_feature_quantiles(
    features: DataFrame,
    cols: Sequence[str] = SUMMARY_MEASURES,
    qs: Sequence[float] = DEFAULT_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate each measure's pooled quantiles in one pass, within ``rank_error`` of true rank."""
    estimates = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("n"),
            percentile_approx(
                col(name).cast("double"), list(qs), round(1 / rank_error)
            ).alias("quantiles"),
        )
        for name in existing_columns(features, cols)
    ]
    quantiles = [col("quantiles")[i].alias(quantile_name(q)) for i, q in enumerate(qs)]
    return (
        features.agg(array(*estimates).alias("estimates"))
        .select(inline("estimates"))
        .select("measure", "n", *quantiles)
    )


def daily_spread_sketches(quotes: DataFrame) -> DataFrame:
    """Build a mergeable KLL sketch of quoted spreads per symbol and day, a few kilobytes each."""
    return (
        parse_quotes(quotes)
        .dropna(subset=["spread"])
        .groupBy("symbol", to_day("utc_now").alias("day"))
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double("spread", SPREAD_SKETCH_SIZE).alias("sketch"),
        )
    )


def spread_quantiles(
    sketches: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.95)
) -> DataFrame:
    """Estimate spread quantiles per symbol and day, plus a per-symbol rollup (null day)."""
    merged_sketches = sketches.groupBy("symbol").agg(
        F.sum("n").alias("n"),
        kll_merge_agg_double("sketch", SPREAD_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = [
        kll_sketch_get_quantile_double("sketch", lit(float(q))).alias(quantile_name(q))
        for q in qs
    ]
    return union_all([sketches, merged_sketches]).select(
        "symbol", "day", "n", *quantiles
    )


def approx_price_levels(ticks: DataFrame) -> DataFrame:
    """Estimate each symbol's daily and cumulative count of distinct traded prices.

    Prices repeat heavily, so pre-aggregating by price greatly reduces the input to the sketches.
    """
    cumulative_sketch = hll_union_agg("sketch").over(so_far(["symbol"], ["day"]))
    return (
        ticks.dropna(subset=["price"])
        .groupBy("symbol", to_day("utc_now").alias("day"), "price")
        .count()
        .groupBy("symbol", "day")
        .agg(
            F.sum("count").alias("trades_count"),
            hll_sketch_agg(xxhash64("price"), LEVEL_SKETCH_BITS).alias("sketch"),
        )
        .select(
            "symbol",
            "day",
            "trades_count",
            hll_sketch_estimate("sketch").alias("day_levels"),
            hll_sketch_estimate(cumulative_sketch).alias("levels_to_date"),
        )
    )


def heavy_levels(ticks: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the prices that account for at least ``min_share`` of a symbol's priced trades.

    Map-side aggregation by price reduces the data as effectively as a frequent-items sketch, so
    no sketch is used and ``trades_estimate`` is exact.
    """
    counts = ticks.dropna(subset=["price"]).groupBy("symbol", "price").count()
    totals = counts.groupBy("symbol").agg(F.sum("count").alias("symbol_trades"))
    return (
        join_group_aggregates(counts, totals, ["symbol"])
        .filter(col("count") / col("symbol_trades") >= min_share)
        .select(
            "symbol", "price", "symbol_trades", col("count").alias("trades_estimate")
        )
    )
