"""Trade size statistics for choosing the large-trade and minimum-size thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tickloom.functions.columns import named
from tickloom.functions.numbers import total
from tickloom.functions.trades import meets_min_size, signed_volume
from tickloom.operators.frames import merge_aggregates
from tickloom.operators.quantiles import at_quantile, quantile_name, rank_counts
from tickloom.operators.speed import LARGE_TRADE_THRESHOLD
from tickloom.operators.ticks import minute_bucket
from tickloom.runtime import materialize
from tickloom.schemas import MINUTE_KEY


def trade_size_quantiles(
    ticks: DataFrame,
    qs: Sequence[float] = (0.1, 0.5, 0.9, 0.99),
    large_trade_threshold: float = LARGE_TRADE_THRESHOLD,
) -> DataFrame:
    """Compute exact size quantiles and large-trade share, per symbol and overall (null symbol)."""
    counts = materialize(
        ticks.dropna(subset=["size"])
        .groupBy("symbol", col("size").alias("value"))
        .count()
        .withColumn("symbol", explode(array("symbol", lit(None))))
        .groupBy("symbol", "value")
        .agg(F.sum("count").alias("count"))
    )
    quantiles = (
        rank_counts(counts, ["symbol"], qs)
        .groupBy("symbol")
        .agg(
            F.max("n").alias("n"), *(at_quantile(q).alias(quantile_name(q)) for q in qs)
        )
    )
    large_count = total(when(col("value") >= large_trade_threshold, col("count")))
    shares = counts.groupBy("symbol").agg(
        (large_count / F.sum("count")).alias("large_share")
    )
    return merge_aggregates([quantiles, shares], ["symbol"])


def min_size_sweep(
    ticks: DataFrame, min_sizes: Sequence[int] = (0, 2, 5, 10, 50)
) -> DataFrame:
    """Compute the order flow retained per symbol at each candidate minimum size, in one pass."""
    minute_aggregates = [total("size").alias("all_contracts")]
    candidates = []
    for i, min_size in enumerate(min_sizes):
        meets_threshold = meets_min_size(min_size)
        minute_aggregates += [
            count_if(meets_threshold).alias(f"trades_{i}"),
            total(when(meets_threshold, col("size"))).alias(f"contracts_{i}"),
            total(when(meets_threshold, signed_volume())).alias(f"delta_{i}"),
        ]
        metrics = named(
            min_size=lit(min_size).cast("bigint"),
            trades_count=F.sum(f"trades_{i}"),
            minutes_count=count_if(col(f"trades_{i}") > 0),
            contracts_total=F.sum(f"contracts_{i}"),
            delta_contracts=F.sum(f"delta_{i}"),
            volume_share=try_divide(F.sum(f"contracts_{i}"), F.sum("all_contracts")),
        )
        candidates.append(struct(*metrics))
    return (
        minute_bucket(ticks)
        .groupBy(*MINUTE_KEY)
        .agg(*minute_aggregates)
        .groupBy("symbol")
        .agg(array(*candidates).alias("candidates"))
        .select("symbol", inline("candidates"))
    )
