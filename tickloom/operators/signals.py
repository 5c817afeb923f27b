"""Signals computed from each symbol's one-minute bars."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hour,
    inline,
    last,
    lead,
    lit,
    max_by,
    minute,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tickloom.functions.clock import to_day, epoch_minutes, interval
from tickloom.functions.columns import named
from tickloom.operators.frames import as_measures, preceding_rows_window, so_far
from tickloom.operators.leaderboards import extreme_leaderboard_specs
from tickloom.operators.quantiles import nearest_index
from tickloom.schemas import MINUTE_KEY

# Maps each input column to its exponential moving average (EMA) output column.
EMA_COLUMNS = {"delta_contracts": "delta_ema", "contracts_total": "volume_ema"}


def cvd_divergences(bars: DataFrame, lookback: int = 10) -> DataFrame:
    """Find bars with a new high (``bearish``) or low (``bullish``) unconfirmed by cumulative delta.

    Each bar is compared with the previous ``lookback`` bars; bars with less history are skipped.
    """
    lookback_window = (
        Window.partitionBy("symbol").orderBy("minute").rowsBetween(-lookback, -1)
    )

    def build_candidate(kind: str, price_col: str, agg_func, direction: int) -> Column:
        return struct(
            *named(
                kind=lit(kind),
                direction=lit(direction),
                price=col(price_col),
                prior_price=agg_func(price_col).over(lookback_window),
                prior_cvd=agg_func("cvd_contracts").over(lookback_window),
            )
        )

    candidates = array(
        build_candidate("bearish", "high_price", F.max, 1),
        build_candidate("bullish", "low_price", F.min, -1),
    )
    direction = col("direction")
    return (
        bars.withColumns(
            {"readings": candidates, "bars_before": count("*").over(lookback_window)}
        )
        .filter(col("bars_before") == lookback)
        .select(*MINUTE_KEY, "cvd_contracts", inline("readings"))
        .filter(direction * col("price") > direction * col("prior_price"))
        .filter(direction * col("cvd_contracts") < direction * col("prior_cvd"))
        .select(
            *MINUTE_KEY, "kind", "price", "cvd_contracts", "prior_price", "prior_cvd"
        )
    )


def extreme_follow_through(
    bars: DataFrame, q: float = 0.9, horizon_minutes: int = 5
) -> DataFrame:
    """Summarize close price changes after bars with heavy volume at their high or low.

    Results are per symbol and leaderboard. Volume is heavy if it is positive and at least the
    symbol's quantile ``q``. A heavy bar counts in ``followed_bars`` if the symbol has a priced bar
    exactly ``horizon_minutes`` later.
    """
    time_window = Window.partitionBy("symbol").orderBy(epoch_minutes("minute"))
    forward_close = F.max("close_price").over(
        time_window.rangeBetween(horizon_minutes, horizon_minutes)
    )
    measures = {spec.name: col(spec.measure) for spec in extreme_leaderboard_specs()}
    with_change = bars.withColumns(
        {"change": forward_close - col("close_price"), **measures}
    )

    rank_window = Window.partitionBy("symbol", "board").orderBy(asc_nulls_last("value"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value, change = col("value"), col("change")
    is_quantile = row_number().over(rank_window) - 1 == nearest_index(
        count(value).over(full_window), q
    )
    is_heavy = (value > 0) & (value >= col("threshold"))
    return (
        as_measures(with_change, list(measures), ["symbol", "change"])
        .withColumnRenamed("measure", "board")
        .withColumn("is_quantile", is_quantile)
        .withColumn(
            "threshold", F.max(when(col("is_quantile"), value)).over(full_window)
        )
        .groupBy("symbol", "board", "threshold")
        .agg(
            count_if(is_heavy).alias("heavy_bars"),
            count(when(is_heavy, change)).alias("followed_bars"),
            count_if(is_heavy & (change > 0)).alias("up_bars"),
            count_if(is_heavy & (change < 0)).alias("down_bars"),
            avg(when(is_heavy, change)).alias("mean_change"),
        )
    )


def dense_minute_grid(bars: DataFrame) -> DataFrame:
    """Return a row for every minute between each day's first and last bar.

    Minutes without trades get zero volume and a forward-filled price and cumulative delta.
    """
    next_minute = lead("minute").over(Window.partitionBy("symbol").orderBy("minute"))
    last_price = last("close_price", ignorenulls=True).over(
        so_far(["symbol"], ["minute"])
    )
    same_day = to_day("next_minute") == to_day("minute")
    gap_minutes = when(
        same_day, epoch_minutes("next_minute") - epoch_minutes("minute") - 1
    ).otherwise(0)
    has_trades = col("step") == 0
    return (
        bars.withColumns({"next_minute": next_minute, "last_price": last_price})
        .withColumn("step", explode(sequence(lit(0), gap_minutes)))
        .select(
            "symbol",
            (col("minute") + interval(minutes=1) * col("step")).alias("minute"),
            has_trades.alias("traded"),
            *(
                when(has_trades, col(name)).otherwise(0).alias(name)
                for name in ("contracts_total", "delta_contracts", "trades_count")
            ),
            "cvd_contracts",
            "last_price",
        )
    )


def relative_volume(bars: DataFrame, days: int = 5) -> DataFrame:
    """Divide each minute's volume by its mean over the previous ``days`` with a bar at that time."""
    time_of_day_window = Window.partitionBy(minute("minute"), hour("minute"), "symbol")
    baseline_window = time_of_day_window.orderBy("minute").rowsBetween(-days, -1)
    return bars.select(
        *MINUTE_KEY,
        "contracts_total",
        count("*").over(baseline_window).alias("baseline_days"),
        avg("contracts_total").over(baseline_window).alias("baseline_volume"),
    ).withColumn("relative_volume", try_divide("contracts_total", "baseline_volume"))


def smoothed_flow(bars: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Compute EMAs of delta and volume, seeded with each symbol's first bar.

    Weighting each bar by ``(1 - alpha) ** -position`` turns the recurrence into a running sum. To
    keep the weights from overflowing, positions restart in each block, and the same recurrence is
    applied across blocks to compute each block's initial value.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha lies strictly between 0 and 1, not at {alpha}")
    decay = 1 - alpha
    block_size = math.ceil(math.log(1e-100) / math.log(decay))
    index = col("index")
    position = col("index") % block_size
    symbol_window = Window.partitionBy("symbol").orderBy("minute")
    block_window = so_far(["symbol", "block"], ["minute"])

    def compute_block_ema(measure: str) -> Column:
        weight = when(index == 0, 1.0).otherwise(alpha) / F.pow(decay, position)
        return F.sum(col(measure) * weight).over(block_window) * F.pow(decay, position)

    def compute_initial_ema(ema_col: str) -> Column:
        prior_block_emas = collect_list(ema_col).over(
            preceding_rows_window(["symbol"], ["block"])
        )
        return aggregate(
            prior_block_emas, lit(0.0), lambda acc, x: acc * decay**block_size + x
        )

    def add_carryover(ema_col: str) -> Column:
        carryover = col(ema_col) * F.pow(decay, col("bar.index") % block_size + 1)
        return (col("bar")[ema_col] + carryover).alias(ema_col)

    ema_cols = EMA_COLUMNS.values()
    return (
        bars.withColumn("index", row_number().over(symbol_window) - 1)
        .withColumn("block", index - position)
        .withColumns(
            {
                ema_col: compute_block_ema(measure)
                for measure, ema_col in EMA_COLUMNS.items()
            }
        )
        .groupBy("symbol", "block")
        .agg(
            collect_list(struct("minute", "index", *ema_cols)).alias("bars"),
            *(max_by(ema_col, "index").alias(ema_col) for ema_col in ema_cols),
        )
        .withColumns({ema_col: compute_initial_ema(ema_col) for ema_col in ema_cols})
        .withColumn("bar", explode("bars"))
        .select("symbol", "bar.minute", *map(add_carryover, ema_cols))
    )
