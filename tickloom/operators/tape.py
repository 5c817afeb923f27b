"""Measures that depend on the exact order of a symbol's trades. All are computed using slices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.clock import interval
from tickloom.functions.columns import named
from tickloom.functions.numbers import total
from tickloom.functions.trades import (
    BUY,
    SELL,
    has_priced_volume,
    signed_volume,
    event_order_key,
)
from tickloom.operators.ends import (
    LOG_BLOCK_KEY,
    first_record,
    last_record,
    with_block_position,
)
from tickloom.operators.exact_sums import ExactSum
from tickloom.operators.frames import preceding_rows_window, so_far
from tickloom.operators.slices import (
    TAPE_SLICE_KEY,
    carry_forward,
    tape_slice_window,
    with_tape_slices,
    build_tape_partitioner,
)
from tickloom.operators.ticks import minute_bucket
from tickloom.schemas import MINUTE_KEY, TAPE_ORDER


def cvd_candles(ticks: DataFrame) -> DataFrame:
    """Compute per-minute OHLC candles of the trade-by-trade cumulative volume delta (CVD)."""
    slice_open = col("opening")
    running_delta = col("moved")
    return (
        with_tape_slices(ticks)
        .withColumn("step", signed_volume())
        .withColumn("moved", F.sum("step").over(so_far(TAPE_SLICE_KEY, TAPE_ORDER)))
        .groupBy(*TAPE_SLICE_KEY)
        .agg(
            F.sum("step").alias("net"),
            F.max(running_delta).alias("peak"),
            F.min(running_delta).alias("trough"),
        )
        .withColumn(
            "opening",
            F.sum("net").over(preceding_rows_window(["symbol"], ["minute", "slice"])),
        )
        .fillna(0, subset=["opening"])
        .groupBy(*MINUTE_KEY)
        .agg(
            min_by(slice_open, "slice").alias("cvd_open"),
            F.max(greatest(slice_open, slice_open + col("peak"))).alias("cvd_high"),
            F.min(least(slice_open, slice_open + col("trough"))).alias("cvd_low"),
            max_by(slice_open + col("net"), "slice").alias("cvd_close"),
        )
    )


def volume_bars(ticks: DataFrame, contracts: float = 500) -> DataFrame:
    """Build bars of about ``contracts`` each, numbered by the cumulative volume before each trade.

    The cumulative volume is summed exactly and rounded once. Trades are never split across bars,
    so a very large trade leaves a gap in the bar numbers.
    """
    volume_sum = ExactSum(ticks, "size")
    valid_ticks = volume_sum.split(with_tape_slices(ticks).filter(has_priced_volume()))
    limbs = {limb: col(limb) for limb in volume_sum.limbs}
    prefix_sums = carry_forward(
        valid_ticks, ["symbol"], ["minute", "slice"], TAPE_ORDER, F.sum, **limbs
    )
    with_prior_volume = volume_sum.rounded(prefix_sums, "before")
    bar_no = floor(col("before") / contracts).alias("bar_no")
    sums = {
        "contracts_total": F.sum("size"),
        "delta_contracts": F.sum(signed_volume()),
        "trades_count": count("*"),
    }
    # Pre-aggregate within each slice to avoid shuffling and sorting the trades a second time.
    partial_bars = (
        with_block_position(with_prior_volume)
        .groupBy(bar_no, "symbol", "slice", *LOG_BLOCK_KEY)
        .agg(
            *named(first=first_record("price"), last=last_record("price")),
            *named(low_price=F.min("price"), high_price=F.max("price"), **sums),
        )
    )
    return (
        partial_bars.groupBy("bar_no", "symbol")
        .agg(
            *(F.min(name).alias(name) for name in ("first", "low_price")),
            *(F.max(name).alias(name) for name in ("last", "high_price")),
            *(F.sum(name).alias(name) for name in sums),
        )
        .select(
            "symbol",
            "bar_no",
            col("first.utc_now").alias("started_at"),
            col("last.utc_now").alias("ended_at"),
            col("first.price").alias("open_price"),
            "high_price",
            "low_price",
            col("last.price").alias("close_price"),
            "contracts_total",
            "delta_contracts",
            "trades_count",
        )
    )


def _continues_run(
    time: Column, prev_side: Column, prev_time: Column, max_gap: Column
) -> Column:
    return ((col("side") == prev_side) & (time - prev_time <= max_gap)).eqNullSafe(True)


def _build_partial_runs(
    ticks: DataFrame, max_gap: Column, min_trades: int
) -> DataFrame:
    """Return per-slice runs that reach ``min_trades`` or may cross a slice boundary (``at_edge``)."""
    partitioner = build_tape_partitioner(ticks)
    time = col("utc_now")
    prev_side, prev_time = (
        lag(name).over(tape_slice_window()) for name in ("side", "utc_now")
    )
    start_flags = {
        "starts": ~_continues_run(time, prev_side, prev_time, max_gap),
        "opens_slice": prev_time.isNull(),
    }
    run_cols = {
        "piece": count_if("starts").over(so_far(TAPE_SLICE_KEY, TAPE_ORDER)),
        "next_starts": lead("starts").over(tape_slice_window()),
    }
    at_slice_start = col("opens_slice")
    at_slice_end = col("next_starts").isNull()
    if not partitioner.needed:
        # Slices are whole minutes, so only trades within max_gap of a minute boundary can link runs.
        at_slice_start &= time - col("minute") <= max_gap
        at_slice_end &= time - col("minute") >= interval(minutes=1) - max_gap
    is_single_trade_run = col("starts") & coalesce("next_starts", lit(True))
    return (
        partitioner.assign(minute_bucket(ticks))
        .withColumns(start_flags)
        .withColumns(run_cols)
        .withColumn("at_edge", at_slice_start | at_slice_end)
        .filter(col("at_edge") | ~is_single_trade_run | lit(min_trades <= 1))
        .groupBy(*TAPE_SLICE_KEY, "piece", "side")
        .agg(
            F.min(event_order_key()).alias("first"),
            F.max("utc_now").alias("ended_at"),
            count("*").alias("trades"),
            total("size").alias("contracts"),
            collect_set("price").alias("prices"),
            F.max("at_edge").alias("at_edge"),
        )
        .filter(col("at_edge") | (col("trades") >= min_trades))
    )


def _with_run_id(partial_runs: DataFrame, max_gap: Column) -> DataFrame:
    """Add ``run`` to each partial run: the order key of the first trade in its complete run.

    Partial runs at slice boundaries share one window partition per symbol. The rest stay
    partitioned by slice.
    """
    partition_cols = ["lane", "symbol"]
    order = ["minute", "slice", "piece"]
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    prev_side_and_time = lag("side").over(window), lag("ended_at").over(window)
    is_continuation = (col("piece") == 1) & _continues_run(
        col("first.utc_now"), *prev_side_and_time, max_gap
    )
    return (
        partial_runs.withColumn(
            "lane", when(~col("at_edge"), struct("minute", "slice"))
        )
        .withColumn("run", when(~is_continuation, col("first")))
        .withColumn(
            "run", last("run", ignorenulls=True).over(so_far(partition_cols, order))
        )
    )


def aggressor_runs(
    ticks: DataFrame, max_gap_millis: float = 100, min_trades: int = 3
) -> DataFrame:
    """Find runs of consecutive buys or sells, which may be one large order filled in several trades.

    A change of side or a gap over ``max_gap_millis`` ends a run. Runs can span minutes, days and logs.
    """
    max_gap = interval(milliseconds=max_gap_millis)
    # Partial runs are exploded by price to count distinct prices, so sum their totals only once.
    is_first_price_row = zeroifnull("price_no") == 0
    return (
        _with_run_id(_build_partial_runs(ticks, max_gap, min_trades), max_gap)
        .filter(col("side").isin(BUY, SELL))
        .select("*", posexplode_outer("prices").alias("price_no", "price"))
        .groupBy("run.source_file", "run.seq", "symbol", "side")
        .agg(
            F.min("run.utc_now").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum(when(is_first_price_row, col("trades"))).alias("trades_count"),
            F.sum(when(is_first_price_row, col("contracts"))).alias("contracts_total"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            count_distinct("price").alias("price_levels"),
        )
        .filter(col("trades_count") >= min_trades)
    )
