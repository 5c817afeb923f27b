"""Trade speed metrics per symbol."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lit,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions.clock import (
    SECOND_MICROS,
    epoch_micros,
    floor_div,
    from_epoch_micros,
    interval,
    minute_of,
)
from tickloom.functions.columns import named
from tickloom.functions.numbers import total
from tickloom.operators.frames import preceding_rows_window, so_far
from tickloom.operators.ticks import filter_symbol, minute_bucket
from tickloom.schemas import MINUTE_KEY

LARGE_TRADE_THRESHOLD = 5.0

WINDOW_KEY = ("symbol", "window_start")

_ADDITIVE_COLUMNS = (
    "trades_count",
    "sized_trades",
    "contracts_total",
    "large_trades_count",
)


def size_counts(large_trade: float = LARGE_TRADE_THRESHOLD) -> dict[str, Column]:
    """Return the tick aggregates that trade speed needs in addition to the bar aggregates."""
    return {
        "sized_trades": count("size"),
        "large_trades_count": count_if(col("size") >= large_trade),
    }


def speed_measures() -> dict[str, Column]:
    """Return the output columns, derived from a minute's trade count, volume and ``size_counts``."""
    return {
        "trades_per_min": col("trades_count"),
        "avg_contract_size": try_divide("contracts_total", "sized_trades"),
        "contracts_total": col("contracts_total"),
        "large_trades_count": col("large_trades_count"),
    }


def speed_sums(
    ticks: DataFrame, large_trade: float = LARGE_TRADE_THRESHOLD
) -> DataFrame:
    """Compute per-minute counts and volume as partial aggregates that can be merged incrementally."""
    return (
        minute_bucket(ticks)
        .groupBy(*MINUTE_KEY)
        .agg(
            count("*").alias("trades_count"),
            total("size").alias("contracts_total"),
            *named(**size_counts(large_trade)),
        )
    )


def merge_speed_sums(sums: DataFrame, key: Sequence[str] = MINUTE_KEY) -> DataFrame:
    """Merge ``speed_sums`` rows into one row per key."""
    return sums.groupBy(*key).agg(
        *(total(name).alias(name) for name in _ADDITIVE_COLUMNS)
    )


def speed_from_sums(sums: DataFrame) -> DataFrame:
    """Derive the output columns from ``speed_sums``."""
    return sums.select(*MINUTE_KEY, *named(**speed_measures()))


def trade_speed_1m(
    ticks: DataFrame,
    symbol: str | None = None,
    large_trade: float = LARGE_TRADE_THRESHOLD,
) -> DataFrame:
    """Compute per-minute trade count, mean and total size, and count of sizes >= ``large_trade``."""
    return speed_from_sums(speed_sums(filter_symbol(ticks, symbol), large_trade))


def trade_speed(ticks: DataFrame) -> DataFrame:
    """Compute per-minute trade count and mean and total size. The count includes null-size trades."""
    return trade_speed_1m(ticks).drop("large_trades_count")


def large_trades(
    ticks: DataFrame, large_trade: float = LARGE_TRADE_THRESHOLD
) -> DataFrame:
    """Count the trades of at least ``large_trade`` contracts in each minute."""
    return speed_sums(ticks, large_trade).select(*MINUTE_KEY, "large_trades_count")


def rolling_speed_sums(
    ticks: DataFrame, window_minutes: int, large_trade: float = LARGE_TRADE_THRESHOLD
) -> DataFrame:
    """Explode per-minute sums, rather than raw ticks, into one row per enclosing sliding window."""
    return (
        speed_sums(ticks, large_trade)
        .withColumn("back", explode(lit(list(range(window_minutes)))))
        .withColumn("window_start", col("minute") - interval(minutes=1) * col("back"))
        .select(*WINDOW_KEY, *_ADDITIVE_COLUMNS)
    )


def rolling_speed_from_sums(sums: DataFrame, window_minutes: int) -> DataFrame:
    """Derive the output columns from merged ``rolling_speed_sums``."""
    return sums.select(
        *WINDOW_KEY,
        "trades_count",
        (col("trades_count") / window_minutes).alias("trades_per_min"),
        try_divide("contracts_total", "sized_trades").alias("avg_contract_size"),
        "contracts_total",
        "large_trades_count",
    )


def _per_second_peaks(ticks: DataFrame) -> DataFrame:
    """Compute trade count, peak rates, longest gap and first and last timestamp per clock second.

    A trailing one-second window covers a prefix of the current clock second and a suffix of the
    previous one. Both are running sums, so the cost is linear and no subtraction is needed.
    """
    event_micros = col("at")
    in_current_second = col("own")
    per_timestamp = ticks.groupBy("symbol", epoch_micros("utc_now").alias("at")).agg(
        count("*").alias("trades"), total("size").alias("contracts")
    )
    key = ["second", "symbol"]
    ascending = ["micros", "own"]
    descending = [desc("micros"), desc("own")]
    trailing_sums = {
        f"peak_{name}": F.sum(when(in_current_second, col(name))).over(
            so_far(key, ascending)
        )
        + zeroifnull(
            F.sum(when(~in_current_second, col(name))).over(so_far(key, descending))
        )
        for name in ("trades", "contracts")
    }
    gap = event_micros - F.max(when(in_current_second, event_micros)).over(
        preceding_rows_window(key, ascending)
    )
    return (
        per_timestamp.withColumn("own", explode(lit([True, False])))
        .withColumn(
            "second",
            floor_div(event_micros, SECOND_MICROS) + (~in_current_second).cast("int"),
        )
        .withColumn("micros", pmod(event_micros, lit(SECOND_MICROS)))
        .withColumns({**trailing_sums, "pause": gap})
        .filter(in_current_second)
        .groupBy(key)
        .agg(
            F.sum("trades").alias("trades"),
            *(F.max(name).alias(name) for name in (*trailing_sums, "pause")),
            F.min(event_micros).alias("first_at"),
            F.max(event_micros).alias("last_at"),
        )
        .withColumn("minute", minute_of(from_epoch_micros(col("first_at"))))
    )


def peak_trade_rate(ticks: DataFrame) -> DataFrame:
    """Compute each minute's peak trailing-second trade count and volume, and longest trade gap.

    Trades are pre-aggregated by timestamp, so the clock resolution bounds the size of every window.
    """
    minute_window = Window.partitionBy(*MINUTE_KEY).orderBy("second")
    gap_before = col("first_at") - lag("last_at").over(minute_window)
    zero_gap = when(col("trades") > 1, 0)
    return (
        _per_second_peaks(ticks)
        .withColumn("pause", greatest("pause", gap_before, zero_gap))
        .groupBy(*MINUTE_KEY)
        .agg(
            F.sum("trades").alias("trades_per_min"),
            F.max("peak_trades").alias("peak_trades"),
            F.max("peak_contracts").alias("peak_contracts"),
            F.max("pause").alias("longest_pause_micros"),
        )
    )
