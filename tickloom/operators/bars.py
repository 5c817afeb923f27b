"""Order-flow bars.

Ticks are aggregated once into *partial bars*: the volumes at each price of a minute, and the
minute's first and last trade in each log. Every bar measure can be derived from these, and they can
be merged, so wider bars and incremental updates never rescan the ticks. Both steps aggregate before
they shuffle, neither needs a join, and ticks are never sorted.

Windows over one symbol's bars, here and in other modules, are bounded by the calendar rather than
by trading activity: a symbol has at most 1,440 bars a day regardless of its tick count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickloom.functions.clock import time_bucket
from tickloom.functions.columns import named
from tickloom.functions.numbers import total
from tickloom.operators.ends import (
    LOG_BLOCK_KEY,
    first_record,
    last_record,
    with_block_position,
)
from tickloom.operators.frames import so_far, time_first_key
from tickloom.operators.ticks import filter_symbol, minute_bucket, split_side_volume
from tickloom.runtime import broadcast_if_small, materialize
from tickloom.schemas import MINUTE_KEY

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
VOLUME_COLUMNS = (
    "contracts_total",
    "contracts_buy",
    "contracts_sell",
    "trades_count",
    "delta_contracts",
)
AT_HIGH_COLUMNS = ("contracts_buy_at_high", "contracts_sell_at_high")
AT_LOW_COLUMNS = ("contracts_buy_at_low", "contracts_sell_at_low")
POC_COLUMNS = ("poc_price", "poc_contracts")
BAR_MEASURES = (
    *PRICE_COLUMNS,
    *VOLUME_COLUMNS,
    *AT_HIGH_COLUMNS,
    *AT_LOW_COLUMNS,
    "cvd_contracts",
    *POC_COLUMNS,
    "tpo_levels",
)

TIMEFRAMES = (5, 15, 60, 1440)


def _level_sums() -> dict[str, Column]:
    return {
        "vol": total("size"),
        "vol_buy": total("buy_vol"),
        "vol_sell": total("sell_vol"),
        "trades": count("*"),
    }


def price_levels(ticks: DataFrame) -> DataFrame:
    """Aggregate volumes and trade count per minute and exact price. Null prices form a level."""
    with_side_volume = split_side_volume(minute_bucket(ticks))
    return with_side_volume.groupBy(*MINUTE_KEY, "price").agg(*named(**_level_sums()))


def build_partial_bars(
    ticks: DataFrame, key: Sequence[str] = MINUTE_KEY, **extra_sums: Column
) -> DataFrame:
    """Aggregate price levels (``is_level``) and each log's first and last trades in one pass."""
    level_key = [*key, "price"]
    log_key = list(dict.fromkeys([*key, *LOG_BLOCK_KEY]))
    is_level = grouping("price") == 0
    aggregates = {
        "is_level": is_level,
        **{
            name: when(is_level, expr)
            for name, expr in (_level_sums() | extra_sums).items()
        },
        "first_trade": when(~is_level, first_record("price")),
        "last_trade": when(~is_level, last_record("price")),
    }
    return (
        with_block_position(split_side_volume(minute_bucket(ticks)))
        .groupingSets([level_key, log_key], *log_key, "price")
        .agg(*named(**aggregates))
        .select(*level_key, *aggregates)
    )


def merge_partial_bars(
    parts: DataFrame, key: Sequence[str] = MINUTE_KEY, extra: Sequence[Column] = ()
) -> DataFrame:
    """Merge each bar's partials into one row per price and one with its first and last trade.

    ``extra`` holds aggregate expressions for any additional columns.
    """
    return parts.groupBy("price", *time_first_key(key), "is_level").agg(
        *(F.sum(name).alias(name) for name in _level_sums()),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        *extra,
    )


def _level_measures() -> dict[str, Column]:
    """Return the aggregate expressions for the bar measures derived from price levels.

    The point of control is the highest-volume level; ties go to the lowest price, nulls last.
    """
    vol = col("vol")
    poc_sort_key = when(vol.isNotNull(), struct(-vol, col("price").isNull(), "price"))
    return {
        "high_price": F.max("price"),
        "low_price": F.min("price"),
        "contracts_total": total(vol),
        "contracts_buy": total("vol_buy"),
        "contracts_sell": total("vol_sell"),
        "trades_count": total("trades"),
        "delta_contracts": total("vol_buy") - total("vol_sell"),
        "contracts_buy_at_high": max_by("vol_buy", "price"),
        "contracts_sell_at_high": max_by("vol_sell", "price"),
        "contracts_buy_at_low": min_by("vol_buy", "price"),
        "contracts_sell_at_low": min_by("vol_sell", "price"),
        "poc_price": min_by("price", poc_sort_key),
        "poc_contracts": F.max(vol),
        "tpo_levels": count(vol),
    }


def _aggregate_levels(levels: DataFrame, names: Sequence[str]) -> DataFrame:
    measures = _level_measures()
    return levels.groupBy(*MINUTE_KEY).agg(
        *(measures[name].alias(name) for name in names)
    )


def assemble_bars(
    parts: DataFrame, key: Sequence[str] = MINUTE_KEY, extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute every bar measure except cumulative delta. Spark prunes unselected measures."""
    measures = _level_measures() | {
        "open_price": F.min("first_trade")["price"],
        "close_price": F.max("last_trade")["price"],
    }
    ordered_measures = [
        measures[name].alias(name) for name in BAR_MEASURES if name in measures
    ]
    bars = parts.groupBy(*time_first_key(key)).agg(*ordered_measures, *extra)
    return bars.select(*key, *bars.columns[len(key) :])


def minute_bars(ticks: DataFrame) -> DataFrame:
    """Build one-minute bars without cumulative delta."""
    return assemble_bars(build_partial_bars(ticks))


def ohlc(ticks: DataFrame) -> DataFrame:
    """Return open, high, low and close prices per minute. Open and close may be null."""
    return minute_bars(ticks).select(*MINUTE_KEY, *PRICE_COLUMNS)


def bar_volumes(ticks: DataFrame) -> DataFrame:
    """Return volumes, trade count and delta per minute. The total includes unknown-side trades."""
    return _aggregate_levels(price_levels(ticks), VOLUME_COLUMNS)


def volume_at_high(ticks: DataFrame) -> DataFrame:
    """Return buy and sell volume at each minute's high, or null if the minute has no price."""
    return _aggregate_levels(price_levels(ticks), AT_HIGH_COLUMNS)


def volume_at_low(ticks: DataFrame) -> DataFrame:
    """Return buy and sell volume at each minute's low, or null if the minute has no price.

    A minute with a single price counts its volume at both the high and the low.
    """
    return _aggregate_levels(price_levels(ticks), AT_LOW_COLUMNS)


def point_of_control(levels: DataFrame) -> DataFrame:
    """Return each minute's highest-volume price and the volume at that price."""
    return _aggregate_levels(levels, POC_COLUMNS)


def tpo_levels(levels: DataFrame) -> DataFrame:
    """Count the price levels traded in each minute."""
    return _aggregate_levels(levels, ["tpo_levels"])


def minute_flow(ticks: DataFrame) -> DataFrame:
    """Compute the bar measures that do not need price levels, in a single aggregation."""
    return (
        split_side_volume(minute_bucket(ticks))
        .groupBy(*MINUTE_KEY)
        .agg(
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            total("size").alias("contracts_total"),
            (total("buy_vol") - total("sell_vol")).alias("delta_contracts"),
            count("*").alias("trades_count"),
        )
    )


def cumulative_delta(bars: DataFrame, key: Sequence[str] = MINUTE_KEY) -> DataFrame:
    """Add ``cvd_contracts``, the running sum of delta ordered by the key's last column."""
    *partition_cols, time_col = key
    return bars.withColumn(
        "cvd_contracts",
        F.sum("delta_contracts").over(so_far(partition_cols, [time_col])),
    )


def select_output_columns(
    bars: DataFrame, key: Sequence[str] = MINUTE_KEY
) -> DataFrame:
    """Select the bar columns in output schema order."""
    return bars.select(*key, *BAR_MEASURES)


def features_1m(ticks: DataFrame, symbol: str | None = None) -> DataFrame:
    """Build one bar per symbol and minute. Minutes without trades are omitted."""
    return select_output_columns(
        cumulative_delta(minute_bars(filter_symbol(ticks, symbol)))
    )


def multi_timeframe_bars(
    ticks: DataFrame, timeframes: Sequence[int] = TIMEFRAMES
) -> DataFrame:
    """Build bars for several timeframes, given in minutes, in one pass over the ticks."""
    key = ("symbol", "width_minutes", "bucket_start")
    bucketed_ticks = ticks.withColumn(
        "bucket_start", time_bucket("utc_now", math.gcd(*timeframes))
    )
    parts = (
        build_partial_bars(bucketed_ticks, ("symbol", "bucket_start"))
        .withColumn(
            "width_minutes", explode(lit(list(timeframes)).cast("array<bigint>"))
        )
        .withColumn("bucket_start", time_bucket("bucket_start", col("width_minutes")))
    )
    bars = assemble_bars(merge_partial_bars(parts, key), key)
    return select_output_columns(cumulative_delta(bars, key), key)


def volume_delta(levels: DataFrame) -> DataFrame:
    """Add ``delta``, buy minus sell volume."""
    return levels.withColumn("delta", col("vol_buy") - col("vol_sell"))


def volume_by_price(ticks: DataFrame) -> DataFrame:
    """Return each minute's footprint: total, buy and sell volume and delta per traded price."""
    return volume_delta(price_levels(ticks).drop("trades"))


def minute_ranges(ticks: DataFrame) -> DataFrame:
    """Return the high and low price of each minute."""
    return minute_flow(ticks).select(*MINUTE_KEY, "high_price", "low_price")


def ticks_with_extremes(ticks: DataFrame) -> DataFrame:
    """Join each trade to its minute's high and low, and flag trades at those prices."""
    price = col("price")
    extremes = broadcast_if_small(materialize(minute_ranges(ticks)))
    return (
        minute_bucket(ticks)
        .join(extremes, list(MINUTE_KEY))
        .select(
            "source_file",
            "seq",
            *MINUTE_KEY,
            "price",
            "size",
            "side",
            "high_price",
            "low_price",
            (price.isNotNull() & (price == col("high_price"))).alias("at_high"),
            (price.isNotNull() & (price == col("low_price"))).alias("at_low"),
        )
    )
