"""Daily volume profile metrics, computed only from trades with a price and a positive size."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, least, struct, when

from tickloom.functions.clock import to_day
from tickloom.functions.columns import named
from tickloom.functions.trades import has_priced_volume
from tickloom.operators.bars import minute_ranges, volume_by_price, volume_delta
from tickloom.operators.exact_sums import ExactSum
from tickloom.operators.frames import join_group_aggregates, so_far, union_all
from tickloom.operators.slices import SlicePartitioner, running_before, window_before
from tickloom.operators.ticks import minute_bucket
from tickloom.runtime import materialize
from tickloom.schemas import MINUTE_KEY

DAY_KEY = ("symbol", "day")


def _minute_levels(ticks: DataFrame) -> DataFrame:
    return volume_by_price(ticks.filter(has_priced_volume())).withColumn(
        "day", to_day("minute")
    )


def _day_levels(ticks: DataFrame, volume_sum: ExactSum) -> DataFrame:
    """Return ``vol`` and its limbs per day and price, summed exactly so equal volumes tie."""
    levels = (
        volume_sum.split(ticks.filter(has_priced_volume()))
        .groupBy("symbol", to_day("utc_now").alias("day"), "price")
        .agg(*(F.sum(limb).alias(limb) for limb in volume_sum.limbs))
    )
    return volume_sum.rounded(levels, "vol")


def _poc_sort_key(volume: Column) -> Column:
    """Build a sort key whose maximum is the point of control: highest volume, then lowest price."""
    return struct(volume.alias("vol"), (-col("price")).alias("cheapness"), "price")


def _has_oversized_day(ticks: DataFrame) -> bool:
    """Return whether any symbol and day has too many distinct prices to sort in one task."""
    return SlicePartitioner(
        ticks.withColumn("day", to_day("utc_now")), DAY_KEY, ["price"]
    ).needed


def _with_daily_aggregates(
    levels: DataFrame, is_oversized: bool, **sums: Column
) -> DataFrame:
    """Add the day's ``poc_price`` and the given daily sums to each price level."""
    aggregates = {**sums, "poc": F.max(_poc_sort_key(col("vol")))}
    if is_oversized:
        levels = join_group_aggregates(
            levels, levels.groupBy(*DAY_KEY).agg(*named(**aggregates)), DAY_KEY
        )
    else:
        day_window = Window.partitionBy(*DAY_KEY)
        levels = levels.withColumns(
            {name: agg.over(day_window) for name, agg in aggregates.items()}
        )
    return levels.withColumn("poc_price", col("poc.price")).drop("poc")


def daily_volume_profile(ticks: DataFrame) -> DataFrame:
    """Return daily volume and minutes traded per price, flagging the point of control."""
    levels = (
        _minute_levels(ticks)
        .groupBy(*DAY_KEY, "price")
        .agg(
            *(F.sum(name).alias(name) for name in ("vol", "vol_buy", "vol_sell")),
            count("*").alias("minutes_traded"),
        )
    )
    levels = _with_daily_aggregates(
        levels, _has_oversized_day(ticks), day_contracts=F.sum("vol")
    )
    return volume_delta(levels).select(
        *DAY_KEY,
        "price",
        "vol",
        "vol_buy",
        "vol_sell",
        "delta",
        "minutes_traded",
        (col("vol") / col("day_contracts")).alias("volume_share"),
        (col("price") == col("poc_price")).alias("is_poc"),
    )


def developing_poc(ticks: DataFrame) -> DataFrame:
    """Return the day's point of control (POC) as of the end of each minute.

    Cumulative volume per price level never decreases, so the POC is the running maximum over all
    levels and minutes. Levels with no trades in a minute do not need to be re-evaluated.
    """
    cumulative_volume = F.sum("vol").over(so_far(["price", *DAY_KEY], ["minute"]))
    poc = col("poc")
    prev_poc_price = lag(poc["price"]).over(
        Window.partitionBy(*DAY_KEY).orderBy("minute")
    )
    return (
        _minute_levels(ticks)
        .withColumn("built_up", cumulative_volume)
        .groupBy("minute", *DAY_KEY)
        .agg(F.max(_poc_sort_key(col("built_up"))).alias("best"))
        .withColumn("poc", F.max("best").over(so_far(DAY_KEY, ["minute"])))
        .select(
            *MINUTE_KEY,
            poc["price"].alias("poc_price"),
            poc["vol"].alias("poc_contracts"),
            (poc["price"] != prev_poc_price).eqNullSafe(True).alias("poc_moved"),
        )
    )


def daily_poc(ticks: DataFrame) -> DataFrame:
    """Return each day's point of control (highest-volume price) and its volume."""
    poc = F.max(_poc_sort_key(col("vol")))
    return (
        _day_levels(ticks, ExactSum(ticks, "size"))
        .groupBy(*DAY_KEY)
        .agg(poc["price"].alias("poc_price"), poc["vol"].alias("poc_contracts"))
    )


def _find_first_revisits(history: pa.Table) -> pa.Table:
    """Find one symbol's first POC revisits, checking only unvisited POCs in each day's range."""
    is_poc_row = history["minute"].is_null().to_numpy()
    pocs = history.filter(is_poc_row).sort_by("day")
    minutes = history.filter(~is_poc_row).sort_by("minute")
    lows, highs, days = (
        minutes[name].to_numpy() for name in ("low_price", "high_price", "day")
    )
    prices = pocs["poc_price"].to_numpy()
    revisit_idx = np.full(len(pocs), -1)
    day_offsets = [*np.searchsorted(days, pocs["day"].to_numpy()), len(minutes)]
    unvisited = np.array([], int)
    for day_idx, (start, end) in enumerate(pairwise(day_offsets)):
        day_lows = lows[start:end]
        day_highs = highs[start:end]
        levels = prices[unvisited]
        candidates = unvisited[(day_lows.min() <= levels) & (levels <= day_highs.max())]
        in_range = (day_lows <= prices[candidates, None]) & (
            prices[candidates, None] <= day_highs
        )
        revisit_idx[candidates] = np.where(
            in_range.any(axis=1), start + in_range.argmax(axis=1), -1
        )
        unvisited = np.append(unvisited[revisit_idx[unvisited] < 0], day_idx)
    revisits = minutes["minute"].take(pa.array(revisit_idx, mask=revisit_idx < 0))
    pocs = pocs.select([*DAY_KEY, "poc_price", "poc_contracts"])
    return pocs.append_column("revisit_minute", revisits)


def poc_revisits(ticks: DataFrame) -> DataFrame:
    """For each daily POC, find the first minute on a later day whose range contains it, if any.

    Ticks are aggregated to one row per minute and one per day, so each symbol's group size is
    bounded by its date range. A revisited POC leaves the search, and no pairwise join is needed.
    """
    pocs = daily_poc(ticks)
    ranges = minute_ranges(ticks.filter(has_priced_volume())).withColumn(
        "day", to_day("minute")
    )
    return (
        union_all([pocs, ranges])
        .groupBy("symbol")
        .applyInArrow(
            _find_first_revisits, f"{pocs.schema.toDDL()}, revisit_minute timestamp_ntz"
        )
        .withColumn(
            "days_until", datediff(to_day("revisit_minute"), "day").cast("bigint")
        )
    )


def value_area(ticks: DataFrame, share: float = 0.7) -> DataFrame:
    """Return the price range around each day's POC that contains ``share`` of the day's volume.

    The area expands greedily to the adjacent level with more volume, taking the lower price on a
    tie. This needs no loop: the smallest volume between the POC and a level determines when that
    level is added, so sorting by that running minimum, descending, reproduces the expansion order.
    """
    is_oversized = _has_oversized_day(ticks)
    running_agg = running_before if is_oversized else window_before
    volume_sum = ExactSum(ticks, "size")
    day_sums = {f"_day{limb}": F.sum(limb) for limb in volume_sum.limbs}
    levels = _with_daily_aggregates(
        _day_levels(ticks, volume_sum), is_oversized, **day_sums
    )
    levels = volume_sum.rounded(levels, "day_contracts", list(day_sums))
    vol = col("vol")
    direction = when(col("price") > col("poc_price"), 1).otherwise(-1)
    with_direction = (materialize(levels) if is_oversized else levels).withColumns(
        {"direction": direction, "outwards": direction * col("price")}
    )
    with_min_vol = running_agg(
        with_direction,
        [*DAY_KEY, "direction"],
        ["outwards"],
        F.min,
        lightest_before=vol,
    )
    with_min_vol = with_min_vol.withColumn("hindrance", -least("lightest_before", vol))
    limbs = {limb: col(limb) for limb in volume_sum.limbs}
    with_cum_vol = running_agg(
        with_min_vol, DAY_KEY, ["hindrance", "direction", "outwards"], F.sum, **limbs
    )
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    is_below_target = denominator * col("held") < numerator * col("day_contracts")
    return (
        volume_sum.rounded(with_cum_vol, "held")
        .filter(is_below_target)
        .groupBy(*DAY_KEY, "day_contracts", "poc_price")
        .agg(
            F.min("price").alias("area_low"),
            F.max("price").alias("area_high"),
            count("*").alias("area_levels"),
            F.sum("vol").alias("area_contracts"),
        )
    )


def running_vwap(ticks: DataFrame) -> DataFrame:
    """Return each minute's VWAP and the cumulative daily VWAP through that minute."""
    running_window = so_far(["symbol", to_day("minute")], ["minute"])
    day_contracts = F.sum("contracts").over(running_window)
    return (
        minute_bucket(ticks.filter(has_priced_volume()))
        .groupBy(*MINUTE_KEY)
        .agg(
            F.sum("size").alias("contracts"),
            F.sum(col("price") * col("size")).alias("paid"),
        )
        .select(
            *MINUTE_KEY,
            "contracts",
            (col("paid") / col("contracts")).alias("minute_vwap"),
            day_contracts.alias("day_contracts"),
            (F.sum("paid").over(running_window) / day_contracts).alias("day_vwap"),
        )
    )
