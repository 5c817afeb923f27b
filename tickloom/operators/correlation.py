"""Pairwise correlations between the instruments of a venue.

A self-join on a venue's minutes would emit a row for every pair in every minute. Instead, symbols
are hash-partitioned into tiles of bounded size, and each task computes all the sums for two tiles
over one week with a few matrix products. A task emits a pair once, and only if it shares a minute.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    substring_index,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.clock import epoch_minutes, floor_div
from tickloom.operators.components import connected_components
from tickloom.operators.frames import join_group_aggregates, merge_aggregates
from tickloom.runtime import materialize, spread

TILE_SYMBOLS = 128
PERIOD_MINUTES = 7 * 1440
MIN_SHARED_MINUTES = 10

_PAIR_KEY = ("symbol_a", "symbol_b", "venue")
_SERIES = ("price", "delta")
_MOMENTS = ("mean_a", "mean_b", "squares_a", "squares_b", "products")
_MOMENTS_SCHEMA = ", ".join(
    [f"{name} string" for name in _PAIR_KEY]
    + ["n bigint"]
    + [f"{series}_{moment} double" for series in _SERIES for moment in _MOMENTS]
)


def _minute_changes(bars: DataFrame) -> DataFrame:
    symbol_window = Window.partitionBy("symbol").orderBy("minute_no")
    is_consecutive = lag("minute_no").over(symbol_window) == col("minute_no") - 1
    change = when(
        is_consecutive, col("close_price") - lag("close_price").over(symbol_window)
    )
    return (
        bars.where(col("symbol").contains(":"))
        .withColumn("minute_no", epoch_minutes("minute"))
        .select(
            substring_index("symbol", ":", -1).alias("venue"),
            floor_div(col("minute_no"), PERIOD_MINUTES).alias("period"),
            "symbol",
            "minute_no",
            change.alias("price"),
            col("delta_contracts").alias("delta"),
        )
        .dropna(subset=["price"])
    )


def _pair_moments(
    values: np.ndarray, mask: np.ndarray, pair_counts: np.ndarray
) -> list[np.ndarray]:
    """Compute ``_MOMENTS`` for each row pair of a symbol-by-minute matrix, over shared minutes."""
    median = np.nanmedian(values, axis=1, keepdims=True)
    centred = np.nan_to_num(values - median)
    sums = centred @ mask.T
    mean = median + sums / pair_counts
    squares = np.maximum((centred * centred) @ mask.T - sums * sums / pair_counts, 0)
    products = centred @ centred.T - sums * sums.T / pair_counts

    # Detect constant series exactly using integer ranks, so rounding error cannot add variance.
    ranks = np.nan_to_num(
        pd.DataFrame(values).rank(axis=1, method="min").to_numpy() - 1
    )
    rank_sums = (ranks @ mask.T).astype(np.int64)
    is_constant = ((ranks * ranks) @ mask.T).astype(
        np.int64
    ) * pair_counts == rank_sums * rank_sums
    constant_value = np.take_along_axis(
        np.sort(values, axis=1), rank_sums // pair_counts, axis=1
    )
    mean = np.where(is_constant, constant_value, mean)
    squares = np.where(is_constant, 0, squares)
    return [
        mean,
        mean.T,
        squares,
        squares.T,
        np.where(is_constant | is_constant.T, 0, products),
    ]


def _tile_moments(key: tuple, changes: pd.DataFrame) -> pd.DataFrame:
    venue, _, low_tile, high_tile = key
    row_idx, symbols = pd.factorize(changes["symbol"], sort=True)
    col_idx, minutes = pd.factorize(changes["minute_no"])
    mask = np.zeros((len(symbols), len(minutes)))
    mask[row_idx, col_idx] = 1
    pair_counts = (mask @ mask.T).astype(np.int64)

    tile_ids = np.empty(len(symbols), np.int64)
    tile_ids[row_idx] = changes["tile"]
    is_assigned_pair = (low_tile == high_tile) | (tile_ids[:, None] != tile_ids)
    a, b = np.nonzero(np.triu((pair_counts > 0) & is_assigned_pair, 1))

    pairs = {
        "symbol_a": symbols[a],
        "symbol_b": symbols[b],
        "venue": venue,
        "n": pair_counts[a, b],
    }
    for series in _SERIES:
        values = np.full(mask.shape, np.nan)
        values[row_idx, col_idx] = changes[series]
        moments = _pair_moments(values, mask, np.maximum(pair_counts, 1))
        pairs |= {
            f"{series}_{name}": matrix[a, b] for name, matrix in zip(_MOMENTS, moments)
        }
    return pd.DataFrame(pairs)


def _period_moments(changes: DataFrame, tile_symbols: int) -> DataFrame:
    tile_counts = changes.groupBy("venue", "period").agg(
        ceil(count_distinct("symbol") / tile_symbols).alias("tiles")
    )
    task_key = ("venue", "period", "low_tile", "high_tile")
    tiled = (
        join_group_aggregates(changes, tile_counts, ["venue", "period"])
        .withColumn("tile", pmod(xxhash64("symbol"), col("tiles")))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumn("low_tile", least("tile", "other"))
        .withColumn("high_tile", greatest("tile", "other"))
        .drop("tiles", "other")
    )
    return (
        spread(tiled, *task_key)
        .groupBy(*task_key)
        .applyInPandas(_tile_moments, _MOMENTS_SCHEMA)
    )


def _pooled_correlation(series: str) -> Column:
    """Compute Pearson correlation from each period's moments and offsets from the overall means."""
    n = col("n")
    offset_a = col(f"{series}_offset_a")
    offset_b = col(f"{series}_offset_b")

    def root_sum_squares(side: str, offset: Column) -> Column:
        squares = col(f"{series}_squares_{side}")
        mean = col(f"{series}_mean_{side}")
        has_variance = (F.max(squares) > 0) | (F.min(mean) < F.max(mean))
        return when(has_variance, sqrt(F.sum(squares + n * offset * offset)))

    products = F.sum(col(f"{series}_products") + n * offset_a * offset_b)
    return try_divide(
        products, root_sum_squares("a", offset_a) * root_sum_squares("b", offset_b)
    )


def symbol_correlations(
    bars: DataFrame,
    min_shared_minutes: int = MIN_SHARED_MINUTES,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Compute one-minute price change and delta correlations for symbol pairs within a venue.

    A venue is the text after a symbol's last colon. Both correlations use the minutes in which both
    symbols have a change from the previous minute, and are null if either series is constant.
    """
    moments = _period_moments(materialize(_minute_changes(bars)), tile_symbols)
    n = col("n")
    pair_window = Window.partitionBy(*_PAIR_KEY)
    offsets = {}
    for series in _SERIES:
        for side in "ab":
            mean = col(f"{series}_mean_{side}")
            overall_mean = F.sum(n * mean).over(pair_window) / F.sum(n).over(
                pair_window
            )
            offsets[f"{series}_offset_{side}"] = mean - overall_mean
    return (
        moments.withColumns(offsets)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum(n).alias("shared_minutes"),
            *(
                _pooled_correlation(series).alias(f"{series}_corr")
                for series in _SERIES
            ),
        )
        .where(col("shared_minutes") >= min_shared_minutes)
    )


def comoving_groups(
    symbols: DataFrame, correlations: DataFrame, min_corr: float = 0.4
) -> DataFrame:
    """Group symbols into connected components linked by price correlation of at least ``min_corr``.

    Every symbol in ``symbols`` gets a row. A group is identified by its first symbol in sort order.
    """
    correlated_pairs = correlations.where(col("price_corr") >= min_corr)
    edges = materialize(correlated_pairs.select("symbol_a", "symbol_b"))
    roots = connected_components(edges, "symbol_a", "symbol_b").withColumnRenamed(
        "node", "symbol"
    )
    endpoints = edges.select(explode(array("symbol_a", "symbol_b")).alias("symbol"))
    non_root_counts = roots.groupBy(col("root").alias("group_symbol")).agg(
        count("*").alias("others")
    )
    symbol_tables = [
        symbols.select("symbol").distinct(),
        roots,
        endpoints.groupBy("symbol").count(),
    ]
    members = merge_aggregates(symbol_tables, ["symbol"])
    members = members.withColumn("group_symbol", coalesce("root", "symbol"))
    return join_group_aggregates(
        members, non_root_counts, ["group_symbol"], "left"
    ).select(
        "symbol",
        "group_symbol",
        (zeroifnull("others") + 1).alias("group_size"),
        zeroifnull("count").alias("links"),
    )
