"""Closed-form models based on per-symbol means and covariances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    covar_samp,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.schemas import MINUTE_KEY

# A correlation matrix with a determinant below this is treated as singular (collinear metrics).
_SINGULARITY_TOLERANCE = 1e-6


def symbol_z_score(metric: ColumnLike) -> Column:
    """Return the per-symbol z-score (sample standard deviation); null if all values are equal."""
    symbol_window = Window.partitionBy("symbol")
    metric = as_column(metric)
    has_variance = F.min(metric).over(symbol_window) < F.max(metric).over(symbol_window)
    centred = metric - avg(metric).over(symbol_window)
    return when(
        has_variance, try_divide(centred, stddev_samp(metric).over(symbol_window))
    )


def delta_volume_ratio() -> Column:
    """Return a bar's delta divided by its volume, or 0 if it has no volume."""
    return zeroifnull(try_divide("delta_contracts", "contracts_total"))


def fit_price_impact(bars: DataFrame, min_bars: int = 3) -> DataFrame:
    """Fit a per-symbol least-squares regression of open-to-close price change on delta."""
    price_change = col("close_price") - col("open_price")
    delta = when(price_change.isNotNull(), col("delta_contracts"))
    can_fit = (count(price_change) >= min_bars) & (F.min(delta) < F.max(delta))
    covariance = covar_pop(delta, price_change)
    slope = when(can_fit, try_divide(covariance, var_pop(delta)))
    r_squared = try_divide(slope * covariance, var_pop(price_change))
    return bars.groupBy("symbol").agg(
        count(price_change).alias("bars_used"),
        slope.alias("slope"),
        (avg(price_change) - slope * avg(delta)).alias("intercept"),
        when(F.min(price_change) < F.max(price_change), r_squared).alias("r_squared"),
    )


def unusual_minutes(
    bars: DataFrame, threshold: float = 16, min_bars: int = 30
) -> DataFrame:
    """Flag outlier bars by the squared Mahalanobis distance of volume, delta and trade count.

    The score is null if the symbol has too few bars or its metrics are constant or collinear.
    """
    symbol_window = Window.partitionBy("symbol")
    metrics = {"x": "contracts_total", "y": "delta_contracts", "z": "trades_count"}
    x, y, z, xy, xz, yz = map(col, ("x", "y", "z", "xy", "xz", "yz"))
    # Invert the 3x3 correlation matrix by dividing its adjugate by its determinant.
    determinant = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    squared_terms = (
        (1 - yz * yz) * x * x + (1 - xz * xz) * y * y + (1 - xy * xy) * z * z
    )
    cross_terms = (
        (xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z
    )
    can_score = (col("bars") >= min_bars) & (determinant >= _SINGULARITY_TOLERANCE)
    score = when(can_score, (squared_terms + 2 * cross_terms) / determinant)
    return (
        bars.withColumns(
            {axis: symbol_z_score(metric) for axis, metric in metrics.items()}
        )
        .withColumns(
            {pair: covar_samp(*pair).over(symbol_window) for pair in ("xy", "xz", "yz")}
        )
        .withColumn("bars", count("*").over(symbol_window))
        .select(*MINUTE_KEY, score.alias("score"))
        .withColumn("unusual", (col("score") > threshold).eqNullSafe(True))
    )
