"""Data points for a report's line charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, zeroifnull

from tickloom.operators.frames import as_measures, existing_columns, union_all
from tickloom.operators.leaderboards import latest_rows
from tickloom.schemas import MINUTE_KEY

# The dataset columns plotted in a report.
CHART_SERIES = (
    "cvd_contracts",
    "delta_contracts",
    "contracts_total",
    "imbalance_avg",
    "spread_avg",
    "trades_per_min",
    "contracts_buy",
    "contracts_sell",
)
CHART_ROWS = 500


def fill_series_nulls(features: DataFrame) -> DataFrame:
    """Fill missing series values with 0 so that lines have no gaps."""
    return features.fillna(0, subset=existing_columns(features, CHART_SERIES))


def chart_series(
    features: DataFrame, last_n: int = CHART_ROWS, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each group's latest rows to one row per bar and ``series``, indexed from 0."""
    recent = fill_series_nulls(latest_rows(features, last_n, by))
    id_columns = list(dict.fromkeys([*by, *MINUTE_KEY]))
    points = as_measures(
        recent, existing_columns(features, CHART_SERIES), [*id_columns, "idx"]
    )
    return points.select(*id_columns, col("measure").alias("series"), "idx", "value")


def scale_series(
    series: DataFrame,
    width: int = 900,
    height: int = 220,
    pad: int = 20,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add canvas coordinates ``x`` and ``y``, with ``y`` increasing downwards.

    Each series is min-max scaled to fill the canvas. A constant series is drawn along the bottom,
    and a single point at the left.
    """
    window = Window.partitionBy(*by, "series")
    min_value = F.min("value").over(window)
    max_value = F.max("value").over(window)
    x_offset = try_divide(col("idx") * (width - 2 * pad), F.max("idx").over(window))
    y_offset = try_divide(
        (max_value - col("value")) * (height - 2 * pad), max_value - min_value
    )
    return series.withColumns(
        {
            "x": pad + zeroifnull(x_offset),
            "y": pad + coalesce(y_offset, lit(height - 2 * pad)),
        }
    )


def pooled_and_symbol_charts(
    features: DataFrame, last_n: int = CHART_ROWS
) -> DataFrame:
    """Return scaled points for one chart across all symbols (``pooled``) and one per symbol."""
    return union_all(
        scale_series(chart_series(features, last_n, by), by=by).select(
            lit(not by).alias("pooled"), "*"
        )
        for by in ((), ("symbol",))
    )
