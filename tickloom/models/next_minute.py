"""Predict the next minute's order flow direction and traded volume.

Each linear model is shared across symbols and uses symbol-agnostic features, so it also applies to
unseen symbols. Features use only the current and earlier bars, avoiding look-ahead bias. A fitted
model is saved as a small table of weights, and scoring is a plain column expression.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    lead,
    lit,
    log,
    log1p,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions.clock import interval, utc_literal
from tickloom.functions.columns import named
from tickloom.functions.numbers import finite_or_null
from tickloom.models.moments import delta_volume_ratio
from tickloom.models.store import load_parameters, save_parameters
from tickloom.schemas import MINUTE_KEY

INTERCEPT = "intercept"

# A small L2 penalty keeps the fit well defined when features are collinear.
_RIDGE_PENALTY = 1e-4


def _build_examples(
    bars: DataFrame,
    metrics: Mapping[str, Column],
    window_sizes: Sequence[int],
    every_bar: bool,
    **targets: Column,
) -> DataFrame:
    """Build examples labelled with the ``targets`` of the bar exactly one minute later.

    ``features`` holds each metric and its trailing mean for each window size, in bars. Bars with no
    next-minute bar are dropped unless ``every_bar`` is set, which keeps them with null targets so
    that the latest bar can be scored.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("minute")
    features = {name: col(name) for name in metrics} | {
        f"{name}_{size}": avg(name).over(symbol_window.rowsBetween(1 - size, 0))
        for name in metrics
        for size in window_sizes
    }
    labels = {name: lead(value).over(symbol_window) for name, value in targets.items()}
    feature_struct = struct(
        *(zeroifnull(finite_or_null(name)).alias(name) for name in features)
    )
    has_next_minute = col("next_minute") == col("minute") + interval(minutes=1)
    return (
        bars.withColumns(dict(metrics))
        .withColumns(
            {**features, **labels, "next_minute": lead("minute").over(symbol_window)}
        )
        .filter(has_next_minute | lit(every_bar))
        .withColumns({name: when(has_next_minute, col(name)) for name in targets})
        .select(
            *MINUTE_KEY,
            "contracts_total",
            "next_minute",
            feature_struct.alias("features"),
            *targets,
        )
    )


def split_examples(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets by whether the label was known before ``cutoff``."""
    is_before_cutoff = col("next_minute") < utc_literal(cutoff)
    return examples.filter(is_before_cutoff), examples.filter(~is_before_cutoff)


def _fit(
    examples: DataFrame, label: Column, estimator: Estimator
) -> dict[str, float] | None:
    if examples.isEmpty():
        return None
    names = examples.schema["features"].dataType.names
    vector = array_to_vector(array(*(col("features")[name] for name in names)))
    model = estimator.fit(
        examples.select(*named(features=vector, label=label.cast("double")))
    )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(names, model.coefficients.toArray().tolist())),
    }


def _linear_score(spark: SparkSession, model_path: str) -> Column:
    weights = load_parameters(spark, model_path)
    intercept = lit(weights.pop(INTERCEPT))
    return sum(
        (col("features")[name] * weight for name, weight in weights.items()), intercept
    )


def direction_examples(dataset: DataFrame, every_bar: bool = False) -> DataFrame:
    """Build examples labelled with ``next_positive``: whether the next minute's delta exceeds 0."""
    known_side_volume = col("contracts_buy") + col("contracts_sell")
    metrics = {
        "flow": delta_volume_ratio(),
        "imbalance": col("imbalance_avg"),
        "known_sides": try_divide(known_side_volume, "contracts_total"),
        "move": signum(col("close_price") - col("open_price")),
    }
    is_positive = col("delta_contracts") > 0
    return _build_examples(
        dataset, metrics, (3, 10), every_bar, next_positive=is_positive
    )


def fit_direction(examples: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression. With no examples, the model always predicts 0.5."""
    weights = _fit(
        examples,
        col("next_positive"),
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4),
    )
    save_parameters(examples.sparkSession, model_path, weights or {INTERCEPT: 0.0})


def score_direction(examples: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's ``probability`` that the next minute's delta is positive."""
    probability = 1 / (1 + exp(-_linear_score(examples.sparkSession, model_path)))
    return examples.select(
        *MINUTE_KEY, "next_positive", probability.alias("probability")
    )


def _log_volume(volume: str) -> Column:
    return log1p(greatest(volume, lit(0.0)))


def volume_examples(bars: DataFrame, every_bar: bool = False) -> DataFrame:
    """Build examples labelled with ``next_contracts``: the next minute's volume."""
    metrics = {
        "log_volume": _log_volume("contracts_total"),
        "log_trades": log("trades_count"),
    }
    volume = col("contracts_total")
    return _build_examples(bars, metrics, (3, 10, 60), every_bar, next_contracts=volume)


def fit_volume(examples: DataFrame, model_path: str) -> None:
    """Fit and save a regression on log volume. With no examples, it predicts the current volume.

    Predicting the mean in log space approximates the median, which keeps the absolute error low
    when volume is long-tailed.
    """
    estimator = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    weights = _fit(examples, _log_volume("next_contracts"), estimator)
    baseline_weights = {INTERCEPT: 0.0, "log_volume": 1.0}
    save_parameters(examples.sparkSession, model_path, weights or baseline_weights)


def score_volume(examples: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's ``forecast`` of the next minute's volume."""
    estimate = finite_or_null(expm1(_linear_score(examples.sparkSession, model_path)))
    forecast = greatest(coalesce(estimate, "contracts_total"), lit(0.0)).alias(
        "forecast"
    )
    return examples.select(*MINUTE_KEY, "contracts_total", "next_contracts", forecast)
