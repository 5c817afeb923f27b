"""Train a model on a feature folder once, then use it to score the same or a later folder."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.clock import utc_literal
from tickloom.models import clusters, markov, next_minute
from tickloom.plans.features import load_features
from tickloom.runtime import materialize
from tickloom.sources.exports import export_parquet


class ModelSpec(NamedTuple):
    """The functions that build a model's training data, fit the model and score a dataset."""

    training_rows: Callable[[DataFrame], DataFrame]
    fit: Callable[[DataFrame, str], None]
    score: Callable[[DataFrame, str], DataFrame]


def _score_direction(dataset: DataFrame, path: str) -> DataFrame:
    examples = next_minute.direction_examples(dataset, every_bar=True)
    return next_minute.score_direction(examples, path)


def _score_volume(dataset: DataFrame, path: str) -> DataFrame:
    return next_minute.score_volume(
        next_minute.volume_examples(dataset, every_bar=True), path
    )


def _score_states(dataset: DataFrame, path: str) -> DataFrame:
    return clusters.assign_clusters(clusters.state_scores(dataset), path)


def _score_regimes(dataset: DataFrame, path: str) -> DataFrame:
    return markov.predict_regimes(markov.day_sequences(dataset), path)


MODELS = {
    "direction": ModelSpec(
        next_minute.direction_examples, next_minute.fit_direction, _score_direction
    ),
    "volume": ModelSpec(
        next_minute.volume_examples, next_minute.fit_volume, _score_volume
    ),
    "states": ModelSpec(clusters.state_scores, clusters.fit_states, _score_states),
    "regimes": ModelSpec(markov.day_sequences, markov.fit_regimes, _score_regimes),
}


def train(
    spark: SparkSession,
    model: ModelSpec,
    feature_folder: str,
    model_path: str,
    cutoff: datetime | None = None,
) -> None:
    """Fit a model on all minutes, or only those before ``cutoff``, and save it."""
    dataset = load_features(spark, feature_folder).joined()
    train_df = (
        dataset.filter(col("minute") < utc_literal(cutoff)) if cutoff else dataset
    )
    model.fit(materialize(model.training_rows(train_df)), model_path)


def score(
    spark: SparkSession,
    model: ModelSpec,
    feature_folder: str,
    model_path: str,
    out: str,
) -> DataFrame:
    """Write a saved model's predictions for every bar, including the latest, and return them."""
    predictions = model.score(load_features(spark, feature_folder).joined(), model_path)
    return export_parquet(predictions, out)
