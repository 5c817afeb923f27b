"""Detect persistent buying, selling and quiet regimes with a hidden Markov model (Rabiner, 1989).

Each minute's observations are its delta-to-volume ratio and order book imbalance, modelled as
regime-dependent Gaussian emissions. For minutes without quotes, the imbalance is treated as
missing. Selling and buying are constrained to be symmetric, which prevents label switching.

Each sequence covers one symbol and day, at most 1,440 minutes. Each expectation-maximisation (EM)
iteration is a Spark job over the sequences that returns a few dozen sufficient statistics.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    pandas_udf,
    sort_array,
    struct,
)

from tickloom.functions.clock import to_day
from tickloom.functions.numbers import finite_or_null
from tickloom.models.moments import delta_volume_ratio
from tickloom.models.store import load_parameters, save_parameters
from tickloom.operators.frames import so_far

REGIMES = ("selling", "quiet", "buying")
OBSERVATION_COLUMNS = ("flow", "imbalance")

_MIN_VARIANCE = 1e-4
_SEQUENCES_PER_BATCH = 256


class RegimeModel(NamedTuple):
    """HMM parameters: transition probabilities, per-regime means and shared variances."""

    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def log_densities(self, obs: np.ndarray) -> np.ndarray:
        """Return log densities by sequence, minute and regime, ignoring NaNs and padding."""
        squared_z = (obs[:, :, None, :] - self.means) ** 2 / self.variances
        return -0.5 * np.nansum(squared_z + np.log(2 * np.pi * self.variances), axis=3)


_INITIAL_MODEL = RegimeModel(
    transitions=np.full((3, 3), 0.05) + 0.85 * np.eye(3),
    means=np.outer([-1, 0, 1], [0.4, 0.2]),
    variances=np.array([0.2, 0.05]),
)


def day_sequences(dataset: DataFrame) -> DataFrame:
    """Return one row per symbol and day, with its bars sorted by minute."""
    bar = struct(
        "minute",
        "contracts_total",
        "delta_contracts",
        finite_or_null(delta_volume_ratio()).alias("flow"),
        finite_or_null("imbalance_avg").alias("imbalance"),
    )
    sorted_bars = sort_array(collect_list(bar)).alias("bars")
    return dataset.groupBy("symbol", to_day("minute").alias("day")).agg(sorted_bars)


def _iter_padded_batches(
    features: list[pd.Series],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch sequences by length, yielding row indices, padded observations and a validity mask."""
    lengths = features[0].map(len).to_numpy()
    sorted_indices = np.argsort(lengths)
    for start in range(0, len(lengths), _SEQUENCES_PER_BATCH):
        indices = sorted_indices[start : start + _SEQUENCES_PER_BATCH]
        mask = np.arange(lengths[indices].max()) < lengths[indices, None]
        obs = np.full((*mask.shape, len(features)), np.nan)
        obs[mask] = np.column_stack(
            [np.concatenate(s.iloc[indices].tolist()) for s in features]
        )
        yield indices, obs, mask


def _compute_sufficient_stats(
    model: RegimeModel, obs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Run forward-backward (E-step) and return the packed statistics for ``_reestimate_model``."""
    log_density = model.log_densities(obs)
    max_log_density = log_density.max(axis=2, keepdims=True)
    density = np.exp(log_density - max_log_density)
    forward = np.empty_like(density)
    scale = np.empty_like(max_log_density)
    prior = np.full(len(REGIMES), 1 / len(REGIMES))
    for t in range(obs.shape[1]):
        joint = prior * density[:, t]
        scale[:, t] = joint.sum(axis=1, keepdims=True)
        forward[:, t] = joint / scale[:, t]
        prior = forward[:, t] @ model.transitions

    backward = np.ones_like(density)
    transition_counts = np.zeros_like(model.transitions)
    for t in range(obs.shape[1] - 1, 0, -1):
        message = density[:, t] * backward[:, t] / scale[:, t]
        backward[:, t - 1] = message @ model.transitions.T
        transition_counts += model.transitions * (
            forward[:, t - 1].T @ (message * mask[:, t, None])
        )

    posteriors = (forward * backward)[mask].T
    values = np.nan_to_num(obs[mask])
    moments = [
        posteriors @ power for power in (~np.isnan(obs[mask]), values, values * values)
    ]
    log_likelihood = (np.log(scale) + max_log_density).sum()
    return np.concatenate(
        [[log_likelihood, mask.sum()], transition_counts.ravel(), np.ravel(moments)]
    )


def _reestimate_model(stats: np.ndarray) -> tuple[RegimeModel, float]:
    """Return the updated model (M-step) and the previous model's log-likelihood per minute.

    Buying and selling statistics are pooled to enforce symmetry. The initial model acts as a prior
    with the weight of one pseudo-observation.
    """
    (log_likelihood, minutes), counts, moments = np.split(
        stats, [2, 2 + len(REGIMES) ** 2]
    )
    counts = (counts + counts[::-1]).reshape(
        len(REGIMES), -1
    ) + _INITIAL_MODEL.transitions
    weight, obs_sum, obs_sq_sum = moments.reshape(3, len(REGIMES), -1)
    means = (obs_sum - obs_sum[::-1] + _INITIAL_MODEL.means) / (
        weight + weight[::-1] + 1
    )
    scatter = (obs_sq_sum - 2 * means * obs_sum + weight * means * means).sum(axis=0)
    variances = (scatter + _INITIAL_MODEL.variances) / (weight.sum(axis=0) + 1)
    transitions = counts / counts.sum(axis=1, keepdims=True)
    return (
        RegimeModel(transitions, means, variances.clip(_MIN_VARIANCE)),
        log_likelihood / minutes,
    )


def _aggregate_sufficient_stats(sequences: DataFrame, model: RegimeModel) -> np.ndarray:
    def compute_batch_stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, obs, mask in _iter_padded_batches(
                [batch[name] for name in OBSERVATION_COLUMNS]
            ):
                yield pd.DataFrame(
                    {"value": _compute_sufficient_stats(model, obs, mask)}
                ).reset_index()

    features = sequences.select(*(f"bars.{name}" for name in OBSERVATION_COLUMNS))
    stats = features.mapInPandas(compute_batch_stats, "index bigint, value double")
    return np.array(
        [value for _, value in sorted(stats.groupBy("index").sum("value").collect())]
    )


def fit_regimes(
    sequences: DataFrame, model_path: str, max_passes: int = 20, tolerance: float = 1e-3
) -> None:
    """Fit one model to all sequences with EM and save it.

    Stops early once the log-likelihood per minute improves by less than ``tolerance``.
    """
    model, best_log_likelihood = _INITIAL_MODEL, -np.inf
    for _ in range(0 if sequences.isEmpty() else max_passes):
        model, log_likelihood = _reestimate_model(
            _aggregate_sufficient_stats(sequences, model)
        )
        if log_likelihood - best_log_likelihood < tolerance:
            break
        best_log_likelihood = log_likelihood
    parameters = {name: values.tolist() for name, values in model._asdict().items()}
    save_parameters(sequences.sparkSession, model_path, parameters)


def _viterbi_decode(
    model: RegimeModel, obs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path of each sequence. Padded positions repeat the final state."""
    log_density = model.log_densities(obs)
    best_scores = log_density[:, 0]
    backpointers = np.empty(log_density.shape, np.int32)
    for t in range(1, obs.shape[1]):
        path_scores = best_scores[:, :, None] + np.log(model.transitions)
        is_valid = mask[:, t, None]
        backpointers[:, t] = np.where(
            is_valid, path_scores.argmax(axis=1), np.arange(len(REGIMES))
        )
        best_scores = np.where(
            is_valid, path_scores.max(axis=1) + log_density[:, t], best_scores
        )
    paths = np.empty(mask.shape, np.int32)
    paths[:, -1] = best_scores.argmax(axis=1)
    for t in range(obs.shape[1] - 1, 0, -1):
        paths[:, t - 1] = backpointers[np.arange(len(paths)), t, paths[:, t]]
    return paths


def predict_regimes(sequences: DataFrame, model_path: str) -> DataFrame:
    """Label each bar with its ``regime`` by Viterbi-decoding each day with the saved model."""
    parameters = load_parameters(sequences.sparkSession, model_path)
    model = RegimeModel(
        **{name: np.array(values) for name, values in parameters.items()}
    )

    @pandas_udf("array<int>")
    def decode(flow: pd.Series, imbalance: pd.Series) -> pd.Series:
        decoded = np.empty(len(flow), object)
        for indices, obs, mask in _iter_padded_batches([flow, imbalance]):
            for index, path, row_mask in zip(
                indices, _viterbi_decode(model, obs, mask), mask
            ):
                decoded[index] = path[row_mask]
        return pd.Series(decoded)

    return (
        sequences.withColumn(
            "state", decode(*(f"bars.{name}" for name in OBSERVATION_COLUMNS))
        )
        .select("symbol", "day", inline(arrays_zip("bars", "state")))
        .select(
            "symbol", "day", "bars.*", lit(list(REGIMES))[col("state")].alias("regime")
        )
    )


def build_regime_segments(labelled_bars: DataFrame) -> DataFrame:
    """Return one row per contiguous run of a regime within a day, with the preceding regime."""
    day_key = ["symbol", "day"]
    previous_regime = lag("regime").over(Window.partitionBy(day_key).orderBy("minute"))
    segment_id = count_if(col("regime") != col("previous")).over(
        so_far(day_key, ["minute"])
    )
    return (
        labelled_bars.withColumn("previous", previous_regime)
        .withColumn("stretch", segment_id)
        .groupBy(*day_key, "stretch", "regime")
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            min_by("previous", "minute").alias("previous_regime"),
            count("*").alias("bars"),
            F.sum("contracts_total").alias("contracts_total"),
            F.sum("delta_contracts").alias("delta_contracts"),
            avg("imbalance").alias("imbalance_avg"),
        )
        .drop("day", "stretch")
    )
