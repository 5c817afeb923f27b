"""Validate models against NumPy references, holdout days and data with known ground truth."""

import itertools
import json
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests import rows
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.rows import at, trade
from tickloom.functions.clock import utc_literal
from tickloom.models import clusters, markov, next_minute
from tickloom.operators import bars
from tickloom.queries import inputs, learning
from tickloom.queries.features import BARS_SQL
from tickloom.runtime import create_local_dataframe


def load_holdout_examples(data_dir: str) -> pd.DataFrame:
    bars_pdf = run_sql(BARS_SQL, data_dir).to_pandas()
    next_bars_pdf = bars_pdf[bars_pdf.minute >= learning.TRAINING_CUTOFF].copy()
    next_bars_pdf["minute"] -= pd.Timedelta(minutes=1)
    return bars_pdf.merge(
        next_bars_pdf, on=["symbol", "minute"], suffixes=("_own", "_next")
    )


def test_direction_model_exceeds_auc_threshold_on_holdout(spark, market):
    predictions = learning.next_delta_model(spark, market).toPandas()
    holdout = load_holdout_examples(market)
    joined = predictions.merge(holdout, on=["symbol", "minute"])
    assert len(joined) == len(predictions) == len(holdout)
    assert (joined.next_positive == (joined.delta_contracts_next > 0)).all()
    assert joined.probability.between(0, 1).all()
    is_positive = joined.next_positive
    auc = (
        joined.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert auc > 0.7


def test_volume_forecast_beats_naive_baseline(spark, market):
    predictions = learning.volume_forecast(spark, market).toPandas()
    holdout = load_holdout_examples(market)
    joined = predictions.merge(holdout, on=["symbol", "minute"])
    assert len(joined) == len(predictions) == len(holdout)
    assert (joined.next_contracts == joined.contracts_total_next).all()
    baseline_mae = (joined.contracts_total - joined.next_contracts).abs().mean()
    assert (joined.forecast - joined.next_contracts).abs().mean() < 0.9 * baseline_mae


def test_predictions_are_valid_on_edge_case_rows(spark, odd_market):
    n_examples = len(load_holdout_examples(odd_market))
    direction = learning.next_delta_model(spark, odd_market).toPandas()
    volume = learning.volume_forecast(spark, odd_market).toPandas()
    assert direction.probability.between(0, 1).sum() == n_examples
    assert volume.forecast.between(0, 1e9).sum() == n_examples


def test_models_fall_back_to_baselines_without_training_data(spark, odd_market):
    early_cutoff = datetime(2000, 1, 1)
    direction = learning.next_delta_model(spark, odd_market, early_cutoff).toPandas()
    volume = learning.volume_forecast(spark, odd_market, early_cutoff).toPandas()
    assert set(direction.probability) == {0.5}
    assert np.allclose(volume.forecast, volume.contracts_total.clip(lower=0))


def test_models_fit_single_zero_variance_example(spark, tmp_path):
    constant_bars = bars.features_1m(
        rows.ticks(spark, [trade(at(minutes=i), 3) for i in range(2)])
    )
    direction = next_minute.direction_examples(
        constant_bars.withColumn("imbalance_avg", lit(0.0))
    )
    volume = next_minute.volume_examples(constant_bars)
    next_minute.fit_direction(direction, f"{tmp_path}/direction")
    next_minute.fit_volume(volume, f"{tmp_path}/volume")
    assert (
        next_minute.score_direction(direction, f"{tmp_path}/direction")
        .first()
        .probability
        == 1
    )
    forecast = next_minute.score_volume(volume, f"{tmp_path}/volume").first().forecast
    assert forecast == pytest.approx(3)


@pytest.mark.parametrize(
    "examples", [next_minute.direction_examples, next_minute.volume_examples]
)
def test_features_do_not_leak_future_data(spark, odd_market, examples):
    dataset = inputs.materialize_dataset(spark, odd_market)
    cutoff = utc_literal(datetime(2025, 3, 5, 23, 55))
    expected_df = examples(dataset.where(col("minute") < cutoff))
    assert_tables_equal(
        examples(dataset).where(col("next_minute") < cutoff), expected_df
    )


@pytest.mark.parametrize("tables", ["market", "odd_market"])
def test_anomaly_scores_match_squared_mahalanobis_distance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for symbol, symbol_bars in (
        run_sql(BARS_SQL, data_dir).to_pandas().groupby("symbol")
    ):
        values = symbol_bars[
            ["contracts_total", "delta_contracts", "trades_count"]
        ].to_numpy()
        scores = [None] * len(symbol_bars)
        if len(symbol_bars) >= 30 and np.ptp(values, axis=0).all():
            if np.linalg.det(np.corrcoef(values.T)) >= 1e-6:
                centred = values - values.mean(axis=0)
                scores = (
                    (centred @ np.linalg.inv(np.cov(values.T)) * centred)
                    .sum(axis=1)
                    .tolist()
                )
        minutes = (minute.to_pydatetime() for minute in symbol_bars.minute)
        expected += [
            (symbol, m, score, (score or 0) > 16) for m, score in zip(minutes, scores)
        ]
    assert_rows_equal(learning.unusual_minutes(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["market", "odd_market"])
def test_clusters_converge_with_low_inertia(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bars_pdf = run_sql(BARS_SQL, data_dir).to_pandas()
    clustered = (
        learning.regime_clusters(spark, data_dir)
        .toPandas()
        .merge(bars_pdf, on=["symbol", "minute"])
    )
    assert len(clustered) == len(bars_pdf)
    flow = (clustered.delta_contracts / clustered.contracts_total).where(
        clustered.contracts_total != 0, 0
    )
    for name, feature in zip(
        clusters.SCORE_COLUMNS,
        (np.log(clustered.trades_count), flow, clustered.tpo_levels),
    ):
        by_symbol = feature.groupby(clustered.symbol)
        z_score = (feature - by_symbol.transform("mean")) / by_symbol.transform("std")
        assert np.allclose(clustered[name], z_score.fillna(0))

    points = clustered[list(clusters.SCORE_COLUMNS)]
    centroids = points.groupby(clustered.cluster).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (sq_distances.argmin(axis=1) == clustered.cluster).mean() > 0.97
    total_sum_of_squares = ((points - points.mean()) ** 2).to_numpy().sum()
    assert (
        sq_distances[np.arange(len(clustered)), clustered.cluster].sum()
        < 0.45 * total_sum_of_squares
    )


def test_hmm_recovers_regimes_from_known_markov_chain(spark, tmp_path):
    rng = np.random.default_rng(1)
    observations = []
    true_regimes = {}
    for symbol, length in itertools.product("ABCD", (1, 150, 400)):
        state = 0
        for minute in range(length):
            state = state if rng.random() < 0.94 else int(rng.integers(-1, 2))
            timestamp = at(days=length, minutes=3 + minute)
            imbalance = rng.normal(0.1 * state, 0.15) if rng.random() < 0.7 else None
            observations.append(
                (symbol, timestamp, 100, rng.normal(30 * state, 20), imbalance)
            )
            true_regimes[symbol, timestamp] = markov.REGIMES[state + 1]
    feature_ddl = "contracts_total double, delta_contracts double, imbalance_avg double"
    dataset = create_local_dataframe(
        spark, f"symbol string, minute timestamp_ntz, {feature_ddl}", observations
    )
    sequences = markov.day_sequences(dataset)

    markov.fit_regimes(sequences.where("symbol != 'D'"), f"{tmp_path}/model")
    model = json.loads((tmp_path / "model").read_text())
    assert np.allclose(model["means"][2], [0.3, 0.1], atol=0.03)
    assert np.allclose(np.diag(model["transitions"]), 0.96, atol=0.03)
    predictions = markov.predict_regimes(
        sequences.where("symbol = 'D'"), f"{tmp_path}/model"
    ).collect()
    assert len(predictions) == 551
    assert (
        np.mean([true_regimes["D", row.minute] == row.regime for row in predictions])
        > 0.9
    )


def test_regime_segments_cover_all_bars_and_match_flow_direction(spark, market):
    segments = learning.hidden_regimes(spark, market).toPandas()
    assert segments.bars.sum() == len(run_sql(BARS_SQL, market))
    assert segments.bars.mean() > 4
    assert (segments.regime != segments.previous_regime).all()
    totals = segments.groupby("regime")[["delta_contracts", "contracts_total"]].sum()
    delta_ratio = totals.delta_contracts / totals.contracts_total
    assert delta_ratio.selling < -0.1 < delta_ratio.quiet < 0.1 < delta_ratio.buying
