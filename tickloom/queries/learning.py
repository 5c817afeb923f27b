"""Queries for cross-symbol correlations and models trained on the bars."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import clusters, markov, moments, next_minute
from tickloom.operators import bars, correlation
from tickloom.queries import inputs
from tickloom.queries.features import BARS_SQL
from tickloom.runtime import materialize

# Models are trained on data available before this time and scored on the rest.
TRAINING_CUTOFF = datetime(2025, 3, 6)


def symbol_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairwise price-change and order-flow correlations for symbols on the same venue."""
    return correlation.symbol_correlations(
        bars.minute_bars(inputs.ticks(spark, folder))
    )


SYMBOL_CORRELATIONS_SQL = f"""
WITH bars AS ({BARS_SQL}),
changes AS (
    SELECT b.symbol, string_split(b.symbol, ':')[-1] AS venue, b.minute,
           b.close_price - a.close_price AS change, b.delta_contracts AS delta
    FROM bars a JOIN bars b ON b.symbol = a.symbol AND b.minute = a.minute + INTERVAL 1 MINUTE
    WHERE contains(b.symbol, ':') AND change IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, venue, count(*) AS shared_minutes,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS price_corr,
       CASE WHEN min(a.delta) < max(a.delta) AND min(b.delta) < max(b.delta)
            THEN corr(a.delta, b.delta) END AS delta_corr
FROM changes a JOIN changes b USING (venue, minute) WHERE a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, venue HAVING count(*) >= 10
"""


def comoving_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols into connected components of the price correlation graph."""
    ticks_df = inputs.ticks(spark, folder)
    return correlation.comoving_groups(ticks_df, symbol_correlations(spark, folder))


CORRELATED_GROUPS_SQL = f"""
WITH RECURSIVE linked AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM ({SYMBOL_CORRELATIONS_SQL}) WHERE price_corr >= 0.4),
reached AS (
    SELECT DISTINCT symbol, symbol AS member FROM ticks
    UNION SELECT r.symbol, l.other FROM reached r JOIN linked l ON l.symbol = r.member)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM linked l WHERE l.symbol = r.symbol) AS links
FROM reached r GROUP BY symbol
"""


def price_impact_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each symbol's price impact per contract of net aggressive buying."""
    return moments.fit_price_impact(bars.minute_bars(inputs.ticks(spark, folder)))


PRICE_IMPACT_SQL = f"""
SELECT symbol, count(y) AS bars_used,
       CASE WHEN bars_used >= 3 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN slope IS NOT NULL THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN slope IS NOT NULL AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (SELECT symbol, close_price - open_price AS y,
             CASE WHEN y IS NOT NULL THEN delta_contracts END AS x
      FROM ({BARS_SQL}))
GROUP BY symbol
"""


def unusual_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a per-symbol anomaly score for each minute from volume, delta and trade count."""
    return moments.unusual_minutes(bars.minute_flow(inputs.ticks(spark, folder)))


def next_delta_model(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a classifier for next-minute net buying, then score the holdout set."""
    examples_df = materialize(
        next_minute.direction_examples(inputs.dataset(spark, folder))
    )
    train_df, holdout_df = next_minute.split_examples(examples_df, cutoff)
    model_path = inputs.create_output_path(spark, "direction.json")
    next_minute.fit_direction(train_df, model_path)
    return next_minute.score_direction(holdout_df, model_path)


def volume_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a next-minute volume model, then return forecasts for the holdout set."""
    order_flow_df = bars.minute_flow(inputs.ticks(spark, folder))
    examples_df = materialize(next_minute.volume_examples(order_flow_df))
    train_df, holdout_df = next_minute.split_examples(examples_df, cutoff)
    model_path = inputs.create_output_path(spark, "volume.json")
    next_minute.fit_volume(train_df, model_path)
    return next_minute.score_volume(holdout_df, model_path)


def regime_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save centroids for four market states, then assign each minute to a cluster."""
    scores_df = materialize(
        clusters.state_scores(bars.minute_bars(inputs.ticks(spark, folder)))
    )
    model_path = inputs.create_output_path(spark, "centres.json")
    clusters.fit_states(scores_df, model_path)
    return clusters.assign_clusters(scores_df, model_path)


def hidden_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a hidden Markov model and return each symbol's buying, selling and quiet segments."""
    sequences_df = materialize(markov.day_sequences(inputs.dataset(spark, folder)))
    model_path = inputs.create_output_path(spark, "regimes.json")
    markov.fit_regimes(sequences_df, model_path)
    return markov.build_regime_segments(
        markov.predict_regimes(sequences_df, model_path)
    )
