"""Cluster bars into market states with k-means instead of fixed thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, lit, log, struct, zeroifnull

from tickloom.models.moments import delta_volume_ratio, symbol_z_score
from tickloom.models.store import load_parameters, save_parameters
from tickloom.schemas import MINUTE_KEY

SCORE_COLUMNS = ("activity_z", "flow_z", "levels_z")


def state_scores(bars: DataFrame) -> DataFrame:
    """Compute per-symbol z-scores of log trade count, delta-to-volume ratio and TPO levels."""
    metrics = log("trades_count"), delta_volume_ratio(), col("tpo_levels")
    scores = (zeroifnull(symbol_z_score(name)).alias(name) for name in SCORE_COLUMNS)
    return bars.withColumns(dict(zip(SCORE_COLUMNS, metrics))).select(
        *MINUTE_KEY, *scores
    )


def fit_states(scores: DataFrame, model_path: str, k: int = 4, seed: int = 1) -> None:
    """Fit k-means across all symbols and save the centroids in ascending order of activity."""
    centroids = [[0.0] * len(SCORE_COLUMNS)]
    if not scores.isEmpty():
        vectors = scores.select(
            array_to_vector(array(*SCORE_COLUMNS)).alias("features")
        )
        model = KMeans(k=k, seed=seed, maxIter=50, tol=0.005).fit(vectors)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    save_parameters(
        scores.sparkSession, model_path, {"scores": SCORE_COLUMNS, "centres": centroids}
    )


def assign_clusters(scores: DataFrame, model_path: str) -> DataFrame:
    """Add ``cluster``, the index of the nearest centroid in the saved model."""
    model = load_parameters(scores.sparkSession, model_path)
    distances = []
    for cluster_id, centroid in enumerate(model["centres"]):
        diffs = [
            col(name) - coordinate
            for name, coordinate in zip(model["scores"], centroid)
        ]
        distance = sum(diff * diff for diff in diffs)
        distances.append(
            struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))
        )
    return scores.withColumn(
        "cluster", array_min(array(*distances))["cluster"].cast("bigint")
    )
