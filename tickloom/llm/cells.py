"""Spherical k-means (Dhillon and Modha, 2001) and Voronoi cell assignment on a ``vector`` column."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, size, xxhash64

from tickloom.llm.batches import lengths_to_offsets

# The centroid matrix is broadcast, so cap its total number of elements.
_MAX_CENTROID_ELEMENTS = 4 << 20
_MAX_SLICE_ELEMENTS = 1 << 20


def normalize_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, then truncate or pad to ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    in_bounds = np.arange(len(values)) - np.repeat(starts, lengths) < dimensions
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[in_bounds]
    return matrix


def _score_against_centroids(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices with their unit vectors and cosine similarities to all centroids."""
    chunk_size = max(1, _MAX_SLICE_ELEMENTS // max(centroids.shape))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            unit_vectors = normalize_vectors(chunk["vector"], centroids.shape[1])
            yield chunk, unit_vectors, unit_vectors @ centroids.T


def _sum_vectors_by_cell(
    batches: Iterable[pa.RecordBatch], centroids: Broadcast
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros_like(centroids.value)
    for _, unit_vectors, similarities in _score_against_centroids(
        batches, centroids.value
    ):
        np.add.at(sums, similarities.argmax(axis=1), unit_vectors)
    nonzero_indices = np.flatnonzero(sums)
    yield pa.record_batch(
        {"place": nonzero_indices, "total": sums.ravel()[nonzero_indices]}
    )


def fit_centroids(
    vectors_df: DataFrame, rows_per_cell: int, iterations: int
) -> np.ndarray:
    """Fit centroids on all vectors, targeting about ``rows_per_cell`` vectors per cell.

    The centroids use the most common dimensionality among the vectors.
    """
    length_counts_df = vectors_df.groupBy(size("vector").alias("length")).count()
    most_common = length_counts_df.orderBy(desc("count"), "length").first()
    if most_common is None:
        return np.ones((1, 1))
    dimensions, num_vectors = most_common
    num_cells = max(
        1, min(num_vectors // rows_per_cell, _MAX_CENTROID_ELEMENTS // dimensions)
    )
    # Hash-sample about twice the required number of rows first to keep each task's sort small.
    is_sampled = pmod(xxhash64("vector"), lit(num_vectors)) < 2 * num_cells + 32
    seeds_df = (
        vectors_df.filter(is_sampled)
        .orderBy(F.hash("vector"), "vector")
        .limit(num_cells)
        .select("vector")
    )
    centroids = normalize_vectors(
        seeds_df.toArrow()["vector"].combine_chunks(), dimensions
    )

    for _ in range(iterations if num_cells > 1 else 0):
        broadcast_centroids = vectors_df.sparkSession.sparkContext.broadcast(centroids)
        totals = (
            vectors_df.select("vector")
            .mapInArrow(
                partial(_sum_vectors_by_cell, centroids=broadcast_centroids),
                "place long, total double",
            )
            .groupBy("place")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        broadcast_centroids.unpersist()
        sums = np.zeros_like(centroids)
        sums.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _assign_cells_in_batches(
    batches: Iterable[pa.RecordBatch], centroids: Broadcast, reach: float
) -> Iterator[pa.RecordBatch]:
    centroid_matrix = centroids.value
    squared_norms = (centroid_matrix * centroid_matrix).sum(axis=1)
    for chunk, _, similarities in _score_against_centroids(batches, centroid_matrix):
        nearest = similarities.argmax(axis=1)
        centroid_distances = np.sqrt(
            np.abs(
                squared_norms[nearest, None]
                + squared_norms
                - 2 * centroid_matrix[nearest] @ centroid_matrix.T
            )
        )
        probe_mask = (
            similarities.max(axis=1, keepdims=True) - similarities
            <= reach * centroid_distances + 1e-7
        )
        probe_mask[np.arange(len(nearest)), nearest] = False
        offsets = lengths_to_offsets(probe_mask.sum(axis=1)).astype(np.int32)
        probe_cells = pa.ListArray.from_arrays(
            offsets, probe_mask.nonzero()[1].astype(np.int32)
        )
        yield chunk.append_column("home", pa.array(nearest, pa.int32())).append_column(
            "visits", probe_cells
        )


def assign_cells(
    vectors_df: DataFrame, centroids: np.ndarray, reach: float
) -> DataFrame:
    """Assign each vector to the cell of its nearest centroid.

    Adds ``home``, the assigned cell, and ``visits``, the other cells to probe because their
    boundary is within distance ``reach`` of the vector.
    """
    broadcast_centroids = vectors_df.sparkSession.sparkContext.broadcast(centroids)
    schema = f"{vectors_df.schema.toDDL()}, home int, visits array<int>"
    return vectors_df.mapInArrow(
        partial(_assign_cells_in_batches, centroids=broadcast_centroids, reach=reach),
        schema,
    )
