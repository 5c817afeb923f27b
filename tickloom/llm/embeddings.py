"""Near-duplicate embedding detection within spherical k-means cells (Abbas et al., 2023).

If two close vectors lie on opposite sides of a cell boundary, one of them is within half their
distance of that boundary. Each vector is therefore assigned to a primary cell (``home``) and
replicated to the cells whose boundary is within that margin (``visits``), so no link is missed.
Cells are split into blocks, so a task multiplies one pair of blocks regardless of cell skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.cells import assign_cells, fit_centroids, normalize_vectors
from tickloom.llm.links import LINKS_SCHEMA, Block, assign_components, summarize_links
from tickloom.runtime import ScratchTables, broadcast_if_small, materialize, spread

THRESHOLD = 0.95

_TILE_KEYS = ["cell", "length", "left_block", "right_block"]
_MATMUL_BATCH_ROWS = 128


def _embedding_digest() -> Column:
    """Return a 128-bit digest of the embedding, or null if the row is not valid for comparison."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    hashes = (xxhash64(lit(salt), "embedding").alias(salt) for salt in ("high", "low"))
    return when(is_valid, struct(*hashes)).alias("class_key")


def _replicate_to_tiles(assigned: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to the tiles (block pairs) in which it is compared.

    A cell's primary vectors (``residents``) fill its first blocks and its replicas (``visitors``)
    the rest. Each block is paired with the primary blocks up to its own index, so replicas are
    never compared with each other.
    """
    memberships = assigned.select(
        "*",
        size("vector").alias("length"),
        explode(array_prepend("visits", col("home"))).alias("cell"),
    )
    is_primary = col("cell") == col("home")
    block_counts = memberships.groupBy("cell", "length").agg(
        ceil(count_if(is_primary) / block_rows).alias("residents"),
        ceil(count_if(~is_primary) / block_rows).alias("visitors"),
    )
    primary_blocks = col("residents")
    replica_blocks = col("visitors")
    node_hash = xxhash64("node")
    block = when(is_primary, pmod(node_hash, primary_blocks)).otherwise(
        primary_blocks + pmod(node_hash, replica_blocks)
    )
    n_partners = when(is_primary, primary_blocks + replica_blocks).otherwise(
        primary_blocks
    )
    return (
        memberships.join(
            broadcast_if_small(block_counts.filter(primary_blocks > 0)),
            ["cell", "length"],
        )
        .withColumn("block", block)
        .withColumn("visits", when(is_primary, col("visits")))
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn("left_block", least("block", "partner"))
        .withColumn("right_block", greatest("block", "partner"))
        .drop("residents", "visitors", "partner")
    )


def _compared_in_earlier_cell(
    primaries: pa.Table, others: pa.Table, cell: int
) -> np.ndarray:
    """Flag the pairs also compared in a lower-numbered cell, so they are counted only there."""
    home_cells, home_indices = np.unique(others["home"].to_numpy(), return_inverse=True)
    replica_lists = primaries["visits"].combine_chunks()
    replica_cells = replica_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(replica_lists).to_numpy()
    mask = (replica_cells < cell) & np.isin(replica_cells, home_cells)
    is_replicated = np.zeros((len(primaries), len(home_cells)), bool)
    is_replicated[
        row_indices[mask], np.searchsorted(home_cells, replica_cells[mask])
    ] = True
    return is_replicated[:, home_indices]


def _get_unit_vectors(table: pa.Table, dim: int) -> np.ndarray:
    return normalize_vectors(table["vector"].combine_chunks(), dim)


def _find_candidates(
    left: np.ndarray, right: np.ndarray, threshold: float, same_block: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the unit vectors on each side that may link, using float32 with a rounding tolerance."""
    cutoff = threshold - (left.shape[1] + 2) * float(np.finfo(np.float32).eps)
    left = left.astype(np.float32)
    right = right.astype(np.float32)
    left_mask = np.zeros(len(left), bool)
    right_mask = np.zeros(len(right), bool)
    for start in range(0, len(left), _MATMUL_BATCH_ROWS):
        is_similar = left[start : start + _MATMUL_BATCH_ROWS] @ right.T >= cutoff
        if same_block:
            np.fill_diagonal(is_similar[:, start:], False)
        left_mask[start : start + _MATMUL_BATCH_ROWS] = is_similar.any(axis=1)
        right_mask |= is_similar.any(axis=0)
    return left_mask, right_mask


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    cell, dim, *blocks = (tile[column][0].as_py() for column in _TILE_KEYS)
    same_block = blocks[0] == blocks[1]
    sides = [tile.filter(pc.equal(tile["block"], block)) for block in blocks]
    candidate_masks = _find_candidates(
        *(_get_unit_vectors(side, dim) for side in sides), threshold, same_block
    )
    left, right = (side.filter(mask) for side, mask in zip(sides, candidate_masks))

    left_vectors = _get_unit_vectors(left, dim)
    right_vectors = _get_unit_vectors(right, dim)
    batches = np.split(
        left_vectors, range(_MATMUL_BATCH_ROWS, len(left_vectors), _MATMUL_BATCH_ROWS)
    )
    linked = np.concatenate([batch @ right_vectors.T >= threshold for batch in batches])
    linked = (
        np.triu(linked, 1)
        if same_block
        else linked & ~_compared_in_earlier_cell(left, right, cell)
    )
    block_pair = (
        Block(side["node"].to_numpy(), side["copies"].to_numpy())
        for side in (left, right)
    )
    return pa.Table.from_batches([summarize_links(linked, *block_pair)])


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    cell_rows: int = 2048,
    block_rows: int = 4096,
    iterations: int = 4,
    margin_factor: float = 1.0,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (number of directly linked vectors),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it is that
    component's representative).

    With a ``margin_factor`` of 1 the result is exact and independent of the clustering. Smaller
    values reduce replication but may miss links across cell boundaries; 0 compares vectors only
    within their primary cell.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Rows are deduplicated by ``vec_id``, keeping the valid
    vector with the smallest digest. Rows with a null id collapse into one kept row with no links
    or component. Empty input gives empty output. Other columns are ignored.
    """
    keyed = embeddings.select(
        col("vec_id").cast("long"), _embedding_digest(), "embedding"
    )
    is_valid = col("class_key").isNotNull()
    margin = margin_factor * math.sqrt(2 - 2 * threshold) / 2
    with ScratchTables() as scratch:
        items = scratch.store(
            keyed.groupBy("vec_id").agg(F.min("class_key").alias("class_key"))
        )
        classes = scratch.store(
            items.filter(is_valid)
            .groupBy("class_key")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
            .join(
                keyed.drop("vec_id").filter(is_valid).dropDuplicates(["class_key"]),
                "class_key",
            )
        )
        vectors = classes.select("node", "copies", col("embedding").alias("vector"))
        centroids = fit_centroids(vectors, cell_rows, iterations)
        assigned = scratch.store(assign_cells(vectors, centroids, margin))
        tiles = spread(_replicate_to_tiles(assigned, block_rows), *_TILE_KEYS).groupBy(
            *_TILE_KEYS
        )
        links = scratch.store(
            tiles.applyInArrow(
                lambda tile: _compare_tile(tile, threshold), LINKS_SCHEMA
            )
        )
        components = materialize(assign_components(items, "vec_id", classes, links))
    return components.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
