"""Compute link counts and connected components from block comparisons without enumerating pairs.

Exact duplicates form an equivalence class, which is compared only once and is identified by its
minimum id (``node``).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from tickloom.operators.components import connected_components

LINKS_SCHEMA = "node long, links long, root long"


class Block(NamedTuple):
    """The equivalence classes on one side of a comparison and the number of items in each."""

    nodes: np.ndarray
    copies: np.ndarray


def summarize_links(linked: np.ndarray, left: Block, right: Block) -> pa.RecordBatch:
    """Reduce a boolean adjacency matrix to one record for each row and column that has a link.

    ``links`` counts the linked items on the other side, and ``root`` is the minimum node in the
    node's connected component within this matrix.
    """
    has_links = np.concatenate([linked.any(axis=1), linked.any(axis=0)])
    nodes = np.concatenate([left.nodes, right.nodes])
    roots = nodes.copy()
    unvisited_rows, unvisited_columns = np.split(has_links.copy(), [len(linked)])
    for start_row in np.flatnonzero(unvisited_rows):
        if not unvisited_rows[start_row]:
            continue
        rows, visited = np.array([start_row]), []
        while len(rows):
            unvisited_rows[rows] = False
            columns = np.flatnonzero(linked[rows].any(axis=0) & unvisited_columns)
            unvisited_columns[columns] = False
            visited += [rows, columns + len(linked)]
            rows = np.flatnonzero(linked[:, columns].any(axis=1) & unvisited_rows)
        component = np.concatenate(visited)
        roots[component] = nodes[component].min()
    link_counts = np.concatenate(
        [
            np.einsum("ij,j->i", linked, right.copies),
            np.einsum("ij,i->j", linked, left.copies),
        ]
    )
    return pa.record_batch({"node": nodes, "links": link_counts, "root": roots}).filter(
        has_links
    )


def assign_components(
    items: DataFrame, id_column: str, classes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``items`` by joining on ``class_key``.

    ``classes`` maps each key to its ``node`` and ``copies``, and ``links`` is a materialized table
    of :func:`summarize_links` output. An item without a class forms a singleton component.
    """
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    labels = (
        classes.join(totals, "node", "left")
        .join(connected_components(links, "node", "root"), "node", "left")
        .select(
            "class_key",
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("root", "node").alias("component_id"),
        )
    )
    return (
        items.join(labels, "class_key", "left")
        .withColumn("n_links", zeroifnull("n_links"))
        .withColumn("component_id", coalesce("component_id", id_column))
        .drop("class_key")
    )
