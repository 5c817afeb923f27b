"""Connected components by alternating star contraction (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and
no iteration collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from tickloom.operators.frames import join_group_aggregates
from tickloom.runtime import ScratchTables


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("parent"), col("node")).alias("least")
    )
    return join_group_aggregates(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("parent", "node"))
    return (
        _with_min_neighbour(symmetric_edges)
        .filter(col("parent") > col("node"))
        .select(col("parent").alias("node"), col("least").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        _with_min_neighbour(edges)
        .select(
            explode(array("node", "parent")).alias("node"), col("least").alias("parent")
        )
        .filter(col("node") != col("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other edge."""
    return (
        edges.select(posexplode(array("node", "parent")).alias("end", "node"))
        .groupBy("node")
        .agg(((F.min("end") == 0) & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    edges = edge_list.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    scratch_tables = ScratchTables()
    while True:
        edges = scratch_tables.store_instead(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
