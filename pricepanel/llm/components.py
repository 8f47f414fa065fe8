"""Distributed connected components for graphs that may not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.columns import join_aggregate
from pricepanel.llm.scratch import ScratchStore


def connected_components(
    node_pairs: DataFrame, scratch: ScratchStore, like: DataFrame | None = None
) -> DataFrame:
    """Return (node, component) for every connected node except each component's smallest, which is the component id.

    ``node_pairs`` has two columns of node ids. Large-star and small-star steps alternate until the graph is a star
    forest (Kiveris et al., "Connected components in MapReduce and beyond", 2014), so a long chain converges in a
    logarithmic number of iterations. Neighbours are reduced to their minimum before each shuffle and never
    collected, so a single node can safely have most of the edges. ``like`` determines the file sizing for each
    iteration, as in ``ScratchStore.store``.
    """
    src_col, dst_col = node_pairs.columns
    edges = node_pairs.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    edges = scratch.store(
        edges.filter(F.col("node") != F.col("other")).distinct(), like
    )
    while not _is_star_forest(edges):
        edges, previous_edges = (
            scratch.store(_small_star(_large_star(edges)), like),
            edges,
        )
        scratch.release(previous_edges)
    return edges.withColumnRenamed("other", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour. Edges always point to the smaller id."""
    min_df = _min_neighbours(edges).withColumnRenamed("node", "other")
    return join_aggregate(edges, min_df, "other", "left").select(
        "node", F.coalesce("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    new_edges = join_aggregate(edges, _min_neighbours(edges), "node").select(
        src_node, "lowest"
    )
    return new_edges.toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
