"""Connected components using alternating large-star and small-star steps (Kiveris et al.)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.lake.folders import materialize
from surgecast.llm.groups import with_group_aggregates


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "parent", "parent", "node").alias("node", "neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", "neighbour", {"least": (F.min, "neighbour")}
    )
    larger_neighbours = edges_with_min.filter(F.col("neighbour") > F.col("node"))
    return larger_neighbours.select(
        F.col("neighbour").alias("node"), F.least("node", "least").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    edges_with_min = with_group_aggregates(
        edges, "node", "parent", {"least": (F.min, "parent")}
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges_with_min.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other neighbour."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return (
        degrees.filter((F.col("least") < F.col("node")) & (F.col("degree") > 1)).count()
        == 0
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the minimum reachable node.

    The minimum node of each component is omitted. Every iteration is materialized to the shared folder
    to truncate lineage, so losing an executor costs at most one iteration. The number of iterations
    grows logarithmically with component size.
    """
    endpoint_cols = edge_list.columns
    directed_edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = materialize(
        directed_edges.filter(F.col("node") != F.col("parent")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("parent", "component")
