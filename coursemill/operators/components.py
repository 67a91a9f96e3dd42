"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, long
chains converge in a logarithmic number of iterations, and adjacency lists are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.joins import lookup
from coursemill.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the `root` (minimum ID) of its component.

    Root nodes have no row of their own in the result.
    """
    edges = materialize(_orient_edges(pairs), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "root")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    endpoint_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    return edges.filter(F.col("high") != F.col("low")).distinct()


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")
    return lookup(edges, min_neighbours, node_col, match_nulls=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _orient_edges(
        _with_min_neighbour(edges, "low").select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _orient_edges(
        _with_min_neighbour(edges, "high").select(new_high.alias("high"), "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
