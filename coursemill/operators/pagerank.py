"""Weighted PageRank over many independent graphs at once.

Dangling nodes distribute their score uniformly, as teleportation does, so they only affect the scale of the solution.
It is enough to solve `mass = 1 + damping * inflow` and normalize by each graph's total (Gleich, "PageRank Beyond the
Web", 2015). Once an iteration changes no mass by more than e, every mass has a relative error of at most e.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.numbers import sum_if
from coursemill.operators.joins import lookup
from coursemill.operators.skew import apply_by_group_size, repartition_by_keys
from coursemill.sources.scratch import materialize, materialize_and_measure

STEPS_PER_CONVERGENCE_CHECK = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `weight_in`, `weight_out` and the PageRank `score` for each `node` of each `graph`.

    `edges` has the integer columns `graph`, `source`, `target` and `weight`; a zero-weight self-loop declares an
    isolated node. Each graph's scores sum to 1 and have a relative error of at most `tolerance`.

    Graphs that fit in one task are solved in memory with a single shuffle. Larger ones need a join per iteration.
    Both paths check each graph for convergence every `STEPS_PER_CONVERGENCE_CHECK` iterations, so their results agree.
    """
    # A score is the ratio of two masses, so their relative errors add up.
    max_delta = tolerance / (2 + tolerance)
    return apply_by_group_size(
        materialize(edges.select("graph", "source", "target", "weight"), "graphs"),
        ["graph"],
        whole=lambda small_graphs: _pagerank_in_memory(
            small_graphs, damping, max_delta
        ),
        split=lambda large_graphs: _pagerank_with_joins(
            large_graphs, damping, max_delta
        ),
    )


def _pagerank_in_memory(
    edges: DataFrame, damping: float, max_delta: float
) -> DataFrame:
    def solve(key: tuple[pa.Scalar, ...], graph: pa.Table) -> pa.Table:
        weights = graph["weight"].to_numpy()
        nodes, endpoints = np.unique(
            [graph["source"].to_numpy(), graph["target"].to_numpy()],
            return_inverse=True,
        )
        sources, targets = endpoints.reshape(2, -1)
        num_nodes = len(nodes)
        weight_in = np.bincount(targets, weights, num_nodes)
        weight_out = np.bincount(sources, weights, num_nodes)
        probabilities = weights / np.maximum(weight_out[sources], 1)

        mass = np.full(num_nodes, 1 / (1 - damping))
        delta = np.inf
        while delta > max_delta:
            for _ in range(STEPS_PER_CONVERGENCE_CHECK):
                old_mass = mass
                mass = 1 + damping * np.bincount(
                    targets, probabilities * mass[sources], num_nodes
                )
            delta = np.abs(mass - old_mass).max()
        return pa.table(
            {
                "graph": pa.repeat(key[0], num_nodes),
                "node": nodes,
                "weight_in": weight_in.astype(np.int64),
                "weight_out": weight_out.astype(np.int64),
                "score": mass / mass.sum(),
            }
        )

    schema = "graph long, node long, weight_in long, weight_out long, score double"
    return (
        repartition_by_keys(edges, "graph").groupBy("graph").applyInArrow(solve, schema)
    )


def _pagerank_with_joins(
    edges: DataFrame, damping: float, max_delta: float
) -> DataFrame:
    endpoints = edges.select(
        "graph",
        "weight",
        F.posexplode(F.array("source", "target")).alias("is_target", "node"),
    )
    nodes = endpoints.groupBy("graph", "node").agg(
        sum_if(F.col("is_target") == 1, "weight").alias("weight_in"),
        sum_if(F.col("is_target") == 0, "weight").alias("weight_out"),
    )
    transitions = materialize(
        _compute_transition_probabilities(edges, nodes), "edge-shares"
    )

    masses = nodes.select("graph", "node", F.lit(1 / (1 - damping)).alias("mass"))
    scores, num_unconverged = [], 1
    while num_unconverged:
        for _ in range(STEPS_PER_CONVERGENCE_CHECK):
            masses = _run_iteration(masses, transitions, damping)
        masses = materialize(masses, "masses")
        graph_stats = masses.groupBy("graph").agg(
            F.sum("mass").alias("total"),
            (F.max("movement") > max_delta).alias("is_moving"),
        )
        graph_stats, metrics = materialize_and_measure(
            graph_stats, "graph-totals", unsettled=F.count_if("is_moving")
        )
        masses_with_stats = lookup(masses, graph_stats, "graph")
        num_unconverged = metrics["unsettled"]
        scores.append(
            masses_with_stats.filter("NOT is_moving").selectExpr(
                "graph", "node", "mass / total AS score"
            )
        )
        masses = masses_with_stats.filter("is_moving").select("graph", "node", "mass")
    return nodes.join(reduce(DataFrame.union, scores), ["graph", "node"])


def _compute_transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (`share`) from each `node` to each `target`.

    Zero-probability self-loops keep every node in the output of each iteration.
    """
    out_edges = edges.filter(F.col("weight") > 0).withColumnRenamed("source", "node")
    transitions = lookup(out_edges, nodes, ["graph", "node"]).withColumn(
        "share", F.col("weight") / F.col("weight_out")
    )
    self_loops = nodes.select(
        "graph", "node", F.col("node").alias("target"), F.lit(0.0).alias("share")
    )
    return self_loops.unionByName(transitions.select(*self_loops.columns))


def _run_iteration(
    masses: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    new_mass = 1 + damping * F.sum(F.col("share") * F.col("mass"))
    old_mass = sum_if(F.col("share") == 0, "mass")
    return (
        lookup(transitions, masses, ["graph", "node"], "inner", match_nulls=True)
        .groupBy("graph", F.col("target").alias("node"))
        .agg(new_mass.alias("mass"), F.abs(new_mass - old_mass).alias("movement"))
    )
