"""Deterministic k-means: the result depends only on the data and the seed, not on row order or partitioning.

MLlib initialises once and samples per partition. This version initialises several runs by hash-based sampling over
all rows. The runs share one aggregation per iteration and are compared by their cost over the full dataset.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def kmeans(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int = 0,
    tolerance: float = 0.01,
    num_runs: int = 12,
    max_iterations: int = 300,
) -> DataFrame:
    """Cluster on the double-typed `columns`, adding a zero-based `cluster` and the Euclidean `distance` to its mean.

    Produces `k` non-empty clusters, or one per distinct vector if there are fewer, ordered by the sum of their mean's
    coordinates. At most a fraction `tolerance` of the rows are closer to another cluster's mean; the job fails if it
    does not converge within `max_iterations`. `df` is scanned once per iteration, so it should be materialized.
    """
    if k < 1:
        raise ValueError("k must be positive")
    centroids = prev_centroids = _init_centroids(df, columns, k, seed, num_runs)
    if not centroids.size:
        return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    for iteration in range(max_iterations):
        totals = _run_lloyd_iteration(df, columns, centroids, prev_centroids)
        row_counts, reassigned, costs = totals[:, :, :3].sum(axis=1).T
        # Floating-point error depends on summation order and must not affect which run is selected.
        best_run = np.argmax(costs <= costs.min() * (1 + 1e-9))
        if iteration and reassigned[best_run] <= tolerance * row_counts[best_run]:
            return _assign_clusters(
                df, columns, prev_centroids[best_run], centroids[best_run]
            )
        is_valid_run = totals[:, :, 0].all(axis=1)
        if not is_valid_run.any():
            raise RuntimeError("every start lost a cluster; try another seed")
        prev_centroids = centroids[is_valid_run]
        centroids = totals[is_valid_run, :, 3:] / totals[is_valid_run, :, :1]
    raise RuntimeError(f"the clusters did not settle in {max_iterations} passes")


def _init_centroids(
    df: DataFrame, columns: Sequence[str], k: int, seed: int, num_runs: int
) -> np.ndarray:
    """Choose initial centroids with k-means++, sampling rows in proportion to their squared distance.

    Each row gets an exponentially distributed sampling key with its weight as the rate. The row with the
    smallest key becomes the next centroid.
    """
    centroids = np.empty((num_runs, 0, len(columns)))
    for num_chosen in range(k):
        row_hashes = [
            F.xxhash64(F.lit(f"{seed}/{n}/{num_chosen}"), *df.columns).alias(f"_{n}")
            for n in range(num_runs)
        ]

        def sample_candidates(batch: pa.RecordBatch) -> dict:
            points = _columns_to_matrix(batch.columns[num_runs:])
            uniform = (_columns_to_matrix(batch.columns[:num_runs]) % 2**53 + 1) / 2**53
            weights = (
                _squared_distances(points, centroids).min(axis=2)
                if num_chosen
                else np.ones((num_runs, len(points)))
            )
            sample_keys = np.divide(
                -np.log(uniform.T),
                weights,
                out=np.full_like(weights, np.inf),
                where=weights > 0,
            )
            return {
                "start": np.arange(num_runs),
                "time": sample_keys.min(axis=1),
                "point": list(points[sample_keys.argmin(axis=1)]),
            }

        candidates = _summarize_batches(
            df.select(*row_hashes, *columns),
            sample_candidates,
            "start long, time double, point array<double>",
        )
        selected = (
            candidates.filter(F.col("time") < np.inf)
            .groupBy("start")
            .agg(F.min_by("point", "time"))
            .collect()
        )
        if not selected:
            break
        centroids = np.concatenate(
            [centroids, [[point] for _, point in sorted(selected)]], axis=1
        )
    return centroids


def _run_lloyd_iteration(
    df: DataFrame,
    columns: Sequence[str],
    centroids: np.ndarray,
    prev_centroids: np.ndarray,
) -> np.ndarray:
    """Assign rows to the nearest of `centroids` and return totals per run and cluster.

    The totals are the row count, the number of rows reassigned since `prev_centroids`, the cost and the feature sums.
    """
    num_runs, k, _ = centroids.shape
    total_cols = [f"total_{i}" for i in range(3 + len(columns))]

    def compute_partial_sums(batch: pa.RecordBatch) -> dict:
        points = _columns_to_matrix(batch.columns)
        distances = _squared_distances(points, centroids)
        nearest = distances.argmin(axis=2)
        is_reassigned = nearest != _squared_distances(points, prev_centroids).argmin(
            axis=2
        )
        flat_indices = (nearest + k * np.arange(num_runs)[:, None]).ravel()
        measures = np.broadcast_arrays(
            1.0, is_reassigned, distances.min(axis=2), *points.T
        )
        sums = [
            np.bincount(flat_indices, measure.ravel(), num_runs * k)
            for measure in measures
        ]
        return {"cell": np.arange(num_runs * k), **dict(zip(total_cols, sums))}

    partial_sums = _summarize_batches(
        df.select(*columns),
        compute_partial_sums,
        f"cell long, {' double, '.join(total_cols)} double",
    )
    return np.array(sorted(partial_sums.groupBy("cell").sum(*total_cols).collect()))[
        :, 1:
    ].reshape(num_runs, k, -1)


def _assign_clusters(
    df: DataFrame, columns: Sequence[str], centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Assign each row to the nearest of `centroids` and add its distance to that cluster's entry in `means`."""

    def squared_distances(points: np.ndarray) -> Column:
        squares = [
            [f"pow(`{name}` - ({x!r}D), 2)" for name, x in zip(columns, point)]
            for point in points.tolist()
        ]
        return F.array(*[F.expr(" + ".join(terms)) for terms in squares])

    distances = squared_distances(centroids)
    assigned_df = df.withColumn(
        "cluster", F.array_position(distances, F.array_min(distances)) - 1
    )
    cluster_ids = F.lit(means.sum(axis=1).argsort().argsort().tolist())
    nearest = F.col("cluster")
    return assigned_df.withColumns(
        {
            "cluster": cluster_ids[nearest],
            "distance": F.sqrt(squared_distances(means)[nearest]),
        }
    )


def _summarize_batches(
    df: DataFrame, summarize: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: (pa.record_batch(summarize(batch)) for batch in batches), schema
    )


def _columns_to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in columns])


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape (runs, points, clusters)."""
    return sum(
        (points[None, :, None, axis] - centroids[:, None, :, axis]) ** 2
        for axis in range(points.shape[1])
    )
