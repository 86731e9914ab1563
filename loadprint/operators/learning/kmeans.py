"""Deterministic k-means in which all restarts share each pass over the data.

MLlib initialises from per-partition random draws, so its clusters depend on the file layout, and each
restart needs separate passes. Here the k-means++ draws come from a hash of each point's key. Initialisation,
Lloyd's algorithm and restart selection all use the full dataset; only centres and sums are collected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.functions.vectors import (
    as_matrix,
    batch_udf,
    elementwise_sum,
    squared_distances,
)

_SEED_CANDIDATE_TYPE = "struct<priority: double, vector: array<double>>"


class ConvergenceError(RuntimeError):
    """Raised when cluster assignments have not converged within the maximum number of passes."""


@dataclass(frozen=True)
class Clustering:
    """A k-means result. Points are assigned to the nearest of ``anchors``; the other fields describe those clusters.

    ``cost`` is the sum of squared distances from each point to its cluster centre.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    cost: float

    def assign(self, points: DataFrame) -> DataFrame:
        """Replace each point's ``vector`` with its ``cluster`` and its ``distance`` to the cluster centre."""
        assign_udf = batch_udf(
            _assign,
            "cluster int, distance double",
            anchors=self.anchors,
            centres=self.centres,
        )
        return (
            derive(points, found=assign_udf("vector"))
            .select("*", "found.*")
            .drop("vector", "found")
        )


def fit_kmeans(
    points: DataFrame,
    keys: Sequence[str],
    k: int,
    num_restarts: int = 10,
    tolerance: float = 0.01,
    max_passes: int = 300,
) -> Clustering:
    """Fit ``k`` clusters to a materialized table of points, or fewer if there are fewer distinct points.

    A restart has converged once the fraction of points closer to another centre than to their own is at most
    ``tolerance``; 0 requires a fixed point. Returns the restart with the lowest cost. Raises
    :class:`ConvergenceError` if any restart has not converged after ``max_passes``.
    """
    if k < 1 or num_restarts < 1:
        raise ValueError(
            f"There must be at least one cluster and one restart, not {k} and {num_restarts}"
        )
    initial_centres = _init_centres(points, keys, k, num_restarts)
    if not initial_centres:
        return Clustering(np.zeros((0, 1)), np.zeros((0, 1)), np.zeros(0, int), 0.0)

    models = {
        restart: Clustering(centres, centres, np.zeros(0, int), np.inf)
        for restart, centres in initial_centres.items()
    }
    unconverged = dict(models)
    for _ in range(max_passes):
        for restart, cluster_stats in _lloyd_pass(points, unconverged).items():
            num_reassigned, num_points = (
                sum(row[field] for row in cluster_stats) for field in ("moved", "size")
            )
            if (
                np.isfinite(models[restart].cost)
                and num_reassigned <= tolerance * num_points
            ):
                del unconverged[restart]
            else:
                models[restart] = unconverged[restart] = _update_centres(
                    models[restart].centres, cluster_stats
                )
        if not unconverged:
            # Compare in single precision so that restarts with identical clusters tie and the first is chosen.
            return min(models.values(), key=lambda model: np.float32(model.cost))
    raise ConvergenceError(
        f"{len(unconverged)} of {num_restarts} restarts have not settled after {max_passes} passes"
    )


def _init_centres(
    points: DataFrame, keys: Sequence[str], k: int, num_restarts: int
) -> dict[int, np.ndarray]:
    """Choose each restart's initial centres with k-means++, one centre per pass.

    Maximising squared distance divided by an exponential draw samples a point weighted by its squared distance.
    """
    hashes = (
        f"xxhash64({', '.join(keys)}, {restart}, turn)"
        for restart in range(num_restarts)
    )
    uniforms = (
        f"(shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52}"
        for hash_expr in hashes
    )
    draws = f"array({', '.join(f'-ln({uniform})' for uniform in uniforms)}) AS draws"
    initial_centres: dict[int, np.ndarray] = {}
    for iteration in range(k):
        with_draws = derive(points, turn=str(iteration)).selectExpr("vector", draws)
        candidates = with_draws.mapInArrow(
            lambda batches: (
                _pick_seed_candidates(batch, initial_centres) for batch in batches
            ),
            f"restart bigint, pick {_SEED_CANDIDATE_TYPE}",
        )
        selected = sorted(
            candidates.filter("pick.priority > 0")
            .groupBy("restart")
            .agg(F.max("pick"))
            .collect()
        )
        initial_centres = initial_centres | {
            restart: np.array([*initial_centres.get(restart, []), candidate.vector])
            for restart, candidate in selected
        }
    return initial_centres


def _pick_seed_candidates(
    batch: pa.RecordBatch, initial_centres: Mapping[int, np.ndarray]
) -> pa.RecordBatch:
    matrix, rows = as_matrix(batch["vector"]), []
    for restart, draws in enumerate(as_matrix(batch["draws"]).T):
        priorities = (
            _find_nearest_centres(matrix, initial_centres[restart])[1]
            if initial_centres
            else 1
        ) / draws
        rows.append(
            {
                "restart": restart,
                "pick": {
                    "priority": priorities.max(),
                    "vector": matrix[priorities.argmax()],
                },
            }
        )
    return pa.RecordBatch.from_pylist(rows)


def _lloyd_pass(
    points: DataFrame, models: Mapping[int, Clustering]
) -> dict[int, list[Row]]:
    """Assign points to their nearest centres and return, per restart, a row of aggregates for each non-empty cluster."""
    partial_sums = points.select("vector").mapInArrow(
        lambda batches: (_summarise_clusters(batch, models) for batch in batches),
        f"""restart bigint, cluster bigint, size bigint, moved bigint, squares double, total array<double>,
        farthest {_SEED_CANDIDATE_TYPE}""",
    )
    sums = to_aliased_columns(
        size="sum(size)",
        moved="sum(moved)",
        squares="sum(squares)",
        total=elementwise_sum(col("total")),
    )
    cluster_stats = sorted(
        partial_sums.groupBy("restart", "cluster")
        .agg(*sums, *to_aliased_columns(farthest="max(farthest)"))
        .collect()
    )
    return {
        restart: [row for row in cluster_stats if row.restart == restart]
        for restart in models
    }


def _summarise_clusters(
    batch: pa.RecordBatch, models: Mapping[int, Clustering]
) -> pa.RecordBatch:
    matrix, rows = as_matrix(batch["vector"]), []
    for restart, model in models.items():
        clusters, sq_distances = _find_nearest_centres(matrix, model.centres)
        is_reassigned = clusters != squared_distances(matrix, model.anchors).argmin(
            axis=1
        )
        for cluster in np.unique(clusters):
            member_indices = np.flatnonzero(clusters == cluster)
            farthest_index = member_indices[sq_distances[member_indices].argmax()]
            rows.append(
                {
                    "restart": restart,
                    "cluster": cluster,
                    "size": len(member_indices),
                    "moved": is_reassigned[member_indices].sum(),
                    "squares": sq_distances[member_indices].sum(),
                    "total": matrix[member_indices].sum(axis=0),
                    "farthest": {
                        "priority": sq_distances[farthest_index],
                        "vector": matrix[farthest_index],
                    },
                }
            )
    return pa.RecordBatch.from_pylist(rows)


def _update_centres(centres: np.ndarray, cluster_stats: list[Row]) -> Clustering:
    """Update each centre to the mean of its assigned points."""
    sizes = np.array([row.size for row in cluster_stats])
    means = np.array([row.total for row in cluster_stats]) / sizes[:, None]
    if num_empty := len(centres) - len(cluster_stats):
        # Reinitialise empty clusters at the point farthest from its assigned centre.
        new_centres = np.array(
            [*means, *[max(row.farthest for row in cluster_stats).vector] * num_empty]
        )
        return Clustering(new_centres, new_centres, sizes, np.inf)
    cost = sum(row.squares for row in cluster_stats) - sizes @ (
        (means - centres) ** 2
    ).sum(axis=1)
    return Clustering(centres, means, sizes, max(cost, 0.0))


def _find_nearest_centres(
    matrix: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centre index and squared distance, which is exactly 0 if the row equals the centre."""
    clusters = squared_distances(matrix, centres).argmin(axis=1)
    offsets = matrix - centres[clusters]
    return clusters, np.einsum("ij,ij->i", offsets, offsets)


def _assign(vectors: pa.Array, anchors: np.ndarray, centres: np.ndarray) -> pa.Array:
    matrix = as_matrix(vectors)
    clusters = squared_distances(matrix, anchors).argmin(axis=1)
    distances = np.linalg.norm(matrix - centres[clusters], axis=1)
    return pa.StructArray.from_arrays([clusters, distances], ["cluster", "distance"])
