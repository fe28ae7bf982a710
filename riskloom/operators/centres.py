"""Initialize and update k-means centres from bounded-size summaries computed by Spark.

The module depends only on NumPy, so it can be pickled by value and sent to executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

Centres = list[list[float]]

# Clustering has converged when at most this fraction of points is closer to another cluster's mean.
CONVERGENCE_THRESHOLD = 0.005
# Points closer than this along every axis are treated as identical.
_RESOLUTION = 1e-9
_MAX_REFINEMENT_STEPS = 100


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, [axis]] - centres[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def _kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) on weighted cells; each centre is the best of a few samples."""
    centres = [cells[rng.choice(len(cells), p=weights / weights.sum())]]
    costs = weights * _squared_distances(cells, np.array(centres))[:, 0]
    while len(centres) < k and costs.sum() > 0:
        candidates = cells[
            rng.choice(len(cells), 2 + int(np.log(k)), p=costs / costs.sum())
        ]
        candidate_costs = np.minimum(
            costs[:, None], weights[:, None] * _squared_distances(cells, candidates)
        )
        best = candidate_costs.sum(axis=0).argmin()
        centres.append(candidates[best])
        costs = candidate_costs[:, best]
    return np.array(centres)


def _refine_centres(
    cells: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    assignments = None
    for _ in range(_MAX_REFINEMENT_STEPS):
        distances = _squared_distances(cells, centres)
        previous_assignments, assignments = assignments, distances.argmin(axis=1)
        if np.array_equal(previous_assignments, assignments):
            break
        cluster_weights = np.bincount(assignments, weights, len(centres))
        sums = np.column_stack(
            [
                np.bincount(assignments, weights * coords, len(centres))
                for coords in cells.T
            ]
        )
        centres = sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
    return float(weights @ distances.min(axis=1)), centres


def initialize_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int, restarts: int
) -> Centres:
    """Return the lowest-cost centres from several random restarts on a grid summary, independent of cell order.

    Returns fewer than k centres if there are fewer than k cells; ``update_centres`` adds the missing ones.
    """
    cells = np.round(cells, 9)
    order = np.lexsort(cells.T)
    cells, weights = cells[order], np.asarray(weights, dtype=float)[order]
    rng = np.random.default_rng(seed)
    runs = [
        _refine_centres(cells, weights, _kmeans_plus_plus(cells, weights, k, rng))
        for _ in range(restarts)
    ]
    return sorted(min(runs, key=lambda run: run[0])[1].tolist())


def update_centres(clusters: Sequence[Mapping], k: int) -> tuple[Centres, bool]:
    """Return the means of the non-empty clusters, and a flag that is true if no centre was added or renumbered.

    If there are fewer than k clusters, one centre is added at the upper bound of the widest cluster,
    unless every cluster is a single point.
    """
    clusters = sorted(clusters, key=lambda cluster: cluster["cluster"])
    centres = [[float(x) for x in cluster["mean"]] for cluster in clusters]
    widths = np.array(
        [np.subtract(cluster["high"], cluster["low"]) for cluster in clusters]
    )
    if len(clusters) < k and widths.max() > _RESOLUTION:
        widest, axis = np.unravel_index(widths.argmax(), widths.shape)
        new_centre = list(centres[widest])
        new_centre[axis] = float(clusters[widest]["high"][axis])
        return [*centres, new_centre], False
    return centres, clusters[-1]["cluster"] == len(clusters) - 1


def has_converged(clusters: Sequence[Mapping]) -> bool:
    """Return whether the fraction of points reassigned by the centre update is at most ``CONVERGENCE_THRESHOLD``."""
    return sum(cluster["moved"] for cluster in clusters) <= CONVERGENCE_THRESHOLD * sum(
        cluster["n"] for cluster in clusters
    )
