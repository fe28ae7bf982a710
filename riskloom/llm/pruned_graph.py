"""Construction and search of a flat proximity graph with robust pruning (Subramanya et al., 2019).

All functions operate on the unit vectors of a single shard and are vectorized over queries.
Distances are squared Euclidean.
"""

from __future__ import annotations

import numpy as np

_BUILD_BATCHES = 8
_MAX_FLOATS_PER_BATCH = 1 << 20


def pair_cosines(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute cosine similarities for the indexed pairs of unit vectors, in batches to bound memory use."""
    batch_size = max(1, _MAX_FLOATS_PER_BATCH // (4 * left.shape[1]))
    cosines = np.empty(len(left_indices), left.dtype)
    for start in range(0, len(left_indices), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_indices[batch], axis=0),
            right.take(right_indices[batch], axis=0),
        )
    return cosines


def medoid(points: np.ndarray) -> int:
    """Return the index of the point nearest to the centroid."""
    return int((points @ points.mean(axis=0)).argmax())


def greedy_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Run a best-first search from the medoid and return query-to-point distances, infinite for unvisited points.

    ``edges`` is the adjacency matrix. A search ends when its ``beam`` nearest points are all expanded.
    """
    sentinel = len(points)
    entry_point = medoid(points)
    degrees = edges.sum(axis=1)
    neighbours = np.full((sentinel, degrees.max()), sentinel)
    neighbours[np.arange(degrees.max()) < degrees[:, None]] = np.nonzero(edges)[1]
    distances = np.full((len(queries), sentinel + 1), np.inf, np.float32)
    distances[:, entry_point], distances[:, sentinel] = (
        2 - 2 * queries @ points[entry_point],
        0,
    )

    active = np.arange(len(queries))
    beam_nodes = np.full((len(queries), 1), entry_point)
    beam_distances = distances[:, [entry_point]]
    unexpanded = np.ones(beam_nodes.shape, bool)
    while len(active):
        rows = np.arange(len(active))
        best = unexpanded.argmax(axis=1)
        unexpanded[rows, best] = False
        candidates = neighbours[beam_nodes[rows, best]]
        row, column = np.nonzero(np.isinf(distances[active[:, None], candidates]))
        new_distances = np.full(candidates.shape, np.inf, np.float32)
        new_distances[row, column] = 2 - 2 * pair_cosines(
            queries, points, active[row], candidates[row, column]
        )
        distances[active[row], candidates[row, column]] = new_distances[row, column]

        beam_nodes = np.hstack([beam_nodes, candidates])
        beam_distances = np.hstack([beam_distances, new_distances])
        nearest = (
            np.argsort(beam_distances, axis=1)[:, :beam]
            + beam_distances.shape[1] * rows[:, None]
        )
        unexpanded = np.hstack([unexpanded, np.isfinite(new_distances)]).take(nearest)
        still_active = unexpanded.any(axis=1)
        active = active[still_active]
        unexpanded = unexpanded[still_active]
        nearest = nearest[still_active]
        beam_nodes = beam_nodes.take(nearest)
        beam_distances = beam_distances.take(nearest)
    return distances[:, :sentinel]


def robust_prune(
    points: np.ndarray, distances: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Prune each row of candidate distances to an adjacency matrix row with at most ``degree`` edges.

    Each step adds an edge to the nearest remaining candidate and discards the candidates that are
    at least ``alpha`` times closer to it than to the row's source point.
    """
    pool_size = min(3 * degree, len(points))
    batch_size = max(
        1, _MAX_FLOATS_PER_BATCH // (pool_size * max(pool_size, points.shape[1]))
    )
    edges = np.zeros(distances.shape, bool)
    for start in range(0, len(distances), batch_size):
        candidates = np.argsort(distances[start : start + batch_size], axis=1)[
            :, :pool_size
        ]
        source_distances = np.take_along_axis(
            distances[start : start + batch_size], candidates, axis=1
        )
        pairwise_distances = 2 - 2 * points[candidates] @ points[candidates].transpose(
            0, 2, 1
        )
        remaining = np.isfinite(source_distances)
        rows = np.arange(len(source_distances))
        for _ in range(degree):
            nearest = remaining.argmax(axis=1)
            edges[start + rows, candidates[rows, nearest]] |= remaining[rows, nearest]
            remaining &= alpha**2 * pairwise_distances[rows, nearest] > source_distances
            remaining[rows, nearest] = False
    return edges


def build_graph(
    points: np.ndarray, degree: int, beam: int, alpha: float, seed: int
) -> np.ndarray:
    """Build the adjacency matrix in batches: search for each point, prune its visited set, and add reverse edges."""
    rng, n = np.random.default_rng(seed), len(points)
    edges = np.zeros((n, n), bool)
    edges[np.arange(n)[:, None], rng.integers(0, n, (n, degree // 2))] = True
    np.fill_diagonal(edges, False)

    def prune(nodes: np.ndarray, distances: np.ndarray) -> None:
        row, neighbours = np.nonzero(edges[nodes])
        distances[row, neighbours] = 2 - 2 * pair_cosines(
            points, points, nodes[row], neighbours
        )
        distances[np.arange(len(nodes)), nodes] = np.inf
        edges[nodes] = robust_prune(points, distances, degree, alpha)

    def prune_high_degree_nodes(max_degree: int) -> None:
        high_degree_nodes = np.flatnonzero(edges.sum(axis=1) > max_degree)
        prune(
            high_degree_nodes, np.full((len(high_degree_nodes), n), np.inf, np.float32)
        )

    for nodes in np.array_split(rng.permutation(n), min(n, _BUILD_BATCHES)):
        prune(nodes, greedy_search(points, edges, points[nodes], beam))
        edges[:, nodes] |= edges[nodes].T
        prune_high_degree_nodes(2 * degree)
    prune_high_degree_nodes(degree)
    return edges


def range_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    known_matches: np.ndarray,
    radius: float,
    beam: int,
) -> np.ndarray:
    """Return a boolean mask of the points found within squared distance ``radius`` of each query.

    Runs a greedy search from the medoid, then expands every in-range point until none has an unvisited
    neighbour. ``known_matches`` also seeds the expansion with one point per query known to be in range.
    """
    distances = greedy_search(points, edges, queries, beam)
    distances[np.arange(len(queries)), known_matches] = 0
    frontier = distances <= radius
    undirected_edges = (edges | edges.T).astype(np.float32)
    active = np.arange(len(queries))
    while len(active):
        row, candidates = np.nonzero(
            (frontier.astype(np.float32) @ undirected_edges > 0)
            & np.isinf(distances[active])
        )
        distances[active[row], candidates] = new_distances = 2 - 2 * pair_cosines(
            queries, points, active[row], candidates
        )
        frontier = np.zeros(frontier.shape, bool)
        frontier[row, candidates] = new_distances <= radius
        still_active = frontier.any(axis=1)
        active = active[still_active]
        frontier = frontier[still_active]
    return distances <= radius
