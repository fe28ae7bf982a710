"""Shard unit vectors into overlapping clusters that each fit in one task."""

from __future__ import annotations

import itertools
import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import stage
from riskloom.llm.skew import with_group_totals
from riskloom.llm.words import to_list_array, mix64

# Maximum number of child clusters per split, and the approximate sample size for k-means.
MAX_CHILDREN = 64
CENTRE_SAMPLE = 2048
_LLOYD_STEPS = 6
# Vectors still together after this many splits are nearly identical, so they are distributed by id hash.
_DEEPEST_SPLIT = 8


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def split_shards(rows: DataFrame, rows_per_part: int) -> DataFrame:
    """Add each shard's ``size`` and a ``part`` salt that splits it into groups of up to about ``rows_per_part`` rows."""
    sized_df = with_group_totals(rows, "shard", "vec_id", size=(F.sum, F.lit(1)))
    return sized_df.withColumn(
        "part",
        F.pmod(F.xxhash64("shard", "vec_id"), F.ceil(F.col("size") / rows_per_part)),
    )


def assign_overlapping_shards(
    vectors: DataFrame, shard_size: int, overlap: int, radius: float
) -> DataFrame:
    """Assign vectors to shards of at most ``shard_size`` vectors, returning one row per vector and ``shard``.

    ``vectors`` has ``vec_id``, a unit ``vector``, and an initial ``shard`` that no cluster crosses.
    Oversized shards are split level by level. Each split assigns a vector to the nearest centroid. Its
    primary row (exactly one per vector, flagged ``home``) is also replicated to the next ``overlap - 1``
    nearest clusters if their boundary lies within ``radius``.
    """

    def fit_centroids(sample: pa.Table) -> pa.Table:
        return _fit_centres(shard_size / (1.5 * overlap), sample)

    pending_df = vectors.withColumn("home", F.lit(True))
    finished_dfs = []
    columns = pending_df.columns
    schema = pending_df.schema.simpleString()
    for depth in itertools.count():
        sized_df = stage(split_shards(pending_df, shard_size))
        finished_dfs.append(
            sized_df.filter(F.col("size") <= shard_size).select(*columns)
        )
        oversized_df = sized_df.filter(F.col("size") > shard_size)
        if oversized_df.count() == 0:
            return reduce(DataFrame.union, finished_dfs)
        sample_df = oversized_df.filter(
            F.pmod(F.xxhash64("vec_id", "shard"), F.col("size")) < CENTRE_SAMPLE
        )
        centroids_df = sample_df.groupBy("shard").applyInArrow(
            fit_centroids, "shard long, size long, centres array<double>"
        )
        salted_centroids_df = centroids_df.withColumn(
            "part",
            F.explode(F.sequence(F.lit(0), F.ceil(F.col("size") / shard_size) - 1)),
        )
        assign = partial(
            _assign_child_shards, columns, overlap, radius, depth >= _DEEPEST_SPLIT
        )
        cogrouped = oversized_df.groupBy("shard", "part").cogroup(
            salted_centroids_df.groupBy("shard", "part")
        )
        pending_df = stage(cogrouped.applyInArrow(assign, schema))


def _proximity_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return -0.5 * squared distance, up to a per-point constant. Centring preserves precision in tight clusters."""
    points = points - centroids.mean(axis=0)
    centroids = centroids - centroids.mean(axis=0)
    return points @ centroids.T - (centroids**2).sum(axis=1) / 2


def _fit_centres(vectors_per_child: float, sample: pa.Table) -> pa.Table:
    points = to_matrix(sample["vector"])[
        np.argsort(mix64(sample["vec_id"].to_numpy().view(np.uint64)))
    ]
    centroids = points[
        : min(MAX_CHILDREN, math.ceil(sample["size"][0].as_py() / vectors_per_child))
    ].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = _proximity_scores(points, centroids).argmax(axis=1)
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    flat_centroids = to_list_array(np.array([0, centroids.size]), centroids.ravel())
    return (
        sample.select(["shard", "size"])
        .slice(0, 1)
        .append_column("centres", flat_centroids)
    )


def _assign_child_shards(
    columns: list[str],
    overlap: int,
    radius: float,
    by_id: bool,
    rows: pa.Table,
    fitted: pa.Table,
) -> pa.Table:
    points = to_matrix(rows["vector"])
    parent_shards = rows["shard"].to_numpy().view(np.uint64)
    centroids = to_matrix(fitted["centres"]).reshape(-1, points.shape[1])
    scores = _proximity_scores(points, centroids)
    if by_id:
        seeds = mix64(parent_shards ^ rows["vec_id"].to_numpy().view(np.uint64))
        hashes = mix64(seeds[:, None] + np.arange(len(centroids), dtype=np.uint64))
        children = np.argsort(hashes, axis=1)[:, :overlap]
    else:
        children = np.argsort(-scores, axis=1, kind="stable")[:, :overlap]
    score_gaps = np.take_along_axis(
        scores, children[:, :1], axis=1
    ) - np.take_along_axis(scores, children, axis=1)
    centroid_distances = np.array(
        [np.linalg.norm(centroids - centroid, axis=1) for centroid in centroids]
    )
    is_assigned = (
        by_id | (score_gaps <= radius * centroid_distances[children[:, :1], children])
    ) & rows["home"].to_numpy()[:, None]
    is_assigned[:, 0] = True
    row_indices, ranks = np.nonzero(is_assigned)
    output_columns = {name: rows[name].take(row_indices) for name in columns}
    output_columns["shard"] = mix64(
        parent_shards[row_indices]
        + np.uint64(1)
        + children[row_indices, ranks].astype(np.uint64)
    ).view(np.int64)
    output_columns["home"] = rows["home"].to_numpy()[row_indices] & (ranks == 0)
    return pa.table(output_columns)
