"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import stage
from riskloom.llm.skew import with_group_totals

LINKS_PER_PART = 250_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted. Partitions of bounded size are first contracted to stars locally.
    The number of subsequent iterations is logarithmic in the longest path, the edge count never
    grows, and no step collects a high-degree node's neighbours in a single task.
    """
    edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("root"),
    )
    edges = stage(edges.filter("node > root"))
    n_partitions = math.ceil(edges.count() / LINKS_PER_PART)
    if n_partitions:
        partitioned_edges = edges.withColumn(
            "part", F.pmod(F.xxhash64("node", "root"), F.lit(n_partitions))
        )
        edges = stage(
            partitioned_edges.groupBy("part").applyInArrow(
                _contract_to_stars, "node long, root long"
            )
        )
    while n_partitions > 1 and not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def with_component_id(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` by joining on ``key``. Assumes few rows per key."""
    joined_df = df.join(components.withColumnRenamed("node", key), key, "left")
    return joined_df.withColumn("component_id", F.coalesce("root", key)).drop("root")


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each zero-indexed node to its smallest reachable node within one task, using hooking and pointer jumping."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def _contract_to_stars(part: pa.Table) -> pa.Table:
    node_ids, endpoints = np.unique(
        np.append(part["node"], part["root"]), return_inverse=True
    )
    roots = node_ids[
        local_connected_components(len(node_ids), *endpoints.reshape(2, -1))
    ]
    return pa.table({"node": node_ids, "root": roots}).filter(roots < node_ids)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("least < centre AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), "centre", "neighbour", least=(F.min, "neighbour")
    )
    return neighbours.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "least(centre, least) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_group_totals(edges, "node", "root", least=(F.min, "root"))
    return smaller_neighbours.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
