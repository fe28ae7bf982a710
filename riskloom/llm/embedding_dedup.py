"""Near-duplicate detection for embeddings using a RobustPrune graph index over overlapping cluster shards.

A graph is built per shard, and each vector's adjacency lists are merged across its shards. Every vector
then runs a range search in its own shards. When a match also belongs to another shard, the search expands
to that shard, so duplicate groups of any size are traced across shards. Candidates are verified in double
precision, and recall is audited against brute-force search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import (
    connected_components,
    local_connected_components,
    with_component_id,
)
from riskloom.llm.corpus import deduplicate_by_id, stage
from riskloom.llm.pruned_graph import build_graph, pair_cosines, range_search
from riskloom.llm.skew import salted_join, with_group_totals
from riskloom.llm.vector_shards import (
    split_shards,
    to_matrix,
    assign_overlapping_shards,
)

_MAX_ATTEMPTS = 3
_RECALL_FLOOR = 0.9
# Audit batches grow 4x per round up to this many probes, which caps the data sent to tasks at once.
_PROBE_BATCH_SIZE = 16_000
# Searches run in single precision, so the radius is widened slightly to absorb rounding error.
_TOLERANCE = 1e-4
_SEARCH_RESULT_SCHEMA = (
    "vec_id long, n_links long, linked_to long, shard long, known long"
)


@dataclass(frozen=True)
class GraphSettings:
    """Index settings: vectors per shard, shards assigned per split, per-shard degree, beam width and pruning factor."""

    shard_size: int = 1024
    overlap: int = 2
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    seed: int = 0


class NearDuplicates(NamedTuple):
    """Deduplication result. ``classes`` has the columns ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``recall`` is the audit's estimate, or None if there are no links between distinct vectors to measure.
    """

    classes: DataFrame
    recall: float | None


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = "label",
    settings: GraphSettings = GraphSettings(),
    audit_size: int = 1000,
    min_recall: float = 0.95,
    audit_groups: int = 100,
) -> NearDuplicates:
    """Group near-duplicate vectors (``vec_id``, ``embedding``) by cosine similarity.

    Vectors are linked if they have the same non-null ``within`` value and a similarity of at least
    ``min_cosine``; there are no false positives. ``n_links`` counts a vector's direct links,
    ``component_id`` is the smallest id in its connected component, and ``kept`` marks the vector with that id.

    The recall audit compares ``audit_size`` probe vectors against all vectors, and samples more until the
    probes have links in ``audit_groups`` distinct groups or the data is exhausted. Recall is the lower of
    the per-probe and per-group means. Below ``min_recall`` the graph is rebuilt with a larger overlap,
    degree and beam, at most twice; if the final attempt is also below 0.9, a ``RuntimeError`` is raised.

    Identical vectors are always linked. Null vectors, zero vectors and vectors with null or non-finite
    elements are never linked, nor are vectors of different dimensions. Rows with a null id are dropped,
    rows are deduplicated by id, and empty input gives empty output.
    """
    members, vectors = _deduplicate_vectors(embeddings, within)
    audit_sample = _build_audit_sample(vectors, min_cosine, audit_size, audit_groups)
    for _ in range(_MAX_ATTEMPTS):
        results = _search(
            _build_sharded_graph(vectors, min_cosine, settings), min_cosine, settings
        )
        counts = stage(
            results.filter("n_links > 0")
            .groupBy("vec_id")
            .agg(F.sum("n_links").alias("n_links"))
        )
        recall = _estimate_recall(audit_sample, counts)
        if recall is None or recall >= min_recall:
            break
        settings = replace(
            settings,
            overlap=settings.overlap + 1,
            degree=2 * settings.degree,
            beam=2 * settings.beam,
        )
    else:
        if recall < _RECALL_FLOOR:
            raise RuntimeError(
                f"the audit finds a recall of only {recall:.3f} after {_MAX_ATTEMPTS} attempts"
            )
        logging.getLogger(__name__).warning(
            "the audit finds a recall of only %.3f", recall
        )

    components = connected_components(
        results.filter("linked_to IS NOT NULL").select("vec_id", "linked_to")
    )
    vector_stats = with_component_id(counts, components, "vec_id").withColumnRenamed(
        "vec_id", "representative"
    )
    classes = salted_join(
        members, vector_stats, "representative", "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(component_id, representative) AS component_id",
    )
    return NearDuplicates(
        classes.withColumn("kept", F.col("vec_id") == F.col("component_id")), recall
    )


def _deduplicate_vectors(
    embeddings: DataFrame, within: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return each id's ``representative`` and ``copies`` count, and the valid representatives as unit vectors."""
    group = F.lit(0) if within is None else F.col(within)
    columns = (
        F.col("vec_id").cast("long"),
        group.alias("group"),
        F.col("embedding").cast("array<double>"),
    )
    rows = deduplicate_by_id(embeddings.select(*columns), "vec_id")
    # NaN sorts above infinity, so the maximum absolute value detects zero vectors, nulls and non-finite elements.
    rows = rows.withColumn(
        "largest",
        F.expr("array_max(transform(embedding, x -> coalesce(abs(x), double('nan'))))"),
    )
    is_valid = F.expr(
        "coalesce(group IS NOT NULL AND largest > 0 AND largest < double('inf'), false)"
    )
    digest = F.expr("struct(xxhash64(group, embedding), xxhash64(embedding, group))")
    valid_rows = stage(
        with_group_totals(
            rows.filter(is_valid).withColumn("digest", digest),
            "digest",
            "vec_id",
            representative=(F.min, "vec_id"),
            copies=(F.sum, F.lit(1)),
        )
    )
    invalid_rows = rows.filter(~is_valid).selectExpr(
        "vec_id", "vec_id AS representative", "1L AS copies"
    )
    vectors = valid_rows.filter("vec_id = representative").selectExpr(
        "vec_id",
        "copies",
        "xxhash64(group, size(embedding)) AS shard",
        """aggregate(embedding, 0D, (total, x) -> total + (x / largest) * (x / largest),
                     total -> transform(embedding, x -> x / largest / sqrt(total))) AS vector""",
    )
    return valid_rows.select(*invalid_rows.columns).union(invalid_rows), vectors


def _build_sharded_graph(
    vectors: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return one row per vector and shard, with the vector's merged ``neighbours`` and all its ``shards``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        points = to_matrix(shard["vector"]).astype(np.float32)
        edges = build_graph(
            points, settings.degree, settings.beam, settings.alpha, settings.seed
        )
        neighbours = pa.array([ids[row] for row in edges], pa.list_(pa.int64()))
        return shard.select(["vec_id", "shard"]).append_column("neighbours", neighbours)

    sharded = assign_overlapping_shards(
        vectors, settings.shard_size, settings.overlap, math.sqrt(2 - 2 * min_cosine)
    )
    graphs = sharded.groupBy("shard").applyInArrow(
        build_shard_graph, "vec_id long, shard long, neighbours array<long>"
    )
    adjacency = graphs.groupBy("vec_id").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.collect_list("shard").alias("shards"),
    )
    return stage(sharded.join(adjacency, "vec_id"))


def _search(graph: DataFrame, min_cosine: float, settings: GraphSettings) -> DataFrame:
    """Run a cross-shard range search for every vector. Each vector queries a given shard at most once."""
    search_fn = partial(_search_shard, min_cosine, settings.beam)

    def search_own_shard(shard: pa.Table) -> pa.Table:
        return search_fn(shard.append_column("known", shard["vec_id"]), shard)

    results = new_results = stage(
        graph.groupBy("shard").applyInArrow(search_own_shard, _SEARCH_RESULT_SCHEMA)
    )
    visited = graph.select("shard", "vec_id")
    while True:
        frontier = (
            new_results.filter("shard IS NOT NULL")
            .groupBy("shard", "vec_id")
            .agg(F.min("known").alias("known"))
        )
        frontier = frontier.join(visited, ["shard", "vec_id"], "left_anti")
        queries = stage(
            frontier.join(
                graph.filter("home").select("vec_id", "copies", "vector"), "vec_id"
            )
        )
        if queries.count() == 0:
            return results
        query_parts = stage(split_shards(queries, settings.shard_size))
        replicas = graph.join(
            query_parts.selectExpr("shard", "part AS copy").distinct(), "shard"
        )
        cogrouped = query_parts.groupBy("shard", "part").cogroup(
            replicas.groupBy("shard", "copy")
        )
        new_results = stage(cogrouped.applyInArrow(search_fn, _SEARCH_RESULT_SCHEMA))
        results = results.union(new_results)
        visited = visited.union(queries.select("shard", "vec_id"))


def _search_shard(
    min_cosine: float, beam: int, visitors: pa.Table, shard: pa.Table
) -> pa.Table:
    """Query one shard with ``visitors``; return link counts, a spanning forest and the shards to search next."""
    shard = shard.sort_by("vec_id").combine_chunks()
    ids = shard["vec_id"].to_numpy()
    points = to_matrix(shard["vector"])
    query_ids = visitors["vec_id"].to_numpy()
    queries = to_matrix(visitors["vector"])
    target = (
        pc.index_in(pc.list_flatten(shard["neighbours"]), pa.array(ids))
        .fill_null(-1)
        .to_numpy()
    )
    edges = np.zeros((len(ids), len(ids)), bool)
    edges[
        pc.list_parent_indices(shard["neighbours"]).to_numpy()[target >= 0],
        target[target >= 0],
    ] = True

    seeds = np.searchsorted(ids, visitors["known"].to_numpy())
    radius = 2 - 2 * min_cosine + _TOLERANCE
    in_range = range_search(
        points.astype(np.float32),
        edges,
        queries.astype(np.float32),
        seeds,
        radius,
        beam,
    )
    # Count each link once: only when the smaller id finds the larger id in the latter's home shard.
    links = in_range & shard["home"].to_numpy() & (query_ids[:, None] < ids)
    links[links] = pair_cosines(queries, points, *np.nonzero(links)) >= min_cosine
    node_ids = np.append(query_ids, ids)
    n_links = np.append(
        links @ shard["copies"].to_numpy(), visitors["copies"].to_numpy() @ links
    )
    query_idx, point_idx = np.nonzero(links)
    linked_to = node_ids[
        local_connected_components(len(node_ids), query_idx, len(query_ids) + point_idx)
    ]
    linked = pa.table(
        {"vec_id": node_ids, "n_links": n_links, "linked_to": linked_to}
    ).filter(n_links > 0)

    results = [linked]
    parent_idx = pc.list_parent_indices(shard["shards"]).to_numpy()
    shard_ids = pc.list_flatten(shard["shards"]).to_numpy()
    for shard_id in np.unique(shard_ids):
        shared_idx = parent_idx[shard_ids == shard_id]
        has_hit = in_range[:, shared_idx].any(axis=1)
        seeds = ids[shared_idx[in_range[has_hit][:, shared_idx].argmax(axis=1)]]
        results.append(
            pa.table(
                {
                    "vec_id": query_ids[has_hit],
                    "shard": np.full(len(seeds), shard_id),
                    "known": seeds,
                }
            )
        )
    return pa.concat_tables(results, promote_options="default")


def _estimate_recall(sample: DataFrame, counts: DataFrame) -> float | None:
    """Return the lower of macro- and micro-averaged recall, so large and small groups cannot mask each other."""
    recalls = sample.join(counts, "vec_id", "left").selectExpr(
        "component_id", "coalesce(n_links, 0) / exact AS share"
    )
    groups = recalls.groupBy("component_id").agg(
        F.avg("share").alias("share"), F.count("*").alias("probes")
    )
    return groups.selectExpr(
        "least(avg(share), sum(share * probes) / sum(probes))"
    ).first()[0]


def _build_audit_sample(
    vectors: DataFrame, min_cosine: float, size: int, n_groups: int
) -> DataFrame:
    """Sample probes and return ``vec_id``, the ``exact`` link count and ``component_id`` for those with links."""
    sample_key = F.xxhash64("vec_id")
    unsampled = vectors
    linked = None
    while True:
        sample = (
            unsampled.withColumn("draw", sample_key)
            .orderBy("draw")
            .limit(size)
            .toArrow()
        )
        batch_counts = stage(_exact_link_counts(vectors, min_cosine, sample))
        linked = batch_counts if linked is None else linked.union(batch_counts)
        exhausted = len(sample) < max(size, 1)
        # The distinct count of ``least`` is a cheap upper bound on the number of groups.
        if exhausted or linked.select("least").distinct().count() >= n_groups:
            audit_sample = with_component_id(
                linked, connected_components(linked.select("vec_id", "least")), "vec_id"
            )
            if (
                exhausted
                or audit_sample.select("component_id").distinct().count() >= n_groups
            ):
                return audit_sample
        unsampled = vectors.filter(sample_key > pc.max(sample["draw"]).as_py())
        size = min(4 * size, _PROBE_BATCH_SIZE)


def _exact_link_counts(
    vectors: DataFrame, min_cosine: float, sample: pa.Table
) -> DataFrame:
    """Return ``vec_id``, the ``exact`` link count and the smallest endpoint id (``least``) for probes with links."""
    by_shard = [
        sample.filter(pc.equal(sample["shard"], shard))
        for shard in pc.unique(sample["shard"])
    ]
    chunks = [
        table.slice(start, 1024)
        for table in by_shard
        for start in range(0, len(table), 1024)
    ]
    probes = [
        (
            chunk["shard"][0].as_py(),
            chunk["vec_id"].to_numpy(),
            to_matrix(chunk["vector"]),
        )
        for chunk in chunks
    ]

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, probe_ids, queries in probes:
                shard_rows = batch.filter(pc.equal(batch["shard"], shard))
                for block in (
                    shard_rows.slice(start, 2048)
                    for start in range(0, len(shard_rows), 2048)
                ):
                    block_ids = block["vec_id"].to_numpy()
                    links = (queries @ to_matrix(block["vector"]).T >= min_cosine) & (
                        probe_ids[:, None] != block_ids
                    )
                    has_links = links.any(axis=1)
                    ids = probe_ids[has_links]
                    links = links[has_links]
                    min_id = np.minimum(
                        ids, np.where(links, block_ids, ids[:, None]).min(axis=1)
                    )
                    yield pa.record_batch(
                        {
                            "vec_id": ids,
                            "exact": links @ block["copies"].to_numpy(),
                            "least": min_id,
                        }
                    )

    counts = vectors.mapInArrow(count_links, "vec_id long, exact long, least long")
    return counts.groupBy("vec_id").agg(
        F.sum("exact").alias("exact"), F.min("least").alias("least")
    )
