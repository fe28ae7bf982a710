"""Exact Jaccard self-join on word shingles using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending document frequency. Two sets with an overlap of ``o`` then share at least
``m`` of their first ``size - o + m`` shingles. Longer prefixes cost more to compare but require more matches,
leaving fewer candidates to verify. Each document uses the ``m`` with the lowest estimated cost.

The first of the ``m`` matches is always in the shortest prefix (``m = 1``), so only that prefix is indexed
for candidate generation. The longer prefixes are only used to count matches for those candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import with_pushdown_barrier
from riskloom.llm.components import connected_components, with_component_id
from riskloom.llm.corpus import join_document_results, stage, select_texts
from riskloom.llm.skew import salted_join, with_group_totals
from riskloom.llm.tally import Columns, map_shared_windows, take
from riskloom.llm.words import sizes_to_bounds, to_list_array, members

MAX_MATCHES = 8
# Posting lists are split into tiles of about this many documents.
TILE = 64
# Leader clustering stops once at most this many comparisons per posting remain.
COMPARISONS_PER_POSTING = 2

_PROFILE_SCHEMA = """doc_id long, n_shingles long, matches int, prefix int, set_digest binary,
    shingles array<long>, holders array<int>"""


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text with fewer than ``shingle_words`` words forms a single shingle. Null, empty and blank texts
    have no shingles and are never linked. Rows with a null id are dropped, rows are deduplicated by id,
    and empty input gives empty output.

    Documents with identical sets are deduplicated before the join. ``members`` lists every ``doc_id`` with
    its ``n_shingles``, its group's ``representative`` (the smallest id) and the group size (``copies``).
    """

    def __init__(
        self, documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        prefix_fn = partial(choose_prefixes, self._threshold)
        self._profiles = map_shared_windows(
            select_texts(documents),
            shingle_words,
            prefix_fn,
            _PROFILE_SCHEMA,
            as_sets=True,
        )
        sets = self._profiles.select("doc_id", "n_shingles", "set_digest")
        singletons = sets.filter("set_digest IS NULL").selectExpr(
            "*", "doc_id AS representative", "1L AS copies"
        )
        aggregations = {
            "representative": (F.min, "doc_id"),
            "copies": (F.sum, F.lit(1)),
        }
        grouped = with_group_totals(
            sets.filter("set_digest IS NOT NULL"),
            "set_digest",
            "doc_id",
            **aggregations,
        )
        self.members = stage(singletons.unionByName(grouped).drop("set_digest"))

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        Links within a known component are redundant, so large near-duplicate groups are never compared
        pairwise. Documents are first compared with their posting list leaders, for as long as that
        substantially reduces the work. All remaining cross-component candidates are then verified,
        which makes the result exact.
        """
        components = self.members.selectExpr("doc_id AS node", "doc_id AS root").limit(
            0
        )
        postings = _cross_component_postings(
            self._postings(), leader_by=F.col("own_share")
        )
        n_postings, comparisons = self._work(postings)
        prev_comparisons = float("inf")
        while (
            COMPARISONS_PER_POSTING * n_postings < comparisons < 0.75 * prev_comparisons
        ):
            leader_pairs = postings.filter(self._probes()).select(
                "posting", F.col("leader").alias("partner")
            )
            components = connected_components(
                components.union(self._links(leader_pairs).drop("similarity"))
            )
            regrouped = with_component_id(
                postings.select("shingle", "length", "posting.*"), components, "doc_id"
            )
            postings = _cross_component_postings(
                regrouped, leader_by=F.hash("doc_id", F.lit(comparisons))
            )
            prev_comparisons = comparisons
            comparisons = self._work(postings)[1]
        if comparisons:
            links = self._links(self._across_classes(postings)).drop("similarity")
            components = connected_components(components.union(links))
        roots = components.withColumnRenamed("node", "representative")
        with_roots = salted_join(
            self.members, roots, "representative", "doc_id", "left"
        )
        return with_roots.selectExpr(
            "doc_id", "n_shingles", "coalesce(root, representative) AS component_id"
        )

    def pairs(self) -> DataFrame:
        """Return all links between representatives as ``doc_id``, a larger ``other_id`` and ``similarity``.

        Unlike ``classes``, the output grows quadratically with the size of a near-duplicate group.
        """
        return self._links(
            self._across_classes(
                _cross_component_postings(self._postings(), leader_by=F.col("doc_id"))
            )
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of directly linked documents including exact duplicates."""
        copies = self.members.filter("doc_id = representative").select(
            "representative", "copies"
        )
        edges = stage(
            self.pairs().selectExpr(
                "stack(2, doc_id, other_id, other_id, doc_id) AS (own, representative)"
            )
        )
        neighbours = salted_join(edges, copies, "representative", "own").selectExpr(
            "own AS representative", "copies"
        )
        links = neighbours.union(copies.withColumn("copies", F.col("copies") - 1))
        counts = links.groupBy("representative").agg(F.sum("copies").alias("n_links"))
        return salted_join(self.members, counts, "representative", "doc_id").select(
            "doc_id", "n_links"
        )

    def _postings(self) -> DataFrame:
        """Build the inverted index, with one row per representative and indexed shingle.

        Shingles shared only with exact duplicates are skipped. ``remaining`` counts the shingles from this
        position onwards, and ``length`` is an upper bound on the posting list size.
        """
        representatives = self.members.filter("doc_id = representative").select(
            "doc_id", "copies"
        )
        indexed_expr = "transform(holders, (length, i) -> struct(shingles[i] AS shingle, length)) AS indexed"
        return (
            self._profiles.filter("prefix > 0")
            .selectExpr(
                "doc_id", "n_shingles", "size(shingles) AS shared", indexed_expr
            )
            .join(representatives, "doc_id")
            .selectExpr(
                "doc_id",
                "n_shingles",
                "shared",
                "copies",
                "posexplode(indexed) AS (place, entry)",
            )
            .filter("entry.length > copies")
            .selectExpr(
                *("entry.*", "doc_id", "doc_id AS component_id", "n_shingles"),
                "shared - place AS remaining",
                "float(1 - shared / n_shingles) AS own_share",
            )
        )

    def _overlap_needed(self, sizes: Column) -> Column:
        """Return the minimum overlap for two sets of combined size ``sizes`` to meet the threshold."""
        num = self._threshold.numerator
        denom = self._threshold.numerator + self._threshold.denominator
        return F.call_function("div", num * sizes + denom - 1, F.lit(denom))

    def _probes(self) -> Column:
        """Return a predicate for postings outside the leader's component that are early enough to be a first match."""
        in_prefix = F.col("posting.remaining") >= self._overlap_needed(
            F.col("posting.n_shingles") + F.col("smallest")
        )
        return F.expr("posting.component_id != leader.component_id") & in_prefix

    def _work(self, postings: DataFrame) -> tuple[int, float]:
        """Return the posting count and the number of comparisons ``_across_classes`` would make."""
        probe_cost = F.when(self._probes(), F.col("length").cast("double"))
        n_postings, comparisons = postings.select(
            F.count("*"), F.sum(probe_cost)
        ).first()
        return n_postings, comparisons or 0.0

    def _across_classes(self, postings: DataFrame) -> DataFrame:
        """Generate cross-component pairs per posting list. One side is always outside the leader's component."""
        all_tiles = F.explode(F.sequence(F.lit(0), F.ceil(F.col("length") / TILE) - 1))
        probes = postings.filter(self._probes()).select(
            "shingle", "posting", all_tiles.alias("tile")
        )
        in_leader_component = F.expr(
            "posting.component_id = leader.component_id AS inside"
        )
        tiled = postings.select(
            "shingle",
            _tile_id().alias("tile"),
            F.col("posting").alias("partner"),
            in_leader_component,
        )
        return probes.join(tiled, ["shingle", "tile"]).filter(
            "inside OR (posting.component_id != partner.component_id AND posting.doc_id < partner.doc_id)"
        )

    def _links(self, posting_pairs: DataFrame) -> DataFrame:
        """Apply positional and prefix filters to (``posting``, ``partner``) pairs, then verify their similarity."""
        sizes = F.col("posting.n_shingles") + F.col("partner.n_shingles")
        doc_pairs = stage(
            posting_pairs.filter(
                F.least("posting.remaining", "partner.remaining")
                >= self._overlap_needed(sizes)
            )
            .select(
                F.least("posting.doc_id", "partner.doc_id").alias("doc_id"),
                F.greatest("posting.doc_id", "partner.doc_id").alias("other_id"),
                sizes.alias("sizes"),
                self._overlap_needed(sizes).alias("needed"),
            )
            .distinct()
        )
        prefix_expr = "struct(matches, size(shingles) AS shared, slice(shingles, 1, prefix) AS prefix)"
        prefixes = self._with_both(doc_pairs, prefix_expr)
        left, right = (
            f"slice({side}.prefix, 1, int({side}.shared - needed + matches))"
            for side in ("one", "other")
        )
        candidates = stage(
            prefixes.withColumn("matches", F.least("one.matches", "other.matches"))
            .filter(f"size(array_intersect({left}, {right})) >= matches")
            .select(*doc_pairs.columns)
        )
        # Shingles unique to one document count towards the set sizes but cannot be in an intersection.
        overlap = with_pushdown_barrier(F.size(F.array_intersect("one", "other")))
        verified = (
            self._with_both(candidates, "shingles")
            .withColumn("overlap", overlap)
            .filter("overlap >= needed")
        )
        return verified.selectExpr(
            "doc_id", "other_id", "overlap / (sizes - overlap) AS similarity"
        )

    def _with_both(self, pairs: DataFrame, profile_expr: str) -> DataFrame:
        """Add ``profile_expr`` for both documents of each pair as ``one`` and ``other``, in no guaranteed order."""
        endpoints = pairs.selectExpr(
            "*", "stack(2, doc_id, other_id, other_id, doc_id) AS (own_id, partner_id)"
        )
        values = self._profiles.filter("prefix > 0").selectExpr(
            "doc_id AS own_id", f"{profile_expr} AS value"
        )
        joined = salted_join(endpoints, values, "own_id", "partner_id")
        grouped = joined.groupBy(*pairs.columns).agg(
            F.collect_list("value").alias("both")
        )
        return grouped.select(
            *pairs.columns,
            F.col("both")[0].alias("one"),
            F.col("both")[1].alias("other"),
        )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each ``JaccardJoin`` component, preserving all columns."""
    duplicates = (
        JaccardJoin(documents, threshold, shingle_words)
        .classes()
        .filter("doc_id != component_id")
    )
    return join_document_results(
        documents, duplicates.select("doc_id"), "left_anti"
    ).select("row.*")


def choose_prefixes(
    threshold: Fraction, documents: Columns, shared: Columns
) -> pa.Table:
    """Sort each document's shared shingles by document frequency and choose its lowest-cost prefix.

    The ``holders`` column contains the document frequencies of the indexed shingles.

    Let ``P(m)`` be the number of times the shingles in the prefix for ``m`` matches occur in other documents.
    At most ``P(1)`` candidate pairs each need a prefix comparison, and at most ``P(m) / m`` of them pass
    and need a full set comparison. Documents with too few shared shingles to meet the threshold get no prefix.
    """
    shared = take(
        shared, np.lexsort((shared["hash"], shared["n_documents"], shared["doc_id"]))
    )
    sizes = documents["n_windows"].astype(np.int64)
    bounds = np.append(
        np.searchsorted(shared["doc_id"], documents["doc_id"]), len(shared["hash"])
    )
    starts, n_shared = bounds[:-1], np.diff(bounds)
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    can_link = n_shared >= min_overlap

    matches = np.arange(1, MAX_MATCHES + 1)
    lengths = np.clip((n_shared - min_overlap)[:, None] + matches, 0, n_shared[:, None])
    cumulative_postings = sizes_to_bounds(shared["n_documents"] - 1)
    postings = (
        cumulative_postings[starts[:, None] + lengths]
        - cumulative_postings[starts, None]
    )
    costs = (
        postings[:, :1] * lengths
        + np.minimum(postings[:, :1], postings / matches) * sizes[:, None]
    )
    best = np.where(matches <= min_overlap[:, None], costs, np.inf).argmin(axis=1)

    n_indexed = lengths[:, 0] * can_link
    doc_idx, offset = members(n_indexed)
    digests = [
        (
            blake2b(shared["hash"][start:end], digest_size=16).digest()
            if 0 < size == end - start
            else None
        )
        for start, end, size in zip(starts, bounds[1:], sizes)
    ]
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_shingles": sizes,
            "matches": matches[best].astype(np.int32),
            "prefix": (lengths[np.arange(len(best)), best] * can_link).astype(np.int32),
            "set_digest": pa.array(digests, pa.binary()),
            "shingles": to_list_array(
                sizes_to_bounds(n_shared * can_link),
                shared["hash"][np.repeat(can_link, n_shared)],
            ),
            "holders": to_list_array(
                sizes_to_bounds(n_indexed),
                shared["n_documents"][starts[doc_idx] + offset],
            ),
        }
    )


def _tile_id() -> Column:
    return F.pmod(F.xxhash64("posting.doc_id"), F.ceil(F.col("length") / TILE))


def _cross_component_postings(postings: DataFrame, leader_by: Column) -> DataFrame:
    """Keep posting lists spanning multiple components and add their ``length``, ``leader`` and ``smallest`` size."""
    posting = F.struct(
        leader_by.alias("rank"), "doc_id", "component_id", "n_shingles", "remaining"
    )
    rows = postings.select("shingle", "length", posting.alias("posting"))
    aggregations = {
        "leader": (F.min, "posting"),
        "length": (F.sum, F.lit(1)),
        "smallest": (F.min, "posting.n_shingles"),
        "lowest": (F.min, "posting.component_id"),
        "highest": (F.max, "posting.component_id"),
    }
    shingle_window = Window.partitionBy("shingle")
    window_cols = {
        name: agg_fn(column).over(shingle_window)
        for name, (agg_fn, column) in aggregations.items()
    }
    short_lists = rows.filter(F.col("length") <= TILE).withColumns(window_cols)
    tiled = rows.filter(F.col("length") > TILE).select(
        "shingle", "posting", _tile_id().alias("tile")
    )
    long_lists = with_group_totals(tiled, "shingle", "tile", **aggregations).drop(
        "tile"
    )
    return stage(
        short_lists.unionByName(long_lists)
        .filter("lowest < highest")
        .drop("lowest", "highest")
    )
