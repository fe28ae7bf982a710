from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np

from riskloom.llm import jaccard_join, queries, tally
from riskloom.llm.jaccard_join import JaccardJoin, choose_prefixes, drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    run_corpus_sql,
    make_dirty_df,
    words_of,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def generate_near_duplicates(
    n_copies: int, n_words: int, max_edits: int, seed: int
) -> list[str]:
    rng, copies = random.Random(seed), []
    for _ in range(n_copies):
        words = generate_text(n_words, seed).split()
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(len(words))] = rng.choice(
                ["", "x", generate_text(2, rng.getrandbits(32))]
            )
        copies.append(" ".join(words))
    return copies


NEAR_THRESHOLD_TEXTS = [
    text
    for seed in range(6)
    for text in generate_near_duplicates(25, 6 + 17 * seed, 3, seed)
]


def test_similar_pairs_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 4)
    shingle_sets = [
        {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))}
        for w in map(words_of, NEAR_THRESHOLD_TEXTS)
    ]
    similarities = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
    }
    edges = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }
    assert 0.8 in edges.values()

    join = JaccardJoin(
        corpus(spark, NEAR_THRESHOLD_TEXTS), threshold=0.8, shingle_words=3
    )
    assert collect_sorted_tuples(join.members, "doc_id", "representative") == [
        (a, shingle_sets.index(shingles)) for a, shingles in enumerate(shingle_sets)
    ]
    assert collect_sorted_tuples(join.pairs()) == [
        (*p, edges[p])
        for p in edges
        if all(shingle_sets.index(shingle_sets[doc_id]) == doc_id for doc_id in p)
    ]
    assert Counter(dict(collect_sorted_tuples(join.link_counts()))) == Counter(
        itertools.chain(*edges)
    )


def test_clusters_match_reference_sql_for_chains_large_groups_and_edge_cases(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(tally, "BLOCK_BYTES", 20_000)
    chain = [
        " ".join(generate_text(200, 9).split()[start : start + 60])
        for start in range(0, 140, 7)
    ]
    texts = (
        NEAR_THRESHOLD_TEXTS
        + chain
        + generate_near_duplicates(150, 120, 2, seed=7)
        + EDGE_CASE_TEXTS * 2
    )
    random.Random(5).shuffle(texts)
    data_dir = write_corpus(tmp_path, texts)
    expected = run_corpus_sql(data_dir, queries.NEAR_DUPLICATE_CLASSES_SQL)
    assert_same_rows(queries.near_duplicate_classes(spark, data_dir), expected)


def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    original_links = JaccardJoin._links
    edge_counts = []

    def spy_links(join, candidates):
        edges = original_links(join, candidates)
        edge_counts.append(edges.count())
        return edges

    monkeypatch.setattr(JaccardJoin, "_links", spy_links)
    clusters = JaccardJoin(
        corpus(spark, generate_near_duplicates(400, 300, 2, seed=8))
    ).classes()
    assert collect_sorted_tuples(clusters, "component_id") == [(0,)] * 400
    assert sum(edge_counts) < 2 * 400


def test_prefix_extends_over_rare_shingles_and_excludes_frequent_ones():
    doc_frequencies = np.array([2] * 400 + [2] * 103 + [90_000] * 297 + [2] * 299)
    shared_shingles = {
        "doc_id": np.repeat([1, 2, 3], [400, 400, 299]),
        "hash": np.arange(len(doc_frequencies)),
        "n_documents": doc_frequencies,
    }
    prefixes = choose_prefixes(
        Fraction(3, 4),
        {"doc_id": np.array([1, 2, 3]), "n_windows": np.full(3, 400)},
        shared_shingles,
    )
    assert prefixes["matches"].to_pylist()[:2] == [8, 3]
    assert prefixes["prefix"].to_pylist() == [108, 103, 0]


def test_keeps_one_document_per_cluster_and_preserves_schema(spark):
    documents = make_dirty_df(corpus(spark, ["a b", "A  B", "a b c", None, "", ""]))
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.dtypes == documents.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (0, "a b"),
        (2, "a b c"),
        (3, None),
        (4, ""),
        (5, ""),
    ]


def test_empty_corpus_returns_no_clusters(spark):
    assert JaccardJoin(corpus(spark, [])).classes().count() == 0
