from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.mixing import (
    apply_mix,
    allocate_capped_budget,
    plan_mix,
    sainte_lague,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    make_dirty_df,
    words_of,
)
from tests.support import collect_by_key, to_pandas, collect_sorted_tuples


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(2)
    sources = ["big"] * 240 + ["Zed"] * 60 + ["ägypt"] * 3 + [None] * 50
    return corpus(
        spark,
        [
            (doc_id, generate_text(rng.randrange(200), doc_id), source)
            for doc_id, source in enumerate(sources)
        ],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 12)), min_size=1, max_size=7),
    st.integers(0, 50),
)
def test_sainte_lague_matches_sequential_seat_allocation(parties, seats):
    votes, caps = zip(*parties)
    allocated = [0] * len(votes)
    for _ in range(seats):
        if eligible := [
            party
            for party, vote in enumerate(votes)
            if vote and allocated[party] < caps[party]
        ]:
            allocated[
                max(
                    eligible,
                    key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
                )
            ] += 1
    assert sainte_lague(np.array(votes), seats, np.array(caps)).tolist() == allocated


def test_excess_budget_is_redistributed_until_within_caps():
    targets = allocate_capped_budget(
        np.array([1.0, 2.0, 3.0, 0.0]), np.array([900, 210, 30, 50]), 360
    )
    assert targets.tolist() == [120, 210, 30, 0]


def test_plan_meets_source_targets_and_upsamples_evenly(documents, as_if_large):
    plan = to_pandas(plan_mix(documents, queries.cycling_weights)).fillna(
        {"source": "null"}
    )
    sources = plan.groupby("source").agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"}
    )
    assert sources["size"].equals(sources.source_size)
    assert sources.target["ägypt"] == 3 * sources["size"]["ägypt"]
    assert (
        sources.target["big"]
        == pytest.approx(2 * sources.target["Zed"])
        == 2 * sources.target["null"]
    )
    assert sources.target.sum() == pytest.approx(sources["size"].sum())
    np.testing.assert_allclose(sources.taken, sources.target, rtol=0.01)
    assert plan.taken.between(0, 3 * plan["size"]).all()
    assert (
        plan.taken <= plan["size"] * np.ceil(plan.target / plan.source_size + 0.05)
    ).all()


def test_plan_depends_on_seed_but_not_partitioning(documents):
    plan = collect_sorted_tuples(
        plan_mix(documents, {"big": 1, None: 1}, budget_share=0.5)
    )
    assert plan == collect_sorted_tuples(
        plan_mix(documents.repartition(7), {"big": 1, None: 1}, budget_share=0.5)
    )
    assert plan != collect_sorted_tuples(
        plan_mix(documents, {"big": 1, None: 1}, budget_share=0.5, seed=1)
    )


def test_mixed_corpus_matches_planned_word_counts(documents):
    plan = plan_mix(documents, queries.cycling_weights)
    plan_by_id = collect_by_key(plan, "doc_id")
    word_counts = Counter()
    for row in apply_mix(documents, plan, cut=True).collect():
        word_counts[row.doc_id] += len(words_of(row.text))
    assert word_counts == Counter(
        {doc_id: row.taken for doc_id, row in plan_by_id.items()}
    )

    originals = collect_by_key(documents, "doc_id")
    word_count_diffs = Counter()
    for row in plan_by_id.values():
        word_count_diffs[row.source] += row.taken
    for row in apply_mix(documents, plan).collect():
        assert row == originals[row.doc_id]
        word_count_diffs[row.source] -= len(words_of(row.text))
    assert all(abs(diff) <= 100 for diff in word_count_diffs.values())


def test_plan_has_one_row_per_document_for_dirty_input(spark):
    documents = make_dirty_df(corpus(spark, EDGE_CASE_TEXTS))
    plan = plan_mix(documents, queries.cycling_weights)
    sizes = [len(words_of(text)) for text in EDGE_CASE_TEXTS]
    assert collect_sorted_tuples(plan, "doc_id", "size") == list(enumerate(sizes))
    assert apply_mix(documents, plan).dtypes == documents.dtypes


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_produces_empty_mix(spark, texts):
    plan = plan_mix(corpus(spark, texts), queries.cycling_weights)
    assert collect_sorted_tuples(plan, "target", "taken") == [(0.0, 0)] * len(texts)
    assert apply_mix(corpus(spark, texts), plan).count() == 0


def test_sample_corpus_meets_source_targets(spark, medium_tables):
    plan = to_pandas(queries.source_mix(spark, medium_tables))
    sources = plan.groupby("source").agg({"target": "first", "taken": "sum"})
    np.testing.assert_allclose(sources.taken, sources.target, rtol=0.005)
