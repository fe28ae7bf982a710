from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.corpus import join_document_results
from riskloom.llm.skew import salted_join, with_group_totals
from riskloom.llm.words import TokenizedTexts, slice_batches
from tests.llm.support import corpus, words_of
from tests.support import (
    assert_same_rows,
    session_settings,
    get_shuffle_columns,
    collect_sorted_tuples,
)

_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"ab\x00é字 \t\n\v\x1c\xa0", "abcdefgh", " a b "]), max_size=20
).map("".join)


@settings(deadline=None, database=None)
@given(
    st.lists(_TEXT_STRATEGY, min_size=2, max_size=6), st.integers(1, 3), st.booleans()
)
def test_window_hashes_match_iff_words_match(texts, size, short_as_one):
    hashes, text_indices, positions = TokenizedTexts(pa.array(texts)[1:]).windows(
        size, short_as_one
    )
    windows = [
        (text_index, start, tuple(words[start : start + size]))
        for text_index, words in enumerate(map(words_of, texts[1:]))
        for start in range(max(len(words) - size + 1, bool(short_as_one and words)))
    ]
    assert list(zip(text_indices, positions)) == [window[:2] for window in windows]
    ngrams = [window[2] for window in windows]
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_slice_batches_does_not_split_texts():
    texts = ["a" * 7, "", "b" * 100, None, "c" * 4, "d" * 4]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], text_bytes=10)
    ]
    assert len(slices) > 1 and sum(slices, []) == texts


@pytest.mark.parametrize("links_per_part", [250_000, 20])
def test_connected_components_of_shuffled_chain_star_and_clique(
    spark, monkeypatch, links_per_part
):
    monkeypatch.setattr("riskloom.llm.components.LINKS_PER_PART", links_per_part)
    chain = random.Random(6).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    nodes_by_root = {1: [2, 3], 100: range(101, 140), 500: [*range(501, 600), 999]}
    expected = [(node, root) for root, nodes in nodes_by_root.items() for node in nodes]
    edges_df = spark.createDataFrame(pa.table(list(np.array(edges).T), ["a", "b"]))
    assert collect_sorted_tuples(connected_components(edges_df)) == expected


@pytest.mark.parametrize("how", ["totals", "join"])
def test_hot_key_does_not_skew_partitions(spark, as_if_large, how):
    df = spark.range(0, 30_000, 1, 4).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        if how == "totals":
            result_df = with_group_totals(df, "key", "id", total=(F.sum, "id"))
        else:
            result_df = salted_join(
                df, df.groupBy("key").agg(F.sum("id").alias("total")), "key", "id"
            )
        assert_same_rows(result_df, expected_df)
        assert (
            max(
                size
                for _, size in result_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 0.12 * 30_000
        )


def test_clustered_hot_key_is_repartitioned_even_when_totals_table_is_small(spark):
    df = spark.range(0, 10_000, 1, 2).selectExpr("id DIV 9000 AS key", "id")
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, no_coalesce_conf):
        result_df = with_group_totals(df, "key", "id", total=(F.sum, "id"))
        assert (
            max(
                size
                for _, size in result_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 2500
        )


@pytest.mark.parametrize("most, texts_move", [(2, False), (1, True)])
def test_texts_are_shuffled_only_when_results_exceed_broadcast_limit(
    spark, as_if_large, monkeypatch, most, texts_move
):
    monkeypatch.setattr("riskloom.llm.corpus.MAX_BROADCAST_VERDICTS", most)
    result_df = join_document_results(
        corpus(spark, ["a", "b", "c"]), spark.range(2).toDF("doc_id"), "left_anti"
    )
    assert bool(get_shuffle_columns(result_df)) == texts_move
    assert collect_sorted_tuples(result_df, "doc_id", "row.text") == [(2, "c")]
