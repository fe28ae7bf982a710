from __future__ import annotations

import random

import pytest

from riskloom.llm import queries, substring_dedup, tally
from riskloom.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    run_corpus_sql,
    make_dirty_df,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def test_repeated_spans_reference_first_containing_document(spark):
    texts = [
        "x a b c d e y",
        "a b c d q",
        "p b c d e r a b c",
        "k l m k l m",
        "A B C D",
    ]
    assert collect_sorted_tuples(find_repeated_spans(corpus(spark, texts), k=3)) == [
        (1, 0, 4, 0, 1),
        (2, 1, 4, 0, 2),
        (2, 6, 3, 0, 1),
    ]


@pytest.mark.parametrize(
    "block_bytes, fan_out, path_edges", [(6 << 20, 8192, 1024), (4000, 8, 5)]
)
def test_branching_and_cyclic_passages_match_reference_sql(
    spark, as_if_large, tmp_path, monkeypatch, block_bytes, fan_out, path_edges
):
    monkeypatch.setattr(tally, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(tally, "FAN_OUT", fan_out)
    monkeypatch.setattr(substring_dedup, "MAX_PATH_EDGES", path_edges)
    rng = random.Random(4)
    passage = generate_text(80, seed=0).split()
    repetitive_texts = [
        generate_text(rng.randrange(150), seed, vocabulary=2) for seed in range(40)
    ]
    excerpts = (
        " ".join(passage[rng.randrange(40) : rng.randrange(40, 81)]) for _ in range(40)
    )
    overlapping_texts = [
        f"{generate_text(9, seed)}\n{excerpt}" for seed, excerpt in enumerate(excerpts)
    ]
    texts = (
        repetitive_texts
        + overlapping_texts
        + ["same " * 40, "same\t" * 13, "same " * 12]
        + EDGE_CASE_TEXTS * 2
    )
    doc_ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    data_dir = write_corpus(tmp_path, list(zip(doc_ids, texts)))
    expected = run_corpus_sql(data_dir, queries.DEDUPLICATED_PASSAGES_SQL)
    assert_same_rows(queries.deduplicated_passages(spark, data_dir), expected)


def test_duplicate_rows_do_not_count_as_repeated_spans(spark):
    deduplicated_df = remove_repeated_spans(
        make_dirty_df(corpus(spark, ["a  b c", "a b\nc d", None])), k=3
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        (0, 3, 0, "a b c"),
        (1, 4, 3, "d"),
        (2, 0, 0, ""),
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_removes_nothing_from_empty_or_null_corpus(spark, texts):
    assert collect_sorted_tuples(remove_repeated_spans(corpus(spark, texts))) == [
        (0, 0, 0, "")
    ] * len(texts)
