from __future__ import annotations

import random

import pytest

from riskloom.llm import line_dedup, queries
from riskloom.llm.line_dedup import drop_repeated_lines, line_keep_bitmaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    run_corpus_sql,
    make_dirty_df,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, collect_sorted_tuples

FOOTER = "All rights reserved, everywhere"


def test_duplicate_line_is_kept_only_in_document_with_largest_id(spark):
    texts = [
        f"{FOOTER}\na\nb\n {FOOTER.upper()}\t\n{FOOTER}\r\nc",
        FOOTER,
        f"{FOOTER}\nown\n{FOOTER}",
        "other",
    ]
    bitmaps = collect_sorted_tuples(line_keep_bitmaps(corpus(spark, texts)))
    assert bitmaps == [(0, 3, [0, 1, 2, 2]), (1, 1, [0, 1]), (2, 0, []), (3, 0, [])]
    deduped_rows = collect_sorted_tuples(
        drop_repeated_lines(corpus(spark, texts)), "doc_id", "text", "n_chars"
    )
    assert deduped_rows == [
        (0, "a\nb\nc", 5),
        (1, "", 0),
        (2, texts[2], 67),
        (3, "other", 5),
    ]
    keep_first_df = line_keep_bitmaps(corpus(spark, texts), keep_in_largest_id=False)
    assert collect_sorted_tuples(keep_first_df, "doc_id", "n_dropped") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 0),
    ]


def test_keeps_short_lines_lines_in_only_two_documents_and_non_ascii_case_variants(
    spark,
):
    texts = [f"{'é' * 19}\n{FOOTER}\n{FOOTER}\n{'é' * 20}"] * 2 + [
        f"{'é' * 19}\n{'É' * 20}"
    ]
    assert (
        collect_sorted_tuples(line_keep_bitmaps(corpus(spark, texts)), "n_dropped")
        == [(0,)] * 3
    )


@pytest.mark.parametrize(
    "lines_per_slice, sliced_hashes", [(200, 20_000), (1, 20_000), (2, 3)]
)
def test_result_is_independent_of_slice_settings(
    spark, as_if_large, tmp_path, monkeypatch, lines_per_slice, sliced_hashes
):
    monkeypatch.setattr(line_dedup, "LINES_PER_SLICE", lines_per_slice)
    monkeypatch.setattr(line_dedup, "MAX_SLICED_HASHES", sliced_hashes)
    rng = random.Random(1)
    line_pool = (
        [FOOTER] * 40
        + ["", "short"] * 5
        + [generate_text(6, seed) for seed in range(120)]
    )
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(9))) for _ in range(90)]
    data_dir = write_corpus(tmp_path, texts + EDGE_CASE_TEXTS * 3)
    assert_same_rows(
        queries.deduplicated_lines(spark, data_dir),
        run_corpus_sql(data_dir, queries.DEDUPLICATED_LINES_SQL),
    )


def test_counts_duplicate_rows_once_and_preserves_columns(spark):
    documents = make_dirty_df(corpus(spark, [FOOTER, FOOTER, None, ""]))
    deduped_df = drop_repeated_lines(documents)
    assert deduped_df.dtypes == documents.dtypes
    assert {
        doc_id: (row.text, row["row"])
        for doc_id, row in collect_by_key(deduped_df, "doc_id").items()
    } == {
        doc_id: (text, "extra")
        for doc_id, text in enumerate([FOOTER, FOOTER, None, ""])
    }


def test_duplicate_doc_id_uses_same_text_for_detection_and_removal(spark):
    documents = corpus(
        spark,
        [
            (1, f"{FOOTER}\nearly"),
            (1, f"z\n{FOOTER}"),
            (1, None),
            (2, FOOTER),
            (3, FOOTER),
        ],
    )
    assert collect_sorted_tuples(drop_repeated_lines(documents), "doc_id", "text") == [
        (1, "z"),
        (2, ""),
        (3, FOOTER),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert drop_repeated_lines(corpus(spark, [])).count() == 0
