from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import imatch
from riskloom.llm.imatch import Lexicon, format_fingerprint, fingerprint_similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    get_executed_plan,
    generate_text,
    make_dirty_df,
)
from tests.support import collect_by_key, get_shuffle_columns, collect_sorted_tuples

TEXTS = [
    f"The {generate_text(120, seed, vocabulary=3000)}, rare{seed}."
    for seed in range(100)
]


def extract_terms(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def compute_similarity_to_first(
    spark, lexicon: Lexicon, texts: list[str]
) -> list[float]:
    fingerprints = lexicon.fingerprints(corpus(spark, texts))
    reference = F.lit(fingerprints.where("doc_id = 0").first().signatures)
    return [
        value
        for _, value in sorted(
            fingerprints.select(
                "doc_id", fingerprint_similarity(F.col("signatures"), reference)
            ).collect()
        )
    ]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon(corpus(spark, TEXTS), idf_band=(2.5, 4.0))


def test_fingerprints_match_iff_terms_in_idf_band_match(spark, lexicon):
    doc_frequencies = Counter(term for text in TEXTS for term in extract_terms(text))
    band_terms = {
        term
        for term, count in doc_frequencies.items()
        if 2.5 <= math.log(100 / count) <= 4.0
    }
    reworded = [
        f"typo {' '.join(reversed(text.upper().split())) * 2} the the"
        for text in (f"{TEXTS[0]}", TEXTS[1])
    ]
    texts = (
        TEXTS + reworded + [f"{TEXTS[2]} {min(band_terms - extract_terms(TEXTS[2]))}"]
    )
    rows_by_id = collect_by_key(
        lexicon.fingerprints(corpus(spark, texts)).withColumn(
            "print", format_fingerprint("signatures")
        ),
        "doc_id",
    )
    term_sets = [extract_terms(text) & band_terms for text in texts]
    fingerprints = [rows_by_id[doc_id].print for doc_id in range(len(texts))]
    assert lexicon.size == len(band_terms)
    assert [rows_by_id[doc_id].n_terms for doc_id in range(len(texts))] == list(
        map(len, term_sets)
    )
    assert (
        list(map(fingerprints.index, fingerprints))
        == list(map(term_sets.index, term_sets))
        == [*range(100), 0, 1, 102]
    )
    # Adding one term changes the full signature and one subset signature.
    assert len(set(rows_by_id[102].signatures) - set(rows_by_id[2].signatures)) == 2


def test_similarity_decreases_with_edit_size(spark, lexicon):
    words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    fingerprints = lexicon.fingerprints(
        corpus(
            spark,
            [
                " ".join(other_words[:n_edits] + words[n_edits:])
                for n_edits in (0, 6, 30, 122)
            ],
        )
    )
    reference = F.lit(fingerprints.where("doc_id = 0").first().signatures)
    similarities = [
        value
        for _, value in sorted(
            fingerprints.select(
                "doc_id", fingerprint_similarity(F.col("signatures"), reference)
            ).collect()
        )
    ]
    assert (
        1
        == similarities[0]
        > similarities[1]
        > 0.6
        > similarities[2]
        > 0.2
        > similarities[3]
    )


def test_lexicon_counts_duplicate_texts_once(spark, lexicon):
    lexicon_with_duplicates = Lexicon(
        corpus(spark, TEXTS + [TEXTS[0]] * 50), idf_band=(2.5, 4.0)
    )
    assert collect_sorted_tuples(
        lexicon_with_duplicates.terms
    ) == collect_sorted_tuples(lexicon.terms)


def test_near_duplicates_remain_similar_when_cluster_is_a_third_of_corpus(spark):
    words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    near_duplicates = [
        " ".join([*words[:i], other_words[i], *words[i + 1 :]]) for i in range(1, 26)
    ]
    skewed_lexicon = Lexicon(corpus(spark, TEXTS + near_duplicates + [TEXTS[0]] * 24))
    texts = [
        TEXTS[0],
        " ".join(words[:92] + other_words[:30]),
        TEXTS[2],
        generate_text(120, 0, vocabulary=10**9),
        *near_duplicates,
    ]
    identical, quarter_edit, unrelated, out_of_vocabulary, *one_word_edits = (
        compute_similarity_to_first(spark, skewed_lexicon, texts)
    )
    assert identical == 1 and min(one_word_edits) > 0.9 > quarter_edit > 0.2 > max(
        unrelated, out_of_vocabulary
    )


def test_similarity_is_stable_around_one_third_lexicon_coverage(spark, lexicon):
    n_padding_terms = 3 * lexicon.fingerprints(
        corpus(spark, TEXTS[:1])
    ).first().n_terms - len(extract_terms(TEXTS[0]))
    texts = [
        " ".join([TEXTS[0], *(f"new{n}" for n in range(n_padding_terms + offset))])
        for offset in (-1, 1)
    ]
    assert compute_similarity_to_first(spark, lexicon, texts) == [1, 1]


def test_long_text_remains_similar_with_a_quarter_replaced(spark):
    vocabulary = " ".join(f"w{n}" for n in range(200_000))
    large_lexicon = Lexicon(
        corpus(
            spark,
            [vocabulary, f"{vocabulary} again", *(f"short{n}" for n in range(20))],
        )
    )
    text, other_text = (
        generate_text(100_000, seed, vocabulary=200_000) for seed in (0, 1)
    )
    edited = text[: -len(text) // 4] + other_text[: len(text) // 4]
    _, quarter_edit, unrelated = compute_similarity_to_first(
        spark, large_lexicon, [text, edited, other_text]
    )
    assert quarter_edit > 0.05 > unrelated


def test_shuffle_join_matches_broadcast_join_without_python_udfs(
    spark, lexicon, as_if_large, monkeypatch
):
    monkeypatch.setattr(imatch, "MAX_LISTED_TERMS", 0)
    broadcast_df = lexicon.fingerprints(corpus(spark, TEXTS))
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", 0)
    shuffled_df = lexicon.fingerprints(corpus(spark, TEXTS))
    assert "Broadcast" not in get_executed_plan(shuffled_df) and not re.search(
        "Python|Pandas|Arrow", get_executed_plan(broadcast_df)
    )
    assert collect_sorted_tuples(shuffled_df) == collect_sorted_tuples(broadcast_df)


def test_fingerprinting_adds_no_shuffle(spark, lexicon, as_if_large):
    documents = corpus(spark, TEXTS)
    fingerprints = lexicon.fingerprints(documents)
    assert len(get_shuffle_columns(fingerprints)) == len(get_shuffle_columns(documents))
    assert not re.search(
        "Join|Aggregate|Python|Pandas|Arrow", get_executed_plan(fingerprints)
    )


@pytest.mark.parametrize("idf_band", [(2.5, 4.0), (8.0, 9.0)])
def test_inlined_and_joined_lexicons_match_on_edge_cases_and_extra_columns(
    spark, monkeypatch, idf_band
):
    lexicon = Lexicon(corpus(spark, TEXTS), idf_band)
    texts = [*EDGE_CASE_TEXTS, *TEXTS]
    documents = make_dirty_df(corpus(spark, texts))
    inlined_rows = collect_sorted_tuples(
        lexicon.fingerprints(documents, terms=F.length("text"))
    )
    assert [length for *_, length in inlined_rows] == [
        len(text or "") for text in texts
    ]
    for limit in ("MAX_LISTED_TERMS", "MAX_BROADCAST_TERMS"):
        monkeypatch.setattr(imatch, limit, -1)
        assert (
            collect_sorted_tuples(
                lexicon.fingerprints(documents, terms=F.length("text"))
            )
            == inlined_rows
        )


def test_one_fingerprint_per_document_with_edge_cases_and_duplicate_rows(
    spark, lexicon
):
    fingerprints = [
        signatures
        for *_, signatures in collect_sorted_tuples(
            lexicon.fingerprints(make_dirty_df(corpus(spark, EDGE_CASE_TEXTS)))
        )
    ]
    assert list(map(fingerprints.index, fingerprints)) == [0, 0, 0, 3, 3, 0, 6, 7, 8]


def test_empty_corpus_has_empty_lexicon(spark):
    lexicon = Lexicon(corpus(spark, []))
    assert lexicon.size == lexicon.fingerprints(corpus(spark, [])).count() == 0
