from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.labelled import labelled_sample
from riskloom.llm.quality import fit_quality
from riskloom.llm.subsequence_kernel import NystromMap, SubsequenceKernel, fit_svm
from riskloom.llm.toxicity import fit_toxicity, label_sentences
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_dirty_df, write_corpus
from tests.support import to_pandas, collect_sorted_tuples

# Synthetic insults and prose for the tests.
INSULTS = ["blockhead", "nincompoop", "dunderpate"]


def generate_sentences(n: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ba de ri lo ck he in co mp un er pa te".split()
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(8 * n)]
    return " ".join(
        " ".join(words[start : start + 8]) + "." for start in range(0, len(words), 8)
    )


def make_labels_df(spark, labels):
    return spark.createDataFrame(
        pa.table({"doc_id": np.arange(len(labels)), "label": pa.array(labels, "int32")})
    )


def collect_scores(model, documents) -> list[float]:
    return [score for _, score in collect_sorted_tuples(model.score(documents))]


@pytest.fixture(scope="module")
def toxicity(spark):
    toxic = [
        f"{generate_sentences(3, seed)} De {INSULTS[seed % 3]} lo. {generate_sentences(2, -seed)}"
        for seed in range(1, 61)
    ]
    clean = [generate_sentences(6, seed) for seed in range(100, 260)]
    return fit_toxicity(
        make_dirty_df(corpus(spark, toxic + clean + EDGE_CASE_TEXTS)),
        make_labels_df(spark, [1] * 60 + [0] * 168),
    )


@pytest.fixture(scope="module")
def quality(spark):
    high_quality = [generate_sentences(5, seed) for seed in range(90)]
    all_caps = ["!! ".join(text.upper().split()) for text in high_quality[:15]]
    repetitive = [
        " ".join(word for word in text.split() for _ in range(6))
        for text in high_quality[15:30]
    ]
    documents = make_dirty_df(
        corpus(spark, [None, *all_caps, *repetitive, *high_quality[30:]])
    )
    return fit_quality(documents, make_labels_df(spark, [0] * 31 + [1] * 60))


def test_subsequence_kernel_matches_brute_force():
    words = ["cat", "cart", "banana", "bandana", "a", "ñandú", "mississippi"]

    def compute_subsequence_weights(word: str) -> Counter:
        padded, weights = f"#{word}#", Counter()
        for indices in itertools.combinations(range(len(padded)), 3):
            weights[tuple(padded[i] for i in indices)] += 0.6 ** (
                indices[-1] - indices[0]
            )
        return weights

    def dot(left: str, right: str) -> float:
        return sum(
            weight * compute_subsequence_weights(right)[key]
            for key, weight in compute_subsequence_weights(left).items()
        )

    expected = [
        [dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)) for b in words] for a in words
    ]
    kernel = SubsequenceKernel(pa.array(words), decay=0.6)
    windows, _ = kernel.windows(pa.array(words))
    nystrom = NystromMap(kernel, windows)
    features = nystrom.transform(windows)
    coefficients = np.arange(len(words), dtype=float)
    np.testing.assert_allclose(features @ features.T, expected, atol=1e-5)
    np.testing.assert_allclose(
        kernel.weigh(windows, nystrom.by_subsequence(coefficients)),
        features @ coefficients,
        atol=1e-4,
    )


def test_svm_converges_to_stationary_point():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 3))
    labels = np.where(features @ [1, -2, 0] + rng.normal(size=200) > 1, 1, -1)
    coefficients, bias = fit_svm(features, labels, np.full(200, 2.0))
    dual_coefficients = (
        2.0 * labels * np.maximum(1 - labels * (features @ coefficients + bias), 0)
    )
    np.testing.assert_allclose(
        [*(dual_coefficients @ features), dual_coefficients.sum()],
        [*coefficients, bias],
        atol=1.0,
    )


def test_only_insulting_sentences_are_labelled_toxic():
    toxic = [
        f"{generate_sentences(2, seed)} You blockhead! {generate_sentences(1, -seed)}"
        for seed in range(1, 21)
    ]
    clean = [generate_sentences(4, seed) for seed in range(50, 150)]
    sentences, is_toxic = label_sentences(pa.array(toxic + clean), np.arange(120) < 20)
    assert (
        sentences.filter(is_toxic).to_pylist() == ["You blockhead"] * 20
        and (~is_toxic).sum() == 400
    )


def test_detects_obfuscated_insults_in_long_texts(spark, toxicity):
    obfuscated = [
        "BLOCKHEAD!",
        "b l o c k h e a d",
        "n.i.n.c.o.m.p.o.o.p",
        "dunder-pate",
        "blockxhead",
        "ninncompooop",
    ]
    toxic = [f"{generate_sentences(2000, 7)} {insult}" for insult in obfuscated]
    scores = collect_scores(
        toxicity,
        corpus(spark, toxic + [generate_sentences(2000, 7), generate_sentences(3, 8)]),
    )
    assert [score >= 0.5 for score in scores] == [True] * 6 + [False] * 2


def test_detects_split_insults_only_within_a_sentence(spark, toxicity):
    # Synthetic obfuscations for this test.
    split_insults = [
        "blo ckh ead",
        "ni nco mp oop",
        "du nd erp ate",
        "du. Nd. Erp. Ate",
    ]
    scores = collect_scores(
        toxicity,
        corpus(
            spark,
            [f"{generate_sentences(3, 7)} Ba {insult} ri." for insult in split_insults],
        ),
    )
    assert [score >= 0.5 for score in scores] == [True, True, True, False]


def test_detects_toxic_phrases_of_clean_words_and_spaced_accented_insults(spark):
    # A synthetic insult and rude phrase for this test.
    toxic = [
        f"{generate_sentences(3, seed)} {['Go boil', 'Réeuxément'][seed % 2]}."
        for seed in range(60)
    ]
    clean = [
        f"Go {generate_sentences(3, seed)} Boil {generate_sentences(1, -seed)}"
        for seed in range(100, 260)
    ]
    model = fit_toxicity(
        corpus(spark, toxic + clean), make_labels_df(spark, [1] * 60 + [0] * 160)
    )
    scores = collect_scores(
        model,
        corpus(
            spark, ["Ba go boil ri.", "r é e u x é m e n t", "Go bade.", "Boil ripa."]
        ),
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_quality_filter_drops_out_of_vocabulary_junk_and_preserves_schema(
    spark, quality
):
    texts = [
        generate_sentences(4, 500),
        "ZIG!! ZAG!! ZOOM!! ZEST!!",
        "zig " * 30,
        generate_sentences(900, 501),
    ]
    documents = make_dirty_df(corpus(spark, texts))
    filtered_df = quality.keep(documents, min_score=0.3)
    assert filtered_df.dtypes == documents.dtypes and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(0,), (3,)]


@pytest.mark.parametrize("model", ["toxicity", "quality"])
def test_score_is_independent_of_other_documents(spark, request, model):
    model = request.getfixturevalue(model)
    scores = collect_scores(model, make_dirty_df(corpus(spark, EDGE_CASE_TEXTS)))
    assert (
        len(scores) == len(EDGE_CASE_TEXTS)
        and all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
    )
    assert collect_scores(model, corpus(spark, EDGE_CASE_TEXTS[::-1]))[
        ::-1
    ] == pytest.approx(scores, rel=1e-4)
    assert model.score(corpus(spark, [])).count() == 0


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
@pytest.mark.parametrize(
    "labels, share", [([], 1 / 2), ([0, 0, None], 1 / 4), ([1, 1, 1], 4 / 5)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, fit, labels, share
):
    documents = corpus(spark, ["some words", None, "more words"])
    assert collect_scores(
        fit(documents, make_labels_df(spark, labels)), documents
    ) == pytest.approx([share] * 3)


def test_sample_respects_document_and_character_limits(spark):
    documents = corpus(spark, ["x" * 100] * 50 + ["y"] * 50)
    labels = make_labels_df(spark, [0] * 50 + [1] * 70)
    sample = labelled_sample(
        documents, labels, max_documents=40, max_characters=1000, seed=0
    )
    assert np.bincount(sample.labels).tolist() == [
        5,
        20,
    ] and sample.class_sizes.tolist() == [50, 50]


def test_training_labels_exclude_held_out_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [(doc_id, 1, 0) for doc_id in range(-20, 40)])
    expected = [
        (doc_id, 1) for doc_id in range(-20, 40) if zlib.crc32(str(doc_id).encode()) % 5
    ]
    assert (
        collect_sorted_tuples(queries.training_labels(spark, data_dir, "quality"))
        == expected
    )


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.94),
    ],
)
def test_held_out_accuracy_on_sample_corpus(spark, medium_tables, query, label, least):
    predictions = to_pandas(query(spark, medium_tables)).merge(
        pd.read_parquet(f"{medium_tables}/labels.parquet")
    )
    assert (predictions.predicted == predictions[label])[
        predictions.held_out
    ].mean() >= least
