from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.llm import gru, lm_scoring, queries
from riskloom.llm.gru import CLASS_SIZE, END_TOKEN_ID, GruModel, Trainer
from riskloom.llm.lm_scoring import LanguageModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    make_dirty_df,
    words_of,
)
from tests.support import to_pandas, collect_sorted_tuples


@pytest.fixture
def network():
    model = GruModel(np.full(150, 1 / 150), hidden=4)
    model.flat = model.flat + np.random.default_rng(0).normal(0, 0.4, len(model.flat))
    return model


def compute_reference_score(model: GruModel, tokens) -> float:
    weights = model.weights
    state = np.zeros(model.hidden)
    log_likelihood = 0.0
    for prev_token, token in zip([END_TOKEN_ID, *tokens], tokens):
        state = state * (prev_token != END_TOKEN_ID)
        input_proj = np.split(
            weights["input"] @ weights["embedding"][prev_token] + weights["bias"][:, 0],
            3,
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, class_offset = divmod(token, CLASS_SIZE)
        for layer, target in (
            (weights["classes"], class_id),
            (weights["tokens"][class_id], class_offset),
        ):
            exp_logits = np.exp(layer @ [*state, 1])
            log_likelihood += math.log(exp_logits[target] / exp_logits.sum())
    return log_likelihood


def assert_unigrams_match(scores, texts: dict, train_ids: set) -> None:
    tokens = {
        doc_id: [*(word.lower() for word in words_of(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    assert sorted(scores.doc_id) == sorted(texts)
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    for row in scores.itertuples():
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
            rel=1e-9,
        )


def test_windowed_scoring_matches_full_document_likelihood(network, monkeypatch):
    monkeypatch.setattr(gru, "_TOKENS_SCORED_AT_ONCE", 10)
    documents = [
        [*np.random.default_rng(n).integers(1, 150, n), END_TOKEN_ID]
        for n in (7, 0, 60, 7, 23)
    ]
    actual = network.log_likelihoods(
        np.concatenate(documents), np.cumsum([0, *map(len, documents)])
    )
    assert actual == pytest.approx(
        [compute_reference_score(network, tokens) for tokens in documents]
    )


def test_backpropagation_matches_finite_differences(network):
    targets = np.array(
        [[5, 70, END_TOKEN_ID, 149, 5, 3], [130, 2, 2, 64, 9, END_TOKEN_ID]]
    ).T
    gradient, _ = network.gradient(
        np.vstack([[END_TOKEN_ID, END_TOKEN_ID], targets[:-1]]),
        targets,
        np.zeros((4, 2)),
    )
    initial_weights = network.flat
    for direction in np.random.default_rng(1).normal(
        0, 1e-6, (5, len(initial_weights))
    ):
        losses = []
        for sign in (1, -1):
            network.flat = initial_weights + sign * direction
            losses.append(
                -sum(
                    compute_reference_score(network, sequence) for sequence in targets.T
                )
            )
        assert gradient @ direction == pytest.approx(
            (losses[0] - losses[1]) / 2, rel=1e-5
        )


def test_training_learns_long_range_dependencies():
    first_tokens = np.random.default_rng(2).integers(2, 4, 4000)
    tokens = np.array(
        [
            [first_token, 1, 1, first_token + 2, END_TOKEN_ID]
            for first_token in first_tokens
        ]
    ).ravel()
    model = GruModel(np.bincount(tokens) / len(tokens), hidden=8)
    Trainer(model, learning_rate=0.05, window=16).train(tokens, fewest_updates=300)
    eval_tokens = np.array([2, 1, 1, 4, END_TOKEN_ID, 2, 1, 1, 5, END_TOKEN_ID])
    match_prob, mismatch_prob = np.exp(
        model.log_likelihoods(eval_tokens, np.array([0, 5, 10]))
    )
    assert match_prob > 0.3 and mismatch_prob < 0.02


def test_model_replica_average_is_weighted_by_token_count(spark):
    replica_chunks = [
        (2, [8.0], 1.0),
        (0, [0.0, 4.0], 1.0),
        (0, [4.0, 0.0], 3.0),
        (2, [0.0], 3.0),
    ]
    averaged = lm_scoring.average_weight_chunks(
        spark.createDataFrame(
            replica_chunks, "piece long, weights array<float>, tokens double"
        )
    )
    assert np.concatenate(averaged) == pytest.approx([3, 1, 2])


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, medium_tables):
    scores = to_pandas(queries.language_model_scores(spark, medium_tables))
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    }
    train_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    assert_unigrams_match(scores, texts, train_ids)
    held_out = scores[scores.held_out]
    assert set(held_out.doc_id) == texts.keys() - train_ids
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1


def test_scoring_handles_rare_words_edge_cases_and_separate_corpus(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "MAX_FREQUENT_WORDS", 3000)
    texts = dict(
        enumerate(EDGE_CASE_TEXTS + [generate_text(50, seed) for seed in range(20)])
    )
    documents = make_dirty_df(corpus(spark, list(texts.items())))
    model = LanguageModel(
        documents, F.col("doc_id") % 4 != 3, vocabulary_size=200, rounds=1
    )
    scores = to_pandas(model.score())
    assert_unigrams_match(
        scores, texts, {doc_id for doc_id in texts if doc_id % 4 != 3}
    )
    assert (scores.score < 0).all() and np.isfinite(scores.score).all()
    assert model.score(corpus(spark, [texts[12]])).first().score == pytest.approx(
        scores.set_index("doc_id").score[12]
    )


def test_learns_order_of_out_of_vocabulary_words(spark):
    texts = ["a a a north wind a a a south sea"] * 200
    model = LanguageModel(corpus(spark, texts).coalesce(1), vocabulary_size=2, rounds=1)
    eval_df = corpus(spark, [texts[0], "a a a wind north a a a sea south"])
    original, swapped = model.score(eval_df).orderBy("doc_id").collect()
    assert (
        original.base_score == pytest.approx(swapped.base_score)
        and original.score > swapped.score + 1
    )


@pytest.mark.parametrize("texts", [[], ["two words"]])
def test_scores_are_zero_without_training_documents(spark, texts):
    model = LanguageModel(corpus(spark, texts), F.lit(False), rounds=1)
    assert collect_sorted_tuples(model.score()) == [(0, 3, 0, 0, 0, 0)] * len(texts)
