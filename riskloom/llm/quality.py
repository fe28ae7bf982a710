"""Quality classifier using supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Word unigrams, word bigrams and character n-grams are hashed into an embedding table. Each document's
embeddings are mean-pooled and passed to a softmax layer. Both layers are trained with SGD.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import select_full_rows
from riskloom.llm.labelled import Sample, labelled_sample, scored
from riskloom.llm.words import TokenizedTexts, to_code_points, mix64, slice_batches

HASH_BITS = 18
CHARACTER_NGRAMS = (2, 3, 4)
# Sentinel bucket for n-grams that cross a text boundary. Its embedding stays zero.
_EMPTY_BUCKET = 1 << HASH_BITS
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Small training sets get extra epochs to reach roughly this many SGD steps.
_MIN_TRAINING_STEPS = 6000
# Hash the sample in slices of this size to limit temporary memory on the driver.
_TRAINING_SLICE_BYTES = 1 << 16


@dataclass(frozen=True)
class QualityModel:
    """``vectors`` has a row per hash bucket and ``output`` one per class; ``shift`` is added to the log-odds."""

    vectors: np.ndarray
    output: np.ndarray
    shift: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 based only on the document's full text.

        Null text is treated as empty. Rows with a null id are dropped and the rest are deduplicated
        by id. Empty input returns an empty DataFrame.
        """
        return scored(documents, self._log_odds())

    def keep(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Filter to documents scoring at least ``min_score``. Preserves all columns and does not shuffle."""
        log_odds = self._log_odds()

        @F.arrow_udf("double")
        def log_odds_udf(texts: pa.Array) -> pa.Array:
            return pa.array(log_odds(pa.record_batch({"text": texts.fill_null("")})))

        return (
            select_full_rows(documents)
            .filter(1 / (1 + F.exp(-log_odds_udf("text"))) >= min_score)
            .select("row.*")
        )

    def _log_odds(self) -> partial:
        # Mean pooling and the output layer are linear, so tasks need only one weight per bucket.
        return partial(
            _log_odds, self.vectors @ (self.output[1] - self.output[0]), self.shift
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_characters: int = 12_000_000,
    dimensions: int = 16,
    epochs: int = 4,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label``), sampling up to ``max_documents`` and ``max_characters``.

    The sample is class-balanced, and scores are corrected for the class priors of the full label set.
    If either class is missing, every document is scored with the smoothed base rate of label 1.
    """
    sample = labelled_sample(documents, labels, max_documents, max_characters, seed)
    model = _train(
        sample, dimensions, epochs, learning_rate, np.random.default_rng(seed)
    )
    # Otherwise Arrow's pool would retain the sample's memory for the lifetime of the application.
    del sample
    pa.default_memory_pool().release_unused()
    return model


def _train(
    sample: Sample,
    dimensions: int,
    epochs: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> QualityModel:
    vectors = np.zeros((_EMPTY_BUCKET + 1, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    if not sample.has_both_classes:
        return QualityModel(vectors, output, sample.base_log_odds)

    bags = _materialize_feature_bags(sample.texts)
    order = np.concatenate(
        [
            rng.permutation(len(bags))
            for _ in range(max(epochs, _MIN_TRAINING_STEPS // len(bags)))
        ]
    )
    # Scale the learning rate so a typical document's pooled embedding updates as fast as the output layer.
    embedding_lr_scale = 1 / float(
        np.median([frequencies @ frequencies for _, frequencies in bags])
    )
    for doc_idx, lr in zip(
        order, np.linspace(learning_rate, 0, len(order), dtype=np.float32)
    ):
        buckets, frequencies = bags[doc_idx]
        doc_vectors = vectors.take(buckets, axis=0)
        pooled = frequencies @ doc_vectors
        logits = output @ pooled
        errors = np.exp(logits - np.logaddexp(*logits))
        errors[sample.labels[doc_idx]] -= 1
        vectors[buckets] = doc_vectors - np.outer(
            frequencies, lr * embedding_lr_scale * errors @ output
        )
        output -= lr * np.outer(errors, pooled)
    sampling_rates = np.bincount(sample.labels) / sample.class_sizes
    return QualityModel(
        vectors, output, float(np.log(sampling_rates[0] / sampling_rates[1]))
    )


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a flat array of hash buckets and its per-text offsets for each feature type."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    yield (hashes >> np.uint64(64 - HASH_BITS)).astype(np.uint32), words.bounds
    # Bigrams are hashed by the difference of their word hashes, so all repeated-word bigrams share an embedding.
    bigrams = (mix64(hashes - np.roll(hashes, 1)) >> np.uint64(64 - HASH_BITS)).astype(
        np.uint32
    )
    bigrams[words.bounds[:-1][words.counts > 0]] = _EMPTY_BUCKET
    yield bigrams, words.bounds

    code_points, bounds = to_code_points(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    ngram_hashes = np.ones(len(code_points), np.uint32)
    for n in range(1, max(CHARACTER_NGRAMS) + 1):
        ngram_hashes = (ngram_hashes + np.roll(code_points, 1 - n)) * _HASH_MULTIPLIER
        if n in CHARACTER_NGRAMS:
            buckets = ngram_hashes >> np.uint32(32 - HASH_BITS)
            buckets[
                np.maximum(bounds[1:, None] - np.arange(1, n), bounds[:-1, None])
            ] = _EMPTY_BUCKET
            yield buckets, bounds


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their relative frequencies."""
    features_by_type = list(_hash_features(texts))
    for i in range(len(texts)):
        text_buckets = np.concatenate(
            [buckets[bounds[i] : bounds[i + 1]] for buckets, bounds in features_by_type]
        )
        unique_buckets, counts = np.unique(
            text_buckets[text_buckets != _EMPTY_BUCKET], return_counts=True
        )
        yield unique_buckets, (counts / counts.sum()).astype(np.float32)


def _materialize_feature_bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Store the output of ``_iter_feature_bags`` in one anonymous mmap, where only written pages use memory.

    The mmap is returned to the OS once its last bag is released. Thousands of separate arrays would
    stay in the driver's heap after training, leaving less memory for downstream steps.
    """
    n_characters = int(pc.utf8_length(texts).to_numpy().sum()) + 2 * len(texts)
    # The combined number of word unigrams and bigrams never exceeds the character count.
    capacity = n_characters * (1 + len(CHARACTER_NGRAMS))
    buffer = np.frombuffer(
        mmap.mmap(-1, 2 * capacity * np.dtype(np.uint32).itemsize), np.uint32
    )
    bags, start = [], 0
    for chunk in slice_batches(
        [pa.record_batch({"text": texts})], _TRAINING_SLICE_BYTES
    ):
        for buckets, frequencies in _iter_feature_bags(chunk["text"]):
            bag = buffer[start : start + 2 * len(buckets)].reshape(2, -1)
            bag[0], bag[1] = buckets, frequencies.view(np.uint32)
            bags.append((bag[0], bag[1].view(np.float32)))
            start += bag.size
    return bags


def _log_odds(weights: np.ndarray, shift: float, batch: pa.RecordBatch) -> np.ndarray:
    averages = [np.zeros(0)]
    for chunk in slice_batches([batch]):
        totals, counts = np.zeros((2, len(chunk)))
        for buckets, bounds in _hash_features(chunk["text"]):
            non_empty = np.flatnonzero(np.diff(bounds))
            totals[non_empty] += np.add.reduceat(
                weights.take(buckets), bounds[non_empty], dtype=np.float64
            )
            counts += np.diff(
                bounds
                - np.searchsorted(np.flatnonzero(buckets == _EMPTY_BUCKET), bounds)
            )
        averages.append(totals / counts)
    return np.concatenate(averages) + shift
