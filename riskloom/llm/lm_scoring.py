"""Document scoring with a recurrent language model trained on the full corpus.

Texts are tokenized into words (A-Z lowercased, compared by 64-bit hash) followed by an end token.
The most frequent words get dedicated tokens. Rarer words share tail buckets of roughly equal total frequency.
A word's probability within its bucket comes from corpus counts with add-one smoothing, so the model is a
distribution over the same outcomes as the unigram baseline and their scores are comparable.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import stage, select_texts
from riskloom.llm.gru import END_TOKEN_ID, GruModel, Trainer
from riskloom.llm.words import (
    TokenizedTexts,
    to_list_array,
    slice_batches,
    to_utf8_buffer,
)

_FIRST_WORD_ID = END_TOKEN_ID + 1
# Tasks receive the counts of words with relative frequency of at least 1/N, so at most N words.
# The remaining words are looked up with a join, where none is frequent enough to be a hot key.
MAX_FREQUENT_WORDS = 2_000_000
# Model replicas are averaged per weight chunk, with each chunk pre-aggregated in this many groups.
_AVERAGING_GROUPS = 64
_WEIGHTS_PER_CHUNK = 1024


class LanguageModel:
    """A language model fitted by counting words in all training documents and then training for one epoch.

    ``train_where`` selects the training documents with a predicate on ``doc_id`` or ``text``. They are
    split into ``rounds``. In each round, every task trains a replica of the network on its partition,
    with backpropagation truncated to ``window`` steps, and the replicas are averaged weighted by token
    count. Unlike the counts, the network therefore depends slightly on the input partitioning.

    Words beyond ``vocabulary_size`` are bucketed into at most ``tail_size`` additional tokens.
    """

    def __init__(
        self,
        documents: DataFrame,
        train_where: Column | None = None,
        vocabulary_size: int = 4096,
        hidden: int = 16,
        window: int = 16,
        rounds: int = 3,
        learning_rate: float = 0.02,
        seed: int = 0,
        tail_size: int = 512,
    ):
        if (
            vocabulary_size < 2
            or tail_size < 1
            or vocabulary_size + tail_size > 1 << 16
        ):
            raise ValueError(
                "the vocabulary needs 2 tokens or more and the tail 1 or more, together at most 65,536"
            )
        texts = select_texts(documents).withColumn(
            "train", F.lit(True) if train_where is None else train_where
        )
        self.counts = stage(
            texts.where("train")
            .mapInArrow(_count_words, "word long, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        n_words, n_distinct = self.counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        self._n_ends = texts.where("train").count()
        self.train_tokens = n_words + self._n_ends
        self._smoothed_total = self.train_tokens + n_distinct + (self._n_ends > 0) + 1

        frequent = self.counts.where(
            F.col("count") >= n_words / MAX_FREQUENT_WORDS
        ).toArrow()
        frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
        words = frequent["word"].to_numpy()
        counts = frequent["count"].to_numpy()
        tokens, smoothed_counts, n_hash_buckets = self._assign_tokens(
            words, counts, n_distinct, vocabulary_size, tail_size
        )
        self._encode = partial(
            _encode,
            words,
            counts,
            tokens,
            range(len(smoothed_counts) - n_hash_buckets, len(smoothed_counts)),
        )
        self._prior = smoothed_counts / smoothed_counts.sum()

        self._corpus = self._encoded(texts)
        self.network = GruModel(self._prior, hidden, seed)
        for round_index in range(rounds):
            in_round = (
                F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(rounds)) == round_index
            )
            round_documents = self._corpus.where(F.col("train") & in_round)
            self._train_round(
                round_documents, learning_rate * (rounds - round_index) / rounds, window
            )

    def score(self, documents: DataFrame | None = None) -> DataFrame:
        """Score ``documents``, defaulting to all documents passed to the constructor.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and the log10
        probability of the full text: ``base_score`` from the add-one unigram model and ``score`` from the
        network. A null or empty text has only the end token. Without training documents both scores are 0.
        Rows with a null id are dropped, rows are deduplicated by id, and empty input gives empty output.
        """
        encoded = self._corpus
        if documents is not None:
            encoded = self._encoded(
                select_texts(documents).withColumn("train", F.lit(False))
            )
        infrequent_stats = (
            encoded.select("doc_id", F.explode("infrequent").alias("word"))
            .join(self.counts, "word")
            .groupBy("doc_id")
            .agg(
                F.count("*").alias("more_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("more_log_counts"),
            )
        )
        log_ratios = encoded.drop("infrequent", "train").mapInArrow(
            partial(_log_likelihood_ratios, self.network, np.log(self._prior)),
            "doc_id long, n_frequent long, log_counts double, n_tokens long, gain double",
        )
        log_counts = F.expr("log_counts + coalesce(more_log_counts, 0)") + math.log10(
            self._n_ends + 1
        )
        base_score = log_counts - F.col("n_tokens") * math.log10(self._smoothed_total)
        return log_ratios.join(infrequent_stats, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            (
                F.expr("n_frequent + coalesce(more_known, 0)") + min(self._n_ends, 1)
            ).alias("n_known"),
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + F.col("gain") if self._n_ends else base_score).alias("score"),
        )

    def _assign_tokens(
        self,
        words: np.ndarray,
        counts: np.ndarray,
        n_distinct: int,
        vocabulary_size: int,
        tail_size: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top words' token ids, each token's smoothed count, and the number of trailing hash buckets.

        The tail is bucketed in frequency order. Words that are infrequent, seen once or unseen have
        no meaningful rank, so they are hashed into the remaining buckets.
        """
        n_head = min(len(words), vocabulary_size - _FIRST_WORD_ID)
        head_counts = counts[:n_head] + 1
        tail_counts = counts[n_head:][counts[n_head:] > 1] + 1
        tail_total = max(self._smoothed_total - self._n_ends - 1 - head_counts.sum(), 1)
        buckets = (
            (np.cumsum(tail_counts) - tail_counts) / tail_total * tail_size
        ).astype(np.int64)
        used_buckets, buckets = np.unique(
            buckets[buckets < tail_size - 1], return_inverse=True
        )
        tokens = _FIRST_WORD_ID + np.append(np.arange(n_head), n_head + buckets)
        ranked_words = words[: len(tokens)]
        ranked_counts = counts[: len(tokens)] + 1

        n_hash_buckets = min(
            tail_size - len(used_buckets), n_distinct - len(tokens) + 1
        )
        # Spread the single pseudocount for unseen words evenly across the hash buckets.
        hash_bucket_counts = 1 / n_hash_buckets - np.bincount(
            ranked_words % n_hash_buckets, ranked_counts, n_hash_buckets
        )
        for bucket, count in (
            self.counts.groupBy(F.pmod("word", n_hash_buckets))
            .agg(F.sum(F.col("count") + 1))
            .collect()
        ):
            hash_bucket_counts[bucket] += count
        ranked_token_counts = np.bincount(tokens - _FIRST_WORD_ID, ranked_counts)
        return (
            tokens,
            np.concatenate(
                [[self._n_ends + 1], ranked_token_counts, hash_bucket_counts]
            ),
            n_hash_buckets,
        )

    def _encoded(self, texts: DataFrame) -> DataFrame:
        schema = "doc_id long, train boolean, tokens binary, n_frequent long, log_counts double, infrequent array<long>"
        return stage(texts.mapInArrow(self._encode, schema))

    def _train_round(
        self, encoded: DataFrame, learning_rate: float, window: int
    ) -> None:
        train = partial(_train_partition, self.network, learning_rate, window)
        replicas = encoded.select("tokens").mapInArrow(
            train, "piece long, weights array<float>, tokens double"
        )
        if chunks := average_weight_chunks(replicas):
            self.network.flat = np.concatenate(chunks, dtype=np.float32)


def average_weight_chunks(copies: DataFrame) -> list[np.ndarray]:
    """Average ``weights`` across model replicas, weighted by ``tokens``, and return the chunks in ``piece`` order."""
    aggregations = [
        Summarizer.mean(F.col("weights"), F.col("tokens")).alias("weights"),
        F.sum("tokens").alias("tokens"),
    ]
    group_id = F.spark_partition_id() % _AVERAGING_GROUPS
    groups = copies.withColumns(
        {"weights": array_to_vector("weights"), "group": group_id}
    ).groupBy("piece", "group")
    averaged = groups.agg(*aggregations).groupBy("piece").agg(*aggregations).collect()
    return [
        row.weights.toArray() for row in sorted(averaged, key=lambda row: row.piece)
    ]


def _hashed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(pc.ascii_lower(batch["text"]))
    return words.hashes().view(np.int64), words.bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in slice_batches(batches, 32 << 20):
        words, counts = np.unique(
            np.concatenate([_hashed(batch)[0] for batch in slice_batches([block])]),
            return_counts=True,
        )
        yield pa.record_batch({"word": words, "count": counts})


def _encode(
    frequent: np.ndarray,
    counts: np.ndarray,
    by_rank: np.ndarray,
    by_hash: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each text as 16-bit token ids, sum its frequent words' log counts, and list its other words' hashes."""
    word_index = pd.Index(frequent)
    log_counts = np.append(np.log10(counts + 1), 0)
    for batch in slice_batches(batches):
        hashes, bounds = _hashed(batch)
        ranks = word_index.get_indexer(hashes)
        missing = np.flatnonzero(ranks < 0)
        missing_bounds = np.searchsorted(missing, bounds)
        tokens, is_ranked = by_hash.start + hashes % len(by_hash), (ranks >= 0) & (
            ranks < len(by_rank)
        )
        tokens[is_ranked] = by_rank[ranks[is_ranked]]
        tokens = np.insert(tokens.astype("<u2"), bounds[1:], END_TOKEN_ID)
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "train": batch["train"],
                "tokens": [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(
                        tokens, bounds[1:-1] + np.arange(1, len(batch))
                    )
                ],
                "n_frequent": np.diff(bounds - missing_bounds),
                "log_counts": np.bincount(
                    doc_indices, log_counts[ranks], len(batch)
                ).astype(np.float64),
                "infrequent": to_list_array(missing_bounds, hashes[missing]),
            }
        )


def _decode_token_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = to_utf8_buffer(batch["tokens"])
    return data.view("<u2"), bounds // 2


def _train_partition(
    network: GruModel,
    learning_rate: float,
    window: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network, n_tokens = copy.deepcopy(network), 0
    trainer = Trainer(network, learning_rate, window)
    for tokens, _ in map(_decode_token_ids, batches):
        trainer.train(tokens)
        n_tokens += len(tokens)
    if n_tokens:
        starts = np.arange(0, len(network.flat), _WEIGHTS_PER_CHUNK)
        weights = to_list_array(np.append(starts, len(network.flat)), network.flat)
        yield pa.record_batch(
            {
                "piece": starts,
                "weights": weights,
                "tokens": np.full(len(starts), float(n_tokens)),
            }
        )


def _log_likelihood_ratios(
    network: GruModel, log_prior: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's log10 likelihood ratio of the network to the unigram model."""
    for batch in batches:
        tokens, bounds = _decode_token_ids(batch)
        unigram_log_probs = [
            log_prior[doc_tokens].sum() for doc_tokens in np.split(tokens, bounds[1:-1])
        ]
        log_ratios = (
            network.log_likelihoods(tokens, bounds) - unigram_log_probs
        ) / math.log(10)
        with_token_counts = batch.drop_columns("tokens").append_column(
            "n_tokens", pa.array(np.diff(bounds))
        )
        yield with_token_counts.append_column("gain", pa.array(log_ratios))
