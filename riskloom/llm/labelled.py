"""Bounded sampling of labelled texts for classifier training, and batch scoring of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import stage, select_texts


class Sample(NamedTuple):
    """Untruncated texts, their binary labels, and the per-class document counts before sampling."""

    texts: pa.Array
    labels: np.ndarray
    class_sizes: np.ndarray

    @property
    def has_both_classes(self) -> bool:
        return len(np.unique(self.labels)) == 2

    @property
    def base_log_odds(self) -> float:
        """Prior log-odds of label 1, with add-one smoothing to stay finite even without labels."""
        return float(np.log((self.class_sizes[1] + 1) / (self.class_sizes[0] + 1)))


def assign_fold(doc_id: Column, folds: int) -> Column:
    """Assign a fold reproducibly across systems: the CRC-32 of the id as a string, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_characters: int,
    seed: int,
) -> Sample:
    """Draw a seeded stratified sample, limiting each class to half of ``max_documents`` and ``max_characters``.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 and labels with no matching
    document are ignored; conflicting labels resolve to 1. The last text in each class may exceed the
    character budget.
    """
    texts = select_texts(documents)
    valid_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    valid_labels = valid_labels.join(texts, "doc_id", "left_semi").withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )
    class_sizes = valid_labels.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    negatives, positives = (
        valid_labels.where(F.col("label") == label)
        .orderBy("draw")
        .limit(max_documents // 2)
        for label in (0, 1)
    )
    candidates = stage(
        texts.join(F.broadcast(negatives.union(positives)), "doc_id").withColumn(
            "length", F.length("text")
        )
    )
    lengths = (
        candidates.select("label", "draw", "length")
        .toArrow()
        .sort_by("draw")
        .to_pandas()
    )
    within_budget = lengths[
        lengths.groupby("label").length.cumsum() - lengths.length < max_characters // 2
    ]
    budget_filter = F.lit(False)
    for label, cutoff in within_budget.groupby("label").draw.max().items():
        budget_filter |= (F.col("label") == label) & (F.col("draw") <= cutoff)
    sample = candidates.where(budget_filter).toArrow().sort_by("draw")
    return Sample(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        np.array(class_sizes),
    )


def scored(
    documents: DataFrame, log_odds: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each document.

    The score is the sigmoid of ``log_odds``, which is called on batches that have a ``text`` column.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": np.exp(-np.logaddexp(0.0, -log_odds(batch))),
                }
            )

    return select_texts(documents).mapInArrow(
        score_partition, "doc_id long, score double"
    )
