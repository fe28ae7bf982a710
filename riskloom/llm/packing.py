"""Packing of tokenized documents into training sequences by sum-of-squares bin packing (Csirik et al., 2006).

Each task packs its own partition in a streaming pass, so packing needs no shuffle and a failed task
can simply be retried.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import repartition_if_small
from riskloom.llm.memory import releasing_memory
from riskloom.llm.tokenizing import BatchEncoder
from riskloom.llm.words import slice_batches

_NUMERIC_COLUMNS = (
    "doc_id",
    "copy_id",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
)
_PIECES_PER_BATCH = 2000


class Piece(NamedTuple):
    """A contiguous span of one document's token ids; ``document`` holds its identifying metadata."""

    document: tuple
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), Piece(
            self.document, self.start + length, self.ids[length:]
        )


class SumOfSquaresPacker:
    """An online bin packer; ``counts[level]`` is the number of open sequences at each fill level."""

    def __init__(self, window: int):
        self.window = window
        self.n_open = 0
        self.counts = np.zeros(window + 1, np.int64)
        self._open: list[list[list[Piece]]] = [[] for _ in range(window)]

    def best_level(self, size: int) -> int:
        """Return the fill level (0: a new sequence) minimizing the sum of squared counts; ties go to the fullest."""
        source_counts = self.counts[: self.window - size + 1]
        target_counts = self.counts[size:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        # Empty and full sequences are excluded from the objective.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece of at most ``window`` tokens to a sequence, and yield that sequence if it is now full."""
        level = self.best_level(len(piece.ids))
        pieces = self._take(level) if level else []
        pieces.append(piece)
        level += len(piece.ids)
        if level == self.window:
            yield pieces
        else:
            self._open[level].append(pieces)
            self.counts[level] += 1
            self.n_open += 1

    def close(self) -> Iterator[list[Piece]]:
        """Flush all open sequences, splitting the emptiest to fill the fullest so only the last can be partial."""
        pending: list[Piece] = []
        while self.n_open or pending:
            level = int(np.flatnonzero(self.counts)[-1]) if self.n_open else 0
            pieces = self._take(level) if level else []
            while level < self.window and (pending or self.n_open):
                pending = pending or self._take(int(np.flatnonzero(self.counts)[0]))
                head, remainder = pending.pop().cut(self.window - level)
                pieces.append(head)
                level += len(head.ids)
                if len(remainder.ids):
                    pending.append(remainder)
            yield pieces

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.n_open -= 1
        return self._open[level].pop()


def pack_stream(
    documents: Iterable[Piece], window: int, max_open: int
) -> Iterator[list[Piece]]:
    """Yield packed sequences. A long document is split into full sequences, and its remainder is bin-packed."""
    packer = SumOfSquaresPacker(window)
    for piece in documents:
        while len(piece.ids) > window:
            head, piece = piece.cut(window)
            yield [head]
        # Copy the slice so that an open sequence does not keep a long document in memory.
        yield from packer.place(piece._replace(ids=piece.ids.copy()))
        if packer.n_open >= max_open:
            yield from packer.close()
    yield from packer.close()


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    max_open: int = 8192,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per document piece.

    Each document is encoded with the ``tokenizers`` file and terminated with ``end_id``. Every token belongs
    to exactly one piece. A task buffers at most ``max_open`` open sequences; each flush can leave one partial.

    Returns ``doc_id``, ``copy_id``, ``doc_tokens``, ``start`` in the document, ``length``, ``sequence_id``,
    ``offset`` in the sequence, and ``token_ids`` as little-endian unsigned 32-bit integers.
    Unlike other operators, this keeps rows with null or duplicate ids, because mixing repeats documents
    intentionally; ``copy_id`` is unique per input row. A null or empty text encodes to just ``end_id``,
    and empty input gives empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch], copy_ids: Iterator[int]
    ) -> Iterator[Piece]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(tokenizer_json)
            encoded = encoder.encode(
                [chunk["text"] for chunk in slice_batches([batch])]
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield Piece(
                    (doc_id, next(copy_ids), len(ids) + 1),
                    0,
                    np.append(ids, np.uint32(end_id)),
                )

    def to_rows(sequences: Iterator[list[Piece]], first_id: int) -> Iterator[tuple]:
        for sequence_id, pieces in enumerate(sequences, first_id):
            offset = 0
            for document, start, ids in pieces:
                yield *document, start, len(ids), sequence_id, offset, ids.astype(
                    "<u4", copy=False
                ).tobytes()
                offset += len(ids)

    @releasing_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 33
        rows = to_rows(
            pack_stream(
                tokenize_batches(batches, itertools.count(first_id)), window, max_open
            ),
            first_id,
        )
        schema = pa.schema(
            [
                *((name, pa.int64()) for name in _NUMERIC_COLUMNS),
                ("token_ids", pa.binary()),
            ]
        )
        while batch_rows := list(itertools.islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema)

    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Sort so that packing is deterministic across task retries.
    ordered = repartition_if_small(texts, texts.count(), "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return ordered.mapInArrow(
        pack_partition,
        ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", token_ids binary",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``token_ids`` and its pieces' start ``offsets``."""
    ordered = pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, token_ids))) AS pieces")
    )
    return ordered.selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        "pieces.offset AS offsets",
    )
