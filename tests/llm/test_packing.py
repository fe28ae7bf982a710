from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    pack_stream,
)
from riskloom.llm.tokenizing import BatchEncoder
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_dirty_df
from tests.support import to_pandas

FRAGMENTS = [
    *" \n\t\r  　\x85\x1c<'1.é字😀",
    "  ",
    "\n\n",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return BatchEncoder(Path(queries.default_tokenizer_file()).read_text())


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=2,
        max_size=6,
    )
)
@example(["a", "\n\n", "b", "c\n", "\n", "d"])
def test_distinct_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode([pa.array(texts)[:1], pa.array(texts)[1:]])
    assert [ids.tolist() for ids in encoded] == [ids_of(text) for text in texts]


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello  there, World", ""]
    expected = [
        Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids.tolist() for ids in BatchEncoder(path.read_text()).encode([pa.array(texts)])
    ] == expected


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(3)
    packer = SumOfSquaresPacker(12)
    for _ in range(500):
        size, counts = rng.randint(1, 12), Counter(
            dict(enumerate(packer.counts.tolist()))
        )
        candidates = [
            counts + Counter([level + size]) - Counter([level])
            for level in range(13 - size)
            if not level or counts[level]
        ]
        list(packer.place(Piece((), 0, np.zeros(size))))
        assert (packer.counts**2).sum() == min(
            sum(candidate[level] ** 2 for level in range(1, 12))
            for candidate in candidates
        )


def test_pack_stream_fills_windows_with_max_open_limit_when_no_documents_fit_together():
    windows = list(
        pack_stream(
            (Piece((doc_id,), 0, np.zeros(7)) for doc_id in range(100)),
            window=10,
            max_open=20,
        )
    )
    assert [sum(len(piece.ids) for piece in pieces) for pieces in windows] == [10] * 70


def assert_contiguous_offsets(pieces, group_col: str, offset_col: str) -> None:
    ordered = pieces.sort_values([group_col, offset_col])
    assert ordered[offset_col].equals(
        ordered.groupby(group_col).length.cumsum() - ordered.length
    )


def test_sample_corpus_round_trips_with_minimal_padding(spark, small_tables, ids_of):
    pieces = to_pandas(queries.packed_sequences(spark, small_tables))
    documents = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    expected_ids = {row["doc_id"]: [*ids_of(row["text"]), 0] for row in documents}
    assert_contiguous_offsets(pieces, "doc_id", "start")
    assert_contiguous_offsets(pieces, "sequence_id", "offset")
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in expected_ids.items()
    }
    for piece in pieces.itertuples():
        assert piece.doc_tokens == len(expected_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            np.array(expected_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 1024 and (sequence_lengths < 1024).sum() <= 1


def test_packs_every_row_regardless_of_id_or_text(spark, ids_of):
    packed_df = pack_documents(
        make_dirty_df(corpus(spark, EDGE_CASE_TEXTS)),
        queries.default_tokenizer_file(),
        window=64,
        end_id=7,
    )
    pieces = to_pandas(packed_df)
    copies = pieces.sort_values("start").groupby("copy_id").token_ids.agg(b"".join)
    assert Counter(copies) == Counter(
        [np.array([*ids_of(text), 7], "<u4").tobytes() for text in EDGE_CASE_TEXTS] * 3
    )
    sequences = (
        to_pandas(assemble_sequences(packed_df)).set_index("sequence_id").token_ids
    )
    assert (
        sequences.to_dict()
        == pieces.sort_values("offset")
        .groupby("sequence_id")
        .token_ids.agg(b"".join)
        .to_dict()
    )


def test_empty_corpus_produces_no_pieces(spark):
    assert (
        pack_documents(corpus(spark, []), queries.default_tokenizer_file()).count() == 0
    )
