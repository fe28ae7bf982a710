"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from riskloom.llm.memory import release_unused_memory
from riskloom.llm.words import (
    sizes_to_bounds,
    is_ascii_whitespace,
    to_list_array,
    from_utf8_buffer,
    to_utf8_buffer,
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 256
# Encode distinct words in chunks of this size to keep intermediate arrays small.
_WORDS_PER_RUN = 1 << 15


class BatchEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    A byte-level BPE tokenizer never merges across the boundary just before the last whitespace
    character preceding a word. Splitting texts there and encoding only the distinct pieces is several
    times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the BPE word cache: it outlives the model, so a reused worker would leak one cache per task.
        if isinstance(tokenizer.model, models.BPE) and hasattr(
            tokenizer.model, "_resize_cache"
        ):
            tokenizer.model._resize_cache(0)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = list(tokenizer.get_added_tokens_decoder().values())
        self._splits_at_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.content.isascii() and token.content.split() == [token.content]
                for token in added_tokens
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[
            _UNICODE_SPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens]
        ] = False

    def encode(self, chunks: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in ``chunks``, in order. Texts must be non-null."""
        if not self._splits_at_words:
            yield from (
                self._ids(text) for texts in chunks for text in texts.to_pylist()
            )
            return
        words, text_bounds = self._coded_words(chunks)
        release_unused_memory()
        starts = range(0, max(len(words.dictionary), 1), _WORDS_PER_RUN)
        ids_by_word = pa.concat_arrays(
            [
                self._encode_words(words.dictionary.slice(start, _WORDS_PER_RUN))
                for start in starts
            ]
        )
        for offset, bounds in zip(
            sizes_to_bounds([bounds[-1] for bounds in text_bounds]), text_bounds
        ):
            ids = ids_by_word.take(words.indices[offset : offset + bounds[-1]])
            yield from np.split(
                ids.flatten().to_numpy(), ids.offsets.to_numpy()[bounds[1:-1]]
            )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _safe_cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: whitespace bytes followed by a word in the same text."""
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[:-2] = (
            is_ascii_whitespace(data[:-1]) & self._starts_word[data[1:]]
        )
        is_split_point[bounds - 1] = False
        return is_split_point

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, bounds = to_utf8_buffer(texts)
        split_points = self._safe_cuts(data, bounds)
        split_points[bounds] = True
        split_points = np.flatnonzero(split_points)
        return from_utf8_buffer(data, split_points), np.searchsorted(
            split_points, bounds
        )

    def _coded_words(
        self, chunks: Sequence[pa.Array]
    ) -> tuple[pa.DictionaryArray, Sequence[np.ndarray]]:
        """Return the dictionary-encoded words of all chunks, and text bounds as word offsets within each chunk."""
        words, text_bounds = zip(*map(self._cut, chunks))
        # Arrow's hash table is a task's largest allocation, and cannot reuse memory freed by NumPy or the tokenizer.
        release_unused_memory()
        return (
            pc.dictionary_encode(pa.chunked_array(words)).combine_chunks(),
            text_bounds,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Batch words that meet at safe split points into one call, then recover each word's ids by byte offset."""
        data, bounds = to_utf8_buffer(words)
        batch_bounds = bounds[
            ~self._safe_cuts(data, bounds)[bounds]
            | (np.arange(len(bounds)) % _WORDS_PER_CALL == 0)
        ]
        ids = np.concatenate(
            [
                np.zeros(0, np.uint32),
                *map(self._ids, from_utf8_buffer(data, batch_bounds).to_pylist()),
            ]
        )
        return to_list_array(
            np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds), ids
        )
