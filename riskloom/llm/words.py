"""Words of Arrow batches as NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows into pieces of about this much text, which bounds a task's arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        bounds = run_bounds(sizes_to_bounds(sizes)[:-1] // text_bytes)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(start, end - start)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start, and where the last one ends."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(changes)


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of consecutive groups of these sizes: its group, and its place in the group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - sizes_to_bounds(sizes)[group]


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column with one list between each two bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, without a copy, and the texts' bounds in them."""
    _, offsets, data = texts.buffers()
    kind = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, kind)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``utf8``, in code points."""
    points = np.frombuffer(
        to_utf8_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return points, sizes_to_bounds(pc.utf8_length(texts).to_numpy())


def from_utf8_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``utf8``."""
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class TokenizedTexts:
    """The runs of anything but ASCII white space in some non-null texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``bounds[t]`` up to
    ``bounds[t + 1]``. Each text stands between two spaces, from ``text_bounds[t]`` on.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = to_utf8_buffer(
            pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
        )
        blank = is_ascii_whitespace(self.data)
        self.starts, self.ends = (
            (np.flatnonzero(blank[1:] != blank[:-1]) + 1).reshape(-1, 2).T
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every byte of each word, read eight at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_eight(at: np.ndarray, left: np.ndarray) -> np.ndarray:
            return mix64(
                (eights[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
                + left.view(np.uint64) * _GOLDEN_GAMMA
            )

        lengths = self.ends - self.starts
        hashes = hash_eight(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        word, place = members((lengths[long] - 1) // 8)
        word, skipped = long[word], 8 * (place + 1)
        np.add.at(
            hashes,
            word,
            hash_eight(self.starts[word] + skipped, lengths[word] - skipped),
        )
        return hashes

    def windows(
        self, size: int, short_as_one: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text and first word of every run of ``size`` words within a text.

        A text with some but too few words has no window, or with ``short_as_one`` a single one.
        """
        # Zeros after each text keep a short text's window from reaching into the next text.
        padded = np.zeros(len(self.starts) + size * (len(self.counts) + 1), np.uint64)
        shifts = size * np.arange(len(self.counts))
        padded[np.arange(len(self.starts)) + np.repeat(shifts, self.counts)] = (
            self.hashes()
        )
        rolled = padded[:-size].copy()
        for step in range(1, size):
            rolled *= _GOLDEN_GAMMA
            rolled += padded[step : step - size]
        fewest = np.minimum(self.counts, 1) if short_as_one else 0
        text, position = members(np.maximum(self.counts - size + 1, fewest))
        return (
            mix64(rolled[(self.bounds[:-1] + shifts)[text] + position]).view(np.int64),
            text,
            position,
        )
