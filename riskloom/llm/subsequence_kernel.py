"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM trained on its Nystrom approximation.

String similarity is based on shared three-character subsequences, each with a weight that decays with
the length it spans. Inserting a character therefore weakens a match rather than breaking it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from riskloom.llm.words import sizes_to_bounds, to_code_points, members

ALPHABET_SIZE = 64
# Longer strings are split into sliding windows of this many symbols, with two-thirds overlap.
WINDOW = 18
_PADDING, _EDGE, _FIRST_LETTER = 0, 1, 2
_ROWS_PER_BATCH = 1024
# Bounds the difference between two float32 sums over a window's subsequences, relative to their maximum magnitude.
_ROUNDING_TOLERANCE = 1e-4


class SubsequenceKernel:
    """Subsequence kernel over strings encoded as rows of symbols between two boundary markers.

    The most frequent characters in ``examples`` get distinct symbols; all others are hashed onto the same set.
    """

    def __init__(self, examples: pa.Array, decay: float):
        self.decay = decay
        counts = np.bincount(to_code_points(examples)[0], minlength=ALPHABET_SIZE)
        self._symbol_of = (
            _FIRST_LETTER + np.arange(len(counts)) % (ALPHABET_SIZE - _FIRST_LETTER)
        ).astype(np.uint8)
        self._symbol_of[
            np.argsort(-counts, kind="stable")[: ALPHABET_SIZE - _FIRST_LETTER]
        ] = range(_FIRST_LETTER, ALPHABET_SIZE)

    def windows(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one padded row of symbols per sliding window, and each string's row offsets."""
        code_points, bounds = to_code_points(strings)
        lengths = np.diff(bounds) + 2
        symbols = np.insert(
            self._symbol_of[code_points % len(self._symbol_of)],
            np.repeat(bounds, 2)[1:-1],
            _EDGE,
        )
        stride = WINDOW // 3
        max_starts = np.maximum(lengths - WINDOW, 0)
        n_windows = 1 - (-max_starts // stride)
        string_idx, window_idx = members(n_windows)
        starts = sizes_to_bounds(lengths)[string_idx] + np.minimum(
            window_idx * stride, max_starts[string_idx]
        )
        rows = np.lib.stride_tricks.sliding_window_view(
            np.pad(symbols, (0, WINDOW)), WINDOW
        )[starts]
        rows[np.arange(WINDOW) >= lengths[string_idx, None]] = _PADDING
        return rows, sizes_to_bounds(n_windows)

    def features(
        self, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, subsequences, subsequence weights and row norms for batches of equal-length rows.

        The subsequence matrix has one column per input row. Rows with fewer than three symbols are skipped.
        """
        lengths = np.count_nonzero(rows, axis=1)
        for length in np.unique(lengths[lengths >= 3]):
            first, second, third = np.array(
                list(itertools.combinations(range(length), 3))
            ).T
            weights = (self.decay ** (third - first)).astype(np.float32)
            same_length_idx = np.flatnonzero(lengths == length)
            for row_idx in np.array_split(
                same_length_idx, -(-len(same_length_idx) // _ROWS_PER_BATCH)
            ):
                symbols = np.ascontiguousarray(rows[row_idx, :length].T, np.int32)
                subsequences = (
                    (symbols * ALPHABET_SIZE**2)[first]
                    + (symbols * ALPHABET_SIZE)[second]
                    + symbols[third]
                )
                yield row_idx, subsequences, weights, self._norms(symbols)

    def _norms(self, symbols: np.ndarray) -> np.ndarray:
        """Compute sqrt(K(x, x)) for each column by dynamic programming, extending matches with a gap decay."""
        length = len(symbols)
        gaps = np.subtract.outer(np.arange(length), np.arange(length))
        discount = np.tril(self.decay ** np.abs(gaps), -1).astype(np.float32)
        scores = matches = (symbols[:, None] == symbols).astype(np.float32)
        for _ in range(2):
            scores = matches * (
                discount
                @ (discount @ scores.reshape(length, -1)).reshape(matches.shape)
            )
        return np.sqrt(scores.sum(axis=(0, 1)))

    def weigh(self, rows: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return the dot product of each row's normalised features with the per-subsequence ``coefficients``."""
        products = np.zeros(len(rows), np.float32)
        for row_idx, subsequences, weights, norms in self.features(rows):
            products[row_idx] = weights @ coefficients.take(subsequences) / norms
        return products

    def ceilings(self, rows: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return an upper bound on ``weigh`` for each row, at a fraction of its cost.

        All subsequences are summed, but the norm is bounded rather than computed: it is smallest when
        they are all distinct and largest when they are all equal.
        """
        upper_bounds = np.zeros(len(rows), np.float32)
        lengths = np.count_nonzero(rows, axis=1)
        max_abs_coefficient = np.abs(coefficients).max()
        for length in range(3, WINDOW + 1):
            same_length_idx = np.flatnonzero(lengths == length)
            if not len(same_length_idx):
                continue
            second, third = np.triu_indices(length, 1)
            weights_by_start = [
                (self.decay ** (third[second > i] - i)).astype(np.float32)
                for i in range(length - 2)
            ]
            all_weights = np.concatenate(weights_by_start)
            for row_idx in np.array_split(
                same_length_idx, -(-len(same_length_idx) // _ROWS_PER_BATCH)
            ):
                symbols = np.ascontiguousarray(rows[row_idx, :length].T, np.intp)
                suffixes = (symbols * ALPHABET_SIZE)[second] + symbols[third]
                sums = np.full(
                    len(row_idx),
                    _ROUNDING_TOLERANCE * max_abs_coefficient * all_weights.sum(),
                    np.float32,
                )
                # Each start position uses a trailing slice of the previous one's suffixes, so update them in place.
                for weights, delta in zip(
                    weights_by_start,
                    np.diff(symbols, axis=0, prepend=0) * ALPHABET_SIZE**2,
                ):
                    subsequences = suffixes[-len(weights) :]
                    subsequences += delta
                    sums += weights @ coefficients.take(subsequences, mode="wrap")
                upper_bounds[row_idx] = sums / np.where(
                    sums > 0, np.linalg.norm(all_weights), all_weights.sum()
                )
        return upper_bounds


class NystromMap:
    """Feature map whose inner products approximate the normalised kernel and are exact for the landmarks."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: np.ndarray):
        self._kernel = kernel
        batches = list(kernel.features(landmarks))
        vocabulary = np.unique(
            np.concatenate([subsequences.ravel() for _, subsequences, _, _ in batches])
        )
        self._slot = np.zeros(ALPHABET_SIZE**3, np.int32)
        self._slot[vocabulary] = np.arange(1, len(vocabulary) + 1)
        self._landmarks = np.zeros((len(vocabulary) + 1, len(landmarks)), np.float32)
        for row_idx, subsequences, weights, norms in batches:
            np.add.at(
                self._landmarks,
                (self._slot[subsequences], row_idx),
                weights[:, None] / norms,
            )
        eigvals, eigvecs = np.linalg.eigh(
            self.to_landmarks(landmarks).astype(np.float64)
        )
        self._whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)

    def to_landmarks(self, rows: np.ndarray) -> np.ndarray:
        """Compute the normalised kernel matrix between ``rows`` and the landmarks."""
        kernel_matrix = np.zeros((len(rows), self._landmarks.shape[1]), np.float32)
        for row_idx, subsequences, weights, norms in self._kernel.features(rows):
            for i, slots, norm in zip(row_idx, self._slot[subsequences].T, norms):
                kernel_matrix[i] = weights @ self._landmarks[slots] / norm
        return kernel_matrix

    def transform(self, rows: np.ndarray) -> np.ndarray:
        return self.to_landmarks(rows) @ self._whitening

    def by_subsequence(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert feature-map coefficients to one coefficient per subsequence, so scoring can skip the landmarks."""
        return (self._landmarks @ (self._whitening @ coefficients.astype(np.float32)))[
            self._slot
        ]


def fit_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method (Chapelle, 2007); return coefficients and bias."""
    signed = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    ) * signs[:, None].astype(features.dtype)

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signed @ weights.astype(signed.dtype), 0)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ slack(weights) ** 2

    weights = np.zeros(signed.shape[1])
    while True:
        is_support = slack(weights) > 0
        sqrt_costs = np.sqrt(costs[is_support]).astype(signed.dtype)
        scaled = signed[is_support] * sqrt_costs[:, None]
        newton_weights = np.linalg.solve(
            np.eye(len(weights)) + scaled.T @ scaled, sqrt_costs @ scaled
        )
        next_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(6)
            ),
            key=loss,
        )
        if loss(next_weights) > (1 - 1e-4) * loss(weights):
            return weights[:-1], float(weights[-1])
        weights = next_weights
