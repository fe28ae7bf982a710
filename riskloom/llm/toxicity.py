"""Toxicity scoring with a subsequence-kernel support vector machine (SVM) trained on labelled sentences.

One insult makes a sentence toxic, and one toxic sentence makes a document toxic, regardless of length.
A text's margin is therefore the maximum over its words (multiple-instance learning: Andrews et al.,
2002). Words are lowercased and stripped of punctuation, and spaced-out letters are merged; the kernel
tolerates inserted letters.

Every word n-gram within a sentence that fits the kernel's window is concatenated into an extra word,
a compound. This detects insults split into fragments, and phrases whose individual words are clean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.labelled import labelled_sample, scored
from riskloom.llm.subsequence_kernel import (
    ALPHABET_SIZE,
    WINDOW,
    NystromMap,
    SubsequenceKernel,
    fit_svm,
)
from riskloom.llm.words import (
    TokenizedTexts,
    sizes_to_bounds,
    to_code_points,
    to_list_array,
    members,
    mix64,
    slice_batches,
    from_utf8_buffer,
)

_SENTENCE_END = r"[.!?]+\s+|\n"
# A margin of 1 maps to a score of 0.98. Texts without words get a margin of -2.
_LOG_ODDS_PER_MARGIN = 4.0
_MIN_MARGIN = -2.0
# Evidence is significant when fewer than this many word features are expected to reach it by chance.
_MAX_SPURIOUS_FEATURES = 0.1
_ATTRIBUTION_ROUNDS = 4
_MINING_ROUNDS = 4
_CLEAN_WORDS_PER_ROUND = 1000
_OBFUSCATED_WORDS = 1000
# The kernel's window size, excluding its two boundary markers.
_MAX_COMPOUND_LENGTH = WINDOW - 2
_WORDS_JOINED_AT_ONCE = 500_000
# Most compounds are unseen strings that may resemble an insult by chance, so they need this margin to count as toxic.
_COMPOUND_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """The SVM decision function, stored as a weight per subsequence and a bias."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and a ``score`` from 0 to 1, where 0.5 or higher means toxic.

        The score depends only on the text, which is never truncated. Null and empty texts get the lowest
        score. Rows with a null id are dropped, ids are deduplicated, and empty input gives empty output.
        """
        return scored(
            documents, partial(_log_odds, self.kernel, self.weights, self.bias)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_characters: int = 8_000_000,
    n_landmarks: int = 512,
    decay: float = 0.6,
    cost: float = 10.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label``) on a sample capped by ``max_documents`` and ``max_characters``.

    Labelled documents may be single sentences; for longer ones, ``label_sentences`` propagates the labels
    to their sentences. If either class has no words, every document's score is the smoothed rate of
    label 1.
    """
    sample = labelled_sample(documents, labels, max_documents, max_characters, seed)
    sentences, is_toxic = label_sentences(sample.texts, sample.labels == 1)
    if is_toxic.all() or not is_toxic.any():
        kernel = SubsequenceKernel(sentences, decay)
        weights = np.zeros(ALPHABET_SIZE**3, np.float32)
        return ToxicityModel(
            kernel, weights, sample.base_log_odds / _LOG_ODDS_PER_MARGIN
        )
    return _train(
        sentences, is_toxic, n_landmarks, decay, cost, np.random.default_rng(seed)
    )


def label_sentences(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split labelled texts into sentences, and return those that contain words along with their labels.

    All sentences of a clean text are clean. In a toxic text, the sentences with the most indicative
    words are toxic, and the rest are dropped because their labels are unknown.
    """
    sentence_lists = pc.split_pattern_regex(texts, _SENTENCE_END)
    sentences = sentence_lists.flatten()
    text_ids = pc.list_parent_indices(sentence_lists).to_numpy()
    if not len(sentences):
        return sentences, is_toxic[text_ids]
    vocabulary, n_unigrams, word_ids, bounds = _extract_words_and_compounds(sentences)
    is_indicative = _find_indicative_words(
        vocabulary,
        n_unigrams,
        word_ids,
        bounds[np.searchsorted(text_ids, np.arange(len(texts) + 1))],
        is_toxic,
    )
    has_label = np.where(
        is_toxic[text_ids],
        _segment_max(is_indicative, bounds, False),
        np.diff(bounds) > 0,
    )
    return sentences.filter(has_label), is_toxic[text_ids][has_label]


def _train(
    sentences: pa.Array,
    is_toxic: np.ndarray,
    n_landmarks: int,
    decay: float,
    cost: float,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Train the SVM to separate indicative toxic words from all words of clean sentences, with hard negative mining."""
    vocabulary, n_unigrams, word_ids, bounds = _extract_words_and_compounds(sentences)
    kernel = SubsequenceKernel(vocabulary[:n_unigrams], decay)
    windows, window_bounds = kernel.windows(vocabulary)
    toxic_counts, clean_counts = (
        np.repeat(
            np.bincount(word_ids[mask], minlength=len(vocabulary)),
            np.diff(window_bounds),
        )
        for mask in (
            _find_indicative_words(vocabulary, n_unigrams, word_ids, bounds, is_toxic),
            np.repeat(~is_toxic, np.diff(bounds)),
        )
    )
    toxic_ids = np.argsort(-toxic_counts, kind="stable")[
        : np.count_nonzero(toxic_counts)
    ]
    clean_ids = np.flatnonzero(clean_counts)
    toxic_costs = np.log1p(toxic_counts[toxic_ids])
    ids_to_obfuscate = rng.choice(
        toxic_ids, _OBFUSCATED_WORDS, p=toxic_costs / toxic_costs.sum()
    )
    positive_windows = np.concatenate(
        [windows[toxic_ids], _insert_random_letter(windows[ids_to_obfuscate], rng)]
    )
    positive_costs = np.append(
        toxic_costs, np.full(_OBFUSCATED_WORDS, toxic_costs.sum() / _OBFUSCATED_WORDS)
    )

    # Mine unigrams and compounds separately, or the far more numerous compounds would dominate the negatives.
    negative_pools = np.split(
        clean_ids, [np.searchsorted(clean_ids, window_bounds[n_unigrams])]
    )
    negative_ids = hard_negative_ids = np.concatenate(
        [rng.permutation(pool)[:_CLEAN_WORDS_PER_ROUND] for pool in negative_pools]
    )
    for rounds_left in reversed(range(_MINING_ROUNDS)):
        nystrom = NystromMap(
            kernel,
            windows[
                np.append(toxic_ids[: n_landmarks // 2], hard_negative_ids)[
                    :n_landmarks
                ]
            ],
        )
        coefficients, bias = fit_svm(
            nystrom.transform(
                np.concatenate([positive_windows, windows[negative_ids]])
            ),
            np.repeat([1, -1], [len(positive_windows), len(negative_ids)]),
            cost * np.append(positive_costs, np.log1p(clean_counts[negative_ids])),
        )
        weights = nystrom.by_subsequence(coefficients)
        if rounds_left:
            ranked_pools = [
                pool[np.argsort(-kernel.weigh(windows[pool], weights), kind="stable")]
                for pool in negative_pools
            ]
            hard_negative_ids = np.concatenate(
                [pool[:_CLEAN_WORDS_PER_ROUND] for pool in ranked_pools]
            )
            negative_ids = np.union1d(negative_ids, hard_negative_ids)
    return ToxicityModel(kernel, weights, bias)


def _insert_random_letter(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Insert one random letter at a random position between each window's boundary markers."""
    insert_at = rng.integers(1, np.count_nonzero(windows, axis=1))[:, None]
    positions = np.arange(WINDOW)
    shifted = np.take_along_axis(windows, positions - (positions > insert_at), axis=1)
    return np.where(
        positions == insert_at,
        rng.integers(2, ALPHABET_SIZE // 2, insert_at.shape, np.uint8),
        shifted,
    )


def _tokenize(
    chunks: Sequence[pa.Array],
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized vocabulary, each token's word id and sentence id, and the text bounds."""
    token_chunks, counts = [], []
    for texts in chunks:
        words = TokenizedTexts(texts)
        # The UTF-8 lead byte determines a code point's byte length.
        is_single_char = words.ends - words.starts == 1 + np.digitize(
            words.data[words.starts], [0xC0, 0xE0, 0xF0]
        )
        is_continuation = is_single_char & np.roll(is_single_char, 1)
        is_continuation[words.bounds[:-1][words.counts > 0]] = False
        starts = words.starts[~is_continuation]
        token_chunks.append(
            from_utf8_buffer(words.data, np.append(starts, len(words.data)))
        )
        counts.append(np.diff(np.searchsorted(starts, words.text_bounds)))
    raw = pc.dictionary_encode(pa.chunked_array(token_chunks)).combine_chunks()
    normalized = pc.dictionary_encode(
        pc.replace_substring_regex(pc.utf8_lower(raw.dictionary), r"[^\pL\pN]+", "")
    )
    word_ids = normalized.indices.to_numpy()[raw.indices.to_numpy()]
    bounds = sizes_to_bounds(np.concatenate(counts))
    empty_positions = np.flatnonzero(
        word_ids == normalized.dictionary.index("").as_py()
    )
    starts_sentence = np.append(
        True,
        np.asarray(pc.match_substring_regex(raw.dictionary, _SENTENCE_END))[
            raw.indices.to_numpy()
        ],
    )
    starts_sentence[bounds] = True
    sentence_ids = np.cumsum(starts_sentence[:-1], dtype=np.int32)
    return (
        normalized.dictionary,
        np.delete(word_ids, empty_positions),
        np.delete(sentence_ids, empty_positions),
        bounds - np.searchsorted(empty_positions, bounds),
    )


def _iter_compounds(
    words: pa.Array, sentence_ids: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the compounds of two words, then three and so on, with the positions of their first words."""
    offsets = sizes_to_bounds(pc.utf8_length(words).to_numpy())
    first = np.arange(len(words))
    compounds = words
    for step in range(1, _MAX_COMPOUND_LENGTH):
        last = np.minimum(first + step, len(words) - 1)
        is_valid = (last == first + step) & (sentence_ids[first] == sentence_ids[last])
        is_valid &= offsets[last + 1] - offsets[first] <= _MAX_COMPOUND_LENGTH
        first = first[is_valid]
        compounds = pc.binary_join_element_wise(
            compounds.filter(is_valid), words.take(last[is_valid]), ""
        )
        yield compounds, first


def _extract_words_and_compounds(
    texts: pa.Array,
) -> tuple[pa.Array, int, np.ndarray, np.ndarray]:
    """Return the vocabulary (unigrams, then compounds), the unigram count, each occurrence's id, and the text bounds."""
    vocabulary, word_ids, sentence_ids, bounds = _tokenize([texts])
    compound_chunks, compound_starts = zip(
        *_iter_compounds(vocabulary.take(word_ids), sentence_ids)
    )
    compounds = pc.dictionary_encode(pa.concat_arrays(compound_chunks))
    positions = np.concatenate([np.arange(len(word_ids)), *compound_starts])
    order = np.argsort(positions, kind="stable")
    combined_ids = np.append(word_ids, len(vocabulary) + compounds.indices.to_numpy())[
        order
    ]
    combined_vocabulary = pa.concat_arrays([vocabulary, compounds.dictionary])
    return (
        combined_vocabulary,
        len(vocabulary),
        combined_ids,
        np.searchsorted(positions[order], bounds),
    )


def _find_indicative_words(
    vocabulary: pa.Array,
    n_unigrams: int,
    word_ids: np.ndarray,
    bounds: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Return a mask of the word occurrences that explain the labels of toxic texts.

    A feature's evidence is its toxic document frequency divided by one plus its clean document frequency.
    A word takes the evidence of its best feature, so that inflections of an insult support one another;
    a word that appears in clean texts uses only its whole-word feature. A word is indicative if its
    evidence exceeds both the chance threshold and half the maximum evidence in one of its texts. Texts
    with no indicative word are then recounted separately to find rarer insults.

    Vocabulary entries from ``n_unigrams`` onward are compounds. A compound has only its whole-word feature,
    must exceed a separate chance threshold, and is selected only from texts with no indicative unigram.
    """
    feature_ids, feature_bounds = _extract_word_features(vocabulary[:n_unigrams])
    compound_offset = feature_ids.max(initial=0) + 1
    compound_ids = np.arange(len(vocabulary) - n_unigrams)
    is_unigram = word_ids < n_unigrams
    feature_ids, feature_bounds = np.append(
        feature_ids, compound_offset + compound_ids
    ), np.append(feature_bounds, len(feature_ids) + 1 + compound_ids)
    features_by_word = to_list_array(feature_bounds, feature_ids)
    whole_word_features = feature_ids[feature_bounds[:-1]]
    features_by_text = [
        pc.unique(features_by_word.take(ids).flatten()).to_numpy()
        for ids in np.split(word_ids, bounds[1:-1])
    ]
    lengths = np.diff(bounds)

    def count_texts_per_feature(text_mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(feature_ids.max(initial=0) + 1, np.int32)
        for text_id in np.flatnonzero(text_mask):
            counts[features_by_text[text_id]] += 1
        return counts

    clean_counts = count_texts_per_feature(~is_toxic)
    is_indicative = np.zeros(len(vocabulary), bool)
    is_unexplained = is_toxic
    for _ in range(_ATTRIBUTION_ROUNDS):
        toxic_counts = count_texts_per_feature(is_unexplained)
        feature_evidence = (toxic_counts / (clean_counts + 1)).astype(np.float32)
        evidence = np.where(
            clean_counts[whole_word_features],
            feature_evidence[whole_word_features],
            _segment_max(feature_evidence[feature_ids], feature_bounds, 0),
        )[word_ids]
        toxic_rate = (lengths[is_unexplained].sum() + 1) / (
            lengths[is_unexplained | ~is_toxic].sum() + 2
        )
        chance_threshold, compound_threshold = (
            _max_spurious_support(support, toxic_rate)
            for support in np.split(toxic_counts + clean_counts, [compound_offset])
        )
        evidence[~is_unigram & (evidence <= compound_threshold)] = 0
        if not is_indicative.any():
            # Fall back to the top words when there are too few labels for any to exceed the chance threshold.
            chance_threshold = min(chance_threshold, 0.7 * evidence.max(initial=0))
        text_thresholds = np.where(
            is_unexplained,
            np.maximum(_segment_max(evidence, bounds, 0) / 2, chance_threshold),
            np.inf,
        )
        above_threshold = evidence > np.repeat(text_thresholds, lengths)
        is_indicative[
            word_ids[
                above_threshold
                & (
                    is_unigram
                    | ~np.repeat(
                        _segment_max(above_threshold & is_unigram, bounds, False),
                        lengths,
                    )
                )
            ]
        ] = True
        is_unexplained = is_toxic & ~_segment_max(
            is_indicative[word_ids], bounds, False
        )
    return is_indicative[word_ids] & np.repeat(is_toxic, lengths)


def _max_spurious_support(holders: np.ndarray, toxic_rate: float) -> int:
    """Return the highest document frequency in ``holders`` at which a feature may occur only in toxic texts by chance."""
    histogram = np.bincount(holders)
    return np.flatnonzero(
        histogram * toxic_rate ** np.arange(len(histogram)) >= _MAX_SPURIOUS_FEATURES
    ).max(initial=0)


def _extract_word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's feature ids (the whole word, then its character 4-grams) and the per-word bounds."""
    code_points, word_bounds = to_code_points(
        pc.binary_join_element_wise("", vocabulary, "", " ")
    )
    ngram_counts = np.maximum(np.diff(word_bounds) - 3, 0)
    word_ids, positions = members(ngram_counts)
    ngram_hashes = np.zeros(len(word_ids), np.uint64)
    for step in range(4):
        ngram_hashes = mix64(
            ngram_hashes + code_points[word_bounds[word_ids] + positions + step]
        )
    ngram_ids = len(vocabulary) + pc.dictionary_encode(ngram_hashes).indices.to_numpy()
    return np.insert(
        ngram_ids, sizes_to_bounds(ngram_counts)[:-1], np.arange(len(vocabulary))
    ), sizes_to_bounds(ngram_counts + 1)


def _segment_max(
    values: np.ndarray, bounds: np.ndarray, fill_value: float
) -> np.ndarray:
    """Return the maximum of each segment defined by ``bounds``, or ``fill_value`` for empty segments."""
    maxima = np.full(len(bounds) - 1, fill_value, values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    maxima[non_empty] = np.maximum.reduceat(values, bounds[non_empty])
    return maxima


def _log_odds(
    kernel: SubsequenceKernel, weights: np.ndarray, bias: float, batch: pa.RecordBatch
) -> np.ndarray:
    if not weights.any():
        return np.full(len(batch), _LOG_ODDS_PER_MARGIN * bias)

    def compute_margins(
        terms: pa.Array, score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        margins = [np.zeros(0, np.float32)]
        for chunk in slice_batches([pa.record_batch({"text": terms})]):
            windows, window_bounds = kernel.windows(chunk["text"])
            margins.append(
                _segment_max(score_fn(windows, weights), window_bounds, 0) + bias
            )
        return np.concatenate(margins)

    vocabulary, word_ids, sentence_ids, bounds = _tokenize(
        [chunk["text"] for chunk in slice_batches([batch])]
    )
    text_margins = np.maximum(
        _segment_max(
            compute_margins(vocabulary, kernel.weigh)[word_ids], bounds, _MIN_MARGIN
        ),
        _MIN_MARGIN,
    )
    for start in range(0, len(word_ids), _WORDS_JOINED_AT_ONCE):
        block = slice(start, start + _WORDS_JOINED_AT_ONCE + _MAX_COMPOUND_LENGTH)
        compound_chunks, compound_starts = zip(
            *_iter_compounds(vocabulary.take(word_ids[block]), sentence_ids[block])
        )
        compounds = pc.dictionary_encode(pa.concat_arrays(compound_chunks))
        compound_ids = compounds.indices.to_numpy()
        text_ids = (
            np.searchsorted(bounds, start + np.concatenate(compound_starts), "right")
            - 1
        )
        # Only a text's maximum margin matters, so skip exact scoring of compounds whose upper bound is below the current best.
        is_candidate = (
            compute_margins(compounds.dictionary, kernel.ceilings) - _COMPOUND_PENALTY
        )[compound_ids] >= text_margins[text_ids]
        candidate_ids, inverse = np.unique(
            compound_ids[is_candidate], return_inverse=True
        )
        exact_margins = (
            compute_margins(compounds.dictionary.take(candidate_ids), kernel.weigh)
            - _COMPOUND_PENALTY
        )
        np.maximum.at(text_margins, text_ids[is_candidate], exact_margins[inverse])
    return _LOG_ODDS_PER_MARGIN * text_margins.astype(np.float64)
