"""Test that scores are unchanged by skipping norms for word concatenations that cannot score highest."""

import numpy as np
import pyarrow as pa

from riskloom.llm import toxicity
from riskloom.llm.subsequence_kernel import ALPHABET_SIZE, SubsequenceKernel
from tests.llm.test_classifiers import INSULTS, generate_sentences


def test_upper_bounds_are_never_below_exact_dot_products():
    # Synthetic words; those made of a single repeated letter have the largest norms.
    words = pa.array(
        [
            "",
            "abcdefghijklmnop",
            *("a" * n for n in range(1, 30)),
            *generate_sentences(200, 0).split(),
        ]
    )
    kernel = SubsequenceKernel(words, decay=0.6)
    windows, _ = kernel.windows(words)
    for mean in (-1, 0, 1):
        weights = (
            np.random.default_rng(0)
            .normal(mean, 1, ALPHABET_SIZE**3)
            .astype(np.float32)
        )
        assert (
            kernel.ceilings(windows, weights) >= kernel.weigh(windows, weights)
        ).all()


def test_pruning_skips_most_norms_and_matches_exhaustive_scores(monkeypatch):
    # The insults and their obfuscated variants are synthetic test data.
    toxic = [
        f"{generate_sentences(3, seed)} De {INSULTS[seed % 3]} lo."
        for seed in range(60)
    ]
    clean = [generate_sentences(6, seed) for seed in range(100, 260)]
    labelled = toxicity.label_sentences(pa.array(toxic + clean), np.arange(220) < 60)
    model = toxicity._train(*labelled, 512, 0.6, 10.0, np.random.default_rng(0))
    texts = [
        "",
        "blo ckh ead",
        "",
        *(generate_sentences(40, seed) for seed in range(300, 330)),
        "ba ni nco mp oop ri",
        "?",
    ]
    norm_counts = []
    original_norms = model.kernel._norms
    monkeypatch.setattr(
        model.kernel,
        "_norms",
        lambda symbols: norm_counts.append(symbols.shape[1]) or original_norms(symbols),
    )
    monkeypatch.setattr(toxicity, "_WORDS_JOINED_AT_ONCE", 3000)

    def score_and_count_norms():
        norm_counts.clear()
        batch = pa.record_batch({"text": texts})
        return toxicity._log_odds(model.kernel, model.weights, model.bias, batch), sum(
            norm_counts
        )

    pruned_scores, pruned_norm_count = score_and_count_norms()
    monkeypatch.setattr(
        model.kernel,
        "ceilings",
        lambda windows, _: np.full(len(windows), np.inf),
        raising=False,
    )
    exhaustive_scores, exhaustive_norm_count = score_and_count_norms()
    np.testing.assert_allclose(pruned_scores, exhaustive_scores, atol=1e-5)
    assert pruned_scores[1] > 0 and pruned_norm_count < exhaustive_norm_count / 2
