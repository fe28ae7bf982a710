"""Significance of each input of a ridge logistic regression, controlling for the other inputs.

The full model and all drop-one-feature models are fitted together by Newton's method. Each pass over the
data aggregates the loss, gradient and Hessian of every model, so only a few passes are needed in total.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.operators.evidence import class_counts
from riskloom.operators.reshape import create_small_df
from riskloom.sources.workspace import checkpoint

_RESULT_SCHEMA = "feature string, customers long, coefficient double, std_error double, z_value double, loss_increase double"
_MAX_PASSES = 100
# A fit has converged once the predicted loss reduction of a Newton step is below this value.
_TOLERANCE = 1e-8


def input_significance(
    df: DataFrame, inputs: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return significance statistics for the intercept and each of ``inputs``, which maps names to columns.

    The result is empty unless both labels occur. The loss is the summed log loss plus half the sum of
    squared coefficients, excluding the intercept. ``std_error`` comes from the inverse Hessian at the
    minimum, and ``loss_increase`` is the increase in minimum loss when the input is dropped.
    """
    pattern_counts = checkpoint(
        df.groupBy(*inputs.values()).agg(*class_counts(label_col))
    )
    bads, goods = pattern_counts.groupBy().sum("bads", "goods").first()
    if not (bads and goods):
        return create_small_df(df.sparkSession, [], _RESULT_SCHEMA)

    # Model 0 uses all inputs; model i drops input i.
    free_mask = ~np.eye(len(inputs) + 1, dtype=bool)
    free_mask[0, 0] = True
    best_coefs = np.zeros(free_mask.shape)
    steps = np.zeros(free_mask.shape)
    min_losses = np.full(len(free_mask), np.inf)
    best_coefs[:, 0] = np.log(bads / goods)
    for _ in range(_MAX_PASSES):
        losses, gradients, hessians = _penalized_losses(
            pattern_counts, best_coefs + steps
        )
        improved = losses <= min_losses * (1 + 1e-12)
        best_coefs[improved], min_losses[improved] = (best_coefs + steps)[
            improved
        ], losses[improved]
        steps /= 2
        for model in np.flatnonzero(improved):
            is_free = free_mask[model]
            steps[model, is_free] = -np.linalg.solve(
                hessians[model][np.ix_(is_free, is_free)], gradients[model, is_free]
            )
        if improved.all() and -(steps * gradients).sum() < _TOLERANCE:
            break
    else:
        raise ArithmeticError(
            f"the regression has not converged after {_MAX_PASSES} passes"
        )

    std_errors = np.sqrt(np.diag(np.linalg.inv(hessians[0])))
    loss_increases = [None, *np.maximum(min_losses[1:] - min_losses[0], 0).tolist()]
    stats = zip(
        ["intercept", *inputs],
        best_coefs[0].tolist(),
        std_errors.tolist(),
        loss_increases,
    )
    rows = [
        (name, bads + goods, coef, std_error, coef / std_error, increase)
        for name, coef, std_error, increase in stats
    ]
    return create_small_df(df.sparkSession, rows, _RESULT_SCHEMA)


def _penalized_losses(
    pattern_counts: DataFrame, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the penalized loss, gradient and Hessian for each row of coefficients."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *values, bads, goods = (column.to_numpy() for column in batch.columns)
            design = np.column_stack([np.ones(len(batch)), *values])
            log_odds = coefficients @ design.T
            loss_if_good = np.logaddexp(0, log_odds)
            probabilities, counts = np.exp(log_odds - loss_if_good), bads + goods
            hessians = [
                (design.T * variance) @ design
                for variance in counts * probabilities * (1 - probabilities)
            ]
            partials = (
                loss_if_good @ counts - log_odds @ bads,
                (counts * probabilities - bads) @ design,
                np.array(hessians),
            )
            sums = np.concatenate([partial.ravel() for partial in partials])
            yield pa.record_batch({"entry": np.arange(len(sums)), "part": sums})

    totals = (
        pattern_counts.mapInArrow(compute_partial_sums, "entry long, part double")
        .groupBy("entry")
        .sum("part")
        .collect()
    )
    num_models, num_coefs = coefficients.shape
    flat_totals = np.array([total for _, total in sorted(totals)])
    losses, gradients, hessians = np.split(
        flat_totals, [num_models, num_models * (num_coefs + 1)]
    )
    penalty_mask = np.arange(num_coefs) > 0
    return (
        losses + (coefficients**2) @ penalty_mask / 2,
        gradients.reshape(num_models, num_coefs) + coefficients * penalty_mask,
        hessians.reshape(num_models, num_coefs, num_coefs) + np.diag(penalty_mask),
    )
