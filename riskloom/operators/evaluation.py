"""Exact binary classification metrics for scores against labels of 1 (bad) and 0 (good).

Equal scores are pre-aggregated and metrics are derived from distributed running counts, which
avoids pairwise comparisons between customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.evidence import class_counts
from riskloom.operators.ranking import RangePartitionedRows
from riskloom.operators.reshape import create_names_df, unpivot_numeric

# Clip probabilities so that log loss stays finite for an incorrect prediction of exactly 0 or 1.
_PROBABILITY_EPSILON = 1e-15


def _running_counts(
    df: DataFrame, score_cols: Sequence[str], label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    values = unpivot_numeric(
        df.filter(f"{label_col} IN (0, 1)"), score_cols, keep=[label_col, *by]
    ).filter("value IS NOT NULL")
    counts = values.groupBy("feature", *by, "value").agg(*class_counts(label_col))
    return RangePartitionedRows(counts, ["feature", *by], ["value"]).running_totals(
        "bads", "goods"
    )


def _discrimination_aggregates() -> list[Column]:
    cdf_difference = "try_divide(bads_before + bads, bads_total) - try_divide(goods_before + goods, goods_total)"
    auc = "try_divide(sum(bads * (goods_before + goods / 2)), double(sum(bads)) * sum(goods))"
    return [
        F.expr("coalesce(sum(bads), 0) AS bads"),
        F.expr("coalesce(sum(goods), 0) AS goods"),
        F.expr(f"{auc} AS auc"),
        F.expr(f"2 * {auc} - 1 AS gini"),
        F.expr(f"max(abs({cdf_difference})) AS ks"),
    ]


def discrimination_metrics(
    df: DataFrame, score_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute ROC AUC, Gini and the Kolmogorov-Smirnov statistic for each score. Higher scores mean higher risk.

    Tied pairs count as 0.5. All three metrics are null unless both classes have a non-null score.
    """
    score_names = create_names_df(df.sparkSession, "feature", score_cols)
    counts = _running_counts(df, score_cols, label_col).unionByName(
        score_names, allowMissingColumns=True
    )
    return counts.groupBy("feature").agg(*_discrimination_aggregates())


def probability_metrics(
    df: DataFrame,
    probability_cols: Sequence[str],
    label_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``discrimination_metrics``, mean probability and log loss per probability column and group."""
    neg_log_template = f"-ln(greatest({{}}, {_PROBABILITY_EPSILON}D))"
    loss = f"bads * {neg_log_template.format('value')} + goods * {neg_log_template.format('1 - value')}"
    return (
        _running_counts(df, probability_cols, label_col, by)
        .groupBy(F.col("feature").alias("score"), *by)
        .agg(
            *_discrimination_aggregates(),
            F.expr(
                "sum((bads + goods) * value) / sum(bads + goods) AS mean_probability"
            ),
            F.expr(f"sum({loss}) / sum(bads + goods) AS log_loss"),
        )
    )


def cutoff_errors(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Compute the confusion matrix with each distinct score as ``cutoff``. Scores at or above it are declined."""
    return _running_counts(df, [score_col], label_col).selectExpr(
        f"CAST(value AS {dict(df.dtypes)[score_col]}) AS cutoff",
        "bads_total - bads_before AS bads_declined",
        "goods_total - goods_before AS goods_declined",
        "bads_before AS bads_approved",
        "goods_before AS goods_approved",
        "(bads_before + goods_before) / (bads_total + goods_total) AS approval_rate",
        "try_divide(bads_before, bads_before + goods_before) AS approved_bad_rate",
    )


def calibration_table(
    df: DataFrame, probability_col: str, label_col: str, num_bands: int = 10
) -> DataFrame:
    """Compare predicted and observed bad rates in roughly equal-frequency bands. Equal probabilities share a band.

    ``z_score`` is observed minus expected bads in standard errors, assuming customers are independent.
    """
    n = "(bads + goods)"
    band_expr = f"int({num_bands} * (bads_before + goods_before) DIV (bads_total + goods_total)) AS band"
    return (
        _running_counts(df, [probability_col], label_col)
        .groupBy(F.expr(band_expr))
        .agg(
            F.expr("min(value) AS min_probability"),
            F.expr("max(value) AS max_probability"),
            F.expr(f"sum({n}) AS customers"),
            F.expr(f"sum({n} * value) / sum({n}) AS predicted_bad_rate"),
            F.expr(f"sum(bads) / sum({n}) AS observed_bad_rate"),
            F.expr(
                f"try_divide(sum(bads - {n} * value), sqrt(sum({n} * value * (1 - value)))) AS z_score"
            ),
        )
    )


def precision_and_recall(
    df: DataFrame, score_col: str, label_col: str, thresholds: Sequence[float]
) -> DataFrame:
    """Compute precision and recall at each threshold, flagging rows that score at or above it."""
    predicted_positives = f"count_if({score_col} >= threshold)"
    true_positives = f"count_if({score_col} >= threshold AND {label_col} = 1)"
    return (
        df.filter(f"{label_col} IN (0, 1)")
        .select(
            score_col,
            label_col,
            F.explode(F.lit([float(t) for t in thresholds])).alias("threshold"),
        )
        .groupBy("threshold")
        .agg(
            F.expr(f"{predicted_positives} AS flagged"),
            F.expr(f"try_divide({true_positives}, {predicted_positives}) AS precision"),
            F.expr(
                f"try_divide({true_positives}, count_if({label_col} = 1)) AS recall"
            ),
        )
    )
