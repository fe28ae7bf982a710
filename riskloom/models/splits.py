"""Stratified folds and train/test splits that depend only on ids and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import RangePartitionedRows
from riskloom.schema import CUSTOMER_ID_COL

FOLDS = 5


def add_folds(
    customers: DataFrame, label_col: str, num_folds: int = FOLDS, seed: int = 42
) -> DataFrame:
    """Append a stratified ``fold``, null if unlabelled. Fold sizes per label differ by at most one.

    Within each label, customers are sorted by a hash of their id and split into contiguous ranges,
    so adding customers rarely moves existing ones to another fold.
    """
    hashed = customers.selectExpr(
        "*",
        f"coalesce({label_col}, -1) AS stratum",
        f"xxhash64({CUSTOMER_ID_COL}, {seed}) AS lot",
        "1 AS n",
    )
    ranked = RangePartitionedRows(
        hashed, ["stratum"], ["lot", CUSTOMER_ID_COL]
    ).running_totals("n")
    return ranked.select(
        *customers.columns,
        F.expr(
            f"if({label_col} IS NULL, NULL, int({num_folds} * n_before DIV n_total)) AS fold"
        ),
    )


def add_split(customers: DataFrame, label_col: str, seed: int = 42) -> DataFrame:
    """Append ``split``: ``test`` for 20% of each label, ``train`` for the rest, ``unlabelled`` for null labels."""
    split = F.expr(
        "CASE WHEN fold IS NULL THEN 'unlabelled' WHEN fold = 0 THEN 'test' ELSE 'train' END"
    )
    return (
        add_folds(customers, label_col, FOLDS, seed)
        .withColumn("split", split)
        .drop("fold")
    )
