"""Join credit review labels, evaluate the proxy label against them and track label transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.schema import CUSTOMER_ID_COL

LABEL_COL = "risk_label"

# Keyed by (proxy label, reviewed label).
_CONFUSION_OUTCOMES = {
    (1, 1): "true_positive",
    (1, 0): "false_positive",
    (0, 1): "false_negative",
    (0, 0): "true_negative",
}


def join_labels(
    customers_df: DataFrame, labels_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each customer's ``risk_label`` if it is 1 (bad) or 0 (good); open reviews count as unlabelled."""
    return customers_df.join(
        labels_df.filter(f"{LABEL_COL} IN (0, 1)").select(CUSTOMER_ID_COL, LABEL_COL),
        CUSTOMER_ID_COL,
        how,
    )


def proxy_confusion_matrix(labelled_df: DataFrame) -> DataFrame:
    """Return customer count, share and total Monetary for each ``is_high_risk`` vs. ``risk_label`` outcome."""
    grouped = labelled_df.filter("is_high_risk IS NOT NULL").groupBy(
        "is_high_risk", LABEL_COL
    )
    counts_df = grouped.agg(
        F.expr("count(*) AS customers"), F.expr("sum(Monetary) AS monetary")
    )
    sum_template = (
        "coalesce(sum({}) FILTER (WHERE is_high_risk = {} AND "
        + LABEL_COL
        + " = {}), 0)"
    )
    outcomes_sql = ", ".join(
        f"""struct('{outcome}' AS outcome,
            {sum_template.format("customers", *label_pair)} AS customers,
            try_divide({sum_template.format("customers", *label_pair)}, sum(customers)) AS share,
            {sum_template.format("monetary", *label_pair)} AS monetary)"""
        for label_pair, outcome in _CONFUSION_OUTCOMES.items()
    )
    return counts_df.selectExpr(f"array({outcomes_sql}) AS outcomes").select(
        F.inline("outcomes")
    )


def count_label_transitions(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Count currently labelled customers by previous label (high, low or new) and current label."""
    label_sql = "if(is_high_risk = 1, 'high', 'low')"
    from_df = previous_df.filter("is_high_risk IS NOT NULL").selectExpr(
        CUSTOMER_ID_COL, f"{label_sql} AS from_label"
    )
    to_df = current_df.filter("is_high_risk IS NOT NULL").selectExpr(
        CUSTOMER_ID_COL, f"{label_sql} AS to_label"
    )
    return (
        to_df.join(from_df, CUSTOMER_ID_COL, "left")
        .fillna("new", ["from_label"])
        .groupBy("from_label", "to_label")
        .agg(F.expr("count(*) AS customers"))
        .selectExpr(
            "*", "customers / sum(customers) OVER (PARTITION BY from_label) AS share"
        )
    )
