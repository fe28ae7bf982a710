"""Rank-based scores for identifying high-risk clusters, business segments and customers.

Both scores subtract the ascending ranks of Frequency and Monetary from a rank of Recency:

- ``risk_score``, the standard rule, ranks mean Recency in descending order;
- ``disengagement_score`` ranks it in ascending order, so longer inactivity scores higher.

They select the same group when one is worst on all three metrics, and may differ otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.customers import round_monetary
from riskloom.operators.joins import Lookup
from riskloom.operators.ranking import average_ranks
from riskloom.operators.reshape import unpivot_numeric, unstack
from riskloom.schema import CUSTOMER_ID_COL, RFM_COLUMNS
from riskloom.sources.workspace import checkpoint

MEAN_COLUMNS = ("mean_recency", "mean_frequency", "mean_monetary")
RANK_COLUMNS = ("recency_rank", "frequency_rank", "monetary_rank")
_RISK_SCORE_SQL = "{recency} - frequency_rank - monetary_rank"


class RiskRule(str, Enum):
    """The scoring rule used to select the high-risk cluster."""

    STANDARD = "standard"
    DISENGAGEMENT = "disengagement"

    @property
    def flag(self) -> str:
        """Name of the ``score_clusters`` column that flags the cluster selected by this rule."""
        return "is_high_risk" if self is RiskRule.STANDARD else "is_most_disengaged"


def _aggregate_rfm_means(customers_df: DataFrame, *group_cols: str) -> DataFrame:
    mean_exprs = (
        F.expr(f"avg({name}) AS {mean_col}")
        for name, mean_col in zip(RFM_COLUMNS, MEAN_COLUMNS)
    )
    return customers_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS customers"), *mean_exprs
    )


def score_clusters(clustered_df: DataFrame, fit_col: str) -> DataFrame:
    """Compute size, raw RFM means, ranks, and each rule's score and flag per ``fit_col`` and ``Cluster``.

    Tied means share the average rank, and score ties are broken by the lowest cluster ID.
    """
    partition_clause = f"PARTITION BY `{fit_col}`"

    def average_rank_sql(mean_col: str, direction: str) -> str:
        over_clause = f"OVER ({partition_clause} ORDER BY {mean_col} {direction})"
        return f"(rank() {over_clause} + count(*) {over_clause}) / 2"

    def is_top_score_sql(score_col: str) -> str:
        return f"bigint(row_number() OVER ({partition_clause} ORDER BY {score_col} DESC, Cluster) = 1)"

    return (
        _aggregate_rfm_means(clustered_df, fit_col, "Cluster")
        .selectExpr(
            "*",
            f"{average_rank_sql('mean_recency', 'DESC')} AS recency_rank",
            f"{average_rank_sql('mean_frequency', 'ASC')} AS frequency_rank",
            f"{average_rank_sql('mean_monetary', 'ASC')} AS monetary_rank",
        )
        .selectExpr(
            "*",
            f"{_RISK_SCORE_SQL.format(recency='recency_rank')} AS risk_score",
            f"{_RISK_SCORE_SQL.format(recency=average_rank_sql('mean_recency', 'ASC'))} AS disengagement_score",
        )
        .selectExpr(
            "*",
            f"{is_top_score_sql('risk_score')} AS {RiskRule.STANDARD.flag}",
            f"{is_top_score_sql('disengagement_score')} AS {RiskRule.DISENGAGEMENT.flag}",
        )
    )


def _rank_columns(
    df: DataFrame, key_col: str, output_names: Mapping[str, str]
) -> DataFrame:
    """Compute ascending average ranks for several columns at any scale. ``key_col`` must be unique."""
    values_df = unpivot_numeric(df, list(output_names), keep=[key_col])
    return unstack(
        Lookup(average_ranks(values_df), ["feature", "value"]).join(values_df),
        [key_col],
        "rank",
        output_names,
    )


def disengagement_scores(rfm_df: DataFrame) -> DataFrame:
    """Score each customer with a non-null Recency using RFM ranks across the whole customer base."""
    customers_df = checkpoint(
        round_monetary(rfm_df)
        .filter("Recency IS NOT NULL")
        .select(CUSTOMER_ID_COL, *RFM_COLUMNS)
    )
    ranks_df = _rank_columns(
        customers_df, CUSTOMER_ID_COL, dict(zip(RFM_COLUMNS, RANK_COLUMNS))
    )
    return ranks_df.selectExpr(
        "*", f"{_RISK_SCORE_SQL.format(recency='recency_rank')} AS disengagement_score"
    )


def score_segments(customers_df: DataFrame, segment_col: str) -> DataFrame:
    """Score each non-null value of ``segment_col`` using the standard rule.

    ``is_top`` flags the highest ``risk_score``; ties are broken by the smallest segment value.
    """
    profile_df = checkpoint(
        _aggregate_rfm_means(
            customers_df.filter(f"Recency IS NOT NULL AND `{segment_col}` IS NOT NULL"),
            segment_col,
        )
    )
    sort_keys_df = profile_df.selectExpr(
        f"`{segment_col}`",
        *(
            f"{sign}round({mean_col}, 6) AS {mean_col}"
            for sign, mean_col in zip("-++", MEAN_COLUMNS)
        ),
    )
    scores_df = _rank_columns(
        sort_keys_df, segment_col, dict(zip(MEAN_COLUMNS, RANK_COLUMNS))
    ).selectExpr(
        f"`{segment_col}`",
        f"{_RISK_SCORE_SQL.format(recency='recency_rank')} AS risk_score",
    )
    top_segment = (
        scores_df.orderBy(F.desc("risk_score"), segment_col)
        .select(segment_col)
        .limit(1)
        .scalar()
    )
    return profile_df.join(scores_df, segment_col).withColumn(
        "is_top", F.col(segment_col) == top_segment
    )
