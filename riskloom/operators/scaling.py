"""Scale RFM values for clustering: log-transform the long-tailed features, then standardize to z-scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import population_deviation_sql, z_score_sql
from riskloom.operators.joins import Lookup
from riskloom.schema import RFM_COLUMNS, require_columns

SCALED_COLUMNS = ("z_recency", "z_frequency", "z_monetary")

# Clustering requires a finite Recency and finite, non-negative Frequency and Monetary.
VALID_RFM_CONDITION = """coalesce(abs(Recency) < double('inf')
    AND Frequency >= 0 AND Frequency < double('inf')
    AND Monetary >= 0 AND Monetary < double('inf'), false)"""

_FEATURE_EXPRS = ("double(Recency)", "log1p(Frequency)", "log1p(Monetary)")


def add_log_features(rfm_df: DataFrame) -> DataFrame:
    """Append ``ln(1 + x)`` of Frequency and Monetary; both are null for rows with invalid RFM values."""
    return rfm_df.selectExpr(
        "*",
        *(
            f"if({VALID_RFM_CONDITION}, log1p({name}), NULL) AS Log{name}"
            for name in RFM_COLUMNS[1:]
        ),
    )


def _with_scaled_columns(rfm_df: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    # Use a generator so the scaled columns are computed once even if a caller filters on a label. Predicate
    # pushdown would otherwise inline them in every distance, generating a method too large for the JIT.
    fields_sql = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(feature_exprs, SCALED_COLUMNS)
    )
    return rfm_df.drop(*SCALED_COLUMNS).selectExpr(
        "*",
        f"inline_outer(if({VALID_RFM_CONDITION}, array(struct({fields_sql})), NULL))",
    )


def _mean_std_aggregates() -> list[Column]:
    return [
        F.expr(
            f"array({', '.join(f'coalesce(avg({name}), 0D)' for name in SCALED_COLUMNS)}) AS means"
        ),
        F.expr(
            f"array({', '.join(map(population_deviation_sql, SCALED_COLUMNS))}) AS deviations"
        ),
    ]


@dataclass(frozen=True)
class RfmScaler:
    """Standard scaler holding each feature's mean and population standard deviation over valid RFM rows."""

    means: list[float]
    deviations: list[float]
    usable: int
    unusable: int

    @classmethod
    def fit(cls, rfm_df: DataFrame) -> RfmScaler:
        require_columns(rfm_df, RFM_COLUMNS)
        count_exprs = (
            F.expr(f"count({SCALED_COLUMNS[0]}) AS usable"),
            F.expr(f"count(*) - count({SCALED_COLUMNS[0]}) AS unusable"),
        )
        (stats,) = (
            _with_scaled_columns(rfm_df, _FEATURE_EXPRS)
            .agg(*_mean_std_aggregates(), *count_exprs)
            .collect()
        )
        return cls(**stats.asDict())

    def apply(self, rfm_df: DataFrame) -> DataFrame:
        """Append ``SCALED_COLUMNS``: 0 for a constant feature, null for rows with invalid RFM values."""
        feature_stats = zip(_FEATURE_EXPRS, self.means, self.deviations)
        return _with_scaled_columns(
            rfm_df,
            [
                z_score_sql(expr, f"{mean!r}D", f"{stddev!r}D")
                for expr, mean, stddev in feature_stats
            ],
        )


def scale_per_group(rfm_df: DataFrame, group_col: str) -> DataFrame:
    """Append ``SCALED_COLUMNS`` standardized per group, dropping rows with invalid RFM values or a null group."""
    require_columns(rfm_df, [group_col, *RFM_COLUMNS])
    valid_df = rfm_df.filter(f"{VALID_RFM_CONDITION} AND `{group_col}` IS NOT NULL")
    stats_lookup = Lookup(
        _with_scaled_columns(valid_df, _FEATURE_EXPRS)
        .groupBy(group_col)
        .agg(*_mean_std_aggregates()),
        [group_col],
    )
    scaled_exprs = [
        z_score_sql(expr, f"means[{i}]", f"deviations[{i}]")
        for i, expr in enumerate(_FEATURE_EXPRS)
    ]
    return _with_scaled_columns(stats_lookup.join(valid_df), scaled_exprs).drop(
        "means", "deviations"
    )
