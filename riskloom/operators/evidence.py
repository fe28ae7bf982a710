"""Weight of evidence (WoE) and information value of features against a label of 1 (bad) or 0 (good).

WoE is the log ratio of a bin's share of bads to its share of goods; positive values mean higher risk.
Counts use additive smoothing of 0.5 so that bins containing only one class have a finite WoE.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.operators.categories import with_feature_totals
from riskloom.operators.joins import Lookup
from riskloom.operators.ranking import RangePartitionedRows
from riskloom.operators.reshape import unpivot_categorical, unpivot_numeric, unstack
from riskloom.schema import CUSTOMER_ID_COL

MISSING_CATEGORY = "(missing)"
MISSING_BIN = -1

_BAD_SHARE = "((bads + 0.5D) / all_bads)"
_GOOD_SHARE = "((goods + 0.5D) / all_goods)"
_WOE = f"ln({_BAD_SHARE} / {_GOOD_SHARE})"
_TOTALS = {"all_bads": "sum(bads + 0.5D)", "all_goods": "sum(goods + 0.5D)"}


def class_counts(label_col: str) -> list[Column]:
    """Return aggregate expressions that count ``bads`` and ``goods``."""
    return [
        F.expr(f"count_if({label_col} = 1) AS bads"),
        F.expr(f"count_if({label_col} = 0) AS goods"),
    ]


def _summed_counts() -> list[Column]:
    return [F.expr("sum(bads) AS bads"), F.expr("sum(goods) AS goods")]


def _add_woe(bins_df: DataFrame) -> DataFrame:
    """Append a ``woe`` column. Assumes a small number of rows per feature."""
    totals = (
        f"{total} OVER (PARTITION BY feature) AS {name}"
        for name, total in _TOTALS.items()
    )
    return bins_df.selectExpr("*", *totals).selectExpr(
        *bins_df.columns, f"{_WOE} AS woe"
    )


def category_counts(
    labelled_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count bads and goods per feature, category and ``by`` group. Nulls map to the ``(missing)`` category."""
    values = unpivot_categorical(labelled_df, features, keep=[label_col, *by]).fillna(
        MISSING_CATEGORY, ["category"]
    )
    return values.groupBy("feature", "category", *by).agg(*class_counts(label_col))


def category_weights(
    labelled_df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Return ``category_counts`` with the ``woe`` of every category, including rare ones."""
    counts = category_counts(labelled_df, features, label_col)
    totals = (F.expr(f"{total} AS {name}") for name, total in _TOTALS.items())
    return with_feature_totals(counts, *totals).selectExpr(
        *counts.columns, f"{_WOE} AS woe"
    )


def bin_counts(
    labelled_df: DataFrame, features: Sequence[str], label_col: str, num_bins: int = 10
) -> DataFrame:
    """Split each feature into quantile bins by exact rank and return each bin's value range and class counts.

    Equal values share a bin, so some bin indices may be unused. Nulls are assigned to bin -1.
    """
    counts = unpivot_numeric(labelled_df, features, keep=[label_col]).groupBy(
        "feature", "value"
    )
    counts = counts.agg(*class_counts(label_col), F.expr("count(value) AS n"))
    return _aggregate_bins(
        RangePartitionedRows(counts, ["feature"], ["value"]).running_totals("n"),
        num_bins,
    )


def bin_counts_outside_folds(
    labelled_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    folds: int,
    num_bins: int = 10,
) -> DataFrame:
    """Compute ``bin_counts`` with each ``fold`` held out in turn. Values are ranked only once."""
    predicates = {
        "bads": f"{label_col} = 1",
        "goods": f"{label_col} = 0",
        "n": "value IS NOT NULL",
    }
    count_exprs = (
        f"count_if(fold != {k} AND {predicate}) AS {name}{k}"
        for k in range(folds)
        for name, predicate in predicates.items()
    )
    counts = (
        unpivot_numeric(labelled_df, features, keep=[label_col, "fold"])
        .groupBy("feature", "value")
        .agg(*map(F.expr, count_exprs))
    )
    running_counts = RangePartitionedRows(
        counts, ["feature"], ["value"]
    ).running_totals(*(f"n{k}" for k in range(folds)))
    stack_args = ", ".join(
        f"{k}, bads{k}, goods{k}, n{k}_before, n{k}_total" for k in range(folds)
    )
    stack_expr = (
        f"stack({folds}, {stack_args}) AS (fold, bads, goods, n_before, n_total)"
    )
    return _aggregate_bins(
        running_counts.selectExpr("feature", "value", stack_expr).filter(
            "bads + goods > 0"
        ),
        num_bins,
        by=["fold"],
    )


def _aggregate_bins(
    running_counts: DataFrame, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    bin_expr = f"int(if(value IS NULL, {MISSING_BIN}, {num_bins} * n_before DIV n_total)) AS bin"
    bounds = F.expr("min(value) AS min_value"), F.expr("max(value) AS max_value")
    return running_counts.groupBy(*by, "feature", F.expr(bin_expr)).agg(
        *bounds, *_summed_counts()
    )


def bin_weights(
    labelled_df: DataFrame, features: Sequence[str], label_col: str, num_bins: int = 10
) -> DataFrame:
    """Return ``bin_counts`` with each bin's ``woe``."""
    return _add_woe(bin_counts(labelled_df, features, label_col, num_bins))


def monotonic_woe(
    bins_df: DataFrame, increasing_features: Collection[str]
) -> DataFrame:
    """Merge adjacent bins until the bad rate strictly increases (for ``increasing_features``) or decreases.

    The merged bins match the least-squares isotonic fit. That fit increases between two bins if and
    only if every run of bins ending at the first has a lower rate than every run starting at the
    second. Window functions can check this over each feature's few bins without iterating.
    """
    window_spec = "PARTITION BY feature, bin < 0 ORDER BY bin"
    signed_counts = bins_df.withColumn(
        "signed",
        F.when(F.col("feature").isin(*increasing_features), 1).otherwise(-1)
        * F.col("bads"),
    )
    cumulative_points = signed_counts.selectExpr(
        "*",
        f"struct(sum(signed) OVER ({window_spec}) AS y, sum(bads + goods) OVER ({window_spec}) AS x) AS finish",
    ).selectExpr(
        "*", "struct(finish.y - signed AS y, finish.x - bads - goods AS x) AS begin"
    )
    run_endpoints = cumulative_points.selectExpr(
        "*",
        f"collect_list(begin) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier",
        f"collect_list(finish) OVER ({window_spec} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later",
    )
    rates_template = (
        "transform({}, corner -> (corner.y - begin.y) / (corner.x - begin.x))"
    )
    split_flags = run_endpoints.selectExpr(
        "*",
        f"array_max({rates_template.format('earlier')}) < array_min({rates_template.format('later')}) AS steps_up",
    )
    merged_bins = (
        split_flags.selectExpr(
            "*", f"if(bin < 0, bin, count_if(steps_up) OVER ({window_spec})) AS merged"
        )
        .groupBy("feature", "merged")
        .agg(
            F.expr("min(bin) AS first_bin"),
            F.expr("max(bin) AS last_bin"),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
            *_summed_counts(),
        )
    )
    return _add_woe(merged_bins.drop("merged"))


def information_values(counts: DataFrame) -> DataFrame:
    """Return each feature's number of bins and information value, ranked from most to least informative."""
    # The totals inside the logarithm cancel because the bad and good shares each sum to 1.
    log_odds = "ln((bads + 0.5D) / (goods + 0.5D))"
    mean_log_odds = f"sum(({{0}} + 0.5D) * {log_odds}) / sum({{0}} + 0.5D)"
    iv_df = counts.groupBy("feature").agg(
        F.expr("count(*) AS bins"),
        F.expr(
            f"greatest(0D, {mean_log_odds.format('bads')} - {mean_log_odds.format('goods')}) AS information_value"
        ),
    )
    feature_rank_window = Window.orderBy(
        F.round("information_value", 9).desc(), "feature"
    )
    return iv_df.withColumn("place", F.row_number().over(feature_rank_window))


def step_function_sql(
    feature: str,
    lower_bounds: Sequence[float],
    levels: Sequence[float],
    null_level: float,
) -> str:
    """Build SQL returning the level of the last bin starting at or below the value. The first bin is unbounded below."""
    when_clauses = " ".join(
        f"WHEN `{feature}` < {bound!r}D THEN {level!r}D"
        for bound, level in zip(lower_bounds[1:], levels)
    )
    return f"CASE WHEN `{feature}` IS NULL THEN {null_level!r}D {when_clauses} ELSE {levels[-1] if levels else 0.0!r}D END"


def _bin_woe(feature: str, bin_rows: Sequence[Row]) -> Column:
    feature_bins = sorted(
        (row for row in bin_rows if row["feature"] == feature),
        key=lambda row: row["bin"],
    )
    missing_woe = next(
        (row["woe"] for row in feature_bins if row["bin"] == MISSING_BIN), 0.0
    )
    value_bins = [row for row in feature_bins if row["bin"] != MISSING_BIN]
    return F.expr(
        step_function_sql(
            feature,
            [row["min_value"] for row in value_bins],
            [row["woe"] for row in value_bins],
            missing_woe,
        )
    )


def encode(
    customers: DataFrame,
    bins_df: DataFrame,
    categories_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Encode each customer's features as ``woe_<feature>`` columns. Values with no WoE default to 0.

    ``bins_df`` has only a few rows per feature, so it is collected and converted to expressions.
    ``categories_df`` can be any size and is joined once for all features.
    """
    bin_rows = bins_df.collect()
    numeric_woe = {f"woe_{name}": _bin_woe(name, bin_rows) for name in numeric_cols}
    values = unpivot_categorical(
        customers.withColumns(numeric_woe),
        categorical_cols,
        keep=[CUSTOMER_ID_COL, *numeric_woe],
    )
    woe_lookup = Lookup(
        categories_df.select("feature", "category", "woe"), ["feature", "category"]
    )
    encoded_df = woe_lookup.join(
        values.fillna(MISSING_CATEGORY, ["category"]), "left"
    ).fillna(0.0, ["woe"])
    return unstack(
        encoded_df,
        [CUSTOMER_ID_COL, *numeric_woe],
        "woe",
        {name: f"woe_{name}" for name in categorical_cols},
    )
