"""Frequency tables of categorical and calendar features. Strings are always matched exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.cleaning import clean_timestamped_transactions
from riskloom.operators.reshape import unpivot_categorical
from riskloom.schema import AMOUNT_COL, CUSTOMER_ID_COL, FRAUD_COL, TIME_COL
from riskloom.sources.workspace import checkpoint

# Features whose most frequent values are shown in a data profile.
HEADLINE_FEATURES = ("ProductCategory", "ChannelId", "ProviderId")


def with_feature_totals(counts: DataFrame, *aggregates: Column) -> DataFrame:
    """Join per-``feature`` aggregates onto each row.

    A window would shuffle all categories of a feature into one partition, so the totals (one row
    per feature) are broadcast instead.
    """
    counts = checkpoint(counts)
    return counts.join(
        F.broadcast(counts.groupBy("feature").agg(*aggregates)), "feature"
    )


def value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value of each feature."""
    values = unpivot_categorical(df, features).filter("category IS NOT NULL")
    return values.groupBy("feature", "category").agg(F.expr("count(*) AS row_count"))


def value_shares(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with each value's share of its feature's non-null rows."""
    counts = with_feature_totals(
        value_counts(df, features), F.expr("sum(row_count) AS total")
    )
    return counts.selectExpr(
        "feature", "category", "row_count", "row_count / total AS share"
    )


def top_k_values(
    df: DataFrame, features: Sequence[str] = HEADLINE_FEATURES, k: int = 10
) -> DataFrame:
    """Return the k most frequent values of each feature, breaking ties in ascending string order."""
    # Spark applies the limit before and after the shuffle, so each map task sends at most k rows per feature.
    rank = F.row_number().over(
        Window.partitionBy("feature").orderBy(F.desc("row_count"), "category")
    )
    ranked = value_counts(df, features).select(
        "feature", rank.alias("place"), "category", "row_count"
    )
    return ranked.filter(f"place <= {k}")


def fraud_rates(transactions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each value's fraud rate and its lift over the base rate, using only rows labelled 0 or 1."""
    labelled = unpivot_categorical(
        transactions.filter(f"{FRAUD_COL} IN (0, 1)"), features, keep=[FRAUD_COL]
    )
    counts = labelled.groupBy("feature", "category").agg(
        F.expr("count(*) AS judged_rows"),
        F.expr(f"count_if({FRAUD_COL} = 1) AS fraud_rows"),
    )
    return (
        with_feature_totals(
            counts, F.expr("sum(fraud_rows) / sum(judged_rows) AS base_rate")
        )
        .filter("category IS NOT NULL")
        .selectExpr(
            *counts.columns,
            "fraud_rows / judged_rows AS fraud_rate",
            "try_divide(fraud_rows / judged_rows, base_rate) AS lift",
        )
    )


def calendar_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate rows, distinct customers, frauds and absolute amounts by hour, day of the month, month and year.

    One scan produces two small tables: additive metrics per clock hour, and bitmasks of the active
    hours, days and months per customer and year. Distinct counts are derived from the bitmasks.
    """
    cyclic_units = ("hour", "day", "month")
    with_date_parts = clean_timestamped_transactions(transactions).selectExpr(
        CUSTOMER_ID_COL,
        AMOUNT_COL,
        FRAUD_COL,
        *(f"{unit}({TIME_COL}) AS {unit}" for unit in (*cyclic_units, "year")),
    )
    totals = with_date_parts.groupingSets(
        [(CUSTOMER_ID_COL, "year"), (*cyclic_units, "year")],
        CUSTOMER_ID_COL,
        *cyclic_units,
        "year",
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({FRAUD_COL} = 1) AS fraud_rows"),
        F.expr(f"sum(abs({AMOUNT_COL})) AS monetary"),
        *(F.expr(f"bit_or(shiftleft(1L, {unit})) AS {unit}s") for unit in cyclic_units),
    )
    totals = checkpoint(totals)
    metric_cols = ["row_count", "fraud_rows", "monetary"]
    additive_metrics = totals.filter("hour IS NOT NULL").unpivot(
        metric_cols, [*cyclic_units, "year"], "unit", "unit_value"
    )
    customer_years = totals.filter(f"{CUSTOMER_ID_COL} IS NOT NULL")
    yearly_activity = customer_years.selectExpr("'year' AS unit", "year AS unit_value")
    cyclic_activity = (
        customer_years.groupBy(CUSTOMER_ID_COL)
        .agg(*(F.expr(f"bit_or({unit}s) AS {unit}") for unit in cyclic_units))
        .unpivot([], list(cyclic_units), "unit", "bits")
        .selectExpr("*", "explode(sequence(0, 31)) AS unit_value")
        .filter("getbit(bits, unit_value) = 1")
        .drop("bits")
    )
    active_customers = yearly_activity.union(cyclic_activity).selectExpr(
        "*", "1 AS customers"
    )
    sums = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("row_count", "customers", *metric_cols[1:])
    )
    return (
        additive_metrics.unionByName(active_customers, allowMissingColumns=True)
        .groupBy("unit", "unit_value")
        .agg(*sums)
    )
