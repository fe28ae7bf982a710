"""Approximate profiling with mergeable sketches, so shuffle size does not grow with the row count."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.cleaning import clean_timestamped_transactions
from riskloom.operators.reshape import unpivot_categorical
from riskloom.schema import CUSTOMER_ID_COL, TIME_COL

# A theta sketch of 2**14 entries is exact up to that many values and within 0.8% (one standard
# error) beyond. Unlike a HyperLogLog estimate, its result depends only on the set of values.
_LOG2_SKETCH_ENTRIES = 14


def approximate_quantiles(
    df: DataFrame,
    column: str,
    by: str,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles overall (scope ``all``) and per non-null value of ``by``, in one scan.

    Each ``value`` occurs in its group and is within ``rank_error * n`` ranks of the exact percentile.
    """
    values = df.select(
        F.col(by).cast("string").alias("category"),
        F.col(column).cast("double").alias("value"),
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        values.filter("value IS NOT NULL AND NOT isnan(value)")
        .selectExpr(
            f"stack(2, 'all', 'all', '{by}', category) AS (scope, category)", "value"
        )
        .filter("category IS NOT NULL")
        .groupBy("scope", "category")
        .agg(
            F.expr("count(*) AS n"),
            F.percentile_approx("value", probabilities, round(1 / rank_error)).alias(
                "value"
            ),
        )
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "value")
    return quantiles.select("scope", "category", "n", F.inline(pairs))


def approximate_active_customers(
    transactions: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Return each active date's row count and approximate distinct customers, daily and over the trailing window."""
    daily_sketches = (
        clean_timestamped_transactions(transactions)
        .filter(f"{CUSTOMER_ID_COL} IS NOT NULL")
        .groupBy(F.expr(f"date({TIME_COL}) AS day"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"theta_sketch_agg({CUSTOMER_ID_COL}, {_LOG2_SKETCH_ENTRIES}) AS sketch"
            ),
        )
    )
    estimate_template = (
        f"theta_sketch_estimate(theta_union_agg({{}}, {_LOG2_SKETCH_ENTRIES}))"
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {trailing_days - 1})) AS age"
        )
        .groupBy(F.expr("date_add(day, age) AS activity_date"))
        .agg(
            F.expr("max(if(age = 0, n, NULL)) AS row_count"),
            F.expr(
                f"{estimate_template.format('if(age = 0, sketch, NULL)')} AS daily_customers"
            ),
            F.expr(f"{estimate_template.format('sketch')} AS trailing_customers"),
        )
        .filter("row_count IS NOT NULL")
    )


def _frequent_candidates(df: DataFrame, feature: str, support: float) -> DataFrame:
    non_null_df = df.select(F.col(feature).alias("value")).filter("value IS NOT NULL")
    candidates = non_null_df.freqItems(["value"], support).selectExpr(
        "explode(value_freqItems) AS value"
    )
    return candidates.select(
        F.lit(feature).alias("feature"), F.col("value").cast("string").alias("category")
    )


def find_heavy_hitters(
    df: DataFrame, features: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a feature's non-null rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per feature, including
    every heavy hitter. A second scan counts only those, so the long tail is never shuffled.
    """
    candidates = reduce(
        DataFrame.union,
        (_frequent_candidates(df, name, min_share / 2) for name in features),
    )
    counts = (
        unpivot_categorical(df, features)
        .filter("category IS NOT NULL")
        .join(
            F.broadcast(candidates.selectExpr("*", "category AS candidate")),
            ["feature", "category"],
            "left",
        )
        .groupBy("feature", F.col("candidate").alias("category"))
        .agg(F.expr("count(*) AS estimated_rows"))
    )
    # Non-candidates are grouped into one null-category row per feature, so the window partitions are small.
    counts_with_totals = counts.selectExpr(
        "*", "sum(estimated_rows) OVER (PARTITION BY feature) AS total_rows"
    )
    return counts_with_totals.filter(
        f"category IS NOT NULL AND estimated_rows / total_rows >= {min_share}D"
    )
