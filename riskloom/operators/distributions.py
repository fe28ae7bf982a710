"""Exact summaries of numeric columns: moments, quartiles, box plots, histograms, correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import (
    nan_as_null,
    population_deviation_sql,
    signed_log,
    varies_sql,
    z_score_sql,
)
from riskloom.operators.joins import Lookup
from riskloom.operators.ranking import RangePartitionedRows
from riskloom.operators.reshape import create_names_df, create_small_df, unpivot_numeric

SUMMARY_COLUMNS = ("n", "mean", "std", "minimum", "q1", "median", "q3", "maximum")
BOX_COLUMNS = (
    "q1",
    "median",
    "q3",
    "lower_fence",
    "upper_fence",
    "lower_whisker",
    "upper_whisker",
    "low_outliers",
    "high_outliers",
)
HISTOGRAM_BINS = 50
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def non_missing_values(df: DataFrame, column: str, by: str | None = None) -> DataFrame:
    """Return ``group`` and ``value`` columns, dropping null groups and null or NaN values."""
    group = F.col(by) if by else F.lit(column)
    values = df.select(
        group.alias("group"), F.col(column).cast("double").alias("value")
    )
    return values.filter(
        "`group` IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)"
    )


def _quantile(p: float) -> Column:
    """Build a quantile aggregate over running counts, interpolating linearly at position p * (n - 1)."""
    position = f"({p}D * (n_total - 1))"
    lower = f"max(if(n_before <= floor({position}), value, NULL))"
    upper = f"max(if(n_before <= ceil({position}), value, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


class Distribution:
    """The exact distribution of a column, overall or per non-null value of ``by``.

    Spark's exact ``percentile`` holds all values of a group in one task. This class scans the input
    once, counts each distinct value, and derives order statistics from distributed running counts.
    Results have one row per group; without ``by`` they have exactly one row, even for empty input.
    """

    def __init__(self, df: DataFrame, column: str, by: str | None = None):
        counts = (
            non_missing_values(df, column, by)
            .groupBy("group", "value")
            .agg(F.expr("count(*) AS n"))
        )
        self._counts = RangePartitionedRows(
            counts.selectExpr("*", "n * value AS mass"), ["group"], ["value"]
        )
        self._by = by

    def statistics(self) -> DataFrame:
        """Return ``SUMMARY_COLUMNS``, ``skewness`` and the box plot fences. ``std`` uses the sample divisor n-1."""
        return self._named(self._statistics(["group"] if self._by else []))

    def box_plot(self) -> DataFrame:
        """Return ``statistics`` with whiskers and counts of the outliers strictly outside the fences."""
        statistics = self._statistics(["group"])
        counts = self._counts.rows.selectExpr("`group`", "value", "n AS copies")
        stat_columns = [
            name for name in statistics.columns if name not in ("group", "n")
        ]
        box_stats = (
            Lookup(statistics, ["group"], few_rows=not self._by)
            .join(counts)
            .groupBy(["group"] if self._by else [])
            .agg(
                F.expr("coalesce(max(n), 0) AS n"),
                *(F.expr(f"max({name}) AS {name}") for name in stat_columns),
                F.expr(
                    "least(min(if(value >= lower_fence, value, NULL)), max(q1)) AS lower_whisker"
                ),
                F.expr(
                    "greatest(max(if(value <= upper_fence, value, NULL)), max(q3)) AS upper_whisker"
                ),
                F.expr(
                    "coalesce(sum(if(value < lower_fence, copies, 0)), 0) AS low_outliers"
                ),
                F.expr(
                    "coalesce(sum(if(value > upper_fence, copies, 0)), 0) AS high_outliers"
                ),
            )
        )
        return self._named(box_stats)

    def _statistics(self, keys: Sequence[str]) -> DataFrame:
        running_counts = self._counts.around_quantiles(
            list(_QUARTILES.values()), "n", "mass", one_group=not self._by
        )
        centred = running_counts.selectExpr(
            "*", "value - try_divide(mass_total, n_total) AS centred"
        )
        moments = centred.groupBy(*keys).agg(
            F.expr("coalesce(sum(n), 0) AS n"),
            F.expr("max(try_divide(mass_total, n_total)) AS mean"),
            F.expr("sum(n * centred * centred) AS squares"),
            F.expr("sum(n * centred * centred * centred) AS cubes"),
            F.expr("min(value) AS minimum"),
            F.expr("max(value) AS maximum"),
            *(_quantile(p).alias(name) for name, p in _QUARTILES.items()),
        )
        return moments.selectExpr(
            "*",
            "CASE WHEN minimum < maximum THEN sqrt(squares / (n - 1)) WHEN n > 1 THEN 0D END AS std",
            "if(n > 2 AND minimum < maximum, try_divide(cubes / n, pow(squares / n, 1.5D)), NULL) AS skewness",
            "q1 - 1.5D * (q3 - q1) AS lower_fence",
            "q3 + 1.5D * (q3 - q1) AS upper_fence",
        ).select(*keys, *SUMMARY_COLUMNS, "skewness", "lower_fence", "upper_fence")

    def _named(self, result: DataFrame) -> DataFrame:
        return result.withColumnRenamed("group", self._by) if self._by else result


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per ``feature``, including columns with no values."""
    statistics = Distribution(
        unpivot_numeric(df, columns), "value", by="feature"
    ).statistics()
    features = create_names_df(df.sparkSession, "feature", columns)
    return (
        features.join(statistics, "feature", "left")
        .fillna(0, ["n"])
        .select("feature", *SUMMARY_COLUMNS)
    )


def find_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return rows strictly outside the box plot fences, with ``side`` set to low or high."""
    ((lower, upper),) = (
        Distribution(df, column)
        .statistics()
        .select("lower_fence", "upper_fence")
        .collect()
    )
    value = F.col(column)
    is_outlier = ~F.isnan(value) & ((value < lower) | (value > upper))
    return df.filter(is_outlier).withColumn(
        "side", F.when(value < lower, "low").otherwise("high")
    )


def histogram(df: DataFrame, column: str, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width bins over the full range, including empty bins. Return no rows if there are no values.

    The last bin includes the maximum. A constant column uses a range of its value +/- 0.5.
    """
    values = non_missing_values(df, column)
    ((low, high),) = values.agg(F.min("value"), F.max("value")).collect()
    all_bins = df.sparkSession.range(
        0, 0 if low is None else num_bins, 1, 1
    ).selectExpr("int(id) AS bin", "0 AS n")
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    bin_index = F.floor(num_bins * (F.col("value") - low) / (high - low))
    binned = values.select(
        F.least(bin_index, F.lit(num_bins - 1)).cast("int").alias("bin"),
        F.lit(1).alias("n"),
    )
    counts = binned.union(all_bins).groupBy("bin").agg(F.expr("sum(n) AS row_count"))
    return counts.select(
        "bin",
        (low + F.col("bin") * (high - low) / num_bins).alias("bin_start"),
        (low + (F.col("bin") + 1) * (high - low) / num_bins).alias("bin_end"),
        "row_count",
    )


def add_log_standardized(
    df: DataFrame, column: str, log_col: str, z_score_col: str
) -> DataFrame:
    """Append the column's signed log transform and the z-score of the transformed values."""
    log_df = df.withColumn(log_col, signed_log(nan_as_null(column)))
    value = f"`{log_col}`"
    ((mean, stddev),) = log_df.selectExpr(
        f"coalesce(avg({value}), 0D)", population_deviation_sql(value)
    ).collect()
    return log_df.withColumn(
        z_score_col, F.expr(z_score_sql(value, f"{mean!r}D", f"{stddev!r}D"))
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the ``n`` rows where both are non-null.

    The correlation is null if either column is constant across those rows.
    """
    name_exprs = [
        f"'{a}' AS feature_a, '{b}' AS feature_b" for a, b in combinations(columns, 2)
    ]
    value_exprs = [
        f"double(`{a}`) AS a, double(`{b}`) AS b" for a, b in combinations(columns, 2)
    ]
    pair_structs = ", ".join(
        f"struct({names}, {values})" for names, values in zip(name_exprs, value_exprs)
    )
    complete_pairs = df.selectExpr(f"inline(array({pair_structs}))").filter(
        "a IS NOT NULL AND b IS NOT NULL"
    )
    all_pairs = create_small_df(
        df.sparkSession, combinations(columns, 2), "feature_a string, feature_b string"
    )
    pearson = "greatest(-1D, least(1D, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))))"
    correlation = (
        f"if({varies_sql('a')} AND {varies_sql('b')}, {pearson}, NULL) AS correlation"
    )
    return (
        complete_pairs.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("feature_a", "feature_b")
        .agg(F.expr("count(a) AS n"), F.expr(correlation))
    )
