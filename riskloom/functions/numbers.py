"""Numeric expressions that handle undefined cases without raising, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null. NaN means missing in the exports, but Spark would propagate it through sums."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def signed_log(value: Column) -> Column:
    """Return ``ln(1 + |x|)`` with the sign of x, so that credits stay negative."""
    return F.signum(value) * F.log1p(F.abs(value))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def varies_sql(value: str) -> str:
    """Build a SQL aggregate that checks whether values differ. Rounding can give a constant column a nonzero stddev."""
    return f"min({value}) < max({value})"


def population_deviation_sql(value: str) -> str:
    """Build a SQL aggregate for the population standard deviation, exactly 0 for a constant column."""
    return f"if({varies_sql(value)}, stddev_pop({value}), 0D)"


def z_score_sql(value: str, mean: str, stddev: str) -> str:
    """Build a SQL z-score expression that gives 0 for zero variance and null for a null value."""
    return f"CASE WHEN {stddev} > 0 THEN ({value} - {mean}) / {stddev} WHEN {value} IS NOT NULL THEN 0D END"


def round_to_cents(total: Column | str) -> Column:
    """Round to cents in two steps so that floating-point noise between runs does not change a sum's bin."""
    return F.round(F.round(total, 5), 2)
