"""Salted aggregations and joins for skewed keys.

Rows are salted by hashing a second column. Only one row per (key, salt) pair is shuffled by key alone,
so there is no need to detect hot keys up front or to force a broadcast join.
Both functions scan ``df`` twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)).cast("int")
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    spread_by: str,
    **totals: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-``key`` aggregate columns to each row, dropping rows with a null key.

    Specify each aggregate as ``name=(F.min | F.max | F.sum, column)``.
    """
    salted = _add_salt(df, spread_by)
    partials = salted.groupBy(key, "_salt").agg(
        *(agg(col).alias(name) for name, (agg, col) in totals.items())
    )
    merged = partials.withColumns(
        {
            name: agg(name).over(Window.partitionBy(key))
            for name, (agg, _) in totals.items()
        }
    )
    # Use a sort-merge join: a broadcast would preserve the input's skew instead of repartitioning by key and salt.
    return salted.join(merged.hint("merge"), [key, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run a salted ``df.join(lookup, key, how)``, inner or left. ``lookup`` should have few rows per key."""
    salted = _add_salt(df, spread_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")
