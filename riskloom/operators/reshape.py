"""Unpivot and pivot helpers that let many features share one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _unpivot_features(
    df: DataFrame,
    feature_cols: Sequence[str],
    keep: Sequence[str],
    data_type: str,
    value_col: str,
) -> DataFrame:
    cast_exprs = [
        F.expr(f"CAST(`{name}` AS {data_type}) AS `{name}`") for name in feature_cols
    ]
    return df.unpivot(list(keep), cast_exprs, "feature", value_col)


def unpivot_numeric(
    df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with ``value`` as a double; nulls are kept."""
    return _unpivot_features(df, feature_cols, keep, "double", "value")


def unpivot_categorical(
    df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with ``category`` as a string; nulls are kept."""
    return _unpivot_features(df, feature_cols, keep, "string", "category")


def unstack(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_names: Mapping[str, str],
) -> DataFrame:
    """Pivot ``value_col`` to one row per group; ``output_names`` maps each feature to its output column."""
    feature = F.col("feature")
    value = F.col(value_col)
    return df.groupBy(*group_cols).agg(
        *(
            F.max(F.when(feature == name, value)).alias(alias)
            for name, alias in output_names.items()
        )
    )


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per name, so results can include features or checks with no input rows."""
    return spark.range(0, 1, 1, 1).select(F.explode(F.lit(list(names))).alias(column))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of primitive columns through Arrow, so reading it needs no Python workers."""
    column_names = [field.split()[0].strip("`") for field in schema.split(",")]
    column_values = list(zip(*rows)) or [[] for _ in column_names]
    return spark.createDataFrame(
        pa.table(list(map(list, column_values)), names=column_names), schema
    )
