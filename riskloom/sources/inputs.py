"""Read input tables by name or by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import Table, open_table


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<folder>/<name>.parquet`` as is."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read the versioned table published at ``path``, falling back to plain Parquet files."""
    return (
        open_table(spark, path).read()
        if Table(spark, path).exists()
        else spark.read.parquet(path)
    )
