"""Data quality checks for the customer job's implicit assumptions about raw transactions."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import nan_as_null
from riskloom.functions.columns import with_pushdown_barrier
from riskloom.functions.times import timestamp_ntz_literal, wall_clock
from riskloom.operators.joins import Lookup
from riskloom.operators.reshape import create_names_df, create_small_df
from riskloom.schema import (
    AMOUNT_COL,
    CUSTOMER_ID_COL,
    FRAUD_COL,
    DEFAULT_SNAPSHOT,
    TIME_COL,
    TRANSACTION_ID_COL,
    TRANSACTION_TYPES,
    VALUE_COL,
    require_types,
)
from riskloom.sources.workspace import checkpoint

CHECKS = (
    "missing_id",
    "missing_customer",
    "missing_amount",
    "bad_time",
    "after_snapshot",
    "value_mismatch",
    "bad_fraud_flag",
    "repeated_id",
    "repeated_row",
)
# Maximum allowed difference between Value and the absolute Amount: half a cent.
VALUE_TOLERANCE = 0.005


def _count_column_values(df: DataFrame, data_type: str) -> DataFrame:
    """Compute value counts for every column of the given type, without casting the values."""
    stack_args = ", ".join(
        f"{i}, `{name}`"
        for i, (name, dtype) in enumerate(df.dtypes, start=1)
        if dtype == data_type
    )
    num_columns = sum(dtype == data_type for _, dtype in df.dtypes)
    is_present_sql = "value IS NOT NULL" + (
        " AND NOT isnan(value)" if data_type in ("float", "double") else ""
    )
    stacked_df = df.selectExpr(
        f"stack({num_columns}, {stack_args}) AS (column_position, value)"
    )
    counts_df = stacked_df.groupBy("column_position", "value").agg(
        F.expr("count(*) AS n")
    )
    return counts_df.selectExpr("column_position", "n", f"{is_present_sql} AS present")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and row, non-null and exact distinct counts; NaN counts as null."""
    data_types = dict.fromkeys(dtype for _, dtype in df.dtypes)
    counts_df = (
        reduce(
            DataFrame.union, (_count_column_values(df, dtype) for dtype in data_types)
        )
        .groupBy("column_position")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("sum(if(present, n, 0)) AS non_null_count"),
            F.expr("count_if(present) AS distinct_count"),
        )
    )
    column_metadata = [
        (name, position, dtype)
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    metadata_df = create_small_df(
        df.sparkSession,
        column_metadata,
        "column_name string, column_position int, data_type string",
    )
    profile_df = metadata_df.join(
        F.broadcast(counts_df), "column_position", "left"
    ).fillna(0)
    return profile_df.select(*metadata_df.columns, *counts_df.columns[1:])


def _row_checks(snapshot: datetime) -> dict[str, Column]:
    parsed_time = F.col("parsed_time")
    amount = nan_as_null(AMOUNT_COL)
    return {
        "missing_id": F.isnull(TRANSACTION_ID_COL),
        "missing_customer": F.isnull(CUSTOMER_ID_COL),
        "missing_amount": F.isnull(amount),
        "bad_time": F.isnull(parsed_time),
        "after_snapshot": parsed_time > timestamp_ntz_literal(snapshot),
        "value_mismatch": F.abs(nan_as_null(VALUE_COL) - F.abs(amount))
        > VALUE_TOLERANCE,
        "bad_fraud_flag": F.expr(f"{FRAUD_COL} IS NULL OR {FRAUD_COL} NOT IN (0, 1)"),
    }


def _versions(raw_df: DataFrame) -> DataFrame:
    """Return distinct rows with their count in ``copies``; null equals null and NaN equals NaN."""
    return raw_df.groupBy(*TRANSACTION_TYPES).agg(F.expr("count(*) AS copies"))


def _duplicate_id_lookup(raw_df: DataFrame) -> Lookup:
    counts_df = (
        raw_df.filter(f"{TRANSACTION_ID_COL} IS NOT NULL")
        .groupBy(TRANSACTION_ID_COL)
        .count()
    )
    return Lookup(
        counts_df.filter("count > 1").select(TRANSACTION_ID_COL), [TRANSACTION_ID_COL]
    )


def _flag_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return each distinct row, plus one row representing any extra copies, with both duplicate flags."""
    version_exprs = {
        "version": F.monotonically_increasing_id(),
        "precedence": F.xxhash64(*TRANSACTION_TYPES),
    }
    versions_df = checkpoint(_versions(raw_df).withColumns(version_exprs))
    originals_df = versions_df.groupBy(TRANSACTION_ID_COL).agg(
        F.expr("min_by(version, precedence) AS original")
    )
    return (
        Lookup(originals_df, [TRANSACTION_ID_COL])
        .join(versions_df, "left")
        .selectExpr(
            "*", "stack(2, 1L, false, copies - 1, true) AS (occurrences, repeated_row)"
        )
        .filter("occurrences > 0")
        .withColumn(
            "repeated_id",
            F.expr(
                f"{TRANSACTION_ID_COL} IS NOT NULL AND (repeated_row OR version != original)"
            ),
        )
    )


def failing_rows(raw_df: DataFrame, snapshot: datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Return the rows that fail any of ``CHECKS``, with the check names in ``failed_checks``.

    Among identical rows or rows sharing an ID, all but one count as duplicates. Identical rows with
    the same failures are collapsed into one and counted in ``occurrences``, so heavy duplication
    does not inflate the output. Only rows with a duplicate or null ID are compared on all columns.
    """
    require_types(raw_df, TRANSACTION_TYPES)
    raw_df = raw_df.select(*TRANSACTION_TYPES)
    checks = {
        **_row_checks(snapshot),
        "repeated_id": F.col("repeated_id"),
        "repeated_row": F.col("repeated_row"),
    }
    failed_checks = F.concat_ws(",", *(F.when(checks[name], name) for name in CHECKS))

    def filter_failing(df: DataFrame) -> DataFrame:
        parsed_df = df.withColumn(
            "parsed_time", with_pushdown_barrier(wall_clock(F.col(TIME_COL)))
        )
        failing_df = parsed_df.filter(failed_checks != "").withColumn(
            "failed_checks", F.split(failed_checks, ",")
        )
        return failing_df.select(*TRANSACTION_TYPES, "failed_checks", "occurrences")

    non_null_id_df = raw_df.filter(f"{TRANSACTION_ID_COL} IS NOT NULL")
    null_id_df = raw_df.filter(f"{TRANSACTION_ID_COL} IS NULL")
    duplicate_ids = _duplicate_id_lookup(raw_df)
    duplicate_candidates_df = duplicate_ids.join(
        non_null_id_df, "left_semi"
    ).unionByName(null_id_df)
    assumed_unique_df = non_null_id_df.selectExpr(
        "*", "1L AS occurrences", "false AS repeated_id", "false AS repeated_row"
    )
    return duplicate_ids.join(
        filter_failing(assumed_unique_df), "left_anti"
    ).unionByName(filter_failing(_flag_duplicates(duplicate_candidates_df)))


def summarize_checks(failing_df: DataFrame, total_rows: int) -> DataFrame:
    """Aggregate the output of ``failing_rows`` to one row per check, including checks with no failures."""
    failures_df = failing_df.selectExpr(
        "explode(failed_checks) AS check_name", "occurrences"
    )
    all_checks_df = create_names_df(
        failing_df.sparkSession, "check_name", CHECKS
    ).selectExpr("*", "0")
    counts_df = (
        failures_df.union(all_checks_df)
        .groupBy("check_name")
        .agg(F.expr("sum(occurrences) AS failed_rows"))
    )
    return counts_df.withColumn(
        "failed_share", F.col("failed_rows") / max(total_rows, 1)
    )


def summarize_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return the row, version and customer counts and the excess Monetary for each duplicate ID.

    Duplicates are detected on the ID column alone, so only those rows are compared on all columns.
    """
    versions_df = _versions(_duplicate_id_lookup(raw_df).join(raw_df, "left_semi"))
    return (
        versions_df.withColumn("money", F.abs(nan_as_null(AMOUNT_COL)))
        .groupBy(TRANSACTION_ID_COL)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(*) AS versions"),
            F.expr(f"count(DISTINCT {CUSTOMER_ID_COL}) AS customers"),
            F.expr("coalesce(sum(copies * money) - max(money), 0D) AS excess_monetary"),
        )
    )
