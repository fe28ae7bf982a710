"""Cast raw transaction columns and add calendar features. None of these transformations shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import nan_as_null
from riskloom.functions.columns import with_pushdown_barrier
from riskloom.functions.times import utc_clock, wall_clock
from riskloom.schema import AMOUNT_COL, TIME_COL, VALUE_COL, require_columns

# Integer columns that hold categorical codes rather than quantities.
CODE_COLUMNS = ("CountryCode", "PricingStrategy")


def _parse_transaction_time(transactions: DataFrame) -> Column:
    is_string = dict(transactions.dtypes)[TIME_COL] == "string"
    return (
        wall_clock(F.col(TIME_COL))
        if is_string
        else F.col(TIME_COL).cast("timestamp_ntz")
    )


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Parse timestamps as wall-clock time, replace NaN amounts with null and drop the redundant ``Value``.

    No rows are dropped: unparseable timestamps become null. The operation is idempotent.
    """
    require_columns(transactions, [TIME_COL, AMOUNT_COL])
    return transactions.withColumns(
        {
            TIME_COL: _parse_transaction_time(transactions),
            AMOUNT_COL: nan_as_null(AMOUNT_COL),
        }
    ).drop(VALUE_COL)


def clean_timestamped_transactions(transactions: DataFrame) -> DataFrame:
    """Clean raw or already cleaned transactions, keeping only rows with a valid timestamp."""
    require_columns(transactions, [TIME_COL, AMOUNT_COL])
    parsed = transactions.withColumn(
        TIME_COL, with_pushdown_barrier(_parse_transaction_time(transactions))
    )
    return (
        parsed.filter(f"{TIME_COL} IS NOT NULL")
        .withColumn(AMOUNT_COL, nan_as_null(AMOUNT_COL))
        .drop(VALUE_COL)
    )


def add_time_features(clean: DataFrame) -> DataFrame:
    """Append the hour, day of the month, month and year; all are null if the timestamp is null."""
    return clean.withColumns(
        {
            "TransactionHour": F.hour(TIME_COL),
            "TransactionDay": F.dayofmonth(TIME_COL),
            "TransactionMonth": F.month(TIME_COL),
            "TransactionYear": F.year(TIME_COL),
        }
    )


def type_strictly(
    raw: DataFrame, code_cols: Sequence[str] = CODE_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Split raw transactions into typed rows and unmodified rows with unparseable timestamps.

    Typed rows have timestamps converted to UTC and integer codes cast to strings. A null or empty
    timestamp counts as missing rather than unparseable, so its row stays with the typed rows.
    """
    require_columns(raw, [TIME_COL, AMOUNT_COL, *code_cols])
    is_time_missing = F.expr(f"coalesce({TIME_COL}, '') = ''")
    parsed = raw.withColumn(
        "_instant", with_pushdown_barrier(utc_clock(F.col(TIME_COL)))
    )
    typed = parsed.filter(is_time_missing | F.isnotnull("_instant")).withColumns(
        {
            TIME_COL: F.col("_instant"),
            AMOUNT_COL: nan_as_null(AMOUNT_COL),
            **{name: F.col(name).cast("string") for name in code_cols},
        }
    )
    return typed.drop(VALUE_COL, "_instant"), raw.filter(
        ~is_time_missing & F.isnull(wall_clock(F.col(TIME_COL)))
    )
