"""Shared query inputs and their equivalent SQL common table expressions (CTEs)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import clean_transactions
from riskloom.operators.customers import customer_features, rfm
from riskloom.schema import (
    ATTRIBUTE_COLUMNS,
    CUSTOMER_ID_COL,
    RFM_COLUMNS,
    DEFAULT_SNAPSHOT,
    TRANSACTION_TYPES,
)
from riskloom.sources.inputs import read_table

# Snapshot date for queries that include the feed.
FEED_SNAPSHOT = datetime(2019, 3, 11)


def read_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "transactions")


def read_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_transactions(read_transactions(spark, sf_dir))


def read_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return customer_features(read_clean(spark, sf_dir))


def read_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rfm(read_clean(spark, sf_dir)).select(CUSTOMER_ID_COL, *RFM_COLUMNS)


ATTRIBUTE_COLUMNS_SQL = ", ".join(ATTRIBUTE_COLUMNS)
RAW_COLUMNS_SQL = ", ".join(TRANSACTION_TYPES)
NAN_TO_NULL_SQL = (
    "if(isnan(Amount), NULL, Amount) AS Amount, if(isnan(Value), NULL, Value) AS Value"
)

TIME_PATTERN = (
    r"^ *(\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)"
    r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)? *$"
)


def parse_local_time_sql(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({expr}, '{TIME_PATTERN}', 1) AS TIMESTAMP)"


def clean_sql(source: str) -> str:
    return f"""
    SELECT * EXCLUDE (Value) REPLACE (
        {parse_local_time_sql("TransactionStartTime")} AS TransactionStartTime,
        CASE WHEN NOT isnan(Amount) THEN Amount END AS Amount)
    FROM {source}"""


def days_between_sql(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def customers_sql(clean_table: str, snapshot: datetime = DEFAULT_SNAPSHOT) -> str:
    latest_first_order = ", ".join(
        f"{c} DESC NULLS LAST"
        for c in ("TransactionStartTime", "TransactionId", *ATTRIBUTE_COLUMNS)
    )
    return f"""
    SELECT * FROM (
        SELECT CustomerId, coalesce(sum(Amount), 0) AS total_amount, avg(Amount) AS avg_amount,
            coalesce(stddev_samp(Amount), 0) AS std_amount, count(TransactionId) AS transaction_count,
            {days_between_sql("max(TransactionStartTime)", f"TIMESTAMP '{snapshot}'")} AS Recency,
            count(TransactionId) AS Frequency, coalesce(sum(abs(Amount)), 0) AS Monetary
        FROM {clean_table} GROUP BY CustomerId
    ) JOIN (
        SELECT CustomerId, {ATTRIBUTE_COLUMNS_SQL} FROM {clean_table}
        QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY {latest_first_order}) = 1
    ) USING (CustomerId)"""


def average_rank_sql(expr: str) -> str:
    return f"(rank() OVER (ORDER BY {expr}) + (count(*) OVER (PARTITION BY {expr}) - 1) / 2)"


CLEAN_CTE = f"clean AS ({clean_sql('transactions')})"
CUSTOMERS_CTE = f"{CLEAN_CTE}, customers AS ({customers_sql('clean')})"
LABELLED_CTE = f"""{CUSTOMERS_CTE}, labelled AS (
    SELECT * REPLACE (round(Monetary, 2) AS Monetary)
    FROM customers JOIN risk_labels USING (CustomerId) WHERE risk_label IN (0, 1))"""
AMOUNTS_CTE = "amounts AS (SELECT * FROM transactions WHERE NOT isnan(Amount))"
QUARTILES_SQL = """quantile_cont(Amount, 0.25) AS q1, quantile_cont(Amount, 0.5) AS median,
    quantile_cont(Amount, 0.75) AS q3"""
FENCES_SQL = f"{QUARTILES_SQL}, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence"
