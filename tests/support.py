"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskloom.schema import FEED_TYPES, REQUEST_TYPES, TRANSACTION_TYPES, to_ddl
from riskloom.sources.files import Folder

# Disable automatic broadcast joins and partition coalescing to get the query plans used for large data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

TABLE_TYPES = {
    "transactions": TRANSACTION_TYPES,
    "transaction_feed": FEED_TYPES,
    "score_requests": REQUEST_TYPES,
    "transaction_lines": {
        "line_id": "bigint",
        "file_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
    },
    "risk_labels": {"CustomerId": "bigint", "risk_label": "bigint"},
    "external_rfm": {
        "CustomerId": "bigint",
        "Recency": "bigint",
        "Frequency": "bigint",
        "Monetary": "double",
        "Portfolio": "string",
    },
    "scorecard_terms": {
        "term_id": "bigint",
        "feature": "string",
        "lower_bound": "double",
        "upper_bound": "double",
        "category": "string",
        "points": "bigint",
    },
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.utf8(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_transaction(
    transaction_id,
    customer_id,
    start_time="2019-01-01T10:00:00Z",
    amount=100.0,
    **overrides,
) -> dict:
    """Build a raw transaction, using defaults for unspecified fields."""
    return {
        "TransactionId": transaction_id,
        "CustomerId": customer_id,
        "TransactionStartTime": start_time,
        "Amount": amount,
        "Value": None if amount is None else abs(amount),
        "CurrencyCode": "QRL",
        "CountryCode": 901,
        "ProviderId": "V1",
        "ProductId": "P1",
        "ProductCategory": "books",
        "ChannelId": "web",
        "PricingStrategy": 2,
        "FraudResult": 0,
        **overrides,
    }


def make_feed_record(delivery_id: int, received_at: str, transaction: dict) -> dict:
    return {
        "delivery_id": delivery_id,
        "received_at": datetime.fromisoformat(received_at),
        **transaction,
    }


def make_arrow_table(table_name: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    types = TABLE_TYPES[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in types.items()]),
    )


def make_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLE_TYPES[table_name])
    )


def write_tables(data_dir: Path, **rows_by_table: Sequence[Mapping | tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are written empty."""
    for table_name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_TYPES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create(
                table_name
            )
        return pa.table(connection.sql(sql))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*(columns or df.columns))
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_by_key(df: DataFrame, key: str = "CustomerId") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    assert len(left) == len(right)
    sort_fields = sorted(
        left.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    left, right = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (left, right)
    )
    for field in sort_fields:
        actual_col = left[field.name]
        expected_col = right[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def compute_reference_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute AUC by comparing every pair of positive (bad) and negative (good) rows."""
    differences = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return float((differences > 0).mean() + (differences == 0).mean() / 2)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stop_before_writing(where: str, skip: int = 0) -> Iterator[None]:
    """Inject and expect a crash just before writing a commit or record whose path contains `where`."""
    write_json, matched_writes = Folder.write_json, []

    def write_or_fail(folder: Folder, name: str, content) -> None:
        if where in f"{folder.path}/{name}":
            matched_writes.append(name)
            if len(matched_writes) > skip:
                raise RuntimeError("stopped by the test")
        write_json(folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "write_json", write_or_fail)
        yield


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput(.*)", plan, re.MULTILINE)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
