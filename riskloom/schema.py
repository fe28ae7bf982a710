"""Column names, declared types and default settings shared by every job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

TRANSACTION_ID_COL = "TransactionId"
CUSTOMER_ID_COL = "CustomerId"
TIME_COL = "TransactionStartTime"
AMOUNT_COL = "Amount"
VALUE_COL = "Value"
FRAUD_COL = "FraudResult"

# Schema of a raw transaction export, in column order.
TRANSACTION_TYPES = {
    TRANSACTION_ID_COL: "bigint",
    CUSTOMER_ID_COL: "bigint",
    TIME_COL: "string",
    AMOUNT_COL: "double",
    VALUE_COL: "double",
    "CurrencyCode": "string",
    "CountryCode": "bigint",
    "ProviderId": "string",
    "ProductId": "string",
    "ProductCategory": "string",
    "ChannelId": "string",
    "PricingStrategy": "bigint",
    FRAUD_COL: "bigint",
}
FEED_TYPES = {
    "delivery_id": "bigint",
    "received_at": "timestamp_ntz",
    **TRANSACTION_TYPES,
}
REQUEST_TYPES = {
    "request_id": "bigint",
    CUSTOMER_ID_COL: "bigint",
    "requested_at": "timestamp_ntz",
}

# Categorical attributes taken from each customer's latest transaction.
ATTRIBUTE_COLUMNS = (
    "CurrencyCode",
    "CountryCode",
    "ProviderId",
    "ProductId",
    "ProductCategory",
    "ChannelId",
    "PricingStrategy",
)
AMOUNT_STAT_COLUMNS = ("total_amount", "avg_amount", "std_amount")
RFM_COLUMNS = ("Recency", "Frequency", "Monetary")

# Sort keys that define the arrival order of feed deliveries.
ARRIVAL_ORDER_COLUMNS = ("received_at", "delivery_id")

# Default as-of timestamp for computing Recency.
DEFAULT_SNAPSHOT = datetime(2019, 2, 5)


class InputError(ValueError):
    """Raised when the input is invalid for the requested operation."""


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Fail fast with an ``InputError`` listing all missing columns, if any."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise InputError(f"the input lacks the column(s) {', '.join(missing_columns)}")


def require_types(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise ``InputError`` unless every listed column exists with its expected type."""
    require_columns(df, expected_types)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in expected_types.items()
        if actual_types[name] != dtype
    ]
    if mismatches:
        raise InputError("; ".join(mismatches))
