"""Detect inactivity periods, in which a customer makes no payment for a given number of 24-hour days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.times import (
    DAY_SECONDS,
    days_between,
    timestamp_ntz_literal,
    period_index,
)
from riskloom.operators.cleaning import clean_timestamped_transactions
from riskloom.schema import CUSTOMER_ID_COL, TIME_COL

INACTIVITY_DAYS = 30


def activity_spans(
    transactions: DataFrame, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Return each customer's first and last payment time per tumbling window of ``inactivity_days``.

    An inactivity period cannot fit inside one window, so these few rows are enough to detect them all,
    however many payments a customer has. Spans from different sets of payments can be unioned.
    """
    return (
        clean_timestamped_transactions(transactions)
        .filter(f"{CUSTOMER_ID_COL} IS NOT NULL")
        .groupBy(
            CUSTOMER_ID_COL,
            period_index(F.col(TIME_COL), inactivity_days * DAY_SECONDS),
        )
        .agg(F.min(TIME_COL).alias("first_time"), F.max(TIME_COL).alias("last_time"))
        .select(CUSTOMER_ID_COL, "first_time", "last_time")
    )


def merge_activity_spans(
    spans: DataFrame, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Merge each customer's spans that overlap or are less than ``inactivity_days`` apart.

    An inactivity period follows each merged span until ``returned_at``, which is null for a customer's last span.
    Merged spans can be merged again, so they are the only state needed to process new payments incrementally.
    """
    customer_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy("first_time")
    running_bounds = spans.select(
        CUSTOMER_ID_COL,
        F.min("first_time").over(customer_window).alias("first_time"),
        F.max("last_time").over(customer_window).alias("last_time"),
        F.lead("first_time").over(customer_window).alias("returned_at"),
    )
    span_ends = running_bounds.filter(
        F.isnull("returned_at")
        | (days_between(F.col("last_time"), F.col("returned_at")) >= inactivity_days)
    )
    previous_returned_at = F.lag("returned_at").over(
        Window.partitionBy(CUSTOMER_ID_COL).orderBy("last_time")
    )
    return span_ends.withColumn(
        "first_time", F.coalesce(previous_returned_at, "first_time")
    )


def inactivity_periods_at(
    merged_spans: DataFrame, as_of: datetime, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Return inactivity periods using only payments before ``as_of``; ongoing periods have a null ``returned_at``."""
    cutoff = timestamp_ntz_literal(as_of)
    returned_at = F.col("returned_at")
    gaps = merged_spans.select(
        CUSTOMER_ID_COL,
        F.col("last_time").alias("last_seen"),
        F.when(returned_at < cutoff, returned_at).alias("returned_at"),
    )
    gap_days = days_between(F.col("last_seen"), F.coalesce(returned_at, cutoff))
    return gaps.withColumn("silent_days", gap_days).filter(
        F.col("silent_days") >= inactivity_days
    )
