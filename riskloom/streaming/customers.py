"""Streaming jobs that maintain per-customer features and inactivity periods from the live feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import clean_transactions
from riskloom.operators.customers import customer_totals, features_at
from riskloom.operators.silence import (
    INACTIVITY_DAYS,
    merge_activity_spans,
    activity_spans,
    inactivity_periods_at,
)
from riskloom.schema import CUSTOMER_ID_COL, FEED_TYPES
from riskloom.sources.keys import KeySet
from riskloom.sources.tables import KeyedTable
from riskloom.sources.workspace import checkpoint
from riskloom.streaming.base import StreamJob


class CustomerFeaturesJob(StreamJob):
    """Upserts the running totals of every customer in a micro-batch into ``customers``.

    All deliveries are counted, no matter how late they arrive. State is one fixed-size row per customer.
    """

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/customers", [CUSTOMER_ID_COL])

    def stream(self) -> DataFrame:
        return customer_totals(clean_transactions(self.read_rows(FEED_TYPES)))

    def features(self, snapshot_time: datetime) -> DataFrame:
        """Return the stored customer features, with Recency as of ``snapshot_time``."""
        return features_at(self.result(), snapshot_time)


class InactivityPeriodsJob(StreamJob):
    """Maintains each customer's activity spans, and the inactivity period after each, in ``stretches``.

    A late-arriving transaction can close, shorten, split or invalidate an inactivity period, so each
    micro-batch merges its transactions into the affected customers' spans and replaces all their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        days: int = INACTIVITY_DAYS,
        **options,
    ):
        super().__init__(spark, inbox, output, **options)
        self._days = days

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/stretches",
            [CUSTOMER_ID_COL],
            sorted_by=[CUSTOMER_ID_COL],
        )

    def initialize(self, history: DataFrame) -> None:
        """Backfill activity spans from ``history`` unless the table exists. Call this before starting the job."""
        if not self.table.exists():
            self.table.replace(
                merge_activity_spans(activity_spans(history, self._days), self._days)
            )

    def stream(self) -> DataFrame:
        return self.read_rows(FEED_TYPES)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spans_table = self.table
        new_spans = checkpoint(activity_spans(batch_df, self._days))
        existing_spans = spans_table.read(only=KeySet(new_spans, CUSTOMER_ID_COL)).drop(
            "returned_at"
        )
        spans_table.upsert(
            merge_activity_spans(existing_spans.unionByName(new_spans), self._days),
            batch_id,
        )

    def spells(self, as_of: datetime) -> DataFrame:
        """Return the inactivity periods as of the given time."""
        return inactivity_periods_at(self.result(), as_of, self._days)
