"""Incremental batch updates of the stored payments and customer features from the feed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.backlog import Backlog
from riskloom.operators.cleaning import clean_transactions
from riskloom.operators.customers import customer_totals, features_at
from riskloom.operators.deliveries import (
    upsert_deliveries,
    arrival_batches,
    deduplicate_deliveries,
    drop_stale_deliveries,
    replace_nan_with_null,
)
from riskloom.operators.reshape import create_small_df
from riskloom.schema import (
    ARRIVAL_ORDER_COLUMNS,
    CUSTOMER_ID_COL,
    FEED_TYPES,
    TRANSACTION_ID_COL,
    TRANSACTION_TYPES,
    to_ddl,
    require_types,
)
from riskloom.sources.tables import KeyedTable, Table
from riskloom.sources.workspace import checkpoint, transient_checkpoints

BATCH_SPAN = timedelta(days=10)


class PaymentStore:
    """A merge-on-read transaction table: the base ``history`` plus the current run's ``deliveries``.

    IDs are not correlated with time, so merging any batch would rewrite every history file. Upserts
    therefore only append their own rows, which are compacted into the history once at the end of a
    run; after that, reads are plain scans. Compacted rows keep their arrival order columns, so upserts
    are idempotent and the result does not depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._history = Table(spark, f"{path}/history")
        self._deliveries = Table(spark, f"{path}/deliveries")
        self._quarantine = Table(spark, f"{path}/quarantine")

    def exists(self) -> bool:
        return self._history.exists()

    def initialize(self, history: DataFrame) -> None:
        """Write the raw history if it is not already stored."""
        require_types(history, TRANSACTION_TYPES)
        if not self.exists():
            null_arrival_cols = (
                F.lit(None).cast(FEED_TYPES[name]).alias(name)
                for name in ARRIVAL_ORDER_COLUMNS
            )
            self._history.replace(
                replace_nan_with_null(
                    history.select(*TRANSACTION_TYPES, *null_arrival_cols)
                )
            )

    def upsert(self, deliveries: DataFrame, batch_id: str) -> None:
        """Apply one batch of the feed; deliveries without a TransactionId are quarantined."""
        require_types(deliveries, FEED_TYPES)
        deliveries = deliveries.select(*FEED_TYPES)
        missing_id_df = deliveries.filter(f"{TRANSACTION_ID_COL} IS NULL").withColumn(
            "reason", F.lit("missing_transaction_id")
        )
        run_concurrently(
            self._spark,
            lambda: self._quarantine.append(missing_id_df, batch_id),
            lambda: self._deliveries.append(
                deduplicate_deliveries(replace_nan_with_null(deliveries)), batch_id
            ),
        )

    def history(self) -> DataFrame:
        """Return the payments as of the last completed run, with arrival order columns set for rows from the feed."""
        return self._history.read()

    def deliveries(self) -> DataFrame:
        """Return deliveries that have been applied but not yet compacted, including superseded ones."""
        if self._deliveries.is_compact():
            return create_small_df(self._spark, [], to_ddl(FEED_TYPES))
        return drop_stale_deliveries(self._deliveries.read(), self.history())

    def read(self) -> DataFrame:
        """Return the current raw payments."""
        return self._merged().select(*TRANSACTION_TYPES)

    def quarantined(self) -> DataFrame:
        """Return the distinct quarantined deliveries with their rejection reason."""
        return self._quarantine.read().distinct()

    def fold(self, conflicts: DataFrame | None = None) -> None:
        """Compact the deliveries into the history. If interrupted, already merged deliveries are ignored as stale.

        ``conflicts`` is passed to ``upsert_deliveries`` and must cover all ``deliveries``.
        """
        if not self._deliveries.is_compact():
            self._history.replace(self._merged(conflicts))
            self._deliveries.replace(self._deliveries.read().limit(0))

    def _merged(self, conflicts: DataFrame | None = None) -> DataFrame:
        if self._deliveries.is_compact():
            return self.history()
        return upsert_deliveries(self.history(), self.deliveries(), conflicts)


def merge_feed(
    history: DataFrame, feed: DataFrame, output: str, span: timedelta = BATCH_SPAN
) -> DataFrame:
    """Upsert the feed into the ``payments`` table under ``output`` and return the result.

    The history is stored on the first run only. A later or restarted run applies only pending
    batches. If ``refresh_features`` maintains a customer table under ``output``, it is kept in sync.
    """
    payments, customers = _open(history, output)
    _apply_feed(payments, customers, feed, span)
    return payments.read()


def refresh_features(
    history: DataFrame,
    feed: DataFrame,
    output: str,
    snapshot: datetime,
    span: timedelta = BATCH_SPAN,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Upsert the feed like ``merge_feed``, update ``customers`` and return their features as of the snapshot.

    Each batch writes only the customers it changes. Recency is computed at read time, so a new snapshot
    requires no rewrite. ``totals`` optionally supplies precomputed ``customer_totals`` for the history;
    it is ignored if an earlier run stored the payments, as they may have changed since.
    """
    can_reuse_totals = (
        totals is not None and not _open_payment_store(history, output).exists()
    )
    payments, customers = _open(history, output)
    if not customers.exists():
        customers.replace(
            totals
            if can_reuse_totals
            else customer_totals(clean_transactions(payments.read()))
        )
    _apply_feed(payments, customers, feed, span)
    return features_at(customers.read(), snapshot)


def _open_payment_store(history: DataFrame, output: str) -> PaymentStore:
    return PaymentStore(history.sparkSession, f"{output}/payments")


def _open(history: DataFrame, output: str) -> tuple[PaymentStore, KeyedTable]:
    payments = _open_payment_store(history, output)
    payments.initialize(history)
    return payments, KeyedTable(
        history.sparkSession, f"{output}/customers", [CUSTOMER_ID_COL]
    )


def _apply_feed(
    payments: PaymentStore, customers: KeyedTable, feed: DataFrame, span: timedelta
) -> None:
    """Apply pending batches. Compaction runs last because customer updates need the rows that the feed replaces."""
    batches = arrival_batches(
        feed.select(*(name for name in feed.columns if name in FEED_TYPES)), span
    )
    with transient_checkpoints():
        # Checkpoint each batch: it is read many times, and each read could otherwise scan the whole feed.
        pending = {
            batch_id: checkpoint(batch_df)
            for batch_id, batch_df in batches
            if not customers.has_batch(batch_id)
        }
        backlog = None
        if pending and customers.exists():
            backlog = Backlog(
                payments.history(),
                payments.deliveries(),
                customers.read(),
                list(pending.values()),
            )
        for batch_index, (batch_id, deliveries) in enumerate(pending.items()):
            payments.upsert(deliveries, batch_id)
            if backlog:
                customers.upsert(
                    backlog.totals_after(batch_index),
                    batch_id,
                    cleared=backlog.touched(batch_index),
                )
        payments.fold(backlog.contested if backlog else None)
