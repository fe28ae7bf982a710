"""Deduplicate streamed transactions, no matter how late a duplicate arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.deliveries import replace_nan_with_null
from riskloom.schema import (
    ARRIVAL_ORDER_COLUMNS,
    FEED_TYPES,
    TRANSACTION_ID_COL,
    TRANSACTION_TYPES,
)
from riskloom.sources.tables import Table
from riskloom.streaming.base import StreamJob


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit each key once, in the first micro-batch that contains it, with its earliest ``order_by`` values there.

    ``dropDuplicates`` would keep an arbitrary row and shuffle all duplicates of a key to one task.
    An update-mode aggregation instead combines duplicates before the shuffle. A key is new as long as
    it has been seen with only one batch timestamp; Spark preserves that timestamp on replay.
    """
    aggregated_df = (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(F.struct(*order_by)).alias("first"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
    )
    return aggregated_df.filter("is_new").select(*keys, "first.*")


class DeduplicateDeliveriesJob(StreamJob):
    """Appends the feed to ``deliveries``, dropping exact duplicates of earlier deliveries.

    Changed versions of a transaction are kept. Deliveries without a TransactionId bypass
    deduplication, so they take no space in the state store.
    """

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.output}/deliveries")

    def stream(self) -> DataFrame:
        feed_df = replace_nan_with_null(self.read_rows(FEED_TYPES))
        deduplicated_df = deduplicate_stream(
            feed_df.filter(f"{TRANSACTION_ID_COL} IS NOT NULL"),
            list(TRANSACTION_TYPES),
            ARRIVAL_ORDER_COLUMNS,
        )
        return feed_df.filter(f"{TRANSACTION_ID_COL} IS NULL").unionByName(
            deduplicated_df
        )
