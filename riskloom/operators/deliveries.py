"""Deduplicate, upsert and batch deliveries from the payment feed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import nan_as_null
from riskloom.functions.times import timestamp_ntz_literal, period_index
from riskloom.operators.joins import Lookup, build_narrow_lookup
from riskloom.operators.sieve import apply_bloom_filter, bloom_filter_word_count
from riskloom.schema import (
    AMOUNT_COL,
    ARRIVAL_ORDER_COLUMNS,
    TRANSACTION_ID_COL,
    VALUE_COL,
)


def replace_nan_with_null(raw_df: DataFrame) -> DataFrame:
    """Replace NaN with null in Amount and Value so that missing values are represented consistently."""
    return raw_df.withColumns(
        {name: nan_as_null(name) for name in (AMOUNT_COL, VALUE_COL)}
    )


def get_latest_deliveries(deliveries: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest delivery by arrival order for each non-null TransactionId and ``per`` group."""
    keys = (TRANSACTION_ID_COL, *per)
    fields = (
        *ARRIVAL_ORDER_COLUMNS,
        *(
            name
            for name in deliveries.columns
            if name not in (*ARRIVAL_ORDER_COLUMNS, *keys)
        ),
    )
    grouped = deliveries.filter(f"{TRANSACTION_ID_COL} IS NOT NULL").groupBy(*keys)
    latest = grouped.agg(F.expr(f"max(struct({', '.join(fields)})) AS last"))
    return latest.select(
        *(name if name in keys else f"last.{name}" for name in deliveries.columns)
    )


def split_redelivered(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries with a non-null ID into known unique rows and possible duplicates.

    Only IDs are shuffled. If the duplicate IDs are too large to broadcast, all rows are treated as possible duplicates.
    """
    valid_df = deliveries.filter(f"{TRANSACTION_ID_COL} IS NOT NULL")
    duplicate_ids = build_narrow_lookup(
        valid_df.groupBy(TRANSACTION_ID_COL).count().filter("count > 1").drop("count"),
        TRANSACTION_ID_COL,
    )
    if not duplicate_ids.is_broadcast:
        return valid_df.limit(0), valid_df
    unique_df, duplicates_df = (
        duplicate_ids.join(valid_df, how).select(*deliveries.columns)
        for how in ("left_anti", "left_semi")
    )
    return unique_df, duplicates_df


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate stored rows with ``get_latest_deliveries``, skipping the shuffle for rows known to be unique."""
    unique_df, duplicates_df = split_redelivered(deliveries)
    return unique_df.unionByName(get_latest_deliveries(duplicates_df))


def find_upsert_candidates(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Select stored rows matching a delivered ID without shuffling them. The Bloom filter may add false positives."""
    ids = deliveries.select(
        F.col(TRANSACTION_ID_COL).try_cast(stored.schema[TRANSACTION_ID_COL].dataType)
    )
    return apply_bloom_filter(
        stored.filter(f"{TRANSACTION_ID_COL} IS NOT NULL"),
        ids,
        bloom_filter_word_count(ids),
    )


def find_existing_ids(stored: DataFrame, deliveries: DataFrame) -> Lookup:
    """Return a lookup of the delivered IDs that already exist in ``stored``, reading only the ID column.

    An aggregation avoids the sort a join would need and reduces each ID to one row per task before the shuffle.
    """
    ids = stored.selectExpr(TRANSACTION_ID_COL, "true AS held").union(
        deliveries.selectExpr(TRANSACTION_ID_COL, "false AS held")
    )
    match_flags = (
        ids.dropna()
        .groupBy(TRANSACTION_ID_COL)
        .agg(F.expr("bool_or(held) AND bool_or(NOT held) AS known"))
    )
    return build_narrow_lookup(
        match_flags.filter("known").select(TRANSACTION_ID_COL), TRANSACTION_ID_COL
    )


def upsert_deliveries(
    stored: DataFrame, deliveries: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Upsert the latest delivery for each ID, replacing all stored rows with that ID or inserting it if new.

    Pass precomputed IDs from ``find_upsert_candidates`` as ``candidates`` to avoid a scan.
    """
    if candidates is None:
        candidates = find_upsert_candidates(stored, deliveries)
    unchanged_df = find_existing_ids(candidates, deliveries).join(stored, "left_anti")
    return (
        deduplicate_deliveries(deliveries)
        .select(*stored.columns)
        .unionByName(unchanged_df)
    )


def drop_stale_deliveries(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop deliveries that arrived no later than the delivery already stored for the same payment, if any."""
    arrival_order = F.struct(*ARRIVAL_ORDER_COLUMNS)
    stored_arrivals = stored.filter("delivery_id IS NOT NULL").select(
        TRANSACTION_ID_COL, arrival_order.alias("folded")
    )
    if stored_arrivals.isEmpty():
        return deliveries
    arrival_lookup = Lookup(
        stored_arrivals.join(
            deliveries.select(TRANSACTION_ID_COL).distinct(),
            TRANSACTION_ID_COL,
            "left_semi",
        ),
        [TRANSACTION_ID_COL],
    )
    is_fresh = F.isnull("folded") | (arrival_order > F.col("folded"))
    return (
        arrival_lookup.join(deliveries, "left")
        .filter(is_fresh)
        .select(*deliveries.columns)
    )


def arrival_batches(
    feed: DataFrame, batch_interval: timedelta
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a content-based batch ID and a DataFrame for each arrival time window, oldest first.

    A batch ID is stable until its window receives another delivery. A job that tracks batch IDs can
    therefore skip completed batches and reprocess any that were incomplete on its previous run.
    """
    batches = feed.groupBy(
        period_index(F.col("received_at"), int(batch_interval.total_seconds())).alias(
            "period"
        )
    ).agg(
        F.expr("min(received_at) AS first"),
        F.expr("max(received_at) AS last"),
        F.expr("concat(count(*), '_', hex(bit_xor(xxhash64(delivery_id)))) AS content"),
    )
    for period, start, end, fingerprint in sorted(batches.collect()):
        yield f"{period}_{fingerprint}", feed.filter(
            F.col("received_at").between(
                timestamp_ntz_literal(start), timestamp_ntz_literal(end)
            )
        )
