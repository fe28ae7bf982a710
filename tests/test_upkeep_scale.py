"""Test that upserting the feed shuffles IDs rather than full transaction rows."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.operators import deliveries, joins, sieve
from riskloom.plans import upkeep
from riskloom.queries.common import FEED_SNAPSHOT
from riskloom.queries.history import (
    MERGE_FEED_INTO_TRANSACTIONS_SQL,
    REFRESH_CUSTOMER_FEATURES_SQL,
)
from tests.support import (
    assert_same_rows,
    make_feed_record,
    make_df,
    make_transaction,
    run_sql,
    session_settings,
    get_shuffle_columns,
    stop_before_writing,
    write_tables,
)

# Synthetic transactions with duplicates, a shared ID and null IDs, and a feed that spans three batches.
HISTORY_ROWS = [
    *[make_transaction(1, 10)] * 2,
    make_transaction(2, 11),
    make_transaction(2, 12),
    make_transaction(3, None),
    make_transaction(None, 13),
    make_transaction(4, 13),
]
FEED_ROWS = [
    make_feed_record(1, "2019-02-06", make_transaction(1, 11, amount=5.0)),
    make_feed_record(2, "2019-02-06", make_transaction(None, 13)),
    make_feed_record(3, "2019-02-20", make_transaction(2, None)),
    make_feed_record(4, "2019-02-20", make_transaction(5, 14, None, None)),
    make_feed_record(5, "2019-03-06", make_transaction(3, 14)),
    make_feed_record(6, "2019-03-06", make_transaction(3, 14)),
]


@pytest.mark.parametrize("narrow_bytes", [joins.MAX_NARROW_BYTES, 0])
def test_large_insert_heavy_upsert_minimizes_full_row_shuffles(
    spark, monkeypatch, narrow_bytes
):
    monkeypatch.setattr(joins, "MAX_NARROW_BYTES", narrow_bytes)

    def make_batch(start, end, received_at):
        column_exprs = (
            "nullif(id, 7) AS TransactionId",
            f"{received_at}L AS received_at",
            "id AS delivery_id",
        )
        return spark.range(start, end).selectExpr(
            *column_exprs, f"id + {received_at} AS Amount"
        )

    feed_df = (
        make_batch(990, 3000, 1)
        .union(make_batch(2995, 3000, 2))
        .union(make_batch(7, 8, 3))
    )
    expected_df = (
        make_batch(0, 990, 0)
        .union(make_batch(990, 2995, 1))
        .union(make_batch(2995, 3000, 2))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64b"}):
        merged_df = deliveries.upsert_deliveries(make_batch(0, 1000, 0), feed_df)
        assert sum(
            "Amount" in columns for columns in get_shuffle_columns(merged_df)
        ) == (0 if narrow_bytes else 1)
        assert_same_rows(merged_df, expected_df)
        row_counts = [
            split_df.count() for split_df in deliveries.split_redelivered(feed_df)
        ]
        assert row_counts == ([2005, 10] if narrow_bytes else [0, 2015])


def with_read_counter(df, accumulator):
    """Return the same rows, incrementing the accumulator each time a row is read."""
    return df.filter(
        F.udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
    )


def test_refresh_scans_feed_once_per_batch_and_searches_history_once(
    spark, output, monkeypatch
):
    history_reads = spark.sparkContext.accumulator(0)
    feed_reads = spark.sparkContext.accumulator(0)
    original_history = upkeep.PaymentStore.history
    monkeypatch.setattr(
        upkeep.PaymentStore,
        "history",
        lambda store: with_read_counter(original_history(store), history_reads),
    )
    feed_df = with_read_counter(
        make_df(spark, "transaction_feed", FEED_ROWS), feed_reads
    )
    upkeep.refresh_features(
        make_df(spark, "transactions", HISTORY_ROWS),
        feed_df,
        output,
        FEED_SNAPSHOT,
        timedelta(days=10),
    )
    assert feed_reads.value == (1 + 3) * len(FEED_ROWS)
    # Four scans (totals, lookup, recount, compaction), plus two checks for compacted rows that Parquet statistics usually prune.
    assert history_reads.value <= (4 + 2) * len(HISTORY_ROWS)


@pytest.mark.parametrize("stopped_at", ["/customers/", "/deliveries/"])
def test_resumed_refresh_replaces_rows_from_earlier_and_pending_batches(
    spark, tmp_path, output, stopped_at
):
    data_dir = write_tables(
        tmp_path, transactions=HISTORY_ROWS, transaction_feed=FEED_ROWS
    )
    refresh_args = (
        make_df(spark, "transactions", HISTORY_ROWS),
        make_df(spark, "transaction_feed", FEED_ROWS),
        output,
        FEED_SNAPSHOT,
    )
    with stop_before_writing(stopped_at, skip=2):
        upkeep.refresh_features(*refresh_args)
    assert_same_rows(
        upkeep.refresh_features(*refresh_args),
        run_sql(data_dir, REFRESH_CUSTOMER_FEATURES_SQL),
    )
    transactions_df = upkeep.PaymentStore(spark, f"{output}/payments").read()
    assert_same_rows(
        transactions_df, run_sql(data_dir, MERGE_FEED_INTO_TRANSACTIONS_SQL)
    )


def test_bloom_filter_false_positives_are_not_replaced(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    existing_df = spark.range(1000).selectExpr(
        "id AS TransactionId", "0 AS received_at", "id AS delivery_id"
    )
    feed_df = spark.range(990, 2000).selectExpr(
        "id AS TransactionId", "1 AS received_at", "id AS delivery_id"
    )
    assert deliveries.find_upsert_candidates(existing_df, feed_df).count() == 1000
    assert_same_rows(
        deliveries.upsert_deliveries(existing_df, feed_df),
        existing_df.filter("TransactionId < 990").union(feed_df),
    )
    assert_same_rows(
        deliveries.upsert_deliveries(existing_df, feed_df.limit(0)), existing_df
    )
