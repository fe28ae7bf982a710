"""Test customer-level features against hand-computed values."""

from datetime import date, datetime

import pytest

from riskloom.operators import customers
from riskloom.operators.cleaning import clean_transactions
from riskloom.operators.history import rfm_at_requests, rfm_at_snapshots
from riskloom.schema import InputError
from tests.support import (
    assert_same_rows,
    make_df,
    make_transaction,
    collect_sorted_tuples,
)

TRANSACTIONS = [
    make_transaction(1, 1, "2019-02-04T23:00:00Z", 1000.0),
    make_transaction(2, 1, "2019-01-10T08:30:15Z", -50.0, ProductCategory="games"),
    make_transaction(3, 1, "2018-12-31T23:59:59Z", 250.0, ProductCategory="games"),
    make_transaction(4, 2, "2018-11-15T02:00:00Z", 500.0),
    make_transaction(5, 3, "2019-02-05T01:00:00Z", -200.0, ProductCategory="music"),
    make_transaction(6, 4, "2019-01-20T12:00:00Z", 100.0),
    make_transaction(7, 4, "2019-01-20T12:00:00Z", -100.0, ProductCategory="games"),
    make_transaction(8, 5, "not-a-date", 70.0),
    make_transaction(
        9, 6, "2019-01-01T00:00:00Z", float("nan"), ProductCategory="music"
    ),
    make_transaction(None, 6, "2019-01-02T00:00:00Z", None, ProductCategory=None),
    make_transaction(11, None, "2019-01-03T00:00:00Z", 999.0),
]


@pytest.fixture
def clean(spark):
    return clean_transactions(make_df(spark, "transactions", TRANSACTIONS))


def test_customer_features_match_expected_values(clean):
    features_df = customers.customer_features(clean).selectExpr(
        "*", "round(std_amount, 4) AS std"
    )
    columns = (
        "CustomerId",
        "total_amount",
        "avg_amount",
        "std",
        "Frequency",
        "Recency",
        "Monetary",
        "ProductCategory",
    )
    assert collect_sorted_tuples(features_df, *columns) == [
        (1, 1200, 400, 540.8327, 3, 0, 1300, "books"),
        (2, 500, 500, 0, 1, 81, 500, "books"),
        (3, -200, -200, 0, 1, -1, 200, "music"),
        (4, 0, 0, 141.4214, 2, 15, 200, "games"),
        (5, 70, 70, 0, 1, None, 70, "books"),
        (6, 0, None, 0, 1, 34, 0, None),
    ]


def test_single_aggregation_matches_joined_aggregations(clean):
    features_df = customers.customer_features(clean)
    joined_df = (
        customers.spending_statistics(clean)
        .join(customers.rfm(clean), "CustomerId")
        .join(customers.get_latest_transactions(clean), "CustomerId", "left")
    )
    assert_same_rows(features_df, joined_df.select(*features_df.columns))


@pytest.mark.parametrize(
    "cut", ["TransactionId < 3", "Amount > 0", "TransactionId = 9", "true"]
)
def test_combined_partial_totals_match_full_totals(clean, cut):
    partial_totals = (
        customers.customer_totals(clean.filter(f"({cut}) IS {negation} TRUE"))
        for negation in ("", "NOT")
    )
    assert_same_rows(
        customers.combine_totals(*partial_totals), customers.customer_totals(clean)
    )


def test_latest_transactions_ignore_duplicates_and_row_order(clean):
    shuffled_df = clean.union(clean).repartition(5)
    assert_same_rows(
        customers.get_latest_transactions(shuffled_df),
        customers.get_latest_transactions(clean),
    )


def test_supports_string_ids(clean):
    id_exprs = (
        "concat('T', TransactionId) AS TransactionId",
        "concat('K', CustomerId) AS CustomerId",
    )
    string_ids_df = clean.selectExpr(*id_exprs, *clean.columns[2:])
    assert collect_sorted_tuples(
        customers.customer_features(string_ids_df), "CustomerId", "Frequency"
    )[:2] == [("K1", 3), ("K2", 1)]


def test_cleaning_is_idempotent(clean):
    assert "Value" not in clean.columns
    assert_same_rows(clean_transactions(clean), clean)


def test_error_lists_missing_columns(clean):
    with pytest.raises(InputError, match="ProductId, ChannelId"):
        customers.customer_features(clean.drop("ChannelId", "ProductId"))


def test_longest_gap_within_and_across_seconds_and_hours(spark):
    times_by_customer = {
        1: ["10:00:00", "10:00:00"],
        2: ["10:00:00.1", "10:00:00.9"],
        3: ["10:00:00.9", "10:50:00.1", "11:10:00", "11:20:00"],
        4: ["09:59:00", "12:00:00", "12:30:00"],
    }
    rows = [
        make_transaction(1, customer_id, f"2019-01-01 {time}")
        for customer_id, times in times_by_customer.items()
        for time in times
    ]
    features_df = customers.temporal_features(make_df(spark, "transactions", rows))
    expected = [(1, 10, None), (2, 10, 0), (3, 10, 2999), (4, 12, 7260)]
    assert (
        collect_sorted_tuples(
            features_df, "CustomerId", "usual_hour", "longest_gap_seconds"
        )
        == expected
    )


def test_snapshot_rfm_includes_only_strictly_earlier_transactions(clean):
    snapshots_df = rfm_at_snapshots(clean, [date(2019, 1, 2), date(2019, 1, 1)]).filter(
        "CustomerId != 2"
    )
    assert collect_sorted_tuples(snapshots_df) == [
        (date(2019, 1, 1), 1, 0, 1, 250),
        (date(2019, 1, 2), 1, 1, 1, 250),
        (date(2019, 1, 2), 6, 1, 1, 0),
    ]


def test_request_rfm_excludes_transactions_at_request_time(spark, clean):
    paid_at = datetime(2019, 1, 10, 8, 30, 15)
    requests = [
        (1, 1, paid_at),
        (1, 1, paid_at),
        (2, 1, paid_at.replace(microsecond=1)),
        (3, 5, paid_at),
        (4, None, paid_at),
    ]
    rfm_df = rfm_at_requests(make_df(spark, "score_requests", requests), clean)
    expected = [(1, 9, 1, 250), (2, 0, 2, 300), (3, None, 0, 0), (4, None, 0, 0)]
    assert (
        collect_sorted_tuples(rfm_df, "request_id", "Recency", "Frequency", "Monetary")
        == expected
    )
