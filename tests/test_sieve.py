"""Test that the Bloom filter has no false negatives and reduces the rows sorted to find the latest transactions."""

import pytest

from riskloom.operators import customers
from riskloom.operators.sieve import SIEVE_WORDS, apply_bloom_filter
from riskloom.schema import ATTRIBUTE_COLUMNS
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(("words", "most"), [(1, 5000), (100, 750), (SIEVE_WORDS, 505)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    df = spark.range(5000).selectExpr("id", "nullif(id % 3, 0) AS part")
    keys_df = df.filter("id % 10 = 0")
    filtered_rows = collect_sorted_tuples(apply_bloom_filter(df, keys_df, words))
    assert (
        set(collect_sorted_tuples(keys_df)) <= set(filtered_rows)
        and len(set(filtered_rows)) == len(filtered_rows) <= most
    )


def test_sorts_only_rows_with_latest_timestamp_per_customer(spark, monkeypatch):
    transactions_df = spark.range(20_000).selectExpr(
        "id AS TransactionId",
        "id % 100 AS CustomerId",
        "if(id % 100 = 0, NULL, timestamp_ntz '2019-01-01' + make_dt_interval(0, 0, 0, id)) AS TransactionStartTime",
        *(f"string(id) AS {name}" for name in ATTRIBUTE_COLUMNS),
    )
    captured_dfs = []
    original_by_customer = customers._by_customer
    monkeypatch.setattr(
        customers,
        "_by_customer",
        lambda df: captured_dfs.append(df) or original_by_customer(df),
    )
    latest_df = customers.get_latest_transactions(transactions_df)
    assert collect_sorted_tuples(latest_df, "CustomerId", "TransactionId") == [
        (customer_id, 19_900 + customer_id) for customer_id in range(100)
    ]
    assert captured_dfs[-1].count() == 99 + 200
