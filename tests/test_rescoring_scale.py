"""Check that a scoring run aggregates the transaction history once and avoids a full sort."""

from datetime import datetime

import pytest

from riskloom.operators import customers
from riskloom.operators.cleaning import clean_transactions
from riskloom.operators.customers import customer_totals
from riskloom.plans import rescoring, upkeep
from riskloom.queries.common import read_clean
from tests.support import (
    assert_same_rows,
    make_feed_record,
    make_df,
    make_transaction,
    collect_sorted_tuples,
)

EARLIER = datetime(2019, 2, 5)
LATER = datetime(2019, 3, 11)


def make_history_and_feed(spark):
    feed = make_df(
        spark,
        "transaction_feed",
        [make_feed_record(1, "2019-02-12T00:00:00", make_transaction(2, 20))],
    )
    return make_df(spark, "transactions", [make_transaction(1, 10)]), feed


def test_history_totals_are_reused_across_snapshots(spark, output, monkeypatch):
    aggregated_dfs = []
    for module in (rescoring, upkeep):
        monkeypatch.setattr(
            module,
            "customer_totals",
            lambda clean_df: aggregated_dfs.append(clean_df)
            or customer_totals(clean_df),
        )
    terms_df = make_df(spark, "scorecard_terms", [(1, "base", None, None, None, 5)])
    change_log_df = rescoring.rescore(
        *make_history_and_feed(spark), terms_df, output, EARLIER, LATER
    )
    assert collect_sorted_tuples(change_log_df, "CustomerId", "status") == [
        (10, "same"),
        (20, "new"),
    ]
    assert len(aggregated_dfs) == 1


def test_refresh_ignores_stale_precomputed_totals(spark, output):
    history, feed = make_history_and_feed(spark)
    upkeep.merge_feed(history, feed, output)
    stale_totals_df = customer_totals(clean_transactions(history))
    features_df = upkeep.refresh_features(
        history, feed, output, LATER, totals=stale_totals_df
    )
    assert collect_sorted_tuples(features_df, "CustomerId") == [(10,), (20,)]


def test_history_and_reaggregated_transactions_are_filtered_before_sorting(
    spark, output, monkeypatch
):
    history, feed = make_history_and_feed(spark)
    checkpointed_dfs = []
    original_checkpoint = type(history).checkpoint
    monkeypatch.setattr(
        type(history),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    terms_df = make_df(spark, "scorecard_terms", [(1, "base", None, None, None, 5)])
    rescoring.rescore(history, feed, terms_df, output, EARLIER, LATER)
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString() for df in checkpointed_dfs
    ]
    assert [
        "_marked" in plan for plan in plans if "max(struct(TransactionStartTime" in plan
    ] == [True, True]


def test_totals_sort_about_one_transaction_per_customer(
    spark, medium_tables, monkeypatch
):
    clean_df = read_clean(spark, medium_tables)
    grouped_inputs = []
    original_by_customer = customers._by_customer
    monkeypatch.setattr(
        customers,
        "_by_customer",
        lambda df: grouped_inputs.append(df) or original_by_customer(df),
    )
    totals_df = customers.totals_without_full_sort(customer_totals(clean_df), clean_df)
    assert grouped_inputs[-1].count() < totals_df.count() + 0.1 * clean_df.count()
    assert_same_rows(totals_df, customer_totals(clean_df))


# Synthetic transactions with ties, duplicates, missing values and a deliberately invalid timestamp.
EDGE_CASE_TRANSACTIONS = [
    *[make_transaction(1, 10)] * 2,
    make_transaction(1, 10, "2019-01-01 10:00:00+03:00", ChannelId="zone"),
    make_transaction(None, 10, ChannelId="zzz"),
    make_transaction(2, 11, None, None, ProductId=None),
    make_transaction(2, 11, "soon", float("nan")),
    make_transaction(9, 12, None),
    make_transaction(3, 12, ProductCategory=None),
    make_transaction(None, 13, None, None),
    make_transaction(4, None),
]


@pytest.mark.parametrize(
    "payments", [EDGE_CASE_TRANSACTIONS, EDGE_CASE_TRANSACTIONS[-1:], []]
)
def test_totals_without_full_sort_match_customer_totals_on_edge_cases(
    spark, as_if_large, payments
):
    clean_df = clean_transactions(make_df(spark, "transactions", payments))
    assert_same_rows(
        customers.totals_without_full_sort(customer_totals(clean_df), clean_df),
        customer_totals(clean_df),
    )
