"""End-to-end tests for batch jobs: outputs, reports, idempotency and recovery from interruptions."""

from datetime import datetime, timedelta

import pytest

from riskloom.cli import main
from riskloom.operators.cleaning import clean_transactions
from riskloom.operators.customers import customer_features
from riskloom.plans import ingest, rescoring, upkeep
from riskloom.plans.feature_table import (
    FeatureSettings,
    build_feature_table,
    exports_to_feature_table,
)
from riskloom.plans.profile import profile_exports
from riskloom.plans.reports import load_report
from riskloom.queries import customers as queries
from riskloom.queries.common import CUSTOMERS_CTE, customers_sql
from riskloom.queries.history import REFRESH_CUSTOMER_FEATURES_SQL
from riskloom.queries.ingest import CSV_RECORDS_CTE
from riskloom.queries.segments import risk_share
from riskloom.schema import InputError
from riskloom.sources.inputs import read_table
from riskloom.sources.tables import Table
from tests.support import (
    assert_same_rows,
    make_feed_record,
    make_df,
    make_transaction,
    run_sql,
    get_shuffle_columns,
    stop_before_writing,
    collect_sorted_tuples,
)

# Synthetic exports; the second deliberately has an unclosed quote, an extra field and an invalid timestamp.
EXPORTS = {
    "a.csv": "﻿TransactionId,CustomerId,TransactionStartTime,Amount,Value\r\n"
    "1,1,2018-10-01T10:00:00+03:00,10,10\r\n"
    "2,2,2019-01-01T10:00:00Z,500,500\r\n"
    "3,2,2019-01-02T10:00:00Z,-500,500",
    "later exports/b [1].csv": 'Memo,Amount,"CustomerId",TransactionStartTime,TransactionId\n'
    + '"gift, ""wrapped""",90000,3,2019-02-04T10:00:00Z,4\n' * 9
    + '\n"unclosed,1,3,2019-02-04T10:00:00Z,5\n'
    ",1,3,2019-02-04T10:00:00Z,6,extra\n"
    "NA,NA,4,soon\n",
}
HISTORY_ROWS = [
    make_transaction(1, 10),
    make_transaction(1, 10),
    make_transaction(2, 11),
    make_transaction(3, 12),
    make_transaction(3, 12),
    make_transaction(None, 12),
]
FEED_ROWS = [
    make_feed_record(2, "2019-02-11", make_transaction(1, 11, amount=5.0)),
    make_feed_record(1, "2019-02-11", make_transaction(1, 13, amount=4.0)),
    make_feed_record(3, "2019-02-12", make_transaction(4, 14)),
    make_feed_record(4, "2019-02-25", make_transaction(None, 15)),
    make_feed_record(
        0, "2019-03-10", make_transaction(4, 16, "2019-03-09T00:00:00Z", float("nan"))
    ),
]
EXPECTED_MERGED_ROWS = [
    (None, 12, 100),
    (1, 11, 5),
    (2, 11, 100),
    (3, 12, 100),
    (3, 12, 100),
    (4, 16, None),
]
NEW_SNAPSHOT = datetime(2019, 3, 11)


@pytest.fixture
def exports(tmp_path):
    for name, text in EXPORTS.items():
        path = tmp_path / "exports" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "exports")


@pytest.fixture
def history(spark):
    return make_df(spark, "transactions", HISTORY_ROWS)


@pytest.fixture
def feed(spark):
    return make_df(spark, "transaction_feed", FEED_ROWS)


def test_cli_builds_feature_table_from_exports(spark, exports, output):
    main(
        [
            "features-from-csv",
            "--exports",
            exports,
            "--output",
            output,
            "--snapshot",
            "2019-02-06",
        ]
    )
    features_df = Table(spark, f"{output}/customers").read()
    assert len(features_df.columns) == 16
    assert collect_sorted_tuples(
        features_df, "CustomerId", "Recency", "Frequency", "Monetary", "is_high_risk"
    ) == [
        (1, 127, 1, 10, 1),
        (2, 34, 2, 1000, 0),
        (3, 1, 9, 810000, 0),
        (4, None, 0, 0, None),
    ]
    report = load_report(spark, output)
    assert report["quarantined_lines"] == {"broken_quoting": 1, "extra_fields": 1}
    assert (
        report["customers"],
        report["unlabelled_customers"],
        report["label_shares"]["1"],
    ) == (4, 1, 1 / 3)
    assert report["clusters"][report["high_risk_cluster"]]["mean_recency"] == 127
    assert [row["CustomerId"] for row in report["preview"]] == [1, 2, 3, 4]
    assert collect_sorted_tuples(
        Table(spark, f"{output}/unlabelled_customers").read()
    ) == [(4, None, 0, 0)]

    main(
        ["label", "--rfm", f"{output}/customers", "--model", output, "--output", output]
    )
    relabelled_df = Table(spark, f"{output}/labels").read()
    assert collect_sorted_tuples(
        relabelled_df, "CustomerId", "is_high_risk"
    ) == collect_sorted_tuples(features_df, "CustomerId", "is_high_risk")
    with pytest.raises(SystemExit, match="1 customer"):
        main(
            [
                "features",
                "--transactions",
                f"{output}/transactions",
                "--output",
                output,
                "--strict",
            ]
        )


def test_rerun_after_interruption_completes_without_duplicates(spark, exports, output):
    with stop_before_writing("/customers/"):
        exports_to_feature_table(spark, exports, output)
    assert not Table(spark, f"{output}/customers").exists()
    assert exports_to_feature_table(spark, exports, output).count() == 4
    assert Table(spark, f"{output}/transactions").read().count() == 13
    assert collect_sorted_tuples(
        Table(spark, f"{output}/quarantine").read(), "reason", "line_text"
    ) == [
        ("broken_quoting", '"unclosed,1,3,2019-02-04T10:00:00Z,5'),
        ("extra_fields", ",1,3,2019-02-04T10:00:00Z,6,extra"),
    ]


def test_feature_tables_match_sql_on_edge_cases(spark, awkward_tables):
    features_df = queries.customer_feature_table(spark, awkward_tables)
    assert_same_rows(
        features_df.drop("is_high_risk"),
        run_sql(awkward_tables, f"WITH {CUSTOMERS_CTE} FROM customers"),
    )
    label_counts_df = (
        features_df.dropna(subset="is_high_risk").groupBy("is_high_risk").count()
    )
    assert collect_sorted_tuples(label_counts_df) == collect_sorted_tuples(
        risk_share(spark, awkward_tables), "is_high_risk", "customers"
    )
    csv_features_df = queries.csv_to_feature_table(spark, awkward_tables).drop(
        "is_high_risk"
    )
    assert_same_rows(
        csv_features_df,
        run_sql(awkward_tables, f"WITH {CSV_RECORDS_CTE} {customers_sql('records')}"),
    )


def test_feature_job_raises_descriptive_input_errors(spark, history, output):
    with pytest.raises(InputError, match="lacks the column.* Amount, ChannelId"):
        build_feature_table(history.drop("Amount", "ChannelId"), output)
    with pytest.raises(InputError, match="at least 3 usable"):
        build_feature_table(
            history.filter("CustomerId > 10"), output, FeatureSettings(strict=True)
        )


def test_profile_reports_unparseable_records(spark, exports, output):
    profile_exports(spark, exports, output)
    report = load_report(spark, output)
    assert [record["TransactionId"] for record in report["first_records"]] == [
        1,
        2,
        3,
        4,
        4,
    ]
    assert report["column_types"]["TransactionStartTime"] == "timestamp_ntz"
    assert (
        sum(report["quarantined_lines"].values()),
        report["rows_without_readable_time"],
    ) == (2, 1)
    assert Table(spark, f"{output}/amount_density").read().count() == 200


def test_strict_typing_quarantines_or_fails_fast(spark, output):
    raw_df = make_df(
        spark,
        "transactions",
        [
            make_transaction(1, 1),
            make_transaction(2, 1, ""),
            make_transaction(3, 1, None),
            make_transaction(4, 1, "soon"),
        ],
    )
    assert collect_sorted_tuples(
        ingest.load_with_strict_types(raw_df, output), "TransactionId"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(
        Table(spark, f"{output}/quarantine").read(), "TransactionStartTime"
    ) == [("soon",)]
    with pytest.raises(InputError, match="'soon'"):
        ingest.load_with_strict_types(raw_df, output, fail_fast=True)


def test_failing_rows_list_failed_quality_checks(spark, output):
    raw_df = make_df(
        spark,
        "transactions",
        [
            *[make_transaction(1, 1)] * 3,
            make_transaction(2, None, "2019-03-01 00:00:00", Value=5.0),
        ],
    )
    ingest.check_quality(raw_df, output)
    assert collect_sorted_tuples(
        Table(spark, f"{output}/failing_rows").read(),
        "TransactionId",
        "failed_checks",
        "occurrences",
    ) == [
        (1, ["repeated_id", "repeated_row"], 2),
        (2, ["missing_customer", "after_snapshot", "value_mismatch"], 1),
    ]
    with pytest.raises(InputError, match="Amount is string, not double"):
        ingest.check_quality(
            raw_df.withColumn("Amount", raw_df.Amount.cast("string")), output
        )


def merged(history, feed, output, **options):
    return collect_sorted_tuples(
        upkeep.merge_feed(history, feed, output, **options),
        "TransactionId",
        "CustomerId",
        "Amount",
    )


def test_merge_is_idempotent_across_batch_sizes(spark, history, feed, output):
    store = upkeep.PaymentStore(spark, f"{output}/payments")
    assert merged(history, feed, output, span=timedelta(days=1)) == EXPECTED_MERGED_ROWS
    assert (
        collect_sorted_tuples(store.history(), "TransactionId", "CustomerId", "Amount")
        == EXPECTED_MERGED_ROWS
    )
    assert (
        merged(history, feed.filter("delivery_id = 3"), output) == EXPECTED_MERGED_ROWS
    )
    assert (
        merged(history, feed, output, span=timedelta(days=1000)) == EXPECTED_MERGED_ROWS
    )
    assert collect_sorted_tuples(store.quarantined(), "delivery_id", "reason") == [
        (4, "missing_transaction_id")
    ]


def test_interrupted_merge_leaves_consistent_table_and_resumes(
    spark, history, feed, output
):
    with stop_before_writing("/deliveries/", skip=1):
        upkeep.merge_feed(history, feed, output, timedelta(days=7))
    committed_df = upkeep.PaymentStore(spark, f"{output}/payments").read()
    assert collect_sorted_tuples(
        committed_df, "TransactionId", "CustomerId", "Amount"
    ) == [*EXPECTED_MERGED_ROWS[:-1], (4, 14, 100)]
    assert merged(history, feed, output, span=timedelta(days=7)) == EXPECTED_MERGED_ROWS


def test_merge_reprocesses_batch_with_new_records(history, feed, output):
    upkeep.merge_feed(history, feed.filter("delivery_id = 1"), output)
    assert merged(history, feed, output) == EXPECTED_MERGED_ROWS


def test_incremental_refresh_matches_full_rebuild(spark, awkward_tables, output):
    history, feed = (
        read_table(spark, awkward_tables, name)
        for name in ("transactions", "transaction_feed")
    )
    upkeep.refresh_features(
        history, feed.filter("day(received_at) BETWEEN 11 AND 20"), output, NEW_SNAPSHOT
    )
    refreshed_df = upkeep.refresh_features(history, feed, output, NEW_SNAPSHOT)
    assert_same_rows(
        refreshed_df, run_sql(awkward_tables, REFRESH_CUSTOMER_FEATURES_SQL)
    )


def test_resumed_refresh_matches_full_rebuild(history, feed, output):
    with stop_before_writing("/customers/", skip=2):
        upkeep.refresh_features(history, feed, output, NEW_SNAPSHOT)
    refreshed_df = upkeep.refresh_features(history, feed, output, NEW_SNAPSHOT)
    assert collect_sorted_tuples(refreshed_df, "CustomerId", "Recency", "Monetary") == [
        (11, 68, 105),
        (12, 68, 300),
        (16, 2, 0),
    ]
    rebuilt_df = customer_features(
        clean_transactions(upkeep.merge_feed(history, feed, output)), NEW_SNAPSHOT
    )
    assert_same_rows(
        upkeep.refresh_features(history, feed, output, NEW_SNAPSHOT), rebuilt_df
    )


def test_interrupted_compaction_loses_no_data_and_compacted_store_reads_without_shuffle(
    spark, history, feed, output, as_if_large
):
    with stop_before_writing("/deliveries/", skip=1):
        upkeep.merge_feed(history, feed, output, timedelta(days=1000))
    store = upkeep.PaymentStore(spark, f"{output}/payments")
    assert (
        collect_sorted_tuples(store.read(), "TransactionId", "CustomerId", "Amount")
        == EXPECTED_MERGED_ROWS
    )
    assert (
        merged(history, feed, output, span=timedelta(days=1000)) == EXPECTED_MERGED_ROWS
    )
    assert get_shuffle_columns(store.read()) == []


def test_noop_delivery_does_not_recompute_customer(spark, history, output):
    # Transaction 2 is stored once, so its redelivery is a no-op; redelivering transaction 3 deduplicates its two rows.
    feed_rows = [
        make_feed_record(1, "2019-02-11", make_transaction(2, 11)),
        make_feed_record(2, "2019-02-11", make_transaction(3, 12)),
    ]
    refreshed_df = upkeep.refresh_features(
        history, make_df(spark, "transaction_feed", feed_rows), output, NEW_SNAPSHOT
    )
    assert collect_sorted_tuples(refreshed_df, "CustomerId", "Monetary") == [
        (10, 200),
        (11, 100),
        (12, 200),
    ]
    assert set(
        collect_sorted_tuples(
            spark.read.parquet(Table(spark, f"{output}/customers").folders()[-1]),
            "CustomerId",
        )
    ) == {(12,)}


def test_partner_exports_support_string_ids_custom_time_formats_and_arbitrary_columns(
    spark, tmp_path, output
):
    # Synthetic export with one non-numeric amount and one invalid date.
    (tmp_path / "partner.csv").write_text(
        "TransactionId,CustomerId,TransactionStartTime,Amount,Memo,MEMO,amount,a.b `c`,file\n"
        "T-1,C-4406,2019-02-01,10,older,x,x,x,x\n"
        "T-2,C-4406,03/02/2019 23:59,20,apples\n"
        "T-2,C-4406, 2019-02-03 23:59:00 ,20,pears\n"
        "T-3,07,2018-01-01,1O\n"
        "T-4,7,2019-01-01T10:00:00+03:00,500\n"
        "NA,7,31/02/2019 10:00,NA\n"
    )
    format_args = [
        "--time-layouts",
        "YYYY-MM-DD",
        "DD/MM/YYYY hh:mm",
        "--text-columns",
        "Memo",
    ]
    main(
        [
            "features-from-partner",
            "--exports",
            str(tmp_path / "partner.csv"),
            "--output",
            output,
            *format_args,
        ]
    )
    customers_df = Table(spark, f"{output}/customers").read()
    assert collect_sorted_tuples(
        customers_df,
        "CustomerId",
        "Recency",
        "Frequency",
        "Monetary",
        "Memo",
        "untimed_rows",
    ) == [
        ("07", 400, 1, 0, None, 0),
        ("7", 34, 1, 500, None, 1),
        ("C-4406", 1, 3, 50, "pears", 0),
    ]
    assert Table(spark, f"{output}/transactions").read().columns[-4:] == [
        "MEMO_2",
        "a.b `c`",
        "amount_2",
        "file",
    ]
    report = load_report(spark, output)
    assert report["values_nulled_by_typing"] == {"Amount": 1, "TransactionStartTime": 1}
    assert {row["CustomerId"]: row["is_high_risk"] for row in report["preview"]} == {
        "07": 1,
        "7": 0,
        "C-4406": 0,
    }


def test_rescoring_explains_score_changes_and_preserves_previous_scores(
    spark, history, feed, output
):
    terms = [
        (1, "base", None, None, None, -50),
        (2, "Recency", 60.0, None, None, 40),
        (3, "Frequency", 2.0, None, None, -40),
    ]
    rescore_args = (
        history,
        feed,
        make_df(spark, "scorecard_terms", terms),
        output,
        datetime(2019, 2, 5),
        NEW_SNAPSHOT,
    )
    with stop_before_writing("/change_log/"):
        rescoring.rescore(*rescore_args)
    previous_scores = Table(
        spark, f"{rescoring.run_folder(output, datetime(2019, 2, 5))}/scores"
    )
    published_paths = previous_scores.folders()
    assert collect_sorted_tuples(
        rescoring.rescore(*rescore_args).drop("risk_probability")
    ) == [
        (10, "gone", -90, None, None, None, None),
        (11, "same", -50, -50, 40, -40, "Frequency"),
        (12, "changed", -90, -50, 40, 0, "Recency"),
        (16, "new", None, -50, None, None, None),
    ]
    assert previous_scores.folders() == published_paths
    report = load_report(spark, rescoring.run_folder(output, NEW_SNAPSHOT))
    assert (
        report["snapshot"] == "2019-03-11 00:00:00"
        and collect_sorted_tuples(spark.read.parquet(report["scorecard"])) == terms
    )
