"""Test streaming jobs per micro-batch, including recovery from crashes between a write and its commit."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom.queries import streams
from riskloom.sources.tables import Table
from riskloom.streaming.base import StreamJob
from riskloom.streaming.customers import CustomerFeaturesJob, InactivityPeriodsJob
from riskloom.streaming.dedupe import DeduplicateDeliveriesJob
from riskloom.streaming.ingest import CsvIngestJob
from riskloom.streaming.monitoring import AmountOutliersJob, HourlyActivityJob
from riskloom.streaming.requests import ScoreRequestsJob
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_feed_record,
    make_df,
    make_transaction,
    run_sql,
    stop_before_writing,
    collect_sorted_tuples,
)


class FileStreamSource:
    def __init__(self, folder):
        folder.mkdir()
        self.folder, self.path = folder, str(folder)

    def land(self, *rows, table="transaction_feed"):
        pq.write_table(
            make_arrow_table(table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def inbox(tmp_path):
    return FileStreamSource(tmp_path / "inbox")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_csv_ingest, streams.STREAM_CSV_INGEST_SQL),
        (streams.stream_drop_redeliveries, streams.STREAM_DROP_REDELIVERIES_SQL),
        (streams.stream_customer_features, streams.STREAM_CUSTOMER_FEATURES_SQL),
        (streams.stream_hourly_activity, streams.STREAM_HOURLY_ACTIVITY_SQL),
        (streams.stream_amount_outliers, streams.STREAM_AMOUNT_OUTLIERS_SQL),
        (streams.stream_silent_spells, streams.STREAM_SILENT_SPELLS_SQL),
        (streams.stream_score_requests, streams.STREAM_SCORE_REQUESTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_rows_are_written_exactly_once_across_crashes(
    spark, awkward_tables, monkeypatch, query, sql
):
    original_catch_up = StreamJob.catch_up
    crashes = []

    def crash_before_commit(job):
        with stop_before_writing(f"{job.table.path}/"):
            original_catch_up(job)

    def crash_after_commit(job):
        def store_and_crash(batch_df, batch_id):
            type(job).store(job, batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(job, "store", store_and_crash)
            original_catch_up(job)

    def crash_then_resume(job):
        crashes.append(crash_after_commit if len(crashes) % 2 else crash_before_commit)
        crashes[-1](job)
        original_catch_up(job)

    monkeypatch.setattr(StreamJob, "catch_up", crash_then_resume)
    assert_same_rows(query(spark, awkward_tables), run_sql(awkward_tables, sql))
    assert len(crashes) == 3


def test_redeliveries_are_deduplicated_regardless_of_lateness(spark, inbox, output):
    job = DeduplicateDeliveriesJob(spark, inbox.path, output)
    original_txn = make_transaction(1, 1, amount=None)
    null_id_txn = make_transaction(None, 1)
    inbox.land(
        make_feed_record(1, "2019-02-12", original_txn),
        make_feed_record(2, "2019-02-11", original_txn),
    )
    job.catch_up()
    inbox.land(
        make_feed_record(3, "2029-01-01", make_transaction(1, 1, amount=float("nan"))),
        make_feed_record(4, "2029-01-01", make_transaction(1, 2, amount=None)),
        make_feed_record(5, "2029-01-01", null_id_txn),
        make_feed_record(6, "2029-01-01", null_id_txn),
    )
    job.catch_up()
    assert collect_sorted_tuples(job.result(), "delivery_id") == [
        (2,),
        (4,),
        (5,),
        (6,),
    ]
    assert len(job.result().columns) == 15


def test_state_store_config_applies_to_stream_without_changing_session(
    spark, inbox, output
):
    original_conf = spark.conf.getAll
    inbox.land(
        make_feed_record(1, "2019-02-11", make_transaction(1, 1)),
        make_feed_record(2, "2019-02-11", make_transaction(None, 1)),
    )
    query = DeduplicateDeliveriesJob(spark, inbox.path, output, partitions=3).start(
        availableNow=True
    )
    query.awaitTermination()
    (state_metrics,) = query.lastProgress["stateOperators"]
    assert (
        state_metrics["numShufflePartitions"] == 3
        and "rocksdbGetCount" in state_metrics["customMetrics"]
    )
    assert state_metrics["numRowsTotal"] == 1
    assert spark.conf.getAll == original_conf


def test_only_changed_customers_are_written_and_older_transactions_do_not_overwrite_attributes(
    spark, inbox, output
):
    job = CustomerFeaturesJob(spark, inbox.path, output)
    inbox.land(
        make_feed_record(1, "2019-02-11", make_transaction(1, 1, ChannelId="new")),
        make_feed_record(2, "2019-02-11", make_transaction(2, 2)),
    )
    job.catch_up()
    inbox.land(
        make_feed_record(
            3,
            "2019-02-12",
            make_transaction(3, 1, "2018-01-01T00:00:00Z", ChannelId="old"),
        )
    )
    job.catch_up()
    assert collect_sorted_tuples(
        job.result(), "CustomerId", "Frequency", "ChannelId"
    ) == [(1, 2, "new"), (2, 1, "web")]
    assert collect_sorted_tuples(job.table.read_batch(1), "CustomerId") == [(1,)]


def test_late_and_invalid_deliveries_are_quarantined_in_single_file_batches(
    spark, inbox, output
):
    inbox.land(
        make_feed_record(1, "2019-01-02 10:00:00", make_transaction(1, 1)),
        make_feed_record(2, "2019-01-02 10:00:01", make_transaction(2, 1)),
    )
    inbox.land(
        make_feed_record(3, "2018-01-01", make_transaction(3, 1)),
        make_feed_record(4, "2019-01-01", make_transaction(4, 1, "soon")),
    )
    inbox.land(
        make_feed_record(5, "2019-01-01", make_transaction(5, 1, ChannelId=None))
    )
    job = HourlyActivityJob(spark, inbox.path, output, max_bytes_per_batch=1)
    job.catch_up()
    assert job.table.has_batch(2)
    assert collect_sorted_tuples(job.result()) == [
        (datetime(2019, 1, 1, 10), "web", 2, 0, 200)
    ]
    assert collect_sorted_tuples(job.set_aside.read(), "delivery_id", "reason") == [
        (2, "late"),
        (4, "no_time"),
        (5, "no_channel"),
    ]


def test_outlier_bounds_are_preserved_on_restart(spark, inbox, output):
    history_df = make_df(
        spark,
        "transactions",
        [make_transaction(i, 1, amount=float(i)) for i in range(5)],
    )
    AmountOutliersJob(spark, inbox.path, output).initialize(history_df)
    restarted_job = AmountOutliersJob(spark, inbox.path, output)
    restarted_job.initialize(history_df.withColumn("Amount", F.col("Amount") * 1000))
    inbox.land(
        *(
            make_feed_record(
                i,
                "2019-02-11",
                make_transaction(i, 1, amount=float(i), ProductCategory="unseen"),
            )
            for i in (6, 7)
        )
    )
    restarted_job.catch_up()
    assert collect_sorted_tuples(restarted_job.result()) == [(7, 7, 1, 7, -2, 6)]


def test_inactivity_periods_are_opened_closed_split_and_retracted(spark, inbox, output):
    job = InactivityPeriodsJob(spark, inbox.path, output)
    job.initialize(
        make_df(spark, "transactions", [make_transaction(1, 1, "2019-01-01 00:00:00")])
    )

    def ingest_and_get_periods(*days):
        inbox.land(
            *(
                make_feed_record(
                    1, "2019-03-10", make_transaction(2, 1, f"2019-{day} 00:00:00")
                )
                for day in days
            )
        )
        job.catch_up()
        periods = collect_sorted_tuples(job.spells(datetime(2019, 3, 11)))
        return [
            (f"{start:%m-%d}", end and f"{end:%m-%d}", duration_days)
            for _, start, end, duration_days in periods
        ]

    assert ingest_and_get_periods() == [("01-01", None, 69)]
    assert ingest_and_get_periods("03-05") == [("01-01", "03-05", 63)]
    assert ingest_and_get_periods("01-31") == [
        ("01-01", "01-31", 30),
        ("01-31", "03-05", 33),
    ]
    assert ingest_and_get_periods("01-02", "02-20") == []


def test_requests_are_answered_once_using_scores_at_processing_time(
    spark, inbox, output
):
    scores_table = Table(spark, f"{output}/scores")
    requested_at = datetime(2019, 1, 1)
    job = ScoreRequestsJob(spark, inbox.path, output, scores_table)
    for points, requests in (
        (10, [(1, 7, requested_at)]),
        (20, [(1, 7, requested_at), (2, 7, requested_at), (3, 8, requested_at)]),
    ):
        scores_table.replace(
            spark.sql(
                f"SELECT 7L AS CustomerId, {points}L AS total_points, 0.5D AS risk_probability"
            )
        )
        inbox.land(*requests, table="score_requests")
        job.catch_up()
    responses = collect_sorted_tuples(
        job.result(), "request_id", "status", "total_points"
    )
    assert responses == [(1, "scored", 10), (2, "scored", 20), (3, "no_history", None)]


def test_running_csv_ingest_picks_up_new_exports(spark, inbox, output, tmp_path):
    job = CsvIngestJob(spark, inbox.path, output)
    query = job.start(processingTime="100 milliseconds")
    try:
        # Synthetic export whose last line is deliberately truncated inside a quoted field.
        (tmp_path / "a.csv").write_text(
            'Amount,TransactionStartTime\n-5,2019-01-02T03:00:00Z\n\n7,"2019\n'
        )
        (tmp_path / "a.csv").rename(inbox.folder / "a.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result().drop("file")) == [(1, 1, 1, 0, 5)]
    assert collect_sorted_tuples(
        job.transactions.read(), "Amount", "TransactionHour", "TransactionDay"
    ) == [(-5, 3, 2)]
    assert collect_sorted_tuples(job.quarantine.read(), "reason") == [
        ("broken_quoting",)
    ]


def test_csv_ingest_warns_about_hidden_files_skipped_by_spark(
    spark, tmp_path, output, caplog
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("seen.csv", "_unseen.csv"):
        (input_dir / name).write_text("TransactionId,CustomerId,Amount\n1,1,5\n")
    job = CsvIngestJob(spark, str(input_dir), output)
    job.catch_up()
    assert job.transactions.read().count() == 1
    assert "_unseen.csv" in caplog.text
