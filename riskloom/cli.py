"""Run one of the batch or stream jobs: ``python -m riskloom <job> --help`` lists its options.

Inputs are Parquet paths or tables that an earlier job published. Spark settings come from
spark-submit or spark-defaults.conf.
"""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import clean_transactions
from riskloom.operators.customers import customer_features, features_at
from riskloom.operators.kmeans import KMeansSettings
from riskloom.operators.risk_ranks import RiskRule
from riskloom.plans import (
    feature_table,
    forecast,
    ingest,
    profile,
    rescoring,
    scoring,
    segmentation,
    training,
    upkeep,
)
from riskloom.schema import DEFAULT_SNAPSHOT, InputError
from riskloom.sources.csv_exports import ExportFormat
from riskloom.sources.inputs import read_input
from riskloom.sources.tables import Table
from riskloom.streaming.base import StreamJob
from riskloom.streaming.customers import CustomerFeaturesJob, InactivityPeriodsJob
from riskloom.streaming.dedupe import DeduplicateDeliveriesJob
from riskloom.streaming.ingest import CsvIngestJob
from riskloom.streaming.monitoring import AmountOutliersJob, HourlyActivityJob
from riskloom.streaming.requests import ScoreRequestsJob

Job = Callable[[SparkSession, Namespace], None]

_TABLES = {
    "transactions": "transactions",
    "feed": "deliveries of the payment feed",
    "customers": "customer features, as the features job publishes them",
    "totals": "the customers table of refresh-features or watch-customers",
    "rfm": "any table with CustomerId, Recency, Frequency and Monetary",
    "labels": "CustomerId and risk_label from credit review",
    "terms": "the terms of a scorecard",
}
_OPTIONS = {
    **{
        name: {"required": True, "metavar": "PATH", "help": text}
        for name, text in _TABLES.items()
    },
    "output": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the job keeps all that it writes",
    },
    "exports": {
        "required": True,
        "metavar": "FOLDER",
        "help": "CSV files, each with its own header",
    },
    "inbox": {"required": True, "metavar": "FOLDER", "help": "where new files land"},
    "model": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the output of the job that saved the model",
    },
    "scores": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the scores table of the scorecard job",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '1 minute'; by default, catch up and stop",
    },
    "snapshot": {
        "type": datetime.fromisoformat,
        "default": DEFAULT_SNAPSHOT,
        "help": "when Recency is measured",
    },
    "earlier": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the snapshot of the run to compare with",
    },
    "snapshots": {
        "type": date.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "days to train, test and score",
    },
    "id-type": {
        "choices": ["string", "bigint"],
        "default": "string",
        "help": "of TransactionId and CustomerId",
    },
    "time-layouts": {
        "nargs": "*",
        "default": [],
        "metavar": "LAYOUT",
        "help": "such as 'DD/MM/YYYY hh:mm'",
    },
    "text-columns": {
        "nargs": "*",
        "default": [],
        "metavar": "NAME",
        "help": "more attributes of the latest payment",
    },
    "test-start": {
        "type": datetime.fromisoformat,
        "default": training.FRAUD_TEST_START,
        "help": "end of training",
    },
    "clusters": {"type": int, "default": KMeansSettings.k},
    "seed": {"type": int, "default": KMeansSettings.seed},
    "rule": {
        "choices": [rule.value for rule in RiskRule],
        "default": RiskRule.STANDARD.value,
    },
    "fail-fast": {"action": "store_true", "help": "fail on any unreadable time"},
    "strict": {
        "action": "store_true",
        "help": "fail on customers who cannot be labelled",
    },
}
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job_fn: Job) -> Job:
        _JOBS[name] = job_fn, (*options, "output")
        return job_fn

    return register


def _build_feature_settings(args: Namespace) -> feature_table.FeatureSettings:
    snapshot = getattr(args, "snapshot", DEFAULT_SNAPSHOT)
    return feature_table.FeatureSettings(
        snapshot,
        KMeansSettings(args.clusters, args.seed),
        RiskRule(args.rule),
        args.strict,
    )


def _build_customer_features(args: Namespace) -> DataFrame:
    return customer_features(clean_transactions(args.transactions), args.snapshot)


def _run_stream(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


@_register_job("load", "exports")
def _load_exports(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into a typed transaction table."""
    ingest.load_exports(spark, args.exports, args.output)


@_register_job("profile", "exports")
def _profile_exports(spark: SparkSession, args: Namespace) -> None:
    """Report on the shape, completeness and distributions of CSV exports."""
    profile.profile_exports(spark, args.exports, args.output)


@_register_job("type-strictly", "transactions", "fail-fast")
def _cast_strictly(spark: SparkSession, args: Namespace) -> None:
    """Cast raw transactions to strict types with UTC timestamps, rejecting unparseable ones."""
    typed_df = ingest.load_with_strict_types(
        args.transactions, args.output, args.fail_fast
    )
    Table(spark, f"{args.output}/transactions").replace(typed_df)


@_register_job("check", "transactions", "snapshot")
def _validate_transactions(spark: SparkSession, args: Namespace) -> None:
    """Validate raw transactions against the customer job's assumptions."""
    ingest.check_quality(args.transactions, args.output, args.snapshot).show()


@_register_job(
    "features", "transactions", "snapshot", "clusters", "seed", "rule", "strict"
)
def _publish_features(spark: SparkSession, args: Namespace) -> None:
    """Publish the customer table with the proxy risk label."""
    feature_table.build_feature_table(
        args.transactions, args.output, _build_feature_settings(args)
    )


@_register_job(
    "features-from-csv", "exports", "snapshot", "clusters", "seed", "rule", "strict"
)
def _publish_features_from_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports and publish their customer table."""
    feature_table.exports_to_feature_table(
        spark, args.exports, args.output, _build_feature_settings(args)
    )


@_register_job(
    "features-from-partner",
    *(
        "exports",
        "id-type",
        "time-layouts",
        "text-columns",
        "snapshot",
        "clusters",
        "seed",
        "rule",
        "strict",
    ),
)
def _publish_features_from_partner(spark: SparkSession, args: Namespace) -> None:
    """Publish the customer table from CSV exports with string ids, custom timestamp formats or extra columns."""
    export_format = ExportFormat(
        args.id_type, args.time_layouts, args.text_columns, lossless=True
    )
    settings = _build_feature_settings(args)
    feature_table.partner_exports_to_feature_table(
        spark, args.exports, args.output, export_format, settings
    )


@_register_job("risk-target", "rfm", "clusters", "seed", "rule", "strict")
def _add_risk_target(spark: SparkSession, args: Namespace) -> None:
    """Add the proxy risk label to any RFM table."""
    feature_table.publish_risk_labels(
        args.rfm, args.output, _build_feature_settings(args)
    )


@_register_job("merge-feed", "transactions", "feed")
def _merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Upsert the feed into the stored payments."""
    upkeep.merge_feed(args.transactions, args.feed, args.output)


@_register_job("refresh-features", "transactions", "feed")
def _refresh_features(spark: SparkSession, args: Namespace) -> None:
    """Upsert the feed and update the affected customers."""
    upkeep.refresh_features(args.transactions, args.feed, args.output, DEFAULT_SNAPSHOT)


@_register_job("snapshot-features", "totals", "snapshot")
def _snapshot_features(spark: SparkSession, args: Namespace) -> None:
    """Publish features as of a snapshot from incrementally maintained customer aggregates."""
    Table(spark, f"{args.output}/features").replace(
        features_at(args.totals, args.snapshot)
    )


@_register_job("fit-segments", "rfm")
def _fit_segments(spark: SparkSession, args: Namespace) -> None:
    """Fit the segmentation model, recording every iteration for auditing."""
    segmentation.fit_with_audit_trail(args.rfm, args.output)


@_register_job("label", "rfm", "model")
def _label_customers(spark: SparkSession, args: Namespace) -> None:
    """Label customers using a saved segmentation model."""
    Table(spark, f"{args.output}/labels").replace(
        segmentation.load_segment_model(spark, args.model).assign(args.rfm)
    )


@_register_job("encode", "customers", "labels")
def _encode(spark: SparkSession, args: Namespace) -> None:
    """Fit a weight-of-evidence encoding and apply it to every customer."""
    scoring.publish_encoded_customers(args.customers, args.labels, args.output)


@_register_job("scorecard", "customers", "terms")
def _publish_scorecard(spark: SparkSession, args: Namespace) -> None:
    """Publish every customer's scorecard points and risk probability."""
    scoring.publish_scores(args.customers, args.terms, args.output)


@_register_job("rescore", "transactions", "feed", "terms", "earlier", "snapshot")
def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Apply the feed, publish new scores and log why each one changed."""
    rescoring.rescore(
        args.transactions,
        args.feed,
        args.terms,
        args.output,
        args.earlier,
        args.snapshot,
    )


@_register_job("test-inputs", "customers", "labels")
def _test_feature_significance(spark: SparkSession, args: Namespace) -> None:
    """Test the statistical significance of each weight-of-evidence feature."""
    scoring.publish_input_significance(args.customers, args.labels, args.output).show()


@_register_job("forecast-silence", "transactions", "snapshots")
def _forecast_inactivity(spark: SparkSession, args: Namespace) -> None:
    """Predict each customer's probability of making no payment in the next 30 days."""
    forecast.forecast_silence(args.transactions, args.snapshots, args.output)


@_register_job("train-proxy", "transactions", "snapshot")
def _train_proxy(spark: SparkSession, args: Namespace) -> None:
    """Derive the proxy label, train on it and score every customer."""
    training.train_on_proxy(_build_customer_features(args), args.output)


@_register_job("train-logistic", "customers", "labels")
def _train_logistic(spark: SparkSession, args: Namespace) -> None:
    """Train the interpretable model and score every customer."""
    training.train_logistic(args.customers, args.labels, args.output)


@_register_job("train-boosted", "customers", "labels")
def _train_boosted(spark: SparkSession, args: Namespace) -> None:
    """Train the boosted challenger and score every customer."""
    training.train_boosted(args.customers, args.labels, args.output)


@_register_job("explain", "customers", "model")
def _explain_scores(spark: SparkSession, args: Namespace) -> None:
    """Decompose each boosted model score into feature contributions."""
    Table(spark, f"{args.output}/explanations").replace(
        training.explain_boosted(args.customers, args.model)
    )


@_register_job("cross-validate", "customers", "labels")
def _cross_validate(spark: SparkSession, args: Namespace) -> None:
    """Compare both risk models on the same folds."""
    training.cross_validate(args.customers, args.labels, args.output)


@_register_job("train-fraud", "transactions", "test-start")
def _train_fraud(spark: SparkSession, args: Namespace) -> None:
    """Train the fraud model and predict each payment's fraud probability."""
    training.train_fraud_model(args.transactions, args.output, args.test_start)


@_register_job("watch-exports", "inbox", "every")
def _stream_exports(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports as they land."""
    _run_stream(CsvIngestJob(spark, args.inbox, args.output), args)


@_register_job("watch-redeliveries", "inbox", "every")
def _stream_deduplicated_payments(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate redelivered payments, emitting each payment once."""
    _run_stream(DeduplicateDeliveriesJob(spark, args.inbox, args.output), args)


@_register_job("watch-customers", "inbox", "every")
def _stream_customer_features(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update customer features from the live feed."""
    _run_stream(CustomerFeaturesJob(spark, args.inbox, args.output), args)


@_register_job("watch-hours", "inbox", "every")
def _stream_hourly_metrics(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly metrics per channel."""
    _run_stream(HourlyActivityJob(spark, args.inbox, args.output), args)


@_register_job("watch-outliers", "inbox", "transactions", "every")
def _stream_outliers(spark: SparkSession, args: Namespace) -> None:
    """Flag amounts that are outliers for their category."""
    job = AmountOutliersJob(spark, args.inbox, args.output)
    job.initialize(args.transactions)
    _run_stream(job, args)


@_register_job("watch-silence", "inbox", "transactions", "every")
def _stream_inactivity(spark: SparkSession, args: Namespace) -> None:
    """Track customer inactivity and reactivation."""
    job = InactivityPeriodsJob(spark, args.inbox, args.output)
    job.initialize(args.transactions)
    _run_stream(job, args)


@_register_job("answer-requests", "inbox", "scores", "every")
def _serve_score_requests(spark: SparkSession, args: Namespace) -> None:
    """Serve score requests from the published scores."""
    _run_stream(
        ScoreRequestsJob(spark, args.inbox, args.output, Table(spark, args.scores)),
        args,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (job_fn, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job_fn.__doc__, description=job_fn.__doc__
        )
        for option in options:
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"riskloom {args.job}").getOrCreate()
    for name in _TABLES.keys() & vars(args).keys():
        setattr(args, name, read_input(spark, getattr(args, name)))
    job_fn, _ = _JOBS[args.job]
    try:
        job_fn(spark, args)
    except (InputError, FileNotFoundError) as error:
        raise SystemExit(f"riskloom {args.job}: {error}") from error
