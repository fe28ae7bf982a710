"""Ingestion jobs for raw transactions: CSV loading, strict type casting and data quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.operators.cleaning import type_strictly
from riskloom.operators.quality import summarize_checks, failing_rows
from riskloom.schema import DEFAULT_SNAPSHOT, TIME_COL, InputError
from riskloom.sources.csv_exports import REJECTED_VALUES_COL, CsvExports, ExportFormat
from riskloom.sources.tables import Table


def load_exports(
    spark: SparkSession,
    exports_path: str,
    output: str,
    export_format: ExportFormat = ExportFormat(),
) -> DataFrame:
    """Load a folder of CSV exports and return the clean transactions.

    Writes the tables ``transactions`` and ``quarantine`` (malformed lines with their rejection reason)
    under ``output``. A rerun overwrites both.
    """
    return publish_exports(
        spark, CsvExports.read(spark, exports_path, export_format), output
    )


def publish_exports(
    spark: SparkSession, csv_exports: CsvExports, output: str
) -> DataFrame:
    """Like ``load_exports``, for files that have already been read."""
    clean_df, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/transactions").replace(
            csv_exports.transactions()
        ),
        lambda: Table(spark, f"{output}/quarantine").replace(csv_exports.malformed()),
    )
    return clean_df


def summarize_load_errors(
    spark: SparkSession, csv_exports: CsvExports, output: str
) -> dict:
    """Summarize ``publish_exports`` errors for a run report.

    Covers quarantined lines by reason, skipped files and rejected values by column.
    """
    quarantine_df, clean_df = (
        Table(spark, f"{output}/{name}").read()
        for name in ("quarantine", "transactions")
    )
    counts_by_reason = dict(sorted(quarantine_df.groupBy("reason").count().collect()))
    report_fields = {
        "quarantined_lines": counts_by_reason,
        "skipped_files": csv_exports.skipped,
    }
    if REJECTED_VALUES_COL in clean_df.columns:
        rejected_counts = (
            clean_df.selectExpr(f"explode({REJECTED_VALUES_COL})")
            .groupBy("key")
            .count()
        )
        report_fields["values_nulled_by_typing"] = dict(
            sorted(rejected_counts.collect())
        )
    return report_fields


def load_with_strict_types(
    raw_df: DataFrame, output: str, fail_fast: bool = False
) -> DataFrame:
    """Return the strictly typed transactions, and write rows with an unparseable timestamp to ``quarantine``.

    With ``fail_fast``, any such row fails the job after the quarantine table is written, so it can be inspected.
    """
    typed_df, rejected_df = type_strictly(raw_df)
    quarantine_df = Table(raw_df.sparkSession, f"{output}/quarantine").replace(
        rejected_df
    )
    if fail_fast and (sample_row := quarantine_df.first()):
        raise InputError(
            f"unreadable {TIME_COL}, such as {sample_row[TIME_COL]!r}; see {output}/quarantine"
        )
    return typed_df


def check_quality(
    raw_df: DataFrame, output: str, snapshot: datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Write the table ``failing_rows`` and return how many rows fail each check."""
    failing_df = Table(raw_df.sparkSession, f"{output}/failing_rows").replace(
        failing_rows(raw_df, snapshot)
    )
    return summarize_checks(failing_df, raw_df.count())
