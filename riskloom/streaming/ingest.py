"""Exactly-once streaming ingestion of CSV exports, with a ledger of per-file load metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.concurrency import run_concurrently
from riskloom.operators.cleaning import add_time_features
from riskloom.schema import AMOUNT_COL, TIME_COL
from riskloom.sources.csv_exports import LINE_BREAK, CsvExports, find_skipped_exports
from riskloom.sources.tables import Table
from riskloom.streaming.base import StreamJob

_LEDGER_METRICS = (
    "loaded_rows",
    "quarantined_lines",
    "empty_lines",
    "untimed_rows",
    "monetary",
)


def ledger_totals(entries: DataFrame, group_by: Column | str) -> DataFrame:
    """Sum the ledger metrics per group, for example per export or per day."""
    return entries.groupBy(group_by).agg(
        *(
            F.expr(f"coalesce(sum({metric}), 0) AS {metric}")
            for metric in _LEDGER_METRICS
        )
    )


class CsvIngestJob(StreamJob):
    """Appends each new file's records to ``transactions``, its malformed lines to ``quarantine``
    and one row to ``ledger``. Files must land atomically. Warns on every start about exports that Spark skips.
    """

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.output}/ledger")

    @property
    def transactions(self) -> Table:
        return Table(self.spark, f"{self.output}/transactions")

    @property
    def quarantine(self) -> Table:
        return Table(self.spark, f"{self.output}/quarantine")

    def start(self, **trigger) -> StreamingQuery:
        find_skipped_exports(self.spark, self.inbox)
        return super().start(**trigger)

    def stream(self) -> DataFrame:
        return (
            self.reader()
            .text(self.inbox, lineSep=LINE_BREAK)
            .select("value", "_metadata")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        exports = CsvExports(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.transactions.append(
                add_time_features(exports.transactions(with_file=True)), batch_id
            ),
            lambda: self.quarantine.append(exports.malformed(), batch_id),
        )
        # Read the batch back so that the ledger reflects the rows actually committed.
        entries = exports.files().select("file")
        for metrics_df in (
            self.transactions.read_batch(batch_id).selectExpr(
                "file",
                "1 AS loaded_rows",
                f"int({TIME_COL} IS NULL) AS untimed_rows",
                f"abs({AMOUNT_COL}) AS monetary",
            ),
            self.quarantine.read_batch(batch_id).selectExpr(
                "file", "1 AS quarantined_lines"
            ),
            exports.blank().selectExpr("file", "1 AS empty_lines"),
        ):
            entries = entries.unionByName(metrics_df, allowMissingColumns=True)
        self.table.append(ledger_totals(entries, "file"), batch_id)
