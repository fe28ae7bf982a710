"""Streaming job that responds to each score request once, using the published scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import Lookup
from riskloom.schema import CUSTOMER_ID_COL, REQUEST_TYPES
from riskloom.sources.keys import KeySet
from riskloom.sources.tables import Table
from riskloom.sources.workspace import checkpoint
from riskloom.streaming.base import StreamJob
from riskloom.streaming.dedupe import deduplicate_stream

_STATUS_SQL = f"""CASE WHEN total_points IS NOT NULL THEN 'scored'
    WHEN {CUSTOMER_ID_COL} IS NULL THEN 'no_customer' ELSE 'no_history' END AS status"""


class ScoreRequestsJob(StreamJob):
    """Appends one row per distinct request to ``answers``, deduplicating retries however late they arrive.

    Each micro-batch is joined with the version of ``scores`` that is published at processing time.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, scores: Table, **options
    ):
        super().__init__(spark, inbox, output, **options)
        self._scores = scores

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.output}/answers")

    def stream(self) -> DataFrame:
        return deduplicate_stream(
            self.read_rows(REQUEST_TYPES),
            ["request_id"],
            ["requested_at", CUSTOMER_ID_COL],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = checkpoint(batch_df)
        scores_df = self._scores.read(only=KeySet(requests_df, CUSTOMER_ID_COL))
        responses_df = Lookup(scores_df, [CUSTOMER_ID_COL]).join(requests_df, "left")
        self.table.append(
            responses_df.select(
                *REQUEST_TYPES, F.expr(_STATUS_SQL), "total_points", "risk_probability"
            ),
            batch_id,
        )
