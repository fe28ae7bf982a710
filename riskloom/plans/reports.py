"""Run reports: key job health metrics, logged and saved with the job's output."""

from __future__ import annotations

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.versions import load_document, save_document

log = logging.getLogger(__name__)


def collect_records(summary_df: DataFrame) -> list[dict]:
    """Collect rows to the driver as dicts. Use only for summaries whose size does not grow with the data."""
    return [row.asDict() for row in summary_df.collect()]


def save_report(spark: SparkSession, output: str, **report_fields: Any) -> None:
    for name, value in report_fields.items():
        log.info("%s: %s", name, json.dumps(value, default=str, ensure_ascii=False))
    save_document(spark, f"{output}/report", report_fields)


def load_report(spark: SparkSession, output: str) -> dict:
    """Load the report of the latest run that wrote to ``output``."""
    return load_document(spark, f"{output}/report")
