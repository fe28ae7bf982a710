"""Data profiling job: report on the shape, completeness and distributions of CSV exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.categories import top_k_values, value_shares
from riskloom.operators.density import density_curve
from riskloom.operators.distributions import (
    BOX_COLUMNS,
    SUMMARY_COLUMNS,
    Distribution,
    histogram,
)
from riskloom.plans.feature_table import PREVIEW_ROWS
from riskloom.plans.ingest import summarize_load_errors, publish_exports
from riskloom.plans.reports import collect_records, save_report
from riskloom.schema import AMOUNT_COL, FRAUD_COL, TIME_COL
from riskloom.sources.csv_exports import CsvExports
from riskloom.sources.tables import Table

_METRIC_COLUMNS = ("section", "subject", "item", "figure")


def _metrics_from_row(
    summary_df: DataFrame, metric_specs: Sequence[tuple[str, str, str, str]]
) -> DataFrame:
    """Unpivot a single-row DataFrame into metrics, each specified as (section, subject, item, value SQL)."""
    metric_structs = (
        F.struct(*map(F.lit, keys), F.expr(f"double({value_sql})"))
        for *keys, value_sql in metric_specs
    )
    return summary_df.select(F.inline(F.array(*metric_structs)))


def _metrics_from_rows(
    df: DataFrame, section: str, subject_sql: str, item_sql: str, value_sql: str
) -> DataFrame:
    return df.selectExpr(
        f"'{section}'", subject_sql, f"string({item_sql})", f"double({value_sql})"
    )


def _completeness_metrics(clean_df: DataFrame) -> DataFrame:
    counts = clean_df.agg(
        F.expr("count(*) AS _rows"),
        *(F.expr(f"count(`{name}`) AS `{name}`") for name in clean_df.columns),
    )
    shape_specs = [
        ("shape", "table", "rows", "_rows"),
        ("shape", "table", "columns", str(len(clean_df.columns))),
    ]
    return _metrics_from_row(
        counts,
        shape_specs
        + [("non_null", name, "count", f"`{name}`") for name in clean_df.columns],
    )


def _amount_metrics(clean_df: DataFrame) -> DataFrame:
    sections = {"summary": SUMMARY_COLUMNS, "box": BOX_COLUMNS}
    metric_specs = [
        (section, AMOUNT_COL, name, name)
        for section, names in sections.items()
        for name in names
    ]
    return _metrics_from_row(
        Distribution(clean_df, AMOUNT_COL).box_plot(), metric_specs
    )


def compute_profile_metrics(clean_df: DataFrame) -> DataFrame:
    """Profile clean transactions, returning one row per metric, keyed by section, subject and item."""
    sections = run_concurrently(
        clean_df.sparkSession,
        lambda: _completeness_metrics(clean_df),
        lambda: _amount_metrics(clean_df),
        lambda: _metrics_from_rows(
            histogram(clean_df, AMOUNT_COL),
            "histogram",
            f"'{AMOUNT_COL}'",
            "bin",
            "row_count",
        ),
        lambda: _metrics_from_rows(
            top_k_values(clean_df), "top", "feature", "category", "row_count"
        ),
        lambda: _metrics_from_rows(
            value_shares(clean_df, [FRAUD_COL]), "share", "feature", "category", "share"
        ),
    )
    return reduce(
        DataFrame.union, (section.toDF(*_METRIC_COLUMNS) for section in sections)
    )


def profile_exports(spark: SparkSession, exports_path: str, output: str) -> DataFrame:
    """Profile a folder of CSV exports and return the metrics.

    In addition to the ``load_exports`` tables, writes ``figures``, ``amount_density`` and a ``report``
    with column types, the first records, and counts of malformed lines and rows without a valid timestamp.
    """
    csv_exports = CsvExports.read(spark, exports_path)
    clean_df = publish_exports(spark, csv_exports, output)
    metrics, _, first_records, load_errors, null_time_count = run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/figures").replace(
            compute_profile_metrics(clean_df)
        ),
        lambda: Table(spark, f"{output}/amount_density").replace(
            density_curve(clean_df, AMOUNT_COL)
        ),
        lambda: collect_records(csv_exports.transactions(first=PREVIEW_ROWS)),
        lambda: summarize_load_errors(spark, csv_exports, output),
        clean_df.filter(f"{TIME_COL} IS NULL").count,
    )
    save_report(
        spark,
        output,
        column_types=dict(clean_df.dtypes),
        first_records=first_records,
        rows_without_readable_time=null_time_count,
        **load_errors,
    )
    return metrics
