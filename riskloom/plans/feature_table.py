"""The main job: aggregate transactions into a feature table with one row per customer and the proxy risk label."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.operators.cleaning import add_time_features, clean_transactions
from riskloom.operators.customers import (
    FEATURE_INPUTS,
    customer_features,
    customer_totals,
    features_at,
)
from riskloom.operators.kmeans import KMeansSettings
from riskloom.operators.risk_ranks import RiskRule
from riskloom.operators.scaling import VALID_RFM_CONDITION
from riskloom.operators.segments import fit_segments
from riskloom.plans.ingest import summarize_load_errors, publish_exports
from riskloom.plans.reports import collect_records, save_report
from riskloom.schema import (
    AMOUNT_STAT_COLUMNS,
    ATTRIBUTE_COLUMNS,
    CUSTOMER_ID_COL,
    RFM_COLUMNS,
    DEFAULT_SNAPSHOT,
    TIME_COL,
    require_columns,
)
from riskloom.sources.csv_exports import CsvExports, ExportFormat
from riskloom.sources.tables import Table
from riskloom.sources.versions import save_document
from riskloom.sources.workspace import checkpoint

FEATURE_TABLE_COLUMNS = (
    CUSTOMER_ID_COL,
    *AMOUNT_STAT_COLUMNS,
    "transaction_count",
    *RFM_COLUMNS,
    "is_high_risk",
    *ATTRIBUTE_COLUMNS,
)
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class FeatureSettings:
    """Feature table settings. ``strict`` fails the job on customers who cannot be labelled, instead of reporting them."""

    snapshot: datetime = DEFAULT_SNAPSHOT
    clustering: KMeansSettings = KMeansSettings()
    rule: RiskRule = RiskRule.STANDARD
    strict: bool = False


def publish_risk_labels(
    rfm: DataFrame,
    output: str,
    settings: FeatureSettings = FeatureSettings(),
    columns: Sequence[str] = ("*",),
    **report_fields: Any,
) -> DataFrame:
    """Add the proxy label to a stored or checkpointed RFM table, and return the published table.

    Writes under ``output`` the table ``customers``, the RFM values of ``unlabelled_customers``,
    the segment ``model`` and a ``report``: cluster means, the high-risk cluster, the label
    distribution, a preview of the first customers and any extra ``report_fields``.
    """
    spark = rfm.sparkSession
    require_columns(rfm, (CUSTOMER_ID_COL, *RFM_COLUMNS))
    model = fit_segments(rfm, settings.clustering, settings.rule, settings.strict)
    labelled_df = model.label(rfm).select(*columns)
    unlabelled_df = rfm.filter(f"NOT {VALID_RFM_CONDITION}").select(
        CUSTOMER_ID_COL, *RFM_COLUMNS
    )
    published_df, preview, *_ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/customers").replace(labelled_df),
        lambda: collect_records(
            labelled_df.orderBy(CUSTOMER_ID_COL).limit(PREVIEW_ROWS)
        ),
        lambda: Table(spark, f"{output}/unlabelled_customers").replace(unlabelled_df),
        lambda: save_document(spark, f"{output}/model", model.to_json()),
    )
    save_report(spark, output, **report_fields, **model.findings(), preview=preview)
    return published_df


def build_feature_table(
    transactions: DataFrame,
    output: str,
    settings: FeatureSettings = FeatureSettings(),
    **report_fields: Any,
) -> DataFrame:
    """Aggregate raw or clean transactions per customer in one scan and shuffle, then run ``publish_risk_labels``."""
    require_columns(transactions, FEATURE_INPUTS)
    clean_df = add_time_features(clean_transactions(transactions))
    customers = checkpoint(customer_features(clean_df, settings.snapshot))
    report_fields = {"snapshot": settings.snapshot, **report_fields}
    return publish_risk_labels(
        customers, output, settings, FEATURE_TABLE_COLUMNS, **report_fields
    )


def exports_to_feature_table(
    spark: SparkSession,
    exports_path: str,
    output: str,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Load exports as in ``load_exports``, then run ``build_feature_table``; both write under ``output``."""
    csv_exports = CsvExports.read(spark, exports_path)
    transactions = publish_exports(spark, csv_exports, output)
    return build_feature_table(
        transactions,
        output,
        settings,
        **summarize_load_errors(spark, csv_exports, output),
    )


def partner_exports_to_feature_table(
    spark: SparkSession,
    exports_path: str,
    output: str,
    export_format: ExportFormat,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Like ``exports_to_feature_table``, for exports with different IDs, timestamp formats or extra columns.

    Customers also get the format's ``text_columns`` from their latest payment (these act as the final
    tie-breakers) and ``untimed_rows``, a count of null timestamps that reveals a missing timestamp format.
    """
    csv_exports = CsvExports.read(spark, exports_path, export_format)
    attributes = (*ATTRIBUTE_COLUMNS, *export_format.text_columns)
    null_time_count_sql = f"count_if({TIME_COL} IS NULL) AS untimed_rows"
    totals = customer_totals(
        publish_exports(spark, csv_exports, output),
        attributes,
        further=[null_time_count_sql],
    )
    extra_columns = [
        *(f"`{name}`" for name in export_format.text_columns),
        "untimed_rows",
    ]
    customers = checkpoint(
        features_at(totals, settings.snapshot, further=extra_columns)
    )
    report_fields = {
        "snapshot": settings.snapshot,
        **summarize_load_errors(spark, csv_exports, output),
    }
    return publish_risk_labels(
        customers,
        output,
        settings,
        [*FEATURE_TABLE_COLUMNS, *extra_columns],
        **report_fields,
    )
