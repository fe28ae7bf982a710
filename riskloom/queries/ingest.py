"""Ingestion queries for raw transactions: CSV parsing, type conversion and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.cleaning import add_time_features
from riskloom.operators.quality import profile_columns, summarize_duplicate_ids
from riskloom.plans.ingest import check_quality, load_exports, load_with_strict_types
from riskloom.queries.common import (
    CLEAN_CTE,
    RAW_COLUMNS_SQL,
    TIME_PATTERN,
    read_clean,
    read_transactions,
    parse_local_time_sql,
)
from riskloom.schema import TRANSACTION_TYPES
from riskloom.sources.archive import export_id, restore_exports
from riskloom.sources.csv_exports import CsvExports
from riskloom.sources.inputs import read_table
from riskloom.sources.workspace import scratch_folder

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"][^,]*|'
CSV_CELLS_CTE = rf"""
split_lines AS (
    SELECT *, trim(line_text, ' ') = '' AS blank,
        regexp_full_match(line_text, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') AS well_quoted,
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
    FROM transaction_lines),
headers AS (SELECT file_id, fields AS header FROM split_lines WHERE line_no = 1),
body AS (
    SELECT *, CASE WHEN blank THEN 'blank' WHEN NOT well_quoted THEN 'broken_quoting'
        WHEN len(fields) > len(header) THEN 'extra_fields' ELSE 'record' END AS status
    FROM split_lines JOIN headers USING (file_id) WHERE line_no > 1),
cells AS (
    SELECT file_id, line_id, name,
        CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')
            THEN field END AS as_string,
        CASE WHEN regexp_full_match(field, ' *[+-]?\d+ *') THEN TRY_CAST(field AS BIGINT) END AS as_bigint,
        CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END AS as_double
    FROM (SELECT file_id, line_id, unnest(header) AS name, unnest(fields) AS field
        FROM body WHERE status = 'record'))"""
_TYPED_CELLS_SQL = ", ".join(
    f"max(as_{dtype}) FILTER (name = '{name}') AS {name}"
    for name, dtype in TRANSACTION_TYPES.items()
)
CSV_RECORDS_CTE = f"""{CSV_CELLS_CTE},
records AS (
    SELECT * EXCLUDE (Value) REPLACE ({parse_local_time_sql("TransactionStartTime")} AS TransactionStartTime)
    FROM (SELECT file_id, {_TYPED_CELLS_SQL} FROM cells GROUP BY file_id, line_id))"""


def restore_archived_exports(spark: SparkSession, sf_dir: str) -> str:
    """Restore the CSV files archived in ``transaction_lines`` and return their directory."""
    return restore_exports(read_table(spark, sf_dir, "transaction_lines"))


def load_clean_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV exports into a typed transaction table, quarantining malformed lines."""
    return load_exports(
        spark, restore_archived_exports(spark, sf_dir), scratch_folder(spark, "load")
    )


LOAD_CLEAN_TRANSACTIONS_SQL = (
    f"WITH {CSV_RECORDS_CTE} SELECT * EXCLUDE (file_id) FROM records"
)


def malformed_csv_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quarantined lines with their file ID and rejection reason, for reporting to the merchant."""
    malformed_df = CsvExports.read(
        spark, restore_archived_exports(spark, sf_dir)
    ).malformed()
    return malformed_df.select(
        export_id(F.col("file")).alias("file_id"), "line_text", "reason"
    )


MALFORMED_CSV_LINES_SQL = f"""
WITH {CSV_CELLS_CTE} SELECT file_id, line_text, status AS reason FROM body WHERE status NOT IN ('record', 'blank')"""


def csv_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report inferred types and completeness per export to detect schema drift and numbers parsed as text."""
    exports = CsvExports.read(spark, restore_archived_exports(spark, sf_dir))
    return exports.infer_types(export_id(F.col("file"))).withColumnRenamed(
        "export", "file_id"
    )


CSV_TYPE_INFERENCE_SQL = f"""
WITH {CSV_CELLS_CTE},
layout AS (SELECT file_id, unnest(header) AS name, generate_subscripts(header, 1)::INT AS column_position FROM headers)
SELECT file_id, column_position, name AS column_name,
    CASE count(as_string) WHEN 0 THEN 'empty' WHEN count(as_bigint) THEN 'integer'
        WHEN count(as_double) THEN 'float' ELSE 'text' END AS inferred_type,
    count(line_id) AS record_count, count(as_string) AS non_null_count
FROM layout LEFT JOIN cells USING (file_id, name) GROUP BY file_id, column_position, name"""


def typed_transactions_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load transactions with UTC timestamps and categorical codes, rejecting unparseable timestamps."""
    return load_with_strict_types(
        read_transactions(spark, sf_dir), scratch_folder(spark, "strict")
    )


TYPED_TRANSACTIONS_STRICT_SQL = f"""
WITH parts AS (
    SELECT *, {parse_local_time_sql("TransactionStartTime")} AS written,
        regexp_extract(TransactionStartTime, '{TIME_PATTERN}', 4) AS zone_text,
        coalesce(TRY_CAST(zone_text[2:3] AS INT) * 60 + TRY_CAST(zone_text[5:6] AS INT), 0) AS offset_minutes
    FROM transactions)
SELECT * EXCLUDE (Value, written, zone_text, offset_minutes) REPLACE (
    written + to_minutes(if(zone_text LIKE '-%', offset_minutes, -offset_minutes)) AS TransactionStartTime,
    CASE WHEN NOT isnan(Amount) THEN Amount END AS Amount,
    CountryCode::VARCHAR AS CountryCode, PricingStrategy::VARCHAR AS PricingStrategy)
FROM parts WHERE written IS NOT NULL OR coalesce(parts.TransactionStartTime, '') = ''"""


def time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cleaned transactions with hour, day, month and year features."""
    return add_time_features(read_clean(spark, sf_dir))


TIME_FEATURES_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, hour(TransactionStartTime)::INT AS TransactionHour, day(TransactionStartTime)::INT AS TransactionDay,
    month(TransactionStartTime)::INT AS TransactionMonth, year(TransactionStartTime)::INT AS TransactionYear
FROM clean"""


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw column's data type and its row, non-null and distinct counts."""
    return profile_columns(read_transactions(spark, sf_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_position, '{dtype}' AS data_type,
        count(*) AS row_count, count(present) AS non_null_count, count(DISTINCT present) AS distinct_count
    FROM (SELECT {f"if(isnan({name}), NULL, {name})" if dtype == "double" else name} AS present FROM transactions)"""
    for position, (name, dtype) in enumerate(TRANSACTION_TYPES.items(), start=1)
)


def transaction_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that fail each data quality check for the customer job."""
    return check_quality(
        read_transactions(spark, sf_dir), scratch_folder(spark, "quality")
    )


TRANSACTION_QUALITY_CHECKS_SQL = f"""
WITH counts AS (
    SELECT count(*) AS total,
        count(*) - count(TransactionId) AS missing_id,
        count(*) - count(CustomerId) AS missing_customer,
        count(*) FILTER (Amount IS NULL OR isnan(Amount)) AS missing_amount,
        count(*) - count(written) AS bad_time,
        count(*) FILTER (written > TIMESTAMP '2019-02-05') AS after_snapshot,
        count(*) FILTER (NOT isnan(Amount + Value) AND abs(Value - abs(Amount)) > 0.005) AS value_mismatch,
        count(*) - count(*) FILTER (FraudResult IN (0, 1)) AS bad_fraud_flag,
        count(TransactionId) - count(DISTINCT TransactionId) AS repeated_id,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS repeated_row
    FROM (SELECT *, {parse_local_time_sql("TransactionStartTime")} AS written FROM transactions))
SELECT check_name, failed_rows, failed_rows / greatest(total, 1) AS failed_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total) INTO NAME check_name VALUE failed_rows)"""


def repeated_transaction_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicate transaction IDs, whether their rows conflict, and how much they inflate Monetary."""
    return summarize_duplicate_ids(read_transactions(spark, sf_dir))


REPEATED_TRANSACTION_IDS_SQL = f"""
SELECT TransactionId, count(*) AS row_count, count(DISTINCT ({RAW_COLUMNS_SQL})) AS versions,
    count(DISTINCT CustomerId) AS customers, coalesce(sum(money) - max(money), 0) AS excess_monetary
FROM (SELECT *, abs(if(isnan(Amount), NULL, Amount)) AS money FROM transactions)
WHERE TransactionId IS NOT NULL GROUP BY TransactionId HAVING count(*) > 1"""
