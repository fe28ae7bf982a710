"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row id place size score hash position count label shard copy rest root node term n_dropped a.b".split()


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "\n\n",
    "Ünï cödé 字 😀 İ wide \x00nul \x1c sep\x85arators",
    "x" * 50_000,
    generate_text(30_000, seed=-1),
]


def make_documents_table(rows: Sequence[str | None | tuple]) -> pa.Table:
    """Build a documents table from texts (assigned IDs from 0) or ``(doc_id, text[, source])`` tuples."""
    normalized_rows = [
        (*row, "web")[:3] if isinstance(row, tuple) else (i, row, "web")
        for i, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in normalized_rows
    ]
    record_dicts = [dict(zip(DOCUMENT_COLUMNS, record)) for record in records]
    return pa.Table.from_pylist(record_dicts, pa.schema(zip(DOCUMENT_COLUMNS, _TYPES)))


def corpus(spark: SparkSession, rows: Sequence[str | None | tuple]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows))


def make_dirty_df(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add a duplicate and a null-key copy of every row, plus extra columns with conflicting names."""
    duplicated_df = (
        df.union(df).union(df.withColumn(key, F.lit(None).cast("long"))).coalesce(3)
    )
    return duplicated_df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def write_corpus(
    data_dir: Path, rows: Sequence[str | None | tuple], labels: Sequence[tuple] = ()
) -> str:
    """Write ``documents`` and ``labels``, given as ``(doc_id, quality, toxic)``, to Parquet and return the directory."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
    )
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create("documents")
        return pa.table(connection.sql(sql))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
