"""Shared helpers for corpus operators: deduplication by id, word counting and checkpointing."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.workspace import columnar_checkpoint

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Broadcast narrow per-document results up to this many rows; above it, the join shuffles the documents.
MAX_BROADCAST_VERDICTS = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_ROWS_PER_TASK = 250
_SMALL_TABLE_ROWS_PER_CORE = 2000


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace; return 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Uses ``lower`` for pure ASCII text, where it is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def repartition_if_small(df: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Repartition a small table across the cores, since it is often a single file; leave a large one unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if not _MIN_ROWS_PER_TASK < n_rows <= _SMALL_TABLE_ROWS_PER_CORE * n_cores:
        return df
    return df.repartition(min(n_cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK)), key)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop null ids and keep one row per id: the one that sorts last by ``text``, then by its JSON representation.

    The duplicate check shuffles only the ids. If there are duplicates, each task first reduces its own
    rows, so a hot key covering a third of the table does not overload a single task.
    """
    df = df.filter(F.col(key).isNotNull())
    n_rows, n_ids = df.select(F.count("*"), F.count_distinct(key)).first()
    if n_ids < n_rows:
        text_order = [F.desc("row.text")] if "text" in df.columns else []
        dedup_window = Window.partitionBy("id").orderBy(
            *text_order, F.to_json("row").desc()
        )
        keyed_df = df.select(F.col(key).alias("id"), F.struct("*").alias("row"))
        df = (
            keyed_df.withColumn("place", F.row_number().over(dedup_window))
            .filter("place = 1")
            .select("row.*")
        )
    return repartition_if_small(df, n_ids, key)


def select_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document, with ``doc_id`` cast to long and a non-null ``text``."""
    deduplicated_df = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), "text")
    )
    return deduplicated_df.withColumn("text", F.coalesce("text", F.lit("")))


def select_full_rows(documents: DataFrame) -> DataFrame:
    """Return the same documents as ``select_texts``, as ``doc_id``, ``text`` and all input columns in ``row``."""
    return deduplicate_by_id(
        documents.select(
            F.col("doc_id").cast("long"), "text", F.struct("*").alias("row")
        )
    )


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the documents' ``doc_id`` and ``row`` with a narrow table of per-document results.

    The results are tiny compared with the texts, so they are broadcast if their row count is within the limit.
    """
    results = stage(results)
    if results.count() <= MAX_BROADCAST_VERDICTS:
        results = F.broadcast(results)
    return select_full_rows(documents).drop("text").join(results, "doc_id", how)


def replace_text(full_rows: DataFrame, text: Column) -> DataFrame:
    """Restore the input columns from ``row``, replacing ``text`` and recomputing ``n_chars`` if present."""
    documents = full_rows.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")
    if "n_chars" in documents.columns:
        return documents.withColumn(
            "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
        )
    return documents


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, clean up its shuffle files, and read it back.

    This lets downstream steps survive executor loss and keeps only one step's shuffle files on disk at a time.
    """
    with eager_shuffle_cleanup(df.sparkSession):
        return columnar_checkpoint(df)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark remove a query's shuffle files when it ends instead of waiting for garbage collection."""
    return _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def arrow_batch_limit(
    spark: SparkSession, n_bytes: int
) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to roughly ``n_bytes``, without splitting rows.

    Batches are held off-heap in both the JVM and the Python worker, and by default contain up to 10,000 texts.
    """
    return _temporary_conf(spark, _ARROW_BATCH_BYTES_CONF, str(n_bytes))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
