"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

The tables directory contains ``documents.parquet`` and ``labels.parquet``. Each stage takes the session,
the previous stage's output, and that directory. Every stage except the last preserves its input columns,
including any extra ones. Through source mixing, rows with a null id are dropped and the rest are
deduplicated by id. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.corpus import eager_shuffle_cleanup
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.mixing import apply_mix, plan_mix
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import fit_quality
from riskloom.llm.queries import (
    MIN_QUALITY,
    cycling_weights,
    default_tokenizer_file,
    training_labels,
)
from riskloom.sources.inputs import read_table
from riskloom.sources.workspace import scratch_folder, transient_checkpoints


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    model = fit_quality(
        read_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir, "quality"),
    )
    return model.keep(docs, MIN_QUALITY)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by three or more documents from all but the last one. No documents are dropped."""
    return drop_repeated_lines(docs, min_length=20, min_documents=3)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, repeating each up to three times, to match source weights that cycle 1, 2, 3."""
    return apply_mix(
        docs, plan_mix(docs, cycling_weights, budget_share=1.0, max_repeats=3)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and return the token ids as segments of 1,024-token sequences."""
    return pack_documents(docs, default_tokenizer_file(), window=1024, end_id=0)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        path = f"{scratch_folder(spark, name)}/result"
        with transient_checkpoints():
            result = apply_stage(spark, docs, sf_dir)
            with eager_shuffle_cleanup(spark):
                result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), arguments.tables
    ).write.parquet(arguments.output)
