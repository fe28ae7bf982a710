"""Corpus queries with production settings, each taking a SparkSession and a table directory.

The directory contains ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``. Queries that can
be expressed in SQL have a DuckDB reference query next to them, and the tests compare the two.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.corpus import stage
from riskloom.llm.embedding_dedup import find_near_duplicates
from riskloom.llm.jaccard_join import JaccardJoin
from riskloom.llm.labelled import assign_fold
from riskloom.llm.line_dedup import apply_keep_bitmaps, line_keep_bitmaps
from riskloom.llm.lm_scoring import LanguageModel
from riskloom.llm.mixing import plan_mix
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import fit_quality
from riskloom.llm.substring_dedup import remove_repeated_spans
from riskloom.llm.toxicity import fit_toxicity
from riskloom.sources.inputs import read_table

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED_SQL = """(
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
)"""


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1 + i % 3 for i in range(len(sources))]


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _is_held_out() -> Column:
    return assign_fold(F.col("doc_id"), 5) == 0


def training_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` aliased as ``label``, excluding the 20% holdout set."""
    return (
        read_table(spark, sf_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its prediction at a 0.3 threshold."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_quality(documents, training_labels(spark, sf_dir, "quality"))
    return _with_prediction(model.score(documents), MIN_QUALITY)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score from 0 to 1 and its prediction at a 0.5 threshold."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, sf_dir, "toxic"))
    return _with_prediction(model.score(documents), MIN_TOXICITY)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and RNN models, holding out one of seven folds."""
    held_out = assign_fold(F.col("doc_id"), 7) == 2
    scores = LanguageModel(
        read_table(spark, sf_dir, "documents"), train_where=~held_out
    ).score()
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def embedding_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.98), its cluster and the audited recall."""
    result = find_near_duplicates(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.98, within="label"
    )
    return result.classes.withColumn(
        "audited_recall", F.lit(result.recall).cast("double")
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a hash of each remaining text."""
    deduplicated = remove_repeated_spans(read_table(spark, sf_dir, "documents"), k=13)
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


DEDUPLICATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS sequence, count(*) OVER ahead = 13 AS whole FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
repeats AS (SELECT *, whole AND doc_id > min(doc_id) OVER (PARTITION BY sequence) AS repeated FROM windows),
judged AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's distinct five-word shingle count and its cluster at Jaccard similarity >= 0.75."""
    return JaccardJoin(
        read_table(spark, sf_dir, "documents"), threshold=0.75, shingle_words=5
    ).classes()


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM {_LOWERED_SQL}),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 5, 0)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents; return line counts and a hash of each remaining text."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    deduplicated = apply_keep_bitmaps(
        documents, stage(line_keep_bitmaps(documents, min_length=20, min_documents=3))
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
),
shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed
    WHERE length(line_key) >= 20 GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling 1, 2, 3 and at most three repeats."""
    return plan_mix(
        read_table(spark, sf_dir, "documents"),
        cycling_weights,
        budget_share=1.0,
        max_repeats=3,
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in a 1,024-token sequence and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"),
        default_tokenizer_file(),
        window=1024,
        end_id=0,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
