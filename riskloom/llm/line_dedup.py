"""Cross-document line deduplication using only Spark's built-in functions.

Line hashes are range-partitioned and sorted by document and position, so the document that retains a
line comes first for each hash. The result is one run-length encoded keep bitmap per document, computed
without shuffling any text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import with_pushdown_barrier
from riskloom.llm.corpus import (
    ASCII_WHITESPACE,
    ascii_lower,
    stage,
    select_texts,
    select_full_rows,
    replace_text,
)

# The most frequent hashes are salted to limit skew. A hash outside the top N covers at most 1/N of all lines.
MAX_SLICED_HASHES = 20_000
LINES_PER_SLICE = 200

# Run-length encoding: convert the sorted dropped positions to run boundaries, then to run lengths.
_RUN_BOUNDARIES_SQL = """flatten(transform(dropped, (p, i) -> array_compact(array(
    if(get(dropped, i - 1) <=> p - 1, NULL, p), if(get(dropped, i + 1) <=> p + 1, NULL, p + 1)))))"""
_RUN_LENGTHS_SQL = "transform(flips, (p, i) -> p - coalesce(get(flips, i - 1), 0))"
_KEPT_TEXT_SQL = r"""if(n_dropped > 0, array_join(zip_with(
    split(text, '\n'),
    flatten(transform(keep_runs, (n, i) -> array_repeat(i % 2 = 0, n))),
    (line, keep) -> if(coalesce(keep, true), line, NULL)), '\n'), text)"""


def line_keep_bitmaps(
    documents: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep_in_largest_id: bool = True,
) -> DataFrame:
    """Compute the lines to keep in each document, returning ``doc_id``, ``n_dropped`` and ``keep_runs``.

    Texts are split on line feeds; a null or empty text is one empty line. The deduplication key is the
    line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least ``min_length`` code
    points and appears in at least ``min_documents`` documents, only the document with the largest id
    (smallest if ``keep_in_largest_id`` is false) retains it, including any repeats within that document.

    ``keep_runs`` is a run-length encoded bitmap that alternates kept and dropped runs, starting with a
    kept run. Lines past its end are kept: ``[0, 1, 2, 3]`` drops lines 0, 3, 4 and 5.
    Rows with a null id are dropped, rows are deduplicated by id, and empty input gives empty output.
    """
    texts = select_texts(documents)
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    keys = lines.select(
        "doc_id",
        "position",
        with_pushdown_barrier(F.btrim("line", F.lit(ASCII_WHITESPACE))).alias("key"),
    )
    hashes = keys.filter(F.length("key") >= min_length).select(
        F.unhex(F.md5(ascii_lower(F.col("key")))).alias("hash"), "doc_id", "position"
    )
    dropped = _find_lines_to_drop(
        _salt_hot_hashes(stage(hashes)), min_documents, keep_in_largest_id
    )
    bitmaps = (
        dropped.groupBy("doc_id")
        .agg(
            F.count("*").alias("n_dropped"),
            F.sort_array(F.collect_list("position")).alias("dropped"),
        )
        .withColumn("flips", F.expr(_RUN_BOUNDARIES_SQL))
        .select("doc_id", "n_dropped", F.expr(_RUN_LENGTHS_SQL).alias("keep_runs"))
    )
    return texts.join(bitmaps, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(n_dropped, 0L) AS n_dropped",
        "coalesce(keep_runs, array()) AS keep_runs",
    )


def _salt_hot_hashes(hashes: DataFrame) -> DataFrame:
    """Add a salt column, ``slice``, derived from ``doc_id`` for hot hashes and null otherwise."""
    counts = hashes.groupBy("hash").count().filter(F.col("count") > LINES_PER_SLICE)
    hot_hashes = counts.orderBy(F.desc("count"), "hash").limit(MAX_SLICED_HASHES)
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("count") / LINES_PER_SLICE))
    return (
        hashes.join(F.broadcast(hot_hashes), "hash", "left")
        .withColumn("slice", salt)
        .drop("count")
    )


def _find_lines_to_drop(
    lines: DataFrame, min_documents: int, keep_in_largest_id: bool
) -> DataFrame:
    id_order, id_agg = (F.desc, F.max) if keep_in_largest_id else (F.asc, F.min)
    slice_window = Window.partitionBy("hash", "slice")
    ordered_window = slice_window.orderBy(id_order("doc_id"))
    ranked = stage(
        lines.repartitionByRange("hash", "slice")
        .sortWithinPartitions("hash", "slice", id_order("doc_id"), "position")
        .select(
            "*",
            F.first("doc_id").over(ordered_window).alias("keeper"),
            F.dense_rank().over(ordered_window).alias("holder"),
        )
        .withColumn("holders", F.max("holder").over(slice_window))
        .filter(
            F.col("slice").isNotNull()
            | ((F.col("holders") >= min_documents) & (F.col("holder") > 1))
        )
    )
    slice_stats = (
        ranked.filter("slice IS NOT NULL AND holder = 1")
        .select("hash", "slice", "keeper", "holders")
        .distinct()
    )
    hash_stats = slice_stats.groupBy("hash").agg(
        id_agg("keeper").alias("all_keeper"), F.sum("holders").alias("all_holders")
    )
    return (
        ranked.join(F.broadcast(hash_stats), "hash", "left")
        .filter(F.coalesce("all_holders", "holders") >= min_documents)
        .filter(F.col("doc_id") != F.coalesce("all_keeper", "keeper"))
        .select("doc_id", "position")
    )


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its keep bitmap.

    Returns ``doc_id``, the input columns in ``row``, ``n_lines`` before filtering, ``n_dropped`` and
    ``kept_text``. Texts with no dropped lines are unchanged, including nulls.
    """
    joined = (
        select_full_rows(documents)
        .drop("text")
        .join(bitmaps, "doc_id")
        .withColumn("text", F.col("row.text"))
    )
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long")
    return joined.select(
        "doc_id",
        "row",
        n_lines.alias("n_lines"),
        "n_dropped",
        F.expr(_KEPT_TEXT_SQL).alias("kept_text"),
    )


def drop_repeated_lines(documents: DataFrame, **rule) -> DataFrame:
    """Remove the duplicate lines identified by ``line_keep_bitmaps``, preserving all input columns."""
    return replace_text(
        apply_keep_bitmaps(documents, stage(line_keep_bitmaps(documents, **rule))),
        F.col("kept_text"),
    )
