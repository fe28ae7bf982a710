"""Remove passages that appear in earlier documents, using a compacted De Bruijn graph.

Each k-word window is an edge from its first k - 1 words to its last k - 1, so a document is a walk.
Only edges shared by multiple documents are kept, each identified by the document id and word offset of
its first occurrence. A junction is a node where a walk joins or leaves the others (as in Minkin, Pham
and Medvedev, 2017). The edges between junctions are compacted into one non-branching path, which every
walk traverses either fully or not at all. A path therefore needs to be verified against the text only
once per passage, regardless of its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.corpus import WORD_PATTERN, stage, select_texts
from riskloom.llm.skew import salted_join, with_group_totals
from riskloom.llm.tally import Columns, map_shared_windows, take
from riskloom.llm.words import run_bounds

# Paths are also split after this many edges to limit the number of junctions per row.
MAX_PATH_EDGES = 1024


def find_repeated_spans(documents: DataFrame, k: int = 13) -> DataFrame:
    """Find the maximal spans covered by ``k``-word windows that also occur in a document with a smaller id.

    Returns ``doc_id``, ``start`` and ``length`` in words, plus ``source_id`` and ``source_start``, which
    locate the earliest occurrence of the span's first words. Words are split on ASCII whitespace and
    compared exactly. Text that repeats only within a single document is ignored.
    """
    return _find_repeated_spans(select_texts(documents), k)


def remove_repeated_spans(documents: DataFrame, k: int = 13) -> DataFrame:
    """Remove the spans reported by ``find_repeated_spans``, matching against the original input only.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by single spaces.
    Nothing is removed from null, empty or short texts; otherwise, exact duplicates after the first become empty.
    Rows with a null id are dropped and the rest are deduplicated by id. Empty input returns an empty DataFrame.
    """
    texts = select_texts(documents)
    spans = (
        _find_repeated_spans(texts, k)
        .groupBy("doc_id")
        .agg(
            F.sum("length").alias("n_removed"),
            F.sort_array(F.collect_list("start")).alias("starts"),
            F.sort_array(F.collect_list(F.col("start") + F.col("length"))).alias(
                "ends"
            ),
        )
    )
    tokenized = texts.join(stage(spans), "doc_id", "left").withColumn(
        "words", _extract_words()
    )
    remaining_words_sql = """flatten(zip_with(
        array_prepend(ends, 0), array_append(starts, size(words)), (a, b) -> slice(words, a + 1, b - a)))"""
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(words)) AS n_words",
        "coalesce(n_removed, 0L) AS n_removed",
        f"array_join(if(starts IS NULL, words, {remaining_words_sql}), ' ') AS text",
    )


def _extract_words() -> Column:
    return F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)


def _find_repeated_spans(texts: DataFrame, k: int) -> DataFrame:
    walks = map_shared_windows(
        texts,
        k,
        _find_walks,
        "doc_id long, start int, source_id long, enters int, leaves int",
    )
    return _merged(_verify_passages(_compact_walks(walks, k), texts))


def _find_walks(_: Columns, edges: Columns) -> pa.Table:
    """Find each document's runs of shared edges that are also consecutive in their source document."""
    edges = take(edges, np.lexsort((edges["position"], edges["doc_id"])))
    position = edges["position"]
    source_position = edges["first_position"]
    idx = np.arange(len(position))
    bounds = run_bounds(
        edges["doc_id"],
        position - idx,
        edges["first_id"],
        source_position - idx,
        source_position // MAX_PATH_EDGES,
    )
    first, last = bounds[:-1], bounds[1:] - 1
    return pa.table(
        {
            "doc_id": edges["doc_id"][first],
            "start": position[first],
            "source_id": edges["first_id"][first],
            "enters": source_position[first],
            "leaves": source_position[last] + 1,
        }
    )


def _compact_walks(walks: DataFrame, k: int) -> DataFrame:
    """Split walks at junctions and return each document's passages as ``start`` and ``length`` in words."""
    walks = walks.withColumn(
        "stretch", F.xxhash64("source_id", F.expr(f"enters DIV {MAX_PATH_EDGES}"))
    )
    nodes = walks.select(
        "stretch", F.explode(F.array("enters", "leaves")).alias("node")
    ).distinct()
    junctions = nodes.groupBy("stretch").agg(
        F.sort_array(F.collect_list("node")).alias("junctions")
    )
    split_points = salted_join(
        walks, junctions, "stretch", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "transform(filter(junctions, j -> j BETWEEN enters AND leaves), j -> start + j - enters) AS cuts",
    )
    path_sql = f"struct(cuts[i] AS start, cut - cuts[i] + {k - 1} AS length)"
    paths_sql = f"transform(slice(cuts, 2, size(cuts)), (cut, i) -> {path_sql})"
    return split_points.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.expr(paths_sql))).alias("passages")
    )


def _verify_passages(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Return passages that appear verbatim in an earlier document, with the location of their first occurrence.

    Edges were matched by 64-bit hashes, which can collide. Digesting each passage's actual text
    separates colliding windows, while still resolving each to its own first occurrence.
    """

    def add_digests(words: Column) -> Column:
        def digest(passage: Column) -> Column:
            return F.unhex(
                F.md5(
                    F.array_join(
                        F.slice(words, passage["start"] + 1, passage["length"]), " "
                    )
                )
            )

        return F.transform(
            "passages", lambda passage: passage.withField("digest", digest(passage))
        )

    # Wrap the words in a one-element array so the text is tokenized once rather than once per passage.
    digests = stage(
        texts.join(passages, "doc_id").select(
            "doc_id", F.inline(F.transform(F.array(_extract_words()), add_digests)[0])
        )
    )
    with_source = with_group_totals(
        digests, "digest", "doc_id", source=(F.min, F.struct("doc_id", "start"))
    )
    return with_source.filter("source.doc_id < doc_id").drop("digest")


def _merged(passages: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping passages into spans."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    end = F.col("start") + F.col("length")
    flagged = passages.withColumn(
        "opens", F.coalesce(F.col("start") > F.lag(end).over(doc_window), F.lit(True))
    )
    with_span_id = flagged.withColumn("span", F.count_if("opens").over(doc_window))
    return (
        with_span_id.groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start"),
            (F.max(end) - F.min("start")).alias("length"),
            F.max(F.when(F.col("opens"), F.col("source.doc_id"))).alias("source_id"),
            F.max(F.when(F.col("opens"), F.col("source.start"))).alias("source_start"),
        )
        .drop("span")
    )
