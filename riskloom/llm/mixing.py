"""Source mixing to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

The budget is measured in blocks. Blocks are apportioned to sources, and each source's blocks are then
apportioned to shards by the same method, so every shard approximates the target weights. Each shard
fills its integer quotas independently: no step sorts or sums an entire source in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.corpus import (
    ASCII_WHITESPACE,
    join_document_results,
    deduplicate_by_id,
    stage,
    replace_text,
    word_count,
)

# Planning collects one row per source; a column with higher cardinality is not a plausible source column.
MAX_SOURCES = 1_000_000
# The block size is reduced until the smallest target spans this many blocks per shard.
_MIN_BLOCKS_PER_SHARD = 32

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


def allocate_capped_budget(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by weight, redistributing any excess over a cap among the remaining entries."""
    targets = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        targets[uncapped] = (
            (budget - targets[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = uncapped & (targets > caps)
        if not over_cap.any():
            break
        targets[over_cap] = caps[over_cap]
        uncapped &= ~over_cap
    return targets


def sainte_lague(votes: np.ndarray, seats: int, caps: np.ndarray) -> np.ndarray:
    """Apportion ``seats`` by the Sainte-Laguë method, subject to ``caps``.

    Each seat goes to the entry below its cap with the highest ``votes / (2 * allocated + 1)``; ties go to
    the lowest index. A common divisor, found by bisection, allocates all but the last few in one step.
    """
    caps = np.where(votes > 0, caps, 0).astype(np.int64)
    if seats >= caps.sum():
        return caps

    def allocate(seats_per_vote: float) -> np.ndarray:
        return np.minimum(np.floor(votes * seats_per_vote + 0.5), caps).astype(np.int64)

    low = 0.0
    high = float((caps[votes > 0] / votes[votes > 0]).max())
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if allocate(middle).sum() < seats else (low, middle)
    allocated = allocate(low * (1 - 1e-14))
    while (remaining := seats - allocated.sum()) > 0:
        quotients = np.where(allocated < caps, votes / (2 * allocated + 1), -1.0)
        allocated[np.flatnonzero(quotients == quotients.max())[:remaining]] += 1
    return allocated


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    max_block_words: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each document, including repeats.

    ``weights`` maps sources to weights (0 if absent), or is a function called with all sources in code
    point order, nulls last. The budget, ``budget_share`` of all words, is allocated by weight, with each
    source capped at ``max_repeats`` times its word count. Within a shard, a source's documents form a
    circular sequence in seeded order, and its quota is a contiguous range of blocks from a seeded start.
    Documents are therefore repeated evenly, and only the two at the ends of the range are partially
    sampled. The plan is deterministic for a given seed, regardless of partitioning.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``, ``shard``, ``quota``
    (the source's blocks in that shard) and ``block_words``. Null is a valid source and a null text has size 0.
    Rows with a null id are dropped, rows are deduplicated by id, and empty input gives empty output.
    """
    deduplicated = deduplicate_by_id(
        documents.select(
            F.col("doc_id").cast("long"), "text", F.col("source").cast("string")
        )
    )
    sizes = stage(
        deduplicated.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")

    names = sources["source"].to_pylist()
    source_sizes = sources["source_size"].to_numpy()
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    targets = allocate_capped_budget(
        source_weights, max_repeats * source_sizes, budget_share * source_sizes.sum()
    )
    # Shard count and shard size both scale with the square root of the document count.
    n_shards = max(1, math.isqrt(int(sources["documents"].to_numpy().sum())) // 2)
    min_target = targets[targets > 0].min(initial=np.inf)
    block_words = int(
        np.clip(min_target / (n_shards * _MIN_BLOCKS_PER_SHARD), 1, max_block_words)
    )
    capacity = np.ceil(max_repeats * source_sizes / block_words)
    allocations = {
        "name": sources["source"],
        "source_no": np.arange(len(names)),
        "source_size": source_sizes,
        "target": targets,
        "blocks": sainte_lague(targets, round(targets.sum() / block_words), capacity),
    }
    sharded = sizes.join(
        F.broadcast(sizes.sparkSession.createDataFrame(pa.table(allocations))),
        F.expr("source <=> name"),
    )
    sharded = sharded.withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(n_shards))
    )
    quotas = _shard_quotas(sharded, block_words, max_repeats)
    return sharded.join(quotas, ["source_no", "shard"]).select(
        *("doc_id", "size", "source_size", "target"),
        _selected_word_count(block_words, max_repeats, seed).alias("taken"),
        *("source", "shard", "quota"),
        F.lit(block_words).alias("block_words"),
    )


def _shard_quotas(sharded: DataFrame, block_words: int, max_repeats: int) -> DataFrame:
    def apportion(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        word_counts = shards["ring"].to_numpy()
        quotas = sainte_lague(
            word_counts,
            shards["blocks"][0].as_py(),
            np.ceil(max_repeats * word_counts / block_words),
        )
        return shards.select(["source_no", "shard", "ring"]).append_column(
            "quota", pa.array(quotas)
        )

    shards = sharded.groupBy("source_no", "blocks", "shard").agg(
        F.sum("size").alias("ring")
    )
    return shards.groupBy("source_no").applyInArrow(
        apportion, "source_no long, shard long, ring long, quota long"
    )


def _selected_word_count(block_words: int, max_repeats: int, seed: int) -> Column:
    """Count a document's words in the selected block range, which may wrap around several times."""
    seeded_window = Window.partitionBy("source_no", "shard").orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    )
    size = F.col("size")
    cycle_length = F.greatest("ring", F.lit(1))
    offset = (
        F.sum(size).over(seeded_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )

    def count_words_before(position: Column) -> Column:
        full_cycles = F.call_function("div", position, cycle_length)
        return full_cycles * size + F.least(
            size, F.greatest(position % cycle_length - offset, F.lit(0))
        )

    first_block = F.pmod(
        F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(cycle_length / block_words)
    )
    start = first_block * block_words
    end = start + F.least(F.col("quota") * block_words, F.col("ring") * max_repeats)
    return count_words_before(end) - count_words_before(start)


def apply_mix(documents: DataFrame, plan: DataFrame, cut: bool = False) -> DataFrame:
    """Build the mixed corpus by repeating each document according to the plan, preserving all columns.

    With ``cut``, a partial copy is truncated to its planned word count. Otherwise texts are left intact,
    and each source's partial copies are rounded up or down so that its word count matches the plan
    to within half a document. Documents with no words are never selected.
    """
    selected = plan.filter("taken > 0")
    counts = selected.selectExpr(
        "doc_id", "source", "size", "taken DIV size AS copies", "taken % size AS rest"
    )
    if not cut:
        source_window = Window.partitionBy("source")
        midpoint = (
            F.sum("size").over(
                source_window.orderBy(F.desc(F.col("rest") / F.col("size")), "doc_id")
            )
            - F.col("size") / 2
        )
        rounded_up = (midpoint <= F.sum("rest").over(source_window)).cast("long")
        rounded = counts.filter("rest > 0").withColumn(
            "copies", F.col("copies") + rounded_up
        )
        counts = counts.filter("rest = 0").unionByName(
            rounded.withColumn("rest", F.lit(0))
        )
    copies = join_document_results(
        documents, counts.filter("copies + rest > 0").select("doc_id", "copies", "rest")
    )
    copies = copies.withColumn(
        "copy", F.expr("explode(sequence(1L, copies + if(rest > 0, 1, 0)))")
    )
    words_with_whitespace = F.split(
        F.btrim("row.text", F.lit(ASCII_WHITESPACE)), r"(?<=\S)(?=\s)"
    )
    truncated_text = F.array_join(
        F.slice(words_with_whitespace, 1, F.col("rest").cast("int")), ""
    )
    return replace_text(
        copies,
        F.when(F.col("copy") <= F.col("copies"), F.col("row.text")).otherwise(
            truncated_text
        ),
    )
