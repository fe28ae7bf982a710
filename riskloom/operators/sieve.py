"""A Bloom filter that drops most rows not matching a large key set, without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.workspace import checkpoint

# Maximum filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 21
# One byte per key gives a false positive rate of about 4%.
_KEYS_PER_WORD = 8

_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 48, 56)
)


def bloom_filter_word_count(keys_df: DataFrame) -> int:
    """Return the Bloom filter size, in 64-bit words, for the given keys."""
    return min(SIEVE_WORDS, keys_df.count() // _KEYS_PER_WORD + 1)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_words: int = SIEVE_WORDS
) -> DataFrame:
    """Return every row with a null-safe match on all columns of ``keys_df``, plus some false positives.

    Each key sets three bits in one word of a broadcast Bloom filter. The false positive rate grows with the
    number of keys per word, so follow this with an exact match. Key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys_df.columns).alias("_hash")
    # Keep the join key non-nullable, or Spark adds a null filter that evaluates the hashed columns a second time.
    position_exprs = (
        f"coalesce(pmod(_hash, {num_words}), 0) AS _word",
        f"{_BIT_MASK_SQL} AS _bits",
    )
    bloom_filter = (
        keys_df.select(key_hash)
        .selectExpr(*position_exprs)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_marked"))
    )
    probe_df = df.select("*", key_hash).selectExpr("*", *position_exprs)
    candidates = probe_df.join(F.broadcast(checkpoint(bloom_filter)), "_word").filter(
        "(_marked & _bits) = _bits"
    )
    return candidates.drop("_word", "_hash", "_bits", "_marked")
