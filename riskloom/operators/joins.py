"""Skew-aware joins against lookup tables of unknown size."""

from __future__ import annotations

import copy
import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from riskloom.sources.workspace import checkpoint

# A hot key accounts for roughly 1 / MAX_HOT_KEYS of the rows or more, and has at least MIN_HOT_ROWS rows.
MAX_HOT_KEYS = 20_000
MIN_HOT_ROWS = 100
# Broadcast narrow tables (a few numbers per key) up to this size to avoid shuffling much wider rows.
MAX_NARROW_BYTES = 64 << 20


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether the table fits in ``max_bytes`` (default: the session threshold). Nested values are sized as strings."""
    size_exprs = [f"{8 * (len(table.columns) + 1)}L"]
    for field in table.schema:
        if isinstance(field.dataType, (StringType, ArrayType, StructType)):
            size_exprs.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
    (size_row,) = table.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return size_row[0] <= (
        broadcast_limit(table.sparkSession) if max_bytes is None else max_bytes
    )


class Lookup:
    """A lookup table with one row per join key, materialized and sized once.

    A table within the session's broadcast threshold is broadcast. Otherwise the join input is split:
    rows with hot keys are broadcast-joined to just their lookup entries, and the rest are shuffled.
    This prevents a single task from receiving all rows for a hot key, in the join or in a downstream
    aggregation, which adaptive skew handling alone does not guarantee. The split scans the input
    three times, so pass a stored or checkpointed DataFrame to ``join``.

    ``max_bytes`` overrides the session threshold. Set ``few_rows`` for a table that stays small at any
    data volume to collect it immediately instead of checkpointing and sizing it.
    """

    def __init__(
        self,
        table: DataFrame,
        join_keys: Sequence[str],
        max_bytes: int | None = None,
        few_rows: bool = False,
    ):
        self.table = (
            table.sparkSession.createDataFrame(table.toArrow())
            if few_rows
            else checkpoint(table)
        )
        self.is_broadcast = few_rows or fits_broadcast(self.table, max_bytes)
        self._on = list(join_keys)

    def with_values(self, *values: Column) -> Lookup:
        """Return a copy with the same keys and new value columns, which should be no larger as size is not rechecked."""
        lookup = copy.copy(self)
        lookup.table = self.table.select(*self._on, *values)
        return lookup

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` (the left side) to the lookup table. Supports inner, left, left_semi and left_anti joins."""
        if self.is_broadcast:
            return df.join(F.broadcast(self.table), self._on, how)
        hot_keys = F.broadcast(self._hot_keys(df))
        is_hot = reduce(
            operator.and_,
            (F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self._on),
        )
        hot_entries = F.broadcast(self.table.join(hot_keys, is_hot, "left_semi"))
        broadcast_joined = df.join(hot_keys, is_hot, "left_semi").join(
            hot_entries, self._on, how
        )
        shuffle_joined = df.join(hot_keys, is_hot, "left_anti").join(
            self.table.hint("merge"), self._on, how
        )
        return broadcast_joined.unionByName(shuffle_joined)

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Estimate hot keys from a sample. Sampling error affects only the join strategy, not the result."""
        fraction = min(1.0, MAX_HOT_KEYS * MIN_HOT_ROWS / max(df.count(), 1))
        counts = (
            df.select(*self._on)
            .sample(fraction, seed=0)
            .groupBy(*self._on)
            .agg(F.expr("count(*) AS _rows"))
        )
        hot_keys = counts.filter(f"_rows >= {MIN_HOT_ROWS}").limit(MAX_HOT_KEYS)
        return checkpoint(
            hot_keys.select(*(F.col(key).alias(f"_hot_{key}") for key in self._on))
        )


def build_narrow_lookup(table: DataFrame, key: str) -> Lookup:
    """Build a ``Lookup`` with a broadcast threshold of at least ``MAX_NARROW_BYTES``, unless broadcasting is disabled."""
    threshold = broadcast_limit(table.sparkSession)
    return Lookup(
        table, [key], threshold if threshold < 0 else max(threshold, MAX_NARROW_BYTES)
    )
