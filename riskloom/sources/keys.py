"""Filter a large stored table to the keys in a batch, using predicate pushdown and semi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.workspace import checkpoint

# Up to this many keys are pushed down as an IN filter; beyond that, only their min/max range is pushed down.
MAX_PUSHED_KEYS = 2_000
# Up to this many 8-byte keys are broadcast to avoid shuffling the stored table.
MAX_BROADCAST_KEYS = 5_000_000


class KeySet:
    """The distinct non-null values of an integer ``column``, materialized and counted once."""

    def __init__(self, df: DataFrame, column: str):
        self.column = column
        self._keys = checkpoint(df.select(column).dropna().distinct())
        self._size, self._low, self._high = self._keys.select(
            F.count("*"), F.min(column), F.max(column)
        ).first()
        self._listed = (
            [key for (key,) in self._keys.collect()]
            if self._size <= MAX_PUSHED_KEYS
            else None
        )

    @property
    def is_broadcast(self) -> bool:
        return self._size <= MAX_BROADCAST_KEYS

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in this set."""
        if self._listed is not None:
            return df.filter(
                f"`{self.column}` IN ({', '.join(f'{key:d}L' for key in self._listed) or 'NULL'})"
            )
        in_range_df = df.filter(F.col(self.column).between(self._low, self._high))
        return in_range_df.join(
            F.broadcast(self._keys) if self.is_broadcast else self._keys,
            self.column,
            "left_semi",
        )
