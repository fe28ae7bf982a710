"""Running totals and ranks over groups that are too large for one task."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import Lookup
from riskloom.sources.workspace import checkpoint

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Ranges are hash partitioned, so several small ranges per task balance the load better than one large range.
_RANGES_PER_TASK = 2


def _with_range_bucket(df: DataFrame, column: str) -> DataFrame:
    """Add a ``_range`` bucket index based on the column's approximate quantiles, without shuffling rows."""
    num_ranges = _RANGES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = df.approxQuantile(
        column, [i / num_ranges for i in range(1, num_ranges)], 0.5 / num_ranges
    )
    # Always include zero as a split because Bucketizer requires at least two buckets.
    splits = sorted({-math.inf, 0.0, math.inf, *quantiles})
    bucketizer = Bucketizer(
        splits=splits, inputCol=column, outputCol="_range", handleInvalid="keep"
    )
    # Nulls sort first; NaN gets its own bucket and sorts last.
    return bucketizer.transform(df).withColumn(
        "_range", F.expr("coalesce(int(_range), 0)")
    )


class RangePartitionedRows:
    """Rows bucketed into contiguous, balanced ranges of the first of ``order_cols``, which must be numeric.

    A window over a whole group would run in a single task. Instead, each range is summed independently
    and only the range totals are combined, so each row is shuffled at most once. Rows must be unique on
    ``(group_cols, order_cols)``, so pre-aggregate equal values; this also avoids skew from hot values.
    Additional ``order_cols`` only break rare ties, and group keys must not be null.
    """

    def __init__(
        self, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ):
        self.keys = list(group_cols)
        self._group = "PARTITION BY " + ", ".join(f"`{name}`" for name in group_cols)
        self._order = ", ".join(f"`{name}`" for name in order_cols)
        self.rows = _with_range_bucket(checkpoint(df), order_cols[0])

    def running_totals(self, *weight_cols: str) -> DataFrame:
        """Add ``<weight>_before`` (sum over the group's preceding rows) and ``<weight>_total`` (group sum)."""
        return self._accumulated(
            self.rows.join(self._offsets(weight_cols), [*self.keys, "_range"]),
            weight_cols,
        )

    def around_quantiles(
        self,
        probabilities: Sequence[float],
        count_col: str,
        *extra_weight_cols: str,
        one_group: bool = False,
    ) -> DataFrame:
        """Compute ``running_totals``, leaving ``<weight>_before`` null outside ranges containing a quantile.

        A quantile is at position ``probability * (total - 1)``, weighted by ``count_col``. Only those ranges
        are shuffled and sorted. With ``one_group``, there is one total per range, collected to the driver.
        """
        weight_cols = (count_col, *extra_weight_cols)
        flagged_df = (self._located_in_one_group if one_group else self._located)(
            probabilities, weight_cols
        )
        quantile_rows_df = self._accumulated(flagged_df.filter("_wanted"), weight_cols)
        all_rows_df = quantile_rows_df.unionByName(
            flagged_df.filter("NOT _wanted"), allowMissingColumns=True
        )
        return all_rows_df.select(*(f"`{name}`" for name in quantile_rows_df.columns))

    def _located(
        self, probabilities: Sequence[float], weight_cols: Sequence[str]
    ) -> DataFrame:
        """Join range offsets and group totals to the rows; ``_wanted`` flags ranges containing a quantile."""
        count_col = weight_cols[0]
        positions = (
            f"{probability!r}D * ({count_col}_total - 1)"
            for probability in probabilities
        )
        in_range_conditions = (
            f"({count_col}_offset <= ceil({pos}) AND floor({pos}) < {count_col}_offset + {count_col}_sum)"
            for pos in positions
        )
        ranges_df = self._offsets(weight_cols).withColumn(
            "_wanted", F.expr(" OR ".join(in_range_conditions))
        )
        return Lookup(ranges_df, [*self.keys, "_range"]).join(self.rows)

    def _located_in_one_group(
        self, probabilities: Sequence[float], weight_cols: Sequence[str]
    ) -> DataFrame:
        """Single-group variant of ``_located`` that uses literals instead of a join."""
        range_totals = sorted(self.rows.groupBy("_range").sum(*weight_cols).collect())
        range_ids, *sums = zip(*(range_totals or [[0] * (1 + len(weight_cols))]))
        prefix_sums = [list(accumulate(weight_sums, initial=0)) for weight_sums in sums]
        positions = (
            round_func(p * (prefix_sums[0][-1] - 1))
            for p in probabilities
            for round_func in (math.floor, math.ceil)
        )
        target_indices = sorted(
            {
                bisect_right(prefix_sums[0], pos, 1, len(range_ids)) - 1
                for pos in positions
            }
        )
        columns = {
            "_wanted": F.col("_range").isin([range_ids[i] for i in target_indices])
        }
        for weight_col, offsets in zip(weight_cols, prefix_sums):
            offset_map = F.create_map(
                *(
                    F.lit(values[i])
                    for i in target_indices
                    for values in (range_ids, offsets)
                )
            )
            columns |= {
                f"{weight_col}_offset": offset_map[F.col("_range")],
                f"{weight_col}_total": F.lit(offsets[-1]),
            }
        return self.rows.withColumns(columns)

    def _offsets(self, weight_cols: Sequence[str]) -> DataFrame:
        """Compute each weight's range ``_sum``, ``_offset`` (sum of preceding ranges) and ``_total`` per group."""
        preceding_ranges_window = (
            f"{self._group} ORDER BY _range {_PRECEDING_ROWS_FRAME}"
        )
        sums_df = self.rows.groupBy(*self.keys, "_range").agg(
            *(F.expr(f"sum({w}) AS {w}_sum") for w in weight_cols)
        )
        return sums_df.selectExpr(
            "*",
            *(
                f"coalesce(sum({w}_sum) OVER ({preceding_ranges_window}), 0) AS {w}_offset"
                for w in weight_cols
            ),
            *(f"sum({w}_sum) OVER ({self._group}) AS {w}_total" for w in weight_cols),
        )

    def _accumulated(
        self, with_offsets_df: DataFrame, weight_cols: Sequence[str]
    ) -> DataFrame:
        within_range_window = (
            f"{self._group}, _range ORDER BY {self._order} {_PRECEDING_ROWS_FRAME}"
        )
        return with_offsets_df.selectExpr(
            *(f"`{name}`" for name in self.rows.columns if name != "_range"),
            *(
                f"{w}_offset + coalesce(sum({w}) OVER ({within_range_window}), 0) AS {w}_before"
                for w in weight_cols
            ),
            *(f"{w}_total" for w in weight_cols),
        )


def average_ranks(values_df: DataFrame) -> DataFrame:
    """Return the ascending ``rank`` of each distinct ``value`` within its ``feature``.

    Ranks start at 1, and tied values get the average of their positions.
    """
    counts_df = values_df.groupBy("feature", "value").agg(F.count("*").alias("n"))
    running_totals_df = RangePartitionedRows(
        counts_df, ["feature"], ["value"]
    ).running_totals("n")
    return running_totals_df.selectExpr(
        "feature", "value", "n_before + (n + 1) / 2 AS rank"
    )
