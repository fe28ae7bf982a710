"""Helpers that control when Spark evaluates a column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expensive_expr: Column) -> Column:
    """Return the same value but block filter pushdown, which would evaluate the expression again."""
    return F.explode(F.array(expensive_expr))
