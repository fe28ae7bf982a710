"""K-means implemented as iterative aggregations, with results independent of partitioning.

MLlib's k-means samples its initial centres per partition, so the same seed can label customers
differently on another Spark cluster. Here centres are initialized from a grid summary of all points,
which is independent of partitioning and starts close to a solution. Lloyd iterations over all points
then typically converge in two or three passes, each a single aggregation returning k rows per run.

Points are z-scores, one column per feature. In Spark, a run's centres are stored as one flat array.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.operators.centres import (
    Centres,
    has_converged,
    update_centres,
    initialize_centres,
)

MAX_ITERATIONS = 300

# Cell width is 0.25 standard deviations near the mean and 1/12 of the distance from the mean in the tails,
# so outliers stay in separate cells. Z-scores of n points are bounded by sqrt(n), so a dimension has fewer
# than 330 cells for a trillion points. In practice, a few thousand cells are non-empty.
_GRID_CELL_SQL = "floor(12 * asinh({axis} / 3) + 0.5D)"


@dataclass(frozen=True)
class KMeansSettings:
    """Hyperparameters for one fit. ``restarts`` run on the grid summary, so they add no Spark jobs."""

    k: int = 3
    seed: int = 42
    restarts: int = 8
    max_iterations: int = MAX_ITERATIONS


@dataclass(frozen=True)
class KMeansResult:
    """The ``centres`` used to assign points, and the resulting cluster means, sizes and total cost."""

    centres: Centres
    means: Centres
    sizes: list[int]
    cost: float


@dataclass(frozen=True)
class Iteration:
    """The centres after Lloyd iteration ``number``, and their total squared shift in that iteration."""

    number: int
    centres: Centres
    move: float | None = None


def centres_sql(centres: Centres | None) -> str:
    """Return the centres as a flat SQL array literal."""
    return f"CAST(array({', '.join(f'{float(x)!r}D' for centre in centres or () for x in centre)}) AS array<double>)"


def distances_sql(feature_cols: Sequence[str], centres: str, k: int) -> str:
    """Build SQL for the squared distance to each centre in a flat array; null past the last centre."""
    squared_distances = (
        " + ".join(
            f"pow({col} - get({centres}, {cluster_id * len(feature_cols) + i}), 2)"
            for i, col in enumerate(feature_cols)
        )
        for cluster_id in range(k)
    )
    return f"array({', '.join(squared_distances)})"


def nearest_sql(feature_cols: Sequence[str], centres: str, k: int) -> str:
    """Build SQL for the index of the nearest centre (lowest on ties); null if any feature is null."""
    distances = distances_sql(feature_cols, centres, k)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def aggregate_grid_cells(
    points_df: DataFrame, feature_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` and the mean of the points in each non-empty grid cell."""
    cell_exprs = [F.expr(_GRID_CELL_SQL.format(axis=col)) for col in feature_cols]
    mean_exprs = (F.expr(f"avg({col}) AS {col}") for col in feature_cols)
    return (
        points_df.groupBy(*group_cols, *cell_exprs)
        .agg(F.expr("count(*) AS n"), *mean_exprs)
        .select(*group_cols, "n", *feature_cols)
    )


def run_lloyd_iteration(
    points_df: DataFrame, feature_cols: Sequence[str], group_col: str, k: int
) -> DataFrame:
    """Assign each point to the nearest of its row's ``centres`` and compute cluster statistics per group.

    ``moved`` counts the points that the row's ``previous`` centres did not assign to this cluster.
    """

    def agg_array_sql(agg_func: str) -> str:
        return f"array({', '.join(f'{agg_func}({col})' for col in feature_cols)})"

    assigned_df = points_df.selectExpr(
        f"`{group_col}`",
        *feature_cols,
        f"{nearest_sql(feature_cols, 'centres', k)} AS cluster",
        f"{nearest_sql(feature_cols, 'previous', k)} AS was",
    )
    return assigned_df.groupBy(group_col, "cluster").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(NOT (cluster <=> was)) AS moved"),
        F.expr(f"{agg_array_sql('avg')} AS mean"),
        F.expr(f"{agg_array_sql('min')} AS low"),
        F.expr(f"{agg_array_sql('max')} AS high"),
        F.expr(
            f"count(*) * ({' + '.join(f'var_pop({col})' for col in feature_cols)}) AS cost"
        ),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context; lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class _FitState:
    """Mutable state of one k-means run."""

    def __init__(self, settings: KMeansSettings, centres: Centres):
        self.settings = settings
        self.centres = centres
        self.previous: Centres | None = None
        self.result: KMeansResult | None = None
        self.passes = 0
        self.finished = False

    def advance(self, cluster_stats: list[Row]) -> None:
        self.passes += 1
        converged = has_converged(cluster_stats)
        self.finished = converged or self.passes >= self.settings.max_iterations
        if converged:
            return
        cluster_stats = sorted(cluster_stats, key=lambda row: row["cluster"])
        self.result = KMeansResult(
            centres=[self.centres[row["cluster"]] for row in cluster_stats],
            means=[row["mean"] for row in cluster_stats],
            sizes=[row["n"] for row in cluster_stats],
            cost=sum(row["cost"] for row in cluster_stats),
        )
        centres, is_comparable = update_centres(cluster_stats, self.settings.k)
        self.previous, self.centres = (self.centres if is_comparable else None), centres


def _run_until_converged(
    points_df: DataFrame, feature_cols: Sequence[str], runs: Sequence[_FitState]
) -> list[KMeansResult]:
    while active_runs := [
        (run_id, run) for run_id, run in enumerate(runs) if not run.finished
    ]:
        # Pass centres as data rather than constants so that every iteration reuses the generated code.
        states_sql = ", ".join(
            f"struct({run_id} AS run, {centres_sql(run.centres)} AS centres, {centres_sql(run.previous)} AS previous)"
            for run_id, run in active_runs
        )
        k = max(run.settings.k for _, run in active_runs)
        stats_by_run = defaultdict(list)
        for row in run_lloyd_iteration(
            points_df.selectExpr("*", f"inline(array({states_sql}))"),
            feature_cols,
            "run",
            k,
        ).collect():
            stats_by_run[row["run"]].append(row)
        for run_id, run in active_runs:
            run.advance(stats_by_run[run_id])
    return [run.result for run in runs]


def fit(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    settings: Sequence[KMeansSettings],
) -> list[KMeansResult]:
    """Fit one model per entry in ``settings``, sharing passes over the data. The input must be non-empty.

    Each result has k non-empty clusters unless there are fewer than k distinct points.
    """
    with cached(points_df.select(*feature_cols)) as points_df:
        grid_summary = np.array(
            aggregate_grid_cells(points_df, feature_cols).collect(), dtype=float
        )
        initial_centres = [
            initialize_centres(
                grid_summary[:, 1:], grid_summary[:, 0], s.k, s.seed, s.restarts
            )
            for s in settings
        ]
        return _run_until_converged(
            points_df, feature_cols, list(map(_FitState, settings, initial_centres))
        )


def sweep_k(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    settings: Sequence[KMeansSettings],
) -> list[KMeansResult]:
    """Run ``fit`` for settings ordered by increasing k, ensuring that the cost is non-increasing.

    A model with a higher cost than the previous one is refitted from the previous model's cluster means.
    """
    results = fit(points_df, feature_cols, settings)
    for i in range(1, len(results)):
        if results[i].cost > results[i - 1].cost:
            (results[i],) = _run_until_converged(
                points_df.select(*feature_cols),
                feature_cols,
                [_FitState(settings[i], results[i - 1].means)],
            )
    return results


def fit_from_centres(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    start: Iteration,
    tolerance: float = 1e-4,
    max_iterations: int = MAX_ITERATIONS,
    record: Callable[[Iteration], None] | None = None,
) -> Iteration:
    """Run standard Lloyd iterations from the given centres, so the fit can be reproduced independently.

    Empty clusters keep their centres. The fit converges once the total squared centre shift is
    at most ``tolerance``. ``record`` is called after each iteration; pass the last recorded
    iteration as ``start`` to resume.
    """
    current = start
    cluster_expr = F.expr(
        f"{nearest_sql(feature_cols, 'centres', len(start.centres))} AS cluster"
    )
    mean_expr = F.expr(f"array({', '.join(f'avg({col})' for col in feature_cols)})")
    with cached(points_df.select(*feature_cols)) as points_df:
        while current.number < max_iterations and (
            current.move is None or current.move > tolerance
        ):
            with_centres_df = points_df.selectExpr(
                "*", f"explode(array({centres_sql(current.centres)})) AS centres"
            )
            means = dict(with_centres_df.groupBy(cluster_expr).agg(mean_expr).collect())
            centres = [
                means.get(cluster_id, centre)
                for cluster_id, centre in enumerate(current.centres)
            ]
            current = Iteration(
                current.number + 1,
                centres,
                float(np.sum(np.subtract(centres, current.centres) ** 2)),
            )
            if record is not None:
                record(current)
    return current
