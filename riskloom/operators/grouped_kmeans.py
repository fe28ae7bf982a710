"""Fit a separate k-means model per group in shared passes, for any number and size of groups.

Uses the same algorithm as ``kmeans``, but stores the centres in a DataFrame with one row per group.
Points stay distributed: Python receives only each group's grid summary and its k cluster rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import centres
from riskloom.operators.centres import has_converged, update_centres, initialize_centres
from riskloom.operators.joins import Lookup
from riskloom.operators.kmeans import (
    KMeansSettings,
    aggregate_grid_cells,
    run_lloyd_iteration,
    nearest_sql,
)
from riskloom.sources.workspace import checkpoint

cloudpickle.register_pickle_by_value(centres)

_STATE_SCHEMA = "centres array<double>, previous array<double>, settled boolean"


def _init_group_centres(
    points: DataFrame, features: Sequence[str], by: str, settings: KMeansSettings
) -> DataFrame:
    k = settings.k
    seed = settings.seed
    restarts = settings.restarts

    def initialize_state(cells_pdf: pd.DataFrame) -> pd.DataFrame:
        initial_centres = initialize_centres(
            cells_pdf[list(features)].to_numpy(),
            cells_pdf["n"].to_numpy(),
            k,
            seed,
            restarts,
        )
        return (
            cells_pdf[[by]]
            .head(1)
            .assign(centres=[np.ravel(initial_centres)], previous=None, settled=False)
        )

    return (
        aggregate_grid_cells(points, features, [by])
        .groupBy(by)
        .applyInPandas(initialize_state, _group_state_schema(points, by))
    )


def _update_group_centres(
    clusters: DataFrame, state: DataFrame, by: str, k: int
) -> DataFrame:
    def update_state(
        clusters_pdf: pd.DataFrame, state_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        cluster_stats = clusters_pdf.to_dict("records")
        if has_converged(cluster_stats):
            return state_pdf.assign(centres=state_pdf["previous"], settled=True)
        new_centres, is_comparable = update_centres(cluster_stats, k)
        return state_pdf.assign(
            centres=[np.ravel(new_centres)],
            previous=state_pdf["centres"] if is_comparable else None,
        )

    return (
        clusters.groupBy(by)
        .cogroup(state.groupBy(by))
        .applyInPandas(update_state, _group_state_schema(state, by))
    )


def _group_state_schema(df: DataFrame, by: str) -> str:
    return f"`{by}` {dict(df.dtypes)[by]}, {_STATE_SCHEMA}"


def cluster_groups(
    points: DataFrame,
    features: Sequence[str],
    by: str,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Assign each point a ``Cluster`` within its non-null group. ``points`` should be checkpointed.

    Groups that have converged are excluded from later iterations.
    """
    state = checkpoint(_init_group_centres(points, features, by, settings))
    converged_states = []
    for _ in range(settings.max_iterations):
        active_state = state.where("NOT settled")
        if active_state.isEmpty():
            break
        converged_states.append(state.where("settled"))
        clusters = run_lloyd_iteration(
            Lookup(active_state, [by]).join(points), features, by, settings.k
        )
        state = checkpoint(
            _update_group_centres(clusters, active_state, by, settings.k)
        )
    fitted_centres = reduce(DataFrame.union, converged_states, state).select(
        by, "centres"
    )
    nearest_cluster = F.expr(nearest_sql(features, "centres", settings.k))
    return (
        Lookup(fitted_centres, [by])
        .join(points)
        .withColumn("Cluster", nearest_cluster)
        .drop("centres")
    )
