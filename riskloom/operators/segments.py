"""Customer segmentation on standardized RFM features, and the derived proxy high-risk label.

Payment data does not record defaults, so a proxy label is used instead: customers are clustered,
the clusters are ranked by their unscaled means, and the members of one cluster are labelled 1.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import kmeans
from riskloom.operators.centres import Centres
from riskloom.operators.grouped_kmeans import cluster_groups
from riskloom.operators.joins import Lookup
from riskloom.operators.kmeans import (
    Iteration,
    KMeansSettings,
    centres_sql,
    distances_sql,
    nearest_sql,
)
from riskloom.operators.reshape import create_small_df
from riskloom.operators.risk_ranks import RiskRule, score_clusters
from riskloom.operators.scaling import (
    SCALED_COLUMNS,
    VALID_RFM_CONDITION,
    RfmScaler,
    scale_per_group,
)
from riskloom.schema import CUSTOMER_ID_COL, RFM_COLUMNS, InputError
from riskloom.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Fixed initial centres for a deterministic fit, as z-scores: a lapsed, an average and a highly active customer.
DEFAULT_INITIAL_STATE = Iteration(
    0, [[1.0, -1.0, -1.0], [0.0, 0.0, 0.0], [-1.0, 1.0, 1.0]]
)
# Clusters with less than this share of the customers are flagged as outlier clusters.
OUTLIER_SHARE = 0.01


@dataclass(frozen=True)
class SegmentModel:
    """A fitted model for labelling customers, with the supporting cluster profiles in ``clusters``."""

    scaling: RfmScaler
    centres: Centres
    high_risk_cluster: int | None
    clusters: list[dict]

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Append ``Cluster``, ``squared_distance`` to its centre and ``is_high_risk``; null for invalid RFM values."""
        return self._append(rfm, "Cluster", "squared_distance", "is_high_risk")

    def label(self, rfm: DataFrame) -> DataFrame:
        """Append only ``is_high_risk``."""
        return self._append(rfm, "is_high_risk")

    def _append(self, rfm: DataFrame, *column_names: str) -> DataFrame:
        centres = centres_sql(self.centres)
        k = len(self.centres)
        cluster = F.expr(nearest_sql(SCALED_COLUMNS, centres, k))
        columns = {
            "Cluster": cluster,
            "squared_distance": F.expr(
                f"array_min({distances_sql(SCALED_COLUMNS, centres, k)})"
            ),
            "is_high_risk": (cluster == self.high_risk_cluster).cast("bigint"),
        }
        return (
            self.scaling.apply(rfm)
            .withColumns({name: columns[name] for name in column_names})
            .drop(*SCALED_COLUMNS)
        )

    def findings(self) -> dict:
        """Return the fit metrics for a run report."""
        labelled_count = self.scaling.usable
        (high_risk_count,) = (
            row["customers"]
            for row in self.clusters
            if row["Cluster"] == self.high_risk_cluster
        )
        return {
            "customers": labelled_count + self.scaling.unusable,
            "unlabelled_customers": self.scaling.unusable,
            "clusters": self.clusters,
            "high_risk_cluster": self.high_risk_cluster,
            "outlier_clusters": self.outlier_clusters(),
            "label_shares": {
                "0": (labelled_count - high_risk_count) / labelled_count,
                "1": high_risk_count / labelled_count,
            },
        }

    def outlier_clusters(self) -> list[int]:
        """Return the IDs of clusters small enough to suggest bad input, such as placeholder dates."""
        return [
            row["Cluster"]
            for row in self.clusters
            if row["customers"] < OUTLIER_SHARE * self.scaling.usable
        ]

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> SegmentModel:
        return cls(**{**data, "scaling": RfmScaler(**data["scaling"])})


def fit_validated_scaler(
    rfm: DataFrame, at_least: int, strict: bool = False
) -> RfmScaler:
    """Fit the scaler, raising ``InputError`` if fewer than ``at_least`` customers are valid.

    Invalid customers trigger a warning, or an ``InputError`` if ``strict`` is set.
    """
    scaler = RfmScaler.fit(rfm)
    if scaler.unusable:
        message = f"{scaler.unusable} customer(s) lack a Recency or a finite, non-negative Frequency and Monetary"
        if strict:
            raise InputError(message)
        log.warning("%s and get no label", message)
    if scaler.usable < at_least:
        raise InputError(
            f"clustering needs at least {at_least} usable customers, but there are {scaler.usable}"
        )
    return scaler


def _scale_valid_customers(rfm: DataFrame, scaler: RfmScaler) -> DataFrame:
    return scaler.apply(rfm.filter(VALID_RFM_CONDITION))


def _assign_clusters_per_fit(
    points: DataFrame, centres_per_fit: Sequence[Centres]
) -> DataFrame:
    """Return one row per point and ``fit`` index, with the point's ``Cluster`` in that fit."""
    explode_fits_sql = f"posexplode(array({', '.join(map(centres_sql, centres_per_fit))})) AS (fit, centres)"
    cluster = F.expr(
        nearest_sql(SCALED_COLUMNS, "centres", max(map(len, centres_per_fit)))
    )
    return (
        points.selectExpr("*", explode_fits_sql)
        .withColumn("Cluster", cluster)
        .drop("centres")
    )


def _build_segment_models(
    rfm: DataFrame,
    scaler: RfmScaler,
    centres_per_fit: Sequence[Centres],
    rule: RiskRule,
) -> list[SegmentModel]:
    assigned_df = _assign_clusters_per_fit(
        _scale_valid_customers(rfm.select(*RFM_COLUMNS), scaler), centres_per_fit
    )
    profiles = sorted(score_clusters(assigned_df, "fit").collect())
    models = []
    for fit_index, centres in enumerate(centres_per_fit):
        clusters = [
            {k: v for k, v in row.asDict().items() if k != "fit"}
            for row in profiles
            if row["fit"] == fit_index
        ]
        high_risk_cluster = next(
            (
                cluster["Cluster"]
                for cluster in clusters
                if cluster[RiskRule(rule).flag]
            ),
            None,
        )
        for cluster in clusters:
            log.info(
                "cluster %(Cluster)d: %(customers)d customers, mean Recency %(mean_recency).1f, "
                "Frequency %(mean_frequency).1f, Monetary %(mean_monetary).2f",
                cluster,
            )
        log.info(
            "the %s rule makes cluster %s the high-risk one",
            RiskRule(rule).value,
            high_risk_cluster,
        )
        models.append(SegmentModel(scaler, centres, high_risk_cluster, clusters))
        if outlier_clusters := models[-1].outlier_clusters():
            log.warning(
                "cluster(s) %s hold only a few outliers; check the input before using the label",
                outlier_clusters,
            )
    return models


def fit_segments(
    rfm: DataFrame,
    settings: KMeansSettings = KMeansSettings(),
    rule: RiskRule = RiskRule.STANDARD,
    strict: bool = False,
) -> SegmentModel:
    """Cluster the valid customers and select the high-risk cluster.

    ``rfm`` is scanned three times, so pass a stored or checkpointed table.
    """
    scaler = fit_validated_scaler(rfm, settings.k, strict)
    (clustering,) = kmeans.fit(
        _scale_valid_customers(rfm, scaler), SCALED_COLUMNS, [settings]
    )
    return _build_segment_models(rfm, scaler, [clustering.centres], rule)[0]


def add_risk_label(
    rfm: DataFrame,
    settings: KMeansSettings = KMeansSettings(),
    rule: RiskRule = RiskRule.STANDARD,
    strict: bool = False,
) -> DataFrame:
    """Append ``is_high_risk`` to any DataFrame with Recency, Frequency and Monetary columns."""
    return fit_segments(rfm, settings, rule, strict).label(rfm)


def fit_deterministic_segments(
    rfm: DataFrame,
    initial_state: Iteration = DEFAULT_INITIAL_STATE,
    on_iteration: Callable[[Iteration], None] | None = None,
) -> tuple[SegmentModel, Iteration]:
    """Run a deterministic fit that can be reproduced for an audit; return the model and last iteration.

    The initial centres are fixed, so there is no minimum customer count. A model fitted on no customers assigns no labels.
    """
    scaler = fit_validated_scaler(rfm, at_least=0)
    last_iteration = kmeans.fit_from_centres(
        _scale_valid_customers(rfm, scaler),
        SCALED_COLUMNS,
        initial_state,
        record=on_iteration,
    )
    return (
        _build_segment_models(rfm, scaler, [last_iteration.centres], RiskRule.STANDARD)[
            0
        ],
        last_iteration,
    )


def assign_segments(
    rfm: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Return the valid customers with their ``Cluster`` and ``squared_distance`` to the cluster mean."""
    points = _scale_valid_customers(rfm, fit_validated_scaler(rfm, settings.k))
    (clustering,) = kmeans.fit(points, SCALED_COLUMNS, [settings])
    distances_to_means = distances_sql(
        SCALED_COLUMNS, centres_sql(clustering.means), len(clustering.means)
    )
    assigned_df = _assign_clusters_per_fit(points, [clustering.centres])
    return assigned_df.withColumn(
        "squared_distance", F.expr(f"{distances_to_means}[Cluster]")
    ).drop("fit", *SCALED_COLUMNS)


def explain_clusters(
    rfm: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Return each cluster's means, ranks and scores under both rules, to explain which one ``add_risk_label`` selects."""
    points = _scale_valid_customers(
        rfm.select(*RFM_COLUMNS), fit_validated_scaler(rfm, settings.k)
    )
    (clustering,) = kmeans.fit(points, SCALED_COLUMNS, [settings])
    return score_clusters(
        _assign_clusters_per_fit(points, [clustering.centres]), "fit"
    ).drop("fit")


def compare_cluster_counts(
    rfm: DataFrame,
    k_values: Sequence[int] = range(2, 9),
    seed: int = KMeansSettings.seed,
) -> DataFrame:
    """Return the cost, explained variance ratio and min/max cluster size for each feasible k."""
    scaler = RfmScaler.fit(rfm)
    settings_per_k = [
        KMeansSettings(k, seed) for k in sorted(k_values) if k <= scaler.usable
    ]
    fits = (
        kmeans.sweep_k(
            _scale_valid_customers(rfm, scaler), SCALED_COLUMNS, settings_per_k
        )
        if settings_per_k
        else []
    )
    # Each non-constant feature has unit variance after scaling.
    total_sum_of_squares = scaler.usable * sum(
        stddev > 0 for stddev in scaler.deviations
    )
    rows = [
        (
            settings.k,
            scaler.usable,
            fit.cost,
            1 - fit.cost / total_sum_of_squares if total_sum_of_squares else None,
            min(fit.sizes),
            max(fit.sizes),
        )
        for settings, fit in zip(settings_per_k, fits)
        if len(fit.sizes) == settings.k
    ]
    schema = "k int, customers long, cost double, explained_share double, smallest_cluster long, largest_cluster long"
    return create_small_df(rfm.sparkSession, rows, schema)


def label_per_seed(
    rfm: DataFrame,
    seeds: Sequence[int] = range(42, 47),
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Fit one random initialization per seed; return each valid customer's clusters, labels and high-risk vote count."""
    scaler = fit_validated_scaler(rfm, settings.k)
    points = _scale_valid_customers(rfm, scaler)
    centres_per_fit = [
        fit.centres
        for fit in kmeans.fit(
            points,
            SCALED_COLUMNS,
            [replace(settings, seed=s, restarts=1) for s in seeds],
        )
    ]
    models = _build_segment_models(rfm, scaler, centres_per_fit, RiskRule.STANDARD)
    cluster_exprs = [
        f"{nearest_sql(SCALED_COLUMNS, centres_sql(centres), len(centres))} AS cluster_{i}"
        for i, centres in enumerate(centres_per_fit)
    ]
    label_exprs = [
        f"bigint(cluster_{i} = {model.high_risk_cluster})"
        for i, model in enumerate(models)
    ]
    stack_args = ", ".join(
        f"{seed}, cluster_{i}, {label_exprs[i]}" for i, seed in enumerate(seeds)
    )
    return points.selectExpr(CUSTOMER_ID_COL, *cluster_exprs).selectExpr(
        CUSTOMER_ID_COL,
        f"stack({len(seeds)}, {stack_args}) AS (seed, Cluster, is_high_risk)",
        f"{' + '.join(label_exprs)} AS high_risk_votes",
    )


def label_per_group(
    rfm: DataFrame,
    group_col: str,
    settings: KMeansSettings = KMeansSettings(),
    rule: RiskRule = RiskRule.STANDARD,
) -> DataFrame:
    """Append ``Cluster`` and ``is_high_risk``, scaling and fitting separately for each value of ``group_col``.

    Both are null for invalid customers, null group keys and groups with fewer than k distinct points.
    """
    points = checkpoint(
        scale_per_group(rfm.select(CUSTOMER_ID_COL, group_col, *RFM_COLUMNS), group_col)
    )
    clustered_df = checkpoint(
        cluster_groups(points, SCALED_COLUMNS, group_col, settings).drop(
            *SCALED_COLUMNS
        )
    )
    cluster_labels = (
        score_clusters(clustered_df, group_col)
        .withColumn("clusters", F.expr(f"count(*) OVER (PARTITION BY `{group_col}`)"))
        .filter(f"clusters = {settings.k}")
        .select(group_col, "Cluster", F.col(RiskRule(rule).flag).alias("is_high_risk"))
    )
    labelled_df = Lookup(cluster_labels, [group_col, "Cluster"]).join(clustered_df)
    return rfm.join(
        labelled_df.select(CUSTOMER_ID_COL, "Cluster", "is_high_risk"),
        CUSTOMER_ID_COL,
        "left",
    )
