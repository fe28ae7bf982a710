"""Test clustering and proxy labels against a NumPy and pandas reference implementation."""

import logging
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.operators import kmeans, segments
from riskloom.operators.history import rfm_at_snapshots
from riskloom.operators.risk_ranks import RiskRule, score_clusters
from riskloom.plans.segmentation import fit_with_audit_trail, load_segment_model
from riskloom.queries import segments as queries
from riskloom.queries.common import read_rfm, read_transactions
from riskloom.schema import InputError
from tests.support import (
    assert_same_rows,
    make_df,
    make_transaction,
    stop_before_writing,
    to_pandas,
    collect_sorted_tuples,
    write_tables,
)

RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]
WELL_SEPARATED_RFM_ROWS = [
    *[(1, 80, 1, 100.0), (2, 82, 2, 120.0), (3, 78, 1, 90.0)],
    *[(4, 30, 10, 5000.0), (5, 28, 12, 5500.0), (6, 32, 11, 4800.0)],
    *[(7, 2, 100, 900000.0), (8, 1, 120, 950000.0), (9, 3, 110, 880000.0)],
]


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def usable(rfm):
    return rfm[
        rfm.Recency.notna()
        & (rfm.Frequency >= 0)
        & (rfm.Monetary >= 0)
        & np.isfinite(rfm.Monetary)
    ]


def compute_z_scores(rfm, basis=None):
    def build_features(pdf):
        return np.column_stack(
            [pdf.Recency, np.log1p(pdf.Frequency), np.log1p(pdf.Monetary)]
        )

    basis = build_features(rfm if basis is None else basis)
    return (build_features(rfm) - basis.mean(axis=0)) / basis.std(axis=0)


def compute_squared_distances(points, centroids):
    return ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def run_lloyd_kmeans(points, centroids, tolerance=1e-4):
    for iteration in range(1, 301):
        assignments = compute_squared_distances(points, centroids).argmin(axis=1)
        new_centroids = [
            points[assignments == i].mean(axis=0) if (assignments == i).any() else c
            for i, c in enumerate(centroids)
        ]
        centroids, shift = (
            new_centroids,
            (np.subtract(new_centroids, centroids) ** 2).sum(),
        )
        if shift <= tolerance:
            break
    return centroids, iteration


def compute_best_inertia(points, k):
    rng = np.random.default_rng(0)
    fits = (
        run_lloyd_kmeans(points, rng.choice(points, k, replace=False))[0]
        for _ in range(15)
    )
    return min(
        compute_squared_distances(points, centroids).min(axis=1).sum()
        for centroids in fits
    )


def find_highest_risk_cluster(clustered):
    means = clustered.groupby("Cluster")[RFM_COLUMNS].mean()
    return ((means * [-1, 1, 1]).rank() @ [1, -1, -1]).idxmax()


def fit_reference_segments(rfm):
    rfm = usable(rfm).sort_values("CustomerId")
    centroids, iterations = run_lloyd_kmeans(
        compute_z_scores(rfm), [[1, -1, -1], [0, 0, 0], [-1, 1, 1]]
    )
    rfm = rfm.assign(
        Cluster=compute_squared_distances(compute_z_scores(rfm), centroids).argmin(
            axis=1
        )
    )
    return (
        rfm.assign(
            is_high_risk=(rfm.Cluster == find_highest_risk_cluster(rfm)).astype(int)
        ),
        centroids,
        iterations,
    )


def assert_converged_and_get_distances(clustered):
    """Assert that three clusters have converged and return each point's squared distance to its centroid."""
    points = compute_z_scores(clustered)
    assignments = clustered.Cluster.to_numpy(int)
    assert set(assignments) == {0, 1, 2}
    squared_distances = compute_squared_distances(
        points, [points[assignments == i].mean(axis=0) for i in range(3)]
    )
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.995
    return squared_distances[np.arange(len(points)), assignments]


def test_lapsed_segment_is_labelled_high_risk(spark):
    rfm = make_df(spark, "external_rfm", WELL_SEPARATED_RFM_ROWS).selectExpr(
        "*", "'their own' AS Cluster"
    )
    labelled = segments.add_risk_label(rfm)
    assert_same_rows(labelled.drop("is_high_risk"), rfm)
    assert collect_sorted_tuples(labelled, "CustomerId", "is_high_risk") == [
        (i, int(i <= 3)) for i in range(1, 10)
    ]


def test_score_clusters_applies_both_rules_and_breaks_ties(spark):
    means_by_case = {
        "agree": [(80, 2, 100), (30, 10, 1000), (5, 50, 9000)],
        "differ": [(80, 2, 1000), (30, 10, 100), (5, 50, 9000)],
        "tied": [(40, 5, 500), (40, 5, 500), (5, 50, 9000)],
    }
    rows = [
        (case, cluster, *mean)
        for case, means in means_by_case.items()
        for cluster, mean in enumerate(means)
    ]
    scored = score_clusters(
        spark.createDataFrame(rows, ["case", "Cluster", *RFM_COLUMNS]), "case"
    )
    columns = (
        "case",
        "Cluster",
        "risk_score",
        "is_high_risk",
        "disengagement_score",
        "is_most_disengaged",
    )
    assert [row[2:] for row in collect_sorted_tuples(scored, *columns)] == [
        *[(-1, 1, 1, 1), (-2, 0, -2, 0), (-3, 0, -5, 0)],
        *[(-2, 0, 0, 1), (-1, 1, -1, 0), (-3, 0, -5, 0)],
        *[(-1.5, 1, -0.5, 1), (-1.5, 0, -0.5, 0), (-3, 0, -5, 0)],
    ]


@pytest.mark.parametrize(
    ("rule", "chosen"), [(RiskRule.STANDARD, 2), (RiskRule.DISENGAGEMENT, 1)]
)
def test_risk_rule_determines_label(spark, rule, chosen):
    rfm = make_df(
        spark,
        "external_rfm",
        [(1, 80, 2, 1000.0), (2, 30, 10, 100.0), (3, 5, 50, 9000.0)],
    )
    assert collect_sorted_tuples(
        segments.add_risk_label(rfm, rule=rule).where("is_high_risk = 1"), "CustomerId"
    ) == [(chosen,)]


def test_invalid_customers_log_warning_or_raise(spark, caplog):
    rfm = make_df(
        spark,
        "external_rfm",
        [*WELL_SEPARATED_RFM_ROWS, (10, None, 1, 1.0), (11, 1, 1, float("nan"))],
    )
    with caplog.at_level(logging.WARNING, "riskloom"):
        assert collect_sorted_tuples(
            segments.add_risk_label(rfm).where("is_high_risk IS NULL"), "CustomerId"
        ) == [(10,), (11,)]
    assert "2 customer(s)" in caplog.text
    with pytest.raises(InputError, match="2 customer"):
        segments.add_risk_label(rfm, strict=True)
    with pytest.raises(
        InputError, match="at least 3 usable customers, but there are 2"
    ):
        segments.add_risk_label(rfm.where("CustomerId > 7"))


@pytest.mark.parametrize("money", [[0.1], [0.1, 900.0], [0.1, 0.11, 900.0]])
def test_cluster_count_matches_distinct_points_even_when_close(spark, money):
    rfm = make_df(
        spark, "external_rfm", [(i, 5, 1, value) for i, value in enumerate(money * 7)]
    )
    clustered = to_pandas(segments.assign_segments(rfm))
    assert (
        clustered.Cluster.nunique()
        == len(clustered.groupby(["Monetary", "Cluster"]))
        == len(money)
    )
    assert collect_sorted_tuples(segments.compare_cluster_counts(rfm), "k") == [
        (k,) for k in range(2, len(money) + 1)
    ]


def test_segments_converge_with_near_optimal_inertia(spark, tables):
    clustered = to_pandas(queries.kmeans_segments(spark, tables))
    np.testing.assert_allclose(
        clustered.squared_distance,
        assert_converged_and_get_distances(clustered),
        atol=1e-9,
    )
    assert clustered.squared_distance.sum() <= 1.02 * compute_best_inertia(
        compute_z_scores(clustered), 3
    )
    high_risk_count = (clustered.Cluster == find_highest_risk_cluster(clustered)).sum()
    shares = collect_sorted_tuples(queries.risk_share(spark, tables))
    assert shares == [
        (label, n, n / len(clustered))
        for label, n in enumerate([len(clustered) - high_risk_count, high_risk_count])
    ]


def test_clusters_do_not_depend_on_partitioning(spark, medium_tables):
    rfm = spark.read.parquet(f"{medium_tables}/external_rfm.parquet")
    assert_same_rows(
        segments.assign_segments(rfm.repartition(7)),
        segments.assign_segments(rfm.coalesce(1)),
    )


def test_high_risk_cluster_summary_matches_labelled_customers(spark, tables):
    labelled = to_pandas(queries.risk_target(spark, tables))
    assert labelled.is_high_risk.dropna().index.equals(usable(labelled).index)
    high_risk = labelled[labelled.is_high_risk == 1]
    (summary,) = (
        queries.cluster_risk_scores(spark, tables).where("is_high_risk = 1").collect()
    )
    assert summary.customers == len(high_risk)
    np.testing.assert_allclose(
        [summary.mean_recency, summary.mean_frequency, summary.mean_monetary],
        high_risk[RFM_COLUMNS].mean(),
    )


def test_sweep_costs_decrease_and_are_near_optimal(spark, tables):
    points = compute_z_scores(usable(pd.read_parquet(f"{tables}/external_rfm.parquet")))
    sweep = to_pandas(queries.cluster_count_sweep(spark, tables)).sort_values("k")
    assert list(sweep.k) == list(range(2, 9)) and sweep.cost.is_monotonic_decreasing
    assert (sweep.customers == len(points)).all() and (sweep.smallest_cluster > 0).all()
    np.testing.assert_allclose(
        sweep.cost, [compute_best_inertia(points, k) for k in sweep.k], rtol=0.1
    )
    np.testing.assert_allclose(
        sweep.explained_share, 1 - sweep.cost / (points**2).sum()
    )


def test_portfolios_are_scaled_and_labelled_independently(spark, tables, as_if_large):
    rfm = pd.read_parquet(f"{tables}/external_rfm.parquet")
    actual = to_pandas(queries.risk_target_per_portfolio(spark, tables)).merge(
        rfm, validate="1:1"
    )
    assert len(actual) == len(rfm)
    portfolios = [
        portfolio
        for _, portfolio in usable(actual).groupby("Portfolio")
        if len(portfolio.drop_duplicates(RFM_COLUMNS)) >= 3
    ]
    for portfolio in portfolios:
        assert_converged_and_get_distances(portfolio)
        assert (
            portfolio.is_high_risk
            == (portfolio.Cluster == find_highest_risk_cluster(portfolio))
        ).all()
    assert (
        actual.Cluster.count()
        == actual.is_high_risk.count()
        == sum(map(len, portfolios))
    )


def test_labelling_converges_for_every_seed(spark, tables):
    actual = to_pandas(queries.risk_label_stability(spark, tables)).merge(
        to_pandas(read_rfm(spark, tables))
    )
    assert set(actual.seed) == set(range(42, 47))
    for _, run in actual.groupby("seed"):
        assert_converged_and_get_distances(run)
        assert (
            run.is_high_risk == (run.Cluster == find_highest_risk_cluster(run))
        ).all()
    assert actual.high_risk_votes.equals(
        actual.groupby("CustomerId").is_high_risk.transform("sum")
    )


def test_auditable_fit_and_saved_model_predictions_match_reference(spark, tables):
    expected, centroids, iterations = fit_reference_segments(
        to_pandas(read_rfm(spark, tables))
    )
    labels = expected[["CustomerId", "Cluster", "is_high_risk"]].itertuples(index=False)
    assert collect_sorted_tuples(queries.auditable_segments(spark, tables)) == [
        (*row, iterations) for row in labels
    ]

    external_rfm = usable(
        pd.read_parquet(f"{tables}/external_rfm.parquet")
    ).sort_values("CustomerId")
    squared_distances = compute_squared_distances(
        compute_z_scores(external_rfm, basis=expected), centroids
    )
    actual = (
        to_pandas(queries.label_with_saved_segments(spark, tables))
        .dropna()
        .sort_values("CustomerId")
    )
    np.testing.assert_allclose(actual.squared_distance, squared_distances.min(axis=1))
    np.testing.assert_array_equal(
        actual.is_high_risk,
        squared_distances.argmin(axis=1) == find_highest_risk_cluster(expected),
    )


def test_interrupted_fit_resumes_from_audit_trail(spark, medium_tables, tmp_path):
    rfm = spark.read.parquet(f"{medium_tables}/external_rfm.parquet")
    with stop_before_writing("0003.json"):
        fit_with_audit_trail(rfm, str(tmp_path))
    mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("iterations/*/0*.json")
    }
    assert len(mtimes) == 2

    model, last_iteration = fit_with_audit_trail(rfm, str(tmp_path))
    _, centroids, iterations = fit_reference_segments(to_pandas(rfm))
    np.testing.assert_allclose(model.centres, centroids)
    assert (
        last_iteration.number
        == iterations
        == len(list(tmp_path.glob("iterations/*/0*.json")))
    )
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    assert load_segment_model(spark, str(tmp_path)) == model

    other_model, _ = fit_with_audit_trail(
        make_df(spark, "external_rfm", WELL_SEPARATED_RFM_ROWS), str(tmp_path)
    )
    assert other_model.centres != model.centres


def test_risk_label_migration_between_snapshots(spark, tables):
    snapshot_dates = [date(2019, 1, 5), date(2019, 2, 5)]
    snapshots = to_pandas(
        rfm_at_snapshots(read_transactions(spark, tables), snapshot_dates)
    )
    earlier_labels, later_labels = (
        fit_reference_segments(snapshots[snapshots.snapshot_date == day])[0]
        .set_index("CustomerId")
        .is_high_risk
        for day in snapshot_dates
    )
    label_names = {0: "low", 1: "high"}
    transitions = (
        pd.DataFrame(
            {
                "from": earlier_labels.map(label_names),
                "to": later_labels.map(label_names),
            }
        )
        .fillna("new")
        .value_counts()
    )
    expected = sorted(
        (*pair, n, n / transitions[pair[0]].sum()) for pair, n in transitions.items()
    )
    assert (
        collect_sorted_tuples(queries.risk_label_migration(spark, tables)) == expected
    )


def test_audit_queries_handle_single_customer(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, transactions=[make_transaction(1, 1, "2019-01-20T00:00:00Z")]
    )
    assert collect_sorted_tuples(queries.auditable_segments(spark, data_dir)) == [
        (1, 1, 1, 1)
    ]
    assert collect_sorted_tuples(queries.risk_label_migration(spark, data_dir)) == [
        ("new", "high", 1, 1)
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(queries.proxy_misalignment(spark, data_dir))
    ] == [(0, None, 0)] * 4
    assert queries.risk_target_per_portfolio(spark, data_dir).isEmpty()
    assert queries.cluster_count_sweep(spark, data_dir).isEmpty()


def test_proxy_misalignment_with_reviewed_labels(spark, tables):
    reviewed_labels = pd.read_parquet(f"{tables}/risk_labels.parquet").query(
        "risk_label in (0, 1)"
    )
    joined = fit_reference_segments(to_pandas(read_rfm(spark, tables)))[0].merge(
        reviewed_labels
    )
    actual = collect_sorted_tuples(queries.proxy_misalignment(spark, tables))
    assert [row[0] for row in actual] == [
        "false_negative",
        "false_positive",
        "true_negative",
        "true_positive",
    ]
    for row, (proxy_label, reviewed_label) in zip(
        actual, [(0, 1), (1, 0), (0, 0), (1, 1)]
    ):
        subset = joined[
            (joined.is_high_risk == proxy_label) & (joined.risk_label == reviewed_label)
        ]
        assert row[1:] == pytest.approx(
            (len(subset), len(subset) / len(joined), subset.Monetary.sum())
        )


def compute_best_kmeans_pp_inertia(points, k):
    """Return the lowest inertia from multiple restarts of standard k-means++ on all points."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(12):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            min_squared_distances = compute_squared_distances(points, centroids).min(
                axis=1
            )
            centroids.append(
                rng.choice(
                    points, p=min_squared_distances / min_squared_distances.sum()
                )
            )
        costs.append(
            compute_squared_distances(points, run_lloyd_kmeans(points, centroids)[0])
            .min(axis=1)
            .sum()
        )
    return min(costs)


# Each case maps the Recency of a placeholder date (year 1, 1753, 1900 or 1970) to its customer count.
@pytest.mark.parametrize(
    "placeholders",
    [{43499: 10, 737094: 1}, {17932: 10, 43499: 2}, {97189: 20, 737094: 1}],
)
def test_fit_is_robust_to_extreme_outliers(spark, medium_tables, placeholders):
    rfm = usable(pd.read_parquet(f"{medium_tables}/external_rfm.parquet"))[RFM_COLUMNS]
    outliers = pd.DataFrame(
        [
            (days, 1, 1000.0)
            for days, count in placeholders.items()
            for _ in range(count)
        ],
        columns=RFM_COLUMNS,
    )
    rfm = (
        pd.concat([rfm, outliers], ignore_index=True)
        .astype({"Recency": int})
        .rename_axis("CustomerId")
        .reset_index()
    )
    customers_df = spark.createDataFrame(pa.Table.from_pandas(rfm))
    points = compute_z_scores(rfm)

    costs = dict(
        collect_sorted_tuples(
            segments.compare_cluster_counts(customers_df), "k", "cost"
        )
    )
    for k in range(2, 9):
        assert costs[k] <= (1.1 if k == 3 else 1.25) * compute_best_kmeans_pp_inertia(
            points, k
        )
    clustered = to_pandas(segments.assign_segments(customers_df.repartition(7)))
    assert clustered.squared_distance.sum() == pytest.approx(costs[3])
    assert segments.fit_segments(customers_df).findings()["outlier_clusters"]


def test_grid_separates_distant_points_with_bounded_cell_count(spark):
    points_df = spark.range(-1_000_000, 1_000_001).selectExpr("double(id) AS z")
    assert 100 < kmeans.aggregate_grid_cells(points_df, ["z"]).count() < 330
