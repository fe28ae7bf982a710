"""Test exact distributions against hand-computed values and NumPy, and sketches against exact results."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import sketches
from riskloom.operators.density import density_curve
from riskloom.operators.distributions import (
    Distribution,
    add_log_standardized,
    correlations,
    histogram,
    find_outliers,
)
from riskloom.queries import profiling
from tests.support import collect_by_key, to_pandas, collect_sorted_tuples

SAMPLE_VALUES = [-20.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 80.0, None, float("nan")]


def column(spark, values):
    return spark.createDataFrame([(value,) for value in values], "x double")


def compute_exact_kde(values: np.ndarray) -> np.ndarray:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = (
        np.subtract.outer(np.linspace(values.min(), values.max(), 200), values)
        / bandwidth
    )
    return np.exp(-(distances**2) / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))


def test_box_plot_statistics_and_outliers(spark):
    (box,) = Distribution(column(spark, SAMPLE_VALUES), "x").box_plot().collect()
    assert (box.n, box.mean, round(box.std, 6), box.minimum, box.maximum) == (
        8,
        10.125,
        29.449412,
        -20,
        80,
    )
    assert (box.q1, box.median, box.q3, box.lower_fence, box.upper_fence) == (
        1.75,
        3.5,
        5.25,
        -3.5,
        10.5,
    )
    assert (
        box.lower_whisker,
        box.upper_whisker,
        box.low_outliers,
        box.high_outliers,
    ) == (1, 6, 1, 1)
    assert collect_sorted_tuples(find_outliers(column(spark, SAMPLE_VALUES), "x")) == [
        (-20, "low"),
        (80, "high"),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    assert (
        collect_sorted_tuples(
            find_outliers(column(spark, [-3.0, 0.0, 1.0, 2.0, 5.0]), "x")
        )
        == []
    )


def test_histogram_last_bin_includes_upper_bound(spark):
    bins = collect_sorted_tuples(
        histogram(column(spark, SAMPLE_VALUES), "x"), "bin", "row_count"
    )
    assert len(bins) == 50
    assert {bin_index: n for bin_index, n in bins if n} == {
        0: 1,
        10: 1,
        11: 2,
        12: 2,
        13: 1,
        49: 1,
    }


def test_handles_constant_column(spark):
    constant_df = column(spark, [0.1] * 21).repartition(4)
    (summary,) = Distribution(constant_df, "x").statistics().collect()
    assert (summary.std, summary.skewness, summary.q1) == (0, None, 0.1)
    bins = collect_by_key(histogram(constant_df, "x"), "bin")
    assert (bins[0].bin_start, bins[49].bin_end, bins[25].row_count) == (-0.4, 0.6, 21)
    assert density_curve(constant_df, "x").isEmpty()
    assert set(
        collect_sorted_tuples(add_log_standardized(constant_df, "x", "log", "z"), "z")
    ) == {(0,)}
    assert collect_sorted_tuples(
        correlations(constant_df.selectExpr("x", "rand(1) AS y"), ["x", "y"])
    ) == [("x", "y", 21, None)]


def test_quartiles_of_groups_that_span_many_ranges(spark, as_if_large):
    rng = np.random.default_rng(0)
    input_pdf = pd.DataFrame(
        {"key": rng.zipf(1.6, 20_000) % 50, "x": rng.lognormal(3, 2, 20_000).round(1)}
    )
    actual = to_pandas(
        Distribution(spark.createDataFrame(input_pdf), "x", by="key").statistics()
    ).sort_values("key")
    columns = ["n", "mean", "std", "minimum", "q1", "median", "q3", "maximum"]
    np.testing.assert_allclose(actual[columns], input_pdf.groupby("key").x.describe())


def test_exact_kde_matches_reference_in_far_tails(spark):
    values = np.append(np.random.default_rng(1).normal(size=3000).round(2), 400.0)
    expected = compute_exact_kde(values)
    actual = to_pandas(density_curve(column(spark, values.tolist()), "x")).sort_values(
        "grid_point"
    )
    np.testing.assert_allclose(
        actual.density, np.where(expected < 1e-100, 0, expected), rtol=1e-9
    )


def test_binned_kde_is_within_one_percent_even_with_peak_between_grid_points(spark):
    rng = np.random.default_rng(2)
    groups = {
        "smooth": rng.lognormal(size=20_000),
        "spike": np.append(rng.normal(0.5, 0.2, 20_000), [-99, 100]),
    }
    input_pdf = pd.concat(
        pd.DataFrame({"key": key, "x": values}) for key, values in groups.items()
    )
    curves = to_pandas(
        density_curve(spark.createDataFrame(input_pdf), "x", by="key", exact=False)
    )
    for key, values in groups.items():
        expected = compute_exact_kde(values)
        actual = curves[curves.key == key].sort_values("grid_point").density
        np.testing.assert_allclose(actual, expected, rtol=0, atol=0.01 * expected.max())


def test_channel_density_curves_on_edge_case_tables(spark, awkward_tables, as_if_large):
    amounts = pd.read_parquet(f"{awkward_tables}/transactions.parquet").dropna(
        subset=["Amount", "ChannelId"]
    )
    curves = to_pandas(
        profiling.approx_density_curve(spark, awkward_tables)
    ).sort_values("grid_point")
    assert set(curves.ChannelId) == set(amounts.ChannelId)
    for channel, curve in curves.groupby("ChannelId"):
        expected = compute_exact_kde(
            amounts[amounts.ChannelId == channel].Amount.to_numpy()
        )
        np.testing.assert_allclose(
            curve.density, expected, rtol=0, atol=0.01 * expected.max()
        )


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approximate_quantiles_are_within_rank_tolerance(spark, tables):
    amounts = pd.read_parquet(f"{tables}/transactions.parquet").dropna(subset="Amount")
    groups = {
        ("ProviderId", key): group.Amount
        for key, group in amounts.groupby("ProviderId")
    }
    groups["all", "all"] = amounts.Amount
    quantiles = profiling.approx_amount_quantiles(spark, tables).collect()
    assert len(quantiles) == 5 * len(groups)
    for row in quantiles:
        values = groups[row.scope, row.category]
        target_rank = row.n * row.percent / 100
        tolerance = row.n * 0.001 + 1
        assert row.n == len(values) and (values == row.amount).any()
        assert (
            (values < row.amount).sum() - tolerance
            <= target_rank
            <= (values <= row.amount).sum() + tolerance
        )


def test_dominant_values_have_at_least_one_percent_frequency(spark, tables):
    raw_pdf = pd.read_parquet(f"{tables}/transactions.parquet", dtype_backend="pyarrow")
    expected = [
        (feature, str(value), n, raw_pdf[feature].count())
        for feature in ("CustomerId", "ProductId", "ProviderId")
        for value, n in raw_pdf[feature].value_counts().items()
        if 100 * n >= raw_pdf[feature].count()
    ]
    assert collect_sorted_tuples(
        profiling.approx_dominant_values(spark, tables)
    ) == sorted(expected)


def test_active_customer_sketch_handles_high_cardinality_and_duplicates(spark):
    transactions_df = spark.range(150_000).selectExpr(
        "nullif(pmod(xxhash64(id), 90000), 0) AS CustomerId",
        "TIMESTAMP_NTZ '2019-01-01' + make_dt_interval(array(0, 1, 29, 30, 90, NULL)[id % 6]) AS TransactionStartTime",
        "1D AS Amount",
    )
    estimates = collect_sorted_tuples(
        sketches.approximate_active_customers(transactions_df)
    )
    valid_pdf = to_pandas(transactions_df).dropna()
    assert len(estimates) == 5
    for day, row_count, daily_active, trailing_active in estimates:
        age_days = (pd.Timestamp(day) - valid_pdf.TransactionStartTime).dt.days
        assert row_count == (age_days == 0).sum()
        assert daily_active == pytest.approx(
            valid_pdf[age_days == 0].CustomerId.nunique(), rel=0.05
        )
        assert trailing_active == pytest.approx(
            valid_pdf[age_days.between(0, 29)].CustomerId.nunique(), rel=0.05
        )
    estimates_with_duplicates = collect_sorted_tuples(
        sketches.approximate_active_customers(
            transactions_df.union(transactions_df).repartition(3)
        )
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]
