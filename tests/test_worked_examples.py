"""Test named queries on six transactions against hand-calculated results rather than a reference implementation."""

from datetime import date
from math import exp, log, sqrt

import pytest
from pytest import approx

from riskloom.queries import customers, evidence, history, ingest, profiling, scoring
from tests.support import (
    collect_by_key,
    make_transaction,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a query against the example tables.

    Recency, Frequency and Monetary are (35, 1, 100) for customer 1, (35, 1, 300) for customer 2
    and (0, 3, 300) for customer 3. Customer 4 has no parseable timestamp.
    """
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        transactions=[
            make_transaction(1, 1, "2018-12-31T23:00:00Z", 100.0),
            make_transaction(2, 2, "2018-12-31T10:00:00+03:00", -300.0, FraudResult=1),
            make_transaction(3, 3, "2019-01-04T10:00:00Z", 200.0),
            *[
                make_transaction(
                    4, 3, "2019-02-04T23:00:00Z", 50.0, ProductCategory="toys"
                )
            ]
            * 2,
            make_transaction(5, 4, "soon", 7.0, ProductCategory="Toys"),
        ],
        risk_labels=[(1, 1), (2, 0), (3, 0), (4, None), (9, 1)],
        scorecard_terms=[
            (1, "base", None, None, None, 10),
            (2, "Recency", 35.0, None, None, 40),
            (3, "Recency", None, 35.0, None, -60),
            (4, "Monetary", 100.0, 300.0, None, 20),
            (5, "Frequency", None, 2.0, None, 20),
            (6, "ProductCategory", None, None, "toys", -5),
            (7, "ChannelId", None, None, "web", 5),
        ],
        # Synthetic CSV lines; the last line of file 1 deliberately has an extra field.
        transaction_lines=[
            (line_id, *line)
            for line_id, line in enumerate(
                [
                    (1, n, text)
                    for n, text in enumerate(
                        ["a,b,c,d", ' 1,"2",x,NA', "-3,2e1", "", "x,x,x,x,x"], 1
                    )
                ]
                + [(2, 1, "a")]
            )
        ],
    )
    return lambda query: query(spark, data_dir)


def points_to_probability(points):
    return 1 / (1 + exp(-points / 100))


def test_scorecard_scores(result):
    points_by_customer = {
        1: 10 + 40 + 20 + 20 + 5,
        2: 10 + 40 + 20 + 5,
        3: 10 - 60 - 5 + 5,
        4: 10 + 20 + 5,
    }
    expected = [
        (customer_id, total, approx(points_to_probability(total)))
        for customer_id, total in points_by_customer.items()
    ]
    assert collect_sorted_tuples(result(scoring.scorecard_scores)) == expected


def test_scorecard_reasons(result):
    assert collect_sorted_tuples(
        result(scoring.scorecard_reasons),
        "CustomerId",
        "place",
        "term_id",
        "total_points",
    ) == [
        *[(1, 1, 2, 95), (1, 2, 4, 95), (1, 3, 5, 95)],
        *[(2, 1, 2, 75), (2, 2, 5, 75), (2, 3, 7, 75)],
        *[(3, 1, 7, -50), (4, 1, 5, 35), (4, 2, 7, 35)],
    ]


def test_scorecard_cutoff_errors(result):
    assert collect_sorted_tuples(result(scoring.scorecard_cutoff_errors)) == [
        (-50, 1, 2, 0, 0, 0, None),
        (75, 1, 1, 0, 1, 1 / 3, 0),
        (95, 1, 0, 0, 2, 2 / 3, 0),
    ]


def test_scorecard_calibration(result):
    bands_df = result(scoring.scorecard_calibration)
    assert collect_sorted_tuples(
        bands_df, "band", "predicted_bad_rate", "observed_bad_rate", "z_score"
    ) == [
        (band, approx(p), bad_rate, approx((bad_rate - p) / sqrt(p * (1 - p))))
        for band, p, bad_rate in [
            (0, points_to_probability(-50), 0),
            (3, points_to_probability(75), 0),
            (6, points_to_probability(95), 1),
        ]
    ]


def test_information_value_ranking(result):
    # Three features put the bad customer and one good customer in one bin, and the other good customer in a second bin.
    iv = (0.75 - 0.5) * log(0.75 / 0.5) + (0.25 - 0.5) * log(0.25 / 0.5)
    # Monetary puts the bad customer in a separate bin.
    monetary_iv = (0.75 - 1 / 6) * log(0.75 * 6) + (0.25 - 5 / 6) * log(0.25 * 6 / 5)
    iv_by_feature = {
        "Monetary": monetary_iv,
        "Frequency": iv,
        "ProductCategory": iv,
        "Recency": iv,
    }
    constant_features = [
        "ChannelId",
        "CountryCode",
        "CurrencyCode",
        "PricingStrategy",
        "ProductId",
        "ProviderId",
    ]
    ranking = collect_sorted_tuples(
        result(evidence.information_value_ranking),
        "place",
        "feature",
        "bins",
        "information_value",
    )
    expected = [(name, 2, approx(iv)) for name, iv in iv_by_feature.items()]
    expected += [(name, 1, approx(0)) for name in constant_features]
    assert [row[1:] for row in ranking] == expected


def test_rfm_population_drift(result):
    # All three customers have one transaction at the January snapshot. In February, customer 3 exceeds that baseline.
    drift_by_bin = collect_by_key(
        result(history.rfm_population_drift).filter("feature = 'Frequency'"), "bin"
    )
    assert [
        (drift_by_bin[n].base_customers, drift_by_bin[n].current_customers)
        for n in range(10)
    ] == [(3, 2), *[(0, 0)] * 8, (0, 1)]
    assert drift_by_bin[9].bin_drift == approx(log(3) / 8)
    assert drift_by_bin[4].stability_index == approx((log(3) + log(3.5 / 2.5)) / 8)


def test_category_risk_ranking(result):
    assert collect_sorted_tuples(result(customers.category_risk_ranking)) == [
        ("books", 2, 35, 1, 200, 1 - 1 - 1, True),
        ("toys", 1, 0, 3, 300, 2 - 2 - 2, False),
    ]


def test_customer_disengagement_score(result):
    expected = [(1, 2.5, 1.5, 1, 0), (2, 2.5, 1.5, 2.5, -1.5), (3, 1, 3, 2.5, -4.5)]
    assert (
        collect_sorted_tuples(result(customers.customer_disengagement_score))
        == expected
    )


def test_activity_by_calendar_unit(result):
    assert collect_sorted_tuples(result(profiling.activity_by_calendar_unit)) == [
        *[("day", 4, 3, 1, 0, 300), ("day", 31, 2, 2, 1, 400)],
        *[("hour", 10, 2, 2, 1, 500), ("hour", 23, 3, 2, 0, 200)],
        *[
            ("month", 1, 1, 1, 0, 200),
            ("month", 2, 2, 1, 0, 100),
            ("month", 12, 2, 2, 1, 400),
        ],
        *[("year", 2018, 2, 2, 1, 400), ("year", 2019, 3, 1, 0, 300)],
    ]


def test_approx_active_customers(result):
    expected = [
        (date(2018, 12, 31), 2, 2, 2),
        (date(2019, 1, 4), 1, 1, 3),
        (date(2019, 2, 4), 2, 1, 1),
    ]
    assert collect_sorted_tuples(result(profiling.approx_active_customers)) == expected


def test_csv_type_inference(result):
    assert collect_sorted_tuples(result(ingest.csv_type_inference)) == [
        *[(1, 1, "a", "integer", 2, 2), (1, 2, "b", "float", 2, 2)],
        *[(1, 3, "c", "text", 2, 1), (1, 4, "d", "empty", 2, 0)],
        (2, 1, "a", "empty", 0, 0),
    ]


def test_labelled_customer_preview(result):
    labels = dict(
        collect_sorted_tuples(
            result(customers.labelled_customer_preview), "CustomerId", "is_high_risk"
        )
    )
    assert labels == {1: 1, 2: 0, 3: 0, 4: None}
