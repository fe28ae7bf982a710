"""Queries on the predictive power of features: weight of evidence (WoE), information value and discrimination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evidence
from riskloom.operators.customers import round_monetary
from riskloom.operators.evaluation import discrimination_metrics
from riskloom.operators.labels import LABEL_COL, join_labels
from riskloom.operators.segments import add_risk_label
from riskloom.plans.scoring import publish_encoded_customers
from riskloom.queries.common import LABELLED_CTE, read_customers
from riskloom.schema import ATTRIBUTE_COLUMNS, RFM_COLUMNS
from riskloom.sources.inputs import read_table
from riskloom.sources.workspace import checkpoint, scratch_folder

# Risk is expected to rise with Recency, and to fall with Frequency and Monetary.
_INCREASING_RISK_FEATURES = ("Recency",)

_SMOOTHED_SHARE_SQL = "(({0} + 0.5) / (sum({0}) OVER (PARTITION BY feature) + 0.5 * count(*) OVER (PARTITION BY feature)))"
_BAD_SHARE = _SMOOTHED_SHARE_SQL.format("bads")
_GOOD_SHARE = _SMOOTHED_SHARE_SQL.format("goods")
_WOE_SQL = f"ln({_BAD_SHARE} / {_GOOD_SHARE}) AS woe"
_LABEL_COUNTS_SQL = "count(*) FILTER (risk_label = 1) AS bads, count(*) FILTER (risk_label = 0) AS goods"
_CATEGORY_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, coalesce({name}::VARCHAR, '(missing)') AS category, {_LABEL_COUNTS_SQL}
    FROM labelled GROUP BY category"""
    for name in ATTRIBUTE_COLUMNS
)
_RFM_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {name}::DOUBLE AS x, risk_label FROM labelled"
    for name in RFM_COLUMNS
)
_WEIGHTS_CTE = f"""{LABELLED_CTE},
category_weights AS (SELECT *, {_WOE_SQL} FROM ({_CATEGORY_COUNTS_SQL})),
binned AS (
    SELECT *, if(x IS NULL, -1, 10 * (rank() OVER (PARTITION BY feature ORDER BY x NULLS LAST) - 1)
        // greatest(1, count(x) OVER (PARTITION BY feature)))::INT AS bin
    FROM ({_RFM_VALUES_SQL})),
bin_weights AS (
    SELECT *, {_WOE_SQL}
    FROM (SELECT feature, bin, min(x) AS min_value, max(x) AS max_value, {_LABEL_COUNTS_SQL} FROM binned GROUP BY ALL))"""


def _read_labelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    return join_labels(
        round_monetary(read_customers(spark, sf_dir)),
        read_table(spark, sf_dir, "risk_labels"),
    )


def category_woe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute WoE for every value of the seven categorical attributes."""
    return evidence.category_weights(
        _read_labelled(spark, sf_dir), ATTRIBUTE_COLUMNS, LABEL_COL
    )


CATEGORY_WOE_SQL = f"WITH {_WEIGHTS_CTE} SELECT * FROM category_weights"


def proxy_category_woe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute categorical WoE against the proxy label, for lenders with no reviewed labels yet."""
    customers = add_risk_label(
        checkpoint(
            read_customers(spark, sf_dir).select(*RFM_COLUMNS, *ATTRIBUTE_COLUMNS)
        )
    )
    return evidence.category_weights(
        customers.filter("is_high_risk IS NOT NULL"), ATTRIBUTE_COLUMNS, "is_high_risk"
    )


def rfm_woe_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each RFM feature into ten bins of roughly equal frequency and compute WoE per bin."""
    return evidence.bin_weights(_read_labelled(spark, sf_dir), RFM_COLUMNS, LABEL_COL)


RFM_WOE_BINS_SQL = f"WITH {_WEIGHTS_CTE} SELECT * FROM bin_weights"


def monotonic_woe_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the RFM bins until risk is monotonic, as required for an interpretable scorecard."""
    return evidence.monotonic_woe(
        evidence.bin_counts(_read_labelled(spark, sf_dir), RFM_COLUMNS, LABEL_COL),
        _INCREASING_RISK_FEATURES,
    )


def information_value_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the RFM features and categorical attributes by information value, for feature selection."""
    labelled = checkpoint(
        _read_labelled(spark, sf_dir).select(
            *RFM_COLUMNS, *ATTRIBUTE_COLUMNS, LABEL_COL
        )
    )
    bin_counts = evidence.bin_counts(labelled, RFM_COLUMNS, LABEL_COL)
    category_counts = evidence.category_counts(labelled, ATTRIBUTE_COLUMNS, LABEL_COL)
    return evidence.information_values(
        bin_counts.unionByName(category_counts, allowMissingColumns=True)
    )


INFORMATION_VALUE_RANKING_SQL = f"""
WITH {_WEIGHTS_CTE}, terms AS (
    SELECT feature, ({_BAD_SHARE} - {_GOOD_SHARE}) * woe AS term
    FROM (FROM category_weights UNION ALL BY NAME FROM bin_weights))
SELECT feature, count(*) AS bins, sum(term) AS information_value,
    row_number() OVER (ORDER BY round(sum(term), 9) DESC, feature)::INT AS place
FROM terms GROUP BY feature"""


def woe_encoded_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """WoE-encode every customer's features as input for logistic regression."""
    labels = read_table(spark, sf_dir, "risk_labels")
    return publish_encoded_customers(
        read_customers(spark, sf_dir), labels, scratch_folder(spark, "encoded")
    )


_BIN_LOOKUPS_SQL = ", ".join(
    f"""coalesce((
        SELECT first(woe ORDER BY if(min_value <= rounded.{name}, min_value, NULL) DESC NULLS LAST, min_value)
        FROM bin_weights WHERE feature = '{name}' AND (bin = -1) = (rounded.{name} IS NULL)), 0) AS woe_{name}"""
    for name in RFM_COLUMNS
)
_CATEGORY_LOOKUPS_SQL = ", ".join(
    f"""coalesce((
        SELECT woe FROM category_weights
        WHERE feature = '{name}' AND category = coalesce(rounded.{name}::VARCHAR, '(missing)')), 0) AS woe_{name}"""
    for name in ATTRIBUTE_COLUMNS
)
WOE_ENCODED_CUSTOMERS_SQL = f"""
WITH {_WEIGHTS_CTE}, rounded AS (SELECT * REPLACE (round(Monetary, 2) AS Monetary) FROM customers)
SELECT CustomerId, {_BIN_LOOKUPS_SQL}, {_CATEGORY_LOOKUPS_SQL} FROM rounded"""


def rfm_discrimination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute univariate AUC, Gini and KS for each RFM feature, as a baseline for the models."""
    negated_features = {
        name: -F.col(name)
        for name in RFM_COLUMNS
        if name not in _INCREASING_RISK_FEATURES
    }
    return discrimination_metrics(
        _read_labelled(spark, sf_dir).withColumns(negated_features),
        RFM_COLUMNS,
        LABEL_COL,
    )


RFM_DISCRIMINATION_SQL = f"""
WITH {LABELLED_CTE}, ranked AS (
    SELECT *, rank() OVER upwards + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS place,
        sum(risk_label) OVER upwards / nullif(sum(risk_label) OVER whole, 0)
            - sum(1 - risk_label) OVER upwards / nullif(sum(1 - risk_label) OVER whole, 0) AS gap
    FROM ({_RFM_VALUES_SQL}) WHERE x IS NOT NULL
    WINDOW upwards AS (PARTITION BY feature ORDER BY x), whole AS (PARTITION BY feature)),
measured AS (
    SELECT feature, {_LABEL_COUNTS_SQL}, max(abs(gap)) AS ks,
        (sum(place * risk_label) - bads * (bads + 1) / 2) / nullif(bads * goods, 0) AS bad_is_larger
    FROM (SELECT unnest({list(RFM_COLUMNS)}) AS feature) LEFT JOIN ranked USING (feature) GROUP BY feature)
SELECT feature, bads, goods, if(feature = 'Recency', bad_is_larger, 1 - bad_is_larger) AS auc, 2 * auc - 1 AS gini, ks
FROM measured"""
