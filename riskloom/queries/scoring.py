"""Risk and fraud scoring queries using the stored scorecard and trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import scorecard
from riskloom.operators.evaluation import calibration_table, cutoff_errors
from riskloom.operators.labels import LABEL_COL, join_labels
from riskloom.plans import training
from riskloom.plans.forecast import forecast_silence
from riskloom.plans.rescoring import rescore
from riskloom.plans.scoring import publish_input_significance, publish_scores
from riskloom.queries import history
from riskloom.queries.common import (
    CUSTOMERS_CTE,
    FEED_SNAPSHOT,
    customers_sql,
    read_customers,
    read_transactions,
)
from riskloom.schema import DEFAULT_SNAPSHOT
from riskloom.sources.inputs import read_table
from riskloom.sources.workspace import scratch_folder

SCORES_CTE = f"""{CUSTOMERS_CTE},
probes AS (
    SELECT CustomerId, unnest(['base', 'Recency', 'Frequency', 'Monetary', 'ProductCategory', 'ChannelId']) AS feature,
        unnest([NULL, Recency, Frequency, round(Monetary, 2)]) AS x,
        unnest([NULL, NULL, NULL, NULL, ProductCategory, ChannelId]) AS label
    FROM customers),
matches AS (
    SELECT CustomerId, term_id, feature, points FROM probes JOIN scorecard_terms USING (feature)
    WHERE feature = 'base' OR label = category
        OR (x >= coalesce(lower_bound, '-inf') AND x < coalesce(upper_bound, 'inf'))),
scores AS (
    SELECT CustomerId, coalesce(sum(points), 0)::BIGINT AS total_points,
        1 / (1 + exp(-total_points / 100)) AS risk_probability
    FROM customers LEFT JOIN matches USING (CustomerId) GROUP BY CustomerId)"""
_LABELLED_SCORES_CTE = f"{SCORES_CTE}, judged AS (SELECT * FROM scores JOIN risk_labels USING (CustomerId) WHERE risk_label IN (0, 1))"


def _read_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "scorecard_terms")


def _read_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "risk_labels")


def _read_labelled_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    scores_df = scorecard.scores(
        read_customers(spark, sf_dir), _read_terms(spark, sf_dir)
    )
    return join_labels(scores_df, _read_labels(spark, sf_dir))


def scorecard_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each customer with the stored scorecard and publish their points and risk probability."""
    return publish_scores(
        read_customers(spark, sf_dir),
        _read_terms(spark, sf_dir),
        scratch_folder(spark, "scores"),
    )


SCORECARD_SCORES_SQL = f"WITH {SCORES_CTE} SELECT * FROM scores"


def scorecard_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three scorecard terms that increase each customer's risk the most."""
    return scorecard.top_risk_reasons(
        read_customers(spark, sf_dir), _read_terms(spark, sf_dir)
    )


SCORECARD_REASONS_SQL = f"""
WITH {SCORES_CTE}
SELECT CustomerId, row_number() OVER (PARTITION BY CustomerId ORDER BY points DESC, term_id)::INT AS place,
    term_id, feature, points, total_points
FROM matches JOIN scores USING (CustomerId) WHERE points > 0 AND feature <> 'base' QUALIFY place <= 3"""


def scorecard_cutoff_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count false positives (good customers declined) and false negatives (bad ones approved) at each cutoff."""
    errors_df = cutoff_errors(
        _read_labelled_scores(spark, sf_dir), "total_points", LABEL_COL
    )
    return errors_df.withColumnRenamed("cutoff", "cutoff_points")


SCORECARD_CUTOFF_ERRORS_SQL = f"""
WITH {_LABELLED_SCORES_CTE}
SELECT *, (bads_approved + goods_approved) / (SELECT count(*) FROM judged) AS approval_rate,
    bads_approved / nullif(bads_approved + goods_approved, 0) AS approved_bad_rate
FROM (
    SELECT cutoff_points,
        (SELECT count(*) FROM judged WHERE risk_label = 1 AND total_points >= cutoff_points) AS bads_declined,
        (SELECT count(*) FROM judged WHERE risk_label = 0 AND total_points >= cutoff_points) AS goods_declined,
        (SELECT count(*) FROM judged WHERE risk_label = 1 AND total_points < cutoff_points) AS bads_approved,
        (SELECT count(*) FROM judged WHERE risk_label = 0 AND total_points < cutoff_points) AS goods_approved
    FROM (SELECT DISTINCT total_points AS cutoff_points FROM judged))"""


def scorecard_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the published probabilities by comparing predicted and observed bad rates in ten bands."""
    return calibration_table(
        _read_labelled_scores(spark, sf_dir), "risk_probability", LABEL_COL
    )


SCORECARD_CALIBRATION_SQL = f"""
WITH {_LABELLED_SCORES_CTE}, banded AS (
    SELECT risk_probability AS p, risk_label, 10 * (rank() OVER (ORDER BY p) - 1) // count(*) OVER () AS band
    FROM judged)
SELECT band::INT AS band, min(p) AS min_probability, max(p) AS max_probability, count(*) AS customers,
    avg(p) AS predicted_bad_rate, avg(risk_label) AS observed_bad_rate,
    (sum(risk_label) - sum(p)) / nullif(sqrt(sum(p * (1 - p))), 0) AS z_score
FROM banded GROUP BY band"""


def rescore_with_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare customer scores before and after the feed, attributing changes to ageing and feed transactions."""
    transactions_df = read_transactions(spark, sf_dir)
    feed_df = read_table(spark, sf_dir, "transaction_feed")
    output_dir = scratch_folder(spark, "rescoring")
    return rescore(
        transactions_df,
        feed_df,
        _read_terms(spark, sf_dir),
        output_dir,
        DEFAULT_SNAPSHOT,
        FEED_SNAPSHOT,
    )


RESCORE_WITH_CHANGE_LOG_SQL = f"""
WITH {CUSTOMERS_CTE}, runs AS (
    SELECT 'old' AS run, * FROM customers
    UNION ALL SELECT 'aged', * FROM ({customers_sql("clean", FEED_SNAPSHOT)})
    UNION ALL SELECT 'new', * FROM ({history.REFRESH_CUSTOMER_FEATURES_SQL})),
probes AS (
    SELECT run, CustomerId,
        unnest(['base', 'Recency', 'Frequency', 'Monetary', 'ProductCategory', 'ChannelId']) AS probed,
        unnest([NULL, Recency, Frequency, round(Monetary, 2)]) AS x,
        unnest([NULL, NULL, NULL, NULL, ProductCategory, ChannelId]) AS label
    FROM runs),
parts AS (
    SELECT CustomerId, probed, sum(coalesce(points, 0)) FILTER (run = 'old') AS earlier,
        sum(coalesce(points, 0)) FILTER (run = 'aged') AS aged, sum(coalesce(points, 0)) FILTER (run = 'new') AS later
    FROM probes LEFT JOIN scorecard_terms ON probed = feature AND (feature = 'base' OR label = category
        OR (x >= coalesce(lower_bound, '-inf') AND x < coalesce(upper_bound, 'inf')))
    GROUP BY CustomerId, probed)
SELECT CustomerId, CASE WHEN sum(earlier) IS NULL THEN 'new' WHEN sum(later) IS NULL THEN 'gone'
        WHEN sum(earlier) = sum(later) THEN 'same' ELSE 'changed' END AS status,
    sum(earlier)::BIGINT AS old_points, sum(later)::BIGINT AS new_points,
    1 / (1 + exp(-new_points / 100)) AS risk_probability,
    sum(aged - earlier) FILTER (later IS NOT NULL)::BIGINT AS ageing_points, sum(later - aged)::BIGINT AS feed_points,
    first(probed ORDER BY abs(later - earlier) DESC, probed) FILTER (later <> earlier) AS main_feature
FROM parts GROUP BY CustomerId"""


def woe_input_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each weight-of-evidence feature's coefficient, its uncertainty, and the loss of fit when dropped."""
    output_dir = scratch_folder(spark, "significance")
    return publish_input_significance(
        read_customers(spark, sf_dir), _read_labels(spark, sf_dir), output_dir
    )


def disengagement_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each customer's 30-day inactivity probability at five monthly snapshots, validated out of time."""
    output_dir = scratch_folder(spark, "forecast")
    return forecast_silence(
        read_transactions(spark, sf_dir), history.MONTHLY_SNAPSHOTS, output_dir
    )


def proxy_risk_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on a derived proxy label and predict each customer's risk probability without external labels."""
    return training.train_on_proxy(
        read_customers(spark, sf_dir), scratch_folder(spark, "proxy_model")
    )


def risk_probability_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each customer's risk probability with logistic regression on weight-of-evidence features."""
    output_dir = scratch_folder(spark, "logistic_model")
    return training.train_logistic(
        read_customers(spark, sf_dir), _read_labels(spark, sf_dir), output_dir
    )


def risk_probability_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each customer's risk probability with gradient-boosted trees."""
    output_dir = scratch_folder(spark, "boosted_model")
    return training.train_boosted(
        read_customers(spark, sf_dir), _read_labels(spark, sf_dir), output_dir
    )


def risk_model_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return out-of-fold probabilities from the logistic and boosted models on the same five folds."""
    output_dir = scratch_folder(spark, "cross_validation")
    return training.cross_validate(
        read_customers(spark, sf_dir), _read_labels(spark, sf_dir), output_dir
    )


def boosted_score_explanations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each customer's boosted model score into one Shapley value per input feature."""
    output_dir = scratch_folder(spark, "boosted_model")
    customers_df = training.fit_boosted(
        read_customers(spark, sf_dir), _read_labels(spark, sf_dir), output_dir
    )
    return training.explain_boosted(customers_df, output_dir)


def fraud_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each transaction's fraud probability with a model trained on earlier transactions."""
    return training.train_fraud_model(
        read_transactions(spark, sf_dir), scratch_folder(spark, "fraud_model")
    )
