"""Apply a points-based scorecard to customers and explain the scores.

A term matches all customers (feature ``base``), an RFM range (lower bound inclusive, upper exclusive,
null unbounded) or an exact category. Points are hundredths of log-odds; higher means riskier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import sigmoid
from riskloom.operators.customers import round_monetary
from riskloom.operators.joins import fits_broadcast
from riskloom.schema import CUSTOMER_ID_COL, RFM_COLUMNS

SCORED_CATEGORIES = ("ProductCategory", "ChannelId")
POINTS_PER_LOG_ODDS = 100
_NUM_SALT_BUCKETS = 64


def _join_matching_terms(
    customers_df: DataFrame, terms_df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Left join customer features to matching terms, keeping unmatched rows so that no customer is dropped."""
    stack_rows = [
        "'base', double(NULL), ''",
        *(
            f"'{name}', double({name}), if({name} IS NULL, NULL, '')"
            for name in RFM_COLUMNS
        ),
        *(f"'{name}', double(NULL), string({name})" for name in categorical_cols),
    ]
    values_df = round_monetary(customers_df).selectExpr(
        CUSTOMER_ID_COL,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (probed, number, text)",
    )
    terms_df = terms_df.withColumn(
        "category",
        F.when(F.col("feature").isin(*categorical_cols), F.col("category")).otherwise(
            ""
        ),
    )
    join_condition = F.expr(
        "probed = feature AND text = category"
        " AND coalesce(number >= lower_bound, true) AND coalesce(number < upper_bound, true)"
    )
    if fits_broadcast(terms_df):
        return values_df.join(F.broadcast(terms_df), join_condition, "left")
    # All customers share a few join keys, so salt the keys to avoid skew.
    values_df = values_df.withColumn(
        "salt", F.pmod(F.xxhash64(CUSTOMER_ID_COL), F.lit(_NUM_SALT_BUCKETS))
    )
    terms_df = terms_df.selectExpr(
        "*", f"explode(sequence(0L, {_NUM_SALT_BUCKETS - 1}L)) AS term_salt"
    )
    return values_df.join(
        terms_df.hint("merge"), join_condition & F.expr("salt = term_salt"), "left"
    )


def _aggregate_points(
    customers_df: DataFrame,
    terms_df: DataFrame,
    categorical_cols: Sequence[str],
    *extra_aggs: str,
) -> DataFrame:
    totals = _join_matching_terms(customers_df, terms_df, categorical_cols).groupBy(
        CUSTOMER_ID_COL
    )
    totals = totals.agg(
        *map(F.expr, ("coalesce(sum(points), 0) AS total_points", *extra_aggs))
    )
    return totals.withColumn(
        "risk_probability", sigmoid(F.col("total_points") / POINTS_PER_LOG_ODDS)
    )


def scores(
    customers_df: DataFrame,
    terms_df: DataFrame,
    categorical_cols: Sequence[str] = SCORED_CATEGORIES,
) -> DataFrame:
    """Return each customer's ``total_points`` over all matching terms and the corresponding risk probability."""
    return _aggregate_points(customers_df, terms_df, categorical_cols)


def points_by_feature(
    customers_df: DataFrame,
    terms_df: DataFrame,
    categorical_cols: Sequence[str] = SCORED_CATEGORIES,
) -> DataFrame:
    """Return ``scores`` with an additional ``feature_points`` struct of point totals per feature."""
    sum_exprs = (
        f"coalesce(sum(points) FILTER (WHERE feature = '{name}'), 0) AS {name}"
        for name in (*RFM_COLUMNS, *categorical_cols)
    )
    return _aggregate_points(
        customers_df,
        terms_df,
        categorical_cols,
        f"struct({', '.join(sum_exprs)}) AS feature_points",
    )


def explain_score_changes(
    old_df: DataFrame, aged_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Break down each customer's score change between two ``points_by_feature`` results.

    ``aged_df`` scores the old payments at the new snapshot, which splits the change into ``ageing_points``
    (elapsed time only) and ``feed_points``. ``main_feature`` is the feature with the largest absolute change;
    ties are broken alphabetically. All three are null for added or removed customers.
    """
    old_points_df = old_df.selectExpr(
        CUSTOMER_ID_COL, "total_points AS old_points", "feature_points AS before"
    )
    aged_points_df = aged_df.selectExpr(CUSTOMER_ID_COL, "total_points AS aged_points")
    new_points_df = new_df.selectExpr(
        CUSTOMER_ID_COL,
        "total_points AS new_points",
        "risk_probability",
        "feature_points AS after",
    )
    features = old_df.schema["feature_points"].dataType.names
    deltas_sql = ", ".join(
        f"struct(-abs(after.{name} - before.{name}) AS size, '{name}' AS feature)"
        for name in features
    )
    joined_df = (
        old_points_df.join(aged_points_df, CUSTOMER_ID_COL)
        .join(new_points_df, CUSTOMER_ID_COL, "full")
        .withColumn("largest", F.expr(f"least({deltas_sql})"))
    )
    return joined_df.selectExpr(
        CUSTOMER_ID_COL,
        """CASE WHEN old_points IS NULL THEN 'new' WHEN new_points IS NULL THEN 'gone'
            WHEN old_points = new_points THEN 'same' ELSE 'changed' END AS status""",
        "old_points",
        "new_points",
        "risk_probability",
        "if(new_points IS NULL, NULL, aged_points - old_points) AS ageing_points",
        "new_points - aged_points AS feed_points",
        "if(largest.size < 0, largest.feature, NULL) AS main_feature",
    )


def top_risk_reasons(
    customers_df: DataFrame,
    terms_df: DataFrame,
    top_n: int = 3,
    categorical_cols: Sequence[str] = SCORED_CATEGORIES,
) -> DataFrame:
    """Return the ``top_n`` non-base terms that raise each customer's risk most, breaking ties by lowest term ID."""
    customer_window = Window.partitionBy(CUSTOMER_ID_COL)
    return (
        _join_matching_terms(customers_df, terms_df, categorical_cols)
        .withColumn("total_points", F.sum("points").over(customer_window))
        .filter("points > 0 AND feature != 'base'")
        .withColumn(
            "place",
            F.row_number().over(customer_window.orderBy(F.desc("points"), "term_id")),
        )
        .filter(f"place <= {top_n}")
        .select(
            CUSTOMER_ID_COL, "place", "term_id", "feature", "points", "total_points"
        )
    )
