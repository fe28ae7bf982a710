"""Exact and approximate profiling queries for transaction amounts, categories, calendar activity and fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import categories, sketches
from riskloom.operators.density import density_curve
from riskloom.operators.distributions import (
    BOX_COLUMNS,
    SUMMARY_COLUMNS,
    Distribution,
    add_log_standardized,
    histogram,
    find_outliers,
)
from riskloom.plans.profile import profile_exports
from riskloom.queries.common import (
    AMOUNTS_CTE,
    CLEAN_CTE,
    FENCES_SQL,
    QUARTILES_SQL,
    read_transactions,
)
from riskloom.queries.ingest import CSV_RECORDS_CTE, restore_archived_exports
from riskloom.schema import (
    AMOUNT_COL,
    ATTRIBUTE_COLUMNS,
    CUSTOMER_ID_COL,
    FRAUD_COL,
    TRANSACTION_ID_COL,
)
from riskloom.sources.workspace import scratch_folder

_FRAUD_FEATURES = (*categories.HEADLINE_FEATURES, "PricingStrategy")


def _unpivot_categories_sql(source: str, features: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS feature, {name}::VARCHAR AS category, FraudResult FROM {source} WHERE {name} IS NOT NULL"
        for name in features
    )


def _top_categories_sql(source: str) -> str:
    return f"""
    SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category)::INT AS place,
        category, count(*) AS row_count
    FROM ({_unpivot_categories_sql(source, categories.HEADLINE_FEATURES)}) GROUP BY feature, category QUALIFY place <= 10"""


def _category_shares_sql(source: str, features: tuple[str, ...]) -> str:
    return f"""
    SELECT feature, category, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM ({_unpivot_categories_sql(source, features)}) GROUP BY feature, category"""


def amount_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of transaction amounts."""
    return (
        Distribution(read_transactions(spark, sf_dir), AMOUNT_COL)
        .statistics()
        .select(*SUMMARY_COLUMNS)
    )


_SUMMARY_SQL = f"""
SELECT count(*) AS n, avg(Amount) AS mean, stddev_samp(Amount) AS std, min(Amount) AS minimum, {QUARTILES_SQL},
    max(Amount) AS maximum
FROM amounts"""
AMOUNT_SUMMARY_SQL = f"WITH {AMOUNTS_CTE} {_SUMMARY_SQL}"


def amount_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count amounts in 50 equal-width bins spanning their full range."""
    return histogram(read_transactions(spark, sf_dir), AMOUNT_COL)


_HISTOGRAM_SQL = """
SELECT bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
    (SELECT count(*) FROM amounts WHERE least(floor(50 * (Amount - lo) / (hi - lo)), 49) = bin) AS row_count
FROM (
    SELECT if(min(Amount) = max(Amount), 0.5, 0) AS pad, min(Amount) - pad AS lo, max(Amount) + pad AS hi,
        unnest(range(50)) AS bin
    FROM amounts HAVING count(*) > 0)"""
AMOUNT_HISTOGRAM_SQL = f"WITH {AMOUNTS_CTE} {_HISTOGRAM_SQL}"


def amount_density_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Gaussian kernel density estimate (KDE) that overlays the amount histogram."""
    return density_curve(read_transactions(spark, sf_dir), AMOUNT_COL)


AMOUNT_DENSITY_CURVE_SQL = f"""
WITH {AMOUNTS_CTE}, grid AS (
    SELECT *, lo + grid_point * (hi - lo) / 199 AS grid_amount FROM (
        SELECT count(*) AS n, min(Amount) AS lo, max(Amount) AS hi, stddev_samp(Amount) * pow(count(*), -0.2) AS h,
            unnest(range(200))::INT AS grid_point
        FROM amounts HAVING lo < hi)),
curve AS (
    SELECT *, (SELECT avg(exp(-pow((grid_amount - Amount) / h, 2) / 2)) FROM amounts) / (h * sqrt(2 * pi())) AS height
    FROM grid)
SELECT grid_point, grid_amount, if(height < 1e-100, 0, height) AS density,
    density * n * (hi - lo) / 50 AS expected_count
FROM curve"""


def amount_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for amounts: quartiles, fences, whiskers and outlier counts."""
    return (
        Distribution(read_transactions(spark, sf_dir), AMOUNT_COL)
        .box_plot()
        .select(*BOX_COLUMNS)
    )


_BOX_PLOT_SQL = f"""
SELECT *, least(q1, (SELECT min(Amount) FROM amounts WHERE Amount >= lower_fence)) AS lower_whisker,
    greatest(q3, (SELECT max(Amount) FROM amounts WHERE Amount <= upper_fence)) AS upper_whisker,
    (SELECT count(*) FROM amounts WHERE Amount < lower_fence) AS low_outliers,
    (SELECT count(*) FROM amounts WHERE Amount > upper_fence) AS high_outliers
FROM (SELECT {FENCES_SQL} FROM amounts)"""
AMOUNT_BOX_STATS_SQL = f"WITH {AMOUNTS_CTE} {_BOX_PLOT_SQL}"


def amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transactions whose amount falls outside the interquartile range (IQR) fences."""
    return find_outliers(
        read_transactions(spark, sf_dir).select(
            TRANSACTION_ID_COL, CUSTOMER_ID_COL, AMOUNT_COL
        ),
        AMOUNT_COL,
    )


AMOUNT_OUTLIERS_SQL = f"""
WITH {AMOUNTS_CTE}, fences AS (SELECT {FENCES_SQL} FROM amounts)
SELECT * FROM (
    SELECT TransactionId, CustomerId, Amount, CASE WHEN Amount < (SELECT lower_fence FROM fences) THEN 'low'
        WHEN Amount > (SELECT upper_fence FROM fences) THEN 'high' END AS side
    FROM amounts)
WHERE side IS NOT NULL"""


def amount_shape_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact amount quartiles, skewness and outlier counts per product category."""
    box_stats_df = Distribution(
        read_transactions(spark, sf_dir), AMOUNT_COL, by="ProductCategory"
    ).box_plot()
    shape_exprs = (
        "round(skewness, 6) AS skewness",
        "low_outliers + high_outliers AS outliers",
    )
    return box_stats_df.selectExpr(
        "ProductCategory", "n", "q1", "median", "q3", *shape_exprs
    )


AMOUNT_SHAPE_BY_CATEGORY_SQL = f"""
WITH {AMOUNTS_CTE}, boxes AS (SELECT ProductCategory, avg(Amount) AS mean, {FENCES_SQL} FROM amounts GROUP BY 1)
SELECT ProductCategory, count(*) AS n, q1, median, q3,
    CASE WHEN count(*) > 2 AND min(Amount) < max(Amount)
        THEN round(avg(pow(Amount - mean, 3)) / pow(avg(pow(Amount - mean, 2)), 1.5), 6) END AS skewness,
    count(*) FILTER (Amount < lower_fence OR Amount > upper_fence) AS outliers
FROM amounts JOIN boxes USING (ProductCategory) GROUP BY ProductCategory, q1, median, q3"""


def amount_log_standardized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each amount's signed log transform and its z-score, for distance-based and linear models."""
    scaled_df = add_log_standardized(
        read_transactions(spark, sf_dir), AMOUNT_COL, "log_amount", "z_amount"
    )
    return scaled_df.select(
        TRANSACTION_ID_COL, CUSTOMER_ID_COL, "log_amount", "z_amount"
    )


AMOUNT_LOG_STANDARDIZED_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, CASE WHEN min(log_amount) OVER () = max(log_amount) OVER () THEN 0 * log_amount
    ELSE (log_amount - avg(log_amount) OVER ()) / stddev_pop(log_amount) OVER () END AS z_amount
FROM (SELECT TransactionId, CustomerId, sign(Amount) * ln(1 + abs(Amount)) AS log_amount FROM clean)"""


def top_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent product categories, channels and providers."""
    return categories.top_k_values(read_transactions(spark, sf_dir))


TOP_CATEGORIES_SQL = _top_categories_sql("transactions")


def category_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return full frequency tables for the fraud flag and every categorical column."""
    return categories.value_shares(
        read_transactions(spark, sf_dir), (FRAUD_COL, *ATTRIBUTE_COLUMNS)
    )


CATEGORY_SHARES_SQL = _category_shares_sql(
    "transactions", (FRAUD_COL, *ATTRIBUTE_COLUMNS)
)


def fraud_rate_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraud rate and lift over the base rate per category, channel, provider and pricing strategy."""
    return categories.fraud_rates(read_transactions(spark, sf_dir), _FRAUD_FEATURES)


FRAUD_RATE_BY_CATEGORY_SQL = f"""
WITH judged AS (SELECT * FROM transactions WHERE FraudResult IN (0, 1))
SELECT feature, category, count(*) AS judged_rows, sum(FraudResult)::BIGINT AS fraud_rows,
    avg(FraudResult) AS fraud_rate, avg(FraudResult) / (SELECT nullif(avg(FraudResult), 0) FROM judged) AS lift
FROM ({_unpivot_categories_sql("judged", _FRAUD_FEATURES)}) GROUP BY feature, category"""


def activity_by_calendar_unit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate transaction, customer and fraud counts and monetary value by hour, day of month, month and year."""
    return categories.calendar_activity(read_transactions(spark, sf_dir))


ACTIVITY_BY_CALENDAR_UNIT_SQL = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    f"""SELECT '{unit}' AS unit, {unit}(TransactionStartTime)::INT AS unit_value, count(*) AS row_count,
        count(DISTINCT CustomerId) AS customers, count(*) FILTER (FraudResult = 1) AS fraud_rows,
        coalesce(sum(abs(Amount)), 0) AS monetary
    FROM clean WHERE TransactionStartTime IS NOT NULL GROUP BY unit_value"""
    for unit in ("hour", "day", "month", "year")
)


def transaction_profile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the CSV exports in one report: shape, completeness, amounts, top categories and fraud shares."""
    return profile_exports(
        spark, restore_archived_exports(spark, sf_dir), scratch_folder(spark, "profile")
    )


TRANSACTION_PROFILE_REPORT_SQL = f"""
WITH {CSV_RECORDS_CTE}, amounts AS (SELECT Amount FROM records WHERE Amount IS NOT NULL)
SELECT 'shape' AS section, 'table' AS subject, 'rows' AS item, count(*)::DOUBLE AS figure FROM records
UNION ALL SELECT 'shape', 'table', 'columns', 12
UNION ALL SELECT 'non_null', item, 'count', figure
    FROM (SELECT count(COLUMNS(* EXCLUDE file_id)) FROM records) UNPIVOT (figure FOR item IN (*))
UNION ALL SELECT 'summary', 'Amount', item, figure
    FROM (SELECT COLUMNS(*)::DOUBLE FROM ({_SUMMARY_SQL})) UNPIVOT INCLUDE NULLS (figure FOR item IN (*))
UNION ALL SELECT 'box', 'Amount', item, figure
    FROM (SELECT COLUMNS(*)::DOUBLE FROM ({_BOX_PLOT_SQL})) UNPIVOT INCLUDE NULLS (figure FOR item IN (*))
UNION ALL SELECT 'histogram', 'Amount', bin::VARCHAR, row_count FROM ({_HISTOGRAM_SQL})
UNION ALL SELECT 'top', feature, category, row_count FROM ({_top_categories_sql("records")})
UNION ALL SELECT 'share', feature, category, share FROM ({_category_shares_sql("records", (FRAUD_COL,))})"""


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate amount quartiles and tail percentiles, overall and per provider."""
    quantiles_df = sketches.approximate_quantiles(
        read_transactions(spark, sf_dir), AMOUNT_COL, by="ProviderId"
    )
    return quantiles_df.selectExpr(
        "scope", "category", "percent", "n", "value AS amount"
    )


def approx_density_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate amount density curves per channel, accurate enough for plotting."""
    return density_curve(
        read_transactions(spark, sf_dir), AMOUNT_COL, by="ChannelId", exact=False
    ).drop("expected_count")


def approx_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct customer counts per day and over the trailing 30 days."""
    return sketches.approximate_active_customers(read_transactions(spark, sf_dir))


def approx_dominant_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: customers, products and providers that account for at least 1% of transactions."""
    return sketches.find_heavy_hitters(
        read_transactions(spark, sf_dir), (CUSTOMER_ID_COL, "ProductId", "ProviderId")
    )
