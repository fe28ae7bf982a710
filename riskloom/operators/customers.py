"""Aggregate cleaned transactions to one row per customer.

Duplicate, fraudulent and post-snapshot rows are all included; rows with a null customer id are
excluded. All metrics are mergeable, so partial aggregation reduces a high-volume customer to one
row per task before the shuffle, and the same definitions work for streaming.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from riskloom.functions.times import (
    HOUR_SECONDS,
    days_between,
    timestamp_ntz_literal,
    period_index,
)
from riskloom.operators.cleaning import clean_timestamped_transactions
from riskloom.operators.sieve import apply_bloom_filter, bloom_filter_word_count
from riskloom.schema import (
    AMOUNT_COL,
    AMOUNT_STAT_COLUMNS,
    ATTRIBUTE_COLUMNS,
    CUSTOMER_ID_COL,
    RFM_COLUMNS,
    DEFAULT_SNAPSHOT,
    TIME_COL,
    TRANSACTION_ID_COL,
    require_columns,
)
from riskloom.sources.workspace import checkpoint

FEATURE_INPUTS = (
    TRANSACTION_ID_COL,
    CUSTOMER_ID_COL,
    TIME_COL,
    AMOUNT_COL,
    *ATTRIBUTE_COLUMNS,
)

_SPENDING_AGGREGATES = (
    "coalesce(sum(Amount), 0D) AS total_amount",
    "avg(Amount) AS avg_amount",
    "if(min(Amount) < max(Amount), stddev_samp(Amount), 0D) AS std_amount",
    "count(TransactionId) AS transaction_count",
)
_ACTIVITY_AGGREGATES = (
    "max(TransactionStartTime) AS LastTransactionDate",
    "count(TransactionId) AS Frequency",
    "coalesce(sum(abs(Amount)), 0D) AS Monetary",
)


def _latest_record_sql(attributes: Sequence[str] = ATTRIBUTE_COLUMNS) -> str:
    """Build the latest-record aggregate. Structs compare field by field, nulls lowest, so ties break deterministically."""
    return f"max(struct({', '.join(f'`{name}`' for name in (TIME_COL, TRANSACTION_ID_COL, *attributes))})) AS latest"


def _by_customer(clean: DataFrame) -> GroupedData:
    return clean.filter(f"{CUSTOMER_ID_COL} IS NOT NULL").groupBy(CUSTOMER_ID_COL)


def _recency(snapshot: datetime) -> Column:
    return days_between(F.col("LastTransactionDate"), timestamp_ntz_literal(snapshot))


def spending_statistics(clean: DataFrame) -> DataFrame:
    """Compute the signed total, mean, sample standard deviation (0 if undefined) and count of non-null transaction ids."""
    return _by_customer(clean).agg(*map(F.expr, _SPENDING_AGGREGATES))


def rfm(clean: DataFrame, snapshot: datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Compute RFM metrics: days since the last transaction, transaction count and sum of absolute amounts."""
    activity = _by_customer(clean).agg(*map(F.expr, _ACTIVITY_AGGREGATES))
    return activity.withColumn("Recency", _recency(snapshot)).select(
        CUSTOMER_ID_COL, "LastTransactionDate", *RFM_COLUMNS
    )


def get_latest_transactions(clean: DataFrame) -> DataFrame:
    """Return each customer's latest transaction, breaking ties by greatest id, then greatest attributes.

    Comparing whole rows forces each task to sort its entire input, so the latest timestamps are computed
    first, without a sort, and used to prefilter candidate rows. Streams skip this and are read only once.
    """
    if not clean.isStreaming:
        clean = apply_bloom_filter(
            clean, _by_customer(clean).agg(F.max(TIME_COL).alias(TIME_COL))
        )
    latest = _by_customer(clean).agg(F.expr(_latest_record_sql()))
    return latest.select(
        CUSTOMER_ID_COL,
        *(
            f"latest.{name}"
            for name in (TRANSACTION_ID_COL, TIME_COL, *ATTRIBUTE_COLUMNS)
        ),
    )


def _unpack_latest(totals: DataFrame) -> DataFrame:
    return totals.select("*", "latest.*").drop("latest", TIME_COL)


def customer_totals(
    clean: DataFrame,
    attributes: Sequence[str] = ATTRIBUTE_COLUMNS,
    further: Sequence[str] = (),
) -> DataFrame:
    """Compute all snapshot-independent customer aggregates in one scan and one shuffle.

    Persist this form, since changing the snapshot does not affect it. TransactionId and ``attributes``
    come from the latest transaction; ``further`` lists additional SQL aggregate expressions.
    """
    require_columns(clean, FEATURE_INPUTS)
    aggregates = (
        *_SPENDING_AGGREGATES,
        "count(Amount) AS amount_count",
        *_ACTIVITY_AGGREGATES,
        _latest_record_sql(attributes),
        *further,
    )
    return _unpack_latest(_by_customer(clean).agg(*map(F.expr, aggregates)))


def totals_without_full_sort(totals: DataFrame, clean: DataFrame) -> DataFrame:
    """Return the same rows as ``totals = customer_totals(clean)``, using two scans and far less memory per task.

    Only the latest-record aggregate forces a task to sort its entire input. Without it, Spark keeps one
    row of metrics per customer. These include the latest timestamp, so the second scan sorts only the
    rows that may match it. ``clean`` should be materialized and ``totals`` not yet computed.
    """
    metrics = checkpoint(totals.drop(TRANSACTION_ID_COL, *ATTRIBUTE_COLUMNS))
    last_times = metrics.select(
        CUSTOMER_ID_COL, F.col("LastTransactionDate").alias(TIME_COL)
    )
    latest = _by_customer(
        apply_bloom_filter(clean, last_times, bloom_filter_word_count(last_times))
    ).agg(F.expr(_latest_record_sql()))
    return _unpack_latest(metrics.join(latest, CUSTOMER_ID_COL))


def combine_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the ``customer_totals`` of two disjoint sets of transactions."""
    # The pairwise variance update of Chan, Golub and LeVeque (1979) avoids catastrophic cancellation.
    within_ss = "sum(pow(std_amount, 2) * (amount_count - 1))"
    between_ss = "pow(max(avg_amount) - min(avg_amount), 2) * min(amount_count) * max(amount_count) / sum(amount_count)"
    aggregates = (
        "sum(total_amount) AS total_amount",
        "try_divide(sum(total_amount), sum(amount_count)) AS avg_amount",
        f"if(sum(amount_count) > 1, sqrt(({within_ss} + {between_ss}) / (sum(amount_count) - 1)), 0D) AS std_amount",
        "sum(transaction_count) AS transaction_count",
        "sum(amount_count) AS amount_count",
        f"max({TIME_COL}) AS LastTransactionDate",
        "sum(Frequency) AS Frequency",
        "sum(Monetary) AS Monetary",
        _latest_record_sql(),
    )
    combined = left.unionByName(right).withColumnRenamed(
        "LastTransactionDate", TIME_COL
    )
    return _unpack_latest(
        combined.groupBy(CUSTOMER_ID_COL).agg(*map(F.expr, aggregates))
    )


def features_at(
    totals: DataFrame,
    snapshot: datetime = DEFAULT_SNAPSHOT,
    further: Sequence[str] = (),
) -> DataFrame:
    """Select spending statistics, RFM as of the snapshot, latest attributes and ``further`` columns from ``customer_totals``."""
    features = totals.withColumn("Recency", _recency(snapshot))
    return features.select(
        CUSTOMER_ID_COL,
        *AMOUNT_STAT_COLUMNS,
        "transaction_count",
        *RFM_COLUMNS,
        *ATTRIBUTE_COLUMNS,
        *further,
    )


def customer_features(
    clean: DataFrame, snapshot: datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Build the unlabelled customer feature table. Columns that a caller drops are pruned and never computed."""
    return features_at(customer_totals(clean), snapshot)


def first_n_customer_features(clean: DataFrame, n: int) -> DataFrame:
    """Return ``customer_features`` for the ``n`` lowest ids, which are collected first and pushed down to the scan."""
    lowest_ids = (
        clean.select(CUSTOMER_ID_COL)
        .dropna()
        .distinct()
        .orderBy(CUSTOMER_ID_COL)
        .limit(n)
        .collect()
    )
    filtered = clean.filter(
        F.col(CUSTOMER_ID_COL).isin([row[CUSTOMER_ID_COL] for row in lowest_ids])
    )
    return customer_features(filtered).orderBy(CUSTOMER_ID_COL).limit(n)


def round_monetary(customers: DataFrame) -> DataFrame:
    """Round Monetary to cents so that equal totals tie regardless of floating-point summation order."""
    return customers.withColumn("Monetary", F.round("Monetary", 2))


def debits_and_credits(clean: DataFrame) -> DataFrame:
    """Count and sum each customer's debits (positive amounts) and credits (negative amounts)."""
    totals = _by_customer(clean).agg(
        F.expr("count_if(Amount > 0) AS debit_count"),
        F.expr("count_if(Amount < 0) AS credit_count"),
        F.expr("sum(if(Amount > 0, Amount, 0D)) AS debit_total"),
        F.expr("sum(if(Amount < 0, -Amount, 0D)) AS credit_total"),
    )
    return totals.selectExpr(
        "*", "try_divide(credit_total, debit_total + credit_total) AS credit_share"
    )


def _with_previous_time(intervals: DataFrame, *partition_cols: str) -> DataFrame:
    return intervals.withColumn(
        "previous",
        F.lag("last_time").over(
            Window.partitionBy(*partition_cols).orderBy("first_time")
        ),
    )


def temporal_features(transactions: DataFrame) -> DataFrame:
    """Compute first and last timestamps, active days and months, most frequent hour and longest gap per customer.

    Gaps are computed in two stages so that no task sorts all transactions of a high-volume customer: first
    between the active seconds of each clock hour (at most 3,600), then between the active hours.
    """
    time_bounds = (
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
    )
    active_seconds = (
        clean_timestamped_transactions(transactions)
        .filter(f"{CUSTOMER_ID_COL} IS NOT NULL")
        .groupBy(CUSTOMER_ID_COL, period_index(F.col(TIME_COL), 1).alias("second"))
        .agg(
            F.min(TIME_COL).alias("first_time"),
            F.max(TIME_COL).alias("last_time"),
            F.count("*").alias("n"),
        )
    )
    active_hours = (
        _with_previous_time(
            active_seconds.withColumn("hour", F.expr(f"second DIV {HOUR_SECONDS}")),
            CUSTOMER_ID_COL,
            "hour",
        )
        .groupBy(CUSTOMER_ID_COL, "hour")
        .agg(
            *time_bounds,
            F.expr("sum(n) AS n"),
            F.expr("max(first_time - previous) AS inner_gap"),
        )
    )
    # Gaps within the same second are not measured, but they would round down to 0 anyway.
    longest_gap = "coalesce(bigint(max(greatest(inner_gap, first_time - previous))), 0)"
    month_template = "trunc(date({}), 'month')"
    return (
        _with_previous_time(active_hours, CUSTOMER_ID_COL)
        .withColumn(
            "rows_at_hour",
            F.expr(f"sum(n) OVER (PARTITION BY {CUSTOMER_ID_COL}, hour % 24)"),
        )
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            *time_bounds,
            F.expr("1 + count_if(date(first_time) > date(previous)) AS active_days"),
            F.expr(
                f"1 + count_if({month_template.format('first_time')} > {month_template.format('previous')}) AS active_months"
            ),
            F.expr(
                "int(max_by(hour % 24, rows_at_hour * 24 - hour % 24)) AS usual_hour"
            ),
            F.expr(
                f"if(min(first_time) < max(last_time), {longest_gap}, NULL) AS longest_gap_seconds"
            ),
        )
    )
