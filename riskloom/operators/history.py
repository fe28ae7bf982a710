"""Point-in-time RFM features, using only payments strictly before each as-of timestamp."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.times import HOUR_SECONDS, days_between, period_index
from riskloom.operators.cleaning import clean_timestamped_transactions
from riskloom.operators.customers import round_monetary
from riskloom.operators.joins import Lookup
from riskloom.operators.ranking import RangePartitionedRows
from riskloom.operators.reshape import create_names_df, unpivot_numeric
from riskloom.schema import (
    AMOUNT_COL,
    CUSTOMER_ID_COL,
    RFM_COLUMNS,
    TIME_COL,
    TRANSACTION_ID_COL,
)
from riskloom.sources.workspace import checkpoint


def _before(cutoff_date: date) -> str:
    return f"{TIME_COL} < TIMESTAMP_NTZ '{cutoff_date} 00:00:00'"


def _aggregate_at_snapshots(
    transactions: DataFrame,
    snapshot_dates: Sequence[date],
    extra_aggregates: Callable[[date], Sequence[str]],
) -> DataFrame:
    def build_snapshot_struct(snapshot_date: date) -> str:
        filter_clause = f"FILTER (WHERE {_before(snapshot_date)})"
        fields = (
            f"DATE '{snapshot_date}' AS snapshot_date",
            f"max({TIME_COL}) {filter_clause} AS last_paid",
            f"count(TransactionId) {filter_clause} AS Frequency",
            f"coalesce(sum(abs(Amount)) {filter_clause}, 0D) AS Monetary",
            *extra_aggregates(snapshot_date),
        )
        return f"struct({', '.join(fields)})"

    snapshots = F.expr(
        f"array({', '.join(map(build_snapshot_struct, sorted(set(snapshot_dates))))}) AS snapshots"
    )
    per_customer = (
        clean_timestamped_transactions(transactions)
        .filter(f"{CUSTOMER_ID_COL} IS NOT NULL")
        .groupBy(CUSTOMER_ID_COL)
        .agg(snapshots)
    )
    recency = days_between(
        F.col("last_paid"), F.col("snapshot_date").cast("timestamp_ntz")
    )
    active_snapshots = per_customer.select(
        CUSTOMER_ID_COL, F.inline("snapshots")
    ).filter("last_paid IS NOT NULL")
    return active_snapshots.withColumn("Recency", recency)


def rfm_at_snapshots(
    transactions: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute each customer's RFM as of the start of each snapshot date, in one scan and one shuffle."""
    return _aggregate_at_snapshots(transactions, snapshot_dates, lambda _: ()).select(
        "snapshot_date", CUSTOMER_ID_COL, *RFM_COLUMNS
    )


def outcomes_at_snapshots(
    transactions: DataFrame, snapshot_dates: Sequence[date], horizon: timedelta
) -> DataFrame:
    """Extend ``rfm_at_snapshots`` with lookback and outcome windows of length ``horizon``, in one scan and one shuffle.

    ``recent_payments`` counts rows in the lookback window before the snapshot. ``went_silent`` is 1 if
    the outcome window starting at the snapshot has no rows.
    """

    def build_horizon_aggregates(snapshot_date: date) -> list[str]:
        return [
            f"count_if({_before(snapshot_date)} AND NOT {_before(snapshot_date - horizon)}) AS recent_payments",
            f"bigint(NOT bool_or({_before(snapshot_date + horizon)} AND NOT {_before(snapshot_date)})) AS went_silent",
        ]

    return _aggregate_at_snapshots(
        transactions, snapshot_dates, build_horizon_aggregates
    ).drop("last_paid")


def _activity_aggregates() -> list[Column]:
    return [
        F.expr("max(last_paid) AS last_paid"),
        F.expr("sum(payments) AS payments"),
        F.expr("sum(money) AS money"),
        F.expr("bool_or(asked) AS asked"),
    ]


def _cumulative_prior_activity(partition_cols: Sequence[str], order_col: str) -> Column:
    prior_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.struct(
        F.max("last_paid").over(prior_window).alias("last_paid"),
        F.sum("payments").over(prior_window).alias("payments"),
        F.sum("money").over(prior_window).alias("money"),
    )


def _payments_before_requests(
    requests: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return payments that may precede a request, with a timestamp ``at`` that preserves their order relative to requests.

    A payment on a day when its customer has no request is assigned to one second before the next request day.
    Most of a customer's payments then share a few timestamps and are partially aggregated before the shuffle.
    """
    # The set is bounded to one entry per calendar day, regardless of the customer's request count.
    request_days = requests.groupBy(CUSTOMER_ID_COL).agg(
        F.expr("collect_set(date(requested_at)) AS request_days")
    )
    customer_payments = Lookup(request_days, [CUSTOMER_ID_COL]).join(
        transactions.select(CUSTOMER_ID_COL, TRANSACTION_ID_COL, TIME_COL, AMOUNT_COL)
    )
    next_request_day = f"CAST(array_min(filter(request_days, day -> day > date({TIME_COL}))) AS timestamp_ntz)"
    eligible_payments = clean_timestamped_transactions(customer_payments).filter(
        f"date({TIME_COL}) <= array_max(request_days)"
    )
    return eligible_payments.selectExpr(
        CUSTOMER_ID_COL,
        f"if(array_contains(request_days, date({TIME_COL})), {TIME_COL}, {next_request_day} - INTERVAL 1 SECOND) AS at",
        f"{TIME_COL} AS last_paid",
        f"if({TRANSACTION_ID_COL} IS NULL, 0, 1) AS payments",
        f"abs({AMOUNT_COL}) AS money",
    )


def rfm_at_requests(requests: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each distinct request with its customer's RFM as of ``requested_at``.

    To avoid a range join, requests and payments are unioned into one timeline. Each request combines
    its customer's totals from prior hours with earlier events in the same hour. Partitioning by
    customer and hour limits skew from high-volume customers.
    """
    distinct_requests = requests.select(
        "request_id", CUSTOMER_ID_COL, "requested_at"
    ).distinct()
    payment_events = _payments_before_requests(requests, transactions)
    request_events = requests.selectExpr(
        CUSTOMER_ID_COL, "requested_at AS at", "true AS asked"
    )
    timeline = (
        payment_events.unionByName(request_events, allowMissingColumns=True)
        .filter(f"{CUSTOMER_ID_COL} IS NOT NULL")
        .groupBy(CUSTOMER_ID_COL, "at")
        .agg(*_activity_aggregates())
        .withColumn("hour", period_index(F.col("at"), HOUR_SECONDS))
    )
    timeline = checkpoint(timeline)
    same_hour = timeline.withColumn(
        "recent", _cumulative_prior_activity([CUSTOMER_ID_COL, "hour"], "at")
    ).filter("asked")
    hourly_totals = timeline.groupBy(CUSTOMER_ID_COL, "hour").agg(
        *_activity_aggregates()
    )
    prior_hours = hourly_totals.withColumn(
        "older", _cumulative_prior_activity([CUSTOMER_ID_COL], "hour")
    ).filter("asked")
    as_of_totals = same_hour.join(
        prior_hours.select(CUSTOMER_ID_COL, "hour", "older"), [CUSTOMER_ID_COL, "hour"]
    ).selectExpr(
        CUSTOMER_ID_COL,
        "at AS requested_at",
        "greatest(older.last_paid, recent.last_paid) AS last_paid",
        "coalesce(older.payments, 0) + coalesce(recent.payments, 0) AS Frequency",
        "coalesce(older.money, 0) + coalesce(recent.money, 0) AS Monetary",
    )
    return (
        Lookup(as_of_totals, [CUSTOMER_ID_COL, "requested_at"])
        .join(distinct_requests, "left")
        .withColumn("Recency", days_between(F.col("last_paid"), F.col("requested_at")))
        .fillna(0, ["Frequency", "Monetary"])
        .select(*distinct_requests.columns, *RFM_COLUMNS)
    )


def population_drift(
    snapshots: DataFrame, base_date: date, current_date: date, num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of each RFM feature between two ``rfm_at_snapshots`` dates.

    Bins are exact quantiles of the base population. Counts use additive smoothing of 0.5 so that
    empty bins contribute a finite term.
    """
    values = unpivot_numeric(
        round_monetary(snapshots), RFM_COLUMNS, keep=["snapshot_date"]
    )
    counts = values.groupBy("feature", "value").agg(
        F.expr(f"count_if(snapshot_date = DATE '{base_date}') AS base"),
        F.expr(f"count_if(snapshot_date = DATE '{current_date}') AS current"),
    )
    binned = (
        RangePartitionedRows(counts, ["feature"], ["value"])
        .running_totals("base")
        .filter("base_total > 0")
        .selectExpr(
            "feature",
            f"int(least({num_bins} * base_before DIV base_total, {num_bins - 1})) AS bin",
            "base",
            "current",
        )
    )
    empty_bins = create_names_df(
        snapshots.sparkSession, "feature", RFM_COLUMNS
    ).selectExpr(
        "feature",
        f"explode(sequence(0, {num_bins - 1})) AS bin",
        "0 AS base",
        "0 AS current",
    )
    share_template = (
        f"({{0}} + 0.5D) / (sum({{0}}) OVER (PARTITION BY feature) + {num_bins / 2}D)"
    )
    return (
        binned.union(empty_bins)
        .groupBy("feature", "bin")
        .agg(
            F.expr("sum(base) AS base_customers"),
            F.expr("sum(current) AS current_customers"),
        )
        .selectExpr(
            "*",
            f"{share_template.format('base_customers')} AS p",
            f"{share_template.format('current_customers')} AS q",
            "sum(base_customers) OVER (PARTITION BY feature) > 0 AS has_base",
        )
        .filter("has_base")
        .selectExpr(
            "feature",
            "bin",
            "base_customers",
            "current_customers",
            "(q - p) * ln(q / p) AS bin_drift",
        )
        .selectExpr(
            "*", "sum(bin_drift) OVER (PARTITION BY feature) AS stability_index"
        )
    )
