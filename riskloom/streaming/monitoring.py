"""Monitor the live feed: hourly metrics per channel and amount outliers per product category."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.numbers import nan_as_null
from riskloom.functions.times import start_of_hour, wall_clock
from riskloom.operators.distributions import Distribution
from riskloom.operators.joins import Lookup
from riskloom.schema import (
    AMOUNT_COL,
    CUSTOMER_ID_COL,
    FEED_TYPES,
    FRAUD_COL,
    TIME_COL,
    TRANSACTION_ID_COL,
)
from riskloom.sources.tables import KeyedTable, Table
from riskloom.streaming.base import StreamJob

ALLOWED_LATENESS = timedelta(hours=24)

_HOURLY_KEY_COLUMNS = ["hour_start", "ChannelId"]
_HOURLY_METRICS = ("deliveries", "fraud_deliveries", "monetary")
_FENCE_COLUMNS = ("lower_fence", "upper_fence")


class HourlyActivityJob(StreamJob):
    """Maintains delivery counts, fraud counts and monetary volume per clock hour and channel in ``hours``.

    Deliveries that lack an event time or channel, or exceed the allowed lateness, are quarantined in
    ``set_aside`` with a reason. Lateness is evaluated per delivery. A watermark is derived from earlier
    batches, so using one would make the metrics depend on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
        **options,
    ):
        super().__init__(spark, inbox, output, **options)
        self._delay = allowed_lateness
        self.set_aside = Table(spark, f"{output}/set_aside")

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/hours", _HOURLY_KEY_COLUMNS)

    def stream(self) -> DataFrame:
        rejection_reason = (
            F.when(F.isnull("time"), "no_time")
            .when(F.isnull("ChannelId"), "no_channel")
            .when(F.col("received_at") - F.col("time") > F.lit(self._delay), "late")
        )
        return (
            self.read_rows(FEED_TYPES)
            .withColumn("time", wall_clock(F.col(TIME_COL)))
            .withColumn("reason", rejection_reason)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside.append(
            batch_df.filter("reason IS NOT NULL").drop("time"), batch_id
        )
        metrics_df = batch_df.filter("reason IS NULL").select(
            start_of_hour(F.col("time")).alias("hour_start"),
            "ChannelId",
            F.expr("1L AS deliveries"),
            F.expr(f"if({FRAUD_COL} = 1, 1L, 0L) AS fraud_deliveries"),
            F.abs(nan_as_null(AMOUNT_COL)).alias("monetary"),
            F.expr("true AS is_new"),
        )
        hourly_table = self.table
        if hourly_table.exists():
            metrics_df = metrics_df.unionByName(
                hourly_table.read(), allowMissingColumns=True
            )
        sum_exprs = (
            F.expr(f"coalesce(sum({metric}), 0) AS {metric}")
            for metric in _HOURLY_METRICS
        )
        totals_df = metrics_df.groupBy(*_HOURLY_KEY_COLUMNS).agg(
            *sum_exprs, F.expr("bool_or(is_new) AS changed")
        )
        hourly_table.upsert(totals_df.filter("changed").drop("changed"), batch_id)


class AmountOutliersJob(StreamJob):
    """Appends deliveries whose amount is outside their category's IQR fences to ``alerts``.

    The ``fences`` are computed once from historical data and stored, so new data and restarts do not
    change them. Null categories and categories without history fall back to the overall fences.
    """

    _category_fences: Lookup
    # A single row, or empty if the historical data has no amounts.
    _overall_fences: list[Row]

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.output}/alerts")

    @property
    def fences(self) -> Table:
        """The outlier fences: one row per ProductCategory, plus an overall row with a null category."""
        return Table(self.spark, f"{self.output}/fences")

    def initialize(self, history: DataFrame) -> None:
        """Compute the fences in one scan of ``history`` unless they already exist. Call this before starting the job."""
        if self.fences.exists():
            return
        # Prefix category names so that they cannot collide with the overall scope, 'all'.
        scoped_df = history.selectExpr(
            AMOUNT_COL, "stack(2, 'all', concat('=', ProductCategory)) AS scope"
        )
        stats_df = Distribution(scoped_df, AMOUNT_COL, by="scope").statistics()
        category_expr = "if(scope = 'all', NULL, substr(scope, 2)) AS ProductCategory"
        self.fences.replace(stats_df.selectExpr(category_expr, *_FENCE_COLUMNS))

    def start(self, **trigger) -> StreamingQuery:
        # Build the lookup up front, because checkpoints created inside a micro-batch are deleted when it ends.
        fences_df = self.fences.read()
        self._category_fences = Lookup(fences_df, ["ProductCategory"])
        self._overall_fences = (
            fences_df.filter("ProductCategory IS NULL")
            .select(*_FENCE_COLUMNS)
            .collect()
        )
        return super().start(**trigger)

    def stream(self) -> DataFrame:
        valid_df = self.read_rows(FEED_TYPES).filter(
            f"{AMOUNT_COL} IS NOT NULL AND NOT isnan({AMOUNT_COL})"
        )
        return valid_df.select(
            "delivery_id",
            TRANSACTION_ID_COL,
            CUSTOMER_ID_COL,
            AMOUNT_COL,
            "ProductCategory",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with_fences = self._category_fences.join(batch_df, "left")
        for overall_fences in self._overall_fences:
            with_fences = with_fences.fillna(overall_fences.asDict())
        alerts = with_fences.filter(
            f"{AMOUNT_COL} < lower_fence OR {AMOUNT_COL} > upper_fence"
        )
        self.table.append(alerts.drop("ProductCategory"), batch_id)
