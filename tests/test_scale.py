"""Tests for the query plans and key skew handling that large inputs depend on."""

import math
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators.joins import Lookup, broadcast_limit, fits_broadcast
from riskloom.operators.ranking import RangePartitionedRows
from riskloom.queries import customers, history, ingest, profiling, scoring, segments
from tests.support import (
    assert_same_rows,
    session_settings,
    get_shuffle_columns,
    collect_sorted_tuples,
)


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(query):
        query(spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0, a third are null and the rest are unique."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "array(0, NULL, id)[id % 3] AS key", "id"
    )


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ingest.time_features, 0),
        (profiling.amount_outliers, 0),
        (segments.label_with_saved_segments, 0),
        (customers.customer_aggregates, 1),
        (customers.customer_rfm, 1),
        (customers.latest_transaction, 1),
        (customers.customer_preview, 1),
        (history.rfm_snapshot_backfill, 1),
        (scoring.scorecard_reasons, 1),
    ],
)
def test_core_plans_have_expected_shuffles_and_no_python_udfs(plan_of, query, shuffles):
    plan = plan_of(query)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_unused_customer_features_are_pruned_from_scan(plan_of):
    plan = plan_of(customers.customer_feature_correlations)
    assert "IsNotNull(CustomerId)" in plan
    assert "ProductId" not in plan and "SortAggregate" not in plan


def test_top_categories_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(profiling.top_categories))


def test_fits_broadcast_uses_size_in_bytes(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}):
        assert broadcast_limit(spark) == 65_536
        assert fits_broadcast(spark.range(1000))
        assert not fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 10000) AS text")
        )
        assert not fits_broadcast(
            spark.range(10).selectExpr("array_repeat(0, 10000) AS numbers")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_matches_join_without_partition_skew(
    spark, as_if_large, skewed, how
):
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS entry")
    joined_df = Lookup(lookup_df, ["key"]).join(skewed, how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_fraction(joined_df) < 0.12


def test_running_totals_match_window_without_partition_skew(skewed, as_if_large):
    df = skewed.selectExpr("if(key > 0, 1, 0) AS key", "id", "id % 7 AS n")
    window = Window.partitionBy("key")
    expected_df = df.withColumn(
        "n_before", F.sum("n").over(window.orderBy("id")) - F.col("n")
    )
    partitioned = RangePartitionedRows(df, ["key"], ["id"])
    assert_same_rows(
        partitioned.running_totals("n"),
        expected_df.withColumn("n_total", F.sum("n").over(window)),
    )
    assert get_max_partition_fraction(partitioned.rows) < 0.35
    assert (
        partitioned.rows.groupBy("_range").count().agg(F.max("count")).first()[0]
        < 0.25 * df.count()
    )


def test_running_totals_shuffle_input_once(spark, as_if_large):
    df = spark.range(1000).selectExpr(
        "0 AS key", "id", "1 AS n", "spark_partition_id() AS home"
    )
    partitioned = RangePartitionedRows(df, ["key"], ["id"])
    assert partitioned.rows.where("home != spark_partition_id()").isEmpty()
    assert (
        sum(
            "id" in columns
            for columns in get_shuffle_columns(partitioned.running_totals("n"))
        )
        == 1
    )


@pytest.mark.parametrize(
    "ascending",
    [
        [None, -math.inf, -1.0, 0.0, 5e-324, 7.0, math.inf, math.nan],
        [None, math.nan],
        [math.inf],
        [],
    ],
)
def test_running_totals_follow_sort_order_for_nulls_infinities_and_nan(
    spark, ascending
):
    df = spark.createDataFrame(list(enumerate(ascending)), "place int, value double")
    running_totals_df = RangePartitionedRows(
        df.selectExpr("*", "0 AS key", "1 AS n"), ["key"], ["value"]
    ).running_totals("n")
    assert collect_sorted_tuples(running_totals_df, "place", "n_before") == [
        (position, position) for position in range(len(ascending))
    ]


@pytest.mark.parametrize("one_group", [True, False])
def test_running_totals_are_computed_only_for_ranges_containing_quantiles(
    spark, as_if_large, one_group
):
    df = spark.range(10_000).selectExpr("0 AS key", "id", "1 AS n")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        rows = (
            RangePartitionedRows(df, ["key"], ["id"])
            .around_quantiles([0.0, 0.5], "n", one_group=one_group)
            .collect()
        )
    assert sorted((row.id, row.n_total) for row in rows) == [
        (row_id, 10_000) for row_id in range(10_000)
    ]
    n_before_by_id = {row.id: row.n_before for row in rows if row.n_before is not None}
    assert all(row_id == n_before for row_id, n_before in n_before_by_id.items())
    assert {0, 4999, 5000} <= n_before_by_id.keys() and len(n_before_by_id) < 2500
