"""Jobs that publish model inputs and scorecard scores for every customer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.concurrency import run_concurrently
from riskloom.models.significance import input_significance
from riskloom.operators import evidence, scorecard
from riskloom.operators.customers import round_monetary
from riskloom.operators.labels import LABEL_COL, join_labels
from riskloom.schema import ATTRIBUTE_COLUMNS, CUSTOMER_ID_COL, RFM_COLUMNS
from riskloom.sources.tables import Table
from riskloom.sources.workspace import checkpoint


def encode_with_saved_weights(customers: DataFrame, output: str) -> DataFrame:
    """Encode customers with the weights of evidence that ``publish_encoded_customers`` saved under ``output``."""
    bin_weights, category_weights = (
        Table(customers.sparkSession, f"{output}/{name}").read()
        for name in ("bins", "categories")
    )
    return evidence.encode(
        round_monetary(customers),
        bin_weights,
        category_weights,
        RFM_COLUMNS,
        ATTRIBUTE_COLUMNS,
    )


def publish_encoded_customers(
    customers: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Fit weights of evidence (WoE) on the labelled customers and return all customers WoE-encoded.

    Writes the tables ``bins``, ``categories`` and ``encoded_customers`` under ``output``.
    """
    spark = customers.sparkSession
    customers = checkpoint(
        customers.select(CUSTOMER_ID_COL, *RFM_COLUMNS, *ATTRIBUTE_COLUMNS)
    )
    labelled_df = join_labels(round_monetary(customers), labels)
    run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/bins").replace(
            evidence.bin_weights(labelled_df, RFM_COLUMNS, LABEL_COL)
        ),
        lambda: Table(spark, f"{output}/categories").replace(
            evidence.category_weights(labelled_df, ATTRIBUTE_COLUMNS, LABEL_COL)
        ),
    )
    return Table(spark, f"{output}/encoded_customers").replace(
        encode_with_saved_weights(customers, output)
    )


def publish_input_significance(
    customers: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Run ``publish_encoded_customers``, then write and return the ``input_significance`` of the encoded features."""
    labelled_df = join_labels(
        publish_encoded_customers(customers, labels, output), labels
    )
    significance = input_significance(
        labelled_df,
        {name: f"woe_{name}" for name in (*RFM_COLUMNS, *ATTRIBUTE_COLUMNS)},
        LABEL_COL,
    )
    return Table(customers.sparkSession, f"{output}/input_significance").replace(
        significance
    )


def publish_scores(customers: DataFrame, terms: DataFrame, output: str) -> DataFrame:
    """Write every customer's scorecard points and risk probability to ``scores``, and return them.

    The table is sorted by customer ID so that point lookups can skip most of the data.
    """
    table = Table(
        customers.sparkSession, f"{output}/scores", sorted_by=[CUSTOMER_ID_COL]
    )
    return table.replace(checkpoint(scorecard.scores(customers, terms)))
