"""Incremental customer totals after each pending batch, with one history lookup shared by all batches.

A transaction is open if a pending batch changes its values, and settled otherwise. A customer's
settled totals are their stored totals, unless they have owned an open transaction: the latest
transaction cannot be retracted from a running aggregate, so these customers are re-aggregated.
Each version of an open transaction gets a validity interval of batches, [``since``, ``until``).
A batch's totals are then the settled totals plus the versions valid at that batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.cleaning import clean_transactions
from riskloom.operators.customers import (
    FEATURE_INPUTS,
    combine_totals,
    customer_totals,
    totals_without_full_sort,
)
from riskloom.operators.deliveries import (
    find_upsert_candidates,
    drop_stale_deliveries,
    find_existing_ids,
    get_latest_deliveries,
    split_redelivered,
    replace_nan_with_null,
)
from riskloom.operators.joins import build_narrow_lookup
from riskloom.schema import ARRIVAL_ORDER_COLUMNS, CUSTOMER_ID_COL, TRANSACTION_ID_COL
from riskloom.sources.workspace import checkpoint, columnar_checkpoint

_STORED_BATCH = -1


def _with_content_hash(transactions: DataFrame) -> DataFrame:
    """Select the transaction id, customer id, ``since`` and a hash of the columns used in the totals."""
    content_hash = F.xxhash64(
        *(expr for name in FEATURE_INPUTS for expr in (F.isnull(name), name))
    )
    return replace_nan_with_null(transactions).select(
        TRANSACTION_ID_COL, CUSTOMER_ID_COL, "since", content_hash.alias("content")
    )


def _drop_unchanged_deliveries(
    incoming: DataFrame, upsert_candidates: DataFrame, applied: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the deliveries of new or changed ids, and those ids' stored customers with each id's first ``batch``.

    An id is unchanged if its only stored row is in the history and every delivery of it duplicates that row.
    """
    stored = upsert_candidates.union(
        applied.selectExpr(
            TRANSACTION_ID_COL, CUSTOMER_ID_COL, "since", "NULL AS content"
        )
    )
    updates = find_existing_ids(stored, incoming).join(
        _with_content_hash(incoming), "left_semi"
    )
    updates_by_id = updates.groupBy(TRANSACTION_ID_COL).agg(
        F.expr("min(since) AS batch"),
        F.expr("if(min(content) = max(content), min(content), NULL) AS offer"),
    )
    owners = (
        build_narrow_lookup(updates_by_id, TRANSACTION_ID_COL)
        .join(stored)
        .groupBy(TRANSACTION_ID_COL, CUSTOMER_ID_COL, "batch")
    )
    owners = checkpoint(
        owners.agg(F.expr("count(*) = 1 AND count_if(content = offer) = 1 AS repeated"))
    )
    change_status = owners.groupBy(TRANSACTION_ID_COL).agg(
        F.expr("count(*) = 1 AND every(repeated) AS unchanged")
    )
    unchanged_ids = build_narrow_lookup(
        change_status.filter("unchanged").select(TRANSACTION_ID_COL), TRANSACTION_ID_COL
    )
    return unchanged_ids.join(incoming, "left_anti"), unchanged_ids.join(
        owners, "left_anti"
    )


def _versions_with_validity(deliveries: DataFrame) -> DataFrame:
    """Return each id's latest delivery per batch (``since``), with the batch that supersedes it (``until``)."""
    window_sql = f"OVER (PARTITION BY {TRANSACTION_ID_COL} ORDER BY since)"
    arrival_key = f"struct({', '.join(ARRIVAL_ORDER_COLUMNS)})"
    delivered_once, redelivered = split_redelivered(deliveries)
    versions = (
        get_latest_deliveries(redelivered, per=["since"])
        .withColumn(
            "newest", F.expr(f"{arrival_key} = max({arrival_key}) {window_sql}")
        )
        .filter("newest")
        .withColumn("until", F.expr(f"lead(since) {window_sql}"))
    )
    return versions.unionByName(delivered_once, allowMissingColumns=True).drop(
        "newest", *ARRIVAL_ORDER_COLUMNS
    )


class Backlog:
    """Computes totals for ``pending`` batches from a history, its ``applied`` deliveries and its stored ``totals``.

    A pending batch may already be fully or partly applied to the transactions. The history is searched once
    for all delivered ids; ``contested`` holds the id of every row that these deliveries may overwrite.
    """

    def __init__(
        self,
        history: DataFrame,
        applied: DataFrame,
        totals: DataFrame,
        pending: Sequence[DataFrame],
    ):
        history, applied = (
            df.withColumn("since", F.lit(_STORED_BATCH)) for df in (history, applied)
        )
        indexed_batches = (
            batch.withColumn("since", F.lit(index))
            for index, batch in enumerate(pending)
        )
        incoming = drop_stale_deliveries(
            reduce(DataFrame.union, indexed_batches).select(*applied.columns), history
        )
        self.contested = checkpoint(
            _with_content_hash(
                find_upsert_candidates(history, applied.unionByName(incoming))
            )
        )
        incoming, owners = _drop_unchanged_deliveries(incoming, self.contested, applied)
        owner_lookup = build_narrow_lookup(
            owners.select(CUSTOMER_ID_COL).distinct(), CUSTOMER_ID_COL
        )

        replacements = owners.select(TRANSACTION_ID_COL, "batch").union(
            applied.select(TRANSACTION_ID_COL, "since")
        )
        expiry_lookup = build_narrow_lookup(
            replacements.groupBy(TRANSACTION_ID_COL).agg(F.expr("min(batch) AS until")),
            TRANSACTION_ID_COL,
        )
        owner_history = clean_transactions(
            owner_lookup.join(history.drop(*ARRIVAL_ORDER_COLUMNS), "left_semi")
        )
        owner_versions = expiry_lookup.join(columnar_checkpoint(owner_history), "left")
        delivered_versions = checkpoint(
            clean_transactions(_versions_with_validity(applied.unionByName(incoming)))
        )
        applied_versions = owner_lookup.join(
            delivered_versions.filter(f"since = {_STORED_BATCH}"), "left_semi"
        )
        owner_versions = owner_versions.unionByName(applied_versions)
        pending_versions = delivered_versions.filter(f"since > {_STORED_BATCH}")

        self._open = checkpoint(
            owner_versions.filter(f"until > {_STORED_BATCH}")
        ).unionByName(pending_versions)
        changes = pending_versions.selectExpr(
            CUSTOMER_ID_COL, "explode(array(since, until)) AS batch"
        )
        self._touched = checkpoint(
            owners.select(CUSTOMER_ID_COL, "batch").union(changes).dropna().distinct()
        )
        reusable_totals = totals.join(self._touched, CUSTOMER_ID_COL, "left_semi").join(
            owner_lookup.table, CUSTOMER_ID_COL, "left_anti"
        )
        settled = owner_versions.filter("until IS NULL")
        self._settled = checkpoint(
            totals_without_full_sort(customer_totals(settled), settled).unionByName(
                reusable_totals
            )
        )

    def touched(self, batch_index: int) -> DataFrame:
        """Return the ids of customers that the given pending batch may affect."""
        return self._touched.filter(f"batch = {batch_index}").select(CUSTOMER_ID_COL)

    def totals_after(self, batch_index: int) -> DataFrame:
        """Return the totals of the ``touched`` customers who still have a transaction after the batch."""
        valid_versions = self._open.filter(
            f"since <= {batch_index} AND (until IS NULL OR until > {batch_index})"
        )
        return combine_totals(self._settled, customer_totals(valid_versions)).join(
            self.touched(batch_index), CUSTOMER_ID_COL, "left_semi"
        )
