"""Auditable segmentation: resumable fits that save every iteration and can be applied to other customers."""

from __future__ import annotations

import hashlib
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.history import rfm_at_snapshots
from riskloom.operators.kmeans import Iteration
from riskloom.operators.labels import count_label_transitions
from riskloom.operators.segments import (
    DEFAULT_INITIAL_STATE,
    SegmentModel,
    fit_deterministic_segments,
)
from riskloom.schema import CUSTOMER_ID_COL
from riskloom.sources.files import Folder
from riskloom.sources.versions import load_document, save_document
from riskloom.sources.workspace import checkpoint


def _input_fingerprint(rfm: DataFrame, initial_state: Iteration) -> str:
    """Hash the data and initial centres, so a fit never resumes from another input's audit trail."""
    checksum = F.expr(
        f"bit_xor(xxhash64({CUSTOMER_ID_COL}, Recency, Frequency, round(Monetary, 2)))"
    )
    (summary_row,) = rfm.agg(F.count("*"), checksum).collect()
    return hashlib.sha256(
        repr((*summary_row, initial_state.centres)).encode()
    ).hexdigest()[:16]


def fit_with_audit_trail(
    rfm: DataFrame, output: str, initial_state: Iteration = DEFAULT_INITIAL_STATE
) -> tuple[SegmentModel, Iteration]:
    """Fit segments from fixed initial centres; return the model and the last iteration.

    After each iteration, its centres are written to ``iterations/<input fingerprint>`` under
    ``output``, and an interrupted fit resumes from the last saved iteration. The scaler, final
    centres and high-risk cluster are saved as ``model``. Pass a stored or checkpointed table.
    """
    spark = rfm.sparkSession
    audit_folder = Folder(
        spark, f"{output}/iterations/{_input_fingerprint(rfm, initial_state)}"
    )
    if iteration_files := audit_folder.glob("*.json"):
        initial_state = Iteration(
            **audit_folder.read_json(iteration_files[-1].rpartition("/")[2])
        )
    model, last_iteration = fit_deterministic_segments(
        rfm,
        initial_state,
        lambda state: audit_folder.write_json(
            f"{state.number:04d}.json", asdict(state)
        ),
    )
    save_document(spark, f"{output}/model", model.to_json())
    return model, last_iteration


def load_segment_model(spark: SparkSession, output: str) -> SegmentModel:
    """Load the latest model saved under ``output`` by ``fit_with_audit_trail`` or the feature table job."""
    return SegmentModel.from_json(load_document(spark, f"{output}/model"))


def label_migration(
    transactions: DataFrame, earlier_date: date, later_date: date
) -> DataFrame:
    """Label customers at two snapshots, each with its own deterministic fit, and count the label transitions."""
    snapshots = checkpoint(rfm_at_snapshots(transactions, [earlier_date, later_date]))

    def label_snapshot(snapshot_date: date) -> DataFrame:
        customers = snapshots.filter(F.col("snapshot_date") == snapshot_date)
        model, _ = fit_deterministic_segments(customers)
        return model.label(customers)

    return count_label_transitions(
        *run_concurrently(
            transactions.sparkSession,
            partial(label_snapshot, earlier_date),
            partial(label_snapshot, later_date),
        )
    )
