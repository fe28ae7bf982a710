"""Checkpoint intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_transient_checkpoints: ContextVar[list[Folder] | None] = ContextVar(
    "transient_checkpoints", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="riskloom-")
        Folder(spark, folder).remove_at_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder for temporary tables. It is deleted when the application exits."""
    return Folder(spark, shared_folder(spark)).temporary_subfolder(prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` and truncate its lineage. Use for results that are read more than once."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (checkpoint_folders := _transient_checkpoints.get()) is not None:
        checkpoint_folders.append(
            Folder(
                df.sparkSession,
                checkpointed_df._jdf.queryExecution()
                .analyzed()
                .rdd()
                .getCheckpointFile()
                .get(),
            )
        )
    return checkpointed_df


def columnar_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet, so that reads of wide tables benefit from column pruning."""
    spark = df.sparkSession
    folder = scratch_folder(spark, "stage")
    if (checkpoint_folders := _transient_checkpoints.get()) is not None:
        checkpoint_folders.append(Folder(spark, folder))
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def transient_checkpoints() -> Iterator[None]:
    """Delete the checkpoints created in this block on exit. Results must be written before the block ends."""
    checkpoint_folders: list[Folder] = []
    token = _transient_checkpoints.set(checkpoint_folders)
    try:
        yield
    finally:
        _transient_checkpoints.reset(token)
        for folder in checkpoint_folders:
            folder.remove()
