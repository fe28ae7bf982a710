"""Replay archived data as input files for the ingestion and streaming jobs during backfills."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import period_index
from riskloom.operators.joins import Lookup
from riskloom.sources.files import Folder
from riskloom.sources.workspace import scratch_folder

LINES_PER_PART = 500_000
NUM_REPLAY_BATCHES = 3
ROWS_PER_STATE_PARTITION = 20_000


def export_id(file_path: Column) -> Column:
    """Extract the archive ``file_id`` from a restored file's path."""
    return F.regexp_extract(file_path, r"/file_id=(-?\d+)/part=\d+/[^/]+\z", 1).cast(
        "bigint"
    )


def _write_exports(
    lines_df: DataFrame, path: str, num_batches: int, lines_per_part: int
) -> None:
    parts_df = lines_df.selectExpr(
        "file_id", f"line_no DIV {lines_per_part} AS part", "line_no", "line_text"
    )
    header_lookup = Lookup(parts_df.filter("line_no = 1").drop("part"), ["file_id"])
    part_headers_df = header_lookup.join(parts_df.select("file_id", "part").distinct())
    (
        parts_df.filter("line_no > 1")
        .unionByName(part_headers_df)
        .withColumn("wave", F.expr(f"pmod(file_id, {num_batches})"))
        .repartition("file_id", "part")
        .sortWithinPartitions("wave", "file_id", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("wave", "file_id", "part")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )


def restore_exports(lines_df: DataFrame, lines_per_part: int = LINES_PER_PART) -> str:
    """Restore CSV files from archived ``(file_id, line_no, line_text)`` rows and return their directory.

    Large exports are split into parts, each with the header, so that no single task writes a whole export.
    """
    path = f"{scratch_folder(lines_df.sparkSession, 'exports')}/csv"
    _write_exports(lines_df, path, 1, lines_per_part)
    return path


class Replay:
    """Replay archived input by moving one batch (a ``wave`` partition) into ``inbox`` per iteration.

    ``partitions`` is the suggested partition count for a job whose state covers only the replayed
    rows: the session's shuffle partition count, or fewer for a small archive.
    """

    def __init__(self, spark: SparkSession):
        root = scratch_folder(spark, "replay")
        self._folder = Folder(spark, root)
        self._pending = f"{root}/pending"
        self.inbox = f"{root}/inbox"
        self.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    @classmethod
    def of_rows(
        cls, df: DataFrame, arrival_col: str, num_batches: int = NUM_REPLAY_BATCHES
    ) -> Replay:
        """Create a replay of Parquet files, batched by consecutive, equal-length intervals of ``arrival_col``."""
        replay = cls(df.sparkSession)
        arrival_second = period_index(F.col(arrival_col), 1)
        ((min_second, max_second, row_count),) = df.agg(
            F.min(arrival_second), F.max(arrival_second), F.count("*")
        ).collect()
        replay.partitions = min(
            replay.partitions, row_count // ROWS_PER_STATE_PARTITION + 2
        )
        if min_second is None:
            df.write.parquet(f"{replay._pending}/wave=0")
        else:
            batch_id = F.floor(
                (arrival_second - min_second)
                * num_batches
                / (max_second - min_second + 1)
            )
            df.withColumn("wave", batch_id).write.partitionBy("wave").parquet(
                replay._pending
            )
        return replay

    @classmethod
    def of_exports(
        cls,
        lines_df: DataFrame,
        num_batches: int = NUM_REPLAY_BATCHES,
        lines_per_part: int = LINES_PER_PART,
    ) -> Replay:
        """Create a replay of CSV files as in ``restore_exports``, keeping all parts of an export in one batch."""
        replay = cls(lines_df.sparkSession)
        _write_exports(lines_df, replay._pending, num_batches, lines_per_part)
        if not replay._waves():
            lines_df.select("line_text").write.text(f"{replay._pending}/wave=0")
        return replay

    def __iter__(self) -> Iterator[int]:
        for batch_id in self._waves():
            self._folder.rename(f"pending/wave={batch_id}", f"inbox/wave-{batch_id}")
            yield batch_id

    def _waves(self) -> list[int]:
        return sorted(
            int(path.rpartition("=")[2]) for path in self._folder.glob("pending/wave=*")
        )
