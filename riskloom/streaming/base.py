"""Base class for streaming jobs: a file source, a checkpoint and exactly-once table writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from riskloom.schema import to_ddl
from riskloom.sources.tables import Table
from riskloom.sources.workspace import transient_checkpoints

# State is never evicted because a duplicate can arrive at any time, so keep it off-heap in RocksDB.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _stream_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily override the session config, which a streaming query copies when it starts."""
    overrides = {
        name: value
        for name, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    if partitions:
        overrides["spark.sql.shuffle.partitions"] = str(partitions)
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamJob(ABC):
    """Streams new files from ``inbox`` and its subfolders, and maintains tables under ``output``.

    After a restart, Spark replays an unfinished micro-batch with the same batch ID. Tables skip
    IDs that they have already committed, so no rows are lost or duplicated.

    ``partitions`` overrides the session's number of shuffle partitions. It also sets the number of
    state store partitions, which AQE cannot coalesce and which is fixed after the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        max_bytes_per_batch: int | None = None,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.inbox = inbox
        self.output = output
        self._max_bytes_per_batch = max_bytes_per_batch
        self._partitions = partitions

    @property
    @abstractmethod
    def table(self) -> Table:
        """The job's main output table."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose new or updated rows are passed to ``store``."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. ``table`` must be written last because its commit marks the batch as complete."""
        self.table.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Read the main table as of the latest committed batch."""
        return self.table.read()

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.stream()
            .writeStream.outputMode("update")
            .foreachBatch(self._store_once)
            .trigger(**trigger)
        )
        with _stream_settings(self.spark, self._partitions):
            return writer.start(checkpointLocation=f"{self.output}/checkpoint")

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start(availableNow=True).awaitTermination()

    def reader(self) -> DataStreamReader:
        # Raise maxFileAge: by default Spark ignores files more than a week older than the newest file.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return (
            reader.option("maxBytesPerTrigger", self._max_bytes_per_batch)
            if self._max_bytes_per_batch
            else reader
        )

    def read_rows(self, column_types: Mapping[str, str]) -> DataFrame:
        """Read the Parquet files in ``inbox`` as a stream with an explicit schema."""
        return self.reader().schema(to_ddl(column_types)).parquet(self.inbox)

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Spark commits a batch's state only if its rows are consumed, so write them to the noop sink.
            batch_df.write.format("noop").mode("append").save()
        else:
            with transient_checkpoints():
                self.store(batch_df, batch_id)
