"""Versioned Parquet tables with idempotent overwrite, append and upsert.

A table consists of its latest full version plus the batches committed after it. Each batch has a name
or number as its ID, and rewriting a committed batch is a no-op, so replays and restarts are safe. Every
commit records all batch IDs applied so far, so they are retained when old folders are cleaned up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources.keys import KeySet
from riskloom.sources.versions import Version, VersionStore

_FULL_VERSION_LABEL = "full"

BatchId = int | str


def _add_applied_batch(applied: dict, batch_id: BatchId) -> dict:
    """Return ``applied`` with the batch added. Numeric IDs are stored as ranges, so a stream needs only one entry."""
    if isinstance(batch_id, str):
        return {**applied, "names": [*applied["names"], batch_id]}
    range_start = next(
        (low for low, high in applied["numbers"] if high == batch_id - 1), batch_id
    )
    return {
        **applied,
        "numbers": [
            *(
                id_range
                for id_range in applied["numbers"]
                if id_range[0] != range_start
            ),
            [range_start, batch_id],
        ],
    }


class Table:
    """A table that supports full overwrites and batch appends.

    With ``sorted_by``, full versions are sorted by those columns, which lets ``read`` skip
    files and pages that contain none of the requested keys.
    """

    _key: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str, sorted_by: Sequence[str] = ()):
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._sorted_by = sorted_by
        self.path = self._versions.path

    def exists(self) -> bool:
        return self._versions.newest() is not None

    def has_batch(self, batch_id: BatchId) -> bool:
        applied = self._applied()
        if isinstance(batch_id, str):
            return batch_id in applied["names"]
        return any(low <= batch_id <= high for low, high in applied["numbers"])

    def is_compact(self) -> bool:
        """Return True if no batch has been committed since the latest full version."""
        latest_version = self._versions.newest()
        return latest_version is None or latest_version.label == _FULL_VERSION_LABEL

    def read(self, only: KeySet | None = None) -> DataFrame:
        """Read the table as of the latest commit, optionally filtered to the keys in ``only``."""
        return self._scan(self._live(), only)

    def read_batch(self, batch_id: BatchId) -> DataFrame:
        """Read the rows written by a single committed batch."""
        for version in self._versions.newest_first():
            if version.label == f"batch_{batch_id}":
                return self._scan([version])
        raise FileNotFoundError(f"there is no batch {batch_id} at {self.path}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a new full version and return the table read back from storage."""
        self._write(df.orderBy(*self._sorted_by) if self._sorted_by else df)
        return self.read()

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append ``df``, unless this batch is already committed."""
        if not self.has_batch(batch_id):
            self._write(df, batch_id)

    def compact(self) -> None:
        """Compact all batches into a single full version."""
        self.replace(self.read())

    def folders(self) -> list[str]:
        """Return the Parquet folders that back the current table. These must not be cleaned up."""
        return [version.path for version in self._live()]

    def _applied(self) -> dict:
        latest_version = self._versions.newest()
        return (
            latest_version.details["batches"]
            if latest_version
            else {"numbers": [], "names": []}
        )

    def _write(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        applied = (
            self._applied()
            if batch_id is None
            else _add_applied_batch(self._applied(), batch_id)
        )
        details = {
            "schema": df.schema.jsonValue(),
            "key": self._key,
            "batches": applied,
        }
        self._versions.publish(
            _FULL_VERSION_LABEL if batch_id is None else f"batch_{batch_id}",
            details,
            df.write.parquet,
        )

    def _live(self) -> list[Version]:
        live_versions = []
        for version in self._versions.newest_first():
            live_versions.append(version)
            if version.label == _FULL_VERSION_LABEL:
                break
        if not live_versions:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        if (
            live_versions[-1].label != _FULL_VERSION_LABEL
            and live_versions[-1].previous
        ):
            raise FileNotFoundError(
                f"the table at {self.path} still needs its folder {live_versions[-1].previous}"
            )
        return live_versions[::-1]

    def _scan(
        self, versions: Sequence[Version], only: KeySet | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(versions[-1].details["schema"])
        df = self._spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )
        return only.select(df) if only else df


class KeyedTable(Table):
    """A merge-on-read table in which each batch replaces or deletes all rows for its keys.

    A batch writes only its changes, so its cost does not grow with the table. Changes are merged at
    read time and compacted after ``compact_after`` batches. Keys must be non-null, and each key is
    expected to have few rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 32,
        **options,
    ):
        super().__init__(spark, path, **options)
        self._key = list(key)
        self._compact_after = compact_after

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        self.upsert(df, batch_id)

    def upsert(
        self, df: DataFrame, batch_id: BatchId, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys, unless this batch is already committed.

        Existing rows for the keys in ``cleared`` are deleted even if ``df`` has no replacements for them.
        """
        if self.has_batch(batch_id):
            return
        changes = df.withColumn("_kept", F.lit(True))
        if cleared is not None:
            changes = changes.unionByName(
                cleared.select(*self._key), allowMissingColumns=True
            )
        latest_version = self._versions.newest()
        self._write(
            changes.withColumn(
                "_sequence", F.lit(latest_version.number if latest_version else 0)
            ),
            batch_id,
        )
        if len(self._live()) > self._compact_after:
            self.compact()

    def read(self, only: KeySet | None = None) -> DataFrame:
        live_versions = self._live()
        batch_versions = [
            version for version in live_versions if version.label != _FULL_VERSION_LABEL
        ]
        if not batch_versions:
            return self._scan(live_versions, only)
        changes = self._scan(batch_versions, only)
        version_rank = F.rank().over(
            Window.partitionBy(*self._key).orderBy(F.desc("_sequence"))
        )
        latest_df = (
            changes.withColumn("_age", version_rank)
            .filter("_age = 1 AND _kept")
            .drop("_age", "_kept", "_sequence")
        )
        if live_versions[0].label != _FULL_VERSION_LABEL:
            return latest_df
        base_df = self._scan(live_versions[:1], only)
        changed_keys = changes.select(*self._key)
        if only and only.is_broadcast and self._key == [only.column]:
            changed_keys = F.broadcast(changed_keys.distinct())
        return (
            base_df.join(changed_keys, self._key, "left_anti")
            .unionByName(latest_df)
            .select(*base_df.columns)
        )


def open_table(spark: SparkSession, path: str) -> Table:
    """Open a published table as a ``Table`` or ``KeyedTable``, based on its commit metadata."""
    key = VersionStore(spark, path).latest().details["key"]
    return KeyedTable(spark, path, key) if key else Table(spark, path)
