"""A merge-on-read keyed table for streaming upserts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from arenamart.operators.joins import anti_join
from arenamart.operators.lookup import KeySet
from arenamart.sources import files, sinks
from arenamart.sources.tables import TableSpec, collect_distinct_days
from arenamart.sources.versions import STORAGE_DAY, VersionedDayPartitions


@dataclass(frozen=True)
class LiveTable:
    """A table where each batch writes only its changed rows and reads resolve each key to its latest change.

    Every `snapshot_every` batches, the changes are compacted into the affected day partitions, so a read never
    merges more than that many batches. Changes with a batch ID below the latest snapshot's can be expired.
    """

    spark: SparkSession
    spec: TableSpec
    folder: str
    snapshot_every: int = 16

    def merge(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert `df` by key and return the rows as stored. Rows with `deleted` set to true delete their key."""
        deleted = col("deleted") if "deleted" in df.columns else lit(False)
        snapshot_id = self._snapshots.latest(batch_id)
        if (
            len(pending_ids := self._pending(snapshot_id, batch_id))
            >= self.snapshot_every
        ):
            self._fold(snapshot_id, self._changes(pending_ids), batch_id)
        changes = df.withColumns({"deleted": deleted, "batch_id": lit(batch_id)})
        sinks.write_table(
            self._change_spec.conform(changes), self._changes_path(batch_id)
        )
        return self._changes([batch_id])

    def read(
        self,
        before: int | None = None,
        key_filter: KeySet | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Return the current table, or its state before the batch ID `before`.

        `key_filter` restricts the result to the given keys. `since` restricts it to day partitions on or after that
        date, and earlier partitions are pruned.
        """
        snapshot_id = self._snapshots.latest(before)
        changes = self._changes(self._pending(snapshot_id, before))
        days = self._snapshots.folders(snapshot_id)
        base = self._snapshots.read(
            snapshot_id, since and [day for day in days if day and day >= since]
        )
        if key_filter:
            base = key_filter.pick(base)
            changes = key_filter.pick(changes)
        merged = self._combined(base if days else None, changes)
        return merged.filter(self.spec.storage_day() >= since) if since else merged

    @property
    def _path(self) -> str:
        return f"{self.folder}/{self.spec.name}"

    @property
    def _snapshots(self) -> VersionedDayPartitions:
        """The snapshot store. Snapshot n includes all batches with an ID below n."""
        return VersionedDayPartitions(
            self.spark, self._path, self.spec.schema, self.spec.keys, "snapshot"
        )

    @property
    def _change_spec(self) -> TableSpec:
        return TableSpec(
            self.spec.name,
            f"{self.spec.schema}, deleted boolean, batch_id bigint",
            self.spec.keys,
        )

    def _combined(self, base: DataFrame | None, changes: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.spec.keys).orderBy(desc("batch_id"))
        latest = changes.withColumn("age", row_number().over(newest_first)).filter(
            "age = 1 AND NOT deleted"
        )
        latest = latest.select(*self.spec.columns)
        return (
            latest
            if base is None
            else anti_join(base, changes, self.spec.keys).union(latest)
        )

    def _fold(self, snapshot_id: int | None, changes: DataFrame, batch_id: int) -> None:
        superseded = KeySet.of(changes, self.spec.keys).pick(
            self._snapshots.read(snapshot_id)
        )
        days = collect_distinct_days(
            superseded.union(self._combined(None, changes)), self.spec.storage_day()
        )
        compacted = self._combined(self._snapshots.read(snapshot_id, days), changes)
        self._snapshots.write(
            batch_id,
            compacted.withColumn(STORAGE_DAY, self.spec.storage_day()),
            snapshot_id,
            days,
        )

    def _pending(self, snapshot_id: int | None, before: int | None) -> list[int]:
        batch_ids = files.list_partition_numbers(self.spark, self._path, "changes")
        pending_ids = [
            n
            for n in batch_ids
            if n >= (snapshot_id or 0) and (before is None or n < before)
        ]
        return [
            n
            for n in pending_ids
            if files.is_complete(self.spark, self._changes_path(n))
        ]

    def _changes(self, batch_ids: list[int]) -> DataFrame:
        return files.read_parquet(
            self.spark, self._change_spec.schema, map(self._changes_path, batch_ids)
        )

    def _changes_path(self, batch_id: int) -> str:
        return f"{self._path}/changes={batch_id}"
