"""Stored tables and their update strategies. Concurrent writes to the same table are not supported."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from arenamart.operators.lookup import KeySet
from arenamart.operators.merge import upsert_rows
from arenamart.scratch import materialize_with_count
from arenamart.sources import files, sinks
from arenamart.sources.versions import STORAGE_DAY, VersionedDayPartitions

NAMESPACE = "dwh"
DAY_COLUMN = "date_utc"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema (as DDL), key columns and clustering columns.

    Keyed tables are partitioned by `storage_day`, so that an upsert rewrites only the affected days.
    By default all rows are stored in a single partition.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    cluster_by: tuple[str, ...] = ()
    storage_day: Callable[[], Column] = field(
        default=lambda: lit(None).cast("date"), compare=False
    )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self._fields.fieldNames()

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._fields
            )
        )


@dataclass(frozen=True)
class StoredTable:
    """A table stored at `<folder>/<name>`, and registered in the catalog if `namespace` is set."""

    spark: SparkSession
    spec: TableSpec
    folder: str
    namespace: str | None = None

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.spec.name}"

    @property
    def catalog_name(self) -> str | None:
        return f"{self.namespace}.{self.spec.name}" if self.namespace else None


class DayTable(StoredTable):
    """A table partitioned by `date_utc` and updated by overwriting whole partitions."""

    def exists(self) -> bool:
        """Return whether a full build has completed. An interrupted build does not count, so it is rerun."""
        return files.is_complete(self.spark, self.path)

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        return _read_day_partitions(
            self.spark, self.path, self.spec.schema, days
        ).select(*self.spec.columns)

    def replace(self, rows: DataFrame) -> None:
        rows = self.spec.conform(rows)
        sinks.write_table(
            rows, self.path, [DAY_COLUMN], self.spec.cluster_by, self.catalog_name
        )

    def overwrite_days(self, rows: DataFrame) -> None:
        """Overwrite the day partitions present in `rows`."""
        sinks.overwrite_partitions(
            self.spec.conform(rows), self.path, [DAY_COLUMN], self.spec.cluster_by
        )
        if self.catalog_name:
            sinks.sync_catalog_table(
                self.spark, self.catalog_name, self.path, self.spec.schema, [DAY_COLUMN]
            )


class KeyedTable(StoredTable):
    """A copy-on-write table that is updated by upserting on its key.

    Parquet files are immutable, so a merge writes a new version of the day partitions that contain or receive an
    incoming key. It reads only the key columns of the others. An interrupted write loses no data and affects no reader.
    """

    def exists(self) -> bool:
        return self._days.latest() is not None

    def current_folders(self) -> list[str]:
        """Return the partition directories of the current version. Other day directories may be expired."""
        return sorted(self._days.folders(self._days.latest()).values())

    def read(self) -> DataFrame:
        version = self._days.latest()
        if version is None:
            raise FileNotFoundError(
                f"{self.spec.name} has not been built at {self.path}"
            )
        return self._days.read(version)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write a full build of the table as `version`, which defaults to `next_version()`."""
        version = version or self.next_version()
        files.touch_file(self.spark, f"{self.notes_folder(version)}/_BUILD")
        self._write(version, self.spec.conform(rows))

    def merge(
        self,
        rows: DataFrame,
        update_columns: Sequence[str] | None = None,
        match_nulls: bool = True,
    ) -> None:
        """Upsert `rows` (see `upsert_rows`), creating the table if it does not exist."""
        incoming, row_count = materialize_with_count(
            self.spec.conform(rows), f"{self.spec.name}-incoming"
        )
        base_version = self._days.latest()
        if base_version is None:
            self.replace(incoming)
        elif row_count:
            matched = KeySet(incoming.select(*self.spec.keys), row_count).pick(
                self._days.read(base_version)
            )
            days = collect_distinct_days(
                incoming.union(matched), self.spec.storage_day()
            )
            merged = upsert_rows(
                self._days.read(base_version, days),
                incoming,
                self.spec.keys,
                update_columns,
                match_nulls,
            )
            self._write(self.next_version(), merged, base_version, days)

    def next_version(self) -> int:
        return max([0, *self._days.numbers(), *self._builds()]) + 1

    def last_build(self) -> int:
        """Return the version of the latest completed full build."""
        return next(
            version
            for version in reversed(self._builds())
            if self._days.latest(version) == version
        )

    def notes_folder(self, build_version: int) -> str:
        """Return the directory for job metadata that is valid from `build_version` until the next full build."""
        return f"{self.path}/build={build_version}"

    @property
    def _days(self) -> VersionedDayPartitions:
        return VersionedDayPartitions(
            self.spark, self.path, self.spec.schema, self.spec.cluster_by
        )

    def _builds(self) -> list[int]:
        return files.list_partition_numbers(self.spark, self.path, "build")

    def _write(
        self,
        version: int,
        rows: DataFrame,
        base_version: int | None = None,
        days: Sequence[date | None] = (),
    ) -> None:
        self._days.write(
            version,
            rows.withColumn(STORAGE_DAY, self.spec.storage_day()),
            base_version,
            days,
        )
        if self.catalog_name:
            folders = self._days.folders(version)
            sinks.register_day_partitions(
                self.spark,
                self.catalog_name,
                self.path,
                self.spec.schema,
                STORAGE_DAY,
                folders,
                days,
            )


@dataclass(frozen=True)
class BatchLog:
    """A log of numbered batches, partitioned by `date_utc` and then by `batch_id`.

    Writes are idempotent: adding a batch again overwrites its partitions, so a retry never duplicates rows.
    """

    spark: SparkSession
    schema: str
    path: str

    def add(self, batch_id: int, rows: DataFrame, rebalance: bool = True) -> None:
        """Write a batch. Disable `rebalance` to avoid a shuffle when the rows are already evenly distributed."""
        rows = rows.select(
            *StructType.fromDDL(self.schema).names, lit(batch_id).alias("batch_id")
        )
        sinks.overwrite_partitions(
            rows, self.path, [DAY_COLUMN, "batch_id"], rebalance=rebalance
        )

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read the logged rows, including their `batch_id`."""
        return _read_day_partitions(
            self.spark, self.path, f"{self.schema}, batch_id bigint", days
        )


def collect_distinct_days(
    rows: DataFrame, day: Column | str = DAY_COLUMN
) -> list[date | None]:
    """Collect the distinct days in `rows` to the driver. The result is bounded by the date range, not the row count."""
    return [value for (value,) in rows.select(day).distinct().collect()]


def _day_partition_dir(day: date | None) -> str:
    return f"{DAY_COLUMN}={day or files.NULL_PARTITION}"


def _read_day_partitions(
    spark: SparkSession, path: str, schema: str, days: Iterable[date | None] | None
) -> DataFrame:
    """Read the partitions for `days`, or all if None. Files in other partitions are not listed."""
    partition_dirs = [
        name
        for name in files.children(spark, path)
        if name.startswith(f"{DAY_COLUMN}=")
    ]
    if days is not None:
        partition_dirs = sorted(
            set(partition_dirs) & set(map(_day_partition_dir, days))
        )
    return files.read_parquet(
        spark, schema, (f"{path}/{name}" for name in partition_dirs), basePath=path
    )
