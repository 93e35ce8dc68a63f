"""Manifest-based versioning for day-partitioned tables."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from arenamart.sources import files, sinks

# The partition column, which determines a row's day directory.
STORAGE_DAY = "storage_day"

_MANIFEST = "_days.json"

Day = date | None


@dataclass(frozen=True)
class VersionedDayPartitions:
    """Each version `<label>=<n>` stores only its changed partitions and a manifest mapping every day to a version.

    Files are immutable and the manifest is written last, so an interrupted write loses no data and affects no reader.
    """

    spark: SparkSession
    path: str
    schema: str
    cluster_by: Sequence[str]
    label: str = "version"

    def numbers(self) -> list[int]:
        """Return all version numbers, including uncommitted ones."""
        return files.list_partition_numbers(self.spark, self.path, self.label)

    def latest(self, max_version: int | None = None) -> int | None:
        """Return the latest committed version, up to and including `max_version` if given."""
        candidates = (
            version
            for version in reversed(self.numbers())
            if max_version is None or version <= max_version
        )
        return next(
            (
                version
                for version in candidates
                if files.exists(self.spark, self._manifest_path(version))
            ),
            None,
        )

    def folders(self, version: int | None) -> dict[Day, str]:
        """Return the partition directory of each day as of `version`."""
        return {
            files.parse_partition_date(name): f"{self._folder(number)}/{name}"
            for name, number in self._manifest(version)
        }

    def read(self, version: int | None, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the partitions for `days`, or all if None. Files in other partitions are not listed."""
        partition_dirs = self.folders(version)
        selected_days = (
            partition_dirs if days is None else partition_dirs.keys() & set(days)
        )
        return files.read_parquet(
            self.spark, self.schema, sorted(map(partition_dirs.get, selected_days))
        )

    def write(
        self,
        version: int,
        rows: DataFrame,
        base_version: int | None = None,
        replaced_days: Iterable[Day] = (),
    ) -> None:
        """Commit `rows`, partitioned by STORAGE_DAY, as `version`, inheriting all but `replaced_days` from `base_version`."""
        version_dir, replaced_days = self._folder(version), set(replaced_days)
        sinks.write_table(rows, version_dir, [STORAGE_DAY], self.cluster_by)
        inherited = {
            name: number
            for name, number in self._manifest(base_version)
            if files.parse_partition_date(name) not in replaced_days
        }
        written = {
            name: version
            for name in files.children(self.spark, version_dir)
            if name.startswith(f"{STORAGE_DAY}=")
        }
        files.write_bytes(
            self.spark,
            self._manifest_path(version),
            json.dumps(inherited | written).encode(),
        )

    def _manifest(self, version: int | None) -> Iterable[tuple[str, int]]:
        return (
            ()
            if version is None
            else json.loads(
                files.read_bytes(self.spark, self._manifest_path(version))
            ).items()
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self._folder(version)}/{_MANIFEST}"

    def _folder(self, version: int) -> str:
        return f"{self.path}/{self.label}={version}"
