"""Parquet table writers: full or partition overwrite, with optional catalog registration."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from arenamart.sources import files

# ID columns account for most of a table's size and compress poorly with Spark's default codec.
COMPRESSION = "zstd"

_CATALOG_LOCKS: dict[str, Lock] = {}


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    catalog_name: str | None = None,
    rebalance: bool = True,
) -> None:
    """Create or replace the table at `path`, registering it as `catalog_name` (`namespace.table`) if given.

    Disable `rebalance` to avoid a shuffle when the rows are already evenly distributed and need no clustering.
    """
    _validate_overwrite_path(rows.sparkSession, path, partition_by)
    if rebalance:
        rows = _repartition_for_write(rows, partition_by, cluster_by)
    writer = _writer(rows, partition_by, cluster_by).option(
        "partitionOverwriteMode", "static"
    )
    if catalog_name is None:
        writer.save(path)
    else:
        with _catalog_update_lock(rows.sparkSession, catalog_name):
            writer.saveAsTable(
                catalog_name, path=files.qualify_path(rows.sparkSession, path)
            )


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

    See `write_table` for `rebalance`.
    """
    if rebalance:
        rows = _repartition_for_write(rows, partition_by, cluster_by)
    _writer(rows, partition_by, cluster_by).option(
        "partitionOverwriteMode", "dynamic"
    ).save(path)


def sync_catalog_table(
    spark: SparkSession,
    catalog_name: str,
    path: str,
    schema: str,
    partition_by: Sequence[str],
) -> None:
    """Register the partitions currently at `path` with `catalog_name`, creating the table if it does not exist."""
    with _catalog_update_lock(spark, catalog_name):
        _create_catalog_table(spark, catalog_name, path, schema, partition_by)
        spark.catalog.recoverPartitions(catalog_name)


def register_day_partitions(
    spark: SparkSession,
    catalog_name: str,
    path: str,
    schema: str,
    column: str,
    folders: Mapping[date | None, str],
    changed: Collection[date | None] = (),
) -> None:
    """Register `folders` as the day partitions of `catalog_name`, with `column` appended as the partition column.

    If `changed` lists any days, only those partitions are relocated or dropped. Otherwise the table is recreated.
    """

    def partition_spec(day: date | None) -> str:
        return f"PARTITION ({column} = '{day or files.NULL_PARTITION}')"

    with _catalog_update_lock(spark, catalog_name):
        if not changed and spark.catalog.tableExists(catalog_name):
            if spark.catalog.getTable(catalog_name).tableType != "EXTERNAL":
                raise FileExistsError(
                    f"{catalog_name} is a managed table, and replacing it would delete its data"
                )
            spark.sql(f"DROP TABLE {catalog_name}")
        _create_catalog_table(
            spark, catalog_name, path, f"{schema}, {column} date", [column]
        )
        locations = {
            day: f"LOCATION {_location_literal(spark, folder)}"
            for day, folder in folders.items()
        }
        if partition_clauses := " ".join(
            f"{partition_spec(day)} {location}" for day, location in locations.items()
        ):
            spark.sql(
                f"ALTER TABLE {catalog_name} ADD IF NOT EXISTS {partition_clauses}"
            )
        for day in changed:
            clause = (
                f"{partition_spec(day)} SET {locations[day]}"
                if day in locations
                else f"DROP IF EXISTS {partition_spec(day)}"
            )
            spark.sql(f"ALTER TABLE {catalog_name} {clause}")


def _create_catalog_table(
    spark: SparkSession,
    catalog_name: str,
    path: str,
    schema: str,
    partition_by: Sequence[str],
) -> None:
    layout = f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {_location_literal(spark, path)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {catalog_name} ({schema}) USING parquet {layout}"
    )


def _location_literal(spark: SparkSession, path: str) -> str:
    return (
        "'"
        + files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )


def _validate_overwrite_path(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    """Raise if `path` contains non-table files, so that overwriting the wrong path cannot delete unrelated data."""
    allowed_prefixes = ("_", ".", "part-", *(f"{column}=" for column in partition_by))
    unexpected_entries = [
        name
        for name in files.children(spark, path)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]!r}, which is not part of such a table"
        )


@contextmanager
def _catalog_update_lock(spark: SparkSession, catalog_name: str) -> Iterator[None]:
    """Create the namespace if needed and hold a per-table thread lock, since catalog updates are not atomic."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {catalog_name.rpartition('.')[0]}")
    with _CATALOG_LOCKS.setdefault(catalog_name, Lock()):
        yield


def _repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> DataFrame:
    """Repartition the rows into evenly sized tasks, splitting a skewed day or hot key across several.

    Clustered rows are range-partitioned, so a partition's files hold disjoint key ranges and a lookup reads one file.
    Sampling for the range boundaries recomputes only the work after the last shuffle of `rows`.
    """
    return (
        rows.repartitionByRange(*partition_by, *cluster_by)
        if cluster_by
        else rows.hint("rebalance", *partition_by)
    )


def _writer(
    rows: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> DataFrameWriter:
    """Build a Parquet writer that sorts each file by `cluster_by`, so lookups on those columns skip most pages."""
    if cluster_by:
        rows = rows.sortWithinPartitions(*partition_by, *cluster_by)
    writer = rows.write.format("parquet").mode("overwrite").partitionBy(*partition_by)
    return writer.option("compression", COMPRESSION).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
