"""Materialization of intermediate tables to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from arenamart.memory import trim_jvm_native_heap
from arenamart.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# A function that writes a DataFrame under a label and reads it back, like `materialize`.
Materializer = Callable[[DataFrame, str], DataFrame]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's checkpoint directory. Cleanup is left to its retention policy."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/arenamart/{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed only once.

    This truncates the lineage and gives Spark accurate size statistics, so it broadcasts the table only if it is small.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, label))


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the row count, which is cheap to read from the Parquet footers."""
    materialized = materialize(rows, label)
    return materialized, materialized.count()


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a `Materializer` backed by a temporary directory that is deleted when the `with` block exits.

    The JVM's native heap is trimmed after each write to release the memory used by the query.
    """

    def materialize_in_workspace(rows: DataFrame, name: str) -> DataFrame:
        materialized = _write_and_read_back(
            rows, f"{workspace_dir}/{name}-{uuid.uuid4().hex}"
        )
        trim_jvm_native_heap(spark)
        return materialized

    workspace_dir = scratch_path(spark, label)
    fs, hadoop_path = files.get_fs_and_path(spark, workspace_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield materialize_in_workspace
    finally:
        fs.delete(hadoop_path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark can clean up the shuffle files of completed queries."""
    spark.sparkContext._jvm.System.gc()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="arenamart-"))
    return sc.getCheckpointDir()
