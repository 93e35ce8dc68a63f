"""File and directory utilities for any Hadoop-compatible file system configured in Spark."""

from collections.abc import Iterable
from contextlib import closing
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`. Unlike a reader, a catalog resolves relative paths against its own directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker that Spark creates after a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_numbers(spark: SparkSession, folder: str, label: str) -> list[int]:
    """Return the sorted numbers of the partitions in `folder` named `<label>=<number>`."""
    prefix = f"{label}="
    names = [name for name in children(spark, folder) if name.startswith(prefix)]
    return sorted(int(name.removeprefix(prefix)) for name in names)


def parse_partition_date(name: str) -> date | None:
    """Parse the date from a partition directory name, or return None for the null partition."""
    value = name.partition("=")[2]
    return None if value == NULL_PARTITION else date.fromisoformat(value)


def read_parquet(
    spark: SparkSession, schema: str, folders: Iterable[str], **options: str
) -> DataFrame:
    """Read the Parquet files in `folders`, or return an empty DataFrame if `folders` is empty."""
    folders = list(folders)
    if not folders:
        return spark.range(0).limit(0).to(StructType.fromDDL(schema).toNullable())
    return spark.read.schema(schema).options(**options).parquet(*folders)


def touch_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".unfinished")
    with closing(fs.create(temp_path)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
