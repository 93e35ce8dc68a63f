"""Helpers for running Arrow functions in the executors' Python workers with bounded memory."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arenamart.llm.arrays import (
    chunk_by_weight,
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
)
from arenamart.memory import trim_python_heap
from arenamart.scratch import scratch_path
from arenamart.sources import files

# Output columns in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence

SLICE_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_COUNTERS_PER_BLOCK = 1 << 10
_prepared_contexts = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(
        write_shared_file(spark, "package", ".zip", buffer.getvalue())
    )
    _prepared_contexts.add(spark.sparkContext)


def write_shared_file(
    spark: SparkSession, label: str, suffix: str, content: bytes
) -> str:
    """Write a uniquely named file to shared storage and return its fully qualified path."""
    path = files.qualify_path(spark, scratch_path(spark, label) + suffix)
    files.write_bytes(spark, path, content)
    return path


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns instead of record batches."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_free_memory()

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply `func` to each batch of `df`, as split by `iter_text_batches`."""
    return map_arrow_partitions(
        df, lambda batches: map(func, iter_text_batches(batches)), schema
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches with about `target_bytes` bytes of `text`. A longer text gets its own batch."""
    for batch in batches:
        for chunk in chunk_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
            target_bytes,
        ):
            yield batch[chunk]


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `target_rows` rows without splitting a group. Input must be sorted by numeric `keys`."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_sizes = np.diff(
            np.flatnonzero(run_start_mask(*(pending[key].to_numpy() for key in keys)))
        )
        offsets = lengths_to_offsets(group_sizes)
        for chunk in chunk_by_weight(group_sizes, target_rows):
            yield pending[offsets[chunk.start] : offsets[chunk.stop]]
        pending = pending[offsets[-1] :]
    if pending is not None:
        yield pending


def count_slots(
    df: DataFrame, get_slots: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Count how often `get_slots` returns each index below `size` across the text batches of `df`.

    Each task computes partial counts, which are shuffled in blocks and summed, so the driver collects only `size`
    values.
    """
    shape = (-(-size // _COUNTERS_PER_BLOCK), _COUNTERS_PER_BLOCK)
    schema = "block long, counts array<long>"

    def iter_nonzero_blocks(counters: np.ndarray) -> Iterator[Columns]:
        (block_ids,) = counters.any(axis=1).nonzero()
        if len(block_ids):
            yield block_ids, to_list_array(
                counters[block_ids].ravel(),
                np.full(len(block_ids), _COUNTERS_PER_BLOCK),
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(shape, np.int64)
        for batch in iter_text_batches(batches):
            np.add.at(counters.ravel(), get_slots(batch), 1)
        return iter_nonzero_blocks(counters)

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(shape, np.int64)
        for batch in batches:
            for block, counts in zip(
                batch["block"].to_pylist(), batch["counts"], strict=True
            ):
                counters[block] += counts.values.to_numpy()
        return counters

    partial_counts = map_arrow_partitions(df, count_partition, schema).repartition(
        "block"
    )
    total_counts = map_arrow_partitions(
        partial_counts, lambda batches: iter_nonzero_blocks(sum_blocks(batches)), schema
    )
    return sum_blocks(total_counts.toArrow().to_batches()).ravel()[:size]


def release_free_memory() -> None:
    """Return unused Arrow and C heap memory to the OS, so an idle Python process does not retain its peak usage."""
    pa.default_memory_pool().release_unused()
    trim_python_heap()
