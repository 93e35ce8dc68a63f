"""Incremental ingestion of uploaded CSV files into the event table. Each file is loaded exactly once."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    monotonically_increasing_id,
    when,
)

from arenamart.functions.values import coalesce_zero
from arenamart.scratch import materialize
from arenamart.session import run_concurrently
from arenamart.sources import files, sinks
from arenamart.sources.csv_lines import HEADER_LINE_NO, parse_lines
from arenamart.sources.inputs import file_stream_reader
from arenamart.sources.schemas import LOGGED_EVENT_SCHEMA
from arenamart.sources.tables import BatchLog

_QUARANTINE_SCHEMA = "file_name string, line_no bigint, line_text string, reason string, bad_column string"
_BLOCK_KEYS = ["file_name", "block_start"]

# Approximate input size between checkpoints, which limits how much an interrupted load has to reprocess.
_BYTES_PER_BATCH = 500 * 2**30


@dataclass(frozen=True)
class UploadLoader:
    """Maintains the `events` table, a `quarantine` table of invalid lines and a `progress` checkpoint in `folder`."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_warehouse(cls, spark: SparkSession, warehouse_dir: str) -> Self:
        return cls(spark, f"{warehouse_dir}/raw")

    def load(self, upload_dir: str, line_separator: str | None = None) -> None:
        """Load the files under `upload_dir` that have not been loaded yet.

        An interrupted load resumes from the checkpoint on the next run. By default LF, CRLF and CR are all accepted.
        """
        reader = file_stream_reader(self.spark).options(
            recursiveFileLookup=True, maxBytesPerTrigger=_BYTES_PER_BATCH
        )
        lines = reader.text(upload_dir, lineSep=line_separator).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").alias("line_text"),
        )
        writer = lines.writeStream.foreachBatch(self._store).trigger(availableNow=True)
        writer.start(checkpointLocation=f"{self.folder}/progress").awaitTermination()

    def events(self) -> DataFrame:
        """Return the loaded events, with their ingestion timestamp as `arrived_at`."""
        return self._log.read().select(*LOGGED_EVENT_SCHEMA.names)

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their file name, line number, text and rejection reason."""
        quarantine_dir = f"{self.folder}/quarantine"
        batch_paths = [
            f"{quarantine_dir}/{name}"
            for name in files.children(self.spark, quarantine_dir)
        ]
        return files.read_parquet(self.spark, _QUARANTINE_SCHEMA, batch_paths)

    @property
    def _log(self) -> BatchLog:
        return BatchLog(
            self.spark, LOGGED_EVENT_SCHEMA.toDDL(), f"{self.folder}/events"
        )

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        is_invalid = col("reason").isNotNull()
        parsed = parse_lines(
            lines.withColumn("read_order", monotonically_increasing_id())
        )
        parsed = materialize(
            parsed.withColumn("line_text", when(is_invalid, col("line_text"))), "upload"
        )
        records = _with_line_numbers(parsed).filter(col("line_no") != HEADER_LINE_NO)

        events = records.filter(~is_invalid).withColumn(
            "arrived_at", current_timestamp()
        )
        rejected = records.filter(is_invalid & (col("line_text") != ""))
        rejected = rejected.select(
            "file_name", "line_no", "line_text", "reason", "bad_column"
        )
        run_concurrently(
            lines.sparkSession,
            lambda: self._log.add(batch_id, events),
            lambda: sinks.write_table(
                rejected, f"{self.folder}/quarantine/batch_id={batch_id}"
            ),
        )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` per file, even when the file is split into blocks read by different tasks.

    `read_order` is consecutive within a block, so only a running total of the blocks' line counts is needed.
    """
    block_window = Window.partitionBy("file_name").orderBy("block_start")
    preceding_line_count = F.sum(count("*")).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = lines.groupBy(*_BLOCK_KEYS).agg(
        (coalesce_zero(preceding_line_count) + 1 - F.min("read_order")).alias("shift")
    )
    lines_with_offsets = lines.join(
        materialize(block_offsets, "upload-blocks"), _BLOCK_KEYS
    )
    return lines_with_offsets.withColumn("line_no", col("read_order") + col("shift"))
