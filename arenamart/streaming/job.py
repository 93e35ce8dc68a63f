"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arenamart.session import temporary_settings
from arenamart.sources.tables import TableSpec
from arenamart.streaming.live_table import LiveTable

# Without a watermark, state is never evicted. RocksDB stores it on disk and checkpoints only the changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and intermediate tables in `folder` and resumes from them on restart.

    Spark replays an uncommitted micro-batch with the same batch ID, so `apply` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, events: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `apply`. An aggregation emits only updated rows."""
        return events

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the latest batch."""

    def check_start(self) -> None:
        """Raise an error if the job is unsafe to start. Does nothing by default."""

    def start(
        self,
        events: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start processing `events` every `trigger_interval` (e.g. '5 minutes'), or with `availableNow` if omitted.

        Aggregation state is split into `state_partitions`, which defaults to the session's shuffle partitions.
        That number cannot change after the first start, and every batch commits every partition.
        """
        self.check_start()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(events)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        # A query copies the session config when it starts, so start queries one at a time.
        with _QUERY_START_LOCK, temporary_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def drain(
        self, events: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available events and return the stored result."""
        self.start(events, state_partitions=state_partitions).awaitTermination()
        return self.read()


class LiveTableJob(StreamJob):
    """A streaming job that upserts its results into a `LiveTable` defined by `spec`."""

    spec: TableSpec

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = LiveTable(spark, self.spec, folder)

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for a batch. Defaults to the batch itself."""
        return batch

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, self.changes(batch, batch_id))

    def read(self) -> DataFrame:
        return self.table.read()
