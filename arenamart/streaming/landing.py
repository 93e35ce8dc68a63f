"""Deduplicate an event stream into a day-partitioned log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from arenamart.operators.grain import repartition_for_grouping
from arenamart.operators.lookup import filter_possible_matches
from arenamart.sources.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from arenamart.sources.tables import BatchLog, collect_distinct_days
from arenamart.streaming.job import StreamJob


class DistinctEventsStream(StreamJob):
    """Appends only the events that are not already in the log.

    A duplicate has the same date and timestamp as its original, so the log itself serves as deduplication state.
    Only the batch's day partitions are read, and a bitmap of its timestamps selects the candidate rows to compare.
    Duplicates are detected no matter how late they arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = BatchLog(spark, EVENT_SCHEMA.toDDL(), f"{folder}/events")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.select(*EVENT_COLUMNS, lit(batch_id).alias("batch_id"))
        existing_events = self.log.read(collect_distinct_days(batch)).filter(
            col("batch_id") < batch_id
        )
        candidates = events.unionByName(
            filter_possible_matches(
                existing_events, events, ["date_utc", "timestamp_utc"]
            )
        )
        grouped = repartition_for_grouping(
            candidates, EVENT_COLUMNS, batch.count()
        ).groupBy(*EVENT_COLUMNS)
        new_events = grouped.agg(F.min("batch_id").alias("first_batch")).filter(
            col("first_batch") == batch_id
        )
        self.log.add(batch_id, new_events, rebalance=False)

    def read(self) -> DataFrame:
        return self.log.read().select(*EVENT_COLUMNS)
