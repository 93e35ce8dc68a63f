"""Readers for the input tables, and filters by event kind or arrival time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from arenamart.functions.events import CLAIM, CLOSE, FINISH, JOIN, PURCHASE, is_kind
from arenamart.functions.times import utc
from arenamart.sources import files
from arenamart.sources.schemas import (
    LOGGED_EVENT_SCHEMA,
    REFRESH_RUN_SCHEMA,
    UPLOAD_LINE_SCHEMA,
)

# Columns populated for every event, and the additional columns populated for each event kind.
_COMMON_COLUMNS = ("timestamp_utc", "date_utc", "player_id", "balance_before")
_KIND_COLUMNS = {
    JOIN: ("tournament_id", "room_id", "entry_fee", "coins_spent", "players_capacity"),
    FINISH: ("tournament_id", "room_id", "play_duration", "score", "position"),
    CLOSE: ("tournament_id", "room_id", "play_duration", "score", "position", "reward"),
    CLAIM: ("tournament_id", "room_id", "score", "position", "reward", "coins_claimed"),
    PURCHASE: ("coins_claimed", "price_usd"),
}


def scan_events(spark: SparkSession, source: str) -> DataFrame:
    """Read the event log with its declared schema. `source` is a Parquet path or a catalog table name."""
    is_path = "/" in source or files.exists(spark, source)
    events = (
        spark.read.schema(LOGGED_EVENT_SCHEMA).parquet(source)
        if is_path
        else spark.table(source)
    )
    return events.to(LOGGED_EVENT_SCHEMA)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log from `data_dir`."""
    return scan_events(spark, f"{data_dir}/game_events.parquet")


def read_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduler log from `data_dir`: one row per fact table refresh attempt."""
    return spark.read.schema(REFRESH_RUN_SCHEMA).parquet(
        f"{data_dir}/refresh_runs.parquet"
    )


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV uploads from `data_dir`: one row per line."""
    return spark.read.schema(UPLOAD_LINE_SCHEMA).parquet(
        f"{data_dir}/event_csv_lines.parquet"
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that accepts files of any age; Spark's default `maxFileAge` is one week."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_events(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet event files arriving in `input_dir`, using the declared schema."""
    reader = file_stream_reader(spark).schema(LOGGED_EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def filter_arrived_by(events: DataFrame, run_time: datetime) -> DataFrame:
    """Return the events that had arrived by `run_time`, which makes reruns for that time reproducible.

    Events with a null `arrived_at` are always included.
    """
    return events.filter(
        (col("arrived_at") <= utc(run_time)) | col("arrived_at").isNull()
    )


def select_event_kind(events: DataFrame, kind: str) -> DataFrame:
    """Return the events of one kind, selecting only the columns populated for that kind."""
    return events.filter(is_kind(kind)).select(*_COMMON_COLUMNS, *_KIND_COLUMNS[kind])
