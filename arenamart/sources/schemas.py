"""Explicit schemas for the inputs. Schema inference is never used."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# Raw game event fields, in CSV upload column order.
EVENT_SCHEMA = (
    StructType()
    .add("timestamp_utc", TimestampType())
    .add("date_utc", DateType())
    .add("event_name", StringType())
    .add("player_id", StringType())
    .add("tournament_id", StringType())
    .add("room_id", StringType())
    .add("balance_before", LongType())
    .add("entry_fee", LongType())
    .add("coins_spent", LongType())
    .add("players_capacity", LongType())
    .add("play_duration", LongType())
    .add("score", LongType())
    .add("position", LongType())
    .add("reward", LongType())
    .add("coins_claimed", LongType())
    .add("price_usd", DecimalType(18, 2))
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# Stored events: the raw fields plus the ingestion timestamp.
LOGGED_EVENT_SCHEMA = StructType(list(EVENT_SCHEMA)).add("arrived_at", TimestampType())

UPLOAD_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

REFRESH_RUN_SCHEMA = """
    run_id bigint, selector string, started_at timestamp, status string,
    start_date date, end_date date, start_time timestamp, end_time timestamp
"""
