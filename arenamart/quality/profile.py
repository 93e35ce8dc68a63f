"""Profiling of the raw event log: duplicate deliveries, column statistics and arrival delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    TimestampType,
)

from arenamart.functions.times import DAY, HOUR, SECOND, seconds_between, utc_date
from arenamart.functions.values import known, total
from arenamart.operators.grain import count_duplicates, repartition_for_grouping
from arenamart.operators.ranks import cumulative_distribution, quantile
from arenamart.sources.schemas import EVENT_SCHEMA, EVENT_COLUMNS


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return each distinct event with its delivery count and first arrival time.

    The log has no event ID, so events are deduplicated on all event columns.
    """
    events = repartition_for_grouping(events, EVENT_COLUMNS, events.count())
    return count_duplicates(
        events, EVENT_COLUMNS, F.min("arrived_at").alias("first_arrived_at")
    )


def event_profile(events: DataFrame) -> DataFrame:
    """Return the row, null and exact distinct counts per event name and column.

    The columns are unpivoted into narrow rows, so a single scan and aggregation covers all of them.
    """
    fields = [field for field in EVENT_SCHEMA if field.name != "event_name"]
    unpivoted = events.select(
        "event_name", inline(array(*map(_unpivot_value, range(len(fields)), fields)))
    )
    is_null = col("number").isNull() & col("text").isNull()
    column_name = get(lit([field.name for field in fields]), col("column_no"))
    return (
        count_duplicates(unpivoted, unpivoted.columns)
        .groupBy("event_name", column_name.alias("column_name"))
        .agg(
            F.sum("copies").alias("row_count"),
            total(when(is_null, col("copies"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )


def arrival_delays(events: DataFrame) -> DataFrame:
    """Return daily statistics on event arrival delay in seconds, used to size refresh windows."""
    delays = events.filter(known("timestamp_utc")).select(
        utc_date("timestamp_utc").alias("event_date"),
        seconds_between("timestamp_utc", "arrived_at").alias("delay"),
        "date_utc",
    )
    wrong_date_count = count_if(~col("date_utc").eqNullSafe(col("event_date"))).alias(
        "misdated"
    )
    delay = col("delay")

    def count_events_where(condition: Column) -> Column:
        return total(when(condition, col("tied")))

    return (
        cumulative_distribution(delays, ["event_date"], "delay", wrong_date_count)
        .groupBy("event_date")
        .agg(
            F.sum("tied").alias("event_count"),
            count_events_where(delay < 0).alias("early_count"),
            count_events_where(delay > 2 * HOUR // SECOND).alias("over_2h_count"),
            count_events_where(delay > DAY // SECOND).alias("over_24h_count"),
            F.sum("misdated").alias("wrong_date_count"),
            quantile("delay", 50).alias("median_delay"),
            quantile("delay", 99).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def _unpivot_value(column_no: int, field: StructField) -> Column:
    """Encode an event column's value as either a string `text` or a long `number`, preserving distinctness."""
    value, null_value = col(field.name), lit(None)
    match field.dataType:
        case StringType():
            text, number = value, null_value
        case TimestampType():
            text, number = null_value, unix_micros(value)
        case DateType():
            text, number = null_value, unix_date(value)
        case DecimalType(scale=scale):
            text, number = null_value, value * 10**scale
        case _:
            text, number = null_value, value
    return struct(
        lit(column_no).alias("column_no"),
        text.cast("string").alias("text"),
        number.cast("long").alias("number"),
    )
