"""The room fact table: attributes, open and close times, occupancy and coin flow."""

from functools import cache
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from arenamart.functions.events import (
    CLAIM,
    CLOSE,
    FINISH,
    GAME_STAGES,
    JOIN,
    is_kind,
    on,
)
from arenamart.functions.times import minutes_between, utc_date
from arenamart.functions.values import (
    capacity_flag,
    flag,
    known,
    presence_flag,
    safe_divide,
)
from arenamart.operators.grain import collapse_to_grain, fill_nulls_with_zero
from arenamart.operators.lookup import filter_definite_misses, filter_possible_matches
from arenamart.sources.tables import TableSpec

ROOM_KEY = ("room_id",)
ROOM_TERM_COLUMNS = ("tournament_id", "entry_fee", "players_capacity")

FCT_ROOMS = TableSpec(
    name="fct_rooms",
    schema="""
        room_id string, tournament_id string, players_capacity bigint, entry_fee bigint,
        room_open_time timestamp, room_closing_time timestamp, actual_players bigint,
        total_coins_sink bigint, total_coins_rewards bigint, avg_play_duration double,
        room_open_duration double, is_closed bigint, is_full bigint
    """,
    keys=ROOM_KEY,
    cluster_by=ROOM_KEY,
    storage_day=lambda: utc_date("room_open_time"),
)

# Measures that default to 0 instead of null when a room has no input for them.
ROOM_MEASURE_COLUMNS = (
    "actual_players",
    "total_coins_sink",
    "total_coins_rewards",
    "avg_play_duration",
)

_COMBINERS = {
    "tournament_id": F.max,
    "players_capacity": F.max,
    "smallest_capacity": F.min,
    "entry_fee": F.max,
    "room_open_time": F.min,
    "room_closing_time": F.max,
    "join_count": F.sum,
    "actual_players": F.sum,
    "total_coins_sink": F.sum,
    "total_coins_rewards": F.sum,
    "duration_sum": F.sum,
    "duration_count": F.sum,
}

# Schemas of the DataFrames returned by `RoomPartialAggregates.collapsed`.
PARTIAL_AGGREGATE_SCHEMAS = {
    "totals": """
        room_id string, tournament_id string, players_capacity bigint, smallest_capacity bigint, entry_fee bigint,
        room_open_time timestamp, room_closing_time timestamp, join_count bigint, actual_players bigint,
        total_coins_sink bigint, total_coins_rewards bigint, duration_sum double, duration_count bigint
    """,
    "seats": "room_id string, player_id string",
}


class RoomPartialAggregates(NamedTuple):
    """Partial room aggregates (`totals`) and room-player pairs (`seats`), mergeable across disjoint event batches."""

    totals: DataFrame
    seats: DataFrame

    @classmethod
    def of(cls, events: DataFrame, *passthrough_columns: str) -> Self:
        room_players = events.filter(
            is_kind(JOIN) & known("room_id", "player_id")
        ).select("room_id", "player_id", *passthrough_columns)
        return cls(
            select_room_events(events, *passthrough_columns).select(
                *ROOM_KEY, *passthrough_columns, *_event_measure_columns()
            ),
            room_players,
        )

    def plus(self, other: Self) -> Self:
        return RoomPartialAggregates(
            self.totals.unionByName(other.totals), self.seats.unionByName(other.seats)
        )

    def topped_up(self, delta: Self) -> Self:
        """Merge a small `delta` into collapsed aggregates. Unlike with `plus`, nothing more may be merged afterwards.

        Room-player pairs that are definitely absent from `delta` are counted directly, skipping deduplication.
        """
        key_columns = self.seats.columns
        unmatched_counts = filter_definite_misses(
            self.seats, delta.seats, key_columns
        ).select(*ROOM_KEY, lit(1).alias("actual_players"))
        totals = self.totals.unionByName(unmatched_counts, allowMissingColumns=True)
        return RoomPartialAggregates(
            totals, filter_possible_matches(self.seats, delta.seats, key_columns)
        ).plus(delta)

    def collapsed(self) -> Self:
        """Aggregate `totals` by room and tournament, and deduplicate `seats`."""
        return RoomPartialAggregates(
            collapse_to_grain(self.totals, [*ROOM_KEY, "tournament_id"], _COMBINERS),
            self.seats.distinct(),
        )

    def summed(self) -> DataFrame:
        """Return the attributes, timestamps and totals for each room. Measures with no input are null."""
        return _with_avg_play_duration(
            self._sums(self.seats.distinct().drop("player_id"), ROOM_KEY)
        )

    def rooms(self) -> DataFrame:
        """Build the `fct_rooms` rows."""
        return FCT_ROOMS.conform(_finalize_rooms(self.summed()))

    def running_rooms(self, date_column: str) -> DataFrame:
        """Return a cumulative `fct_rooms` row for each room and value of the passthrough column `date_column`."""
        first_joins = (
            self.seats.groupBy(*ROOM_KEY, "player_id")
            .agg(F.min(date_column).alias(date_column))
            .drop("player_id")
        )
        cumulative_window = Window.partitionBy(*ROOM_KEY).orderBy(date_column)
        cumulative_columns = {
            name: agg_func(name).over(cumulative_window)
            for name, agg_func in _COMBINERS.items()
        }
        totals = self._sums(first_joins, (*ROOM_KEY, date_column)).withColumns(
            cumulative_columns
        )
        return _finalize_rooms(_with_avg_play_duration(totals)).select(
            date_column, *FCT_ROOMS.columns
        )

    def _sums(
        self, distinct_room_players: DataFrame, keys: tuple[str, ...]
    ) -> DataFrame:
        partials = self.totals.unionByName(
            distinct_room_players.withColumn("actual_players", lit(1)),
            allowMissingColumns=True,
        )
        if not partials.isStreaming:
            # Max over a string column forces a sort aggregate, so reduce the rows with a hash aggregate first.
            partials = collapse_to_grain(partials, [*keys, "tournament_id"], _COMBINERS)
        return collapse_to_grain(partials, keys, _COMBINERS)


def fct_rooms(events: DataFrame) -> DataFrame:
    """Build one row per room with a join event, across all dates. `events` may be a streaming DataFrame."""
    return RoomPartialAggregates.of(events).rooms()


def compute_opened_room_totals(events: DataFrame) -> DataFrame:
    """Return `compute_room_totals` filtered to rooms with at least one join event."""
    return compute_room_totals(events).filter(col("join_count") > 0)


def compute_room_totals(events: DataFrame) -> DataFrame:
    """Return the attributes, timestamps and totals for each room with an event. Measures with no input are null."""
    return RoomPartialAggregates.of(events).summed()


def select_room_events(events: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the rows and columns that `fct_rooms` needs.

    Join events with a null `room_id` are kept so that data quality checks can report them.
    """
    stage_events = events.filter(
        is_kind(*GAME_STAGES) & (known("room_id") | is_kind(JOIN))
    )
    measure_columns = ("coins_spent", "coins_claimed", "play_duration")
    return stage_events.select(
        *ROOM_KEY,
        "event_name",
        "timestamp_utc",
        "player_id",
        *ROOM_TERM_COLUMNS,
        *measure_columns,
        *passthrough_columns
    )


def compute_room_opens(events: DataFrame) -> DataFrame:
    """Return the earliest join time per room, day, tournament, entry fee and capacity."""
    join_events = events.filter(is_kind(JOIN))
    return join_events.groupBy(*ROOM_KEY, "date_utc", *ROOM_TERM_COLUMNS).agg(
        F.min("timestamp_utc").alias("room_open_time")
    )


def _with_avg_play_duration(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "avg_play_duration", safe_divide("duration_sum", "duration_count")
    )


def _finalize_rooms(totals: DataFrame) -> DataFrame:
    return fill_nulls_with_zero(
        totals.filter(col("join_count") > 0), ROOM_MEASURE_COLUMNS
    ).withColumns(
        {
            "room_open_duration": minutes_between(
                "room_open_time", "room_closing_time"
            ),
            "is_closed": presence_flag("room_closing_time"),
            "is_full": capacity_flag("actual_players", "smallest_capacity"),
        }
    )


@cache
def _event_measure_columns() -> tuple[Column, ...]:
    """Return the per-event input expressions for the room aggregates.

    Join events with a null `room_id` contribute their attributes and timestamp, but no coins.
    """
    duration = on(FINISH, "play_duration")
    has_room_id = known("room_id")
    return (
        *(on(JOIN, name).alias(name) for name in ROOM_TERM_COLUMNS),
        on(JOIN, "players_capacity").alias("smallest_capacity"),
        on(JOIN, "timestamp_utc").alias("room_open_time"),
        on(CLOSE, "timestamp_utc").alias("room_closing_time"),
        flag(is_kind(JOIN)).alias("join_count"),
        lit(0).alias("actual_players"),
        when(has_room_id, on(JOIN, "coins_spent")).alias("total_coins_sink"),
        on(CLAIM, "coins_claimed").alias("total_coins_rewards"),
        duration.cast("double").alias("duration_sum"),
        presence_flag(duration).alias("duration_count"),
    )
