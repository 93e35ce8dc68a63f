"""Helpers for seats, where a seat is one (room, player) row.

In a regular-sized room each seat has a bounded number of opponents, so a self-join stays linear. Large
rooms, such as those caused by many rooms mistakenly sharing one ID, skew that join. Every job in this
package handles them with a separate algorithm that is also exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arenamart.functions.events import CLOSE, is_kind
from arenamart.functions.values import known
from arenamart.operators.ordered import OrderedGroups, group_aggregate
from arenamart.operators.ranks import with_rank_counts
from arenamart.scratch import materialize

# Rooms with more players are treated as large. This only selects the algorithm and does not affect results.
MAX_REGULAR_ROOM_SIZE = 100

SEAT_KEYS = ("room_id", "player_id")
PAIR_KEYS = ("player_a", "player_b")


def final_places(events: DataFrame) -> DataFrame:
    """Return the worst reported `place` and the latest date among each player's close events in each room."""
    close_events = events.filter(is_kind(CLOSE) & known(*SEAT_KEYS, "position"))
    return close_events.groupBy(*SEAT_KEYS).agg(
        F.max("position").alias("place"), F.max("date_utc").alias("date_utc")
    )


def standings(events: DataFrame) -> DataFrame:
    """Return `final_places` with each seat's `wins` and `defeats`, plus the room's size and latest close date."""
    ordered_by_place = OrderedGroups.of(
        materialize(final_places(events), "places"), ["room_id"], ["place", "player_id"]
    )
    ranked = with_rank_counts(
        ordered_by_place.with_columns(room_date=group_aggregate(F.max, "date_utc"))
    )
    return ranked.withColumnsRenamed(
        {"below": "defeats", "above": "wins", "group_size": "room_size"}
    )


def as_pair_side(seats: DataFrame, side: str, *extra_cols: str) -> DataFrame:
    """Alias seats as one side of a self-join: `room_id`, `player_<side>` and `<column>_<side>` per extra column."""
    aliased_cols = (
        col(col_name).alias(f"{col_name}_{side}") for col_name in extra_cols
    )
    return seats.select(
        "room_id", col("player_id").alias(f"player_{side}"), *aliased_cols
    )
