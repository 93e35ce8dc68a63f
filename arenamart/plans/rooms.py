"""Incremental maintenance of the room table, with cost proportional to new arrivals rather than the full log.

A reward can be claimed at any time, so a room's row depends on its full history. That history is stored as partial
aggregates in a ledger next to the table, appended by arrival time. A run reads only the events past its watermark.
A full build creates a new ledger, so run one after modifying events that have already arrived.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from arenamart.facts.room_ledger import RoomLedger
from arenamart.facts.rooms import ROOM_KEY, RoomPartialAggregates, select_room_events
from arenamart.functions.times import HOUR, epoch_micros
from arenamart.operators.joins import semi_join
from arenamart.operators.lookup import KeySet, filter_possible_matches
from arenamart.sources.tables import KeyedTable
from arenamart.sources.window import RefreshWindow

# Loaded rows may become visible this long after their arrival timestamp, so newer arrivals stay out of the ledger.
WATERMARK_DELAY = 3 * HOUR


def build_rooms(events: DataFrame, table: KeyedTable) -> None:
    """Fully rebuild the room table and its ledger."""
    version = table.next_version()
    ledger = _get_ledger(table, version)
    (latest_arrival,) = events.agg(F.max(unix_micros("arrived_at"))).first()
    _advance_ledger(ledger, events, latest_arrival)
    pending_aggregates = RoomPartialAggregates.of(
        _filter_arrived_after(events, ledger.position())
    )
    table.replace(ledger.parts().topped_up(pending_aggregates).rooms(), version)


def append_arrivals_to_ledger(events: DataFrame, table: KeyedTable) -> None:
    """Append the events that arrived between the previous and the new watermark to the table's ledger."""
    ledger = _get_ledger(table, table.last_build())
    (latest_arrival,) = (
        _filter_arrived_after(events, ledger.position())
        .agg(F.max(unix_micros("arrived_at")))
        .first()
    )
    _advance_ledger(ledger, events, latest_arrival)


def recompute_active_rooms(
    events: DataFrame,
    table: KeyedTable,
    window: RefreshWindow,
    clock: datetime | None = None,
) -> DataFrame:
    """Recompute the `fct_rooms` row of each room with an event in `window` from its full history.

    If `events` only contains events that had arrived by `clock`, pass `clock` to read the ledger as of that time.
    """
    ledger = _get_ledger(table, table.last_build())
    as_of_micros = clock and epoch_micros(clock)
    active_keys = KeySet.of(events.filter(window.has_event()), ROOM_KEY)
    # Defer the exact semi join until after aggregation, so it shuffles only one row per room.
    recent_events = filter_possible_matches(
        select_room_events(
            _filter_arrived_after(events, ledger.position(as_of_micros))
        ),
        active_keys.rows,
        ROOM_KEY,
    )
    return semi_join(
        ledger.parts(active_keys, as_of_micros)
        .plus(RoomPartialAggregates.of(recent_events))
        .rooms(),
        active_keys.rows,
        ROOM_KEY,
    )


def _get_ledger(table: KeyedTable, build_version: int) -> RoomLedger:
    return RoomLedger(table.spark, f"{table.notes_folder(build_version)}/ledger")


def _advance_ledger(
    ledger: RoomLedger, events: DataFrame, latest_arrival: int | None
) -> None:
    if latest_arrival is not None:
        watermark = latest_arrival - WATERMARK_DELAY
        finalized_events = _filter_arrived_after(events, ledger.position()).filter(
            col("arrived_at") <= timestamp_micros(lit(watermark))
        )
        ledger.add(watermark, RoomPartialAggregates.of(finalized_events))


def _filter_arrived_after(events: DataFrame, watermark_micros: int | None) -> DataFrame:
    """Return the events that arrived after the watermark or have no arrival time.

    Parquet statistics let Spark skip older row groups. Events with a null arrival time never enter the ledger.
    """
    if watermark_micros is None:
        return events
    return events.filter(
        (col("arrived_at") > timestamp_micros(lit(watermark_micros)))
        | col("arrived_at").isNull()
    )
