"""Streaming jobs that incrementally update the fact tables."""

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from arenamart.facts import daily_player, games
from arenamart.facts.room_ledger import RoomLedger
from arenamart.facts.rooms import (
    FCT_ROOMS,
    ROOM_KEY,
    RoomPartialAggregates,
    fct_rooms,
    select_room_events,
)
from arenamart.facts.streaks import extract_match_results
from arenamart.functions.events import GAME_STAGES, is_kind
from arenamart.operators.lookup import (
    KeySet,
    filter_definite_misses,
    filter_possible_matches,
)
from arenamart.plans.warehouse import Warehouse
from arenamart.session import run_concurrently
from arenamart.sources import files
from arenamart.sources.tables import (
    BatchLog,
    DayTable,
    KeyedTable,
    collect_distinct_days,
)
from arenamart.streaming.job import LiveTableJob, StreamJob

# Batch ID for the historical events loaded before a stream's first start.
_SEED_BATCH = -1


class WarehouseStream(StreamJob):
    """Base class for jobs that overwrite rows in the warehouse's `tables` from the events they have processed.

    This would destroy rows derived from events the job has not seen, so it refuses to start on tables built
    elsewhere unless it has been seeded with the historical event log.
    """

    tables: Sequence[DayTable | KeyedTable]

    def seed(self, history: DataFrame) -> None:
        """Backfill the events from before the first start. The stream must not redeliver them.

        Only the first successful call has an effect, so it is safe to call again after a restart.
        """
        if not self._has_begun():
            self.apply(self.prepare(history), _SEED_BATCH)
            files.touch_file(self.spark, f"{self.folder}/_SEEDED")

    def check_start(self) -> None:
        existing_tables = [table.spec.name for table in self.tables if table.exists()]
        if existing_tables and not self._has_begun():
            raise RuntimeError(
                f"{existing_tables[0]} was not built by this stream. Seed the stream with the event log first."
            )

    def _has_begun(self) -> bool:
        return bool(
            {"_SEEDED", "progress"} & set(files.children(self.spark, self.folder))
        )


class DayFactStream(WarehouseStream):
    """Logs partial aggregates for each micro-batch, then merges them for the keys the batch affects.

    `unit` lists the key columns of a group within a day whose fact rows depend only on that group's events.
    Events are never reread, and unaffected day partitions are neither read nor written.
    """

    unit: Sequence[str]

    def __init__(self, table: DayTable, folder: str):
        super().__init__(table.spark, folder)
        self.table, self.tables = table, [table]

    @abstractmethod
    def parts(self, events: DataFrame) -> dict[str, DataFrame]:
        """Return the intermediate results to persist for `events`, keyed by name."""

    @abstractmethod
    def model(self, **parts: DataFrame) -> DataFrame:
        """Build the fact rows from the intermediate results of any number of batches."""

    def log(self, batch: DataFrame, batch_id: int) -> dict[str, BatchLog]:
        """Append the batch's intermediate results to their logs and return the logs."""
        parts = self.parts(batch)
        logs = {
            name: BatchLog(
                self.spark, parts[name].schema.toDDL(), f"{self.folder}/{name}"
            )
            for name in parts
        }
        files.touch_file(self.spark, self._attempt_marker(batch_id))
        run_concurrently(
            self.spark,
            *(
                partial(logs[name].add, batch_id, parts[name], rebalance=False)
                for name in parts
            ),
        )
        return logs

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_retry = files.exists(self.spark, self._attempt_marker(batch_id))
        logs, affected_keys = run_concurrently(
            self.spark,
            lambda: self.log(batch, batch_id),
            lambda: KeySet.of(batch, self.unit),
        )
        if not self.table.exists():
            self.table.replace(
                self.model(**{name: log.read() for name, log in logs.items()})
            )
            return
        days = collect_distinct_days(affected_keys.rows)
        if is_retry:
            # The interrupted attempt may have partially overwritten these partitions, so rebuild them in full.
            self.table.overwrite_days(
                self.model(**{name: log.read(days) for name, log in logs.items()})
            )
        else:
            # A false positive only recomputes an unaffected key to the same rows, so no exact join is needed.
            parts = {
                name: filter_possible_matches(
                    log.read(days), affected_keys.rows, self.unit
                )
                for name, log in logs.items()
            }
            unchanged_rows = filter_definite_misses(
                self.table.read(days), affected_keys.rows, self.unit
            )
            self.table.overwrite_days(unchanged_rows.union(self.model(**parts)))

    def read(self) -> DataFrame:
        return self.table.read()

    def _attempt_marker(self, batch_id: int) -> str:
        return f"{self.folder}/attempts/{batch_id}"


class DailyPlayerStream(DayFactStream):
    """Incrementally updates `fct_daily_player`. A late event corrects its own day, including balances and streaks."""

    unit = daily_player.PLAYER_DAY_KEY

    def parts(self, events: DataFrame) -> dict[str, DataFrame]:
        return {
            "totals": daily_player.compute_partial_aggregates(events),
            "results": extract_match_results(events),
        }

    def model(self, totals: DataFrame, results: DataFrame) -> DataFrame:
        return daily_player.merge_partial_aggregates(totals, results)


class GamesStream(DayFactStream):
    """Incrementally updates `fct_games`. A late join event also corrects the occupancy of the room's other entries."""

    unit = games.ROOM_DAY_KEY

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(is_kind(*GAME_STAGES))

    def parts(self, events: DataFrame) -> dict[str, DataFrame]:
        return {"totals": games.partial_totals(events)}

    def model(self, totals: DataFrame) -> DataFrame:
        return games.from_partial_totals(totals)


class RoomsStream(LiveTableJob):
    """Maintains a standalone `fct_rooms`. Aggregates are streaming state, so a batch's cost scales with its changes."""

    spec = FCT_ROOMS

    def prepare(self, events: DataFrame) -> DataFrame:
        return fct_rooms(events)


class WarehouseRoomsStream(WarehouseStream):
    """Incrementally updates the warehouse's `fct_rooms`, looking up each room's previous aggregates in a ledger."""

    def __init__(self, table: KeyedTable, folder: str):
        super().__init__(table.spark, folder)
        self.table, self.tables = table, [table]
        self.ledger = RoomLedger(table.spark, f"{folder}/ledger")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_aggs = RoomPartialAggregates.of(batch)
        previous_aggs = self.ledger.parts(
            KeySet.of(select_room_events(batch), ROOM_KEY), batch_id - 1
        )
        rooms = previous_aggs.plus(batch_aggs).rooms()
        run_concurrently(
            self.spark,
            lambda: self.table.merge(rooms),
            lambda: self.ledger.add(batch_id, batch_aggs),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class HourlyFactsStream(WarehouseStream):
    """Streaming replacement for the hourly schedule. A batch commits only after both games and rooms are updated."""

    def __init__(self, warehouse: Warehouse, folder: str):
        super().__init__(warehouse.games.spark, folder)
        self.warehouse = warehouse
        self.tables = [warehouse.games, warehouse.rooms]
        self.jobs = GamesStream(warehouse.games, folder), WarehouseRoomsStream(
            warehouse.rooms, folder
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(is_kind(*GAME_STAGES))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark, *(partial(job.apply, batch, batch_id) for job in self.jobs)
        )

    def read(self) -> DataFrame:
        """Return the warehouse's control totals."""
        return self.warehouse.control_totals()
