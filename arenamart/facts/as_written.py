"""Fact tables that reproduce the legacy warehouse's behavior, for reconciliation during a migration.

Each is the corrected table with a few columns overridden. Overcounts are applied as multipliers, which
avoids the join fan-out that originally caused them.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit
from pyspark.sql.types import DoubleType

from arenamart.facts.daily_player import (
    FCT_DAILY_PLAYER,
    PLAYER_DAY_KEY,
    build_player_days,
)
from arenamart.facts.games import FCT_GAMES, build_game_lifecycles, with_occupancy
from arenamart.facts.rooms import (
    FCT_ROOMS,
    ROOM_KEY,
    ROOM_MEASURE_COLUMNS,
    fct_rooms,
    compute_room_opens,
)
from arenamart.operators.joins import null_safe_join
from arenamart.sources.tables import TableSpec
from arenamart.sources.window import RefreshWindow

# Use decimals because the inflated sums overflow bigint for very active players.
FCT_DAILY_PLAYER_LEGACY = TableSpec(
    name="fct_daily_player_as_written",
    schema="""
        player_id string, date_utc date, balance_day_start bigint, balance_day_end bigint,
        matches_played decimal(38,0), total_matches_duration decimal(38,0), matches_won_reward decimal(38,0),
        matches_claimed decimal(38,0), coins_sink_tournaments decimal(38,0),
        coins_source_tournaments decimal(38,0), max_score bigint, avg_score double, max_position bigint,
        avg_position double, max_reward_won_streak bigint, max_losing_streak bigint, revenue decimal(38,2),
        coins_source_purchases decimal(38,0)
    """,
    keys=PLAYER_DAY_KEY,
    cluster_by=FCT_DAILY_PLAYER.cluster_by,
)
FCT_GAMES_LEGACY = replace(FCT_GAMES, name="fct_games_as_written")
FCT_ROOMS_LEGACY = replace(FCT_ROOMS, name="fct_rooms_as_written")

_INFLATED_DAILY_SUMS = (
    "matches_played",
    "total_matches_duration",
    "matches_won_reward",
    "matches_claimed",
    "coins_sink_tournaments",
    "coins_source_tournaments",
    "revenue",
    "coins_source_purchases",
)
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _LegacyVariant:
    """A corrected table and the column overrides that reproduce its legacy values."""

    spec: TableSpec
    rows: DataFrame
    overrides: dict[str, Column]

    def as_written(self) -> DataFrame:
        return self.rows.withColumns(self.overrides)

    def drift(self) -> DataFrame:
        measures = [name for name in self.spec.columns if name not in self.spec.keys]
        diff_counts = self.rows.agg(
            lit(self.spec.name).alias("table_name"),
            count("*").alias("rows_compared"),
            *(count_if(self._differs(name)).alias(name) for name in measures),
        )
        unpivoted = diff_counts.unpivot(
            ["table_name", "rows_compared"], measures, "column_name", "rows_differing"
        )
        return unpivoted.select(
            "table_name", "column_name", "rows_compared", "rows_differing"
        )

    def _differs(self, column_name: str) -> Column:
        if column_name not in self.overrides:
            return lit(False)
        corrected = col(column_name)
        legacy = self.overrides[column_name]
        is_equal = corrected.eqNullSafe(legacy)
        if self.rows.schema[column_name].dataType == DoubleType():
            tolerance = _FLOAT_TOLERANCE * greatest(F.abs(corrected), F.abs(legacy))
            is_equal |= coalesce(F.abs(corrected - legacy) <= tolerance, lit(False))
        return ~is_equal


def build_legacy_fct_daily_player(events: DataFrame) -> DataFrame:
    """Build `fct_daily_player` with its eight sums multiplied by the square of the player-day's event count."""
    return FCT_DAILY_PLAYER_LEGACY.conform(
        _build_daily_player_variant(events).as_written()
    )


def build_legacy_fct_games(events: DataFrame, window: RefreshWindow) -> DataFrame:
    """Build `fct_games` with occupancy counted only from join events in the time range of `window`."""
    return FCT_GAMES_LEGACY.conform(
        _build_games_variant(build_game_lifecycles(events), events, window).as_written()
    )


def build_legacy_fct_rooms(events: DataFrame) -> DataFrame:
    """Build `fct_rooms` with measures multiplied by the room's `compute_room_opens` row count.

    The open time is the latest among those rows.
    """
    return FCT_ROOMS_LEGACY.conform(_build_rooms_variant(events).as_written())


def compute_legacy_drift(events: DataFrame, window: RefreshWindow) -> DataFrame:
    """Count the rows where legacy and corrected values differ, for each non-key column of the three tables."""
    games = with_occupancy(build_game_lifecycles(events), events)
    return (
        _build_daily_player_variant(events)
        .drift()
        .union(_build_games_variant(games, events, window).drift())
        .union(_build_rooms_variant(events).drift())
    )


def player_day_multiplier() -> Column:
    """Return the legacy fan-out factor for a player-day: its event count squared."""
    event_count = col("event_count").cast("decimal(18,0)")
    return event_count * event_count


def compute_room_multipliers(events: DataFrame) -> DataFrame:
    """Return the legacy fan-out factor and latest open time for each room."""
    opens_by_room = compute_room_opens(events).groupBy(*ROOM_KEY)
    return opens_by_room.agg(
        count("*").alias("multiplier"), F.max("room_open_time").alias("last_open_time")
    )


def _build_daily_player_variant(events: DataFrame) -> _LegacyVariant:
    overrides = {
        name: col(name) * player_day_multiplier() for name in _INFLATED_DAILY_SUMS
    }
    return _LegacyVariant(FCT_DAILY_PLAYER, build_player_days(events), overrides)


def _build_games_variant(
    games: DataFrame, events: DataFrame, window: RefreshWindow
) -> _LegacyVariant:
    df = with_occupancy(games, events.filter(window.has_time()), "recent_players")
    return _LegacyVariant(
        FCT_GAMES, df, {"actual_players_in_room": col("recent_players")}
    )


def _build_rooms_variant(events: DataFrame) -> _LegacyVariant:
    overrides = {name: col(name) * col("multiplier") for name in ROOM_MEASURE_COLUMNS}
    df = null_safe_join(fct_rooms(events), compute_room_multipliers(events), ROOM_KEY)
    return _LegacyVariant(
        FCT_ROOMS, df, overrides | {"room_open_time": col("last_open_time")}
    )
