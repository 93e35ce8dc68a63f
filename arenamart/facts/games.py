"""The game-entry fact table, which tracks each entry from join event to reward claim."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from arenamart.functions.events import (
    CLAIM,
    CLOSE,
    FINISH,
    GAME_STAGES,
    JOIN,
    is_kind,
    on,
)
from arenamart.functions.values import flag, known, coalesce_zero, presence_flag
from arenamart.operators.grain import Combiners, collapse_to_grain, fill_nulls_with_zero
from arenamart.operators.joins import join_metrics, null_safe_join, semi_join
from arenamart.sources.tables import TableSpec

GAME_ENTRY_KEY = ("date_utc", "player_id", "tournament_id", "room_id")
OCCUPANCY_COLUMN = "actual_players_in_room"

FCT_GAMES = TableSpec(
    name="fct_games",
    schema="""
        date_utc date, player_id string, joined_time timestamp, submit_time timestamp,
        room_close_time timestamp, play_duration bigint, balance_before bigint, balance_after_claim bigint,
        tournament_id string, room_id string, entry_fee bigint, players_capacity bigint,
        actual_players_in_room bigint, score bigint, position bigint, reward bigint,
        did_claim_reward bigint, claim_time timestamp
    """,
    keys=GAME_ENTRY_KEY,
    cluster_by=("player_id", "room_id"),
)

# An entry's row depends only on events from the same room and day.
ROOM_DAY_KEY = ("room_id", "date_utc")

# Join key for matching finish, close and claim events to entries, regardless of their tournament_id.
_SEAT_KEY = (*ROOM_DAY_KEY, "player_id")

# Room-days with more rows than this are salted across several tasks. The value does not affect results.
SKEW_THRESHOLD_ROWS = 20_000

# Helper columns for skewed rooms: precomputed occupancy and the salt (player_id). Both are null for other rooms.
_CROWD, _SPREAD = "_crowd", "_spread"

# Aggregate functions that deduplicate retried join events, keeping the minimum of each entry attribute.
_ENTRY_COMBINERS = {
    **dict.fromkeys(
        ("joined_time", "balance_before", "entry_fee", "players_capacity"), F.min
    ),
    "balance_after_fee": F.max,
}


def fct_games(events: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS) -> DataFrame:
    """Build one row per day, player, tournament and room with a join event. Only same-day stages are matched."""
    # Only join events need the balance, so null it on the others to reduce shuffle size.
    stage_events = events.filter(is_kind(*GAME_STAGES)).withColumn(
        "balance_before", on(JOIN, "balance_before")
    )
    return _aggregate_games(
        _with_measure_columns(
            _repartition_by_room(stage_events, is_kind(JOIN), crowded_rows)
        )
    )


def partial_totals(events: DataFrame) -> DataFrame:
    """Compute partial aggregates per entry key, with or without a join event, that can be merged across batches."""
    return collapse_to_grain(
        _with_measure_columns(events.filter(is_kind(*GAME_STAGES))),
        GAME_ENTRY_KEY,
        _get_measure_combiners(),
    )


def from_partial_totals(
    partials: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Build `fct_games` from the output of `partial_totals`."""
    return _aggregate_games(
        _repartition_by_room(partials, col("has_join"), crowded_rows)
    )


def build_game_entries(events: DataFrame) -> DataFrame:
    """Deduplicate join events to one row per entry, keeping the earliest time and lowest balance, fee and capacity."""
    return collapse_to_grain(
        events.filter(is_kind(JOIN)).withColumns(_entry_measure_columns()),
        GAME_ENTRY_KEY,
        _ENTRY_COMBINERS,
    )


def build_game_lifecycles(events: DataFrame) -> DataFrame:
    """Return all `fct_games` columns except occupancy.

    Finish, close and claim events are aggregated per room, day and player before joining, so retries cause no fan-out.
    """
    stage_events = events.filter(is_kind(FINISH, CLOSE, CLAIM)).withColumns(
        _stage_measure_columns()
    )
    stage_aggregates = collapse_to_grain(
        stage_events, _SEAT_KEY, dict.fromkeys(_stage_measure_columns(), F.max)
    )
    games = _with_outcome(
        join_metrics(build_game_entries(events), _SEAT_KEY, stage_aggregates)
    )
    return games.select(
        *(name for name in FCT_GAMES.columns if name != OCCUPANCY_COLUMN)
    )


def compute_room_occupancy(
    events: DataFrame, output_column: str = OCCUPANCY_COLUMN
) -> DataFrame:
    """Count the distinct players who joined each room on each day."""
    join_events = events.filter(is_kind(JOIN) & known(*_SEAT_KEY))
    return join_events.groupBy(*ROOM_DAY_KEY).agg(
        count_distinct("player_id").alias(output_column)
    )


def with_occupancy(
    games: DataFrame, events: DataFrame, output_column: str = OCCUPANCY_COLUMN
) -> DataFrame:
    """Add the occupancy of each entry's room and day, computed from `events` and defaulting to 0."""
    return fill_nulls_with_zero(
        null_safe_join(
            games, compute_room_occupancy(events, output_column), ROOM_DAY_KEY, "left"
        ),
        [output_column],
    )


def _repartition_by_room(
    df: DataFrame, is_join: Column, crowded_rows: int
) -> DataFrame:
    """Repartition by room and day, the only shuffle these rows need.

    Skewed rooms and rows with a null `room_id` are salted by player, so their occupancy is precomputed.
    The broadcast tables hold at most one row per `crowded_rows` input rows, plus one per day.
    """
    skewed_keys = (
        df.groupBy(*ROOM_DAY_KEY)
        .count()
        .filter((col("count") > crowded_rows) | col("room_id").isNull())
    )
    player_count = count_distinct(
        when(is_join & known(*_SEAT_KEY), col("player_id"))
    ).alias(_CROWD)
    skewed_occupancy = (
        semi_join(df, broadcast(skewed_keys), ROOM_DAY_KEY)
        .groupBy(*ROOM_DAY_KEY)
        .agg(player_count)
    )
    df = null_safe_join(df, broadcast(skewed_occupancy), ROOM_DAY_KEY, "left")
    return df.withColumn(_SPREAD, when(known(_CROWD), col("player_id"))).repartition(
        *ROOM_DAY_KEY, _SPREAD
    )


def _aggregate_games(partials: DataFrame) -> DataFrame:
    """Build `fct_games` from rows partitioned by `_repartition_by_room`. Stages with a null join key are not matched."""
    entries = collapse_to_grain(
        partials, [*GAME_ENTRY_KEY, _SPREAD], _get_measure_combiners() | {_CROWD: F.max}
    )
    player_window = Window.partitionBy(*ROOM_DAY_KEY, _SPREAD, "player_id").orderBy(
        desc("has_join")
    )
    unbounded_window = player_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stage_columns = {
        name: F.max(when(known(*_SEAT_KEY), col(name))).over(unbounded_window)
        for name in _stage_measure_columns()
    }
    games = entries.withColumns(
        stage_columns | {"entry_no": row_number().over(player_window)}
    ).filter("has_join")
    player_count = F.sum(flag(known(*_SEAT_KEY) & (col("entry_no") == 1))).over(
        Window.partitionBy(*ROOM_DAY_KEY, _SPREAD)
    )
    return FCT_GAMES.conform(
        _with_outcome(
            games.withColumn(OCCUPANCY_COLUMN, coalesce(_CROWD, player_count))
        )
    )


def _with_measure_columns(stage_events: DataFrame) -> DataFrame:
    entry_columns = {
        name: on(JOIN, expr) for name, expr in _entry_measure_columns().items()
    } | {"has_join": is_kind(JOIN)}
    return stage_events.withColumns(entry_columns | _stage_measure_columns())


def _get_measure_combiners() -> Combiners:
    return _ENTRY_COMBINERS | dict.fromkeys(
        ("has_join", *_stage_measure_columns()), F.max
    )


def _with_outcome(games: DataFrame) -> DataFrame:
    return games.withColumns(
        {
            "score": _best_score(),
            "play_duration": coalesce_zero("play_duration"),
            "balance_after_claim": col("balance_after_fee") + col("coins_claimed"),
            "did_claim_reward": presence_flag("claim_time"),
        }
    )


@cache
def _entry_measure_columns() -> dict[str, Column]:
    """Return the measure expressions for join events."""
    entry_attributes = {
        name: col(name) for name in ("balance_before", "entry_fee", "players_capacity")
    }
    balance_after_fee = col("balance_before") - col("entry_fee")
    return entry_attributes | {
        "joined_time": col("timestamp_utc"),
        "balance_after_fee": balance_after_fee,
    }


@cache
def _stage_measure_columns() -> dict[str, Column]:
    """Return the measure expressions for finish, close and claim events. Each is aggregated with max."""
    return {
        "submit_time": on(FINISH, "timestamp_utc"),
        "room_close_time": on(CLOSE, "timestamp_utc"),
        "claim_time": on(CLAIM, "timestamp_utc"),
        "play_duration": on(FINISH, coalesce_zero("play_duration")),
        "finish_score": on(FINISH, "score"),
        "finish_gap": on(FINISH, col("score").isNull()),
        "close_score": on(CLOSE, "score"),
        "close_gap": on(CLOSE, col("score").isNull()),
        "claim_score": on(CLAIM, "score"),
        "position": on(CLOSE, "position"),
        "reward": on(CLOSE, "reward"),
        "coins_claimed": when(
            is_kind(CLAIM) & known("timestamp_utc"), coalesce_zero("coins_claimed")
        ),
    }


def _best_score() -> Column:
    """Return the highest finish score, also considering close and then claim scores if earlier stages have gaps.

    A stage has a gap if it is missing or any of its events has a null score.
    """
    best_score = col("claim_score")
    for stage in ("close", "finish"):
        best_score = greatest(
            f"{stage}_score", when(coalesce(f"{stage}_gap", lit(True)), best_score)
        )
    return best_score
