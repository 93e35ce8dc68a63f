"""The player-day fact table: balances, matches, scores, streaks, coin flow and revenue."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, when

from arenamart.facts.streaks import (
    longest_streak,
    extract_match_results,
    compute_streak_lengths,
)
from arenamart.functions.events import (
    CLAIM,
    CLOSE,
    FINISH,
    JOIN,
    PURCHASE,
    is_kind,
    is_win,
    on,
)
from arenamart.functions.times import pack_time_value, unpack_value
from arenamart.functions.values import flag, known, presence_flag, safe_divide
from arenamart.operators.grain import Combiners, collapse_to_grain, fill_nulls_with_zero
from arenamart.operators.joins import join_metrics
from arenamart.sources.tables import TableSpec

PLAYER_DAY_KEY = ("player_id", "date_utc")

FCT_DAILY_PLAYER = TableSpec(
    name="fct_daily_player",
    schema="""
        player_id string, date_utc date, balance_day_start bigint, balance_day_end bigint,
        matches_played bigint, total_matches_duration bigint, matches_won_reward bigint,
        matches_claimed bigint, coins_sink_tournaments bigint, coins_source_tournaments bigint,
        max_score bigint, avg_score double, max_position bigint, avg_position double,
        max_reward_won_streak bigint, max_losing_streak bigint, revenue decimal(28,2),
        coins_source_purchases bigint
    """,
    keys=PLAYER_DAY_KEY,
    cluster_by=("player_id",),
)

# Distinct room counts, computed in two steps: set a flag per room, then sum the flags.
_ROOM_COUNT_COLUMNS = ("matches_played", "matches_won_reward", "matches_claimed")

# Aggregate functions for measures that are not summed. `max_position` is the best position, so it uses min.
_MIN_MAX_AGGREGATORS = {
    "first_balance": F.min,
    "last_balance": F.max,
    "max_score": F.max,
    "max_position": F.min,
}


def fct_daily_player(events: DataFrame) -> DataFrame:
    """Build one row per player and day with at least one event of any type."""
    return FCT_DAILY_PLAYER.conform(build_player_days(events))


def compute_partial_aggregates(events: DataFrame) -> DataFrame:
    """Compute partial player-day aggregates that can be merged across batches.

    Only the room count flags are kept at room grain. All other measures go to the player-day's row with a null
    `room_id`, so they are pre-aggregated before the first shuffle.
    """
    df = _select_event_measures(events)
    room_id = col("room_id")
    null_room_id = lit(None).cast("string")
    room_keys = when(
        greatest(*_ROOM_COUNT_COLUMNS) > 0, array(null_room_id, room_id)
    ).otherwise(array(null_room_id))
    day_measures = {
        name: when(room_id.isNull(), col(name)) for name in _event_measure_columns()
    }
    room_flags = {
        name: when(room_id.isNull(), 0).otherwise(col(name))
        for name in _ROOM_COUNT_COLUMNS
    }
    return _aggregate_by_room(
        df.withColumn("room_id", explode(room_keys)).withColumns(
            day_measures | room_flags
        )
    )


def merge_partial_aggregates(
    partials: DataFrame, match_results: DataFrame
) -> DataFrame:
    """Build `fct_daily_player` from the output of `compute_partial_aggregates` and `extract_match_results`."""
    return FCT_DAILY_PLAYER.conform(
        _with_streaks(_aggregate_by_day(_aggregate_by_room(partials)), match_results)
    )


def build_player_days(events: DataFrame) -> DataFrame:
    """Return the `fct_daily_player` columns plus each player-day's `event_count`."""
    return _with_streaks(aggregate_player_days(events), extract_match_results(events))


def aggregate_player_days(
    events: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate `measures` per player-day, defaulting to all except streaks. Measures with no input are null.

    Each step aggregates map-side before shuffling, so hot player keys do not cause skew.
    """
    needs_room_counts = measures is None or set(measures) & set(_ROOM_COUNT_COLUMNS)
    totals = _aggregate_by_day(
        compute_partial_aggregates(events)
        if needs_room_counts
        else _select_event_measures(events)
    )
    return totals if measures is None else totals.select(*PLAYER_DAY_KEY, *measures)


def daily_max_streaks(events: DataFrame) -> DataFrame:
    """Return the longest winning and losing streaks for each player-day with a match result."""
    return _compute_max_streaks(extract_match_results(events))


def _with_streaks(totals: DataFrame, match_results: DataFrame) -> DataFrame:
    """Join the longest streaks onto the daily totals and fill null measures, except balances, with zero.

    Events with a null player or date cannot be attributed. They still produce a row so that data quality checks
    catch them, but only its opening balance is retained.
    """
    player_days = join_metrics(
        totals, PLAYER_DAY_KEY, _compute_max_streaks(match_results)
    )
    attributed_columns = [
        name
        for name in FCT_DAILY_PLAYER.columns
        if name not in (*PLAYER_DAY_KEY, "balance_day_start")
    ]
    has_keys = known(*PLAYER_DAY_KEY)
    player_days = player_days.withColumns(
        {name: when(has_keys, col(name)) for name in attributed_columns}
    )
    return fill_nulls_with_zero(
        player_days, [name for name in attributed_columns if name != "balance_day_end"]
    )


def _compute_max_streaks(match_results: DataFrame) -> DataFrame:
    return (
        compute_streak_lengths(match_results, PLAYER_DAY_KEY)
        .groupBy(*PLAYER_DAY_KEY)
        .agg(
            longest_streak(of_wins=True).alias("max_reward_won_streak"),
            longest_streak(of_wins=False).alias("max_losing_streak"),
        )
    )


def _select_event_measures(events: DataFrame) -> DataFrame:
    return events.select(
        *PLAYER_DAY_KEY,
        "room_id",
        *(expr.alias(name) for name, expr in _event_measure_columns().items())
    )


def _get_combiners(df: DataFrame) -> Combiners:
    return {
        name: _MIN_MAX_AGGREGATORS.get(name, F.sum)
        for name in df.columns
        if name not in (*PLAYER_DAY_KEY, "room_id")
    }


def _aggregate_by_room(df: DataFrame) -> DataFrame:
    return collapse_to_grain(
        df,
        [*PLAYER_DAY_KEY, "room_id"],
        _get_combiners(df) | dict.fromkeys(_ROOM_COUNT_COLUMNS, F.max),
    )


def _aggregate_by_day(df: DataFrame) -> DataFrame:
    return collapse_to_grain(df, PLAYER_DAY_KEY, _get_combiners(df)).withColumns(
        {
            "balance_day_start": unpack_value("first_balance"),
            "balance_day_end": unpack_value("last_balance"),
            "avg_score": safe_divide("score_sum", "score_count"),
            "avg_position": safe_divide("position_sum", "position_count"),
        }
    )


@cache
def _event_measure_columns() -> dict[str, Column]:
    """Return the per-event input expression for each player-day measure."""
    is_match = is_kind(FINISH, CLOSE)
    has_room_id = known("room_id")
    balance = pack_time_value("timestamp_utc", "balance_before")
    score = when(is_match, col("score"))
    position = when(is_match, col("position"))
    return {
        "event_count": lit(1),
        "first_balance": balance,
        "last_balance": balance,
        "matches_played": flag(is_match & has_room_id),
        "matches_won_reward": flag(is_match & has_room_id) * is_win(),
        "matches_claimed": flag(is_kind(CLAIM) & has_room_id),
        "total_matches_duration": when(is_match, col("play_duration")),
        "max_score": score,
        "score_sum": score.cast("double"),
        "score_count": presence_flag(score),
        "max_position": position,
        "position_sum": position.cast("double"),
        "position_count": presence_flag(position),
        "coins_sink_tournaments": on(JOIN, "coins_spent"),
        "coins_source_tournaments": on(CLAIM, "coins_claimed"),
        "coins_source_purchases": on(PURCHASE, "coins_claimed"),
        "revenue": on(PURCHASE, "price_usd"),
    }
