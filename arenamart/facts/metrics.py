"""Predefined queries for subsets of fact columns, for use when the full table is not needed.

They share their definitions with the fact tables, and Spark reads and computes only the selected columns.
Unlike in the fact tables, sums and averages with no input stay null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from arenamart.facts import as_written, daily_player, games, rooms, streaks
from arenamart.facts.daily_player import PLAYER_DAY_KEY, aggregate_player_days
from arenamart.facts.games import GAME_ENTRY_KEY
from arenamart.facts.rooms import ROOM_KEY, ROOM_TERM_COLUMNS
from arenamart.functions.events import CLAIM, CLOSE, FINISH, JOIN, PURCHASE, is_kind
from arenamart.functions.values import known
from arenamart.operators.grain import collapse_to_grain, fill_nulls_with_zero
from arenamart.operators.joins import join_metrics
from arenamart.sources.inputs import read_events


def opening_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance before the first event of each player-day."""
    return aggregate_player_days(read_events(spark, data_dir), ["balance_day_start"])


def closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance before the last event of each player-day."""
    return aggregate_player_days(read_events(spark, data_dir), ["balance_day_end"])


def daily_matches_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and total play duration for each player-day with a finish or close event."""
    return aggregate_player_days(
        _read_events_by_kind(spark, data_dir, FINISH, CLOSE),
        ["matches_played", "total_matches_duration"],
    )


def daily_matches_won(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches won for each player-day with a finish or close event."""
    return aggregate_player_days(
        _read_events_by_kind(spark, data_dir, FINISH, CLOSE), ["matches_won_reward"]
    )


def daily_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and average score and position for each player-day with a finish or close event."""
    measures = ["max_score", "avg_score", "max_position", "avg_position"]
    return aggregate_player_days(
        _read_events_by_kind(spark, data_dir, FINISH, CLOSE), measures
    )


def daily_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claimed match count and total coins claimed for each player-day with a claim event."""
    return aggregate_player_days(
        _read_events_by_kind(spark, data_dir, CLAIM),
        ["matches_claimed", "coins_source_tournaments"],
    )


def daily_entry_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins spent on entry fees for each player-day with a join event."""
    return aggregate_player_days(
        _read_events_by_kind(spark, data_dir, JOIN), ["coins_sink_tournaments"]
    )


def daily_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and coins purchased for each player-day with a purchase event."""
    return aggregate_player_days(
        _read_events_by_kind(spark, data_dir, PURCHASE),
        ["revenue", "coins_source_purchases"],
    )


def daily_coin_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join entry spend, claims and purchases onto every active player-day, leaving missing metrics null."""
    active_days = read_events(spark, data_dir).select(*PLAYER_DAY_KEY).distinct()
    metric_dfs = (
        metric(spark, data_dir)
        for metric in (daily_entry_spend, daily_claims, daily_purchases)
    )
    return join_metrics(active_days, PLAYER_DAY_KEY, *metric_dfs)


def daily_coin_flow_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `daily_coin_flow` with null metrics replaced by 0, so averages include every active player-day."""
    coin_flow = daily_coin_flow(spark, data_dir)
    return fill_nulls_with_zero(coin_flow, coin_flow.columns[len(PLAYER_DAY_KEY) :])


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every close event, labeled as a win or a loss."""
    return streaks.extract_match_results(read_events(spark, data_dir))


def streak_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct match results, flagging those that start a winning streak within their player-day."""
    return streaks.assign_streak_groups(
        match_results(spark, data_dir), PLAYER_DAY_KEY
    ).drop("streak_group")


def streak_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct match results with a running count of winning streaks per player-day."""
    return streaks.assign_streak_groups(
        match_results(spark, data_dir), PLAYER_DAY_KEY
    ).drop("streak_start")


def streak_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every winning and losing streak for each player-day."""
    return streaks.compute_streak_lengths(
        match_results(spark, data_dir), PLAYER_DAY_KEY
    )


def daily_max_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest winning and losing streaks for each player-day with a match result."""
    return daily_player.daily_max_streaks(read_events(spark, data_dir))


def game_entry_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's balance, fee and room capacity."""
    entries = games.build_game_entries(read_events(spark, data_dir))
    return entries.select(
        *GAME_ENTRY_KEY, "balance_before", "entry_fee", "players_capacity"
    )


def game_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry joined to its same-day finish, close and claim events."""
    return games.build_game_lifecycles(read_events(spark, data_dir))


def game_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's join, submit, room close and claim timestamps."""
    timestamp_columns = ("joined_time", "submit_time", "room_close_time", "claim_time")
    return game_lifecycles(spark, data_dir).select(*GAME_ENTRY_KEY, *timestamp_columns)


def game_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's play duration, final position and reward."""
    return game_lifecycles(spark, data_dir).select(
        *GAME_ENTRY_KEY, "play_duration", "position", "reward"
    )


def score_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's finish score, falling back to its close score and then its claim score."""
    return game_lifecycles(spark, data_dir).select(*GAME_ENTRY_KEY, "score")


def balance_after_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's balance after paying the fee and claiming the reward, or null if unclaimed."""
    return game_lifecycles(spark, data_dir).select(
        *GAME_ENTRY_KEY, "balance_after_claim"
    )


def claim_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each entry's reward was claimed on the same day."""
    return game_lifecycles(spark, data_dir).select(*GAME_ENTRY_KEY, "did_claim_reward")


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct players who joined each room on each day."""
    return games.compute_room_occupancy(read_events(spark, data_dir))


def room_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest join time per room, day, tournament, entry fee and capacity."""
    return rooms.compute_room_opens(read_events(spark, data_dir))


def room_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate `room_opens` to one row per room, keeping the max of each attribute and the earliest join time."""
    combiners = dict.fromkeys(ROOM_TERM_COLUMNS, F.max) | {"room_open_time": F.min}
    return collapse_to_grain(room_opens(spark, data_dir), ROOM_KEY, combiners)


def room_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close time for each room with a close event."""
    return _select_room_totals(spark, data_dir, CLOSE, "room_closing_time")


def room_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct player count and total coins spent for each room with a join event."""
    return _select_room_totals(
        spark, data_dir, JOIN, "actual_players", "total_coins_sink"
    )


def room_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total coins paid out for each room with a claim event."""
    return _select_room_totals(spark, data_dir, CLAIM, "total_coins_rewards")


def room_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average play duration for each room with a finish event."""
    return _select_room_totals(spark, data_dir, FINISH, "avg_play_duration")


def room_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing time and measures of every opened room, across all dates."""
    return rooms.compute_opened_room_totals(read_events(spark, data_dir)).select(
        *ROOM_KEY, "room_closing_time", *rooms.ROOM_MEASURE_COLUMNS
    )


def room_fullness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each room's player count reached its capacity."""
    return rooms.fct_rooms(read_events(spark, data_dir)).select(
        *ROOM_KEY, "actual_players", "is_full"
    )


def room_open_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes between each room's first join event and last close event."""
    time_columns = ("room_open_time", "room_closing_time", "room_open_duration")
    return rooms.fct_rooms(read_events(spark, data_dir)).select(
        *ROOM_KEY, *time_columns
    )


def legacy_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the legacy player-day and room tables by fan-out factor."""
    events = read_events(spark, data_dir)
    # Null keys never match in the legacy joins, so those rows are not inflated.
    day_multiplier = when(
        known(*daily_player.PLAYER_DAY_KEY), as_written.player_day_multiplier()
    ).otherwise(1)
    room_multiplier = when(known(*ROOM_KEY), col("multiplier")).otherwise(1)
    player_days_df = aggregate_player_days(events, ["event_count"]).select(
        lit(daily_player.FCT_DAILY_PLAYER.name).alias("table_name"),
        day_multiplier.cast("decimal(38,0)").alias("multiplier"),
    )
    rooms_df = as_written.compute_room_multipliers(events).select(
        lit(rooms.FCT_ROOMS.name), room_multiplier
    )
    return (
        player_days_df.union(rooms_df)
        .groupBy("table_name", "multiplier")
        .agg(count("*").alias("row_count"))
    )


def _read_events_by_kind(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return read_events(spark, data_dir).filter(is_kind(*kinds))


def _select_room_totals(
    spark: SparkSession, data_dir: str, kind: str, *measures: str
) -> DataFrame:
    return rooms.compute_room_totals(
        _read_events_by_kind(spark, data_dir, kind).filter(known(*ROOM_KEY))
    ).select(*ROOM_KEY, *measures)
