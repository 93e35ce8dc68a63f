"""Audits for event log inconsistencies that the fact tables silently ignore."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, struct, when

from arenamart.facts.daily_player import PLAYER_DAY_KEY
from arenamart.facts.rooms import ROOM_KEY, ROOM_TERM_COLUMNS
from arenamart.functions.events import (
    CLAIM,
    CLOSE,
    FINISH,
    GAME_STAGES,
    JOIN,
    is_kind,
    on,
)
from arenamart.functions.values import known, coalesce_zero
from arenamart.operators.grain import fill_nulls_with_zero
from arenamart.operators.joins import join_metrics, null_safe_join
from arenamart.operators.ordered import OrderedGroups, previous_non_null
from arenamart.operators.ranks import exact_quantiles, with_rank_counts
from arenamart.scratch import materialize

# A score is an outlier if it is more than this many interquartile ranges above the upper quartile.
OUTLIER_IQR_MULTIPLIER = 3


def reconcile_facts(daily_player: DataFrame, games: DataFrame) -> DataFrame:
    """Return the player-days where the two fact tables differ on coins paid or rewards claimed."""
    daily_totals = daily_player.filter(known(*PLAYER_DAY_KEY)).select(
        *PLAYER_DAY_KEY,
        coalesce_zero("coins_sink_tournaments").alias("coins_paid"),
        col("matches_claimed").alias("day_claims"),
    )
    game_totals = games.groupBy(*PLAYER_DAY_KEY).agg(
        F.sum("entry_fee").alias("fees_listed"),
        F.sum("did_claim_reward").alias("game_claims"),
    )
    joined = fill_nulls_with_zero(
        join_metrics(daily_totals, PLAYER_DAY_KEY, game_totals),
        ["fees_listed", "game_claims"],
    )
    is_mismatch = (col("coins_paid") != col("fees_listed")) | (
        col("day_claims") != col("game_claims")
    )
    return joined.filter(is_mismatch).select(
        *PLAYER_DAY_KEY, "coins_paid", "fees_listed", "day_claims", "game_claims"
    )


def balance_ledger_breaks(events: DataFrame) -> DataFrame:
    """Return players with a balance inconsistent with their previous event, a sign of lost events or tampering."""
    return ledger_checks(events).filter(col("break_count") > 0)


def ledger_checks(events: DataFrame) -> DataFrame:
    """Compare each balance with the previous event and summarize the checks and discrepancies per player."""
    balance_change = coalesce_zero("coins_claimed") - coalesce_zero("coins_spent")
    ledger = (
        events.filter(known("player_id", "timestamp_utc", "balance_before"))
        .select(
            "player_id",
            "timestamp_utc",
            "balance_before",
            balance_change.alias("change"),
        )
        .distinct()
    )
    ordered = OrderedGroups.of(
        ledger, ["player_id"], ["timestamp_utc", "balance_before", "change"]
    )
    gap = col("balance_before") - col("expected")
    return (
        ordered.with_columns(
            expected=previous_non_null(col("balance_before") + col("change"))
        )
        .rows.groupBy("player_id")
        .agg(
            count("expected").alias("checked_count"),
            count_if(gap != 0).alias("break_count"),
            F.sum(gap).alias("net_gap"),
            F.max(F.abs(gap)).alias("largest_gap"),
            F.min(when(gap != 0, col("timestamp_utc"))).alias("first_break_time"),
        )
    )


def lifecycle_violations(events: DataFrame) -> DataFrame:
    """Return one row per player, room and violation: a missing stage, out-of-order stages or an overclaimed reward."""
    stage_counts = {stage: count_if(is_kind(stage)) for stage in GAME_STAGES}
    stage_times = {stage: F.min(on(stage, "timestamp_utc")) for stage in GAME_STAGES}
    violations = {
        "no_join": stage_counts[JOIN] == 0,
        "claim_without_close": (stage_counts[CLAIM] > 0) & (stage_counts[CLOSE] == 0),
        "finish_before_join": stage_times[FINISH] < stage_times[JOIN],
        "close_before_join": stage_times[CLOSE] < stage_times[JOIN],
        "claim_before_close": stage_times[CLAIM] < stage_times[CLOSE],
        "overclaimed": F.sum(on(CLAIM, "coins_claimed")) > F.max(on(CLOSE, "reward")),
    }
    return (
        events.filter(is_kind(*GAME_STAGES) & known("player_id", "room_id"))
        .groupBy("player_id", "room_id")
        .agg(
            array(
                *(when(condition, name) for name, condition in violations.items())
            ).alias("violations")
        )
        .select("player_id", "room_id", explode("violations").alias("violation"))
        .filter(known("violation"))
    )


def room_term_conflicts(events: DataFrame) -> DataFrame:
    """Return each version of the terms for rooms whose join events conflict on tournament, fee or capacity."""
    versions = (
        events.filter(is_kind(JOIN) & known(*ROOM_KEY, *ROOM_TERM_COLUMNS))
        .groupBy(*ROOM_KEY, *ROOM_TERM_COLUMNS)
        .agg(
            count("*").alias("join_count"),
            F.min("timestamp_utc").alias("first_join_time"),
        )
    )
    conflicting_rooms = (
        versions.groupBy(*ROOM_KEY)
        .agg(count("*").alias("version_count"))
        .filter("version_count > 1")
    )
    conflicts = null_safe_join(versions, conflicting_rooms, ROOM_KEY)
    return conflicts.select(
        *ROOM_KEY, *ROOM_TERM_COLUMNS, "version_count", "join_count", "first_join_time"
    )


def room_position_audit(events: DataFrame) -> DataFrame:
    """Return the final results whose position is inconsistent with the scores in the room.

    Only each player's latest close event in a room is used. Tied players may be ranked in any order.
    """
    close_events = events.filter(
        is_kind(CLOSE) & known("room_id", "player_id", "score", "position")
    )
    final_results = (
        close_events.groupBy("room_id", "player_id")
        .agg(F.max(struct("timestamp_utc", "position", "score")).alias("final"))
        .select("room_id", "player_id", "final.score", "final.position")
    )
    ranked = with_rank_counts(
        OrderedGroups.of(
            final_results, ROOM_KEY, ["score", "player_id"], like=close_events
        )
    )
    return ranked.select(
        *final_results.columns,
        col("above").alias("best_allowed"),
        (col("group_size") - col("below") - 1).alias("worst_allowed"),
    ).filter(~col("position").between(col("best_allowed"), col("worst_allowed")))


def score_outliers(events: DataFrame) -> DataFrame:
    """Return the games whose score exceeds their tournament's upper IQR fence, which may indicate cheating."""
    game_scores = (
        events.filter(
            is_kind(FINISH) & known("tournament_id", "room_id", "player_id", "score")
        )
        .groupBy("tournament_id", "room_id", "player_id")
        .agg(F.max("score").alias("score"))
    )
    game_scores = materialize(game_scores, "game-scores")
    quartiles = exact_quantiles(
        game_scores, ["tournament_id"], "score", lower_quartile=25, upper_quartile=75
    )
    upper_quartile = col("upper_quartile").cast("decimal(20,0)")
    upper_fence = upper_quartile + OUTLIER_IQR_MULTIPLIER * (
        upper_quartile - col("lower_quartile")
    )
    thresholds = materialize(quartiles.withColumn("fence", upper_fence), "score-limits")
    return (
        game_scores.join(thresholds, "tournament_id")
        .filter(col("score") > col("fence"))
        .drop("fence")
    )
