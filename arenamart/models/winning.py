"""Model of the probability, at entry time, that a player wins their room."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, lit, log, try_divide, when

from arenamart.functions.events import CLOSE, JOIN, WINNING_POSITION, is_kind, on
from arenamart.functions.values import flag, known, coalesce_zero, total
from arenamart.models.classifier import fit_probability
from arenamart.operators.joins import null_safe_join, semi_join
from arenamart.opponents.seats import SEAT_KEYS
from arenamart.scratch import materialize

# Length of the training window ending at the cutoff. Its skill features come from entries before the window.
TRAINING_DAYS = 7

# Pseudo-count of average games added to each player's record, to shrink estimates based on few results.
_PRIOR_GAMES = 4
_FEATURES = ("is_alone", "rivals", "skill", "rival_strength")


def win_probability(
    events: DataFrame, cutoff: date, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Return the win `probability` and actual outcome (`won`) for each completed entry after `cutoff`.

    Predictions depend only on events dated up to `cutoff` and on who joined the room. The classifier is trained
    on entries from the last `training_days` up to `cutoff`, with skill features computed from all earlier entries.
    """
    participants = materialize(_build_participants(events, cutoff), "seats")
    history = participants.filter(col("join_date") <= cutoff).withColumn(
        "place", col("place_by_cutoff")
    )
    feature_cutoff = cutoff - timedelta(days=training_days)
    skills = materialize(_estimate_skills(history, feature_cutoff), "skills")
    training_df = _build_entry_features(
        history, skills.withColumn("skill", col("earlier_skill")), feature_cutoff
    )
    probability = fit_probability(training_df, _FEATURES, "won").alias("probability")
    return _build_entry_features(participants, skills, cutoff).select(
        "player_id", "room_id", probability, "won"
    )


def _build_participants(events: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per player and joined room, with the final place and the place known as of `cutoff`."""
    place = on(CLOSE, "position")
    return (
        events.filter(is_kind(JOIN, CLOSE) & known(*SEAT_KEYS))
        .groupBy(*SEAT_KEYS)
        .agg(
            F.max(is_kind(JOIN)).alias("joined"),
            F.min(on(JOIN, "date_utc")).alias("join_date"),
            F.max(place).alias("place"),
            F.max(when(col("date_utc") <= cutoff, place)).alias("place_by_cutoff"),
        )
        .filter("joined")
    )


def _estimate_skills(participants: DataFrame, feature_cutoff: date) -> DataFrame:
    """Estimate each player's log-odds of finishing ahead of an opponent, overall and up to `feature_cutoff`."""
    results = participants.filter(known("place"))
    last_places = (
        results.groupBy("room_id")
        .agg(F.max("place").alias("last_place"))
        .filter("last_place > 0")
    )
    share_beaten = 1 - greatest("place", lit(0)) / col("last_place")
    earlier_share = when(col("join_date") <= feature_cutoff, share_beaten)

    def log_odds(share: Column) -> Column:
        return log(
            (total(share) + _PRIOR_GAMES / 2) / (total(1 - share) + _PRIOR_GAMES / 2)
        )

    by_player = null_safe_join(results, last_places, ["room_id"]).groupBy("player_id")
    return by_player.agg(
        log_odds(share_beaten).alias("skill"),
        log_odds(earlier_share).alias("earlier_skill"),
    )


def _build_entry_features(
    participants: DataFrame, skills: DataFrame, cutoff: date
) -> DataFrame:
    """Build features and labels for completed entries after `cutoff`. New players default to average skill."""
    is_eligible = known("place") & (col("join_date") > cutoff)
    room_participants = semi_join(
        participants,
        participants.filter(is_eligible).select("room_id").distinct(),
        ["room_id"],
    )
    with_skill = null_safe_join(
        room_participants, skills, ["player_id"], "left"
    ).withColumn("skill", coalesce_zero("skill"))
    with_skill = materialize(with_skill, "rated-seats")
    room_stats = with_skill.groupBy("room_id").agg(
        count("*").alias("players"), F.sum(exp("skill")).alias("strength")
    )
    opponent_count = col("players") - 1
    return null_safe_join(
        with_skill.filter(is_eligible), room_stats, ["room_id"]
    ).withColumns(
        {
            "won": flag(col("place") == WINNING_POSITION),
            "is_alone": flag(opponent_count == 0),
            "rivals": log(greatest(opponent_count, lit(1))),
            "rival_strength": coalesce_zero(
                log(try_divide(col("strength") - exp("skill"), opponent_count))
            ),
        }
    )
