"""Elo ratings, updated daily from the final places in that day's rooms."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, collect_list, lit

from arenamart.functions.values import known, coalesce_zero
from arenamart.operators.joins import null_safe_join
from arenamart.opponents.seats import MAX_REGULAR_ROOM_SIZE, SEAT_KEYS, standings
from arenamart.scratch import scratch_path
from arenamart.sources.files import read_parquet
from arenamart.sources.sinks import write_table

INITIAL_RATING = 1500.0
K_FACTOR = 32
# A rating difference of this many points corresponds to 10:1 odds.
RATING_SCALE = 400

# Strengths within a band differ from the band centre's by less than 16%, so truncating the series in
# `_expected_points_large_rooms` at this many terms keeps the error below double precision.
_RATING_BAND_WIDTH = 50
_SERIES_TERMS = 20

_RESULT_SCHEMA = (
    "room_id string, player_id string, pairings bigint, outcome double, date_utc date"
)
_RATING_SCHEMA = "player_id string, date_utc date, pairings bigint, rating double"


def daily_skill_ratings(
    events: DataFrame, ordinary_size: int = MAX_REGULAR_ROOM_SIZE
) -> DataFrame:
    """Return each player's end-of-day `rating` for every day on which they had `pairings` with other players.

    Ratings depend on the previous day's, so days are processed sequentially, each as a distributed job.
    The update uses the mean of actual minus expected points, so it does not scale with the number of pairings.
    """
    spark = events.sparkSession
    scratch_dir = scratch_path(spark, "skill")
    write_table(
        _room_results(events), f"{scratch_dir}/results", partition_by=["date_utc"]
    )
    results = spark.read.schema(_RESULT_SCHEMA).parquet(f"{scratch_dir}/results")
    is_large_room = col("pairings") >= ordinary_size
    # Safe to collect: only one row per calendar day.
    daily_flags = results.groupBy("date_utc").agg(F.max(is_large_room)).collect()

    partition_paths = []
    for day, has_large_rooms in sorted(daily_flags):
        ratings = read_parquet(
            spark, "player_id string, rating double", partition_paths[-1:]
        )
        seats = results.filter(col("date_utc") == day).join(
            ratings, "player_id", "left"
        )
        seats = seats.fillna({"rating": INITIAL_RATING})
        scored_seats = _expected_points_regular_rooms(seats.filter(~is_large_room))
        if has_large_rooms:
            scored_seats = scored_seats.unionByName(
                _expected_points_large_rooms(seats.filter(is_large_room))
            )
        partition_paths.append(f"{scratch_dir}/ratings/date_utc={day}")
        _update_daily_ratings(ratings, scored_seats).write.parquet(partition_paths[-1])
    history = read_parquet(
        spark, _RATING_SCHEMA, partition_paths, basePath=f"{scratch_dir}/ratings"
    )
    return history.filter(known("pairings")).select(
        "player_id", "date_utc", "pairings", "rating"
    )


def _room_results(events: DataFrame) -> DataFrame:
    """Return each seat's opponent count and points scored, dated by the room's latest close date."""
    pairings = col("room_size") - 1
    draws = pairings - col("wins") - col("defeats")
    outcome = col("wins") + draws / 2
    return (
        standings(events.filter(known("date_utc")))
        .filter(pairings > 0)
        .select(
            *SEAT_KEYS,
            pairings.alias("pairings"),
            outcome.alias("outcome"),
            col("room_date").alias("date_utc"),
        )
    )


def _rating_to_strength(rating: Column) -> Column:
    """Convert a rating to a strength, such that a's expected points against b are `a / (a + b)`."""
    return F.pow(10.0, (rating - INITIAL_RATING) / RATING_SCALE)


def _expected_points_regular_rooms(seats: DataFrame) -> DataFrame:
    """Compute each seat's expected points from an array of the room's strengths, bounded by the regular room size.

    The array includes the player, so the 0.5 points expected against themselves are subtracted.
    """
    strength = col("strength")
    strengths_df = seats.withColumn("strength", _rating_to_strength(col("rating")))
    strengths_df = strengths_df.withColumn(
        "field", collect_list(strength).over(Window.partitionBy("room_id"))
    )
    expected = aggregate(
        "field",
        lit(-0.5),
        lambda acc, opponent_strength: acc + strength / (strength + opponent_strength),
    )
    return strengths_df.select(
        "player_id", "pairings", "outcome", expected.alias("expected")
    )


def _expected_points_large_rooms(seats: DataFrame) -> DataFrame:
    """Compute each seat's expected points from power sums per room and rating band, in time linear in room size.

    If E is the expected outcome against a band's centre, and an opponent's strength is (1 + u) times the
    centre's, the expected outcome against that opponent is E / (1 + (1 - E) u). Expanded as a geometric
    series in u, this can be summed over all players in the band using only the power sums of u.
    """
    band_centre = F.round(col("rating") / _RATING_BAND_WIDTH) * _RATING_BAND_WIDTH
    offset = _rating_to_strength(col("rating")) / _rating_to_strength(band_centre) - 1
    power_sum_cols = [f"power_sum_{power}" for power in range(_SERIES_TERMS)]
    bands = (
        seats.select("room_id", band_centre.alias("centre"), offset.alias("offset"))
        .groupBy("room_id", "centre")
        .agg(
            *(
                F.sum(F.pow("offset", power)).alias(name)
                for power, name in enumerate(power_sum_cols)
            )
        )
    )
    strength = _rating_to_strength(col("rating"))
    expected_vs_centre = col("against_centre")
    series = reduce(
        lambda acc, name: col(name) + (expected_vs_centre - 1) * acc,
        reversed(power_sum_cols),
        lit(0.0),
    )
    return (
        null_safe_join(seats, bands, ["room_id"])
        .withColumn(
            "against_centre", strength / (strength + _rating_to_strength(col("centre")))
        )
        .groupBy("room_id", "player_id", "pairings", "outcome")
        .agg((F.sum(expected_vs_centre * series) - 0.5).alias("expected"))
        .drop("room_id")
    )


def _update_daily_ratings(ratings: DataFrame, scored_seats: DataFrame) -> DataFrame:
    """Apply one day's results to all ratings. `pairings` is null for players who were inactive that day."""
    mean_residual = F.sum(col("outcome") - col("expected")) / F.sum("pairings")
    new_rating = coalesce(
        F.max("rating"), lit(INITIAL_RATING)
    ) + K_FACTOR * coalesce_zero(mean_residual)
    return (
        ratings.unionByName(scored_seats, allowMissingColumns=True)
        .groupBy("player_id")
        .agg(F.sum("pairings").alias("pairings"), new_rating.alias("rating"))
    )
