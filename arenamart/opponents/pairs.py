"""Analyses of players who repeatedly share rooms: rivalries, win trading and collusion rings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack

from arenamart.functions.events import JOIN, is_kind
from arenamart.functions.values import known
from arenamart.operators.components import connected_components
from arenamart.operators.joins import null_safe_join
from arenamart.opponents.meetings import head_to_head_records
from arenamart.opponents.seats import (
    MAX_REGULAR_ROOM_SIZE,
    PAIR_KEYS,
    SEAT_KEYS,
    final_places,
)
from arenamart.scratch import materialize

MIN_RIVAL_MEETINGS = 2

# Linked accounts share at least MIN_LINK_ROOMS rooms and at least 1 / LINK_SHARE_DENOMINATOR of each account's rooms.
MIN_LINK_ROOMS = 3
LINK_SHARE_DENOMINATOR = 5


def head_to_head(
    events: DataFrame, ordinary_size: int = MAX_REGULAR_ROOM_SIZE
) -> DataFrame:
    """Return the head-to-head record of each pair of players who both have a final place in two or more shared rooms."""
    records = head_to_head_records(
        final_places(events), "place", MIN_RIVAL_MEETINGS, ordinary_size
    )
    draws = col("meetings") - col("a_ahead") - col("b_ahead")
    return records.select(
        *PAIR_KEYS, "meetings", "a_ahead", "b_ahead", draws.alias("draws")
    )


def coplay_links(
    events: DataFrame, ordinary_size: int = MAX_REGULAR_ROOM_SIZE
) -> DataFrame:
    """Return account pairs that meet the co-play thresholds, with their representatives (`twin_a`, `twin_b`)."""
    seats = (
        events.filter(is_kind(JOIN) & known(*SEAT_KEYS)).select(*SEAT_KEYS).distinct()
    )
    eligible_players = (
        seats.groupBy("player_id")
        .agg(count("*").alias("joined"))
        .filter(col("joined") >= MIN_LINK_ROOMS)
    )
    records = head_to_head_records(
        null_safe_join(seats, eligible_players, ["player_id"]),
        "joined",
        MIN_LINK_ROOMS,
        ordinary_size,
    )
    return records.filter(
        col("meetings") * LINK_SHARE_DENOMINATOR >= col("highest")
    ).select(*PAIR_KEYS, "twin_a", "twin_b")


def coplay_rings(
    events: DataFrame, ordinary_size: int = MAX_REGULAR_ROOM_SIZE
) -> DataFrame:
    """Assign each linked account to a ring: its connected component in the `coplay_links` graph.

    A link to an account implies a link to its representative (`twin`), so edges are aggregated per representative.
    """
    endpoints = stack(lit(2), "player_a", "twin_b", "player_b", "twin_a").alias(
        "player_id", "twin"
    )
    edges = (
        coplay_links(events, ordinary_size)
        .select(endpoints)
        .groupBy("player_id", "twin")
        .count()
    )
    edges = materialize(edges, "coplay-links")
    members = connected_components(edges, "player_id", "twin").toDF(
        "player_id", "ring_id"
    )
    ring_sizes = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    link_counts = edges.groupBy("player_id").agg(F.sum("count").alias("links"))
    return null_safe_join(members, ring_sizes, ["ring_id"]).join(
        link_counts, "player_id"
    )
