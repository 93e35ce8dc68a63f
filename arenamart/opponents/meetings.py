"""Head-to-head records for pairs of players who repeatedly share rooms.

Large rooms use prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", WWW 2007). If a pair shares
`times` rooms, the smallest cannot be among either player's `times - 1` largest, so those seats generate no candidate
pairs. The remaining seats are self-joined in tiles, with a map of all the player's large-room seats attached to each
row. A pair's record can therefore be computed from one row, then filtered or aggregated per player before any shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    map_keys,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from arenamart.operators.joins import null_safe_join, anti_join
from arenamart.opponents.seats import PAIR_KEYS, SEAT_KEYS, as_pair_side
from arenamart.scratch import materialize

# Maximum size of a player's seat map. Players with more large-room seats get no map and fall back to lookup joins.
CARRIED_SEATS = 32

_TILE_SIZE_FACTOR = 5
_TILE_KEYS = ("room_id", "tile_a", "tile_b")


def head_to_head_records(
    seats: DataFrame, value: str, times: int, ordinary_size: int
) -> DataFrame:
    """Return one row per pair `player_a` < `player_b` sharing at least `times` rooms, compared on the `value` column.

    `meetings` counts the shared rooms, `a_ahead` and `b_ahead` count those where that player has the lower value, and
    `highest` is the maximum value. `twin_a` is player a or a representative with identical large-room seats, who
    therefore meets b equally often; likewise `twin_b`. A group of such players has few distinct representatives,
    regardless of how many pairs it produces.
    """
    seats = materialize(
        _with_room_size(seats.select(*SEAT_KEYS, col(value).alias("value"))), "seats"
    )
    regular_seats = seats.filter(col("room_size") <= ordinary_size)
    meetings = (
        as_pair_side(regular_seats, "a", "value")
        .join(as_pair_side(regular_seats, "b", "value"), "room_id")
        .filter(_is_ordered_pair())
    )
    large_room_seats = seats.filter(col("room_size") > ordinary_size)
    if large_room_seats.isEmpty():
        return _aggregate_meetings(meetings, times)

    tile_size = _TILE_SIZE_FACTOR * ordinary_size
    candidates = materialize(
        _select_candidate_seats(large_room_seats, times, tile_size), "proposing-seats"
    )
    fallback_seats = candidates.filter(col("seats").isNull())
    mapped_seats = candidates.filter(col("seats").isNotNull())
    fallback_pairs = _replicate_across_tiles(fallback_seats, "a").join(
        _replicate_across_tiles(candidates, "b"), list(_TILE_KEYS)
    )
    lookup_pairs = (
        meetings.select(*PAIR_KEYS)
        .union(fallback_pairs.select(least(*PAIR_KEYS), greatest(*PAIR_KEYS)))
        .filter(_is_ordered_pair())
    )
    lookup_meetings = materialize(
        _look_up_meetings(lookup_pairs.distinct(), large_room_seats), "crowded-meetings"
    )
    return _aggregate_meetings(
        meetings.unionByName(lookup_meetings), times
    ).unionByName(_aggregate_tile_records(mapped_seats, lookup_meetings, times))


def _aggregate_meetings(meetings: DataFrame, times: int) -> DataFrame:
    value_a = col("value_a")
    value_b = col("value_b")
    records = meetings.groupBy(*PAIR_KEYS).agg(
        count("*").alias("meetings"),
        count_if(value_a < value_b).alias("a_ahead"),
        count_if(value_a > value_b).alias("b_ahead"),
        F.max(greatest(value_a, value_b)).alias("highest"),
    )
    return records.filter(col("meetings") >= times).withColumns(
        {f"twin_{side}": col(f"player_{side}") for side in "ab"}
    )


def _aggregate_tile_records(
    mapped_seats: DataFrame, lookup_meetings: DataFrame, times: int
) -> DataFrame:
    """Compute records for pairs not in `lookup_meetings`, emitting each only from the pair's smallest shared room."""
    opponent_tiles = mapped_seats.select(
        "room_id", col("player_id").alias("player_b"), col("tile").alias("tile_b")
    )
    excluded_pairs = lookup_meetings.join(
        opponent_tiles, ["room_id", "player_b"]
    ).groupBy("room_id", "player_a", "tile_b")
    excluded_pairs = excluded_pairs.agg(collect_list("player_b").alias("done"))
    side_a = _replicate_across_tiles(mapped_seats, "a", "seats", "twin").join(
        excluded_pairs, ["room_id", "player_a", "tile_b"], "left"
    )
    pairs = side_a.join(
        _replicate_across_tiles(mapped_seats, "b", "seats", "twin").hint(
            "shuffle_hash"
        ),
        list(_TILE_KEYS),
    )
    pairs = pairs.filter(
        _is_ordered_pair()
        & ~coalesce(array_contains("done", col("player_b")), lit(False))
    )

    def accumulate_meeting(acc: Column, room_id: Column) -> Column:
        value_a = col("seats_a")[room_id]
        value_b = col("seats_b")[room_id]
        updated = struct(
            coalesce(acc["smallest_room"], room_id).alias("smallest_room"),
            (acc["meetings"] + 1).alias("meetings"),
            (acc["a_ahead"] + (value_a < value_b).cast("long")).alias("a_ahead"),
            (acc["b_ahead"] + (value_a > value_b).cast("long")).alias("b_ahead"),
            greatest(acc["highest"], value_a, value_b).alias("highest"),
        )
        return when(value_b.isNull(), acc).otherwise(updated)

    initial_record = struct(*map(lit, (None, 0, 0, 0, None))).cast(
        "struct<smallest_room: string, meetings: long, a_ahead: long, b_ahead: long, highest: long>"
    )
    record = inline(
        array(aggregate(map_keys("seats_a"), initial_record, accumulate_meeting))
    )
    records = pairs.select("room_id", *PAIR_KEYS, "twin_a", "twin_b", record).filter(
        col("meetings") >= times
    )
    return records.filter(col("smallest_room") == col("room_id")).drop(
        "room_id", "smallest_room"
    )


def _select_candidate_seats(
    large_room_seats: DataFrame, times: int, tile_size: int
) -> DataFrame:
    """Return the seats that pass the prefix filter, with `tile`, `tiles` and the player's `seats` map and `twin`."""
    size_desc_window = Window.partitionBy("player_id").orderBy(
        desc("room_size"), desc("room_id")
    )
    # Spark pushes the row number limit down before the shuffle.
    ranked_seats = large_room_seats.withColumn(
        "number", row_number().over(size_desc_window)
    )
    sorted_rooms = sort_array(
        collect_list(struct("room_size", "room_id", "value"))
    ).alias("rooms")
    players = (
        ranked_seats.filter(col("number") <= CARRIED_SEATS + 1)
        .groupBy("player_id")
        .agg(sorted_rooms)
    )
    players = players.filter(size("rooms").between(times, CARRIED_SEATS))
    players = null_safe_join(
        players,
        players.groupBy("rooms").agg(F.min("player_id").alias("twin")),
        ["rooms"],
    )
    players = players.select(
        "player_id",
        "twin",
        map_from_arrays("rooms.room_id", "rooms.value").alias("seats"),
    )

    candidates = _with_room_size(
        anti_join(
            large_room_seats.select(*SEAT_KEYS),
            ranked_seats.filter(col("number") < times),
            SEAT_KEYS,
        )
    )
    num_tiles = ceil(col("room_size") / tile_size)
    candidates = candidates.select(
        *SEAT_KEYS,
        num_tiles.alias("tiles"),
        pmod(xxhash64("player_id"), num_tiles).alias("tile"),
    )
    return candidates.join(players, "player_id", "left")


def _replicate_across_tiles(seats: DataFrame, side: str, *extra_cols: str) -> DataFrame:
    """Prepare one side of the self-join by replicating each seat across its row or column of the room's tile grid."""
    tile_index = explode(sequence(lit(0), col(f"tiles_{side}") - 1))
    other_side = "b" if side == "a" else "a"
    return as_pair_side(seats, side, "tile", "tiles", *extra_cols).withColumn(
        f"tile_{other_side}", tile_index
    )


def _is_ordered_pair() -> Column:
    return col("player_a") < col("player_b")


def _with_room_size(seats: DataFrame) -> DataFrame:
    return null_safe_join(
        seats, seats.groupBy("room_id").agg(count("*").alias("room_size")), ["room_id"]
    )


def _look_up_meetings(pairs: DataFrame, seats: DataFrame) -> DataFrame:
    """Find each pair's shared rooms in `seats` by probing the rooms of the player who has fewer."""
    room_counts = seats.groupBy("player_id").count()
    for side in "ab":
        pairs = null_safe_join(
            pairs,
            room_counts.toDF(f"player_{side}", f"rooms_{side}"),
            [f"player_{side}"],
        )
    probe_player = when(col("rooms_a") <= col("rooms_b"), col("player_a")).otherwise(
        col("player_b")
    )
    candidates = null_safe_join(
        pairs.select(*PAIR_KEYS, probe_player.alias("player_id")),
        seats.select(*SEAT_KEYS),
        ["player_id"],
    )
    for side in "ab":
        candidates = null_safe_join(
            candidates,
            as_pair_side(seats, side, "value"),
            ["room_id", f"player_{side}"],
        )
    return candidates.drop("player_id")
