"""Tournament and room performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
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
from arenamart.functions.times import HOUR, floor_time, seconds_between, utc_date
from arenamart.functions.values import known, safe_divide, total
from arenamart.operators.grain import collapse_to_grain
from arenamart.operators.ordered import OrderedGroups, running_sum, group_aggregate
from arenamart.operators.ranks import cumulative_distribution, quantile
from arenamart.scratch import materialize

LEADERBOARD_SIZE = 10


def build_cross_day_games(events: DataFrame) -> DataFrame:
    """Build each game entry's lifecycle from join to claim, including stages on other dates that `fct_games` omits."""
    join_date = F.min(on(JOIN, "date_utc"))
    last_stage_date = F.max(when(~is_kind(JOIN), col("date_utc")))
    close_time = F.max(on(CLOSE, "timestamp_utc"))
    claim_time = F.max(on(CLAIM, "timestamp_utc"))
    return (
        events.filter(is_kind(*GAME_STAGES) & known("player_id", "room_id"))
        .groupBy("player_id", "room_id")
        .agg(
            F.max(is_kind(JOIN)).alias("joined"),
            join_date.alias("join_date"),
            F.min(on(JOIN, "timestamp_utc")).alias("joined_time"),
            F.max(on(FINISH, "timestamp_utc")).alias("submit_time"),
            close_time.alias("room_close_time"),
            claim_time.alias("claim_time"),
            F.max(on(CLOSE, "position")).alias("position"),
            F.max(on(CLOSE, "reward")).alias("reward"),
            seconds_between(close_time, claim_time).alias("claim_wait_seconds"),
            coalesce(last_stage_date > join_date, lit(False)).alias("crosses_days"),
        )
        .filter("joined")
        .drop("joined")
    )


def compute_tournament_funnel(games: DataFrame) -> DataFrame:
    """Count game entries at each funnel stage (finished, closed, rewarded, claimed) per day and tournament."""
    is_finished = known("submit_time")
    is_closed = is_finished & known("room_close_time")
    is_rewarded = is_closed & (col("reward") > 0)
    is_claimed = is_rewarded & (col("did_claim_reward") == 1)
    return (
        games.groupBy("date_utc", "tournament_id")
        .agg(
            count("*").alias("entries"),
            count_if(is_finished).alias("finished"),
            count_if(is_closed).alias("closed"),
            count_if(is_rewarded).alias("rewarded"),
            count_if(is_claimed).alias("claimed"),
        )
        .withColumns(
            {
                "finish_rate": safe_divide("finished", "entries"),
                "claim_rate": safe_divide("claimed", "rewarded"),
            }
        )
    )


def compute_tournament_economics(rooms: DataFrame) -> DataFrame:
    """Roll up coins collected and paid out by tournament and day, with tournament subtotals and a grand total."""
    grain = when(grouping("tournament_id") == 1, "all").when(
        grouping("open_date") == 1, "tournament"
    )
    sum_columns = {
        "full_rooms": "is_full",
        "closed_rooms": "is_closed",
        "players": "actual_players",
        "coins_in": "total_coins_sink",
        "coins_out": "total_coins_rewards",
    }
    return (
        rooms.filter(known("room_id"))
        .withColumn("open_date", utc_date("room_open_time"))
        .rollup("tournament_id", "open_date")
        .agg(
            grain.otherwise("day").alias("grain"),
            count("*").alias("rooms"),
            *(F.sum(column).alias(name) for name, column in sum_columns.items()),
        )
        .select("grain", "tournament_id", "open_date", "rooms", *sum_columns)
        .withColumn("payout_ratio", safe_divide("coins_out", "coins_in"))
    )


def room_fill_times(events: DataFrame) -> DataFrame:
    """Compute filled room counts and the median and p90 seconds from first join to full capacity per tournament."""
    join_events = events.filter(
        is_kind(JOIN) & known("room_id", "player_id", "tournament_id", "timestamp_utc")
    )
    join_events = join_events.filter(col("players_capacity") > 0)
    agg_functions = {
        "timestamp_utc": F.min,
        "tournament_id": F.max,
        "players_capacity": F.min,
    }
    entries = collapse_to_grain(join_events, ["room_id", "player_id"], agg_functions)
    ranked_entries = OrderedGroups.of(
        entries, ["room_id"], ["timestamp_utc", "player_id"], like=join_events
    ).with_columns(
        seat=running_sum(lit(1)), last_seat=group_aggregate(F.min, "players_capacity")
    )
    filled_at = F.min(when(col("seat") == col("last_seat"), col("timestamp_utc")))
    fill_times = ranked_entries.rows.groupBy("room_id").agg(
        F.max("tournament_id").alias("tournament_id"),
        filled_at.isNotNull().alias("filled"),
        seconds_between(F.min("timestamp_utc"), filled_at).alias("seconds"),
    )
    return (
        cumulative_distribution(fill_times, ["tournament_id", "filled"], "seconds")
        .groupBy("tournament_id")
        .agg(
            F.sum("tied").alias("rooms"),
            total(when(col("filled"), col("tied"))).alias("filled_rooms"),
            quantile("seconds", 50).alias("median_seconds"),
            quantile("seconds", 90).alias("p90_seconds"),
        )
    )


def concurrent_open_rooms(events: DataFrame) -> DataFrame:
    """Compute the peak number of concurrently open rooms for each hour in which a room opens or closes."""
    room_intervals = (
        events.filter(is_kind(JOIN, CLOSE) & known("room_id"))
        .groupBy("room_id")
        .agg(
            F.min(on(JOIN, "timestamp_utc")).alias("opening"),
            F.max(on(CLOSE, "timestamp_utc")).alias("closing"),
        )
        .filter(col("closing") > col("opening"))
    )
    is_opening = col("change") == "opening"
    change_points = (
        room_intervals.unpivot([], ["opening", "closing"], "change", "instant")
        .groupBy("instant")
        .agg(
            count_if(is_opening).alias("opened"), count_if(~is_opening).alias("closed")
        )
        .withColumn("hour_start", floor_time("instant", HOUR))
    )
    net_change = col("opened") - col("closed")
    changes_by_hour = OrderedGroups.of(
        materialize(change_points, "room-instants"), ["hour_start"], ["instant"]
    )
    # The count just before a change also applies to the hour's peak, unless the change is exactly on the hour.
    prev_running_net = when(
        col("instant") > col("hour_start"), col("rise") - net_change
    )
    hourly_stats = (
        changes_by_hour.with_columns(rise=running_sum(net_change))
        .rows.groupBy("hour_start")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("closed").alias("closed"),
            F.max(greatest("rise", prev_running_net)).alias("peak_rise"),
        )
    )
    # This unpartitioned window has only one row per hour.
    open_at_start = F.sum(net_change).over(Window.orderBy("hour_start")) - net_change
    return hourly_stats.select(
        "hour_start",
        "opened",
        "closed",
        (open_at_start + col("peak_rise")).alias("peak_open"),
    )


def build_daily_leaderboard(
    events: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the `top_n` players by best score per tournament and day, breaking ties by earliest timestamp.

    Spark applies both `row_number` limits within each task before the shuffle.
    """
    leaderboard_key = ["date_utc", "tournament_id"]
    rank_order = [desc("score"), asc_nulls_last("timestamp_utc"), asc("player_id")]
    return (
        events.filter(is_kind(FINISH) & known(*leaderboard_key, "player_id", "score"))
        .withColumn(
            "attempt",
            row_number().over(
                Window.partitionBy(*leaderboard_key, "player_id").orderBy(*rank_order)
            ),
        )
        .filter(col("attempt") == 1)
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*leaderboard_key).orderBy(*rank_order)
            ),
        )
        .filter(col("place") <= top_n)
        .select(
            *leaderboard_key,
            col("place").cast("long"),
            "player_id",
            col("score").alias("best_score"),
            col("timestamp_utc").alias("achieved_time"),
        )
    )
