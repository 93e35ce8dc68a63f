"""Tests for shuffle volume and rows per task when tables are too large to broadcast."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from arenamart.facts import daily_player, games
from arenamart.facts.streaks import extract_match_results, assign_streak_groups
from arenamart.functions.events import CLOSE, JOIN
from arenamart.functions.times import utc
from arenamart.operators.merge import find_changed_keys
from arenamart.opponents.win_rank import player_win_rank
from arenamart.plans.rooms import recompute_active_rooms, build_rooms
from arenamart.plans.warehouse import Warehouse
from arenamart.quality.profile import deduplicate_events
from arenamart.scratch import materialize
from arenamart.session import temporary_settings
from arenamart.sources import sinks
from arenamart.sources.window import RefreshWindow
from arenamart.streaming.facts import GamesStream
from arenamart.streaming.landing import DistinctEventsStream
from tests import awkward
from tests.support import (
    assert_rows_equal,
    make_event,
    make_events_df,
    executed_plan,
    shuffle_row_counts,
)

PLAYERS, ROOMS = 40, 25
ENTRY_COUNT = PLAYERS * ROOMS


def make_events_for_all_entries(
    kind: str, time: str = "2024-03-01 10:00"
) -> list[dict]:
    entries = ((player, room) for room in range(ROOMS) for player in range(PLAYERS))
    return [
        make_event(kind, time, f"p{player}", f"r{room}", position=player)
        for player, room in entries
    ]


@pytest.fixture
def large(spark):
    """Disable automatic broadcast joins so that small tables are joined like large ones."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def moved(large, monkeypatch) -> list[int]:
    """Record the number of rows shuffled for each table write."""
    counts, original_writer = [], sinks._writer

    def counting_writer(df, *args):
        counts.append(sum(shuffle_row_counts(df)))
        return original_writer(df, *args)

    monkeypatch.setattr(sinks, "_writer", counting_writer)
    return counts


def test_logging_micro_batch_shuffles_once(spark, tmp_path, moved):
    job = GamesStream(Warehouse.at(spark, str(tmp_path)).games, str(tmp_path))
    assert (
        job.log(make_events_df(spark, make_events_for_all_entries(JOIN)), 0)["totals"]
        .read()
        .count()
        == ENTRY_COUNT
    )
    assert moved == [ENTRY_COUNT]


def test_merging_partial_game_aggregates_shuffles_once(spark, large):
    partials = materialize(
        games.partial_totals(
            make_events_df(
                spark,
                make_events_for_all_entries(JOIN) + make_events_for_all_entries(CLOSE),
            )
        ),
        "totals",
    )
    assert (
        ENTRY_COUNT
        <= sum(shuffle_row_counts(games.from_partial_totals(partials)))
        < 1.5 * ENTRY_COUNT
    )


def test_event_ingestion_shuffles_once(spark, tmp_path, moved):
    job = DistinctEventsStream(spark, str(tmp_path))
    job.apply(make_events_df(spark, make_events_for_all_entries(JOIN)), 0)
    job.apply(
        make_events_df(spark, make_events_for_all_entries(CLOSE, "2024-03-01 10:05")), 1
    )
    bitmap_words = spark.sparkContext.defaultParallelism
    assert (
        moved == [ENTRY_COUNT, ENTRY_COUNT + bitmap_words]
        and job.read().count() == 2 * ENTRY_COUNT
    )


def test_daily_partial_aggregates_do_not_group_join_events_by_room(spark):
    assert (
        daily_player.compute_partial_aggregates(
            make_events_df(spark, make_events_for_all_entries(JOIN))
        ).count()
        == PLAYERS
    )


def test_deduplication_parallelism_scales_with_event_count(spark, monkeypatch):
    monkeypatch.setattr("arenamart.operators.grain.TASK_ROWS", 50)
    partition_sizes = (
        deduplicate_events(make_events_df(spark, make_events_for_all_entries(JOIN)))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == ENTRY_COUNT
        and max(size for _, size in partition_sizes) < 100
    )


def test_change_detection_on_small_batch_does_not_shuffle_target_table(spark, large):
    before = spark.range(ENTRY_COUNT).withColumn("amount", lit(0))
    after = spark.range(-1, 2).withColumn("amount", lit(1))
    changes = find_changed_keys(before, after, ["id"])
    assert_rows_equal(changes, [(-1, "inserted"), (0, "updated"), (1, "updated")])
    assert sum(shuffle_row_counts(changes)) < ENTRY_COUNT / 10


def test_streak_grouping_shuffles_once(spark, monkeypatch):
    counts = []

    def counting_materialize(df, label):
        counts.extend(shuffle_row_counts(df))
        return materialize(df, label)

    monkeypatch.setattr("arenamart.facts.streaks.materialize", counting_materialize)
    streak_groups = assign_streak_groups(
        extract_match_results(
            make_events_df(spark, make_events_for_all_entries(CLOSE))
        ),
        daily_player.PLAYER_DAY_KEY,
    )
    assert sum(counts + shuffle_row_counts(streak_groups)) == ENTRY_COUNT


def test_build_rooms_shuffles_finalized_entries_once_and_deduplicates_retried_joins(
    spark, tmp_path, moved
):
    table = Warehouse.at(spark, str(tmp_path)).rooms
    recent_joins = [
        make_event(JOIN, "2024-03-01 20:00", player, "r0")
        for player in ("p0", "newcomer")
    ]
    build_rooms(
        make_events_df(spark, make_events_for_all_entries(JOIN) + recent_joins), table
    )
    assert table.read().agg(F.sum("actual_players")).first()[0] == ENTRY_COUNT + 1
    assert sum(moved) < 1.5 * ENTRY_COUNT


def test_active_room_events_are_aggregated_before_shuffle(spark, tmp_path, large):
    table = Warehouse.at(spark, str(tmp_path)).rooms
    joins = make_events_for_all_entries(JOIN)[::PLAYERS]
    build_rooms(make_events_df(spark, joins), table)
    window = RefreshWindow(
        date(2024, 3, 1), date(2024, 3, 1), utc("2024-03-01"), utc("2024-03-02")
    )
    rooms = recompute_active_rooms(
        make_events_df(spark, joins + make_events_for_all_entries(CLOSE)), table, window
    )
    assert (
        sum(shuffle_row_counts(rooms)) < ENTRY_COUNT / 2
        and len(rooms.collect()) == ROOMS
    )


@pytest.mark.parametrize("crowded_rows", [0, 5])
def test_fct_games_is_independent_of_skew_threshold(spark, crowded_rows):
    events = make_events_df(spark, awkward.events(900, seed=4))
    expected = games.FCT_GAMES.conform(
        games.with_occupancy(games.build_game_lifecycles(events), events)
    )
    assert_rows_equal(games.fct_games(events, crowded_rows), expected)


def test_fct_games_full_build_shuffles_each_event_once_and_splits_skewed_room(
    spark, large
):
    events = make_events_df(
        spark, make_events_for_all_entries(JOIN) + make_events_for_all_entries(CLOSE)
    )
    assert sum(shuffle_row_counts(games.fct_games(events))) < 2.5 * ENTRY_COUNT
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        skewed_room_games = games.fct_games(
            events.filter("room_id = 'r0'"), crowded_rows=PLAYERS
        )
        assert skewed_room_games.select(spark_partition_id()).distinct().count() > 4


def test_win_rank_iteration_does_not_broadcast_ranks_or_reshuffle_pairs(
    spark, monkeypatch
):
    iteration_stats = []

    def recording_materialize(df, label):
        if label == "win-ranks":
            iteration_stats.append((executed_plan(df), sum(shuffle_row_counts(df))))
        return materialize(df, label)

    monkeypatch.setattr(
        "arenamart.opponents.win_rank.materialize", recording_materialize
    )
    player_win_rank(
        make_events_df(spark, make_events_for_all_entries(CLOSE)), iterations=1
    )
    ((plan, shuffled_rows),) = iteration_stats
    assert "Broadcast" not in plan and shuffled_rows < PLAYERS * (PLAYERS - 1) / 2
