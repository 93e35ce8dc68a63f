"""Test the physical plan properties that determine whether a job scales to much larger inputs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    spark_partition_id,
    substring,
    when,
)

from arenamart.analytics.economy import purchase_after_result
from arenamart.analytics.tournaments import build_daily_leaderboard
from arenamart.facts import metrics
from arenamart.facts.daily_player import fct_daily_player
from arenamart.facts.games import fct_games
from arenamart.facts.rooms import fct_rooms
from arenamart.functions.events import CLOSE
from arenamart.operators.joins import null_safe_join
from arenamart.operators.ordered import OrderedGroups, running_sum
from arenamart.opponents.pairs import head_to_head
from arenamart.opponents.skill import daily_skill_ratings
from arenamart.opponents.win_rank import player_win_rank
from arenamart.plans.queries import events_missed_by_schedule, refresh_windows
from arenamart.session import temporary_settings
from arenamart.sketches.queries import approx_audience_overlap
from arenamart.sources.inputs import read_events
from arenamart.sources.queries import scan_time_window
from tests.support import assert_rows_equal, executed_plan, max_shuffle_rows

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "Python")
FULL_PLAN_TEXT_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.mark.parametrize(
    ("model", "scans"), [(fct_daily_player, 2), (fct_games, 3), (fct_rooms, 2)]
)
def test_fact_tables_have_expected_scan_count_and_no_slow_operators(
    spark, awkward_dir, model, scans
):
    plan = executed_plan(model(read_events(spark, awkward_dir)))
    assert plan.count("FileScan") == scans
    assert not any(operator in plan for operator in SLOW_OPERATORS)


@pytest.mark.parametrize("query", [fct_daily_player, purchase_after_result])
def test_splitting_hot_keys_does_not_rescan_events(spark, sliced, awkward_dir, query):
    skewed_df = read_events(spark, awkward_dir).withColumn(
        "player_id", substring("player_id", 1, 1)
    )
    with temporary_settings(spark, FULL_PLAN_TEXT_CONF):
        plan = executed_plan(query(skewed_df))
    assert "_slice" in plan and plan.count("game_events.parquet") == 1


@pytest.mark.parametrize(
    "query", [refresh_windows, events_missed_by_schedule, approx_audience_overlap]
)
def test_range_and_pairwise_queries_use_equi_joins(spark, awkward_dir, query):
    plan = executed_plan(query(spark, awkward_dir))
    assert "Join" in plan and not any(operator in plan for operator in SLOW_OPERATORS)


def test_time_window_scan_prunes_partitions(spark, awkward_dir):
    with temporary_settings(spark, FULL_PLAN_TEXT_CONF):
        plan = executed_plan(scan_time_window(spark, awkward_dir))
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "2024-01-12" in partition_filters and "2024-01-13" in partition_filters


def test_single_metric_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with temporary_settings(spark, FULL_PLAN_TEXT_CONF):
        plan = executed_plan(metrics.daily_entry_spend(spark, awkward_dir))
    assert "EqualTo(event_name,tournamentJoined)" in plan
    assert (
        "ReadSchema: struct<date_utc:date,event_name:string,player_id:string,coins_spent:bigint>"
        in plan
    )


def test_leaderboard_applies_window_group_limit_before_each_shuffle(spark, awkward_dir):
    plan = executed_plan(build_daily_leaderboard(read_events(spark, awkward_dir)))
    assert "row_number(), 1, Partial" in plan and "row_number(), 10, Partial" in plan


def test_hot_key_sort_is_distributed_across_tasks(spark):
    skewed_df = spark.range(200_000).select(
        when(col("id") % 2 == 0, col("id") % 999).alias("key"), "id"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = (
            OrderedGroups.of(skewed_df, ["key"], ["id"])
            .with_columns(number=running_sum(lit(1)))
            .rows
        )
        partition_stats = (
            numbered_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("number"))
            .collect()
        )
    assert max(max_row_number for _, _, max_row_number in partition_stats) == 100_000
    assert max(row_count for _, row_count, _ in partition_stats) < 50_000


def test_joining_aggregates_on_hot_key_uses_skew_join(spark):
    skewed_df = spark.range(200_000, numPartitions=8).select(
        least(col("id") % 3000, lit(1500)).alias("key"), "id"
    )
    low_skew_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with temporary_settings(spark, low_skew_threshold_conf):
        joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").agg(F.max(col("id") * col("count")))
        )


def test_large_room_avoids_pairwise_expansion(spark):
    num_players = 100_000
    close_events_df = spark.range(num_players + 2).select(
        lit(CLOSE).alias("event_name"),
        lit("2024-03-01").cast("date").alias("date_utc"),
        when(col("id") < num_players, "crowd").otherwise("duel").alias("room_id"),
        (col("id") % num_players).cast("string").alias("player_id"),
        (col("id") % num_players).alias("position"),
    )
    assert_rows_equal(head_to_head(close_events_df), [("0", "1", 2, 2, 0, 0)])
    is_winner = col("player_id") == "0"
    assert_rows_equal(
        daily_skill_ratings(close_events_df)
        .filter(is_winner)
        .select("pairings", "rating"),
        [(num_players, 1516.0)],
    )
    assert_rows_equal(
        player_win_rank(close_events_df, iterations=1)
        .filter(is_winner)
        .select("opponents_beaten"),
        [(num_players - 1,)],
    )


def test_win_rank_does_not_shuffle_pairs_for_players_sharing_two_large_rooms(spark):
    num_players = 2_000
    close_events_df = spark.range(2 * num_players).select(
        lit(CLOSE).alias("event_name"),
        lit("2024-03-01").cast("date").alias("date_utc"),
        (col("id") < num_players).cast("string").alias("room_id"),
        (col("id") % num_players).cast("string").alias("player_id"),
        (col("id") % num_players).alias("position"),
    )
    ranks_df = player_win_rank(close_events_df, iterations=0).select(
        "player_id", "opponents_beaten"
    )
    assert_rows_equal(
        ranks_df,
        [(str(player), num_players - 1 - player) for player in range(num_players)],
    )
    assert 0 < max_shuffle_rows(ranks_df) <= 10 * num_players
