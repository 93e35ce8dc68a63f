import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from arenamart.facts.as_written import (
    build_legacy_fct_daily_player,
    build_legacy_fct_games,
    build_legacy_fct_rooms,
)
from arenamart.facts.daily_player import fct_daily_player
from arenamart.facts.games import fct_games
from arenamart.facts.metrics import legacy_multipliers
from arenamart.facts.rooms import fct_rooms
from arenamart.functions.events import CLAIM, CLOSE, FINISH, JOIN, PURCHASE
from arenamart.functions.times import utc
from arenamart.sources.window import RefreshWindow
from arenamart.sqlspec import load_statement
from tests import awkward
from tests.story import D1, D2, EVENTS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_event,
    make_events_df,
    make_events_table,
)

ZERO_AMOUNT = Decimal("0.00")


def day1(time):
    return utc(f"{D1} {time}")


def day2(time):
    return utc(f"{D2} {time}")


@pytest.fixture(scope="module")
def story(spark):
    return make_events_df(spark, EVENTS)


def test_fct_daily_player_matches_expected_rows(story):
    assert_rows_equal(
        fct_daily_player(story),
        [
            (
                "a",
                D1,
                100,
                88,
                2,
                220,
                1,
                1,
                30,
                18,
                500,
                400.0,
                0,
                0.0,
                1,
                0,
                ZERO_AMOUNT,
                0,
            ),
            (
                "b",
                D1,
                50,
                40,
                1,
                180,
                0,
                0,
                10,
                0,
                300,
                300.0,
                1,
                1.0,
                0,
                1,
                Decimal("1.99"),
                100,
            ),
            (
                "a",
                D2,
                88,
                88,
                1,
                0,
                0,
                0,
                0,
                0,
                200,
                200.0,
                1,
                1.0,
                0,
                1,
                ZERO_AMOUNT,
                0,
            ),
            (
                "b",
                D2,
                140,
                120,
                1,
                140,
                1,
                1,
                20,
                36,
                400,
                400.0,
                0,
                0.0,
                1,
                0,
                ZERO_AMOUNT,
                0,
            ),
            ("c", D2, 30, 30, 0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0.0, 0, 0, ZERO_AMOUNT, 0),
            (
                "d",
                D2,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
                0.0,
                0,
                0.0,
                0,
                0,
                Decimal("4.99"),
                500,
            ),
        ],
    )


def test_fct_games_matches_expected_rows(story):
    games = fct_games(story)
    timestamp_columns = ["joined_time", "submit_time", "room_close_time", "claim_time"]
    assert_rows_equal(
        games.drop(*timestamp_columns),
        [
            (D1, "a", 120, 100, 108, "t1", "r1", 10, 2, 2, 500, 0, 18, 1),
            (D1, "b", 180, 50, None, "t1", "r1", 10, 2, 2, 300, 1, 0, 0),
            (D1, "a", 100, 108, None, "t2", "r2", 20, 3, 1, 200, None, None, 0),
            (D2, "b", 140, 140, 156, "t2", "r2", 20, 3, 1, 400, 0, 36, 1),
            (D2, "c", 0, 30, None, "t1", "r3", 10, 2, 1, None, None, None, 0),
        ],
    )
    assert_rows_equal(
        games.filter("room_id = 'r2'").select(*timestamp_columns),
        [
            (day1("23:50"), day1("23:52"), None, None),
            (day2("00:10"), day2("00:13"), day2("00:20"), day2("05:30")),
        ],
    )


def test_fct_rooms_matches_expected_rows(story):
    assert_rows_equal(
        fct_rooms(story),
        [
            (
                "r1",
                "t1",
                2,
                10,
                day1("10:00"),
                day1("10:04:30"),
                2,
                20,
                18,
                150.0,
                4.5,
                1,
                1,
            ),
            (
                "r2",
                "t2",
                3,
                20,
                day1("23:50"),
                day2("00:20"),
                2,
                40,
                36,
                120.0,
                30.0,
                1,
                0,
            ),
            ("r3", "t1", 2, 10, day2("09:00"), None, 1, 0, 0, 0.0, None, 0, 0),
        ],
    )


def test_legacy_daily_player_fan_out_inflates_sums_but_not_max(story):
    player_days = build_legacy_fct_daily_player(story).filter("player_id = 'b'")
    assert_rows_equal(
        player_days.select(
            "date_utc",
            "matches_played",
            "total_matches_duration",
            "max_score",
            "revenue",
        ),
        [(D1, 16, 2880, 300, Decimal("31.84")), (D2, 16, 2240, 400, ZERO_AMOUNT)],
    )


def test_legacy_sums_are_exact_beyond_64_bits(spark):
    coins = 2**60 + 1
    events = [make_event(PURCHASE, f"{D1} 10:00", "a", coins_claimed=coins)] + [
        make_event("login", f"{D1} 11:00", "a")
    ] * 98
    player_days = build_legacy_fct_daily_player(make_events_df(spark, events))
    assert_rows_equal(player_days.select("coins_source_purchases"), [(coins * 99**2,)])


def test_legacy_games_occupancy_counts_only_recent_joins(story):
    games = build_legacy_fct_games(story, RefreshWindow.at(day2("01:05")))
    expected_occupancy = [("r1", 0), ("r1", 0), ("r2", 1), ("r2", 1), ("r3", 0)]
    assert_rows_equal(
        games.select("room_id", "actual_players_in_room"), expected_occupancy
    )


def test_legacy_rooms_double_counts_room_spanning_midnight(story):
    assert_rows_equal(
        build_legacy_fct_rooms(story).filter("room_id = 'r2'"),
        [
            (
                "r2",
                "t2",
                3,
                20,
                day2("00:10"),
                day2("00:20"),
                4,
                80,
                72,
                240.0,
                30.0,
                1,
                0,
            )
        ],
    )


def test_streaks_treat_null_position_as_loss_and_reset_at_midnight(spark):
    positions = [1, 0, 0, 2, None, 1, 0]
    events = [
        make_event(CLOSE, f"{D1} 1{hour}:00", "a", f"r{hour}", position=p)
        for hour, p in enumerate(positions)
    ]
    events += [make_event(CLOSE, f"{D2} 00:02", "a", "r9", position=0)]
    player_days = fct_daily_player(make_events_df(spark, events))
    assert_rows_equal(
        player_days.select("date_utc", "max_reward_won_streak", "max_losing_streak"),
        [(D1, 2, 3), (D2, 1, 0)],
    )


def test_balances_handle_tied_timestamps_null_values_and_null_player_id(spark):
    events = [
        make_event("login", f"{D1} 10:00", "tied", balance_before=9),
        make_event("login", f"{D1} 10:00", "tied", balance_before=5),
        make_event("login", f"{D1} 10:00", "unknown first"),
        make_event("login", f"{D1} 11:00", "unknown first", balance_before=7),
        make_event(
            PURCHASE, f"{D1} 10:00", None, balance_before=5, price_usd=Decimal("1.99")
        ),
    ]
    player_days = fct_daily_player(make_events_df(spark, events))
    assert_rows_equal(
        player_days.select(
            "player_id", "balance_day_start", "balance_day_end", "revenue"
        ),
        [
            ("tied", 5, 9, ZERO_AMOUNT),
            ("unknown first", None, 7, ZERO_AMOUNT),
            (None, 5, None, ZERO_AMOUNT),
        ],
    )


def test_score_falls_back_to_later_stage_only_when_null_or_missing(spark):
    scores_by_room = {
        "finish wins": [(FINISH, 10), (CLOSE, 50), (CLAIM, 90)],
        "gap in finishes": [(FINISH, 10), (FINISH, None), (CLOSE, 50), (CLAIM, 90)],
        "only a claim": [(CLAIM, 90)],
    }
    events = [
        make_event(kind, f"{D1} 10:00", "a", room, score=score)
        for room, scores in scores_by_room.items()
        for kind, score in [(JOIN, None), *scores]
    ]
    assert_rows_equal(
        fct_games(make_events_df(spark, events)).select("room_id", "score"),
        [("finish wins", 10), ("gap in finishes", 50), ("only a claim", 90)],
    )


def test_fct_rooms_handles_capacity_change_fractional_seconds_and_missing_join(spark):
    events = [
        make_event(JOIN, f"{D1} 00:00:00.9", "a", "r", players_capacity=2),
        make_event(JOIN, f"{D1} 00:00:01", "b", "r", players_capacity=3),
        make_event(CLOSE, f"{D1} 00:00:02.1", "a", "r"),
        make_event(FINISH, f"{D1} 10:00", "a", "orphan"),
        make_event(JOIN, f"{D1} 10:00", "a", None, players_capacity=1),
        make_event(CLOSE, f"{D1} 11:00", "a", None),
    ]
    rooms = fct_rooms(make_events_df(spark, events))
    assert_rows_equal(
        rooms.select(
            "room_id",
            "players_capacity",
            "actual_players",
            "is_full",
            "room_open_duration",
        ),
        [("r", 3, 2, 1, 1 / 60), (None, 1, 0, 0, None)],
    )


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(size=strategies.integers(20, 400), seed=strategies.integers(1, 10**6))
@pytest.mark.parametrize("model", [fct_daily_player, fct_games, fct_rooms])
def test_fact_tables_are_independent_of_event_order(spark, model, size, seed):
    events = awkward.events(size, seed)
    shuffled_events = make_events_df(
        spark, random.Random(seed).sample(events, len(events))
    )
    assert_matches_sql(
        model(shuffled_events),
        load_statement(model.__name__),
        make_events_table(events),
    )


def test_room_with_null_id_is_full_only_at_zero_capacity(spark):
    for capacity, is_full in ((0, 1), (1, 0)):
        rooms = fct_rooms(
            make_events_df(
                spark,
                [make_event(JOIN, f"{D1} 10:00", "a", None, players_capacity=capacity)],
            )
        )
        assert_rows_equal(rooms.select("actual_players", "is_full"), [(0, is_full)])


def test_rows_with_null_join_key_do_not_fan_out(spark, tmp_path):
    logins = [make_event("login", f"{D1} 10:00", None)] * 3 + [
        make_event("login", f"{D1} 10:00", "a", date_utc=None)
    ] * 2
    joins = [
        make_event(JOIN, f"{D1} 10:00", "b", room, entry_fee=fee)
        for room in ("r", None)
        for fee in (1, 2)
    ]
    pq.write_table(make_events_table(logins + joins), tmp_path / "game_events.parquet")
    expected = [
        ("fct_daily_player", 1, 2),
        ("fct_daily_player", 16, 1),
        ("fct_rooms", 1, 1),
        ("fct_rooms", 2, 1),
    ]
    assert_rows_equal(legacy_multipliers(spark, str(tmp_path)), expected)
