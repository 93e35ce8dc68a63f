"""Edge-case tests for the reports and audits, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from arenamart.analytics.economy import compute_coin_economy, spender_deciles
from arenamart.analytics.engagement import (
    compute_player_growth_accounting,
    compute_rolling_active_players,
)
from arenamart.analytics.revenue import compute_revenue_recognition
from arenamart.analytics.sessions import build_player_sessions
from arenamart.analytics.tournaments import concurrent_open_rooms, room_fill_times
from arenamart.functions.events import CLOSE, JOIN, PURCHASE
from arenamart.functions.times import utc
from arenamart.quality.audits import balance_ledger_breaks, room_position_audit
from tests.support import assert_rows_equal, make_event, make_events_df

DAY = "2024-03-01"


def test_session_times_out_at_exactly_thirty_minutes_ignoring_close_events(spark):
    timeline = [
        (JOIN, "10:00"),
        (JOIN, "10:29:59.999999"),
        (CLOSE, "10:45"),
        (JOIN, "10:59:59.999999"),
    ]
    sessions_df = build_player_sessions(
        make_events_df(
            spark,
            [
                make_event(event_name, f"{DAY} {time}", "a", "r")
                for event_name, time in timeline
            ],
        )
    )
    assert_rows_equal(
        sessions_df.select(
            "session_no", "event_count", "rooms_joined", "pause_seconds"
        ),
        [(1, 2, 1, None), (2, 1, 1, 1800)],
    )


def test_weekly_active_count_excludes_player_after_seven_days(spark):
    login_dates = {"a": "2024-03-01", "b": "2024-03-07", "c": "2024-03-08"}
    counts_df = compute_rolling_active_players(
        make_events_df(
            spark,
            [make_event("login", day, player) for player, day in login_dates.items()],
        )
    )
    assert_rows_equal(
        counts_df.selectExpr("day(date_utc)", "active_7d", "active_28d"),
        [(1, 1, 1), (7, 2, 2), (8, 2, 3)],
    )


def test_growth_accounting_spans_year_boundary_and_skips_empty_weeks(spark):
    logins = [
        ("a", "2024-12-29"),
        ("b", "2024-12-29"),
        ("a", "2024-12-30"),
        ("a", "2025-01-05"),
        ("b", "2025-01-13"),
    ]
    assert_rows_equal(
        compute_player_growth_accounting(
            make_events_df(
                spark, [make_event("login", day, player) for player, day in logins]
            )
        ),
        [
            (date(2024, 12, 23), 2, 2, 0, 0, 0),
            (date(2024, 12, 30), 1, 0, 1, 0, 1),
            (date(2025, 1, 13), 1, 0, 0, 1, 0),
        ],
    )


def test_payers_with_tied_revenue_are_split_across_deciles(spark):
    prices = {"a": 4, "b": 2, "c": 2, "d": 2, "refunded": -1}
    purchases = [
        make_event(PURCHASE, DAY, player, price_usd=Decimal(price))
        for player, price in prices.items()
    ]
    assert_rows_equal(
        spender_deciles(make_events_df(spark, purchases)).select(
            "decile", "players", "cumulative_share"
        ),
        [(1, 1, 0.4), (3, 1, 0.6), (6, 1, 0.8), (8, 1, 1.0)],
    )


def test_coin_balances_are_forward_filled_for_inactive_players(spark):
    balances = [("a", 1, 100), ("b", 1, 5), ("a", 2, None), ("b", 3, 7)]
    logins = [
        make_event("login", f"2024-03-0{day}", player, balance_before=coins)
        for player, day, coins in balances
    ]
    coins_held_df = compute_coin_economy(make_events_df(spark, logins)).selectExpr(
        "day(date_utc)", "coins_held"
    )
    assert_rows_equal(coins_held_df, [(1, 105), (2, 105), (3, 107)])


def test_room_open_interval_excludes_close_time(spark):
    room_intervals = {
        "long": ("09:30", "12:00"),
        "first": ("10:10", "10:20"),
        "second": ("10:20", "11:10"),
    }
    events = [
        make_event(event_name, f"{DAY} {time}", "a", room)
        for room, times in room_intervals.items()
        for event_name, time in zip((JOIN, CLOSE), times, strict=True)
    ]
    expected_by_hour = {
        "09:00": (1, 0, 1),
        "10:00": (2, 1, 2),
        "11:00": (0, 1, 2),
        "12:00": (0, 1, 0),
    }
    assert_rows_equal(
        concurrent_open_rooms(make_events_df(spark, events)),
        [(utc(f"{DAY} {hour}"), *counts) for hour, counts in expected_by_hour.items()],
    )


def test_room_fill_times_deduplicate_retried_join_events(spark):
    joins = [
        ("a", "full", "10:00:00"),
        ("a", "full", "10:00:05"),
        ("b", "full", "10:00:40.9"),
        ("a", "open", "10:00"),
    ]
    events = [
        make_event(
            JOIN, f"{DAY} {time}", player, room, tournament_id="t", players_capacity=2
        )
        for player, room, time in joins
    ]
    assert_rows_equal(
        room_fill_times(make_events_df(spark, events)), [("t", 2, 1, 40, 40)]
    )


def test_position_audit_allows_tied_scores_in_any_order(spark):
    results = {"a": (50, 1), "b": (50, 0), "c": (10, 1)}
    close_events = [
        make_event(CLOSE, DAY, player, "r", score=score, position=position)
        for player, (score, position) in results.items()
    ]
    assert_rows_equal(
        room_position_audit(make_events_df(spark, close_events)),
        [("r", "c", 10, 1, 2, 2)],
    )


def test_ledger_audit_ignores_duplicates_and_flags_balance_mismatches(spark):
    join_event = make_event(
        JOIN, f"{DAY} 10:00", "a", balance_before=100, coins_spent=10
    )
    logins = [
        make_event("login", f"{DAY} {time}", "a", balance_before=coins)
        for time, coins in [("11:00", 90), ("12:00", 590)]
    ]
    breaks_df = balance_ledger_breaks(
        make_events_df(spark, [join_event, join_event, *logins])
    )
    assert_rows_equal(breaks_df, [("a", 2, 1, 500, 500, utc(f"{DAY} 12:00"))])


def test_revenue_recognition_is_fifo_and_ignores_excess_spend(spark):
    def make_purchase_event(time: str, coins: int, price: str) -> dict:
        return make_event(
            PURCHASE,
            f"2024-03-{time}",
            "a",
            coins_claimed=coins,
            price_usd=Decimal(price),
        )

    def make_spend_event(time: str, coins: int) -> dict:
        return make_event(JOIN, f"2024-03-{time}", "a", "r", coins_spent=coins)

    events = [
        make_spend_event("01 09:00", 500),
        make_spend_event("01 10:00", 50),
        make_purchase_event("01 10:00", 100, "4.00"),
        make_purchase_event("01 10:00", 100, "1.00"),
    ]
    events += [
        make_spend_event("02 10:00", 75),
        make_spend_event("03 10:00", 999),
        make_spend_event("04 10:00", 5),
        *[make_purchase_event("05 10:00", 10, "3.00")] * 2,
    ]
    expected = [
        (1, 5, 50, 0.5, 150, 4.5),
        (2, 0, 75, 1.5, 75, 3.0),
        (3, 0, 75, 3.0, 0, 0.0),
        (5, 6, 0, 0.0, 20, 6.0),
    ]
    daily_revenue_df = compute_revenue_recognition(make_events_df(spark, events))
    assert_rows_equal(
        daily_revenue_df,
        [("a", date(2024, 3, day), *metrics) for day, *metrics in expected],
    )
