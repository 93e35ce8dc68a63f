from datetime import date

import pyarrow.parquet as pq
import pytest

from arenamart.facts.as_written import FCT_GAMES_LEGACY, FCT_ROOMS_LEGACY
from arenamart.facts.daily_player import fct_daily_player
from arenamart.facts.games import fct_games
from arenamart.facts.rooms import fct_rooms
from arenamart.functions.events import CLAIM, JOIN
from arenamart.functions.times import utc
from arenamart.operators.lookup import KeySet
from arenamart.plans import coverage, refresh, schedule
from arenamart.plans.rebuild import backfill, reprocess_late_events
from arenamart.plans.schedule import DAILY, HOURLY, run_selection
from arenamart.plans.warehouse import Warehouse
from arenamart.sources import files
from arenamart.sources.inputs import filter_arrived_by, scan_events
from arenamart.sources.sinks import write_table
from arenamart.sources.tables import DayTable, KeyedTable
from tests.story import D1, D2, EVENTS
from tests.support import (
    assert_rows_equal,
    list_data_files,
    make_event,
    make_events_df,
    make_events_table,
    corrupt_data_pages,
)


@pytest.fixture(scope="module")
def story(spark):
    return make_events_df(spark, EVENTS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path))


def test_scheduled_runs_match_full_build_and_write_only_selected_tables(
    story, warehouse
):
    for run_time in (
        f"{D1} 11:05",
        f"{D2} 00:05",
        f"{D2} 01:05",
        f"{D2} 06:05",
        f"{D2} 10:05",
        f"{D2} 10:05",
    ):
        run_selection(story, warehouse, HOURLY, utc(run_time))
    assert not warehouse.daily_player.exists()
    assert_rows_equal(warehouse.games.read(), fct_games(story))
    assert_rows_equal(warehouse.rooms.read(), fct_rooms(story))

    for run_time in (f"{D2} 00:15", "2024-03-03 00:15"):
        run_selection(story, warehouse, DAILY, utc(run_time))
    assert_rows_equal(warehouse.daily_player.read(), fct_daily_player(story))


def test_date_partitioned_refreshes_prune_other_partitions(
    spark, story, warehouse, tmp_path
):
    old_event = make_event("login", "2024-01-01 10:00", "a")
    write_table(
        make_events_df(spark, [old_event, *EVENTS]),
        str(tmp_path / "log"),
        partition_by=["date_utc"],
    )
    (old_file,) = list_data_files(tmp_path / "log" / "date_utc=2024-01-01")
    old_file.write_text("made unreadable for this test")

    events_df = scan_events(spark, str(tmp_path / "log"))
    run_time = utc(f"{D2} 00:15")
    backfill(make_events_df(spark, []), warehouse)
    refresh.refresh_daily_player(events_df, warehouse.daily_player, run_time)
    refresh.refresh_games(events_df, warehouse.games, run_time)
    assert_rows_equal(
        warehouse.daily_player.read(),
        fct_daily_player(filter_arrived_by(story, run_time)),
    )
    assert_rows_equal(
        warehouse.games.read(), fct_games(filter_arrived_by(story, run_time))
    )


def test_room_refresh_skips_processed_events_and_unaffected_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_join_event(time: str, player: str, room: str | None, **overrides) -> dict:
        return make_event(
            JOIN, f"2024-{time}", player, room, coins_spent=10, **overrides
        )

    run_time = utc("2024-03-01 12:00")
    old_events = [
        make_join_event("02-01 10:00", "a", "claimed"),
        make_join_event("02-02 10:00", "a", "quiet"),
        make_join_event("02-03 10:00", "a", None),
    ]
    old_events += [
        make_join_event("03-02 00:01", "a", "moves", arrived_at=utc("2024-02-20"))
    ]
    new_events = [
        make_event("login", "2024-02-28 10:00", "a"),
        make_event(CLAIM, "2024-03-01 11:00", "a", "claimed", coins_claimed=5),
    ]
    new_events += [
        make_join_event("03-01 11:00", "a", "claimed"),
        make_join_event("03-01 11:00", "b", None, entry_fee=7),
    ]
    new_events += [make_join_event("03-01 11:59", "b", "moves")]
    (tmp_path / "log").mkdir()
    for name, rows in (
        ("settled", old_events[:3]),
        ("fresh", old_events[3:] + new_events),
    ):
        pq.write_table(make_events_table(rows), tmp_path / "log" / f"{name}.parquet")
    events_df = scan_events(spark, str(tmp_path / "log"))
    refresh.refresh_rooms(events_df, warehouse.rooms, utc("2024-02-29"))
    (unaffected_partition,) = (
        path for path in warehouse.rooms.current_folders() if path.endswith("02-02")
    )
    corrupt_data_pages(tmp_path / "log" / "settled.parquet")

    def fail(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "write_bytes", fail)
        refresh.refresh_rooms(events_df, warehouse.rooms, run_time)
    assert_rows_equal(
        warehouse.rooms.read(), fct_rooms(make_events_df(spark, old_events))
    )
    refresh.refresh_rooms(events_df, warehouse.rooms, run_time)
    assert_rows_equal(
        warehouse.rooms.read(),
        fct_rooms(make_events_df(spark, old_events + new_events)),
    )
    assert unaffected_partition in warehouse.rooms.current_folders()


def test_event_is_assigned_to_first_run_at_or_after_arrival(spark):
    arrival_times = [utc(f"{D2} 00:{minute}") for minute in ("02", "05", "16")]
    events_df = make_events_df(
        spark,
        [
            make_event("login", f"{D1} 22:30", "a", arrived_at=time)
            for time in arrival_times
        ],
    )
    assert_rows_equal(
        coverage.date_window_coverage(events_df).drop("start_date"),
        [(D2, 2, 2), (date(2024, 3, 3), 1, 0)],
    )
    hourly_coverage_df = coverage.hour_window_coverage(events_df).drop("start_time")
    assert_rows_equal(
        hourly_coverage_df, [(utc(f"{D2} 00:00"), 2, 2), (utc(f"{D2} 01:00"), 1, 0)]
    )


def test_runs_without_events_leave_files_unchanged(story, warehouse, tmp_path):
    backfill(story, warehouse)
    files_before = list_data_files(tmp_path)
    for selector in (HOURLY, DAILY):
        run_selection(story, warehouse, selector, utc("2024-06-01 00:05"))
    assert list_data_files(tmp_path) == files_before


def test_run_can_be_retried_after_failing_between_tables(story, warehouse, monkeypatch):
    def fail(*args):
        raise OSError("stopped")

    run_time = utc(f"{D2} 01:05")
    run_selection(story, warehouse, HOURLY, utc(f"{D2} 00:05"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(schedule, "refresh_rooms", fail)
        run_selection(story, warehouse, HOURLY, run_time)
    run_selection(story, warehouse, HOURLY, run_time)
    assert_rows_equal(
        warehouse.games.read(), fct_games(filter_arrived_by(story, run_time))
    )
    assert_rows_equal(
        warehouse.rooms.read(), fct_rooms(filter_arrived_by(story, run_time))
    )


def test_backfill_without_window_overwrites_only_selected_tables(
    spark, story, warehouse
):
    backfill(story, warehouse, only=["fct_games"])
    backfill(make_events_df(spark, EVENTS[-2:]), warehouse, only=["fct_games"])
    assert list(warehouse.read()) == ["fct_games"]
    assert_rows_equal(
        warehouse.games.read().select("date_utc", "room_id"), [(D2, "r3")]
    )


def test_unknown_selector_raises(story, warehouse):
    with pytest.raises(ValueError, match="weekly"):
        run_selection(story, warehouse, "weekly", utc(f"{D2} 01:05"))


def test_reprocessing_late_events_reports_changes_and_is_idempotent(
    spark, story, warehouse
):
    late_join_event = make_event(
        JOIN, f"{D2} 00:15", "e", "r2", tournament_id="t2", arrived_at=utc("2024-03-09")
    )
    events_df = make_events_df(spark, [*EVENTS, late_join_event])
    run_time = utc(f"{D2} 01:05")
    backfill(story, warehouse)
    assert_rows_equal(
        reprocess_late_events(events_df, warehouse, run_time),
        [
            ("fct_daily_player", D2, "e", None, None, "inserted"),
            ("fct_games", D2, "e", "t2", "r2", "inserted"),
            ("fct_games", D2, "b", "t2", "r2", "updated"),
            ("fct_rooms", None, None, None, "r2", "updated"),
        ],
    )
    assert_rows_equal(reprocess_late_events(events_df, warehouse, run_time), [])


def test_legacy_refreshes_lose_earlier_games_and_players(spark, story, tmp_path):
    games_table = DayTable(spark, FCT_GAMES_LEGACY, str(tmp_path))
    rooms_table = KeyedTable(spark, FCT_ROOMS_LEGACY, str(tmp_path))
    for run_time in (f"{D1} 11:05", f"{D2} 00:05", f"{D2} 02:05", f"{D2} 10:05"):
        refresh.refresh_games_as_written(story, games_table, utc(run_time))
        refresh.refresh_rooms_as_written(story, rooms_table, utc(run_time))
    assert_rows_equal(
        games_table.read().select("date_utc", "player_id", "room_id"),
        [(D1, "a", "r2"), (D2, "c", "r3")],
    )
    assert_rows_equal(
        rooms_table.read().filter("room_id = 'r2'"),
        [
            (
                "r2",
                "t2",
                3,
                20,
                utc(f"{D2} 00:10"),
                utc(f"{D2} 00:20"),
                1,
                20,
                0,
                140.0,
                10.0,
                1,
                0,
            )
        ],
    )
