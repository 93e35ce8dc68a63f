"""Check that streams of out-of-order edge-case events match the batch result after a mid-run failure and restart."""

import os
import random
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arenamart.facts.daily_player import fct_daily_player
from arenamart.facts.games import fct_games
from arenamart.facts.rooms import fct_rooms
from arenamart.functions.events import FINISH, JOIN
from arenamart.functions.times import utc
from arenamart.plans.rebuild import backfill
from arenamart.plans.warehouse import Warehouse
from arenamart.sources.inputs import stream_events
from arenamart.sqlspec import load_statement
from arenamart.streaming.activity import (
    SessionsStream,
    UnfinishedGamesStream,
    WindowActivityStream,
)
from arenamart.streaming.facts import (
    DailyPlayerStream,
    GamesStream,
    HourlyFactsStream,
    RoomsStream,
    WarehouseRoomsStream,
)
from arenamart.streaming.landing import DistinctEventsStream
from arenamart.streaming.streaks import CurrentStreaksStream
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    make_event,
    make_events_df,
    make_events_table,
)

JOBS = {
    "daily player": (
        "fct_daily_player",
        lambda spark, path: DailyPlayerStream(
            Warehouse.at(spark, path).daily_player, path
        ),
    ),
    "games": (
        "fct_games",
        lambda spark, path: GamesStream(Warehouse.at(spark, path).games, path),
    ),
    "warehouse rooms": (
        "fct_rooms",
        lambda spark, path: WarehouseRoomsStream(Warehouse.at(spark, path).rooms, path),
    ),
    "live rooms": ("fct_rooms", RoomsStream),
    "distinct events": ("distinct_events", DistinctEventsStream),
    "window activity": ("window_activity", WindowActivityStream),
    "sessions": ("live_sessions", SessionsStream),
    "unfinished games": ("unfinished_games", UnfinishedGamesStream),
    "current streaks": ("current_streaks", CurrentStreaksStream),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_exactly_once_after_failure_before_batch_commit(
    spark, tmp_path, name
):
    statement_name, make_job = JOBS[name]
    events = awkward.events(900, seed=4)
    random.Random(5).shuffle(events)
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    for file_index in range(3):
        pq.write_table(
            make_events_table(events[file_index::3]),
            input_dir / f"{file_index}.parquet",
        )
        os.utime(input_dir / f"{file_index}.parquet", (0, file_index * 10**8))
    stream_df = stream_events(spark, str(input_dir), files_per_batch=1)

    failing_job = make_job(spark, job_dir)
    original_apply = failing_job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("stopped")

    failing_job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        failing_job.drain(stream_df)
    assert_matches_sql(
        make_job(spark, job_dir).drain(stream_df),
        load_statement(statement_name),
        make_events_table(events),
    )


def test_batch_retry_repairs_incomplete_partition_and_preserves_others(spark, tmp_path):
    job = DailyPlayerStream(
        Warehouse.at(spark, str(tmp_path)).daily_player, str(tmp_path)
    )
    first_batch = [
        make_event("login", "2024-03-01 10:00", "a"),
        make_event("login", "2024-03-02 10:00", "a"),
    ]
    second_batch = [make_event("login", "2024-03-02 11:00", "b")]
    job.apply(make_events_df(spark, first_batch), 0)
    unaffected_files = list_data_files(f"{job.table.path}/date_utc={date(2024, 3, 1)}")

    job.log(make_events_df(spark, second_batch), 1)
    job.table.overwrite_days(fct_daily_player(make_events_df(spark, second_batch)))
    job.apply(make_events_df(spark, second_batch), 1)
    assert_rows_equal(
        job.read(), fct_daily_player(make_events_df(spark, first_batch + second_batch))
    )
    assert unaffected_files and unaffected_files <= list_data_files(job.table.path)


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = SessionsStream(spark, str(tmp_path))
    job.apply(
        make_events_df(
            spark,
            [
                make_event("login", f"2024-03-01 {time}", "a")
                for time in ("10:00", "10:30")
            ],
        ),
        0,
    )
    assert job.read().count() == 2
    job.apply(make_events_df(spark, [make_event(None, "2024-03-01 10:15", "a")]), 1)
    sessions_df = job.read().select("start_time", "end_time", "event_count")
    assert_rows_equal(
        sessions_df, [(utc("2024-03-01 10:00"), utc("2024-03-01 10:30"), 3)]
    )


def test_batch_does_not_read_older_session_partitions(spark, tmp_path):
    job = SessionsStream(spark, str(tmp_path))
    times = ["03-01 10:00", "03-05 23:50", "03-06 00:10", "03-06 00:20"]
    job.table = replace(job.table, snapshot_every=1)
    for batch_id, time in enumerate(times):
        job.apply(
            make_events_df(spark, [make_event("login", f"2024-{time}", "a")]), batch_id
        )
        if batch_id == 1:
            job.table = replace(job.table, snapshot_every=16)
            (old_sessions_file,) = tmp_path.glob(
                "sessions/snapshot=1/*2024-03-01/*.parquet"
            )
            old_sessions_file.write_text("made unreadable for this test")
    assert_rows_equal(
        job.table.read(since=date(2024, 3, 2)).select("event_count"), [(3,)]
    )


@pytest.mark.parametrize(
    "arrivals",
    [
        [
            ([(JOIN, "10:10")], 1),
            ([(FINISH, "10:25")], 0),
            ([(JOIN, "10:09:59.999999")], 1),
        ],
        [
            ([(FINISH, "08"), (FINISH, "10:20"), (FINISH, "12")], 0),
            ([(JOIN, "11:00")], 1),
            ([(JOIN, "10:10")], 0),
        ],
    ],
)
def test_out_of_order_join_and_finish_events_update_unfinished_games(
    spark, tmp_path, arrivals
):
    job = UnfinishedGamesStream(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_index, (event_specs, expected_count) in enumerate(arrivals):
        events = [
            make_event(event_name, f"2024-03-01 {time}", "a", "r")
            for event_name, time in event_specs
        ]
        pq.write_table(make_events_table(events), input_dir / f"{file_index}.parquet")
        assert (
            job.drain(stream_events(spark, str(input_dir)), state_partitions=1).count()
            == expected_count
        )


def test_stream_requires_seeding_before_writing_to_existing_warehouse(spark, tmp_path):
    join_events = [
        make_event(JOIN, "2024-03-01 10:00", player, "r", coins_spent=10)
        for player in "abc"
    ]
    warehouse = Warehouse.at(spark, str(tmp_path))
    history_df = make_events_df(spark, join_events[:2])
    input_dir = tmp_path / "inbox"
    backfill(history_df, warehouse)
    input_dir.mkdir()
    pq.write_table(make_events_table(join_events[2:]), input_dir / "0.parquet")
    job = HourlyFactsStream(warehouse, str(tmp_path / "job"))
    stream_df = stream_events(spark, str(input_dir))

    files_before = list_data_files(tmp_path)
    with pytest.raises(RuntimeError, match="Seed the stream"):
        job.drain(stream_df)
    assert list_data_files(tmp_path) == files_before
    for _ in range(2):
        job.seed(history_df)
        job.drain(stream_df)
    assert_rows_equal(
        warehouse.games.read(), fct_games(make_events_df(spark, join_events))
    )
    assert_rows_equal(
        warehouse.rooms.read(), fct_rooms(make_events_df(spark, join_events))
    )
