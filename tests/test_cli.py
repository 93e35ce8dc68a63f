import pyarrow.parquet as pq
import pytest

from arenamart.cli import main
from arenamart.facts.games import fct_games
from arenamart.facts.rooms import fct_rooms
from arenamart.functions.events import CLOSE, JOIN
from arenamart.functions.times import utc
from arenamart.plans.warehouse import Warehouse
from arenamart.sources.schemas import EVENT_COLUMNS
from tests.story import D2, EVENTS
from tests.support import (
    assert_rows_equal,
    make_event,
    make_events_df,
    make_events_table,
)


def write_upload(path, events):
    def format_field(value):
        return "" if value is None else str(value).removesuffix("+00:00")

    lines = [
        EVENT_COLUMNS,
        *([format_field(row.get(name)) for name in EVENT_COLUMNS] for row in events),
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(",".join(fields) + "\n" for fields in lines))


def test_build_load_backfill_and_check_end_to_end(spark, tmp_path):
    upload_args = ["--uploads", str(tmp_path / "uploads")]
    target_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--namespace",
        "from_cli",
    ]
    assert main(["check", *target_args]) == 1

    write_upload(tmp_path / "uploads" / "first.csv", EVENTS[:10])
    assert main(["build", *upload_args, *target_args]) == 0
    assert main(["check", *target_args]) == 0

    events = [*EVENTS, make_event(JOIN, f"{D2} 13:00", "d", room=None)]
    write_upload(tmp_path / "uploads" / "second.csv", events[10:])
    assert main(["load", *upload_args, *target_args]) == 0
    assert main(["backfill", *target_args, "--dates", str(D2), str(D2)]) == 0
    games = fct_games(make_events_df(spark, events))
    assert_rows_equal(spark.table("from_cli.fct_games").select(*games.columns), games)
    assert_rows_equal(
        spark.table("from_cli.fct_rooms").drop("storage_day"),
        fct_rooms(make_events_df(spark, events)),
    )
    assert main(["check", *target_args]) == 1


@pytest.mark.parametrize(
    "command", [["stream", "rooms", "--inbox"], ["run", "hourly", "--events"]]
)
def test_builds_rooms_from_parquet_events(spark, tmp_path, command):
    (tmp_path / "events").mkdir()
    pq.write_table(make_events_table(EVENTS), tmp_path / "events" / "all.parquet")
    assert (
        main(
            [
                *command,
                str(tmp_path / "events"),
                "--warehouse",
                str(tmp_path),
                "--namespace",
                "",
            ]
        )
        == 0
    )
    assert_rows_equal(
        Warehouse.at(spark, str(tmp_path)).rooms.read(),
        fct_rooms(make_events_df(spark, EVENTS)),
    )


def test_report_uses_as_of_option(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "report")
    main(
        [
            "report",
            "unclaimed_rewards",
            "--data",
            awkward_dir,
            "--as-of",
            "1900-01-01",
            "--output",
            output,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output).select("stale_coins").distinct(), [(0,)]
    )


def test_date_dependent_report_requires_as_of_for_events_from_another_year(
    spark, tmp_path
):
    events = [
        make_event(CLOSE, f"2031-05-0{day} 10:00", "a", f"r{day}", position=1)
        for day in (1, 2, 3)
    ]
    pq.write_table(make_events_table(events), tmp_path / "game_events.parquet")
    command = [
        "report",
        "return_after_losing_streak",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "report"),
    ]
    with pytest.raises(SystemExit, match="needs --as-of"):
        main(command)
    main([*command, "--as-of", "2031-05-03"])
    assert not spark.read.parquet(str(tmp_path / "report")).isEmpty()


@pytest.mark.parametrize(
    ("option", "rooms"),
    [([], 1), (["--lookback-hours", "6"], 2), (["--cover", "1"], 2)],
)
def test_longer_lookback_includes_late_arriving_join_event(
    spark, tmp_path, option, rooms
):
    late_event = make_event(
        JOIN, f"{D2} 06:10", "b", "late", arrived_at=utc(f"{D2} 12:00")
    )
    pq.write_table(
        make_events_table([make_event(JOIN, f"{D2} 05:00", "a", "early"), late_event]),
        tmp_path / "log.parquet",
    )
    target_args = ["--warehouse", str(tmp_path), "--namespace", ""]
    command = ["run", "hourly", "--events", str(tmp_path / "log.parquet"), *target_args]
    main([*command, "--clock", f"{D2}T06:05"])
    main([*command, "--clock", f"{D2}T12:05", *option])
    assert Warehouse.at(spark, str(tmp_path)).rooms.read().count() == rooms
