import logging
from datetime import date

from arenamart.functions.times import utc
from arenamart.quality.checks import run_check_suite, report_checks
from arenamart.sources.window import RefreshWindow
from tests.support import assert_rows_equal, make_df

OLD, RECENT = date(2024, 1, 1), date(2024, 3, 1)


def invalid_tables(spark):
    return {
        "fct_daily_player": make_df(
            spark, date_utc=[OLD, OLD, RECENT, RECENT, None], player_id=["a"] * 5
        ),
        "fct_rooms": make_df(spark, room_id=["r", "R", "r ", ""]),
    }


def test_refresh_window_applies_only_to_uniqueness_check(spark):
    assert_rows_equal(
        run_check_suite(
            invalid_tables(spark), RefreshWindow.at(utc("2024-03-02 00:15"))
        ),
        [
            ("fct_daily_player", "not_null", 1, False),
            ("fct_daily_player", "uniqueness", 1, False),
            ("fct_rooms", "not_null", 0, True),
            ("fct_rooms", "uniqueness", 0, True),
        ],
    )


def test_failures_are_logged_as_warnings(spark, caplog):
    report_checks(invalid_tables(spark))
    warnings = [
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.WARNING
    ]
    assert sorted(warnings) == [
        "fct_daily_player not_null: 1 failures",
        "fct_daily_player uniqueness: 2 failures",
    ]
