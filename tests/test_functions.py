from datetime import date

from pyspark.sql.functions import desc

from arenamart.functions.times import (
    HOUR,
    floor_time,
    seconds_between,
    pack_time_value,
    unpack_value,
    utc,
    utc_date,
)
from arenamart.sources.window import RefreshWindow, date_bounds, hour_bounds
from tests.support import assert_rows_equal, make_event, make_events_df, make_df


def test_timestamps_are_floored_and_durations_truncated_toward_zero(spark):
    df = make_df(
        spark, start=[utc("1969-12-31 23:59:59.5")], end=[utc("1969-12-31 23:59:58")]
    )
    assert_rows_equal(
        df.select(
            utc_date("start"),
            floor_time("start", HOUR),
            seconds_between("start", "end"),
        ),
        [(date(1969, 12, 31), utc("1969-12-31 23:00"), -1)],
    )


def test_pack_time_value_preserves_sort_order_and_round_trips(spark):
    times = [
        None,
        utc("0001-01-01"),
        utc("1970-01-01"),
        utc("1970-01-01 00:00:00.000001"),
        utc("9999-12-31"),
    ]
    values = [None, -(2**63), -1, 0, 2**63 - 1]
    pairs = make_df(
        spark,
        time=[time for time in times for _ in values],
        value=values * 5,
        place=list(range(25)),
    )
    packed = pack_time_value("time", "value")
    sorted_rows = (
        pairs.orderBy(packed, desc("place"))
        .select("place", unpack_value(packed))
        .collect()
    )
    assert [tuple(row) for row in sorted_rows] == list(enumerate(values * 5))


def test_refresh_window_bounds_match_in_python_and_spark(spark):
    run_time = utc("2024-03-01 01:05:22+00:00")
    expected = (
        date(2024, 2, 29),
        date(2024, 3, 1),
        utc("2024-02-29 23:00"),
        utc("2024-03-01 01:00"),
    )
    assert RefreshWindow.at(run_time) == RefreshWindow(*expected)
    bounds = (
        make_df(spark, clock=[run_time])
        .withColumns(date_bounds("clock") | hour_bounds("clock"))
        .drop("clock")
    )
    assert_rows_equal(bounds, [expected])


def test_narrowed_window_spans_two_dates_only_when_it_reaches_midnight():
    def get_day_range(run_time):
        window = RefreshWindow.at(utc(run_time)).narrowed_to_times()
        return window.start_date.day, window.end_date.day

    assert [
        get_day_range(f"2024-03-02 {time}") for time in ("00:05", "01:05", "02:05")
    ] == [(1, 2), (1, 2), (2, 2)]


def test_window_bounds_are_inclusive_with_microsecond_precision(spark):
    times = {
        "before": "09:59:59.999999",
        "start": "10:00",
        "end": "12:00",
        "after": "12:00:00.000001",
    }
    events = make_events_df(
        spark,
        [
            make_event("login", f"2024-03-01 {time}", name)
            for name, time in times.items()
        ],
    )
    events_in_window = events.filter(
        RefreshWindow.at(utc("2024-03-01 12:05")).has_event()
    )
    assert_rows_equal(events_in_window.select("player_id"), [("start",), ("end",)])
