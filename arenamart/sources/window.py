"""The date and time ranges of the event log that an incremental refresh reads."""

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub

from arenamart.functions.times import HOUR, floor_time, shift_time, utc, utc_date

# By default a refresh covers yesterday and today and, if hourly, the last two whole hours.
LOOKBACK_DAYS = 1
LOOKBACK_HOURS = 2


class Lookback(NamedTuple):
    """The lookback period of a scheduled run: whole `hours` of event time and `days` of partition dates."""

    hours: int = LOOKBACK_HOURS
    days: int = LOOKBACK_DAYS


DEFAULT_LOOKBACK = Lookback()


@dataclass(frozen=True)
class RefreshWindow:
    """A range of partition dates and a range of event times. All bounds are inclusive."""

    start_date: date
    end_date: date
    start_time: datetime
    end_time: datetime

    @classmethod
    def at(cls, run_time: datetime, lookback: Lookback = DEFAULT_LOOKBACK) -> Self:
        """Return the window for a run started at `run_time`. The date range always covers the time range."""
        if min(lookback) < 0:
            raise ValueError(f"A run cannot look forward: {lookback}")
        end_time = utc(run_time).replace(minute=0, second=0, microsecond=0)
        start_time = end_time - timedelta(hours=lookback.hours)
        run_date = end_time.date()
        return cls(
            min(run_date - timedelta(days=lookback.days), start_time.date()),
            run_date,
            start_time,
            end_time,
        )

    def __str__(self) -> str:
        return f"dates {self.start_date} to {self.end_date} and times {self.start_time} to {self.end_time}"

    def narrowed_to_times(self) -> Self:
        """Return a copy restricted to the dates that overlap the time range."""
        return replace(
            self,
            start_date=max(self.start_date, utc(self.start_time).date()),
            end_date=min(self.end_date, utc(self.end_time).date()),
        )

    def has_date(self, column: str = "date_utc") -> Column:
        """Return a predicate for rows within the date range. On a day-partitioned table this prunes partitions."""
        return col(column).between(self.start_date, self.end_date)

    def has_event(self) -> Column:
        """Return a predicate for events within both the date range and the time range."""
        return self.has_date() & self.has_time()

    def has_time(self) -> Column:
        return col("timestamp_utc").between(utc(self.start_time), utc(self.end_time))


def date_bounds(run_time: Column | str, days: int = LOOKBACK_DAYS) -> dict[str, Column]:
    """Return the default `start_date` and `end_date` expressions for a column of run times."""
    run_date = utc_date(run_time)
    return {"start_date": date_sub(run_date, days), "end_date": run_date}


def hour_bounds(
    run_time: Column | str, hours: int = LOOKBACK_HOURS
) -> dict[str, Column]:
    """Return the default `start_time` and `end_time` expressions for a column of run times."""
    run_hour = floor_time(run_time, HOUR)
    return {"start_time": shift_time(run_hour, -hours * HOUR), "end_time": run_hour}
