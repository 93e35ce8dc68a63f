"""Event coverage of scheduled runs: which events fell within a run's window and which were missed.

Matching events to windows is a range join. Bucketing by booking date and event-time hour turns it into an
equi-join, so each event is compared only with the few runs whose window overlaps its bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    transform,
    unix_date,
)

from arenamart.functions.events import PURCHASE, on
from arenamart.functions.times import DAY, HOUR, floor_time, period_number, shift_time
from arenamart.functions.values import sum_money, total
from arenamart.operators.grain import fill_nulls_with_zero
from arenamart.operators.joins import null_safe_join
from arenamart.plans.schedule import (
    DAILY,
    SCHEDULE_OFFSETS,
    HOURLY,
    SELECTORS,
    SUCCESS,
    WINDOW_BOUNDS,
)
from arenamart.scratch import materialize
from arenamart.sources.window import (
    LOOKBACK_DAYS,
    LOOKBACK_HOURS,
    date_bounds,
    hour_bounds,
)

_BUCKET_KEYS = ("date_utc", "hour_no")


def resolve_run_windows(runs: DataFrame) -> DataFrame:
    """Fill each run's null window bounds with defaults derived from its start time."""
    default_bounds = date_bounds("started_at") | hour_bounds("started_at")
    return runs.withColumns(
        {name: coalesce(name, default) for name, default in default_bounds.items()}
    )


def refresh_windows(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's window and the number of events in it that had arrived when the run started."""
    windows = resolve_run_windows(runs)
    events = _with_hour_bucket(events)
    run_buckets = _join_runs_to_buckets(
        windows, events.select(*_BUCKET_KEYS).distinct()
    )
    covered_events = null_safe_join(
        events, run_buckets, _BUCKET_KEYS, where=_covers_event()
    )
    event_counts = covered_events.groupBy("run_id").agg(count("*").alias("event_count"))
    windows_with_counts = windows.select("run_id", "selector", *WINDOW_BOUNDS).join(
        event_counts, "run_id", "left"
    )
    return fill_nulls_with_zero(windows_with_counts, ["event_count"])


def events_missed_by_schedule(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Count events that no successful run covered, per selector and day. Days with missed events need a backfill."""
    events = _with_hour_bucket(events)
    buckets = materialize(
        events.groupBy(*_BUCKET_KEYS).agg(count("*").alias("event_count")),
        "event-cells",
    )
    run_buckets = _join_runs_to_buckets(
        resolve_run_windows(runs.filter(col("status") == SUCCESS)), buckets
    )

    exploded_selector = explode(lit(list(SELECTORS))).alias("selector")
    missed_events = null_safe_join(
        events.select("*", exploded_selector),
        run_buckets,
        ["selector", *_BUCKET_KEYS],
        "left_anti",
        _covers_event(),
    )
    return (
        missed_events.select(
            "selector",
            "date_utc",
            lit(1).alias("missed"),
            on(PURCHASE, "price_usd").alias("price"),
        )
        .unionByName(
            buckets.select(exploded_selector, "date_utc", "event_count"),
            allowMissingColumns=True,
        )
        .groupBy("selector", "date_utc")
        .agg(
            F.sum("event_count").alias("event_count"),
            total("missed").alias("missed_count"),
            sum_money("price").alias("missed_revenue"),
        )
    )


def date_window_coverage(events: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Count each day's arrivals and how many the next daily run covers with a lookback of `days`."""
    return _compute_window_coverage(
        events,
        "date_utc",
        date_bounds(_next_run_time(DAY, SCHEDULE_OFFSETS[DAILY]), days),
    )


def hour_window_coverage(events: DataFrame, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Count each hour's arrivals and how many the next hourly run covers with a lookback of `hours`."""
    return _compute_window_coverage(
        events,
        "timestamp_utc",
        hour_bounds(_next_run_time(HOUR, SCHEDULE_OFFSETS[HOURLY]), hours),
    )


def _next_run_time(period: int, offset: int) -> Column:
    """Return the first scheduled run time at or after an event's arrival."""
    return shift_time(
        floor_time(shift_time("arrived_at", period - offset - 1), period), offset
    )


def _compute_window_coverage(
    events: DataFrame, time_col: str, bounds: dict[str, Column]
) -> DataFrame:
    is_covered = col(time_col).between(*map(col, bounds))
    events_by_window = events.withColumns(bounds).groupBy(*bounds)
    return events_by_window.agg(
        count("*").alias("arrived_count"), count_if(is_covered).alias("caught_count")
    )


def _with_hour_bucket(events: DataFrame) -> DataFrame:
    return events.withColumn("hour_no", period_number("timestamp_utc", HOUR))


def _join_runs_to_buckets(windows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return one row per run and non-empty bucket that its window overlaps."""
    valid_windows = windows.filter(col("start_date") <= col("end_date"))
    day_numbers = sequence(unix_date("start_date"), unix_date("end_date"))
    run_days = valid_windows.withColumn(
        "date_utc", explode(transform(day_numbers, date_from_unix_date))
    )
    in_hour_range = col("hour_no").between(
        period_number("start_time", HOUR), period_number("end_time", HOUR)
    )
    overlaps = run_days.join(buckets, "date_utc").filter(
        (col("selector") != HOURLY) | in_hour_range
    )
    run_buckets = overlaps.select(
        *_BUCKET_KEYS, "run_id", "selector", "started_at", "start_time", "end_time"
    )
    return materialize(run_buckets, "run-cells")


def _covers_event() -> Column:
    """Return the condition for a run covering an event in one of its buckets. Only hourly runs check event time."""
    in_time_range = col("timestamp_utc").between(col("start_time"), col("end_time"))
    return (col("arrived_at") <= col("started_at")) & (
        (col("selector") != HOURLY) | in_time_range
    )
