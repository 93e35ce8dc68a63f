"""Hourly join forecasts per tournament, for room capacity planning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    try_divide,
    when,
)

from arenamart.functions.events import JOIN, is_kind
from arenamart.functions.times import HOUR, period_number, utc, utc_date
from arenamart.functions.values import known, coalesce_zero
from arenamart.scratch import materialize

FORECAST_HOURS = 7 * 24

# Weight of each week of history relative to the following week. All hours within a week have equal weight.
WEEKLY_DECAY = 0.5

_HOURS_PER_WEEK = 7 * 24
_SATURDAY = 5


def hourly_demand_forecast(
    events: DataFrame, cutoff: datetime, horizon_hours: int = FORECAST_HOURS
) -> DataFrame:
    """Return forecast and actual hourly joins over `horizon_hours` for each tournament seen before `cutoff`.

    `cutoff` must fall on an hour boundary. The forecast is the tournament's weekly volume times the hour's share of
    a week, both fitted on the full history with exponential decay. The shares are pooled across tournaments because
    a small tournament has too few joins to estimate its own seasonality.
    """
    cutoff_hour = period_number(lit(utc(cutoff)), HOUR)
    hour = col("hour_no")
    hourly_counts = (
        events.filter(is_kind(JOIN) & known("tournament_id", "timestamp_utc"))
        .groupBy("tournament_id", period_number("timestamp_utc", HOUR).alias("hour_no"))
        .agg(count("*").alias("joins"))
    )
    hourly_counts = materialize(hourly_counts, "hourly-joins")
    weight = F.pow(WEEKLY_DECAY, floor((cutoff_hour - hour - 1) / _HOURS_PER_WEEK))
    history = hourly_counts.filter(hour < cutoff_hour).withColumn(
        "joins", col("joins") * weight
    )

    total_weight = history.agg(
        _total_decay_weight((cutoff_hour - F.min(hour)) / _HOURS_PER_WEEK)
    ).scalar()
    volumes = history.groupBy("tournament_id").agg(
        F.sum("joins").alias("weighted_joins")
    )
    future_hours = volumes.withColumn(
        "hour_no", explode(sequence(cutoff_hour, cutoff_hour + horizon_hours - 1))
    )
    forecast = (
        col("weighted_joins")
        / total_weight
        * col("day_share")
        * col("hour_share")
        / _days_per_day_type()
    )
    return (
        future_hours.withColumns(_calendar_columns())
        .join(
            _compute_calendar_shares(history, "is_weekend", "day_share"),
            "is_weekend",
            "left",
        )
        .join(
            _compute_calendar_shares(history, "hour_of_day", "hour_share"),
            "hour_of_day",
            "left",
        )
        .join(hourly_counts, ["tournament_id", "hour_no"], "left")
        .select(
            "tournament_id",
            timestamp_micros(hour * HOUR).alias("hour_start"),
            coalesce_zero(forecast).alias("forecast_joins"),
            coalesce_zero("joins").alias("actual_joins"),
        )
    )


def _total_decay_weight(num_weeks: Column) -> Column:
    """Return the total decay weight of the latest `num_weeks` weeks. The oldest week may be partial."""
    oldest_weight = F.pow(WEEKLY_DECAY, floor(num_weeks))
    return (1 - oldest_weight) / (1 - WEEKLY_DECAY) + oldest_weight * (
        num_weeks - floor(num_weeks)
    )


def _calendar_columns() -> dict[str, Column]:
    weekday = F.weekday(utc_date(timestamp_micros(col("hour_no") * HOUR)))
    return {"is_weekend": weekday >= _SATURDAY, "hour_of_day": pmod("hour_no", 24)}


def _days_per_day_type() -> Column:
    return when(col("is_weekend"), 2).otherwise(5)


def _compute_calendar_shares(
    history: DataFrame, calendar_col: str, output_col: str
) -> DataFrame:
    """Return the share of all joins for each value of `calendar_col`. At most 24 rows, so safe to broadcast."""
    share = try_divide(F.sum("joins"), F.sum(F.sum("joins")).over(Window.partitionBy()))
    return broadcast(
        history.withColumns(_calendar_columns())
        .groupBy(calendar_col)
        .agg(share.alias(output_col))
    )
