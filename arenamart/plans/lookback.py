"""Estimate the lookback window for scheduled runs from observed event arrival delays."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros

from arenamart.functions.times import HOUR
from arenamart.functions.values import known, integer_divide
from arenamart.operators.ranks import cumulative_distribution
from arenamart.sources.window import LOOKBACK_HOURS


def estimate_lookback_hours(events: DataFrame, target_coverage: float) -> int:
    """Return the `target_coverage` quantile of non-null delays, rounded up to hours and at least `LOOKBACK_HOURS`."""
    delay_micros = unix_micros("arrived_at") - unix_micros("timestamp_utc")
    delay_hours = greatest(
        integer_divide(delay_micros + (HOUR - 1), HOUR), lit(LOOKBACK_HOURS)
    ).alias("hours")
    delay_distribution = cumulative_distribution(
        events.filter(known("arrived_at", "timestamp_utc")).select(delay_hours),
        [],
        "hours",
    )
    sufficient_lookbacks = delay_distribution.filter(
        col("at_or_below") >= col("group_size") * Decimal(str(target_coverage))
    )
    return sufficient_lookbacks.agg(F.min("hours")).first()[0] or LOOKBACK_HOURS
