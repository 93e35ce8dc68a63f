"""Approximate quantiles of scores and play durations, and daily heavy-hitter detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from arenamart.functions.events import FINISH, is_kind
from arenamart.functions.values import known
from arenamart.scratch import materialize

METRICS = ("score", "play_duration")
PERCENTILES = (10, 50, 90, 99)

# A KLL sketch of this size has a rank error below 0.1 percentage points.
_KLL_SIZE = 4096

# An account is a heavy hitter if it produces at least 1 / HEAVY_HITTER_DENOMINATOR of a day's events.
HEAVY_HITTER_DENOMINATOR = 1000
_COUNTERS_PER_HEAVY_HITTER = 16


def approx_score_quantiles(events: DataFrame) -> DataFrame:
    """Estimate score and play duration quantiles per tournament. Each estimate is an observed value."""
    finish_events = events.filter(is_kind(FINISH) & known("tournament_id"))
    metric_values = finish_events.unpivot(
        "tournament_id", list(METRICS), "metric", "value"
    ).filter(known("value"))
    ranks = lit([percentile / 100 for percentile in PERCENTILES])
    estimates = kll_sketch_get_quantile_bigint(
        kll_sketch_agg_bigint("value", _KLL_SIZE), ranks
    )
    percentile = get(lit(list(PERCENTILES)), col("index")).cast("long")
    return (
        metric_values.groupBy("tournament_id", "metric")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .select(
            "tournament_id",
            "metric",
            percentile.alias("pct"),
            "value_count",
            "estimate",
        )
    )


def approx_heavy_players(
    events: DataFrame, denominator: int = HEAVY_HITTER_DENOMINATOR
) -> DataFrame:
    """Return the accounts with at least 1 / `denominator` of a day's events, such as bots and shared IDs.

    The first pass counts each day's events in a fixed number of hash buckets, as in a count-min sketch. A heavy
    hitter's bucket always reaches the threshold, and at most `denominator` buckets per day can. The second
    pass counts only the accounts in those buckets, so few rows are shuffled and `estimated_events` is exact.
    """
    bucket = pmod(xxhash64("player_id"), _COUNTERS_PER_HEAVY_HITTER * denominator)
    bucketed_events = events.filter(known("date_utc", "player_id")).withColumn(
        "counter", bucket
    )
    daily_total = F.sum(count("*")).over(Window.partitionBy("date_utc"))
    bucket_counts = bucketed_events.groupBy("date_utc", "counter").agg(
        count("*").alias("events"), daily_total.alias("day_events")
    )
    meets_threshold = col("events") * denominator >= col("day_events")
    candidate_buckets = materialize(
        bucket_counts.filter(meets_threshold).drop("events"), "heavy-counters"
    )
    return (
        bucketed_events.join(candidate_buckets, ["date_utc", "counter"])
        .groupBy("date_utc", "player_id", "day_events")
        .agg(count("*").alias("events"))
        .filter(meets_threshold)
        .select(
            "date_utc",
            "player_id",
            col("events").alias("estimated_events"),
            "day_events",
        )
    )
