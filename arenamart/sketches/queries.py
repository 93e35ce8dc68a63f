"""Predefined approximate queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from arenamart.scratch import scratch_path
from arenamart.sketches import audiences, distributions
from arenamart.sources.inputs import read_events
from arenamart.sources.tables import DayTable


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per tournament and day, then use the sketches to estimate daily and rolling player counts."""
    table = DayTable(spark, audiences.DAILY_AUDIENCES, scratch_path(spark, "sketches"))
    table.replace(audiences.daily_audiences(read_events(spark, data_dir)))
    return audiences.approx_active_players(table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the player overlap for each pair of tournaments."""
    return audiences.approx_audience_overlap(read_events(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score and play duration quantiles per tournament."""
    return distributions.approx_score_quantiles(read_events(spark, data_dir))


def approx_heavy_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's heavy hitters: accounts with a disproportionate share of its events."""
    return distributions.approx_heavy_players(read_events(spark, data_dir))
