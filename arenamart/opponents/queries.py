"""Entry points that run the opponent analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from arenamart.opponents import pairs, skill, win_rank
from arenamart.sources.inputs import read_events


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head records for pairs of players who meet repeatedly."""
    return pairs.head_to_head(read_events(spark, data_dir))


def coplay_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rings of accounts that repeatedly join the same rooms."""
    return pairs.coplay_rings(read_events(spark, data_dir))


def player_win_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players with PageRank, giving more weight to wins over strong opponents."""
    return win_rank.player_win_rank(read_events(spark, data_dir))


def daily_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's daily Elo rating."""
    return skill.daily_skill_ratings(read_events(spark, data_dir))
