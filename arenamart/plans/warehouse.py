"""The warehouse: a container for the three persisted fact tables."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from arenamart.facts.daily_player import FCT_DAILY_PLAYER
from arenamart.facts.games import FCT_GAMES
from arenamart.facts.rooms import FCT_ROOMS
from arenamart.functions.times import utc_date
from arenamart.functions.values import total
from arenamart.sources.tables import DayTable, KeyedTable

TABLE_NAMES = (FCT_DAILY_PLAYER.name, FCT_GAMES.name, FCT_ROOMS.name)

# The columns summed into each table's `coins` and `outcomes` control totals.
_CONTROL_COLUMNS = {
    FCT_DAILY_PLAYER.name: ("coins_sink_tournaments", "matches_won_reward"),
    FCT_GAMES.name: ("entry_fee", "did_claim_reward"),
    FCT_ROOMS.name: ("total_coins_sink", "is_closed"),
}


@dataclass(frozen=True)
class Warehouse:
    daily_player: DayTable
    games: DayTable
    rooms: KeyedTable

    @classmethod
    def at(
        cls, spark: SparkSession, base_dir: str, namespace: str | None = None
    ) -> Self:
        """Return the warehouse in `base_dir`. If `namespace` is set, every write also updates the catalog."""
        return cls(
            DayTable(spark, FCT_DAILY_PLAYER, base_dir, namespace),
            DayTable(spark, FCT_GAMES, base_dir, namespace),
            KeyedTable(spark, FCT_ROOMS, base_dir, namespace),
        )

    @property
    def tables(self) -> tuple[DayTable | KeyedTable, ...]:
        return self.daily_player, self.games, self.rooms

    def read(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each table that has been built, keyed by table name."""
        return {
            table.spec.name: table.read() for table in self.tables if table.exists()
        }

    def control_totals(self) -> DataFrame:
        """Return the row count and two sums per table and day, to compare builds without a row-level diff."""
        return reduce(
            DataFrame.union,
            (_compute_control_totals(name, df) for name, df in self.read().items()),
        )


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    coins_col, outcomes_col = _CONTROL_COLUMNS[table_name]
    fact_date = (
        utc_date("room_open_time") if table_name == FCT_ROOMS.name else col("date_utc")
    )
    grouped = df.groupBy(
        lit(table_name).alias("table_name"), fact_date.alias("fact_date")
    )
    return grouped.agg(
        count("*").alias("row_count"),
        total(coins_col).alias("coins"),
        total(outcomes_col).alias("outcomes"),
    )
