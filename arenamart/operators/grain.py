"""Helpers for aggregating and deduplicating to one row per key."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from arenamart.functions.values import coalesce_zero

Combiners = Mapping[str, Callable[[str], Column]]

# Approximate maximum number of rows per task in `repartition_for_grouping`.
TASK_ROWS = 500_000


def collapse_to_grain(
    df: DataFrame, keys: Sequence[str], combiners: Combiners
) -> DataFrame:
    """Aggregate to one row per key, applying each column's combiner and preserving its name.

    Sums, minima and maxima can be re-aggregated, so the same combiners work at every level of a multi-stage
    aggregation, in batch or streaming.
    """
    aggregates = [
        _combined(name, combine)
        for name, combine in combiners.items()
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates)


def count_duplicates(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per distinct combination of `columns`, with its row count in `copies`."""
    return df.groupBy(*columns).agg(count("*").alias("copies"), *aggregates)


def repartition_for_grouping(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition by nearly unique `keys` before grouping, sizing the partition count from `estimated_rows`.

    Otherwise Spark partially aggregates each input split in memory, however large, with almost no reduction in rows.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, -(-estimated_rows // TASK_ROWS)
    )
    return df.repartition(num_partitions, *keys)


def fill_nulls_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in the numeric `columns` with 0."""
    return df.withColumns({name: coalesce_zero(name) for name in columns})


@lru_cache(maxsize=256)
def _combined(name: str, combine: Callable[[str], Column]) -> Column:
    """Build an aliased aggregate expression.

    Cached because building a column takes several JVM calls, and streams need the same ones for every micro-batch.
    """
    return combine(name).alias(name)
