"""Exact quantiles and ranks that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from arenamart.operators.ordered import OrderedGroups, running_sum, group_aggregate
from arenamart.scratch import materialize


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct `value_col`, with cumulative counts and any extra `aggregates`.

    `tied` is the number of rows with that value, `at_or_below` is the number with that value or a smaller one,
    and `group_size` is the total row count of the group.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        count("*").alias("tied"), *aggregates
    )
    ordered = OrderedGroups.of(
        materialize(value_counts, "distribution"), keys, [value_col]
    )
    return ordered.with_columns(
        at_or_below=running_sum("tied"), group_size=group_aggregate(F.sum, "tied")
    ).rows


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate a `cumulative_distribution` to the smallest value with at least `percent`% of rows at or below it."""
    return F.min(
        when(col("at_or_below") * 100 >= col("group_size") * percent, col(value_col))
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Return one row per group, with a column for each named percentile."""
    quantile_cols = [
        quantile(value_col, percent).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        cumulative_distribution(df, keys, value_col).groupBy(*keys).agg(*quantile_cols)
    )


def with_rank_counts(ordered: OrderedGroups) -> DataFrame:
    """Add `group_size` and the number of rows strictly `below` and `above` each row by the first sort column."""
    row_number = running_sum(lit(1))
    row_count = group_aggregate(F.sum, lit(1))
    tie_groups = ordered.with_columns(
        _row_no=row_number, group_size=row_count
    ).subgroups()
    numbered_df = tie_groups.with_columns(_tie_no=row_number, _tied=row_count).rows
    below = col("_row_no") - col("_tie_no")
    above = col("group_size") - below - col("_tied")
    return numbered_df.withColumns({"below": below, "above": above}).drop(
        "_row_no", "_tie_no", "_tied"
    )
