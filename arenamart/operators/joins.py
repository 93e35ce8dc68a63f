"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns from `left`.

    Also use this to join per-key aggregates back to their source rows. A plain equi-join would share a stage
    with the aggregation, which prevents adaptive query execution (AQE) from splitting a skewed key across tasks.
    The null-safe join has its own shuffles, so it can always be split.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` with a null-safe key match in `right`."""
    return null_safe_join(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` without a null-safe key match in `right`."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def join_metrics(
    spine: DataFrame, keys: Sequence[str], *metric_dfs: DataFrame
) -> DataFrame:
    """Left join metric tables, each with one row per key, to `spine`. Rows with a null key get null metrics."""
    for metric_df in metric_dfs:
        spine = spine.join(metric_df, list(keys), "left")
    return spine
