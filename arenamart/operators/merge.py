"""Upserts and change detection for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from arenamart.functions.values import known
from arenamart.operators.joins import null_safe_join, semi_join, anti_join
from arenamart.operators.lookup import filter_possible_matches


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    match_nulls: bool = True,
) -> DataFrame:
    """Return `target` with `source` upserted into it. `source` must have one row per key. Nothing is deleted.

    Matched rows take `update_columns` (all columns by default) from the source row, including null values.
    If `match_nulls` is False, null keys never match, as in SQL MERGE, so those rows are always inserted.
    """
    unknown_cols = set(update_columns or ()) - set(target.columns)
    if unknown_cols:
        raise ValueError(
            f"Cannot update columns that the table lacks: {sorted(unknown_cols)}"
        )

    matchable = source if match_nulls else source.filter(known(*keys))
    unmatched = anti_join(target, matchable, keys)
    preserved_cols = (
        []
        if update_columns is None
        else [name for name in target.columns if name not in (*keys, *update_columns)]
    )
    if not preserved_cols:
        return unmatched.unionByName(source)

    def preserve_if_matched(name: str) -> Column:
        return when(col("_old").isNotNull(), col("_old")[name]).otherwise(col(name))

    matched = semi_join(target, matchable, keys).select(
        *keys, struct(*preserved_cols).alias("_old")
    )
    upserted = null_safe_join(source, matched, keys, "left").withColumns(
        {name: preserve_if_matched(name) for name in preserved_cols}
    )
    return unmatched.unionByName(upserted.drop("_old"))


def find_changed_keys(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that are new or modified in `after`, with a `change_kind` of 'inserted' or 'updated'."""
    values = struct(*(name for name in after.columns if name not in keys))
    before = filter_possible_matches(before, after, keys)
    joined = null_safe_join(
        after.select(*keys, values.alias("_new")),
        before.select(*keys, values.alias("_old")),
        keys,
        "left",
    )
    change_kind = when(col("_old").isNull(), "inserted").otherwise("updated")
    changed = joined.filter(~col("_new").eqNullSafe(col("_old")))
    return changed.select(*keys, change_kind.alias("change_kind"))
