"""As-of (point-in-time) join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from arenamart.functions.values import known
from arenamart.operators.joins import null_safe_join
from arenamart.operators.ordered import OrderedGroups, previous_non_null
from arenamart.scratch import materialize


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the latest `history` row for each row's key, at or before its `time_col`, as the struct `output_col`.

    Ties are broken by the largest values in the remaining history columns, compared left to right. Null keys and
    times never match. Both sides are unioned into one timeline to avoid joining each row to its entire history.
    """
    join_cols = [*keys, time_col]
    value_cols = [column for column in history.columns if column not in join_cols]
    probes = df.select(*join_cols, lit(True).alias("_is_question"))
    timeline = (
        history.withColumn("_is_question", lit(False))
        .unionByName(probes, allowMissingColumns=True)
        .filter(known(*join_cols))
        .distinct()
    )
    record = when(~col("_is_question"), struct(time_col, *value_cols))
    ordered = OrderedGroups.of(
        materialize(timeline, "timeline"), keys, [time_col, "_is_question", *value_cols]
    )
    matches = (
        ordered.with_columns(**{output_col: previous_non_null(record)})
        .rows.filter("_is_question")
        .select(*join_cols, output_col)
    )
    return null_safe_join(df, matches, join_cols, "left")
