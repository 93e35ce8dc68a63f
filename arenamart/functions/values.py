"""Column helpers for null handling, flags and exact arithmetic."""

import operator
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

MONEY_TOTAL_TYPE = "decimal(28,2)"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


@cache
def known(*names: str) -> Column:
    """Return a predicate that all named columns are non-null. Unlike `dropna`, it is pushed down to Parquet."""
    return reduce(operator.and_, (col(name).isNotNull() for name in names))


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def presence_flag(value: Column | str) -> Column:
    return flag(as_column(value).isNotNull())


def capacity_flag(players: Column | str, capacity: Column | str) -> Column:
    """Return 1 if `players` is at least `capacity`, otherwise 0. A room with null capacity is never flagged as full."""
    return flag(coalesce_zero(players) >= as_column(capacity))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def sum_money(value: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 for empty or all-null input."""
    return total(value).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding, returning null where the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers, truncating toward zero. Avoids the precision loss of casting to double."""
    return call_function("div", numerator, lit(denominator))
