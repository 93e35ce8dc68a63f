"""Event type constants and column expressions for classifying events."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from arenamart.functions.values import as_column, flag

# Values of event_name emitted by the game. Other values are kept but get no special handling.
JOIN = "tournamentJoined"
FINISH = "tournamentFinished"
CLOSE = "tournamentRoomClosed"
CLAIM = "tournamentRewardClaimed"
PURCHASE = "purchase"

GAME_STAGES = (JOIN, FINISH, CLOSE, CLAIM)
WINNING_POSITION = 0


@cache
def is_kind(*kinds: str) -> Column:
    """Return whether `event_name` is one of `kinds`, or null if `event_name` is null."""
    return col("event_name").isin(*kinds)


def on(kind: str, value: Column | str) -> Column:
    """Return `value` for events of type `kind` and null otherwise, for use in conditional aggregation."""
    return when(is_kind(kind), as_column(value))


def is_win() -> Column:
    """Return 1 for the winning position and 0 otherwise, including when `position` is null."""
    return flag(col("position") == WINNING_POSITION)
