"""Default dates for the predefined queries, chosen for an event log spanning 2023-12-15 to 2024-01-13.

The jobs and reports themselves take their dates as arguments.
"""

from datetime import date

from arenamart.functions.times import utc
from arenamart.sources.window import RefreshWindow

LAST_DAY = date(2024, 1, 13)

# The hourly run whose window spans the last midnight, the run before it, and the last three daily runs.
HOURLY_RUN_TIME = utc("2024-01-13 01:05")
PREVIOUS_HOURLY_RUN_TIME = utc("2024-01-13 00:05")
HOURLY_RUN_TIMES = (PREVIOUS_HOURLY_RUN_TIME, HOURLY_RUN_TIME)
DAILY_RUN_TIMES = (
    utc("2024-01-12 00:15"),
    utc("2024-01-13 00:15"),
    utc("2024-01-14 00:15"),
)

# Overnight time range for replaying scheduled runs.
NIGHT_START = utc("2024-01-12 23:00")
NIGHT_END = utc("2024-01-13 02:00")

# Start of the refresh outage, and the range to backfill afterwards.
OUTAGE_START = utc("2024-01-03 00:00")
BACKFILL_WINDOW = RefreshWindow(
    date(2024, 1, 1), date(2024, 1, 12), utc("2024-01-01"), utc("2024-01-13")
)

# The last week is the holdout period for the models. Rewards from before it are considered stale.
LAST_HISTORY_DAY = date(2024, 1, 6)
LAST_WEEK_START = utc("2024-01-07 00:00")
FORECAST_START = utc("2024-01-05 00:00")
