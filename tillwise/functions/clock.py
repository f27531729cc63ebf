"""Date and time arithmetic on store-local wall-clock time.

Timestamps are time zone naive and are never converted here, so results do not depend on the
session time zone or on daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc, weekday

from tillwise.functions import ColumnOrName, column

# The origin precedes every real timestamp, so truncating fractional seconds always rounds down.
CLOCK_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_clock_seconds(ts: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since ``CLOCK_ORIGIN``, for computing differences."""
    return (column(ts) - expr(CLOCK_ORIGIN)).cast("bigint")


def truncate_to_second(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return expr(CLOCK_ORIGIN) + to_clock_seconds(ts).cast("interval second")


def to_calendar_date(ts: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return column(ts).cast("date")


def to_week_start(date: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def is_weekend(date: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(date) >= 5
