"""Day-of-week and time-of-day features for timestamps in seconds since an unknown epoch."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import band, flag

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Weekend days within the seven-day cycle, and the four time-of-day bins.
WEEKEND_DAYS = [6, 7]
HOUR_GROUP_EDGES = [0, 6, 12, 18, 24]
HOUR_GROUPS = ["Night", "Morning", "Afternoon", "Evening"]


def _floor_divide(seconds: Column, period: int) -> Column:
    """Floor-divide using integer arithmetic; ``floor(a / b)`` would convert to double."""
    return F.call_function("div", seconds, F.lit(period)) - flag(seconds % period < 0)


def elapsed_day(seconds: Column) -> Column:
    """Return the number of whole days since the epoch."""
    return _floor_divide(seconds, DAY_SECONDS)


def cycle_day(seconds: Column) -> Column:
    """Return the day of the week (1-7). Day 1 starts at second 86,400."""
    return (F.pmod(elapsed_day(seconds) - 1, 7) + 1).cast("int")


def cycle_hour(seconds: Column) -> Column:
    """Return the hour of the day (1-24)."""
    return (F.pmod(_floor_divide(seconds, HOUR_SECONDS), 24) + 1).cast("int")


def weekend_flag(day: Column) -> Column:
    """Return 1 for the last two days of the weekly cycle, otherwise 0."""
    return flag(day.isin(WEEKEND_DAYS))


def hour_group(hour: Column) -> Column:
    """Map an hour (1-24) to its six-hour time-of-day bin."""
    return band(hour, HOUR_GROUP_EDGES, HOUR_GROUPS)
