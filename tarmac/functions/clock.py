"""Date and time arithmetic.

Schedules and observations use timezone-naive wall-clock times, so every day has 24 hours. Times are
compared as whole hours or minutes since the Unix epoch, independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60

# Display names of weekdays (Monday is 0), seasons and months.
DAY_NAMES = dict(
    enumerate(
        ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
    )
)
SEASON_NAMES = dict(enumerate(("Winter", "Spring", "Summer", "Fall"), start=1))
MONTH_NAMES = dict(
    enumerate(
        (
            "Jan",
            "Feb",
            "Mar",
            "Apr",
            "May",
            "Jun",
            "Jul",
            "Aug",
            "Sep",
            "Oct",
            "Nov",
            "Dec",
        ),
        start=1,
    )
)

# Inclusive hour ranges for early morning, morning, afternoon and evening.
DAY_PARTS = ((0, 5), (6, 11), (12, 17), (18, 21))


def season(month: Column) -> Column:
    """Return the season number, from 1 (December to February) to 4 (September to November)."""
    return (F.floor(month % 12 / 3) + 1).cast("int")


def date_parts(date: Column) -> dict[str, Column]:
    """Return the calendar columns for a flight date, for use with ``withColumns``."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day_of_week": F.weekday(date),
        "day_of_month": F.dayofmonth(date),
        "season": season(F.month(date)),
    }


def hhmm_to_hour(hhmm: Column) -> Column:
    """Extract the hour from an HHMM time such as 1435. Midnight written as 2400 returns 24."""
    return F.floor(hhmm / 100).try_cast("int")


def is_valid_hhmm(hhmm: Column) -> Column:
    """Check whether the value is a whole number from 0 to 2400."""
    return hhmm.between(0, 2400) & (hhmm == F.rint(hhmm))


def time_of_day(hour: Column) -> Column:
    """Return the index of the ``DAY_PARTS`` range containing the hour, or 4 (night) if there is none."""
    cases = [
        F.when(hour.between(start, end), index)
        for index, (start, end) in enumerate(DAY_PARTS)
    ]
    return F.coalesce(*cases, F.lit(len(DAY_PARTS)))


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return year * 12 + month - 1


def epoch_hour(date: Column, hour: Column) -> Column:
    return F.unix_date(date).cast("bigint") * 24 + hour


def epoch_minute(date: Column, hhmm: Column) -> Column:
    return epoch_hour(date, hhmm_to_hour(hhmm)) * 60 + (hhmm % 100).try_cast("int")


def minute_to_timestamp(minutes: Column) -> Column:
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL 1 MINUTE") * minutes
    )


def hour_to_timestamp(hours: Column) -> Column:
    return minute_to_timestamp(hours * 60)


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))
