"""The US federal holiday calendar and the peak travel window around each holiday."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import indicator, isin_integers, or_zero, ratio
from tarmac.operators.relational import collect_bounded, stack
from tarmac.operators.reports import delay_counts, delay_rate
from tarmac.storage import checkpoint, materialize

HOLIDAY_WINDOW_DAYS = 2

# The calendar has about 15 holidays per year, regardless of the number of flights.
MAX_HOLIDAYS = 100_000

# Values are (month, day, weekday). A floating holiday falls on the given weekday on or after that date.
FEDERAL_HOLIDAYS = {
    "New Year's Day": (1, 1, None),
    "Martin Luther King Jr. Day": (1, 15, "Monday"),
    "Washington's Birthday": (2, 15, "Monday"),
    "Memorial Day": (5, 25, "Monday"),
    "Juneteenth": (6, 19, None),
    "Independence Day": (7, 4, None),
    "Labor Day": (9, 1, "Monday"),
    "Columbus Day": (10, 8, "Monday"),
    "Veterans Day": (11, 11, None),
    "Thanksgiving Day": (11, 22, "Thursday"),
    "Christmas Day": (12, 25, None),
}
FIRST_YEAR_OBSERVED = {"Juneteenth": 2021}

_SATURDAY, _SUNDAY = 5, 6


def federal_holidays(df: DataFrame) -> DataFrame:
    """Return the actual and observed federal holiday dates for the years in the ``year`` column of ``df``."""
    # Include the following year, because a Saturday New Year's Day is observed on December 31.
    years = df.select("year").distinct()
    years = years.withColumn("of_year", F.explode(F.array("year", F.col("year") + 1)))
    holidays = [
        {"name": name, "date": _holiday_date(name, F.col("of_year"))}
        for name in FEDERAL_HOLIDAYS
    ]

    name, date = F.col("name"), F.col("date")
    observed_offset = F.when(F.weekday(date) == _SATURDAY, -1).when(
        F.weekday(date) == _SUNDAY, 1
    )
    date_variants = [
        {"holiday_date": date, "holiday_name": name},
        {
            "holiday_date": F.date_add(date, observed_offset),
            "holiday_name": F.concat(name, F.lit(" (observed)")),
        },
    ]
    calendar = stack(stack(years, ["year"], holidays), ["year"], date_variants)
    return materialize(
        calendar.filter(F.year("holiday_date") == F.col("year")).drop("year")
    )


def _holiday_date(name: str, year: Column) -> Column:
    month, day, weekday = FEDERAL_HOLIDAYS[name]
    date = F.make_date(year, F.lit(month), F.lit(day))
    if weekday:
        date = F.next_day(F.date_sub(date, 1), weekday)
    return F.when(year >= FIRST_YEAR_OBSERVED.get(name, 1), date)


def holidays_in_years(calendar: DataFrame, df: DataFrame) -> DataFrame:
    """Filter the calendar to the years in the ``year`` column of ``df``."""
    years = df.select("year").distinct()
    return calendar.join(years, F.year("holiday_date") == F.col("year"), "left_semi")


def holiday_windows(
    holidays: DataFrame, window_days: int = HOLIDAY_WINDOW_DAYS
) -> DataFrame:
    """Explode each holiday into one row per ``fl_date`` within ``window_days`` of it."""
    window_dates = F.sequence(
        F.date_sub("holiday_date", window_days), F.date_add("holiday_date", window_days)
    )
    return holidays.withColumn("fl_date", F.explode(window_dates))


def add_holiday_flag(
    flights: DataFrame, holidays: DataFrame, window_days: int = HOLIDAY_WINDOW_DAYS
) -> DataFrame:
    """Add ``is_holiday``, which is 1 if ``fl_date`` is within ``window_days`` of a holiday."""
    dates = collect_bounded(
        holidays.select(F.unix_date("holiday_date")), MAX_HOLIDAYS, "holidays"
    )
    epoch_days = sorted(
        {
            date + offset
            for (date,) in dates
            for offset in range(-window_days, window_days + 1)
        }
    )
    # Compare dates as epoch hours of type long. For ints, Spark generates a switch too large for the JVM to compile.
    in_holiday_window = isin_integers(
        "unix_date(fl_date) * 24L", [day * 24 for day in epoch_days]
    )
    return flights.withColumn("is_holiday", indicator(in_holiday_window))


def holiday_impact(
    flights: DataFrame, calendar: DataFrame, window_days: int = HOLIDAY_WINDOW_DAYS
) -> DataFrame:
    """Compare each holiday window's delay rate with that year's non-holiday baseline, using daily counts."""
    daily_counts = checkpoint(delay_counts(flights, ["fl_date", "year"]))
    holidays = holidays_in_years(calendar, daily_counts)
    holiday_rates = (
        holiday_windows(holidays, window_days)
        .join(daily_counts, "fl_date", "left")
        .groupBy("holiday_date", "holiday_name")
        .agg(
            *[
                or_zero(F.sum(name)).alias(name)
                for name in ("total_flights", "delayed_flights")
            ]
        )
        .select("*", delay_rate(), F.year("holiday_date").alias("year"))
    )
    baseline_rates = (
        add_holiday_flag(daily_counts, holidays, window_days)
        .filter(F.col("is_holiday") == 0)
        .groupBy("year")
        .agg(
            ratio(F.sum("delayed_flights"), F.sum("total_flights")).alias(
                "ordinary_rate"
            )
        )
    )
    return holiday_rates.join(baseline_rates, "year", "left").drop("year")
