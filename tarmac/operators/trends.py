"""On-time performance analytics: trends, subtotals, rankings, cancellations and delay propagation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import DAY_NAMES, month_index
from tarmac.functions.numeric import indicator, ratio
from tarmac.functions.parsing import to_date
from tarmac.operators.relational import dedupe_keep_last
from tarmac.operators.reports import (
    sum_delay_totals,
    delay_counts,
    delay_rate,
    delay_totals,
    lookup_airport,
)
from tarmac.schemas import FLIGHT_KEY, ROUTE

# Maps each cancellation reason code to its count column in the report.
CANCELLATION_REASONS = {
    "A": "by_carrier",
    "B": "by_weather",
    "C": "by_nas",
    "D": "by_security",
}


def _delay_rate_over(window) -> Column:
    return ratio(
        F.sum("delayed_flights").over(window), F.sum("total_flights").over(window)
    )


def airline_monthly_trend(flights: DataFrame) -> DataFrame:
    """Compute each airline's monthly delay rate and rank, with prior-month, prior-year and year-to-date rates."""
    monthly_rates = delay_counts(flights, ["airline_code", "year", "month"]).select(
        "*", delay_rate()
    )
    airline_window = Window.partitionBy("airline_code").orderBy(
        month_index(F.col("year"), F.col("month"))
    )
    return monthly_rates.withColumns(
        {
            "month_rank": F.rank().over(
                Window.partitionBy("year", "month").orderBy("delay_rate")
            ),
            "prev_month_rate": _delay_rate_over(airline_window.rangeBetween(-1, -1)),
            "prev_year_rate": _delay_rate_over(airline_window.rangeBetween(-12, -12)),
            "year_to_date_rate": _delay_rate_over(
                Window.partitionBy("airline_code", "year").orderBy("month")
            ),
        }
    )


def hour_weekday_heatmap(flights: DataFrame) -> DataFrame:
    """Pivot delay rates into one row per departure hour and one column per weekday."""
    weekday_rates = [
        F.avg(F.when(F.col("day_of_week") == day, F.col("is_delayed"))).alias(
            name.lower()
        )
        for day, name in DAY_NAMES.items()
    ]
    return flights.groupBy("dep_hour").agg(
        F.count("*").alias("total_flights"), *weekday_rates
    )


def delay_cube(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Cube delay totals by year, airline and origin state, pre-aggregating by route to limit row expansion."""
    route_totals = delay_totals(flights, ["year", "airline_code", *ROUTE])
    dimensions = ["year", "airline_code", "state"]
    return (
        lookup_airport(route_totals, airports, "origin", {"state": "state"})
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            *sum_delay_totals(),
            F.count_distinct(*ROUTE).alias("routes"),
        )
        .select(
            "total_level",
            *dimensions,
            "total_flights",
            "delayed_flights",
            delay_rate(),
            "total_delay_minutes",
            "routes",
        )
    )


def worst_routes_per_airline(
    flights: DataFrame, top: int = 10, min_flights: int = 20
) -> DataFrame:
    """Return each airline's ``top`` routes by delay rate, with its competitors' combined rate on each route."""
    route_window = Window.partitionBy(*ROUTE)

    def sum_other_airlines(col_name: str) -> Column:
        return F.sum(col_name).over(route_window) - F.col(col_name)

    rank_window = Window.partitionBy("airline_code").orderBy(
        F.desc("delay_rate"), F.desc("total_flights"), *ROUTE
    )
    metric_cols = ["total_flights", "delayed_flights", "delay_rate", "others_rate"]
    return (
        delay_counts(flights, ["airline_code", *ROUTE])
        .select("*", delay_rate())
        .withColumn(
            "others_rate",
            ratio(
                sum_other_airlines("delayed_flights"),
                sum_other_airlines("total_flights"),
            ),
        )
        .filter(F.col("total_flights") >= min_flights)
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top)
        .select("airline_code", "route_rank", *ROUTE, *metric_cols)
    )


def airport_rolling_delay_rate(
    flights: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute flight counts and delay rates per airport and day over calendar-day windows ending on that day."""
    airport_window = Window.partitionBy("origin").orderBy("day")
    rolling_cols = {}
    for days in window_days:
        rolling_window = airport_window.rangeBetween(1 - days, 0)
        rolling_cols[f"flights_{days}d"] = F.sum("total_flights").over(rolling_window)
        rolling_cols[f"delay_rate_{days}d"] = _delay_rate_over(rolling_window)
    daily_counts = delay_counts(flights, ["origin", "fl_date"]).withColumn(
        "day", F.unix_date("fl_date")
    )
    return daily_counts.withColumns(rolling_cols).drop("day")


def cancellation_report(raw_flights: DataFrame) -> DataFrame:
    """Count scheduled, cancelled and diverted flights per airline and month from the raw records."""
    flight_date = to_date(F.col("fl_date"))
    is_cancelled = F.col("cancelled") == 1
    code = F.col("cancellation_code")
    is_unknown_code = code.isNull() | ~code.isin(*CANCELLATION_REASONS)
    return (
        raw_flights.filter(F.isnotnull("airline_code") & flight_date.isNotNull())
        .groupBy(
            "airline_code",
            F.year(flight_date).alias("year"),
            F.month(flight_date).alias("month"),
        )
        .agg(
            F.count("*").alias("scheduled_flights"),
            F.count_if(is_cancelled).alias("cancelled_flights"),
            F.count_if(F.col("diverted") == 1).alias("diverted_flights"),
            *[
                F.count_if(is_cancelled & (code == key)).alias(name)
                for key, name in CANCELLATION_REASONS.items()
            ],
            F.count_if(is_cancelled & is_unknown_code).alias("by_unknown"),
        )
        .withColumn(
            "cancellation_rate", ratio("cancelled_flights", "scheduled_flights")
        )
    )


def delay_propagation_chains(flights: DataFrame) -> DataFrame:
    """Find chains of late-aircraft delays across consecutive legs with the same flight number.

    Records are first deduplicated with an aggregation, so each window partition contains only the distinct
    legs of one flight number on one day.
    """
    rotation_keys = ["fl_date", "airline_code", "fl_number"]
    records = flights.dropna(subset=["fl_number", "crs_dep_time"]).select(
        *FLIGHT_KEY, "row_id", "crs_dep_time", "dep_delay", "delay_due_late_aircraft"
    )
    leg_window = Window.partitionBy(*rotation_keys).orderBy("crs_dep_time", "row_id")
    delayed_by_prev_leg = (F.lag("dest").over(leg_window) == F.col("origin")) & (
        F.col("delay_due_late_aircraft") > 0
    )
    inherits_delay = F.col("inherits") == 1
    root_leg = F.struct("row_id", "origin", "dep_delay")
    running_window = leg_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        dedupe_keep_last(records, FLIGHT_KEY, "row_id")
        .withColumn("inherits", indicator(delayed_by_prev_leg))
        .withColumn(
            "root",
            F.last(F.when(~inherits_delay, root_leg), ignorenulls=True).over(
                running_window
            ),
        )
        .filter(inherits_delay)
        .groupBy(
            F.col("root.row_id").alias("root_row_id"),
            *rotation_keys,
            F.col("root.origin").alias("root_origin"),
            F.col("root.dep_delay").alias("root_dep_delay"),
        )
        .agg(
            F.count("*").alias("later_legs"),
            F.sum("delay_due_late_aircraft").alias("inherited_minutes"),
            F.max_by("dest", F.struct("crs_dep_time", "row_id")).alias("last_dest"),
        )
    )
