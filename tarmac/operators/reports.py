"""Aggregate reports for the dashboard.

Each report aggregates the flights before joining airports. With partial aggregation, a skewed key such
as a dominant airline or hub adds only one row per task to the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clock import DAY_NAMES, MONTH_NAMES, SEASON_NAMES
from tarmac.functions.numeric import (
    bin_right_closed,
    map_labels,
    ratio,
    round_half_even,
)
from tarmac.operators.joins import join_lookup_to_aggregates
from tarmac.operators.relational import stack
from tarmac.schemas import ROUTE

MIN_ROUTE_FLIGHTS = 50

# Maps each delay cause's report column to its (source column, chart label).
CAUSES = {
    "carrier_delay": ("delay_due_carrier", "Carrier"),
    "weather_delay": ("delay_due_weather", "Weather"),
    "nas_delay": ("delay_due_nas", "NAS / Air Traffic"),
    "security_delay": ("delay_due_security", "Security"),
    "late_ac_delay": ("delay_due_late_aircraft", "Late Aircraft"),
}

# Bin edges and labels for rain in mm and wind in mph.
RAIN_EDGES = (-0.01, 0, 0.1, 0.5, 1, 999)
RAIN_LABELS = ("None", "Trace", "Light", "Moderate", "Heavy")
WIND_EDGES = (-1, 10, 20, 30, 999)
WIND_LABELS = (
    "Calm (<10mph)",
    "Breezy (10-20mph)",
    "Windy (20-30mph)",
    "Very Windy (30+mph)",
)


def delay_counts(
    flights: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``total_flights``, ``delayed_flights`` and any extra aggregates per key."""
    return flights.groupBy(*keys).agg(
        F.count("*").alias("total_flights"),
        F.sum("is_delayed").alias("delayed_flights"),
        *extra_aggs,
    )


def delay_totals(flights: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return ``delay_counts`` plus ``total_delay_minutes``. Roll up to a coarser grain with ``sum_delay_totals``."""
    return delay_counts(
        flights, keys, F.sum("delay_minutes").alias("total_delay_minutes")
    )


def sum_delay_totals() -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in ("total_flights", "delayed_flights", "total_delay_minutes")
    ]


def delay_rate() -> Column:
    return ratio("delayed_flights", "total_flights").alias("delay_rate")


def delay_summary(
    flights: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the common report metrics per key, excluding flights with a null key."""
    avg_delay = round_half_even(F.avg("dep_delay"), 2).alias("avg_delay_mins")
    return delay_counts(
        flights.dropna(subset=list(keys)), keys, avg_delay, *extra_aggs
    ).select("*", delay_rate())


def lookup_airport(
    df: DataFrame, airports: DataFrame, join_key: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Left join airport attributes on ``join_key``, renamed using ``aliases``. Unknown airports get nulls."""
    attributes = [F.col(name).alias(new_name) for name, new_name in aliases.items()]
    return join_lookup_to_aggregates(
        df,
        airports.select(F.col("airport_code").alias(join_key), *attributes),
        [join_key],
    )


def delays_by_airline(flights: DataFrame) -> DataFrame:
    cause_avgs = [
        F.avg(source).alias(name)
        for name, (source, _) in CAUSES.items()
        if name != "security_delay"
    ]
    keys = ["airline", "airline_code", "year", "month"]
    return delay_summary(
        flights, keys, F.avg("arr_delay").alias("avg_arr_delay"), *cause_avgs
    )


def delays_by_route(
    flights: DataFrame, airports: DataFrame, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    routes = delay_summary(flights, ROUTE, F.avg("distance").alias("avg_distance"))
    routes = routes.filter(F.col("total_flights") >= min_flights)
    suffixes = {"latitude": "lat", "longitude": "lon", "city": "city", "state": "state"}
    for endpoint in ROUTE:
        routes = lookup_airport(
            routes,
            airports,
            endpoint,
            {name: f"{endpoint}_{suffix}" for name, suffix in suffixes.items()},
        )
    return routes


def delays_by_route_lines(routes: DataFrame) -> DataFrame:
    """Expand each ``delays_by_route`` row into an origin point and a destination point."""
    points = [
        {
            "path_order": path_order,
            "airport_code": F.col(endpoint),
            "latitude": F.col(f"{endpoint}_lat"),
            "longitude": F.col(f"{endpoint}_lon"),
            **{
                name: F.col(name)
                for name in ("total_flights", "delay_rate", "avg_delay_mins")
            },
        }
        for path_order, endpoint in enumerate(ROUTE, start=1)
    ]
    return stack(routes, [F.concat_ws("-", *ROUTE).alias("route_id"), *ROUTE], points)


def delays_by_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    airport_cols = (
        "airport_name",
        "city",
        "state",
        "latitude",
        "longitude",
        "airport_type",
    )
    return lookup_airport(
        delay_summary(flights, ["origin"]),
        airports,
        "origin",
        dict(zip(airport_cols, airport_cols)),
    )


def delays_by_time(flights: DataFrame) -> DataFrame:
    return delay_summary(
        flights, ["dep_hour", "day_of_week", "month", "season"]
    ).withColumns(
        {
            "day_name": map_labels(F.col("day_of_week"), DAY_NAMES),
            "season_name": map_labels(F.col("season"), SEASON_NAMES),
            "month_name": map_labels(F.col("month"), MONTH_NAMES),
        }
    )


def delay_reasons(flights: DataFrame) -> DataFrame:
    """Average the delay minutes for each cause by airline and year, including on-time flights."""
    cause_avgs = [
        round_half_even(F.avg(source), 3).alias(name)
        for name, (source, _) in CAUSES.items()
    ]
    flights_with_airline = flights.filter(F.isnotnull("airline"))
    return flights_with_airline.groupBy("airline", "year").agg(
        *cause_avgs, F.count("*").alias("total_flights")
    )


def delay_reasons_melted(reasons: DataFrame) -> DataFrame:
    """Unpivot ``delay_reasons`` to one row per airline, year and delay cause."""
    value_cols = [F.col(name).alias(label) for name, (_, label) in CAUSES.items()]
    return reasons.unpivot(["airline", "year"], value_cols, "delay_type", "avg_minutes")


def weather_impact(totals: DataFrame) -> DataFrame:
    """Compute delay metrics per rain bin and per wind bin from ``delay_totals`` enriched with weather.

    Weather code 0 can mean either clear sky or a missing reading, so only higher codes are included.
    """
    # Round so that floating-point error in sums such as 0.1 + 0.2 + 0.2 cannot cross a bin edge.
    rain = round_half_even(F.col("precipitation"), 6)
    categories = {
        "Precipitation": bin_right_closed(rain, RAIN_EDGES, RAIN_LABELS),
        "Wind Speed": bin_right_closed(F.col("windspeed"), WIND_EDGES, WIND_LABELS),
    }
    variants = [
        {"weather_type": weather_type, "weather_category": label}
        for weather_type, label in categories.items()
    ]
    return (
        stack(totals.filter(F.col("weathercode") > 0), ["*"], variants)
        .filter(F.isnotnull("weather_category"))
        .groupBy("weather_type", "weather_category")
        .agg(*sum_delay_totals())
        .select(
            "weather_category",
            "total_flights",
            "delayed_flights",
            round_half_even(ratio("total_delay_minutes", "total_flights"), 2).alias(
                "avg_delay_mins"
            ),
            delay_rate(),
            "weather_type",
        )
    )
