"""Hourly weather aggregation and joins to flights.

Like flight data, weather data grows with the network, so it is broadcast only after checking its row count.
Windows here run over one row per airport hour, so partition size depends on the date range, not on traffic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import epoch_hour, hour_to_timestamp
from tarmac.functions.delays import delay_bracket, is_severe_weather
from tarmac.functions.numeric import indicator, or_zero, percent, ratio
from tarmac.functions.parsing import nan_to_null
from tarmac.operators.cleaning import PANDEMIC_YEARS
from tarmac.operators.joins import Lookup, join_lookups
from tarmac.operators.relational import top_k_by_count
from tarmac.operators.reports import delay_totals
from tarmac.schemas import AIRPORT_HOUR, WEATHER_MEASURES
from tarmac.storage import checkpoint

WEATHER_AIRPORTS = 150

# Missing readings are imputed as mild, dry and clear weather.
WEATHER_DEFAULTS = {
    "temperature": 15.0,
    "precipitation": 0.0,
    "windspeed": 8.0,
    "cloudcover": 25.0,
    "weathercode": 0.0,
    "is_severe_weather": 0,
}

# Readings are in New York time. Time zones are approximated as 15-degree bands from that zone's western edge.
EASTERN_ZONE_WEST_EDGE = -82.5
DEGREES_PER_HOUR = 15

_WEATHER_JOIN_KEYS = ["origin", "fl_date", "dep_hour"]


def clean_readings(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {name: nan_to_null(F.col(name)) for name in WEATHER_MEASURES}
    )


def filter_study_years(
    readings: DataFrame, excluded_years: Sequence[int] = PANDEMIC_YEARS
) -> DataFrame:
    """Drop readings in the excluded years, using date ranges rather than ``year()`` to allow predicate pushdown."""
    for year in excluded_years:
        readings = readings.filter(
            ~F.col("fl_date").between(f"{year:04d}-01-01", f"{year:04d}-12-31")
        )
    return readings


def weather_hourly(
    readings: DataFrame, keys: Sequence[str] = AIRPORT_HOUR
) -> DataFrame:
    """Aggregate per airport hour: mean temperature and cloud cover, total precipitation, max wind and weather code."""
    hourly = (
        clean_readings(readings)
        .groupBy(*keys)
        .agg(
            F.avg("temperature").alias("temperature"),
            or_zero(F.sum("precipitation")).alias("precipitation"),
            F.max("windspeed").alias("windspeed"),
            F.avg("cloudcover").alias("cloudcover"),
            F.max("weathercode").alias("weathercode"),
        )
    )
    return hourly.withColumn(
        "is_severe_weather", is_severe_weather(F.col("weathercode"))
    )


def weather_lookup(readings: DataFrame) -> Lookup:
    """Build a weather lookup keyed by origin, date and hour. The reading count is an upper bound on its size."""
    return Lookup(_hourly_at_origin(readings), _WEATHER_JOIN_KEYS, readings.count())


def join_weather(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Join weather to flights on origin, date and hour, add ``has_weather`` and fill missing values with defaults."""
    return _fill_defaults(join_lookups(flights, weather_lookup(readings)))


def features_with_weather(features: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the six weather features and the ``delay_bracket`` label."""
    return add_weather_features(join_lookups(features, weather_lookup(readings)))


def add_weather_features(joined: DataFrame) -> DataFrame:
    """Fill weather defaults and add ``delay_bracket`` for flights already joined to ``weather_lookup``."""
    enriched = _fill_defaults(joined).drop("has_weather")
    return enriched.withColumn("delay_bracket", delay_bracket(F.col("delay_minutes")))


def delay_totals_with_weather(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Join weather to delay totals for reports. Flights are aggregated per airport hour, so the join is one-to-one."""
    return _fill_defaults(_join_totals_to_weather(flights, readings, "left"))


def _join_totals_to_weather(
    flights: DataFrame, readings: DataFrame, how: str
) -> DataFrame:
    """Sort-merge join delay totals to weather. Both are grouped by airport hour, so no extra shuffle is needed."""
    hourly = _hourly_at_origin(readings).hint("merge")
    return delay_totals(flights, _WEATHER_JOIN_KEYS).join(
        hourly, _WEATHER_JOIN_KEYS, how
    )


def _hourly_at_origin(readings: DataFrame) -> DataFrame:
    return weather_hourly(readings).withColumnRenamed("airport_code", "origin")


def _fill_defaults(joined: DataFrame) -> DataFrame:
    filled_cols = {
        name: F.coalesce(name, F.lit(default))
        for name, default in WEATHER_DEFAULTS.items()
    }
    return joined.withColumns(
        {**filled_cols, "has_weather": indicator(F.isnotnull("is_severe_weather"))}
    )


def _departure_hour_number() -> Column:
    return epoch_hour(F.col("fl_date"), F.col("dep_hour"))


def top_airport_coordinates(
    flights: DataFrame,
    airports: DataFrame,
    n: int = WEATHER_AIRPORTS,
    tally: str | None = None,
) -> DataFrame:
    """Return the ``n`` busiest origins, dropping any without coordinates, so there may be fewer than ``n`` rows.

    ``tally`` names the flight count column if ``flights`` is pre-aggregated.
    """
    top_airports = top_k_by_count(flights, "origin", n, tally).select(
        F.col("origin").alias("airport_code"),
        F.col("rank").alias("traffic_rank"),
        F.col("count").alias("flights"),
    )
    return top_airports.join(
        airports.select("airport_code", "latitude", "longitude").dropna(),
        "airport_code",
    )


def cached_airports(readings: DataFrame) -> DataFrame:
    return readings.select("airport_code").distinct()


def mark_pending(requested_airports: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``is_pending``: 1 for airports with no readings. A single reading counts as cached."""
    cached = cached_airports(readings).withColumn("is_pending", F.lit(0))
    return requested_airports.join(cached, "airport_code", "left").fillna(
        {"is_pending": 1}
    )


def pending_airports(requested_airports: DataFrame, readings: DataFrame) -> DataFrame:
    return requested_airports.join(
        cached_airports(readings), "airport_code", "left_anti"
    )


def weather_coverage(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Summarize coverage in one row: matched flights, flights with a non-zero code and airports with weather."""
    hourly_totals = _join_totals_to_weather(flights, readings, "full")
    has_reading = F.isnotnull("is_severe_weather")

    def count_flights_if(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col("total_flights"))))

    total_count = count_flights_if(F.lit(True))
    nonzero_count = count_flights_if(F.col("weathercode") != 0)
    matched_count = count_flights_if(has_reading)
    return hourly_totals.agg(
        total_count.alias("total_flights"),
        nonzero_count.alias("nonzero_code_flights"),
        matched_count.alias("matched_flights"),
        percent(nonzero_count, total_count).alias("nonzero_code_pct"),
        percent(matched_count, total_count).alias("matched_pct"),
        F.count_distinct(F.when(has_reading, F.col("origin"))).alias(
            "weather_airports"
        ),
    )


def airport_weather_sensitivity(hourly_totals: DataFrame) -> DataFrame:
    """Compare delays in severe and calm weather per origin, given the output of ``delay_totals_with_weather``."""

    def sum_for_severity(col_name: str, is_severe: int) -> Column:
        return F.sum(F.when(F.col("is_severe_weather") == is_severe, F.col(col_name)))

    def avg_per_flight(col_name: str, is_severe: int) -> Column:
        return ratio(
            sum_for_severity(col_name, is_severe),
            sum_for_severity("total_flights", is_severe),
        )

    return (
        hourly_totals.filter(F.col("has_weather") == 1)
        .groupBy("origin")
        .agg(
            or_zero(sum_for_severity("total_flights", 1)).alias("severe_flights"),
            or_zero(sum_for_severity("total_flights", 0)).alias("calm_flights"),
            avg_per_flight("delayed_flights", 1).alias("severe_rate"),
            avg_per_flight("delayed_flights", 0).alias("calm_rate"),
            avg_per_flight("total_delay_minutes", 1).alias("severe_avg_minutes"),
            avg_per_flight("total_delay_minutes", 0).alias("calm_avg_minutes"),
        )
        .withColumn("lift", ratio("severe_rate", "calm_rate"))
    )


def weather_gaps(readings: DataFrame) -> DataFrame:
    """Find each airport's gaps: consecutive hours with no measurements between two hours that have data."""
    covered_hours = (
        clean_readings(readings)
        .filter(F.coalesce(*WEATHER_MEASURES).isNotNull())
        .select("airport_code", _departure_hour_number().alias("hour"))
        .distinct()
    )
    hour = F.col("hour")
    next_covered_hour = F.col("resumes")
    return (
        covered_hours.withColumn(
            "resumes",
            F.lead("hour").over(Window.partitionBy("airport_code").orderBy("hour")),
        )
        .filter(next_covered_hour > hour + 1)
        .select(
            "airport_code",
            hour_to_timestamp(hour + 1).alias("gap_start"),
            hour_to_timestamp(next_covered_hour - 1).alias("gap_end"),
            (next_covered_hour - hour - 1).alias("missing_hours"),
        )
    )


def join_weather_asof(
    flights: DataFrame, airports: DataFrame, readings: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """Join the latest reading with a weather code at most ``max_age_hours`` before departure, in New York time.

    Each reading is forward-filled over the hours in which it is the latest. This turns the as-of join into
    an equi-join with at most one match per flight and avoids sorting the flights by time.
    """
    hour = F.col("hour")
    next_reading_hour = F.lead("hour").over(
        Window.partitionBy("origin").orderBy("hour")
    )
    forward_filled = (
        _hourly_at_origin(readings)
        .filter(F.isnotnull("weathercode"))
        .select("origin", _departure_hour_number().alias("hour"), *WEATHER_MEASURES)
        .withColumn(
            "last_age",
            F.least(next_reading_hour - hour - 1, F.lit(max_age_hours)).cast("int"),
        )
        .withColumn("age_hours", F.explode(F.sequence(F.lit(0), "last_age")))
        .select(
            "origin",
            (hour + F.col("age_hours")).alias("hour"),
            "age_hours",
            *WEATHER_MEASURES,
        )
    )
    offsets = checkpoint(_timezone_offsets(airports))
    with_offsets = join_lookups(
        flights, Lookup(offsets, ["origin"], offsets.count())
    ).fillna({"hour_shift": 0})
    with_eastern_hour = with_offsets.withColumn(
        "hour", _departure_hour_number() + F.col("hour_shift")
    )
    asof_lookup = Lookup(
        forward_filled, ["origin", "hour"], readings.count() * (max_age_hours + 1)
    )
    return join_lookups(with_eastern_hour, asof_lookup).drop("hour")


def _timezone_offsets(airports: DataFrame) -> DataFrame:
    """Estimate from longitude how many hours New York time is ahead of each airport's local time."""
    longitude = F.col("longitude")
    zones_east = F.floor((longitude - EASTERN_ZONE_WEST_EDGE) / DEGREES_PER_HOUR)
    return airports.filter(longitude.between(-180, 180)).select(
        F.col("airport_code").alias("origin"),
        (-zones_east).cast("int").alias("hour_shift"),
    )
