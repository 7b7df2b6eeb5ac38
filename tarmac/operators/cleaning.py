"""Clean raw flight records and the airport directory into typed rows. Flight cleaning needs no shuffle.

The cleaning expressions are cached because nearly every job and micro-batch uses them.
"""

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import clock, delays, parsing
from tarmac.functions.numeric import or_zero
from tarmac.operators.relational import dedupe_keep_first
from tarmac.schemas import DELAY_CAUSES, FLIGHT_RECORD, RAW_AIRPORTS, require_columns

# Traffic in these years is not representative of normal delay patterns.
PANDEMIC_YEARS = (2020, 2021)

# Airport types served by airlines.
AIRPORT_TYPES = ("large_airport", "medium_airport", "small_airport")

# Raw fields needed to validate a record and derive its departure time and delay.
DEPARTURE_FIELDS = (
    "fl_date",
    "airline_code",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_delay",
    "cancelled",
    "diverted",
)

# Raw fields that are not used downstream of cleaning.
UNUSED_FIELDS = (
    "cancelled",
    "cancellation_code",
    "diverted",
    "wheels_off",
    "wheels_on",
    "taxi_out",
    "taxi_in",
)

# Input columns for features and reports.
STUDY_COLUMNS = (
    "row_id",
    "fl_date",
    "airline",
    "airline_code",
    "origin",
    "dest",
    "dep_hour",
    "day_of_week",
    "month",
    "year",
    "season",
    "day_of_month",
    "distance",
    "crs_elapsed_time",
    *DELAY_CAUSES,
    "dep_delay",
    "arr_delay",
    "is_delayed",
    "delay_minutes",
)


def passes_all(rules: Mapping[str, Column]) -> Column:
    return reduce(and_, rules.values())


def airport_rules(
    country: str = "US", types: Sequence[str] = AIRPORT_TYPES
) -> dict[str, Column]:
    """Return the ordered validation rules for airport records, keyed by name."""
    return {
        "country": F.col("iso_country") == country,
        "type": F.col("type").isin(*types),
        "has_code": parsing.strip(F.col("iata_code")) != "",
    }


def filter_airports(
    raw_df: DataFrame, country: str = "US", types: Sequence[str] = AIRPORT_TYPES
) -> DataFrame:
    return raw_df.filter(passes_all(airport_rules(country, types)))


def project_airports(airports: DataFrame) -> DataFrame:
    return airports.select(
        F.col("iata_code").alias("airport_code"),
        F.col("name").alias("airport_name"),
        F.col("municipality").alias("city"),
        parsing.region_to_state(F.col("iso_region")).alias("state"),
        parsing.nan_to_null(F.col("latitude_deg")).alias("latitude"),
        parsing.nan_to_null(F.col("longitude_deg")).alias("longitude"),
        parsing.nan_to_null(F.col("elevation_ft")).alias("elevation_ft"),
        F.col("type").alias("airport_type"),
    )


def clean_airports(
    raw_df: DataFrame, country: str = "US", types: Sequence[str] = AIRPORT_TYPES
) -> DataFrame:
    """Build the airport dimension, keeping the first valid record for each IATA code."""
    require_columns(raw_df, RAW_AIRPORTS, "the airfield directory")
    return project_airports(
        dedupe_keep_first(
            filter_airports(raw_df, country, types), ["iata_code"], "row_id"
        )
    )


@cache
def flight_rules() -> Mapping[str, Column]:
    """Return the ordered validation rules for raw flight records, keyed by name."""
    return {
        "operated": (F.col("cancelled") == 0) & (F.col("diverted") == 0),
        "valid_date": parsing.to_date(F.col("fl_date")).isNotNull(),
        "complete": F.isnotnull("origin")
        & F.isnotnull("dest")
        & F.isnotnull("airline_code"),
    }


def is_outside_years(years: Sequence[int] = PANDEMIC_YEARS) -> Column:
    """Build a predicate excluding ``years``. Using the raw date string instead of the parsed year allows pushdown."""
    return reduce(
        and_,
        [~F.col("fl_date").startswith(f"{year:04d}-") for year in years],
        F.lit(True),
    )


def is_before_year(year: int) -> Column:
    """Match dates before ``year`` on the raw string, like ``is_outside_years``. Valid dates sort lexicographically."""
    return F.col("fl_date") < f"{year:04d}"


def undated_flights(raw_df: DataFrame) -> DataFrame:
    """Return operated flights with a non-null but unparseable date, so jobs can quarantine them for repair."""
    rules = flight_rules()
    return raw_df.filter(
        rules["operated"] & F.isnotnull("fl_date") & ~rules["valid_date"]
    )


def parse_departures(raw_df: DataFrame) -> DataFrame:
    """Cast the ``DEPARTURE_FIELDS`` and add calendar columns and delay labels. Expects records with valid dates.

    Flights with a missing or unparseable delay are treated as on time.
    """
    return raw_df.withColumns(_typed_departure_columns()).withColumns(
        _departure_labels()
    )


@cache
def _typed_departure_columns() -> dict[str, Column]:
    return {
        "fl_date": F.col("fl_date").try_cast("date"),
        "crs_dep_time": parsing.to_number(F.col("crs_dep_time")),
        "dep_delay": delay_or_zero("dep_delay"),
    }


@cache
def _departure_labels() -> dict[str, Column]:
    return {
        **clock.date_parts(F.col("fl_date")),
        "dep_hour": clock.hhmm_to_hour(F.col("crs_dep_time")),
        "is_delayed": delays.is_delayed(F.col("dep_delay")),
        "delay_minutes": delays.delay_minutes(F.col("dep_delay")),
    }


def delay_or_zero(col_name: str) -> Column:
    return or_zero(parsing.to_number(F.col(col_name)))


def clean_departures(raw_df: DataFrame) -> DataFrame:
    """Filter and parse the same rows as ``clean_flights``, requiring only the ``DEPARTURE_FIELDS``."""
    require_columns(raw_df, DEPARTURE_FIELDS, "the flight feed")
    return parse_departures(raw_df.filter(passes_all(flight_rules())))


def clean_flights(raw_df: DataFrame) -> DataFrame:
    """Return typed rows for valid, operated flights. Extra columns such as ``row_id`` pass through."""
    require_columns(raw_df, FLIGHT_RECORD, "the flight feed")
    return normalize_columns(
        clean_departures(raw_df).withColumns(_cleaned_detail_columns())
    )


@cache
def _cleaned_detail_columns() -> dict[str, Column]:
    """Build expressions that convert NaN to null, default arrival and cause delays to 0, and clean airline names."""
    double_cols = [
        name for name, data_type in FLIGHT_RECORD.items() if data_type == "double"
    ]
    measures = {
        name: parsing.nan_to_null(F.col(name))
        for name in double_cols
        if name not in UNUSED_FIELDS
    }
    return {
        **measures,
        **{cause: or_zero(measures[cause]) for cause in DELAY_CAUSES},
        "arr_delay": delay_or_zero("arr_delay"),
        "airline": parsing.clean_airline_name(F.col("airline")),
    }


def normalize_columns(flights: DataFrame) -> DataFrame:
    """Drop the ``UNUSED_FIELDS`` and lowercase all column names."""
    pruned_df = flights.drop(*UNUSED_FIELDS)
    return pruned_df.toDF(*map(str.lower, pruned_df.columns))


def fill_unknown_hour(flights: DataFrame) -> DataFrame:
    """Fill missing departure hours with 0 (midnight) to match the warehouse convention."""
    return flights.withColumn("dep_hour", parsing.to_int_or_zero(F.col("dep_hour")))


def exclude_years(
    flights: DataFrame, years: Sequence[int] = PANDEMIC_YEARS
) -> DataFrame:
    """Filter out the given years, keeping rows with a null year."""
    return flights.filter(F.isnull("year") | ~F.col("year").isin(*years))


def study_flights(
    flights: DataFrame, excluded_years: Sequence[int] = PANDEMIC_YEARS
) -> DataFrame:
    """Build the base dataset for all features and reports from cleaned flights."""
    return fill_unknown_hour(
        exclude_years(flights, excluded_years).selectExpr(*STUDY_COLUMNS)
    )


def study_flights_from_raw(
    raw_df: DataFrame, excluded_years: Sequence[int] = PANDEMIC_YEARS
) -> DataFrame:
    """Compute ``study_flights(clean_flights(raw_df))`` without reading or parsing the excluded years."""
    return fill_unknown_hour(
        clean_flights(raw_df.filter(is_outside_years(excluded_years))).selectExpr(
            *STUDY_COLUMNS
        )
    )
