"""Schemas for the input tables and the intermediate tables passed between stages."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

DELAY_CAUSES = (
    "delay_due_carrier",
    "delay_due_weather",
    "delay_due_nas",
    "delay_due_security",
    "delay_due_late_aircraft",
)
WEATHER_MEASURES = (
    "temperature",
    "precipitation",
    "windspeed",
    "cloudcover",
    "weathercode",
)

ROUTE = ("origin", "dest")
FLIGHT_KEY = ("fl_date", "airline_code", "fl_number", "origin", "dest")
AIRPORT_HOUR = ("airport_code", "fl_date", "dep_hour")

# The 32 fields of a reported flight record.
FLIGHT_RECORD = {
    "fl_date": "string",
    "airline": "string",
    "airline_dot": "string",
    "airline_code": "string",
    "dot_code": "int",
    "fl_number": "int",
    "origin": "string",
    "origin_city": "string",
    "dest": "string",
    "dest_city": "string",
    "crs_dep_time": "string",
    "dep_time": "double",
    "dep_delay": "string",
    "taxi_out": "double",
    "wheels_off": "double",
    "wheels_on": "double",
    "taxi_in": "double",
    "crs_arr_time": "double",
    "arr_time": "double",
    "arr_delay": "string",
    "cancelled": "double",
    "cancellation_code": "string",
    "diverted": "double",
    "crs_elapsed_time": "double",
    "elapsed_time": "double",
    "air_time": "double",
    "distance": "double",
    **dict.fromkeys(DELAY_CAUSES, "double"),
}

RAW_FLIGHTS = {"row_id": "bigint", **FLIGHT_RECORD}

FLIGHT_FILES = {"file_id": "bigint", "file_name": "string", "content": "string"}

RAW_AIRPORTS = {
    "row_id": "bigint",
    "type": "string",
    "name": "string",
    "latitude_deg": "double",
    "longitude_deg": "double",
    "elevation_ft": "double",
    "iso_country": "string",
    "iso_region": "string",
    "municipality": "string",
    "iata_code": "string",
}

WEATHER_READINGS = {
    "airport_code": "string",
    "fl_date": "date",
    "dep_hour": "int",
    **dict.fromkeys(WEATHER_MEASURES, "double"),
}

WEATHER_RESPONSES = {
    "response_id": "bigint",
    "airport_code": "string",
    "start_date": "date",
    "end_date": "date",
    "http_status": "int",
    "body": "string",
}

SCORE_LOG = {
    "score_id": "bigint",
    "model_version": "string",
    "fl_date": "date",
    "airline_code": "string",
    "origin": "string",
    "dest": "string",
    "dep_hour": "int",
    "actual_delay": "double",
    "delay_prob": "double",
    "bracket_probs": "array<double>",
}

MODEL_TREES = {
    "tree_id": "bigint",
    "model_name": "string",
    "round_no": "int",
    "class_no": "int",
    "nodes": (
        "array<struct<feature:string,threshold:double,yes_node:int,no_node:int,missing_node:int,"
        "leaf_value:double,cover:double>>"
    ),
}

HOLIDAY_DATES = {"holiday_date": "date", "holiday_name": "string"}

INPUT_TABLES = {
    "raw_flights": RAW_FLIGHTS,
    "flight_files": FLIGHT_FILES,
    "raw_airports": RAW_AIRPORTS,
    "weather_cache": WEATHER_READINGS,
    "weather_responses": WEATHER_RESPONSES,
    "score_log": SCORE_LOG,
    "model_trees": MODEL_TREES,
    "holiday_dates": HOLIDAY_DATES,
    "later_flights": RAW_FLIGHTS,
    "later_weather": WEATHER_READINGS,
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"{table} lacks the columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, required_columns: Iterable[str], table: str) -> None:
    """Raise ``MissingColumnsError`` listing any columns missing from ``df``. Case-insensitive, like Spark."""
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in required_columns if name.lower() not in actual_columns]
    if missing:
        raise MissingColumnsError(table, missing)


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
