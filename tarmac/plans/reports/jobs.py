"""Jobs that build the dashboard report tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import reports
from tarmac.operators.relational import union_all
from tarmac.operators.weather import delay_totals_with_weather
from tarmac.plans.inputs import Inputs
from tarmac.session import run_concurrently
from tarmac.sources.csv_files import csv_sink, read_export
from tarmac.storage import Folder, checkpoint, materialize, output_folder

# Sort keys for each exported report.
REPORT_KEYS = {
    "delays_by_airline": ("airline", "airline_code", "year", "month"),
    "delays_by_route": ("origin", "dest"),
    "delays_by_route_lines": ("origin", "dest", "path_order"),
    "delays_by_airport": ("origin",),
    "delays_by_time": ("dep_hour", "day_of_week", "month"),
    "delay_reasons": ("airline", "year"),
    "delay_reasons_melted": ("airline", "year", "delay_type"),
    "weather_impact": ("weather_type", "weather_category"),
}

# Reports with bounded cardinality (airlines, calendar periods or fixed bins). The others grow with the route network.
SINGLE_FILE_REPORTS = (
    "delays_by_airline",
    "delays_by_time",
    "delay_reasons",
    "delay_reasons_melted",
    "weather_impact",
)


def delays_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time performance and mean minutes per delay cause, by airline and month."""
    return reports.delays_by_airline(Inputs(spark, data_dir).study_flights)


def delays_by_route(
    spark: SparkSession, data_dir: str, min_flights: int = reports.MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Return on-time performance and endpoint locations for routes with at least ``min_flights`` flights."""
    inputs = Inputs(spark, data_dir)
    return reports.delays_by_route(inputs.study_flights, inputs.airports, min_flights)


def delays_by_route_lines(
    spark: SparkSession, data_dir: str, min_flights: int = reports.MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Return the start and end points of each high-traffic route, for drawing lines on a map."""
    return reports.delays_by_route_lines(delays_by_route(spark, data_dir, min_flights))


def delays_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time departure performance per airport, including its name and location."""
    inputs = Inputs(spark, data_dir)
    return reports.delays_by_airport(inputs.study_flights, inputs.airports)


def delays_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time performance by departure hour, day of week and month, with display labels."""
    return reports.delays_by_time(Inputs(spark, data_dir).study_flights)


def delay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay minutes per flight for each of the five causes, by airline and year."""
    return reports.delay_reasons(Inputs(spark, data_dir).study_flights)


def delay_reasons_melted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the delay causes to one row per cause, for stacked charts."""
    return reports.delay_reasons_melted(delay_reasons(spark, data_dir))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time performance by precipitation and wind speed category at departure."""
    inputs = Inputs(spark, data_dir)
    return reports.weather_impact(
        delay_totals_with_weather(inputs.study_flights, inputs.study_readings)
    )


def export_dashboard_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the eight dashboard reports as sorted CSV with headers, and return a summary row for each."""
    inputs = Inputs(spark, data_dir)
    flights = materialize(
        inputs.study_flights.drop("row_id", "day_of_month", "crs_elapsed_time")
    )
    tables = dashboard_reports(
        flights,
        inputs.airports,
        delay_totals_with_weather(flights, inputs.study_readings),
    )
    exported = export_reports(tables, output_folder(spark, output_dir))

    def summarize_report(name: str, df: DataFrame) -> DataFrame:
        flight_count = (
            F.col("total_flights") if "total_flights" in df.columns else F.lit(None)
        )
        return df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.sum(flight_count.cast("bigint")).alias("total_flights"),
        )

    return union_all(*[summarize_report(name, df) for name, df in exported.items()])


def dashboard_reports(
    flights: DataFrame, airports: DataFrame, weather_totals: DataFrame
) -> dict[str, DataFrame]:
    """Build all eight reports, checkpointing the two that others derive from to avoid recomputation."""
    base_reports = [
        reports.delays_by_route(flights, airports),
        reports.delay_reasons(flights),
    ]
    routes, reasons = run_concurrently(flights.sparkSession, checkpoint, base_reports)
    return {
        "delays_by_airline": reports.delays_by_airline(flights),
        "delays_by_route": routes,
        "delays_by_route_lines": reports.delays_by_route_lines(routes),
        "delays_by_airport": reports.delays_by_airport(flights, airports),
        "delays_by_time": reports.delays_by_time(flights),
        "delay_reasons": reasons,
        "delay_reasons_melted": reports.delay_reasons_melted(reasons),
        "weather_impact": reports.weather_impact(weather_totals),
    }


def export_reports(
    tables: Mapping[str, DataFrame], output: Folder
) -> dict[str, DataFrame]:
    """Write the reports to ``exports`` concurrently, and read them back with all columns as strings."""

    def export_report(name: str) -> DataFrame:
        file_name = f"{name}.csv" if name in SINGLE_FILE_REPORTS else None
        csv_sink(tables[name], output / "exports" / name, REPORT_KEYS[name], file_name)
        return read_export(output / "exports" / name)

    return dict(zip(tables, run_concurrently(output.spark, export_report, tables)))
