"""Jobs that analyze where and when delays occur."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import connections, distributions, holidays, network, trends
from tarmac.plans.inputs import Inputs
from tarmac.storage import output_folder


def airline_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's monthly delay rate and rank, with prior-month, prior-year and year-to-date rates."""
    return trends.airline_monthly_trend(Inputs(spark, data_dir).study_flights)


def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot delay rates by departure hour and weekday."""
    return trends.hour_weekday_heatmap(Inputs(spark, data_dir).study_flights)


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube delay metrics by year, airline and origin state, so dashboards do not have to re-aggregate rates."""
    inputs = Inputs(spark, data_dir)
    return trends.delay_cube(inputs.study_flights, inputs.airports)


def holiday_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delay rate within two days of each holiday with that year's non-holiday baseline."""
    inputs = Inputs(spark, data_dir)
    return holidays.holiday_impact(inputs.study_flights, inputs.calendar)


def worst_routes_per_airline(
    spark: SparkSession, data_dir: str, top: int = 10, min_flights: int = 20
) -> DataFrame:
    """Return each airline's routes with the highest delay rates, with its competitors' rate on each route."""
    return trends.worst_routes_per_airline(
        Inputs(spark, data_dir).study_flights, top, min_flights
    )


def airport_rolling_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's rolling 7-day and 28-day delay rates for every day with flights."""
    return trends.airport_rolling_delay_rate(Inputs(spark, data_dir).study_flights)


def cancellation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cancelled and diverted flights that cleaning removes, by airline, month and cause."""
    return trends.cancellation_report(Inputs(spark, data_dir).raw_flights)


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace same-day chains of late-aircraft delays back to their root leg."""
    return trends.delay_propagation_chains(Inputs(spark, data_dir).clean_flights)


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled connections per airline, airport and year, and how many are missed due to delays."""
    return connections.missed_connections(
        connections.get_latest_legs(Inputs(spark, data_dir).raw_flights)
    )


def airline_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of departure delay per airline and year."""
    return distributions.exact_delay_percentiles(
        Inputs(spark, data_dir).study_flights, ["airline_code", "year"]
    )


def approx_airport_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delay quantiles per airport and for the whole network."""
    return distributions.approx_airport_delay_quantiles(
        Inputs(spark, data_dir).study_flights
    )


def approx_network_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct routes, services and airport hours per month, per year and overall from stored sketches."""
    sketches = distributions.monthly_network_sketches(
        Inputs(spark, data_dir).clean_flights
    )
    return distributions.network_size(
        (output_folder(spark, output_dir) / "network_sketches").store(sketches)
    )


def airport_delay_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by the delay they propagate into the network, directly and through other airports."""
    return network.airport_delay_influence(Inputs(spark, data_dir).study_flights)


def hub_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum legs and travel time, including typical delays, from the busiest hub to each airport."""
    return network.hub_reach(Inputs(spark, data_dir).study_flights)
