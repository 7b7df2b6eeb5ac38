"""Jobs that audit data quality."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import history, quality
from tarmac.operators.relational import union_all
from tarmac.plans.inputs import Inputs


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flight and airport rows retained and dropped by each cleaning rule."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        quality.flight_funnel(inputs.raw_flights),
        quality.airport_funnel(inputs.table("raw_airports")),
    )


def stage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the clean flights and the feature matrix, one summary row each, to sanity-check a run."""
    inputs = Inputs(spark, data_dir)
    return quality.stage_profiles(inputs.clean_flights, inputs.calendar)


def flight_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airline's retained records that were corrected by cleaning, are inconsistent or are duplicates."""
    return quality.flight_quality_checks(Inputs(spark, data_dir).raw_flights)


def unmapped_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List airports with flights but no coordinates, which get no weather data and cannot be mapped."""
    inputs = Inputs(spark, data_dir)
    return quality.unmapped_airports(inputs.study_flights, inputs.table("raw_airports"))


def yearly_drift(
    spark: SparkSession, data_dir: str, base_year: int = history.DRIFT_BASE_YEAR
) -> DataFrame:
    """Measure each year's drift (0 to 1) from the base year in airline, route, hour and delay distributions."""
    return history.yearly_drift(Inputs(spark, data_dir).clean_flights, base_year)
