"""Feature engineering and sampling jobs that prepare flights for the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.delays import delay_bracket
from tarmac.ml import inputs as ml_inputs
from tarmac.operators import features, history, holidays, sampling
from tarmac.plans.inputs import FIRST_NEW_YEAR, Inputs
from tarmac.storage import output_folder


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the study flights with delay rates, congestion, holiday flag, time of day and category codes."""
    inputs = Inputs(spark, data_dir)
    output = output_folder(spark, output_dir)
    matrix = features.feature_matrix(
        inputs.study_flights, inputs.calendar, output / "feature_lookups"
    )
    return (output / "feature_matrix").store(matrix)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 23 model features and both labels for every study flight."""
    return ml_inputs.model_inputs(Inputs(spark, data_dir).enriched)


def category_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the integer encodings of airline, origin and destination used in the feature matrix."""
    dictionaries = features.category_dictionaries(Inputs(spark, data_dir).study_flights)
    return (output_folder(spark, output_dir) / "category_dictionaries").store(
        dictionaries
    )


def frozen_lookup_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_new_year: int = FIRST_NEW_YEAR,
) -> DataFrame:
    """Fit lookups on flights before ``first_new_year``, save them and apply them to flights from that year onward."""
    historical_flights, new_flights = Inputs(spark, data_dir).study_flights_around(
        first_new_year
    )
    lookups = features.FeatureLookups.fit(
        historical_flights, output_folder(spark, output_dir) / "frozen_lookups"
    )
    return lookups.apply(new_flights).select("row_id", *features.LOOKUP_FEATURES)


def point_in_time_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's airline and route delay rates from earlier days only, to prevent label leakage."""
    return history.point_in_time_delay_rates(Inputs(spark, data_dir).study_flights)


def recent_airport_congestion(
    spark: SparkSession, data_dir: str, minutes: int = history.CONGESTION_WINDOW_MINUTES
) -> DataFrame:
    """Compute origin traffic and delays in the window (two hours by default) before each scheduled departure."""
    return history.recent_airport_congestion(
        Inputs(spark, data_dir).clean_flights, minutes
    )


def federal_holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each study flight's holiday flag from the built-in US federal calendar, for data with no holiday table."""
    flights = Inputs(spark, data_dir).study_flights
    flagged = holidays.add_holiday_flag(flights, holidays.federal_holidays(flights))
    return flagged.select("row_id", "fl_date", "is_holiday")


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = sampling.TEST_SHARE,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Deterministically assign each study flight to 'train' or 'test', stratified by ``is_delayed``."""
    flights = Inputs(spark, data_dir).study_flights.select("row_id", "is_delayed")
    return sampling.stratified_split(flights, test_share=test_share, seed=seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study flight's training weights to correct for delay class imbalance."""
    bracket = delay_bracket(F.col("delay_minutes")).alias("delay_bracket")
    return ml_inputs.with_class_weights(
        Inputs(spark, data_dir).study_flights.select("row_id", "is_delayed", bracket)
    )


def flight_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``size`` study flights, numbered in draw order."""
    output_cols = [
        "fl_date",
        "airline_code",
        "origin",
        "dest",
        "dep_hour",
        "dep_delay",
        "is_delayed",
    ]
    flights = Inputs(spark, data_dir).study_flights.select("row_id", *output_cols)
    return sampling.add_draw_number(
        sampling.sample_exact(flights, size, seed), seed
    ).select("row_id", "draw_no", *output_cols)
