"""Jobs that plan and resume the weather download and enrich flights with weather data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import nearby, weather
from tarmac.operators.features import enrich_flights
from tarmac.plans.inputs import Inputs
from tarmac.schemas import WEATHER_MEASURES
from tarmac.sources import weather_answers
from tarmac.sources.weather_archive import HttpTransport, WeatherArchive
from tarmac.sources.weather_cache import Fetch, WeatherCache, recorded_archive
from tarmac.storage import Folder, output_folder

log = logging.getLogger(__name__)


def weather_fetch_plan(
    spark: SparkSession, data_dir: str, airports: int = weather.WEATHER_AIRPORTS
) -> DataFrame:
    """List the busiest airports with coordinates, flagging those with no cached weather."""
    inputs = Inputs(spark, data_dir)
    target_airports = weather.top_airport_coordinates(
        inputs.study_flights, inputs.airports, airports
    )
    return weather.mark_pending(target_airports, inputs.readings)


def weather_fetch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the retry policy on recorded responses, and return each request's outcome, attempts and wait time.

    Writes accepted response bodies to ``accepted_answers`` and failed requests to ``failed_requests``.
    """
    responses = Inputs(spark, data_dir).table("weather_responses")
    output = output_folder(spark, output_dir)
    outcomes = weather_answers.resolve_request_outcomes(
        weather_answers.classify_responses(responses)
    )
    requests = (output / "weather_requests").store(outcomes)
    output.write_all(
        {
            "accepted_answers": weather_answers.accepted_answers(responses, requests),
            "failed_requests": requests.filter(F.col("outcome") == "failed"),
        }
    )
    return requests


def weather_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid weather archive response to one row per hour."""
    responses = Inputs(spark, data_dir).table("weather_responses")
    return weather_answers.flatten_responses(
        weather_answers.classify_responses(responses)
    )


def weather_cache_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_url: str | None = None,
) -> DataFrame:
    """Backfill missing high-traffic airports into a persisted copy of the weather cache, and return its readings.

    Downloads from ``archive_url`` if set; otherwise uses the recorded responses.
    """
    inputs = Inputs(spark, data_dir)
    return _download(
        inputs, select_weather_fetcher(inputs, archive_url), output_dir
    ).readings()


def weather_live_download(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_url: str | None = None,
) -> DataFrame:
    """Fetch weather for each pending airport with rate limiting and retries, and return the updated cache.

    Without ``archive_url``, replays the same download against the recorded responses without sleeping.
    """
    inputs = Inputs(spark, data_dir)
    if archive_url:
        archive = WeatherArchive(HttpTransport(archive_url))
    else:
        archive = WeatherArchive.replaying(inputs.optional_table("weather_responses"))
    return _download(inputs, archive.fetch, output_dir).readings()


def weather_download_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_url: str | None = None,
) -> DataFrame:
    """Resume the download, and report requests, failures and new readings for each pending airport."""
    inputs = Inputs(spark, data_dir)
    return _download(
        inputs, select_weather_fetcher(inputs, archive_url), output_dir
    ).last_download()


def weather_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_url: str | None = None,
) -> DataFrame:
    """Resume the download, then write the feature matrix with each flight's weather and delay bracket."""
    inputs = Inputs(spark, data_dir)
    output = output_folder(spark, output_dir)
    target_airports = weather.top_airport_coordinates(
        inputs.lookups.departures(), inputs.airports, tally="flights"
    )
    cache = resume_download(
        target_airports,
        inputs.readings,
        select_weather_fetcher(inputs, archive_url),
        output,
    )
    enriched = enrich_flights(
        inputs.study_flights,
        inputs.lookups,
        inputs.holidays,
        weather.filter_study_years(cache.readings()),
    )
    return (output / "weather_enrichment").store(enriched)


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the cached readings to one per airport and hour, and flag severe weather."""
    return weather.weather_hourly(Inputs(spark, data_dir).readings)


def flight_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join study flights to weather at their origin and departure hour, filling gaps with mild-weather defaults."""
    inputs = Inputs(spark, data_dir)
    joined_df = weather.join_weather(inputs.study_flights, inputs.study_readings)
    return joined_df.select("row_id", "has_weather", *weather.WEATHER_DEFAULTS)


def flight_weather_asof(
    spark: SparkSession, data_dir: str, max_age_hours: int = 3
) -> DataFrame:
    """As-of join study flights to the latest reading within ``max_age_hours``, adjusting for airport time zones."""
    inputs = Inputs(spark, data_dir)
    joined_df = weather.join_weather_asof(
        inputs.study_flights, inputs.airports, inputs.readings, max_age_hours
    )
    return joined_df.select("row_id", "hour_shift", "age_hours", *WEATHER_MEASURES)


def nearby_airport_weather(
    spark: SparkSession, data_dir: str, radius_km: float = nearby.RADIUS_KM
) -> DataFrame:
    """Join study flights to observed weather at their origin, falling back to the nearest airport with a reading."""
    inputs = Inputs(spark, data_dir)
    joined_df = nearby.join_nearest_weather(
        inputs.study_flights, inputs.airports, inputs.study_readings, radius_km
    )
    return joined_df.select(
        "row_id", "weather_airport", "distance_km", *WEATHER_MEASURES
    )


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of flights with an observed reading.

    The weather code alone cannot distinguish a missing reading from a clear sky.
    """
    inputs = Inputs(spark, data_dir)
    return weather.weather_coverage(inputs.study_flights, inputs.readings)


def weather_cache_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing hour ranges for cached airports. Resumed downloads skip these airports, so the gaps persist."""
    return weather.weather_gaps(Inputs(spark, data_dir).readings)


def airport_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's departure delay rate in severe and calm weather."""
    inputs = Inputs(spark, data_dir)
    return weather.airport_weather_sensitivity(
        weather.delay_totals_with_weather(inputs.study_flights, inputs.study_readings)
    )


def select_weather_fetcher(inputs: Inputs, archive_url: str | None) -> Fetch:
    if archive_url:
        return WeatherArchive(HttpTransport(archive_url)).fetch
    return recorded_archive(inputs.optional_table("weather_responses"))


def resume_download(
    target_airports: DataFrame,
    existing_readings: DataFrame,
    fetch: Fetch,
    output: Folder,
) -> WeatherCache:
    """Backfill the cache in ``output`` for ``target_airports``, which must include coordinates."""
    cache = WeatherCache(output / "weather_cache")
    cache.start_from(existing_readings)
    cache.resume(target_airports, fetch)
    missing_airports = (
        cache.last_download()
        .filter(F.col("readings") == 0)
        .head(weather.WEATHER_AIRPORTS)
    )
    if missing_airports:
        log.warning(
            "no weather was received for %s",
            ", ".join(sorted(row.airport_code for row in missing_airports)),
        )
    return cache


def _download(inputs: Inputs, fetch: Fetch, output_dir: str | None) -> WeatherCache:
    target_airports = weather.top_airport_coordinates(
        inputs.study_flights, inputs.airports
    )
    return resume_download(
        target_airports, inputs.readings, fetch, output_folder(inputs.spark, output_dir)
    )
