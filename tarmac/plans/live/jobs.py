"""Jobs that incrementally update a target table from an input table, in arrival order.

Each job returns the final state of its target table. When rerun with the same ``output_dir``, it completes
any interrupted work and then processes only new rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning
from tarmac.plans.inputs import FIRST_NEW_YEAR, Inputs
from tarmac.schemas import AIRPORT_HOUR
from tarmac.storage import output_folder
from tarmac.streaming import flights, increments, models, weather
from tarmac.streaming.feeds import DEFAULT_BATCHES, Feed, backfill, unordered_feed


def flight_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the latest record per flight, applying revisions and cancellations without a full reload."""
    table = increments.current_flights(
        output_folder(spark, output_dir) / "current_flights"
    )
    for batch, records in _flight_feed(spark, data_dir).batches(
        batches, after=table.last_batch()
    ):
        table.merge(increments.flight_changes(records), batch)
    return table.read()


def monthly_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Refresh the monthly airport report, rewriting only the months affected by new or late-arriving records."""
    report = increments.MonthlyReport(
        output_folder(spark, output_dir) / "monthly_report"
    )
    for batch, records in _flight_feed(spark, data_dir).batches(
        batches, after=report.catch_up()
    ):
        report.add(
            cleaning.clean_departures(records.filter(cleaning.is_outside_years())),
            batch,
        )
    return report.read()


def stream_flight_file_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Load each incoming flight file into a clean table exactly once, quarantining invalid input."""
    folder = output_folder(spark, output_dir) / "flight_file_load"
    loader = flights.FlightFileLoad(folder)
    files = Feed(Inputs(spark, data_dir).table("flight_files"), F.col("file_id"))
    backfill({"files": files}, loader.writer, folder, batches)
    return loader.read().select(
        *(
            "file_name",
            "line_no",
            "fl_date",
            "airline",
            "airline_code",
            "fl_number",
            "origin",
            "dest",
        ),
        *("dep_hour", "dep_delay", "arr_delay", "is_delayed", "delay_minutes"),
    )


def stream_airport_hourly_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain running counts of departures and delays per airport and scheduled hour."""
    folder = output_folder(spark, output_dir) / "airport_hourly_delays"
    hourly_delays = flights.AirportHourlyDelays(folder)
    backfill(
        {"flights": _flight_feed(spark, data_dir)},
        hourly_delays.writer,
        folder,
        batches,
    )
    return hourly_delays.read()


def stream_route_delay_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each route's frequency and delay rate, counting only the latest record per flight."""
    folder = output_folder(spark, output_dir) / "route_delay_rates"
    rates = flights.RouteDelayRates(folder)
    backfill({"flights": _flight_feed(spark, data_dir)}, rates.writer, folder, batches)
    return rates.read()


def stream_disruption_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Sessionize each airport's delayed departures into disruption episodes, using a one-hour gap."""
    folder = output_folder(spark, output_dir) / "disruption_episodes"
    episodes = flights.DisruptionEpisodes(folder)
    backfill(
        {"flights": _flight_feed(spark, data_dir)}, episodes.writer, folder, batches
    )
    return episodes.read()


def stream_weather_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert weather archive responses into an hourly table; later responses overwrite earlier ones."""
    folder = output_folder(spark, output_dir) / "weather_ingest"
    ingest = weather.WeatherIngest(folder)
    responses = Feed(
        Inputs(spark, data_dir).table("weather_responses"), F.col("response_id")
    )
    backfill({"answers": responses}, ingest.writer, folder, batches)
    return ingest.read()


def stream_severe_weather_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Flag departures during or up to two hours after severe weather, regardless of which event arrives first.

    Cached readings have no arrival order, so each run ingests all readings not processed by earlier runs.
    """
    folder = output_folder(spark, output_dir) / "severe_weather_alerts"
    alerts = weather.SevereWeatherAlerts(folder)
    cached_readings = Inputs(spark, data_dir).readings.select(
        *AIRPORT_HOUR, "weathercode"
    )
    readings = unordered_feed(cached_readings, F.col("fl_date"), folder, "readings")
    backfill(
        {"flights": _flight_feed(spark, data_dir), "readings": readings},
        alerts.writer,
        folder,
        batches,
    )
    return alerts.read()


def stream_delay_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    first_new_year: int = FIRST_NEW_YEAR,
) -> DataFrame:
    """Score incoming flights from ``first_new_year`` onward, using frozen lookups fitted on earlier years."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, output_dir) / "delay_scoring"
    historical_flights, _ = inputs.study_flights_around(first_new_year)
    scorer = models.DelayScoring(folder, inputs.calendar, inputs.readings)
    scorer.freeze(inputs.table("model_trees"), historical_flights)
    new_records = Feed(
        inputs.raw_flights.filter(~cleaning.is_before_year(first_new_year)),
        F.col("row_id"),
    )
    backfill({"flights": new_records}, scorer.writer, folder, batches)
    return scorer.read()


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Monitor each deployed model's weekly accuracy and calibration as its scores are logged."""
    folder = output_folder(spark, output_dir) / "model_monitor"
    monitor = models.ModelMonitor(folder)
    scores = Feed(
        Inputs(spark, data_dir).table("score_log").select(*models.MONITORED_FIELDS),
        F.col("score_id"),
    )
    backfill({"scores": scores}, monitor.writer, folder, batches)
    return monitor.read()


def _flight_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(
        Inputs(spark, data_dir).raw_flights.select(*increments.REVISION_FIELDS),
        F.col("row_id"),
    )
