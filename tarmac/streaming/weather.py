"""Streaming queries over weather data. See ``streaming.flights`` for usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tarmac.functions.clock import epoch_hour, hour_to_timestamp
from tarmac.functions.delays import is_severe_weather
from tarmac.operators.joins import Lookup, join_lookups
from tarmac.operators.relational import dedupe_keep_last, union_all
from tarmac.operators.weather import weather_hourly
from tarmac.schemas import (
    AIRPORT_HOUR,
    WEATHER_MEASURES,
    WEATHER_READINGS,
    WEATHER_RESPONSES,
)
from tarmac.session import run_concurrently
from tarmac.sources.batch_tables import BatchTable, KeyedTable
from tarmac.sources.weather_answers import flatten_responses, classify_responses
from tarmac.storage import Folder
from tarmac.streaming.flights import scheduled_departures
from tarmac.streaming.increments import batch_period_filter

ALERT_LOOKBACK_HOURS = 2


class WeatherIngest:
    """Upserts weather per airport and hour from the latest valid response. Expects ``weather_responses`` rows."""

    def __init__(self, folder: Folder):
        columns = {
            **{key: WEATHER_READINGS[key] for key in AIRPORT_HOUR},
            "response_id": "bigint",
            **dict.fromkeys(WEATHER_MEASURES, "double"),
            "is_severe_weather": "int",
        }
        self.hours = KeyedTable(
            folder / "hours", columns, AIRPORT_HOUR, newest_by="response_id"
        )
        self.unusable = BatchTable(
            folder / "unusable_answers", {**WEATHER_RESPONSES, "verdict": "string"}
        )

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        return classify_responses(responses).writeStream.foreachBatch(self.apply)

    def apply(self, classified_df: DataFrame, batch_id: int) -> None:
        classified_df = classified_df.withColumn(
            "body", F.when(F.col("verdict") != "ok", F.col("body"))
        ).persist()
        try:
            hourly_by_response = weather_hourly(
                flatten_responses(classified_df), [*AIRPORT_HOUR, "response_id"]
            )
            self.hours.merge(
                dedupe_keep_last(hourly_by_response, AIRPORT_HOUR, "response_id"),
                batch_id,
            )
            self.unusable.append(
                classified_df.filter(F.col("verdict") != "ok"), batch_id
            )
        finally:
            classified_df.unpersist()

    def read(self) -> DataFrame:
        return self.hours.read()


class SevereWeatherAlerts:
    """Joins flight and weather streams to flag departures during or shortly after severe weather.

    Either side can arrive first and arbitrarily late, so a stream-stream join would keep every flight in
    state indefinitely and process each airport hour in a single task. Both sides are stored as tables instead.
    Each batch joins its new rows to the other side's rows for the same hours, spreading hot keys across tasks.
    """

    def __init__(self, folder: Folder, lookback_hours: int = ALERT_LOOKBACK_HOURS):
        key_cols = {"origin": "string", "hour": "bigint"}
        alert_cols = {
            "row_id": "bigint",
            "origin": "string",
            "flight_time": "timestamp_ntz",
            "weather_time": "timestamp_ntz",
            "weathercode": "double",
        }
        self.flights = BatchTable(
            folder / "flights", {**key_cols, "row_id": "bigint"}, sort_by=["hour"]
        )
        self.storms = BatchTable(
            folder / "severe_hours",
            {**key_cols, "weathercode": "double"},
            sort_by=["hour"],
        )
        self.alerts = KeyedTable(
            folder / "alerts",
            alert_cols,
            ["row_id", "weather_time"],
            newest_by="weathercode",
        )
        self._lookback = lookback_hours

    def writer(self, raw_df: DataFrame, readings: DataFrame) -> DataStreamWriter:
        flights = scheduled_departures(raw_df).select("origin", "hour", "row_id")
        storms = readings.filter(is_severe_weather(F.col("weathercode")) == 1).select(
            F.col("airport_code").alias("origin"),
            epoch_hour(F.col("fl_date"), F.col("dep_hour")).alias("hour"),
            "weathercode",
        )
        return flights.unionByName(
            storms, allowMissingColumns=True
        ).writeStream.foreachBatch(self.apply)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        is_reading = F.isnotnull("weathercode")
        outputs = {
            self.flights: events.filter(~is_reading),
            self.storms: _max_weathercode_per_hour(events.filter(is_reading)),
        }
        flights, storms = run_concurrently(
            events.sparkSession,
            lambda table: table.append(outputs[table], batch_id),
            outputs,
        )

        day = F.col("hour") / 24
        all_storms = self.storms.read(before=batch_id + 1).filter(
            batch_period_filter(flights, "hour", day, (-self._lookback, 0))
        )
        prior_flights = self.flights.read(before=batch_id).filter(
            batch_period_filter(storms, "hour", day, (0, self._lookback))
        )
        alerts = union_all(
            self._match(flights, all_storms), self._match(prior_flights, storms)
        )
        self.alerts.merge(alerts, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _match(self, flights: DataFrame, storms: DataFrame) -> DataFrame:
        affected_hours = _max_weathercode_per_hour(storms).select(
            "origin",
            hour_to_timestamp(F.col("hour")).alias("weather_time"),
            "weathercode",
            F.explode(F.sequence("hour", F.col("hour") + self._lookback)).alias("hour"),
        )
        weather_lookup = Lookup(
            affected_hours, ["origin", "hour"], storms.count() * (self._lookback + 1)
        )
        matched = join_lookups(flights, weather_lookup, how="inner")
        return matched.withColumn("flight_time", hour_to_timestamp(F.col("hour")))


def _max_weathercode_per_hour(storms: DataFrame) -> DataFrame:
    return storms.groupBy("origin", "hour").agg(
        F.max("weathercode").alias("weathercode")
    )
