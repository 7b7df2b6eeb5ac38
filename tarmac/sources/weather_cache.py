"""A persistent weather cache, loaded incrementally by downloading only the airports it is missing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.weather import clean_readings, pending_airports
from tarmac.schemas import WEATHER_READINGS
from tarmac.sources.batch_tables import BatchTable
from tarmac.sources.weather_answers import (
    accepted_answers,
    flatten_responses,
    classify_responses,
    resolve_request_outcomes,
)
from tarmac.storage import Folder, working_folder

# Takes airports with their coordinates and returns archive responses in the ``weather_responses`` schema.
Fetch = Callable[[DataFrame], DataFrame]


def recorded_archive(responses_df: DataFrame) -> Fetch:
    """Return a fetch function that serves previously recorded responses."""
    return lambda airports_df: responses_df.join(
        airports_df, "airport_code", "left_semi"
    )


class WeatherCache:
    """Hourly readings cached in ``folder``. Downloads are appended atomically, so no airport is partially written."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._table = BatchTable(folder / "readings", WEATHER_READINGS)

    def readings(self) -> DataFrame:
        return self._table.read()

    def start_from(self, readings_df: DataFrame) -> None:
        """Seed the cache with readings from an earlier download, skipping those already cached."""
        readings_df = clean_readings(readings_df).select(*WEATHER_READINGS)
        self._append(
            readings_df
            if self._table.last_batch() is None
            else readings_df.exceptAll(self.readings())
        )

    def resume(self, airports_df: DataFrame, fetch: Fetch) -> None:
        """Fetch and append readings for the given airports that have none cached yet.

        Failed requests do not abort the download; ``failed_requests`` returns them afterwards.
        """
        with working_folder(self._folder.spark) as work_dir:
            pending_df = (work_dir / "pending").store(
                pending_airports(airports_df, self.readings())
            )
            classified_df = (work_dir / "judged").store(
                classify_responses(fetch(pending_df)).drop("body")
            )
            outcomes_df = (self._folder / "last_requests").store(
                resolve_request_outcomes(classified_df)
            )
            self._append(
                flatten_responses(accepted_answers(classified_df, outcomes_df))
            )

            airport_stats_df = outcomes_df.groupBy("airport_code").agg(
                F.count("*").alias("requests"),
                F.count_if(F.col("outcome") == "failed").alias("failed_requests"),
                F.sum("hour_count").alias("readings"),
            )
            summary_df = (
                pending_df.select("airport_code")
                .join(airport_stats_df, "airport_code", "left")
                .fillna(0)
            )
            (self._folder / "last_download").write(summary_df)

    def failed_requests(self) -> DataFrame:
        return (
            (self._folder / "last_requests").read().filter(F.col("outcome") == "failed")
        )

    def last_download(self) -> DataFrame:
        """Return counts of requests, failures and new readings for each airport requested by the last ``resume``."""
        counts_ddl = "requests bigint, failed_requests bigint, readings bigint"
        return (self._folder / "last_download").read(
            f"airport_code string, {counts_ddl}"
        )

    def _append(self, readings_df: DataFrame) -> None:
        self._table.append(readings_df, len(self._table.batches()))
