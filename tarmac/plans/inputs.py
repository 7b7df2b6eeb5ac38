"""Input tables in a data directory and the derived views shared across jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tarmac.ml.scoring import Ensemble, load_ensembles
from tarmac.ml.training import SavedModel
from tarmac.operators import cleaning
from tarmac.operators.features import FeatureLookups, enrich_flights
from tarmac.operators.holidays import federal_holidays, holidays_in_years
from tarmac.operators.sampling import sample_exact
from tarmac.operators.weather import filter_study_years
from tarmac.sources.tables import has_table, read_optional_table, read_table
from tarmac.storage import Folder, scratch_folder

# Jobs that simulate a deployment fit on the years before this cutoff and treat the rest as new flights.
FIRST_NEW_YEAR = 2023


class Inputs:
    """A job's inputs from ``data_dir``. Each view is built lazily on first access.

    By default, models are loaded from the ``model_trees`` table and lookups are fitted on the flights. If
    ``model_dir`` points to a training output folder, both are loaded from there. Malformed CSV lines are
    written to ``quarantine``, or to a scratch folder if none is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None = None,
        quarantine: Folder | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._quarantine = quarantine
        self._saved = (
            SavedModel.load(Folder(spark, str(model_dir))) if model_dir else None
        )

    def table(self, name: str) -> DataFrame:
        return read_table(
            self.spark,
            self.data_dir,
            name,
            self._quarantine and self._quarantine / f"{name}_lines",
        )

    def optional_table(self, name: str) -> DataFrame:
        return read_optional_table(self.spark, self.data_dir, name)

    @cached_property
    def raw_flights(self) -> DataFrame:
        return self.table("raw_flights")

    @cached_property
    def clean_flights(self) -> DataFrame:
        return cleaning.clean_flights(self.raw_flights)

    @cached_property
    def study_flights(self) -> DataFrame:
        return cleaning.study_flights_from_raw(self.raw_flights)

    def study_flights_around(self, year: int) -> tuple[DataFrame, DataFrame]:
        """Split the study flights into those before ``year`` and those from ``year`` onward."""
        is_before = cleaning.is_before_year(year)
        return tuple(
            cleaning.study_flights_from_raw(self.raw_flights.filter(condition))
            for condition in (is_before, ~is_before)
        )

    @cached_property
    def airports(self) -> DataFrame:
        return cleaning.clean_airports(self.table("raw_airports"))

    @cached_property
    def readings(self) -> DataFrame:
        """The cached weather readings; empty if nothing has been downloaded yet."""
        return self.optional_table("weather_cache")

    @cached_property
    def study_readings(self) -> DataFrame:
        return filter_study_years(self.readings)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.calendar_for(self.study_flights)

    def calendar_for(self, flights: DataFrame) -> DataFrame:
        """Return the ``holiday_dates`` table, falling back to US federal holidays for the years in ``flights``."""
        if has_table(self.spark, self.data_dir, "holiday_dates"):
            return self.table("holiday_dates")
        return federal_holidays(flights)

    @cached_property
    def lookups(self) -> FeatureLookups:
        if self._saved:
            return self._saved.lookups
        return FeatureLookups.fit(
            self.study_flights, scratch_folder(self.spark), same_flights=True
        )

    @cached_property
    def holidays(self) -> DataFrame:
        """The holiday calendar, filtered to the years of the study flights."""
        if self._saved:
            return holidays_in_years(self.calendar, self.study_flights)
        return self.lookups.own_holidays(self.calendar)

    @cached_property
    def enriched(self) -> DataFrame:
        """The feature matrix with cached weather and both labels."""
        return enrich_flights(
            self.study_flights, self.lookups, self.holidays, self.study_readings
        )

    def enriched_sample(self, size: int, seed: int) -> DataFrame:
        """Return a sample of ``enriched``. Sampling precedes the joins, but lookup statistics cover all flights."""
        return enrich_flights(
            sample_exact(self.study_flights, size, seed),
            self.lookups,
            self.holidays,
            self.study_readings,
        )

    @cached_property
    def models(self) -> dict[str, Ensemble]:
        return (
            self._saved.ensembles
            if self._saved
            else load_ensembles(self.table("model_trees"))
        )
