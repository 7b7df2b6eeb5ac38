"""The seven pipeline stages from raw records to models and dashboard exports. Each reads persisted upstream output."""

import hashlib
import json
import logging
import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.ml import explain, scoring
from tarmac.ml.training import BoostingSettings, SavedModel
from tarmac.operators.cleaning import study_flights
from tarmac.operators.features import derive_features, feature_matrix
from tarmac.operators.relational import union_all
from tarmac.operators.reports import delay_totals
from tarmac.operators.sampling import sample_exact, stratified_split
from tarmac.operators.weather import features_with_weather, top_airport_coordinates
from tarmac.plans.ingest import jobs as ingest
from tarmac.plans.inputs import Inputs
from tarmac.plans.reports.jobs import REPORT_KEYS, dashboard_reports, export_reports
from tarmac.plans.scoring.jobs import publish_importance, publish_predictions
from tarmac.plans.training import jobs as training
from tarmac.plans.weather.jobs import select_weather_fetcher, resume_download
from tarmac.session import run_concurrently
from tarmac.sources.csv_files import read_export
from tarmac.sources.database import Database
from tarmac.sources.tables import fingerprint
from tarmac.sources.warehouse import TABLES
from tarmac.sources.weather_cache import WeatherCache
from tarmac.storage import Folder

log = logging.getLogger(__name__)

STAGES = ("clean", "load", "features", "weather", "train", "explain", "export")

# Input tables that each stage reads directly.
_STAGE_INPUTS = {
    "clean": ("raw_flights", "raw_airports"),
    "features": ("holiday_dates",),
    "weather": ("weather_cache", "weather_responses"),
}


class StageError(RuntimeError):
    """Raised when a stage fails or cannot start. Completed upstream stages are unaffected."""

    def __init__(self, stage: str, reason: object):
        super().__init__(f"stage '{stage}' failed: {reason}")
        self.stage = stage


class Workflow:
    """A resumable pipeline run with its inputs, output folder and settings.

    ``sample_size`` limits explanations and predictions to a sample; by default they cover every flight.
    If ``database`` is set, the export stage also reloads the four warehouse tables into it.
    """

    def __init__(
        self,
        inputs: Inputs,
        output: Folder,
        settings: BoostingSettings = BoostingSettings(),
        archive_url: str | None = None,
        sample_size: int | None = None,
        database: Database | None = None,
    ):
        self.inputs = inputs
        self.output = output
        self.settings = settings
        self.archive_url = archive_url
        self.sample_size = sample_size
        self.database = database
        self.warehouse = ingest.open_warehouse(output)

    def run(self) -> None:
        """Run the stages in order, skipping those that are up to date."""
        for stage in STAGES:
            if self.is_finished(stage):
                log.info("stage %s is finished already", stage)
            else:
                self.run_stage(stage)

    def run_stage(self, stage: str) -> None:
        """Run one stage even if it is up to date, invalidating all downstream stages."""
        pending_stages = [
            upstream
            for upstream in STAGES[: STAGES.index(stage)]
            if not self.is_finished(upstream)
        ]
        if pending_stages:
            raise StageError(stage, f"stage '{pending_stages[0]}' has to run first")
        log.info("running stage %s", stage)
        lineage = self._made_from(stage)
        self._receipt_file(stage).write_json({})
        try:
            getattr(self, stage)()
        except Exception as error:
            raise StageError(stage, error) from error
        self._receipt_file(stage).write_json(
            {"run": uuid.uuid4().hex, "made_from": lineage}
        )

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage completed with the current input files, settings and upstream run ID."""
        return self._receipt(stage).get("made_from") == self._made_from(stage)

    def clean(self) -> None:
        spark = self.inputs.spark
        cleaning_jobs = (ingest.clean_airports, ingest.clean_flights)
        run_concurrently(
            spark,
            lambda job: job(spark, self.inputs.data_dir, self.output.path),
            cleaning_jobs,
        )

    def load(self) -> None:
        self.warehouse.load(
            self._stored("clean_airports"), self._stored("clean_flights")
        )

    def features(self) -> None:
        flights = study_flights(self.warehouse.table("flights"))
        calendar = (self.output / "holiday_dates").store(
            self.inputs.calendar_for(flights)
        )
        (self.output / "feature_matrix").write(
            feature_matrix(flights, calendar, self.output / "feature_lookups")
        )

    def weather(self) -> None:
        features = self._stored("feature_matrix")
        fetch = select_weather_fetcher(self.inputs, self.archive_url)
        target_airports = top_airport_coordinates(
            features, self.warehouse.table("airports")
        )
        cache = resume_download(
            target_airports, self.inputs.readings, fetch, self.output
        )
        (self.output / "weather_enrichment").write(
            features_with_weather(features, cache.readings())
        )

    def train(self) -> None:
        flights = stratified_split(
            training.own_columns(self._stored("weather_enrichment"))
        )
        training.train_pair(
            flights,
            self._stored("holiday_dates"),
            self.output / "models",
            self.settings,
        )

    def explain(self) -> None:
        features, model = self._rows_to_score()
        publish_importance(
            explain.shap_importance(features, model.ensembles["binary"]), self.output
        )

    def export(self) -> None:
        flights = self._stored("weather_enrichment")
        weather_totals = delay_totals(
            flights, ["weathercode", "precipitation", "windspeed"]
        )
        export_reports(
            dashboard_reports(
                flights, self.warehouse.table("airports"), weather_totals
            ),
            self.output,
        )
        features, model = self._rows_to_score()
        publish_predictions(
            scoring.model_predictions(features, model.ensembles), self.output
        )
        if self.database:
            for table in TABLES:
                self.database.replace(
                    table,
                    self.warehouse.table(table),
                    self.output / "quarantine/database" / table,
                )

    def row_counts(self) -> DataFrame:
        """Read back each persisted output and return its row count."""
        tables = (
            "clean_airports",
            "clean_flights",
            "feature_matrix",
            "weather_enrichment",
        )

        def count_rows(name: str) -> DataFrame:
            if name == "weather_cache_resume":
                df = WeatherCache(self.output / "weather_cache").readings()
            else:
                df = (
                    self._stored(name)
                    if name in tables
                    else read_export(self.output / "exports" / name)
                )
            return df.agg(
                F.lit(name).alias("output_name"), F.count("*").alias("row_count")
            )

        output_names = [
            *tables,
            "weather_cache_resume",
            "shap_importance",
            "model_predictions",
            *REPORT_KEYS,
        ]
        return union_all(*run_concurrently(self.output.spark, count_rows, output_names))

    def _stored(self, name: str) -> DataFrame:
        return (self.output / name).read()

    def _rows_to_score(self) -> tuple[DataFrame, SavedModel]:
        """Return flights with the features the saved models expect, along with those models."""
        model = SavedModel.load(self.output / "models")
        flights = self._stored("weather_enrichment")
        if self.sample_size is not None:
            flights = sample_exact(flights, self.sample_size)
        holidays = model.lookups.own_holidays(self._stored("holiday_dates"))
        return derive_features(flights, model.lookups, holidays), model

    def _made_from(self, stage: str) -> dict:
        stage_index = STAGES.index(stage)
        settings = {
            "clean": str(self.inputs.data_dir),
            "weather": _hash_url(self.archive_url),
            "train": asdict(self.settings),
            "explain": self.sample_size,
            "export": _hash_url(self.database and self.database.url),
        }
        upstream_run_id = (
            self._receipt(STAGES[stage_index - 1]).get("run") if stage_index else None
        )
        input_fingerprint = fingerprint(
            self.inputs.spark, self.inputs.data_dir, _STAGE_INPUTS.get(stage, ())
        )
        return {
            "previous_run": upstream_run_id,
            "files": input_fingerprint,
            "settings": settings.get(stage),
        }

    def _receipt_file(self, stage: str) -> Folder:
        return self.output / "progress" / f"{stage}.json"

    def _receipt(self, stage: str) -> dict:
        progress_file = self._receipt_file(stage)
        try:
            return progress_file.read_json() if progress_file.exists() else {}
        except json.JSONDecodeError:
            return {}


def _hash_url(url: str | None) -> str | None:
    """Hash a URL so that embedded credentials are never written to a stage's progress file."""
    return url and hashlib.sha256(url.encode()).hexdigest()
