"""Streaming queries for delay model scoring and monitoring. See ``streaming.flights`` for usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tarmac.functions.clock import week_start
from tarmac.functions.numeric import ratio
from tarmac.ml.metrics import is_correct, label_scores
from tarmac.ml.scoring import load_ensembles, score_delay
from tarmac.operators import cleaning
from tarmac.operators.features import FeatureLookups, enrich_flights
from tarmac.schemas import MODEL_TREES, ddl
from tarmac.sources.batch_tables import BatchTable, KeyedTable
from tarmac.storage import Folder
from tarmac.streaming.increments import batch_date_filter

# Score log columns required for monitoring.
MONITORED_FIELDS = (
    "score_id",
    "model_version",
    "fl_date",
    "actual_delay",
    "delay_prob",
)


class DelayScoring:
    """Scores raw flight records as they arrive. Call ``freeze`` before ``writer``."""

    def __init__(self, folder: Folder, holidays: DataFrame, readings: DataFrame):
        columns = {
            "row_id": "bigint",
            "delay_prob": "double",
            "is_delayed_predicted": "int",
        }
        self.scores = BatchTable(folder / "scores", columns)
        self._trees = folder / "model" / "trees"
        self._lookups = folder / "model" / "lookups"
        self._holidays = holidays
        self._readings = readings

    def freeze(self, model_trees: DataFrame, history: DataFrame) -> None:
        """Snapshot the model and the feature lookups fitted on ``history``. Restarts reuse the existing snapshot."""
        if not self._trees.is_complete():
            FeatureLookups.fit(history, self._lookups)
            self._trees.write(model_trees.filter(F.col("model_name") == "binary"))

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        model = load_ensembles(self._trees.read(ddl(MODEL_TREES)))["binary"]
        lookups = FeatureLookups.load(self._lookups)

        def score_batch(flights: DataFrame, batch_id: int) -> None:
            # Read only the batch's dates; a stream-static join would scan all weather data for every batch.
            readings = self._readings.filter(batch_date_filter(flights, "fl_date"))
            self.scores.append(
                score_delay(
                    enrich_flights(flights, lookups, self._holidays, readings), model
                ),
                batch_id,
            )

        return cleaning.study_flights_from_raw(
            raw_df, excluded_years=()
        ).writeStream.foreachBatch(score_batch)

    def read(self) -> DataFrame:
        return self.scores.read()


class ModelMonitor:
    """Tracks weekly accuracy and calibration per model version from the deduplicated score log."""

    def __init__(self, folder: Folder):
        key_cols = {"model_version": "string", "week_start": "date"}
        score_cols = {
            **key_cols,
            "score_id": "bigint",
            "is_delayed": "int",
            "delay_prob": "double",
        }
        count_cols = dict.fromkeys(
            ("scores", "usable_scores", "delayed", "correct"), "bigint"
        )
        self.scores = BatchTable(folder / "scores", score_cols, sort_by=["week_start"])
        self.weeks = KeyedTable(
            folder / "weeks",
            {**key_cols, **count_cols, "prob_sum": "double"},
            list(key_cols),
        )

    def writer(self, score_log: DataFrame) -> DataStreamWriter:
        scores = label_scores(score_log).withColumn(
            "week_start", week_start(F.col("fl_date"))
        )
        return scores.select(*self.scores.columns).writeStream.foreachBatch(self.apply)

    def apply(self, scores: DataFrame, batch_id: int) -> None:
        # Unlike a streaming dropDuplicates, this deduplicates scores map-side, before the shuffle.
        # Duplicates are identical rows, so only stored scores from the same week need to be checked.
        seen_scores = self.scores.read(before=batch_id).filter(
            batch_date_filter(scores, "week_start")
        )
        new_scores = self.scores.append(
            scores.distinct().join(seen_scores, "score_id", "left_anti"), batch_id
        )
        is_usable = is_correct().isNotNull()
        weekly_deltas = new_scores.groupBy(*self.weeks.keys).agg(
            F.count("*").alias("scores"),
            F.count_if(is_usable).alias("usable_scores"),
            F.count_if(is_usable & (F.col("is_delayed") == 1)).alias("delayed"),
            F.count_if(is_correct()).alias("correct"),
            F.sum(F.when(is_usable, F.col("delay_prob"))).alias("prob_sum"),
        )
        self.weeks.add(weekly_deltas, batch_id)

    def read(self) -> DataFrame:
        return self.weeks.read().select(
            *self.weeks.keys,
            "scores",
            "usable_scores",
            ratio("prob_sum", "usable_scores").alias("mean_prob"),
            ratio("delayed", "usable_scores").alias("observed_rate"),
            ratio("correct", "usable_scores").alias("accuracy"),
        )
