"""Jobs that evaluate each model version in the score log. Scores logged more than once are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.ml import calibration, metrics
from tarmac.plans.inputs import FIRST_NEW_YEAR
from tarmac.sources.tables import read_table
from tarmac.storage import output_folder

VERSION_KEYS = ("model_version",)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for the binary delay prediction."""
    return metrics.binary_metrics(
        metrics.delay_scores(_read_score_log(spark, data_dir)), VERSION_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the predicted delay probability."""
    return metrics.roc_auc(
        metrics.delay_scores(_read_score_log(spark, data_dir)), VERSION_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves, flagging the alert threshold with the best F1."""
    return metrics.threshold_sweep(
        metrics.delay_scores(_read_score_log(spark, data_dir)), VERSION_KEYS
    )


def probability_calibration(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compare predicted delay probabilities with the observed delay rate in each bin."""
    return metrics.probability_calibration(
        metrics.delay_scores(_read_score_log(spark, data_dir)), VERSION_KEYS, bins
    )


def model_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and ROC AUC per airline, airport and hour to find where a model underperforms."""
    return metrics.quality_by_segment(
        metrics.delay_scores(_read_score_log(spark, data_dir), metrics.SEGMENT_TYPES),
        VERSION_KEYS,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per delay bracket, with their averages and overall accuracy."""
    return metrics.classification_report(
        metrics.bracket_scores(_read_score_log(spark, data_dir)), VERSION_KEYS
    )


def bracket_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of predicted versus actual delay brackets, including all 16 cells."""
    return metrics.bracket_confusion_matrix(
        metrics.bracket_scores(_read_score_log(spark, data_dir), ["actual_delay"]),
        VERSION_KEYS,
    )


def validation_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of the delay probability and of the four bracket probabilities."""
    label_cols = ["is_delayed", "delay_bracket"]
    prob_cols = ["delay_prob", "bracket_probs"]
    return metrics.validation_log_loss(
        metrics.select_valid_scores(
            _read_score_log(spark, data_dir), label_cols, prob_cols
        ),
        VERSION_KEYS,
    )


def recalibrate_delay_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_new_year: int = FIRST_NEW_YEAR,
) -> DataFrame:
    """Fit an isotonic calibration map on historical scores, save it and apply it to later scores.

    Class weights inflate predicted delay probabilities; calibration corrects this while preserving the ranking.
    """
    score_log = _read_score_log(spark, data_dir)
    is_historical = F.col("fl_date") < F.make_date(
        F.lit(first_new_year), F.lit(1), F.lit(1)
    )
    calibration_maps = calibration.fit_isotonic(
        metrics.delay_scores(score_log.filter(is_historical)), VERSION_KEYS
    )
    stored_maps = (output_folder(spark, output_dir) / "calibration_maps").store(
        calibration_maps
    )
    return calibration.apply_isotonic(
        metrics.select_valid_scores(score_log.filter(~is_historical), ["delay_prob"]),
        stored_maps,
        VERSION_KEYS,
    )


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")
