"""Jobs that score flights with saved models and explain the predictions.

Models are loaded from the ``model_trees`` table, or from a training run's output if ``model_dir`` is set.
"""

import logging
from operator import call

from pyspark.sql import DataFrame, SparkSession

from tarmac.ml import explain, scoring
from tarmac.operators.sampling import SAMPLE_SIZE, SEED
from tarmac.plans.ingest.jobs import open_warehouse
from tarmac.plans.inputs import Inputs
from tarmac.session import run_concurrently
from tarmac.sources.csv_files import csv_sink
from tarmac.sources.warehouse import prediction_rows
from tarmac.storage import Folder, output_folder

log = logging.getLogger(__name__)


def batch_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the probability of a delay and of each delay bracket for every study flight."""
    inputs = Inputs(spark, data_dir, model_dir)
    return scoring.batch_score(inputs.enriched, inputs.models).select(
        "row_id",
        "margin",
        "delay_prob",
        "is_delayed_predicted",
        *scoring.BRACKET_PROBS,
        "bracket_predicted"
    )


def model_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish predicted and actual outcomes for every study flight to the warehouse and CSV."""
    inputs = Inputs(spark, data_dir, model_dir)
    predictions = scoring.model_predictions(inputs.enriched, inputs.models)
    return publish_predictions(predictions, output_folder(spark, output_dir))


def sampled_model_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Publish predictions for a reproducible sample of flights, small enough for a desktop dashboard."""
    inputs = Inputs(spark, data_dir, model_dir)
    predictions = scoring.model_predictions(
        inputs.enriched_sample(size, seed), inputs.models
    )
    return publish_predictions(predictions, output_folder(spark, output_dir))


def loss_by_round(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the log loss of both models after each boosting round, to show where it stops improving."""
    inputs = Inputs(spark, data_dir, model_dir)
    return scoring.loss_by_round(inputs.enriched, inputs.models)


def shap_values(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute per-flight SHAP values: the contribution of each of the 23 features to the log-odds of a delay."""
    inputs = Inputs(spark, data_dir, model_dir)
    return explain.shap_values(inputs.enriched, inputs.models["binary"])


def shap_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the delay model's features by SHAP importance, and publish the ranking to the warehouse and CSV."""
    inputs = Inputs(spark, data_dir, model_dir)
    importance = explain.shap_importance(inputs.enriched, inputs.models["binary"])
    return publish_importance(importance, output_folder(spark, output_dir))


def sampled_shap_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Estimate SHAP feature importance from a reproducible sample of flights."""
    inputs = Inputs(spark, data_dir, model_dir)
    return explain.mean_attributions(
        inputs.enriched_sample(size, seed), inputs.models["binary"]
    )


def shap_dependence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the delay model's SHAP dependence on hour, day of week, month, holiday and weather code."""
    inputs = Inputs(spark, data_dir, model_dir)
    return explain.shap_dependence(inputs.enriched, inputs.models["binary"])


def flight_top_drivers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, top: int = 3
) -> DataFrame:
    """Return the top contributing features for each flight predicted to be delayed."""
    inputs = Inputs(spark, data_dir, model_dir)
    return explain.top_reasons(inputs.enriched, inputs.models["binary"], top)


def publish_predictions(predictions: DataFrame, output: Folder) -> DataFrame:
    """Materialize predictions once, then overwrite the ``flight_predictions`` warehouse table and the CSV export."""
    stored_df = (output / "model_predictions").store(predictions)
    write_tasks = [
        lambda: open_warehouse(output).replace(
            "flight_predictions", prediction_rows(stored_df)
        ),
        lambda: csv_sink(
            stored_df.drop("row_id"), output / "exports" / "model_predictions"
        ),
    ]
    run_concurrently(output.spark, call, write_tasks)
    return stored_df


def publish_importance(importance: DataFrame, output: Folder) -> DataFrame:
    """Materialize importances once, then overwrite the ``feature_importance`` warehouse table and the CSV export."""
    stored_df = (output / "shap_importance").store(importance)
    open_warehouse(output).replace("feature_importance", stored_df)
    csv_sink(
        stored_df,
        output / "exports" / "shap_importance",
        ["rank"],
        "shap_importance.csv",
    )
    for feature in explain.top_features(stored_df).collect():
        log.info(
            "%2d. %-26s %.4f", feature.rank, feature.feature_name, feature.shap_value
        )
    return stored_df
