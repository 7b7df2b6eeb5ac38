"""Tests for model training and evaluation on held-out flights."""

import math
import random
from dataclasses import replace
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac.ml import scoring
from tarmac.ml.training import BoostingSettings, TrainingSet, fit_features
from tarmac.operators.features import FeatureLookups
from tarmac.plans.inputs import Inputs
from tarmac.plans.scoring.jobs import batch_score
from tarmac.schemas import MissingColumnsError
from tarmac.session import session_settings
from tarmac.storage import Folder
from tests.support import assert_same_rows, run_reference_sql, column, to_rows


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def mean_recall(actual: pd.Series, predicted: pd.Series) -> float:
    return (actual == predicted).groupby(actual).mean().mean()


def to_pandas(df) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    assert not pdf.isna().any(axis=None)
    return pdf


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory) -> Folder:
    return Folder(spark, str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def study(sample_dir) -> pd.DataFrame:
    return run_reference_sql(sample_dir, "study_flights").to_pandas()


@pytest.fixture(scope="module")
def test_rows(study) -> int:
    return sum(math.ceil(size / 5) for size in study.is_delayed.value_counts())


def test_held_out_labels_do_not_leak_into_features(spark, awkward_dir, folder):
    inputs = Inputs(spark, awkward_dir)
    is_held_out = F.col("day_of_month") == 1
    flights_df = inputs.study_flights.withColumn(
        "split", F.when(is_held_out, "test").otherwise("train")
    )
    flipped_df = flights_df.withColumn(
        "is_delayed",
        F.when(is_held_out, 1 - F.col("is_delayed")).otherwise(F.col("is_delayed")),
    )
    assert_same_rows(
        fit_features(flights_df, inputs.calendar, folder / "true").drop("is_delayed"),
        fit_features(flipped_df, inputs.calendar, folder / "flipped").drop(
            "is_delayed"
        ),
    )


def create_training_df(spark, brackets: list[int]):
    rng = random.Random(5)
    values = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 0.5, 3.0]
    rows = [
        (
            row_id,
            rng.choice(values),
            float(bracket + row_id % 3),
            bracket,
            20.0 * bracket,
        )
        for row_id, bracket in enumerate(brackets)
    ]
    return spark.createDataFrame(
        rows,
        "row_id bigint, x double, y double, delay_bracket int, delay_minutes double",
    )


def test_exported_trees_match_spark_model_scores(spark, monkeypatch):
    fitted_models = []
    original_fit = GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda self, df: fitted_models.append(original_fit(self, df))
        or fitted_models[-1],
    )
    df = create_training_df(spark, random.Random(6).choices([0, 0, 1, 2], k=400))
    training_set = TrainingSet.of(df, ["x", "y"])
    model = scoring.load_ensembles(
        training_set.fit(["binary"], BoostingSettings(rounds=3)), ["x", "y"]
    )["binary"]

    expected_df = (
        fitted_models[0]
        .transform(training_set.vectors)
        .select(vector_to_array("probability")[1].alias("delay_prob"))
    )
    assert_same_rows(scoring.score_delay(df, model).select("delay_prob"), expected_df)


def test_trees_do_not_depend_on_core_count_or_partitioning(spark, monkeypatch):
    df = create_training_df(spark, random.Random(7).choices([0, 0, 1, 2], k=3_000))
    settings = BoostingSettings(rounds=4, max_depth=3, partition_scale=200)
    trees = []
    for num_cores in (2, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_cores)}):
            training_set = TrainingSet.of(
                df.repartition(num_cores), ["x", "y"], settings
            )
            assert training_set.vectors.rdd.getNumPartitions() == 4
            trees.append(to_rows(training_set.fit(["binary"], settings)))
    assert trees[0] == trees[1]


def test_boosting_stops_early_only_on_convergence(spark):
    df = create_training_df(spark, random.Random(8).choices([0, 1], k=1_000))

    def count_rounds_on_noise(settings: BoostingSettings) -> int:
        return TrainingSet.of(df, ["x"], settings).fit(["binary"], settings).count()

    assert count_rounds_on_noise(BoostingSettings(max_depth=2)) < 12
    assert (
        count_rounds_on_noise(
            BoostingSettings(rounds=12, max_depth=2, convergence_share=0)
        )
        == 12
    )


@pytest.mark.parametrize(
    "brackets", [[2], [0, 3], [0] * 9], ids=["one row", "two rows", "one class"]
)
def test_degenerate_training_sets_give_usable_models(spark, brackets):
    df = create_training_df(spark, brackets)
    trees_df = TrainingSet.of(df, ["x", "y"]).fit(
        list(scoring.MODEL_CLASSES), BoostingSettings(rounds=12)
    )
    models = scoring.load_ensembles(trees_df, ["x", "y"])
    for row in to_rows(
        scoring.score_minutes(scoring.batch_score(df, models), models["minutes"])
    ):
        assert 0 < row["delay_prob"] < 1 and math.isfinite(row["predicted_minutes"])
        assert row["bracket_predicted"] in brackets


def test_training_error_lists_missing_feature_columns(spark):
    with pytest.raises(MissingColumnsError, match="season, windspeed"):
        TrainingSet.of(create_training_df(spark, [0, 1]), ["x", "season", "windspeed"])
