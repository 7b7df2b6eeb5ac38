"""Tests for gradient boosting on binned features, using Spark ML as the reference."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tarmac.ml import scoring
from tarmac.ml.training import BoostingSettings, TrainingSet, train
from tarmac.ml.tree_math import Node
from tarmac.operators.features import FeatureLookups
from tests.support import column, to_rows

FEATURES = ["x", "y", "z"]
MODELS = list(scoring.MODEL_CLASSES)
BINNED_SETTINGS = BoostingSettings(rounds=3, max_depth=3, binned_above=0)


@pytest.fixture(scope="module")
def rows(spark):
    rng, records = random.Random(9), []
    for row_id in range(3_000):
        x = rng.choice([None, np.nan, np.inf, -np.inf, -1.0, 0.5, 3.0])
        y = rng.randrange(20)
        z = rng.randrange(7)
        minutes = rng.expovariate(1 / (5 + y * z + 30 * (x is None)))
        records.append(
            (
                row_id,
                x,
                y,
                z,
                sum(minutes >= threshold for threshold in (15, 45, 120)),
                minutes,
            )
        )
    schema = (
        "row_id bigint, x double, y int, z int, delay_bracket int, delay_minutes double"
    )
    return spark.createDataFrame(records, schema)


def fit(rows, model_names, settings, feature_cols=FEATURES):
    return TrainingSet.of(rows, feature_cols, settings).fit(model_names, settings)


@pytest.mark.parametrize(
    "changes",
    [{}, {"min_leaf_rows": 200, "tolerance": 0.004}],
    ids=["plain", "restrained"],
)
def test_models_match_spark_ml_without_subsampling(rows, changes):
    settings = replace(
        BINNED_SETTINGS, row_sampling=1.0, column_sampling=1.0, **changes
    )
    binned, spark_ml = (
        scoring.load_ensembles(
            fit(rows, MODELS, replace(settings, binned_above=limit)), FEATURES
        )
        for limit in (0, 3_000)
    )
    for name in MODELS:
        covers = [
            [tree.nodes[0].cover for tree in models[name].trees]
            for models in (binned, spark_ml)
        ]
        assert covers[0] == pytest.approx(covers[1], rel=1e-5)
        margins = np.array(
            rows.select(
                binned[name].margins(rows), spark_ml[name].margins(rows)
            ).collect()
        )
        assert np.allclose(margins[:, 0], margins[:, 1], atol=1e-5)


def test_each_round_subsamples_rows_independently(rows):
    trees = column(
        fit(rows, ["minutes"], replace(BINNED_SETTINGS, convergence_share=0)), "nodes"
    )
    sample_sizes = [nodes[0]["cover"] for nodes in trees]
    assert len(set(sample_sizes)) > 1 and sample_sizes == pytest.approx(
        [0.8 * 3_000] * BINNED_SETTINGS.rounds, rel=0.03
    )


@pytest.mark.parametrize("brackets", [[2], [0, 3]], ids=["one row", "two rows"])
def test_binned_training_on_degenerate_input_produces_valid_models(rows, brackets):
    tiny_df = rows.sparkSession.createDataFrame(
        [rows.filter(f"delay_bracket = {n}").first() for n in brackets], rows.schema
    )
    models = scoring.load_ensembles(fit(tiny_df, MODELS, BINNED_SETTINGS), FEATURES)
    for row in to_rows(
        scoring.score_minutes(scoring.batch_score(tiny_df, models), models["minutes"])
    ):
        assert 0 < row["delay_prob"] < 1 and np.isfinite(row["predicted_minutes"])
        assert row["bracket_predicted"] in brackets


def test_fit_depths_matches_fitting_each_depth_separately(rows):
    training_set = TrainingSet.of(rows, FEATURES, BINNED_SETTINGS)
    depths = [2, 8]
    for depth, trees in zip(
        depths,
        training_set.fit_depths(["binary"], BINNED_SETTINGS, depths),
        strict=True,
    ):
        assert to_rows(trees) == to_rows(
            training_set.fit(["binary"], replace(BINNED_SETTINGS, max_depth=depth))
        )
