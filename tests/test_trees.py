"""Tests for scoring and SHAP values, checked by traversing the trees and enumerating all feature subsets."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from tarmac.ml import scoring, tree_math
from tarmac.schemas import MissingColumnsError
from tests.awkward_data import model_trees
from tests.support import column, create_input_df, get_physical_plan, to_rows

FEATURES = ("a", "b", "c", "distance", "dep_hour", "unused")
TREES = model_trees(random.Random(3), FEATURES[:-1])


def expected_tree_value(
    nodes: list[dict], node_index: int, row: dict, coalition: set
) -> float:
    node = nodes[node_index]
    if "leaf_value" in node:
        return node["leaf_value"]
    if node["feature"] not in coalition:
        children = (node["yes_node"], node["no_node"])
        return (
            sum(
                nodes[child]["cover"]
                * expected_tree_value(nodes, child, row, coalition)
                for child in children
            )
            / node["cover"]
        )
    value = row[node["feature"]]
    branch = (
        "missing_node"
        if value is None
        else "yes_node" if value < node["threshold"] else "no_node"
    )
    return expected_tree_value(nodes, node[branch], row, coalition)


def coalition_value(row: dict, coalition) -> float:
    return sum(
        expected_tree_value(tree["nodes"], 0, row, set(coalition))
        for tree in TREES
        if tree["model_name"] == "binary"
    )


def exact_shapley_value(row: dict, feature: str) -> float:
    other_features = [other for other in FEATURES if other != feature]
    return sum(
        (coalition_value(row, [*subset, feature]) - coalition_value(row, subset))
        / (len(FEATURES) * math.comb(len(other_features), size))
        for size in range(len(FEATURES))
        for subset in combinations(other_features, size)
    )


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    values = [None, -math.inf, 0.0, 0.5, 0.7, 1.0, 2.0, 8.0, 499.0, math.inf]
    return spark.createDataFrame(
        [[rng.choice(values) for _ in FEATURES] for _ in range(60)],
        ", ".join(f"{feature} double" for feature in FEATURES),
    )


@pytest.fixture(scope="module")
def models(spark):
    return scoring.load_ensembles(
        create_input_df(spark, "model_trees", TREES), FEATURES
    )


def test_empty_ensemble_predicts_uniform_probabilities(spark, rows):
    scores_df = scoring.batch_score(
        rows,
        scoring.load_ensembles(create_input_df(spark, "model_trees", []), FEATURES),
    )
    predictions_df = scores_df.select(
        "delay_prob", "is_delayed_predicted", "bracket_prob_3", "bracket_predicted"
    )
    assert set(predictions_df.collect()) == {(0.5, 0, 0.25, 0)}


def test_scoring_raises_on_features_missing_from_data_or_feature_list(
    spark, rows, models
):
    with pytest.raises(MissingColumnsError, match="a, distance"):
        scoring.batch_score(rows.drop("a", "distance"), models)
    with pytest.raises(MissingColumnsError, match="a, b, c"):
        scoring.load_ensembles(create_input_df(spark, "model_trees", TREES))


@pytest.mark.parametrize("table_bits", [0, 4, 8])
def test_shap_leaf_tables_are_cached_across_batches_within_memory_limit(
    rows, models, monkeypatch, table_bits
):
    calls = []
    original_shapley_weights = tree_math._shapley_weights
    flights = to_rows(rows)[:8]
    monkeypatch.setattr(
        tree_math,
        "_shapley_weights",
        lambda *args: calls.append(1) or original_shapley_weights(*args),
    )
    monkeypatch.setattr(tree_math, "_TABLE_BITS", table_bits)
    batch = [np.array(column(flights, feature), float) for feature in FEATURES]
    expected = np.array(
        [[exact_shapley_value(row, feature) for row in flights] for feature in FEATURES]
    )

    def count_weight_computations(num_batches: int) -> int:
        calls.clear()
        for shap_values in tree_math.compute_shap_values(
            models["binary"].trees, [batch] * num_batches
        ):
            assert shap_values == pytest.approx(expected)
        return len(calls)

    single_batch_count = count_weight_computations(1)
    assert 0 < single_batch_count == count_weight_computations(3)
    monkeypatch.setattr(tree_math, "_KEPT_TABLE_BYTES", 0)
    assert count_weight_computations(3) == 3 * single_batch_count


def build_random_tree(rng: random.Random, depth: int) -> tuple[tree_math.Node, ...]:
    """Build a random tree of exactly the given depth. Some branches may be shallower."""
    nodes = []

    def build_subtree(remaining_depth: int, force_full_depth: bool) -> int:
        node_index = len(nodes)
        nodes.append(tree_math.Node(*[None] * 5, rng.random(), 1.0))
        if remaining_depth and (force_full_depth or rng.random() < 0.8):
            yes_node = build_subtree(remaining_depth - 1, force_full_depth)
            no_node = build_subtree(remaining_depth - 1, False)
            split = rng.randrange(8), rng.choice([0.5, 2.0, math.inf])
            nodes[node_index] = tree_math.Node(
                *split, yes_node, no_node, rng.choice([yes_node, no_node]), None, 1.0
            )
        return node_index

    build_subtree(depth, True)
    return tuple(nodes)


@pytest.mark.parametrize("flights", [0, 1, 64, 999])
def test_forest_leaf_values_match_per_tree_evaluation_at_any_depth(flights):
    rng = random.Random(5)
    values = [math.nan, -math.inf, 0.5, 1.0, 2.0, math.inf]
    trees = [
        tree_math.Tree(1, 0, build_random_tree(rng, depth))
        for depth in [0, 10, *range(11), 8, 1]
    ]
    batch = list(np.random.default_rng(5).choice(values, (8, flights)))
    for tree, actual in zip(
        trees, tree_math.Forest(trees).leaf_values(batch), strict=True
    ):
        assert np.array_equal(actual, tree_math.leaf_values(tree.nodes, batch))


def test_split_condition_shared_across_trees_is_evaluated_once(monkeypatch):
    calls = []
    evaluate_split = tree_math._goes_yes
    rng = random.Random(6)
    monkeypatch.setattr(
        tree_math, "_goes_yes", lambda *args: calls.append(1) or evaluate_split(*args)
    )
    forest = tree_math.Forest(
        [
            tree_math.Tree(round_no, 0, build_random_tree(rng, 6))
            for round_no in range(100)
        ]
    )
    tree_math.margins(forest, 1, list(np.ones((8, 10))))
    assert len(calls) <= 8 * 3 * 2


def test_features_of_both_models_are_passed_to_udf_as_one_array_column(rows, models):
    plan = get_physical_plan(scoring.batch_score(rows, models))
    assert (
        plan.count("EvalPython") == 1
        and plan.count("tree_margins(array(") == plan.count("tree_margins(") > 0
    )
