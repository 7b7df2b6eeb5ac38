"""Train gradient-boosted trees and save them with the artifacts needed to score new flights.

Fitted models are converted to a tree table with the same schema as the ``model_trees`` input, so models
trained here and externally share the same scorer and explainer.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarmac.functions.delays import BRACKETS
from tarmac.ml.boosting import BinnedRows
from tarmac.ml.histograms import Target
from tarmac.ml.inputs import INPUTS, class_weights, with_class_weights
from tarmac.ml.scoring import (
    MAX_TREES,
    MODEL_CLASSES,
    Ensembles,
    MissingModelError,
    load_ensembles,
)
from tarmac.ml.tree_math import ONE_AGAINST_REST
from tarmac.operators.features import FeatureLookups, derive_features
from tarmac.operators.relational import collect_bounded
from tarmac.schemas import MODEL_TREES, ddl, require_columns
from tarmac.session import run_concurrently
from tarmac.storage import Folder, checkpoint, working_folder

# Spark ML rejects NaN and infinity, so values are clamped and missing values are set to the lower bound.
_FEATURE_LIMIT = 1e30
_MISSING_SENTINEL = -_FEATURE_LIMIT

# Limit concurrency because each fit caches its own binned copy of the training data.
_MAX_CONCURRENT_FITS = 4

_HASH_BUCKETS = 10_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters that, with the training data, determine the model regardless of cluster size.

    A hash-based split holds out ``convergence_share`` of the training rows for validation. Boosting stops early when
    a round's relative improvement in validation loss is below ``tolerance``. A share of 0 disables early stopping.

    Spark ML fits datasets of up to ``binned_above`` rows. It samples per partition, so partitioning affects the model.
    The data is split into sqrt(rows / ``partition_scale``) partitions, so partition count and size grow at the same
    rate. Larger datasets are fitted as ``BinnedRows``, using the same algorithm but different random samples.
    """

    rounds: int = 300
    max_depth: int = 6
    learning_rate: float = 0.1
    row_sampling: float = 0.8
    column_sampling: float = 0.8
    min_leaf_rows: int = 1
    seed: int = 42
    convergence_share: float = 0.15
    tolerance: float = 1e-4
    partition_scale: int = 2_000
    binned_above: int = 250_000


@dataclass(frozen=True)
class SavedModel:
    """Trained models stored in one folder, with their input order, settings and feature lookups."""

    ensembles: Ensembles
    lookups: FeatureLookups
    settings: BoostingSettings

    @classmethod
    def load(cls, folder: Folder) -> SavedModel:
        if not (folder / "model.json").exists():
            raise MissingModelError(f"{folder.path} holds no saved model")
        manifest = (folder / "model.json").read_json()
        lookups = FeatureLookups.load(folder / "lookups")
        if manifest["lookups"] != lookups.version:
            raise ValueError(
                f"the lookups in {folder.path} are not those that its model was trained with"
            )
        ensembles = load_ensembles(
            (folder / "trees").read(ddl(MODEL_TREES)),
            manifest["inputs"],
            manifest["link"],
        )
        trained_ensembles = Ensembles(
            {
                name: ensembles[name]
                for name in manifest["rounds_used"]
                if ensembles[name].trees
            }
        )
        return cls(trained_ensembles, lookups, BoostingSettings(**manifest["settings"]))


def fit_features(flights: DataFrame, calendar: DataFrame, folder: Folder) -> DataFrame:
    """Derive features for flights with a ``split`` column, fitting delay rates on the 'train' split only.

    The lookups are saved in ``folder``, where ``train`` saves the corresponding model.
    """
    lookups = FeatureLookups.fit(
        flights,
        folder / "lookups",
        labelled=F.col("split") == "train",
        same_flights=True,
    )
    return derive_features(flights, lookups, lookups.own_holidays(calendar))


def train(
    rows: DataFrame,
    model_names: Sequence[str],
    folder: Folder,
    settings: BoostingSettings = BoostingSettings(),
    inputs: Sequence[str] = INPUTS,
) -> SavedModel:
    """Fit the named models, save them alongside the lookups in ``folder`` and return the reloaded models."""
    return train_variants(rows, model_names, {folder: inputs}, settings)[0]


def train_variants(
    rows: DataFrame,
    model_names: Sequence[str],
    variants: Mapping[Folder, Sequence[str]],
    settings: BoostingSettings,
) -> list[SavedModel]:
    """Train and save one variant per folder, each with its own inputs. Binned fits share passes over the data."""
    all_inputs = list(
        dict.fromkeys(name for inputs in variants.values() for name in inputs)
    )
    shared_training_set = TrainingSet.of(rows, all_inputs, settings)

    def fit_variant(inputs: Sequence[str]) -> DataFrame:
        training_set = (
            shared_training_set
            if list(inputs) == all_inputs
            else TrainingSet.of(rows, inputs, settings)
        )
        return training_set.fit(model_names, settings)

    if isinstance(shared_training_set.vectors, BinnedRows):
        tree_tables = shared_training_set._fit_shapes(
            model_names,
            settings,
            [(settings.max_depth, inputs) for inputs in variants.values()],
        )
    else:
        tree_tables = run_concurrently(
            rows.sparkSession, fit_variant, variants.values()
        )
    return [
        _save(trees, model_names, folder, settings, variants[folder])
        for folder, trees in zip(variants, tree_tables)
    ]


def _save(
    trees: DataFrame,
    model_names: Sequence[str],
    folder: Folder,
    settings: BoostingSettings,
    inputs: Sequence[str],
) -> SavedModel:
    (folder / "trees").write(trees)
    ensembles = load_ensembles(trees, inputs)
    manifest = {
        "rounds_used": {name: ensembles[name].rounds for name in model_names},
        "link": ONE_AGAINST_REST,
        "inputs": list(inputs),
        "settings": asdict(settings),
        "lookups": FeatureLookups.load(folder / "lookups").version,
    }
    (folder / "model.json").write_json(manifest)
    return SavedModel.load(folder)


@dataclass(frozen=True)
class TrainingSet:
    """Weighted feature vectors, prepared once and reused across fits. Large datasets are binned."""

    vectors: DataFrame | BinnedRows
    inputs: Sequence[str]
    bracket_sizes: dict[int, int]
    can_converge: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        inputs: Sequence[str] = INPUTS,
        settings: BoostingSettings = BoostingSettings(),
    ) -> TrainingSet:
        """Build an evenly partitioned training set, checkpointed in a fixed order so task retries sample the same rows."""
        require_columns(
            rows,
            ["row_id", *inputs, "delay_bracket", "delay_minutes"],
            "the training data",
        )
        hash_bucket = F.pmod(
            F.xxhash64(F.lit("convergence"), F.lit(settings.seed), "row_id"),
            _HASH_BUCKETS,
        )
        rows = rows.withColumn(
            "set_aside", hash_bucket < _HASH_BUCKETS * settings.convergence_share
        )
        counts = rows.where(F.col("delay_bracket").isin(*BRACKETS)).groupBy(
            "delay_bracket"
        )
        counts = counts.agg(F.count("*"), F.count_if("set_aside")).collect()
        bracket_sizes = {bracket: size for bracket, size, _ in sorted(counts)}
        num_partitions = max(
            math.ceil(
                math.sqrt(sum(bracket_sizes.values()) / settings.partition_scale)
            ),
            1,
        )
        use_early_stopping = (
            0
            < sum(validation_count for *_, validation_count in counts)
            < sum(bracket_sizes.values())
        )

        if (row_count := sum(bracket_sizes.values())) > settings.binned_above:
            rows = rows.withColumn(
                "set_aside", F.col("set_aside") & F.lit(use_early_stopping)
            )
            return cls(
                BinnedRows.of(rows, inputs, row_count, settings.seed),
                inputs,
                bracket_sizes,
                use_early_stopping,
            )

        clamp_template = f"least(greatest(nanvl(coalesce(double(`{{0}}`), {_MISSING_SENTINEL}), {_MISSING_SENTINEL}), {_MISSING_SENTINEL}), {_FEATURE_LIMIT})"
        passthrough_cols = [
            "delay_bracket",
            "delay_minutes",
            "binary_weight",
            "bracket_weight",
            "set_aside",
        ]
        repartitioned = (
            with_class_weights(rows, bracket_sizes)
            .repartition(num_partitions, "row_id")
            .sortWithinPartitions("row_id")
            .selectExpr(
                *[f"{clamp_template.format(name)} AS `{name}`" for name in inputs],
                *passthrough_cols,
            )
        )
        assembled = VectorAssembler(
            inputCols=list(inputs), outputCol="features"
        ).transform(repartitioned)
        return cls(
            checkpoint(assembled.select("features", *passthrough_cols)),
            inputs,
            bracket_sizes,
            use_early_stopping,
        )

    def fit(self, model_names: Sequence[str], settings: BoostingSettings) -> DataFrame:
        """Fit the named models concurrently and return their tree table.

        'binary' predicts ``is_delayed`` and 'bracket' predicts ``delay_bracket``, both with balanced class weights.
        'minutes' predicts ``delay_minutes``. Spark's ``GBTClassifier`` supports only binary labels, so 'bracket'
        is trained one-vs-rest.
        """
        return self.fit_depths(model_names, settings, [settings.max_depth])[0]

    def fit_depths(
        self,
        model_names: Sequence[str],
        settings: BoostingSettings,
        depths: Sequence[int],
    ) -> list[DataFrame]:
        """Fit the models and return one tree table per depth. Binned fits share passes over the data."""
        return self._fit_shapes(
            model_names, settings, [(depth, self.inputs) for depth in depths]
        )

    def _fit_shapes(
        self,
        model_names: Sequence[str],
        settings: BoostingSettings,
        configs: Sequence[tuple[int, Sequence[str]]],
    ) -> list[DataFrame]:
        """Fit one tree table per (depth, inputs) configuration. Only binned data supports feature subsets."""
        is_binned = isinstance(self.vectors, BinnedRows)
        spark = (self.vectors.packed if is_binned else self.vectors).sparkSession
        margin_keys = [
            (model_name, class_no)
            for model_name in model_names
            for class_no in range(MODEL_CLASSES[model_name])
        ]
        constant_trees = {key: self._constant(*key) for key in margin_keys}
        keys_to_fit = [key for key in margin_keys if not constant_trees[key]]

        def fit_with_spark_ml(depth: int) -> list:
            depth_settings = replace(settings, max_depth=depth)
            return run_concurrently(
                spark,
                lambda key: self._fit_margin(*key, depth_settings),
                keys_to_fit,
                _MAX_CONCURRENT_FITS,
            )

        if is_binned and keys_to_fit:
            targets = [
                self._target(*key, *config) for config in configs for key in keys_to_fit
            ]
            fitted_trees = iter(self.vectors.boost(targets, settings))
        else:
            fitted_trees = (
                rounds for depth, _ in configs for rounds in fit_with_spark_ml(depth)
            )
        return [
            _build_tree_table(
                spark,
                margin_keys,
                [constant_trees[key] or next(fitted_trees) for key in margin_keys],
            )
            for _ in configs
        ]

    def _constant(self, model_name: str, class_no: int) -> list[list[dict]] | None:
        """Return a one-round constant model for empty data or a single-class target, otherwise None."""
        observed_brackets = set(self.bracket_sizes)
        positive_brackets = _positive_brackets(model_name, class_no)
        if not observed_brackets:
            return [[_leaf_row(0.0, 1.0)]]
        if model_name != "minutes" and (
            observed_brackets <= positive_brackets
            or not observed_brackets & positive_brackets
        ):
            # Laplace-smoothed log-odds of the only observed class.
            log_odds = math.log(1 + sum(self.bracket_sizes.values()))
            return [
                [
                    _leaf_row(
                        (
                            log_odds
                            if observed_brackets <= positive_brackets
                            else -log_odds
                        ),
                        1.0,
                    )
                ]
            ]
        return None

    def _target(
        self, model_name: str, class_no: int, depth: int, inputs: Sequence[str]
    ) -> Target:
        feature_indices = [self.inputs.index(name) for name in inputs]
        if model_name == "minutes":
            return Target(depth, inputs=feature_indices)
        positive_brackets = _positive_brackets(model_name, class_no)
        weights = class_weights(self.bracket_sizes)[f"{model_name}_weight"]
        signs = [1.0 if bracket in positive_brackets else -1.0 for bracket in BRACKETS]
        return Target(
            depth,
            signs,
            [weights.get(bracket, 0.0) for bracket in BRACKETS],
            feature_indices,
        )

    def _fit_margin(
        self, model_name: str, class_no: int, settings: BoostingSettings
    ) -> list[list[dict]]:
        """Fit one output margin with Spark ML and return a node list per boosting round."""
        parameters = {
            "maxIter": settings.rounds,
            "maxDepth": settings.max_depth,
            "stepSize": settings.learning_rate,
            "subsamplingRate": settings.row_sampling,
            "featureSubsetStrategy": str(float(settings.column_sampling)),
            "minInstancesPerNode": settings.min_leaf_rows,
            "seed": settings.seed,
        }
        if self.can_converge:
            parameters |= {
                "validationIndicatorCol": "set_aside",
                "validationTol": settings.tolerance,
            }
        if model_name == "minutes":
            labelled = self.vectors.withColumn(
                "label", F.least("delay_minutes", F.lit(_FEATURE_LIMIT))
            )
            return self._node_lists(GBTRegressor(**parameters).fit(labelled), scale=1.0)

        positive_brackets = _positive_brackets(model_name, class_no)
        labelled = self.vectors.withColumn(
            "label", F.col("delay_bracket").isin(positive_brackets).cast("double")
        )
        classifier = GBTClassifier(weightCol=f"{model_name}_weight", **parameters).fit(
            labelled
        )
        # Spark's margin is half the log-odds.
        return self._node_lists(classifier, scale=2.0)

    def _node_lists(self, fitted_model, scale: float) -> list[list[dict]]:
        """Save the model and read back its nodes, since no other public API exposes their training weights."""
        with working_folder(self.vectors.sparkSession) as temp_folder:
            fitted_model.save((temp_folder / "model").path)
            nodes_by_tree = (
                (temp_folder / "model/data")
                .read()
                .groupBy("treeID")
                .agg(F.collect_list("nodeData").alias("nodes"))
            )
            trees = sorted(
                collect_bounded(nodes_by_tree, MAX_TREES, "trees"),
                key=lambda tree: tree.treeID,
            )
        return [
            [
                _node_to_row(node, self.inputs, scale * weight)
                for node in sorted(tree.nodes, key=lambda node: node.id)
            ]
            for tree, weight in zip(trees, fitted_model.treeWeights, strict=True)
        ]


def _positive_brackets(model_name: str, class_no: int) -> set[int]:
    return {class_no} if model_name == "bracket" else set(BRACKETS[1:])


def _build_tree_table(
    spark: SparkSession,
    margin_keys: Sequence[tuple[str, int]],
    fitted_trees: Sequence[list],
) -> DataFrame:
    trees = [
        {
            "model_name": model_name,
            "round_no": round_no,
            "class_no": class_no,
            "nodes": nodes,
        }
        for (model_name, class_no), rounds in zip(margin_keys, fitted_trees)
        for round_no, nodes in enumerate(rounds, start=1)
    ]
    trees_with_ids = [
        {"tree_id": tree_id, **tree} for tree_id, tree in enumerate(trees, start=1)
    ]
    schema = to_arrow_schema(StructType.fromDDL(ddl(MODEL_TREES)))
    return spark.createDataFrame(pa.Table.from_pylist(trees_with_ids, schema)).coalesce(
        1
    )


def _node_to_row(node: Row, inputs: Sequence[str], scale: float) -> dict:
    cover = node.impurityStats[0]
    if node.leftChild < 0:
        # Subsampling a very small training set can leave a tree with zero total weight.
        return _leaf_row(scale * node.prediction, cover or 1.0)
    return {
        "feature": inputs[node.split.featureIndex],
        # Spark branches left on value <= threshold, whereas saved trees take yes_node on value < threshold.
        "threshold": math.nextafter(node.split.leftCategoriesOrThreshold[0], math.inf),
        "yes_node": node.leftChild,
        "no_node": node.rightChild,
        "missing_node": node.leftChild,
        "cover": cover,
    }


def _leaf_row(value: float, cover: float) -> dict:
    return {"leaf_value": value, "cover": cover}
