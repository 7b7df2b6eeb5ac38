"""Score flights with saved gradient-boosted tree models.

A full model has on the order of 100,000 nodes, far too many for Spark code generation. It is therefore
applied by an Arrow UDF in a map-only stage, and only the input columns are serialized to Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.delays import BRACKETS
from tarmac.functions.numeric import (
    arg_max,
    indicator,
    map_labels,
    ratio,
    round_half_even,
)
from tarmac.ml import tree_math
from tarmac.ml.inputs import INPUTS, LABELS
from tarmac.operators.relational import collect_bounded
from tarmac.schemas import MissingColumnsError, require_columns

# Maximum number of trees sent to tasks. Model size depends on hyperparameters, not on data volume.
MAX_TREES = 20_000

# Number of output margins for each model type.
MODEL_CLASSES = {"binary": 1, "bracket": len(BRACKETS), "minutes": 1}

BRACKET_PROBS = tuple(f"bracket_prob_{bracket}" for bracket in BRACKETS)

# Dashboard labels for the four delay brackets.
BRACKET_LABELS = (
    "On Time",
    "Short Delay (15-45 min)",
    "Medium Delay (45-120 min)",
    "Long Delay (120+ min)",
)


@dataclass(frozen=True)
class Ensemble:
    """A model's trees, ordered by boosting round, and the input columns they reference by index."""

    inputs: tuple[str, ...]
    classes: int
    trees: tuple[tree_math.Tree, ...]
    link: str = tree_math.SOFTMAX

    @property
    def rounds(self) -> int:
        return len({tree.round_no for tree in self.trees})

    def input_columns(self, rows: DataFrame) -> list[Column]:
        require_columns(rows, self.inputs, "the data to score")
        return [F.expr(f"CAST(`{name}` AS double)") for name in self.inputs]

    def input_array(self, rows: DataFrame) -> Column:
        """Pack the inputs into one array column, which transfers to Python much faster than separate columns."""
        return F.array(*self.input_columns(rows))

    def margins(self, rows: DataFrame) -> Column:
        """Return an array column with the raw margin for each class."""
        forest = tree_math.Forest(self.trees)
        num_classes = self.classes
        num_features = len(self.inputs)

        @F.arrow_udf("array<double>")
        def tree_margins(inputs: pa.Array) -> pa.Array:
            batch = tree_math.from_arrow_lists(inputs, num_features)
            return tree_math.to_arrow_lists(
                tree_math.margins(forest, num_classes, batch)
            )

        return tree_margins(self.input_array(rows))


class MissingModelError(LookupError):
    """Raised when a job requires a model that has not been saved."""


class Ensembles(dict[str, Ensemble]):
    """Ensembles keyed by model name."""

    def __missing__(self, name: str) -> Ensemble:
        raise MissingModelError(
            f"the model '{name}' is missing; there is only: {', '.join(self) or 'nothing'}"
        )


def load_ensembles(
    model_trees: DataFrame,
    inputs: Sequence[str] = INPUTS,
    link: str = tree_math.SOFTMAX,
) -> Ensembles:
    """Load one ensemble per model type, raising on unknown features. A model with no trees has zero margins."""
    rows = collect_bounded(
        model_trees.filter(F.col("model_name").isin(*MODEL_CLASSES)), MAX_TREES, "trees"
    )
    feature_indices = {name: index for index, name in enumerate(inputs)} | {None: None}
    unknown_features = {
        node.feature for row in rows for node in row.nodes
    } - feature_indices.keys()
    if unknown_features:
        raise MissingColumnsError("the list of model inputs", sorted(unknown_features))

    trees = {name: [] for name in MODEL_CLASSES}
    for row in sorted(rows, key=lambda row: (row.round_no, row.tree_id)):
        num_classes = MODEL_CLASSES[row.model_name]
        class_no = row.class_no if num_classes > 1 else 0
        if class_no in range(num_classes):
            nodes = tuple(
                tree_math.Node(feature_indices[feature], *rest)
                for feature, *rest in row.nodes
            )
            trees[row.model_name].append(tree_math.Tree(row.round_no, class_no, nodes))
    return Ensembles(
        {
            name: Ensemble(tuple(inputs), MODEL_CLASSES[name], tuple(trees[name]), link)
            for name in trees
        }
    )


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def score_delay(rows: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``margin``, ``delay_prob`` and ``is_delayed_predicted``."""
    margin = F.col("margin")
    return rows.withColumn("margin", model.margins(rows)[0]).withColumns(
        {
            "delay_prob": probability(margin),
            "is_delayed_predicted": indicator(margin > 0),
        }
    )


def score_bracket(rows: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``bracket_prob_0`` to ``bracket_prob_3`` using the model's link function, and ``bracket_predicted``."""
    margins = F.col("_margins")
    if model.link == tree_math.ONE_AGAINST_REST:
        unnormalized_probs = [probability(margins[bracket]) for bracket in BRACKETS]
    else:
        unnormalized_probs = [
            F.exp(margins[bracket] - F.array_max(margins)) for bracket in BRACKETS
        ]
    total = sum(unnormalized_probs)
    return (
        rows.withColumn("_margins", model.margins(rows))
        .withColumns(
            {
                name: prob / total
                for name, prob in zip(BRACKET_PROBS, unnormalized_probs)
            }
        )
        .withColumn("bracket_predicted", arg_max(margins))
        .drop("_margins")
    )


def score_minutes(rows: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``predicted_minutes``, clamped to a minimum of zero."""
    return rows.withColumn(
        "predicted_minutes", F.greatest(model.margins(rows)[0], F.lit(0.0))
    )


def batch_score(rows: DataFrame, models: Mapping[str, Ensemble]) -> DataFrame:
    """Score with the delay and bracket models in a single round trip to Python."""
    return score_bracket(score_delay(rows, models["binary"]), models["bracket"])


def model_predictions(
    enriched_flights: DataFrame, models: Mapping[str, Ensemble]
) -> DataFrame:
    """Return predicted and actual outcomes, rounded and labelled for the dashboard."""
    labels = dict(enumerate(BRACKET_LABELS))

    def round_column(name: str, decimals: int) -> Column:
        return round_half_even(F.col(name), decimals).alias(name)

    return batch_score(enriched_flights, models).select(
        *(
            "row_id",
            "fl_date",
            "airline",
            "origin",
            "dest",
            "dep_hour",
            "month",
            "year",
            "is_holiday",
        ),
        round_column("dep_delay", 2),
        "is_delayed",
        round_column("delay_minutes", 2),
        "is_delayed_predicted",
        round_column("delay_prob", 4),
        "bracket_predicted",
        map_labels(F.col("bracket_predicted"), labels).alias("bracket_label"),
        F.col("delay_bracket").alias("bracket_actual"),
        map_labels(F.col("delay_bracket"), labels).alias("bracket_actual_label"),
        *("temperature", "precipitation", "windspeed", "is_severe_weather"),
    )


def loss_by_round(
    rows: DataFrame,
    models: Mapping[str, Ensemble],
    model_names: Sequence[str] = ("binary", "bracket"),
) -> DataFrame:
    """Compute each classifier's mean log loss per boosting round. Tasks emit partial sums, not per-flight rows."""
    model_specs = {
        name: (
            tree_math.Forest(models[name].trees),
            models[name].classes,
            models[name].link,
        )
        for name in model_names
    }
    schema = "model_name string, round_no bigint, flights bigint, loss double"
    num_features = len(models[model_names[0]].inputs)

    def partial_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = tree_math.from_arrow_lists(batch["inputs"], num_features)
            is_delayed, bracket = tree_math.from_arrow(batch.columns[1:])
            batch_sums = [
                {
                    "model_name": name,
                    "round_no": round_no,
                    "flights": batch.num_rows,
                    "loss": loss,
                }
                for name, labels in (("binary", is_delayed), ("bracket", bracket))
                if name in model_specs
                for round_no, loss in tree_math.staged_losses(
                    *model_specs[name], inputs, labels
                ).items()
            ]
            if batch_sums:
                yield pa.RecordBatch.from_pylist(batch_sums)

    partial_sums = rows.select(
        models[model_names[0]].input_array(rows).alias("inputs"), *LABELS
    ).mapInArrow(partial_losses, schema)
    # Add zero-count rows so every boosting round appears even when the input is empty.
    for name, (forest, *_) in model_specs.items():
        rounds = F.explode(F.lit(sorted(set(forest.round_nos))).cast("array<bigint>"))
        partial_sums = partial_sums.union(
            rows.sparkSession.range(1, numPartitions=1).select(
                F.lit(name), rounds, F.lit(0), F.lit(0.0)
            )
        )
    return partial_sums.groupBy(
        "model_name", F.col("round_no").cast("int").alias("round_no")
    ).agg(
        F.sum("flights").alias("flights"),
        ratio(F.sum("loss"), F.sum("flights")).alias("log_loss"),
    )
