"""Calibrate class-weighted scores to delay probabilities with isotonic regression, for many models at once.

The pool adjacent violators algorithm (PAVA) produces the same blocks regardless of merge order. Tasks therefore
pool within range partitions of the distinct scores, and the few remaining blocks are merged hierarchically.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import ratio
from tarmac.operators.relational import range_partition

# Pickle the pooling function by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICES_PER_MERGE = 16
_CELLS = 256


def fit_isotonic(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit an isotonic regression per model and return its steps: scores from ``low`` to ``high`` map to ``rate``."""
    blocks = (
        scores.groupBy(*keys, F.col("delay_prob").alias("low"))
        .agg(F.count("*").alias("scores"), F.sum("is_delayed").alias("delayed"))
        .withColumn("high", F.col("low"))
    )
    partitioned = range_partition(blocks, keys, ["low"])
    pooled = partitioned
    n_partitions = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while n_partitions > 1:
        pooled = pooled.groupBy(*keys, "slice").applyInPandas(
            _pool_adjacent_violators, partitioned.schema
        )
        pooled = pooled.withColumn(
            "slice", F.expr(f"CAST(slice DIV {_SLICES_PER_MERGE} AS int)")
        )
        n_partitions /= _SLICES_PER_MERGE
    pooled = pooled.groupBy(*keys).applyInPandas(
        _pool_adjacent_violators, partitioned.schema
    )
    return pooled.select(
        *keys, "low", "high", "scores", ratio("delayed", "scores").alias("rate")
    )


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Repeatedly merge adjacent blocks with non-increasing delay rates until the rates are strictly increasing."""
    blocks = blocks.sort_values("low")
    cum_count, cum_delayed = (
        np.append(0, blocks[name].cumsum()) for name in ("scores", "delayed")
    )
    edges = np.arange(len(blocks) + 1)
    while len(
        violations := np.flatnonzero(
            np.diff(np.diff(cum_delayed[edges]) / np.diff(cum_count[edges])) <= 0
        )
    ):
        edges = np.delete(edges, violations + 1)
    high = blocks["high"].to_numpy()[edges[1:] - 1]
    return blocks.iloc[edges[:-1]].assign(
        high=high, scores=np.diff(cum_count[edges]), delayed=np.diff(cum_delayed[edges])
    )


def apply_isotonic(
    scores: DataFrame, steps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_prob``: constant within a step, linear between steps, and null for a model with no steps.

    Each step is exploded into the probability bins it covers, which turns the range join into an
    equi-join with only a few candidate steps per score.
    """
    window = Window.partitionBy(*keys).orderBy("low")
    segments = steps.select(
        *[F.col(key).alias(f"_{key}") for key in keys],
        F.when(F.row_number().over(window) == 1, 0.0)
        .otherwise(F.col("low"))
        .alias("_from"),
        F.col("high").alias("_high"),
        F.col("rate").alias("_rate"),
        F.lead("low").over(window).alias("_until"),
        F.lead("rate").over(window).alias("_next_rate"),
    )
    raw_prob, high, next_low, rate = map(
        F.col, ("delay_prob", "_high", "_until", "_rate")
    )
    covered_bins = F.sequence(
        _cell(F.col("_from")), _cell(F.coalesce(next_low, F.lit(1.0)))
    )
    join_conditions = [
        *[F.col(key) == F.col(f"_{key}") for key in keys],
        _cell(raw_prob) == F.col("_cell"),
        (raw_prob >= F.col("_from")) & (next_low.isNull() | (raw_prob < next_low)),
    ]
    rate_delta = (F.col("_next_rate") - rate) * ratio(raw_prob - high, next_low - high)
    calibrated = F.when(
        (raw_prob > high) & next_low.isNotNull(), rate + rate_delta
    ).otherwise(rate)
    joined = scores.join(
        segments.withColumn("_cell", F.explode(covered_bins)), join_conditions, "left"
    )
    return joined.select(*scores.columns, calibrated.alias("calibrated_prob"))


def _cell(probability: Column) -> Column:
    return F.floor(probability * _CELLS)
