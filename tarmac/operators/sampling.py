"""Deterministic samples and splits with exact sizes.

Each ``row_id`` is hashed to a pseudo-random 64-bit key, so results do not depend on row order, file
layout or task retries. Taking the first k rows in key order would require a global sort. Instead, a few
histogram passes (radix select) find the k-th smallest key, which is then used as a threshold.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import indicator
from tarmac.operators.relational import collect_bounded, running_totals
from tarmac.storage import checkpoint

SEED = 42
SAMPLE_SIZE = 50_000
TEST_SHARE = 0.2

# Each pass resolves ten more bits of a cut point, until the candidate keys are few enough to collect.
_BITS_PER_PASS = 10
_MAX_COLLECTED_KEYS = 4096
_MAX_CUT_POINTS = 64


class _CutPoint(NamedTuple):
    """A threshold key, narrowed down to the ``rank``-th of the ``size`` keys with the bit prefix ``cell``."""

    stratum: object
    cell: int
    rank: int
    size: int


def sample_exact(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer."""
    population = df.withColumn("_stratum", F.lit(0))
    bucket = _bucket_index(
        population, F.col("_stratum"), _sampling_key("sample", seed), lambda size: [n]
    )
    return population.filter(bucket < 1).drop("_stratum")


def add_draw_number(sample: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``draw_no``, such that the first m draws equal the sample of size m."""
    keyed_df = checkpoint(sample).withColumns(
        {"_key": _sampling_key("sample", seed), "_draws": F.lit(1)}
    )
    numbered_df = running_totals(keyed_df, [], ["_key"], ["_draws"])
    return numbered_df.select(
        *sample.columns, (F.col("_draws_before") + 1).cast("int").alias("draw_no")
    )


def stratified_split(
    df: DataFrame,
    label_col: str = "is_delayed",
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, assigning exactly ceil(n * test_share) of each label's n rows to 'test', the rest to 'train'."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie from 0 to 1, not {test_share}")
    fraction = Fraction(str(test_share))
    bucket = _bucket_index(
        df,
        F.col(label_col),
        _sampling_key("split", seed),
        lambda size: [math.ceil(size * fraction)],
    )
    return df.withColumn("split", F.when(bucket == 0, "test").otherwise("train"))


def stratified_folds(
    df: DataFrame, num_folds: int, label_col: str = "is_delayed", seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold``. Within each label, fold sizes differ by at most one."""

    def fold_boundaries(size: int) -> list[int]:
        return [size * fold // num_folds for fold in range(1, num_folds)]

    return df.withColumn(
        "fold",
        _bucket_index(
            df, F.col(label_col), _sampling_key("fold", seed), fold_boundaries
        ),
    )


def _sampling_key(namespace: str, seed: int) -> Column:
    """Hash ``row_id`` independently per namespace. XXH64 is bijective on 64-bit integers, so IDs never collide."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), F.col("row_id").cast("bigint"))


def _bucket_index(
    df: DataFrame,
    stratum: Column,
    key: Column,
    get_boundaries: Callable[[int], Sequence[int]],
) -> Column:
    """Return each row's 0-based bucket, splitting its stratum after ``get_boundaries(size)`` rows in key order."""
    keyed_df = df.select(stratum.alias("stratum"), key.alias("key"))
    shift = 64 - _BITS_PER_PASS
    cut_points, past_cut_conditions = [], []
    for stratum_value, histogram in _count_by_key_prefix(keyed_df, shift).items():
        size = sum(count for _, count in histogram)
        for boundary in get_boundaries(size):
            if boundary <= 0:
                past_cut_conditions.append(stratum.eqNullSafe(stratum_value))
            elif boundary < size:
                cut_points.append(_locate_cut_point(stratum_value, histogram, boundary))

    while cut_points and shift > 0:
        prefix = F.shiftright("key", shift)
        prefix_filters = [
            F.col("stratum").eqNullSafe(cut.stratum) & (prefix == cut.cell)
            for cut in cut_points
        ]
        can_collect_keys = all(cut.size <= _MAX_COLLECTED_KEYS for cut in cut_points)
        shift = 0 if can_collect_keys else max(shift - _BITS_PER_PASS, 0)
        histograms = _count_by_key_prefix(
            keyed_df.filter(reduce(or_, prefix_filters)), shift, parent=prefix
        )
        cut_points = [
            _locate_cut_point(cut.stratum, histograms[cut.stratum, cut.cell], cut.rank)
            for cut in cut_points
        ]

    past_cut_conditions += [
        stratum.eqNullSafe(cut.stratum) & (key > cut.cell) for cut in cut_points
    ]
    return sum((indicator(condition) for condition in past_cut_conditions), F.lit(0))


def _count_by_key_prefix(
    keyed_df: DataFrame, shift: int, parent: Column | None = None
) -> dict:
    """Return sorted ``(prefix, count)`` pairs per stratum, or per stratum and ``parent`` prefix if given."""
    group_cols = ["stratum"] if parent is None else ["stratum", parent]
    counts = keyed_df.groupBy(*group_cols, F.shiftright("key", shift)).count()
    histograms = defaultdict(list)
    for *group, prefix, count in collect_bounded(
        counts, _MAX_CUT_POINTS * _MAX_COLLECTED_KEYS, "key ranges"
    ):
        histograms[group[0] if parent is None else tuple(group)].append((prefix, count))
    return {group: sorted(pairs) for group, pairs in histograms.items()}


def _locate_cut_point(
    stratum: object, histogram: Sequence[tuple[int, int]], rank: int
) -> _CutPoint:
    for prefix, size in histogram:
        if rank <= size:
            return _CutPoint(stratum, prefix, rank, size)
        rank -= size
    raise RuntimeError("the table changed while it was being sampled")
