"""Assign source blocks to shards as a uniform global shuffle would, without materialising the shuffle."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tarmac.llm.kernels.arrays import concat_ranges

BLOCK_SCHEMA = "shard long, source_no int, block long"

# numpy's hypergeometric sampler requires a population of less than one billion.
MAX_BLOCKS = 10**9 - 1


def shard_quotas(
    quotas: Sequence[int], shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard id in ``shard_range`` with the per-source block counts of all earlier shards and of that shard.

    Each tree node bisects its shard range and samples the left half's blocks without replacement. Its RNG
    is seeded by its position in the tree, so tasks that compute different shards get consistent results.
    """
    total_blocks = sum(quotas)

    def split_range(start: int, stop: int, offsets: np.ndarray, counts: np.ndarray):
        if stop <= shard_range.start or start >= shard_range.stop:
            return
        if stop - start == 1:
            yield start, offsets, counts
            return
        middle = (start + stop) // 2
        rng = np.random.default_rng([seed, start, stop])
        left_counts = rng.multivariate_hypergeometric(
            counts, total_blocks * middle // shards - total_blocks * start // shards
        )
        yield from split_range(start, middle, offsets, left_counts)
        yield from split_range(
            middle, stop, offsets + left_counts, counts - left_counts
        )

    return split_range(
        0, shards, np.zeros(len(quotas), np.int64), np.array(quotas, np.int64)
    )


def deal_blocks(
    batches: Iterable[pa.RecordBatch], quotas: Sequence[int], shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``BLOCK_SCHEMA`` rows for batches of consecutive shard ids.

    Each source's blocks are assigned in the order of an affine permutation.
    """
    rng = np.random.default_rng(seed)
    moduli = np.maximum(np.array(quotas, np.int64), 1)
    shifts = rng.integers(moduli)
    strides = np.array(
        [_random_coprime(int(modulus), rng) for modulus in moduli], np.int64
    )
    for batch in batches:
        shard_ids = batch.column(0).to_numpy()
        for shard, offsets, counts in shard_quotas(
            quotas, shards, range(shard_ids[0], shard_ids[-1] + 1), seed
        ):
            source = np.repeat(np.arange(len(quotas), dtype=np.int32), counts)
            block = (
                concat_ranges(offsets, counts) * strides[source] + shifts[source]
            ) % moduli[source]
            yield pa.record_batch(
                {
                    "shard": np.full(len(block), shard),
                    "source_no": source,
                    "block": block,
                }
            )


def _random_coprime(modulus: int, rng: np.random.Generator) -> int:
    stride = int(rng.integers(modulus)) + 1
    while math.gcd(stride, modulus) > 1:
        stride += 1
    return stride
