"""Vectorised 64-bit hashing of words and other byte spans. Hashes are deterministic across tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tarmac.llm.kernels.arrays import (
    lengths_to_bounds,
    get_binary_buffers,
    concat_ranges,
    find_true_runs,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LINE_FEED = 0x0A


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the big-endian uint64 at each byte offset, with the data zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks. Spans must be non-empty."""
    uint64_view = sliding_uint64_view(data)

    def read_chunks(offsets: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] >> (
            8 * np.maximum(offsets + 8 - span_ends, 0)
        ).astype(np.uint64)

    lengths = ends - starts
    hashes = mix64(read_chunks(starts, ends) + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_idx = concat_ranges(np.ones(len(long_spans), np.int64), n_extra_chunks)
    chunks = read_chunks(
        np.repeat(starts[long_spans], n_extra_chunks) + 8 * chunk_idx,
        np.repeat(ends[long_spans], n_extra_chunks),
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks - chunk_idx.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_bounds(n_extra_chunks)[:-1],
    )
    return hashes


class Words(NamedTuple):
    """A text column split into words on ASCII whitespace.

    In ``data`` each text is followed by a line feed. ``text_bounds`` holds each text's byte offsets, and
    ``bounds`` holds its word offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_bounds = get_binary_buffers(texts)
        data = np.insert(data, text_bounds[1:], LINE_FEED)
        text_bounds = text_bounds + np.arange(len(text_bounds))
        starts, ends = find_true_runs(~is_white_space(data))
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
