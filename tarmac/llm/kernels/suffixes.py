"""Partition text suffixes into buckets and radix sort each bucket to a fixed depth.

A *window* is the first ``depth`` bytes of a suffix. Its *anchor* is its minimizer: the smallest hash among its
substrings of a fixed, shorter length. Equal windows always share an anchor, and adjacent windows usually do.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tarmac.llm.kernels.arrays import (
    to_binary_column,
    lengths_to_bounds,
    get_binary_buffers,
    is_run_start,
    concat_ranges,
    chunk_slices,
    find_true_runs,
)
from tarmac.llm.kernels.hashing import GOLDEN_GAMMA, sliding_uint64_view

RUN_SCHEMA = "doc_key long, text_key long, origin long, anchor long, first int, windows int, recurs boolean"
SORT_RESULT_SCHEMA = (
    "doc_key long, text_key long, start long, end long, repeated boolean, data binary"
)

# Sized so that the working arrays fit in the CPU cache.
_SCAN_WINDOWS = 1 << 15
_SORT_BYTES = 1 << 17


def anchor_runs(
    batches: Iterable[pa.RecordBatch], depth: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group adjacent windows of each row's ``data`` that share an anchor into runs (``RUN_SCHEMA``).

    ``recurs`` is set if the anchor occurs at multiple positions in the run. Only such runs can contain
    duplicate windows internally.
    """
    for batch in batches:
        data, bounds = get_binary_buffers(batch["data"])
        scan_offsets = range(0, len(data) - depth + 1, _SCAN_WINDOWS)
        if not scan_offsets:
            continue
        scan_results = [
            _scan_windows(data, bounds, offset, depth, anchor_bytes)
            for offset in scan_offsets
        ]
        anchor, start, windows, recurs = map(np.concatenate, zip(*scan_results))
        row_idx = np.searchsorted(bounds, start, "right") - 1
        first = (start - bounds[row_idx]).astype(np.int32)
        runs = {
            "anchor": anchor.view(np.int64),
            "first": first,
            "windows": windows.astype(np.int32),
            "recurs": recurs,
        }
        yield pa.record_batch(
            {
                name: batch[name].take(row_idx)
                for name in ("doc_key", "text_key", "origin")
            }
            | runs
        )


def _scan_windows(
    data: np.ndarray, bounds: np.ndarray, offset: int, depth: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start, length and ``recurs`` flag of each run in the next ``_SCAN_WINDOWS`` windows."""
    hashes = _substring_hashes(
        data[offset : offset + _SCAN_WINDOWS + depth - 1], anchor_bytes
    )
    # Pack the position into the low bits so that the minimum also gives the argmin, with ties going to the leftmost.
    position_mask = np.uint64((1 << (_SCAN_WINDOWS + depth).bit_length()) - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, depth - anchor_bytes + 1):
        minima = np.minimum(minima[:-step], minima[step:])

    is_boundary = is_run_start(minima)
    is_boundary[
        bounds[slice(*np.searchsorted(bounds, [offset, offset + len(minima)]))] - offset
    ] = True
    starts = np.flatnonzero(is_boundary)
    anchors = hashes[minima[starts] & position_mask]
    row_ends = bounds[np.searchsorted(bounds, offset + starts, "right")] - offset
    lengths = (
        np.minimum(np.append(starts[1:], len(minima)), row_ends - depth + 1) - starts
    )
    starts, anchors, row_ends, lengths = (
        values[lengths > 0] for values in (starts, anchors, row_ends, lengths)
    )

    runs = np.flatnonzero(is_run_start(anchors) | is_run_start(row_ends))
    return (
        anchors[runs],
        offset + starts[runs],
        np.add.reduceat(lengths, runs),
        np.diff(runs, append=len(starts)) > 1,
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    width = min(length, 8)
    hashes = _prefix_sort_keys(data, width)[: len(data) - width + 1] * GOLDEN_GAMMA
    for step in _doubling_steps(width, length):
        hashes ^= hashes >> 32
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
    return hashes


def _doubling_steps(size: int, target_size: int) -> Iterator[int]:
    while size < target_size:
        step = min(size, target_size - size)
        size += step
        yield step


def _prefix_sort_keys(data: np.ndarray, width: int) -> np.ndarray:
    """Encode the ``width`` bytes at each position as an integer that preserves lexicographic order."""
    return sliding_uint64_view(data) >> np.uint64(64 - 8 * width)


def find_equal_windows(
    data: np.ndarray, starts: np.ndarray, is_group_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort the suffixes at ``starts`` by their first ``depth`` bytes, within the ``is_group_start`` groups.

    Each pass takes the next eight bytes as a digit, most significant first, sorts the groups with differing
    digits, and drops singleton groups. Returns the remaining suffix offsets in order, and their group-start mask.
    """
    width = min(depth, 8)
    sort_keys = _prefix_sort_keys(data, width)
    starts = starts.copy()
    is_group_start = is_group_start.copy()
    for offset in [*range(0, depth - width, width), depth - width]:
        digits = sort_keys[offset:].take(starts)
        mismatches = np.flatnonzero(is_run_start(digits) & ~is_group_start)
        if len(mismatches):
            bounds = np.append(np.flatnonzero(is_group_start), len(starts))
            groups_to_sort = np.searchsorted(bounds, mismatches) - 1
            groups_to_sort = groups_to_sort[is_run_start(groups_to_sort)]
            sizes = bounds[groups_to_sort + 1] - bounds[groups_to_sort]
            members = concat_ranges(bounds[groups_to_sort], sizes)
            group_ids = np.repeat(
                np.arange(
                    len(groups_to_sort), dtype=np.min_scalar_type(len(groups_to_sort))
                ),
                sizes,
            )
            digit_order = np.argsort(digits[members])
            order = members[
                digit_order[np.argsort(group_ids[digit_order], kind="stable")]
            ]
            starts[members] = starts[order]
            is_group_start[members] |= is_run_start(digits[order])
        if len(mismatches) or offset == 0:
            has_match = ~(is_group_start & np.roll(is_group_start, -1))
            starts = starts[has_match]
            is_group_start = is_group_start[has_match]
    return starts, is_group_start


def sort_buckets(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in text segments ordered by ``bucket``, and yield ``SORT_RESULT_SCHEMA`` rows.

    A ``repeated`` row is a span covered by windows that occur more than once. When a bucket is ``split`` across
    tasks, no single task can tell whether a window is unique, so each also emits one occurrence of every
    distinct window, as spans in ``data``, for another comparison pass.
    """
    pending_bucket = None
    for batch in batches:
        segments = (
            batch
            if pending_bucket is None
            else pa.concat_batches([pending_bucket, batch])
        )
        bucket_starts = np.flatnonzero(is_run_start(segments["bucket"].to_numpy()))
        pending_bucket = segments[bucket_starts[-1] :]
        chunks = chunk_slices(
            get_binary_buffers(segments["data"])[1][bucket_starts], _SORT_BYTES
        )
        if results := [
            _sort_pieces(
                segments[bucket_starts[chunk.start] : bucket_starts[chunk.stop]], depth
            )
            for chunk in chunks
        ]:
            yield pa.concat_batches(results)
    if pending_bucket is not None:
        yield _sort_pieces(pending_bucket, depth)


def _sort_pieces(segments: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    data, bounds = get_binary_buffers(segments["data"])
    n_windows = np.maximum(np.diff(bounds) - depth + 1, 0)
    starts = concat_ranges(bounds[:-1], n_windows)
    duplicate_starts, is_group_start = find_equal_windows(
        data,
        starts,
        is_run_start(np.repeat(segments["bucket"].to_numpy(), n_windows)),
        depth,
    )

    is_duplicate, needs_recheck = np.zeros((2, len(data)), bool)
    is_duplicate[duplicate_starts] = True
    needs_recheck[
        concat_ranges(
            bounds[:-1], n_windows * segments["split"].to_numpy(zero_copy_only=False)
        )
    ] = True
    representatives = np.minimum.reduceat(
        duplicate_starts, np.flatnonzero(is_group_start)
    )
    representatives = representatives[needs_recheck[representatives]]
    needs_recheck &= ~is_duplicate
    needs_recheck[representatives] = True

    duplicate_runs = find_true_runs(is_duplicate)
    run_starts, run_ends = map(
        np.concatenate, zip(duplicate_runs, find_true_runs(needs_recheck))
    )
    is_repeated = np.arange(len(run_starts)) < len(duplicate_runs[0])
    row_idx = np.searchsorted(bounds, run_starts, "right") - 1
    span_starts = segments["start"].to_numpy()[row_idx] + run_starts - bounds[row_idx]
    span_lengths = run_ends - run_starts + depth - 1
    payload_lengths = np.where(is_repeated, 0, span_lengths)
    return pa.record_batch(
        {
            "doc_key": segments["doc_key"].take(row_idx),
            "text_key": segments["text_key"].take(row_idx),
            "start": span_starts,
            "end": span_starts + span_lengths,
            "repeated": is_repeated,
            "data": to_binary_column(
                data[concat_ranges(run_starts, payload_lengths)],
                lengths_to_bounds(payload_lengths),
            ),
        }
    )
