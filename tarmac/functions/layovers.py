"""Executor-side kernels for counting flight connections in sorted arrival and departure events."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_connections(
    batches: Iterable[pa.RecordBatch], group: Sequence[str], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial connection counts, matching each arrival to departures in the next ``width`` minutes.

    Events must be contiguous by ``group``. Only a batch's last group is buffered, as it may continue in the next.
    """
    pending = None
    for batch in batches:
        events = (
            batch
            if pending is None
            else pa.Table.from_batches([pending, batch])
            .combine_chunks()
            .to_batches()[0]
        )
        key_changes = [
            np.asarray(pc.not_equal(events[name][1:], events[name][:-1]))
            for name in group
        ]
        group_ids = np.cumsum(np.append(0, np.any(key_changes, axis=0)))
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        pending = events[last_group_start:]
        if last_group_start:
            yield from _totals(
                events[:last_group_start], group_ids[:last_group_start], width
            )
    if pending is not None:
        yield from _totals(pending, np.zeros(len(pending), np.int64), width)


def _totals(
    events: pa.RecordBatch, group_ids: np.ndarray, width: int
) -> list[pa.RecordBatch]:
    """Sum available and missed connections, subtracting per-route from per-group counts to exclude return flights."""
    is_arrival, minute, delay = (
        np.asarray(events[name]) for name in ("is_arrival", "minute", "delay")
    )
    actual_rank = np.unique(minute + delay, return_inverse=True)[1]
    route_ids = group_ids * len(events) + np.asarray(
        events["other_end"].dictionary_encode().indices
    )
    onward, returns = (
        _count_available_and_missed(ids, is_arrival, minute, actual_rank, width)
        for ids in (group_ids, route_ids)
    )
    keys = ["airport_code", "airline_code", "year"]
    counts = dict(zip(("connections", "missed"), onward - returns))
    arrivals = pa.table(
        {name: events[name].filter(events["is_arrival"]) for name in keys} | counts
    )
    totals = arrivals.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in counts]
    )
    return (
        totals.select([*keys, *(f"{name}_sum" for name in counts)])
        .rename_columns([*keys, *counts])
        .to_batches()
    )


def _count_available_and_missed(
    group_ids: np.ndarray,
    is_arrival: np.ndarray,
    minute: np.ndarray,
    actual_rank: np.ndarray,
    width: int,
) -> np.ndarray:
    """For each arrival, count its group's departures in the window and those leaving before the passenger is ready."""
    schedule_key = group_ids * (minute.max() + abs(width) + 1) + minute
    order = np.argsort(schedule_key)
    departures = order[~is_arrival[order]]
    start = np.searchsorted(schedule_key[departures], schedule_key[is_arrival])
    stop = np.maximum(
        start,
        np.searchsorted(
            schedule_key[departures], schedule_key[is_arrival] + width, side="right"
        ),
    )
    return np.stack(
        [
            stop - start,
            _count_smaller(
                actual_rank[departures], start, stop, actual_rank[is_arrival]
            ),
        ]
    )


def _count_smaller(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """For each bound, count the smaller elements of ``values[start:stop]``, using one pass per bit.

    As in a wavelet matrix, a stable sort on each bit keeps a range's values contiguous if they share its bound's prefix.
    """
    counts = np.zeros(len(bounds), np.int64)
    for bit in reversed(
        range(int(max(values.max(initial=0), bounds.max(initial=0))).bit_length())
    ):
        bit_is_zero, bound_bit_set = values & (1 << bit) == 0, bounds & (1 << bit) != 0
        n_zeros = np.append(0, np.cumsum(bit_is_zero))
        counts += bound_bit_set * (n_zeros[stop] - n_zeros[start])
        start, stop = (
            np.where(bound_bit_set, n_zeros[-1] + pos - n_zeros[pos], n_zeros[pos])
            for pos in (start, stop)
        )
        values = np.append(values[bit_is_zero], values[~bit_is_zero])
    return counts
