"""MinHash LSH banding of word n-gram (shingle) sets, and exact Jaccard verification within a tile of documents."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarmac.llm.kernels.arrays import (
    split_batches_by_size,
    lengths_to_bounds,
    is_run_start,
)
from tarmac.llm.kernels.hashing import GOLDEN_GAMMA, Words, mix64

SKETCH_SCHEMA = (
    "doc_key long, text_key long, high long, low long, size long, buckets array<long>"
)
LINK_SCHEMA = "node long, root long, n_links long"

# Sized so that the working arrays fit in the CPU cache.
_SKETCH_BYTES = 1 << 19
_PRODUCT_COLUMNS = 2048


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes. A non-empty text under ``length`` words has one n-gram."""
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that short texts form a full n-gram and no n-gram crosses into the next text.
    offsets = words.bounds + (length - 1) * np.arange(len(words.bounds))
    padded = np.zeros(offsets[-1] + length, np.uint64)
    padded[
        np.arange(words.bounds[-1])
        + np.repeat((offsets - words.bounds)[:-1], word_counts)
    ] = words.hashes()
    ngrams = padded[:-length].copy()
    for shift in range(1, length):
        ngrams *= GOLDEN_GAMMA
        ngrams += padded[shift : shift - length]
    ngrams = mix64(ngrams)
    ngram_counts = np.maximum(word_counts - length + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(ngrams[start : start + count])
        for start, count in zip(offsets.tolist(), ngram_counts.tolist())
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_hashes]


def sketch(
    batches: Iterable[pa.RecordBatch], length: int, bands: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Compute the 128-bit digest (``high``, ``low``), size and per-band LSH buckets of each document's shingle set."""
    for batch in split_batches_by_size(batches, "text", _SKETCH_BYTES):
        sets = shingle_sets(batch["text"], length)
        digests = np.frombuffer(
            b"".join(hashlib.sha256(hashes).digest() for hashes in sets), "<i8"
        ).reshape(-1, 4)
        sizes = np.array([len(hashes) for hashes in sets], np.int64)
        buckets = _band_hashes(
            np.concatenate(sets), lengths_to_bounds(sizes[sizes > 0])[:-1], bands, rows
        )
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"],
                "text_key": batch["text_key"],
                "high": digests[:, 0],
                "low": digests[:, 1],
                "size": sizes,
                "buckets": pa.ListArray.from_arrays(
                    lengths_to_bounds(bands * (sizes > 0)).astype(np.int32),
                    buckets.ravel(),
                ),
            }
        )


def _band_hashes(
    shingles: np.ndarray, set_starts: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return one row of band hashes per set. Each MinHash permutes the odd 32-bit integers with an odd multiplier."""
    values = shingles.astype(np.uint32) | 1
    seeds = mix64(
        np.arange(1, bands * (rows + 1) + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).reshape(bands, rows + 1)
    permuted = np.empty_like(values)
    hashes = np.repeat(seeds[:, :1], len(set_starts), axis=1)
    for band, multipliers in zip(hashes, seeds[:, 1:].astype(np.uint32) | 1):
        for multiplier in multipliers:
            band ^= np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), set_starts
            )
            band *= GOLDEN_GAMMA
    return hashes.T.astype(np.int64)


def verify_tile(tile: pa.Table, length: int, threshold: float) -> pa.Table:
    """Link the documents in a tile whose Jaccard similarity is at least ``threshold``.

    Rows flagged ``is_host`` are compared with the remaining rows and, when ``lane`` is 0, with each other.
    Returns one ``LINK_SCHEMA`` row per linked node, with its number of linked documents and the smallest node
    in its connected component, both local to this tile. Individual pairs are never emitted.
    """
    tile = tile.sort_by([("is_host", "descending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_hosts = int(tile["is_host"].to_numpy().sum())
    sets = shingle_sets(tile["text"].combine_chunks(), length)
    sizes = np.array([len(hashes) for hashes in sets])

    intersections = _intersection_sizes(sets, n_hosts)
    is_similar = np.triu(
        intersections / (sizes[:n_hosts, None] + sizes - intersections) >= threshold, 1
    )
    if tile["lane"][0].as_py() > 0:
        is_similar[:, :n_hosts] = False
    left, right = np.nonzero(is_similar)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])

    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, copies[dst])
    roots = nodes.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _intersection_sizes(sets: Sequence[np.ndarray], n_hosts: int) -> np.ndarray:
    """Count the n-grams each of the first ``n_hosts`` sets shares with every other set, using 0/1 matrix products."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_group_start = is_run_start(shingles[order])
    is_shared = ~(is_group_start & np.roll(is_group_start, -1))
    row_idx = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])[
        order[is_shared]
    ]
    col_idx = np.cumsum(is_group_start[is_shared]) - 1

    intersections = np.zeros((n_hosts, len(sets)))
    n_columns = int(col_idx[-1]) + 1 if len(col_idx) else 0
    for start in range(0, n_columns, _PRODUCT_COLUMNS):
        entries = slice(*np.searchsorted(col_idx, [start, start + _PRODUCT_COLUMNS]))
        matrix = np.zeros(
            (len(sets), min(_PRODUCT_COLUMNS, n_columns - start)), np.float32
        )
        matrix[row_idx[entries], col_idx[entries] - start] = 1
        intersections += matrix[:n_hosts] @ matrix.T
    return intersections
