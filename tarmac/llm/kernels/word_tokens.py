"""Executor-side language model kernels: count word tokens, encode them as ids, and run training and scoring."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarmac.llm.kernels.arrays import (
    to_binary_column,
    split_batches_by_size,
    get_binary_buffers,
)
from tarmac.llm.kernels.gru import END, Network, NetworkShape, score, train

COUNT_SCHEMA = "word string, count long"
ENCODED_SCHEMA = (
    "doc_key long, text_key long, held_out boolean, n_tokens long, ids binary, "
    "frequent_log_counts double, n_unmodelled long, unmodelled_log_counts double, rare_words array<string>"
)
WEIGHT_SCHEMA = "position int, weighted long"

# Words are never empty, so the empty string can serve as the end-of-text token.
END_WORD = ""

# The id shared by all words outside the network's vocabulary.
UNMODELLED = END + 1

# Weights are summed as integer multiples of this unit (fixed point), so the sum is independent of order.
WEIGHT_UNIT = 2.0**-48

# Count in large groups so that each task emits fewer partial counts. Split in small batches, as that copies the text.
_COUNT_BYTES = 1 << 25
_ENCODE_BYTES = 1 << 23
_SPLIT_BYTES = 1 << 20


class Vocabulary(NamedTuple):
    """The frequent words, with their ids and the log10 of their smoothed counts."""

    words: pa.Array
    ids: np.ndarray
    log_counts: np.ndarray


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split each text on ASCII whitespace and append ``END_WORD``."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    return pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, END_WORD, " "))
    )


def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in split_batches_by_size(batches, "text", _COUNT_BYTES):
        words = (
            split_tokens(batch["text"]).flatten()
            for batch in split_batches_by_size([group], "text", _SPLIT_BYTES)
        )
        yield pa.record_batch(
            pa.chunked_array(words).value_counts().flatten(), names=["word", "count"]
        )
        _release_memory()


def code_tokens(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode each document as 16-bit ``ids``, with frequent-word log-count sums and ``rare_words`` to look up later."""
    for batch in split_batches_by_size(batches, "text", _ENCODE_BYTES):
        tokens = split_tokens(batch["text"])
        words = tokens.flatten()
        bounds = tokens.offsets.to_numpy().astype(np.int64)
        vocab_indices = pc.index_in(words, vocabulary.words).fill_null(-1).to_numpy()
        ids = np.append(vocabulary.ids, UNMODELLED).astype("<u2")[vocab_indices]
        log_counts = np.append(vocabulary.log_counts, 0)[vocab_indices]
        rare_idx = np.flatnonzero(vocab_indices < 0)
        is_unmodelled = ids == UNMODELLED
        encoded = {
            "n_tokens": np.diff(bounds),
            "ids": to_binary_column(ids, bounds),
            "frequent_log_counts": np.add.reduceat(log_counts, bounds[:-1]),
            "n_unmodelled": np.add.reduceat(is_unmodelled, bounds[:-1], dtype=np.int64),
            "unmodelled_log_counts": np.add.reduceat(
                log_counts * is_unmodelled, bounds[:-1]
            ),
            "rare_words": pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, bounds).astype(np.int32), words.take(rare_idx)
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_key", "text_key", "held_out")}
            | encoded
        )
    _release_memory()


def _release_memory() -> None:
    """Release the freed memory Arrow retains, since Spark keeps idle workers alive while later stages start others."""
    pa.default_memory_pool().release_unused()


def train_shard(
    shard: pa.Table,
    shape: NetworkShape,
    weights: np.ndarray,
    window: int,
    learning_rate: float,
    total_tokens: int,
) -> pa.Table:
    """Train one pass over the shard. Return ``WEIGHT_SCHEMA`` rows scaled by its share of the round's ``total_tokens``."""
    data, _ = get_binary_buffers(
        shard.sort_by([("lot", "ascending"), ("text_key", "ascending")])[
            "ids"
        ].combine_chunks()
    )
    ids = data.view("<u2")
    network = Network(shape, weights.copy())
    train(network, ids, window, learning_rate)
    scaled = np.rint(
        network.weights.astype(np.float64) * (len(ids) / total_tokens / WEIGHT_UNIT)
    ).astype(np.int64)
    return pa.table(
        {"position": np.arange(len(weights), dtype=np.int32), "weighted": scaled}
    )


def log10_likelihoods(
    ids: pa.Array, shape: NetworkShape, weights: np.ndarray
) -> pa.Array:
    data, bounds = get_binary_buffers(ids)
    return pa.array(
        score(Network(shape, weights), data.view("<u2"), bounds // 2) / math.log(10)
    )
