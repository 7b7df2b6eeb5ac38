"""Read and write token id files. A file is a sequence of self-contained segments, each holding whole documents.

Segment layout (little-endian): the magic bytes ``DAC1`` and the document count (uint32); for each document, its
id (int64), a null flag (one byte) and its token count (uint32); then all token ids, encoded by the ``codes`` module.
"""

import itertools
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tarmac.llm.kernels.arrays import (
    split_batches_by_size,
    lengths_to_bounds,
    chunk_slices,
)
from tarmac.llm.kernels.codes import Codes, encode
from tarmac.llm.kernels.files import create_file, open_file, part_name
from tarmac.llm.kernels.tokenizing import Encoder

SEGMENT_SCHEMA = "name string, offset long, bytes long, documents long, tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, ids array<int>, ids_crc32 long"
TOKEN_SCHEMA = "position long, token_id long"

_MAGIC = b"DAC1"
_HEADER_BYTES = 8
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("tokens", "<u4")])

# Tokenize in large groups so that more text pieces can be deduplicated, but emit the ids in small batches.
_GROUP_BYTES = 1 << 25
_BATCH_BYTES = 1 << 20


def write_file(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    tokenizer: str,
    end_id: int,
    segment_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize one task's documents into a single file and yield its segment metadata as ``SEGMENT_SCHEMA`` rows."""
    groups = _group_batches(batches)
    if (first_group := next(groups, None)) is None:
        return
    # A task has one core, but by default the tokenizers library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(tokenizer)
    name = part_name(".dac")
    offset = 0
    segments = []
    encoded = (
        zip(group, encoder.encode([batch["text"] for batch in group]), strict=True)
        for group in itertools.chain([first_group], groups)
    )
    with create_file(f"{folder}/{name}") as file:
        for batch, (ids, bounds) in itertools.chain.from_iterable(encoded):
            for rows in chunk_slices(bounds + np.arange(len(bounds)), segment_tokens):
                doc_bounds = bounds[rows.start : rows.stop + 1]
                terminated_ids = np.insert(
                    ids[doc_bounds[0] : doc_bounds[-1]],
                    doc_bounds[1:] - doc_bounds[0],
                    end_id,
                )
                size = file.write(
                    _encode_segment(
                        batch["doc_id"][rows], np.diff(doc_bounds) + 1, terminated_ids
                    )
                )
                counts = {
                    "bytes": size,
                    "documents": len(doc_bounds) - 1,
                    "tokens": len(terminated_ids),
                }
                segments.append({"name": name, "offset": offset, **counts})
                offset += size
    yield pa.RecordBatch.from_pylist(segments)


def _group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group = []
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        group.append(batch)
        if sum(buffered.nbytes for buffered in group) >= _GROUP_BYTES:
            yield group
            group = []
    if group:
        yield group


def _encode_header(num_documents: int) -> bytes:
    return _MAGIC + num_documents.to_bytes(4, "little")


def _encode_segment(
    doc_ids: pa.Array, token_counts: np.ndarray, token_ids: np.ndarray
) -> bytes:
    documents = np.empty(len(token_counts), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents["tokens"] = token_counts
    return b"".join(
        [_encode_header(len(documents)), documents.tobytes(), encode(token_ids)]
    )


def _open_codes(file: pa.NativeFile, segment: dict) -> Codes:
    if file.read_at(_HEADER_BYTES, segment["offset"]) != _encode_header(
        segment["documents"]
    ):
        raise ValueError(
            f"{segment['name']} does not have the indexed segment at byte {segment['offset']}"
        )
    return Codes(
        file.read_at,
        segment["offset"]
        + _HEADER_BYTES
        + segment["documents"] * _DOCUMENT_DTYPE.itemsize,
    )


def read_segments(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's documents as ``DOCUMENT_SCHEMA`` rows. Input rows must include ``tokens_before``."""
    for segment in (segment for batch in batches for segment in batch.to_pylist()):
        with open_file(f"{folder}/{segment['name']}") as file:
            ids = _open_codes(file, segment).decode().astype("<u4", copy=False)
            metadata = file.read_at(
                segment["documents"] * _DOCUMENT_DTYPE.itemsize,
                segment["offset"] + _HEADER_BYTES,
            )
        documents = np.frombuffer(metadata, _DOCUMENT_DTYPE)
        bounds = lengths_to_bounds(documents["tokens"].astype(np.int64))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["is_null"].copy()
                ),
                "start": segment["tokens_before"] + bounds[:-1],
                "ids": pa.ListArray.from_arrays(
                    bounds.astype(np.int32), ids.view("<i4")
                ),
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in itertools.pairwise(bounds.tolist())
                ],
            }
        )


def read_tokens(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Look up the token at each input row's ``position`` in its ``segment`` and yield ``TOKEN_SCHEMA`` rows."""
    for batch in batches:
        token_ids = []
        for segment, rows in itertools.groupby(
            batch.to_pylist(), lambda row: row["segment"]
        ):
            with open_file(f"{folder}/{segment['name']}") as file:
                codes = _open_codes(file, segment)
                token_ids += [
                    codes[row["position"] - segment["tokens_before"]] for row in rows
                ]
        yield pa.record_batch(
            {"position": batch["position"], "token_id": pa.array(token_ids, pa.int64())}
        )
