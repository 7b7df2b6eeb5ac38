"""Encode a text column as token ids using the ``tokenizers`` library."""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tarmac.llm.kernels.arrays import (
    to_binary_column,
    lengths_to_bounds,
    get_binary_buffers,
    concat_ranges,
)
from tarmac.llm.kernels.hashing import is_white_space

# UTF-8 lead bytes of the two-byte and three-byte whitespace characters.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE3)

_PIECES_PER_CALL = 128


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE never merges a visible character with the whitespace that follows it. For these
    tokenizers, texts are split at such points and the pieces deduplicated, so each is encoded only once per call.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = None
        if _is_plain_byte_level(tokenizer):
            vocabulary = tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(
        self, batches: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and their per-text bounds for each batch, in order."""
        if self._token_bytes is None:
            yield from (self._encode_whole(texts.to_pylist()) for texts in batches)
            return
        pieces, text_bounds = zip(*map(_split_into_pieces, batches))
        dict_encoded = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
        dict_ids, dict_bounds = self._encode_distinct(dict_encoded.dictionary)
        dict_lengths = np.diff(dict_bounds)
        indices_per_batch = np.split(
            dict_encoded.indices.to_numpy(), np.cumsum(list(map(len, pieces)))
        )
        for indices, bounds in zip(indices_per_batch, text_bounds):
            lengths = dict_lengths[indices]
            yield dict_ids[
                concat_ranges(dict_bounds[indices], lengths)
            ], lengths_to_bounds(lengths)[bounds]

    def _encode_distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many pieces per concatenated string, then recover their bounds from the token byte lengths."""
        data, piece_bounds = get_binary_buffers(pieces)
        is_boundary = ~np.isin(
            piece_bounds, _find_safe_split_points(data), kind="table"
        )
        is_boundary[::_PIECES_PER_CALL] = True
        ids, _ = self._encode_whole(
            to_binary_column(data, piece_bounds[is_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        return ids, np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), piece_bounds
        )

    def _encode_whole(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        ids = [
            np.array(encoding.ids, np.uint32)
            for encoding in itertools.chain.from_iterable(encodings)
        ]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), lengths_to_bounds(
            np.array(list(map(len, ids)), np.int64)
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and all(
            "!" <= character <= "~"
            for token in added_tokens
            for character in token.content
        )
    )


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe points without copying their bytes. Return the pieces and their per-text bounds."""
    data, text_bounds = get_binary_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[_find_safe_split_points(data)] = True
    is_boundary[text_bounds] = True
    piece_bounds = np.flatnonzero(is_boundary)
    return to_binary_column(data, piece_bounds), np.searchsorted(
        piece_bounds, text_bounds
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the positions of ASCII whitespace following a character that cannot be any Unicode whitespace."""
    is_space = is_white_space(data)
    positions = np.flatnonzero(is_space[1:] & (data[:-1] > 0x20)) + 1
    second_last = data.take(positions - 2, mode="clip")
    third_last = data.take(positions - 3, mode="clip")
    min_lead, max_lead = _THREE_BYTE_SPACE_LEADS
    return positions[
        (second_last != _TWO_BYTE_SPACE_LEAD)
        & ((third_last < min_lead) | (third_last > max_lead))
    ]
