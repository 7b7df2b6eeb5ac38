"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit values.

Level 0 stores the lowest bits of every value, and each subsequent level stores the next bits of the values
that need them. A level's bitmap marks the entries that continue, and an entry's rank (the number of set bits
before it) is its index in the next level. A rank directory stores the rank at every 512th entry.

Layout, little-endian: the number of levels, then each level's bit width and entry count (all uint32); then per
level its packed chunks and, on all but the last, its bitmap and its rank directory (uint32).
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

Reader = Callable[[int, int], bytes]

_RANK_BLOCK_BYTES = 64
_RANK_BLOCK = 8 * _RANK_BLOCK_BYTES
_CONTINUATION_BITS = 1 + 32 / _RANK_BLOCK

# Four chunks of an even width fill whole bytes of one 64-bit word, which lets numpy pack them.
_WIDTHS = range(2, 17, 2)


class Level(NamedTuple):
    """A level's bit width, entry count and section offsets. The last level has no bitmap or rank directory."""

    width: int
    entries: int
    chunks: int
    bitmap: int | None
    directory: int | None


def optimal_widths(values: np.ndarray) -> list[int]:
    """Return the per-level chunk widths that minimise the encoded size of ``values``."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {}
    for bit in reversed(range(0, max_bits, _WIDTHS.step)):
        entries = np.count_nonzero(values >= 1 << bit) if bit else len(values)
        candidates = []
        for width in _WIDTHS:
            remaining_bits, remaining_widths = best.get(bit + width, (0, []))
            level_bits = entries * (width + _CONTINUATION_BITS * bool(remaining_widths))
            candidates.append((level_bits + remaining_bits, [width, *remaining_widths]))
        best[bit] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray) -> bytes:
    widths = optimal_widths(values)
    header, parts = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        parts.append(_pack(values & ((1 << width) - 1), width))
        if level < len(widths):
            continuation_mask = values >= 1 << width
            bitmap = np.packbits(continuation_mask, bitorder="little")
            bitmap = np.pad(bitmap, (0, -len(bitmap) % _RANK_BLOCK_BYTES))
            popcounts = (
                np.bitwise_count(bitmap.view(np.uint64))
                .reshape(-1, _RANK_BLOCK_BYTES // 8)
                .sum(axis=1)
            )
            parts += [
                bitmap.tobytes(),
                (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes(),
            ]
            values = values.take(np.flatnonzero(continuation_mask)) >> width
    return b"".join([np.array(header, "<u4").tobytes(), *parts])


class Codes:
    """Random-access decoder for values stored at byte offset ``origin`` and read with ``read(length, offset)``."""

    def __init__(self, read: Reader, origin: int = 0):
        self._read = read
        self._levels = list(self._layout(origin))

    def __getitem__(self, place: int) -> int:
        """Decode only the value at index ``place``, reading at most 72 bytes per level."""
        if not 0 <= place < self._levels[0].entries:
            raise IndexError(place)
        value = shift = 0
        for level in self._levels:
            byte, bit = divmod(place * level.width, 8)
            chunk = (
                self._number(level.chunks + byte, math.ceil((bit + level.width) / 8))
                >> bit
            )
            value |= (chunk & ((1 << level.width) - 1)) << shift
            block, flag_idx = divmod(place, _RANK_BLOCK)
            flags = (
                self._number(
                    level.bitmap + block * _RANK_BLOCK_BYTES, flag_idx // 8 + 1
                )
                if level.bitmap
                else 0
            )
            if not flags >> flag_idx & 1:
                break
            place = (
                self._number(level.directory + 4 * block, 4)
                + (flags & ((1 << flag_idx) - 1)).bit_count()
            )
            shift += level.width
        return value

    def decode(self) -> np.ndarray:
        """Decode all values in order."""
        values = None
        for level in reversed(self._levels):
            chunks = _unpack(
                self._read(_packed_bytes(level.entries, level.width), level.chunks),
                level,
            )
            if level.bitmap:
                bitmap = np.frombuffer(
                    self._read(level.directory - level.bitmap, level.bitmap), np.uint8
                )
                chunks[
                    np.flatnonzero(np.unpackbits(bitmap, bitorder="little").view(bool))
                ] |= (values << level.width)
            values = chunks
        return values

    def _layout(self, origin: int) -> Iterator[Level]:
        n_levels = self._number(origin, 4)
        *lower_levels, last_level = (
            np.frombuffer(self._read(8 * n_levels, origin + 4), "<u4")
            .reshape(-1, 2)
            .tolist()
        )
        offset = origin + 4 + 8 * n_levels
        for width, entries in lower_levels:
            n_blocks = math.ceil(entries / _RANK_BLOCK)
            bitmap_offset = offset + _packed_bytes(entries, width)
            yield Level(
                width,
                entries,
                offset,
                bitmap_offset,
                bitmap_offset + n_blocks * _RANK_BLOCK_BYTES,
            )
            offset = bitmap_offset + n_blocks * (_RANK_BLOCK_BYTES + 4)
        yield Level(*last_level, offset, None, None)

    def _number(self, offset: int, length: int) -> int:
        return int.from_bytes(self._read(length, offset), "little")


def _packed_bytes(entries: int, width: int) -> int:
    return math.ceil(entries / 4) * width // 2


def _pack(chunks: np.ndarray, width: int) -> bytes:
    chunk_groups = np.pad(chunks, (0, -len(chunks) % 4)).reshape(-1, 4)
    words = chunk_groups[:, 0].astype("<u8")
    for slot in range(1, 4):
        words |= chunk_groups[:, slot].astype("<u8") << slot * width
    return np.ndarray(len(words), f"V{width // 2}", words, strides=8).tobytes()


def _unpack(packed: bytes, level: Level) -> np.ndarray:
    words = np.ndarray(
        math.ceil(level.entries / 4), "<u8", packed + bytes(8), strides=level.width // 2
    ).copy()
    chunk_groups = np.empty((len(words), 4), np.uint32)
    for slot in range(4):
        chunk_groups[:, slot] = words >> slot * level.width
    chunk_groups &= (1 << level.width) - 1
    return chunk_groups.ravel()[: level.entries]
