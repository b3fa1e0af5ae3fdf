"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level k stores the k-th chunk of
every value that has one, plus a continuation bitmap. A value's index in the next level is the
number of set bits before its own bit, which a rank directory provides in constant time. Random
access to any value therefore takes a few small reads per level.

Layout, little-endian::

    uint32 levels
    per level: uint32 chunk width in bits, uint64 number of chunks
    per level: the chunks, packed and padded to a multiple of 32 chunks
               the continuation bitmap, padded to a multiple of 512 bits   (not on the last level)
               uint32 count of set bits before each 512-bit block          (not on the last level)
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from struct import calcsize, iter_unpack, pack, unpack
from typing import NamedTuple

import numpy as np

# Takes a number of bytes and an offset, like ``read_at`` of an Arrow file.
ReadAt = Callable[[int, int], bytes]

RANK_BITS = 512

_LANES = 32
_COUNT_FORMAT = "<I"
_LEVEL_FORMAT = "<IQ"


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming."""
    num_bits = max(1, int(values.max(initial=0)).bit_length())
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, num_bits)),
    ]
    flag_cost = 1 + 8 * calcsize(_COUNT_FORMAT) / RANK_BITS
    best_by_start_bit = {num_bits: (0.0, [])}
    for low in reversed(range(num_bits)):
        best_by_start_bit[low] = min(
            (
                counts_by_bit[low] * (high - low + flag_cost * (high < num_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_start_bit.items()
        )
    return best_by_start_bit[0][1]


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> bytes:
    """Encode ``values`` with the given chunk widths, defaulting to the optimal widths."""
    values = values.astype(np.uint32)
    widths = widths or optimal_chunk_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"chunks of {list(widths)} bits cannot hold {values.max()}")
    header = [pack(_COUNT_FORMAT, len(widths))]
    body = []
    for level, width in enumerate(widths, start=1):
        header.append(pack(_LEVEL_FORMAT, width, len(values)))
        body.append(_pack_bits(values & _mask(width), width))
        if level < len(widths):
            has_next_chunk = values > _mask(width)
            bitmap = np.packbits(
                _pad_to_multiple(has_next_chunk, RANK_BITS), bitorder="little"
            )
            block_popcounts = (
                np.bitwise_count(bitmap.view(np.uint64))
                .reshape(-1, RANK_BITS // 64)
                .sum(1)
            )
            body += [
                bitmap.tobytes(),
                (np.cumsum(block_popcounts) - block_popcounts).astype("<u4").tobytes(),
            ]
            values = values[np.flatnonzero(has_next_chunk)] >> width
    return b"".join(header + body)


class _Level(NamedTuple):
    width: int
    size: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class AddressableCodeReader:
    """Random-access reader for encoded values starting at ``offset`` in a file."""

    def __init__(self, read_at: ReadAt, offset: int = 0) -> None:
        (num_levels,) = unpack(_COUNT_FORMAT, read_at(calcsize(_COUNT_FORMAT), offset))
        level_headers = read_at(
            num_levels * calcsize(_LEVEL_FORMAT), offset + calcsize(_COUNT_FORMAT)
        )
        offset += calcsize(_COUNT_FORMAT) + len(level_headers)
        self._read_at, self._levels = read_at, []
        for width, size in iter_unpack(_LEVEL_FORMAT, level_headers):
            num_blocks = -(-size // RANK_BITS)
            bitmap_offset = offset + -(-size // _LANES) * _LANES * width // 8
            ranks_offset = bitmap_offset + num_blocks * RANK_BITS // 8
            self._levels.append(
                _Level(width, size, offset, bitmap_offset, ranks_offset)
            )
            offset = ranks_offset + num_blocks * calcsize(_COUNT_FORMAT)

    def __len__(self) -> int:
        return self._levels[0].size

    def __getitem__(self, index: int) -> int:
        """Decode only the value at ``index``."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            byte, bit = divmod(index * level.width, 8)
            chunk = (
                self._integer((bit + level.width + 7) // 8, level.chunks_at + byte)
                >> bit
            )
            value |= (chunk & _mask(level.width)) << shift
            shift += level.width
            if level is self._levels[-1]:
                break
            block, bit = divmod(index, RANK_BITS)
            flags = self._integer(
                bit // 8 + 1, level.bitmap_at + block * RANK_BITS // 8
            )
            if not flags >> bit & 1:
                break
            block_rank = self._integer(
                calcsize(_COUNT_FORMAT),
                level.ranks_at + block * calcsize(_COUNT_FORMAT),
            )
            index = block_rank + (flags & _mask(bit)).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Decode all values in order."""
        high_bits = None
        for level in reversed(self._levels):
            chunks = self._read_at(level.bitmap_at - level.chunks_at, level.chunks_at)
            values = _unpack_bits(chunks, level.width)[: level.size]
            if high_bits is not None:
                bitmap = self._read_at(
                    level.ranks_at - level.bitmap_at, level.bitmap_at
                )
                has_next_chunk = np.unpackbits(
                    np.frombuffer(bitmap, np.uint8), bitorder="little"
                )
                values[np.flatnonzero(has_next_chunk.view(bool))] |= (
                    high_bits << level.width
                )
            high_bits = values
        return high_bits

    def _integer(self, num_bytes: int, offset: int) -> int:
        return int.from_bytes(self._read_at(num_bytes, offset), "little")


def _mask(num_bits: int) -> int:
    return (1 << num_bits) - 1


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.concatenate([values, np.zeros(-len(values) % multiple, values.dtype)])


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack chunks. Each group of 32 fills ``width`` words, so lanes have fixed bit offsets."""
    lanes = _pad_to_multiple(chunks, _LANES).reshape(-1, _LANES).T
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, bit = divmod(lane * width, _LANES)
        words[word] |= values << bit
        if bit + width > _LANES:
            words[word + 1] |= values >> (_LANES - bit)
    return np.ascontiguousarray(words.T).tobytes()


def _unpack_bits(data: bytes, width: int) -> np.ndarray:
    words = np.ascontiguousarray(np.frombuffer(data, "<u4").reshape(-1, width).T)
    lanes = np.empty((_LANES, words.shape[1]), np.uint32)
    for lane in range(_LANES):
        word, bit = divmod(lane * width, _LANES)
        lanes[lane] = words[word] >> bit
        if bit + width > _LANES:
            lanes[lane] |= words[word + 1] << (_LANES - bit)
    return (lanes & _mask(width)).T.ravel()
