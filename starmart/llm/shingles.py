"""Word shingle sets and a global ordering that sorts rare shingles first."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.batches import flatten_bytes, to_python_list, text_slices

_LENGTH_BITS = 6
_MAX_LENGTH = (1 << _LENGTH_BITS) - 1
_SKETCH_SEGMENTS = 512
# Odd 64-bit multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted 64-bit codes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    has one shingle, and one with no words has none. Each code has the inverted shingle length in
    its high bits and a hash in its low bits, so long shingles sort first: they consist of rare
    words and seldom repeat by chance.
    """
    for row_slice in text_slices(texts):
        hashes, lengths, offsets = _hash_words(pc.ascii_lower(texts[row_slice]))
        codes = _encode_shingles(hashes, lengths, width)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if stop - start >= width:
                sorted_codes = np.sort(codes[start : stop - width + 1])
                yield sorted_codes[
                    np.concatenate(([True], sorted_codes[1:] != sorted_codes[:-1]))
                ]
            else:
                yield _encode_shingles(
                    hashes[start:stop], lengths[start:stop], max(1, stop - start)
                )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, word lengths in bytes, and each text's offset into those arrays."""
    data, offsets = flatten_bytes(texts)
    # Prefix each text with a space, and pad the end so 8-byte reads stay in bounds.
    data = np.concatenate(
        [np.insert(data, offsets[:-1], 0x20), np.full(8, 0x20, np.uint8)]
    )
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # A word's hash is the sum of its 8-byte chunk hashes, each mixed with the remaining length.
    chunk_counts = (lengths + 7) >> 3
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    chunk_offsets = np.arange(0, 8 * chunk_counts.sum(), 8)
    chunk_starts = np.repeat(starts - 8 * first_chunk, chunk_counts) + chunk_offsets
    remaining_bytes = (
        np.repeat(lengths + 8 * first_chunk, chunk_counts) - chunk_offsets
    ).view(np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    hashes = np.add.reduceat(
        _mix_hash(_mix_hash(chunks) + remaining_bytes * _GOLDEN), first_chunk
    )
    return hashes, lengths, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def _encode_shingles(hashes: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    n_shingles = max(0, len(hashes) - width + 1)
    shingle_hashes = np.zeros(n_shingles, np.uint64)
    shingle_lengths = np.zeros(n_shingles, np.int64)
    for i in range(width):
        shingle_hashes = (shingle_hashes ^ shingle_hashes >> 32) * _GOLDEN + hashes[
            i : i + n_shingles
        ]
        shingle_lengths += lengths[i : i + n_shingles]
    inverted_lengths = (_MAX_LENGTH - np.minimum(shingle_lengths, _MAX_LENGTH)).view(
        np.uint64
    )
    return inverted_lengths << (64 - _LENGTH_BITS) | shingle_hashes >> _LENGTH_BITS


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31


def hash_bucket(codes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return each shingle's bucket index in a hash table of size ``n_buckets``."""
    return (codes % np.uint64(n_buckets)).view(np.int64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts using the smallest unsigned type that fits all values."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def unpack_counts(packed: bytes, size: int) -> np.ndarray:
    """Deserialize the ``size`` counts serialized by ``pack_counts``."""
    return np.frombuffer(packed, f"u{len(packed) // size}")


def frequency_levels(texts: DataFrame, width: int, bucket_bits: int) -> np.ndarray:
    """Estimate the log2 frequency level of the most frequent shingle in each hash bucket.

    Shingles from all texts are counted into ``2 ** bucket_bits`` buckets. A bucket whose count is
    within random collision noise has level 0. The table has a fixed size, so it can be broadcast.
    """
    segment_size = (1 << bucket_bits) // _SKETCH_SEGMENTS
    schema = "segment long, counts binary"
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_buckets, width, segment_size), schema
    )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(segment_size, np.uint64)
        for batch in batches:
            for packed in to_python_list(batch["counts"]):
                total += unpack_counts(packed, segment_size)
        yield pa.record_batch(
            {"segment": batch["segment"][:1], "counts": [pack_counts(total)]}
        )

    counts = np.zeros((_SKETCH_SEGMENTS, segment_size), np.float32)
    for segment, packed in (
        partial_counts.groupBy("segment").applyInArrow(merge_counts, schema).collect()
    ):
        counts[segment] = unpack_counts(packed, segment_size)
    median_count = float(np.median(counts))
    excess = np.maximum(counts.ravel() - (median_count + 6 * median_count**0.5 + 1), 0)
    return np.frexp(np.ceil(excess))[1].astype(np.uint8)


def _count_buckets(
    width: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SKETCH_SEGMENTS * size, np.uint32)
    for batch in batches:
        for shingles in shingle_sets(batch["text"], width):
            np.add.at(counts, hash_bucket(shingles, len(counts)), np.uint32(1))
    segments = counts.reshape(_SKETCH_SEGMENTS, size)
    non_empty_segments = np.flatnonzero(segments.max(axis=1))
    packed = pa.array(
        [pack_counts(segments[segment]) for segment in non_empty_segments], pa.binary()
    )
    yield pa.record_batch({"segment": non_empty_segments, "counts": packed})
