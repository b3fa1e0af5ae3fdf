"""Byte-level BPE that encodes with a priority queue of merge ranks and decodes by concatenation."""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from starmart.functions.columns import ColumnOrName
from starmart.llm.batches import (
    iter_texts,
    flatten_bytes,
    cache_per_worker,
    split_bytes,
    text_slices,
)
from starmart.llm.text import sanitize_text
from starmart.llm.word_cache import ID_BYTES, WordCache

_NO_SYMBOL = -1


class BytePairCodec:
    """Column functions for the byte-level BPE tokenizer in a ``tokenizer.json`` file.

    Results match the ``tokenizers`` library with ``add_special_tokens=False`` and
    ``skip_special_tokens=False``, without truncation or padding. The file is read on the driver
    and broadcast. Each row is processed independently and in full, so there is no shuffle and
    duplicate rows are preserved. Null text is treated as empty and produces no tokens.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        self._vocabulary = cache_per_worker(spark, partial(Vocabulary, config))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as an array of integer token ids."""
        get_vocabulary = self._vocabulary

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            encoded_slices = [
                get_vocabulary().encode(texts[row_slice])
                for row_slice in text_slices(texts)
            ]
            return pa.concat_arrays(encoded_slices)

        return bpe_encode(sanitize_text(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to text. A null array decodes to an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        get_vocabulary = self._vocabulary

        @arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return get_vocabulary().decode(id_lists)

        return bpe_decode(ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in one step, to validate a tokenizer against a corpus.

        Returns a struct of ``packed_ids`` (little-endian 32-bit integers) and the ``decoded`` text.
        """
        get_vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_vocabulary().encode(texts)
            data = ids.values.to_numpy().astype("<u4").view(np.uint8)
            packed_ids = split_bytes(
                data, ids.offsets.to_numpy().astype(np.int64) * ID_BYTES
            )
            fields = [packed_ids.cast(pa.binary()), get_vocabulary().decode(ids)]
            return pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

        @arrow_udf("packed_ids binary, decoded string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    encode_and_decode(texts[row_slice])
                    for row_slice in text_slices(texts)
                )

        return bpe_round_trip(sanitize_text(text))


class Vocabulary:
    """Tokenizer lookup tables for encoding and decoding Arrow arrays on executors."""

    def __init__(self, config: dict) -> None:
        token_to_id = config["model"]["vocab"]
        merge_pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._ids = token_to_id
        self._merges = Merges(
            (token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in merge_pairs
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the library's pre-tokenizer, as regex engines differ on which characters are letters.
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._strings = _token_bytes({**token_to_id, **self._added})
        self._cache = WordCache(partial(map, self._encode_word))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._cache.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Concatenate the token bytes for each list of ids and decode them as UTF-8."""
        unknown_id = len(self._strings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, offsets = flatten_bytes(self._strings.take(lookup_ids))
        row_ends = np.cumsum(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), dtype=np.int64
        )
        texts = iter_texts(split_bytes(data, offsets[np.r_[0, row_ends]]))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(word):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for pre_token, _ in self._split(part):
                ids += self._merges.apply(map(self._ids.get, pre_token))
        return ids


class Merges:
    """BPE merge rules, given as (left id, right id, merged id) tuples in rank order."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]) -> None:
        self._lefts = array("i")
        self._rights = array("i")
        self._results = array("i")
        self._ranks: dict[int, dict[int, int]] = defaultdict(dict)
        for rank, (left, right, merged) in enumerate(merges):
            self._ranks[left][right] = rank
            self._lefts.append(left)
            self._rights.append(right)
            self._results.append(merged)

    def apply(self, word: Iterable[int]) -> list[int]:
        """Merge a word's symbols in O(n log n), lowest rank first and leftmost first on ties.

        The symbols form a circular doubly linked list with one sentinel. A min-heap holds candidate
        merges of adjacent symbols, each encoded as one integer combining rank and position. Entries
        whose symbols have since changed are stale and are skipped when popped.
        """
        ranks = self._ranks
        left_ids = self._lefts
        right_ids = self._rights
        merged_ids = self._results
        symbols = [*word, _NO_SYMBOL]
        size = len(symbols)
        predecessors = [size - 1, *range(size - 1)]
        successors = [*range(1, size), 0]
        heap = [
            rank * size + pos
            for pos in range(size - 2)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), size)
            right = successors[left]
            if symbols[left] != left_ids[rank] or symbols[right] != right_ids[rank]:
                continue
            merged = merged_ids[rank]
            prev_pos = predecessors[left]
            next_pos = successors[right]
            symbols[left], symbols[right] = merged, _NO_SYMBOL
            successors[left], predecessors[next_pos] = next_pos, left
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank * size + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def _token_bytes(token_to_id: Mapping[str, int]) -> pa.Array:
    """Return token bytes indexed by id, with a trailing empty entry for unknown ids."""
    # The vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    char_to_byte = {chr(byte): byte for byte in visible_bytes}
    char_to_byte |= {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }
    id_to_bytes = [b""] * (max(token_to_id.values()) + 2)
    for token, token_id in token_to_id.items():
        is_mapped = all(character in char_to_byte for character in token)
        id_to_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_mapped else token.encode()
        )
    return pa.array(id_to_bytes, pa.large_binary())


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in model_options)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        or not set(ByteLevel.alphabet()) <= set(model["vocab"])
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
