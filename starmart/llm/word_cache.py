"""Cache token ids per word to avoid tokenizing repeated words again."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

from starmart.llm.batches import flatten_bytes, to_python_list, split_bytes

# Together these limit a worker's cache to about 200 MB for typical words.
MOST_WORDS = 1_300_000
MAX_WORD_LENGTH = 48

ID_BYTES = 4


class WordCache:
    """Encodes texts word by word, passing only cache misses to ``encode_words``.

    Each word includes its leading whitespace. The result matches encoding the whole text if the
    tokenizer never merges whitespace with the preceding visible character, merges at most one
    space with the following visible character, and splits a letter from a following comma or full
    stop. This holds for BPE with the usual split patterns, whether they keep or drop whitespace.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[Sequence[int]]]
    ) -> None:
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = split_bytes(data, word_offsets).dictionary_encode()
        ids_by_word = pa.array(
            self._look_up(to_python_list(words.dictionary)), pa.large_binary()
        )
        token_ids, id_offsets = flatten_bytes(ids_by_word.take(words.indices))
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_BYTES
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), token_ids.view(np.int32)
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > MOST_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._known = dict(islice(self._known.items(), MOST_WORDS // 2))
        encoded = list(map(self._known.get, words))
        misses = [i for i, token_ids in enumerate(encoded) if token_ids is None]
        for i, token_ids in zip(
            misses, self._encode_words([words[i].decode() for i in misses])
        ):
            encoded[i] = array("i", token_ids).tobytes()
            if len(words[i]) <= MAX_WORD_LENGTH:
                self._known[words[i]] = encoded[i]
        return encoded


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word offsets. Only split between ASCII bytes, as others may encode whitespace."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space[1:] | (data[1:] == ord("\n")))
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
