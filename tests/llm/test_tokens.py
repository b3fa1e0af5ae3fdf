"""Test BPE and the token store against ``tokenizers``, and round-trip the addressable codes."""

from __future__ import annotations

import json
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import word_cache
from starmart.llm.addressable_codes import (
    AddressableCodeReader,
    optimal_chunk_widths,
    encode,
)
from starmart.llm.bpe import BytePairCodec, Merges, Vocabulary
from starmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from starmart.llm.token_store import write_token_store
from tests.llm.corpora import EDGE_CASE_TEXTS, make_text_df, prose, table

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r.,'\u00a0\u0301\x1c1aSé", "'s", "  ", "the", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def libraries():
    names = BYTE_TOKENIZER, WORD_TOKENIZER
    return {name: Tokenizer.from_file(tokenizer_file(name)) for name in names}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text()))


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_merges_apply_by_rank_then_left_to_right():
    merges = Merges([(1, 2, 12), (0, 1, 10), (0, 0, 20), (0, 12, 30)])
    assert merges.apply([0, 1, 2]) == [30]
    assert merges.apply([0, 0, 0]) == [20, 0]
    assert merges.apply([]) == []


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_encoding_matches_reference_tokenizer_and_round_trips(
    libraries, vocabulary, texts
):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == reference_token_ids(libraries[BYTE_TOKENIZER], texts)
    assert vocabulary.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 60_000)))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(libraries, vocabulary, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert decoded == [libraries[BYTE_TOKENIZER].decode(ids, skip_special_tokens=False)]


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(libraries, texts):
    tokenizer = libraries[WORD_TOKENIZER]
    cache = word_cache.WordCache(lambda words: reference_token_ids(tokenizer, words))
    assert cache.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_full_cache_evicts_words_without_changing_results(monkeypatch):
    monkeypatch.setattr(word_cache, "MOST_WORDS", 2)
    misses = []
    cache = word_cache.WordCache(
        lambda words: misses.extend(words) or [[len(w)] for w in words]
    )
    for _ in range(2):
        assert cache.encode(pa.array(["a bb ccc"])).to_pylist() == [[1, 3, 4]]
    assert misses == ["a", " bb", " ccc", " bb", " ccc"]


def test_codec_handles_edge_case_rows(spark, libraries):
    codec = BytePairCodec(spark, tokenizer_file(BYTE_TOKENIZER))
    texts = [*EDGE_CASE_TEXTS * 2, prose(random.Random(1), 20_000)]
    docs_df = make_text_df(spark, texts).coalesce(1)
    rows = docs_df.select(
        codec.encode("text"), codec.decode(codec.encode("text"))
    ).collect()
    expected = zip(
        reference_token_ids(libraries[BYTE_TOKENIZER], texts),
        (text or "" for text in texts),
    )
    assert rows == list(expected)
    ids_df = table(spark, [(None,), ([64, None, -5, 65],)], "ids array<int>").coalesce(
        1
    )
    assert ids_df.select(codec.decode("ids")).collect() == [("",), ("ab",)]


def test_codec_rejects_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, tokenizer_file(WORD_TOKENIZER))


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 1500),
    st.integers(0, 31),
    st.sampled_from([None, [32], [8] * 4, [1, 5, 13, 13]]),
)
def test_addressable_codes_round_trip(size, min_shift, widths):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 2**32, size) >> rng.integers(min_shift, 33, size)
    data = b"pad" + encode(values, widths)
    reader = AddressableCodeReader(
        lambda length, offset: data[offset : offset + length], 3
    )
    assert reader.all().tolist() == list(reader) == values.tolist()


def test_point_lookup_reads_few_bytes_from_large_file():
    values = np.random.default_rng(1).zipf(1.3, 200_000) % 50_000
    data, read_sizes = encode(values), []
    reader = AddressableCodeReader(
        lambda length, offset: read_sizes.append(length)
        or data[offset : offset + length]
    )
    read_sizes.clear()
    index = int(values.argmax())
    assert reader[index] == values[index]
    assert sum(read_sizes) <= 72 * len(optimal_chunk_widths(values)) and len(
        data
    ) < 1.25 * len(values)


@pytest.mark.parametrize("by_word", [False, True])
def test_store_orders_documents_and_supports_random_access(
    spread, libraries, tmp_path, by_word
):
    rng = random.Random(2)
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randint(0, 200)) for _ in range(60)),
    ]
    rows = list(zip([None, -(2**62), *range(0, 2**40, 2**33)], texts))
    rows.append(rows[-1])
    docs_df = table(spread, rng.sample(rows, len(rows)), "doc_id long, text string")
    docs_df = docs_df.selectExpr("*", "'x' AS start")
    store_path = str(tmp_path / "a store")
    write_args = docs_df, store_path, tokenizer_file(WORD_TOKENIZER), 1, by_word, 500
    store = write_token_store(*write_args)
    # Simulate a partially written shard left by a lost executor.
    (tmp_path / "a store/shards/000000-0000-lost.dac").write_bytes(b"TOKD")

    token_ids = [
        [*ids, 1]
        for ids in reference_token_ids(
            libraries[WORD_TOKENIZER], [text for _, text in rows]
        )
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, token_ids)
    ]
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert [
        (*row[:3], np.frombuffer(row[3], "<u4").tolist()) for row in stored_rows
    ] == expected

    stream = dict(enumerate(token for ids in token_ids for token in ids))
    positions = [
        None,
        -1,
        0,
        len(stream) - 1,
        len(stream),
        *rng.sample(range(len(stream)), 300),
    ]
    actual_df = store.tokens_at(table(spread, zip(positions), "position long"))
    assert dict(actual_df.collect()) == {
        position: stream.get(position) for position in positions
    }
    with pytest.raises(FileExistsError):
        write_token_store(*write_args)
