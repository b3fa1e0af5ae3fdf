"""Test the corpus queries and pipeline end to end, from Parquet tables to results."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import queries
from starmart.storage.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    table,
)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    pages_schema = "page_id long, url string, html string"
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": pages_schema,
    }.items():
        table(spark, [], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_token_digests,
        queries.bpe_digests,
        queries.page_texts,
        queries.license_scan,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_digests_match_reference_tokenizer(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )

    def pack_token_ids(name, suffix_ids):
        tokenizer = Tokenizer.from_file(queries.tokenizer_file(name))
        encodings = {
            doc_id: tokenizer.encode(text, add_special_tokens=False)
            for doc_id, text in texts.items()
        }
        return {
            doc_id: np.array(e.ids + suffix_ids, "<u4").tobytes()
            for doc_id, e in sorted(encodings.items())
        }

    assert sorted(queries.bpe_digests(spark, folder).collect()) == [
        (
            doc_id,
            len(packed) // 4,
            *(hashlib.sha256(v).hexdigest() for v in (packed, texts[doc_id].encode())),
        )
        for doc_id, packed in pack_token_ids(queries.BYTE_TOKENIZER, []).items()
    ]
    assert sorted(
        queries.stored_token_digests(spark, folder).drop("start").collect()
    ) == [
        (doc_id, len(packed) // 4, zlib.crc32(packed))
        for doc_id, packed in pack_token_ids(queries.WORD_TOKENIZER, [1]).items()
    ]


def test_detects_toxicity_in_held_out_samples(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores = queries.toxicity_scores(spark, folder).collect()
    labels = dict(
        queries.read_table(spark, folder, "labels").select("doc_id", "toxic").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_each_stage_is_applied_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = [prose(rng, 100) for _ in range(400)]
    # Synthetic test data: a nonsense word is the placeholder for an insult.
    toxic = [f"{prose(rng, 50)} vrexwuzz {prose(rng, 50)} vrexwuzz" for _ in range(60)]
    low_quality = [prose(rng, 100).replace(" ", " | ") for _ in range(40)]
    duplicates = [clean[0], clean[0].upper(), replace_random_words(rng, clean[1], 1)]
    texts = [*clean, *toxic, *low_quality, *duplicates, *EDGE_CASE_TEXTS]
    rows = [
        (i, text, None, "hot" if i % 10 else None, "x") for i, text in enumerate(texts)
    ]
    docs_df = table(spark, [*rows, rows[5]], f"{DOCUMENTS_SCHEMA}, document string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 460), int(400 <= i < 460)) for i in range(500) if i % 4]
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(sorted(docs_df.collect(), key=lambda row: row.doc_id))
    quality_filtered, non_toxic, deduplicated, mixed, encoded = stage_outputs
    assert quality_filtered == [*rows[:6], *rows[5:460], *rows[500:503]]
    assert non_toxic == [*rows[:6], *rows[5:400], *rows[500:503]]
    assert deduplicated == rows[:400]
    assert set(mixed) <= set(deduplicated) and 398 <= len(mixed) <= 400
    assert sum(row.source is None for row in mixed) > 3 * 40
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_TOKENIZER))
    assert [tokenizer.decode(row.token_ids) for row in encoded] == [
        row.text for row in mixed
    ]
