"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, regexp_extract, size

from starmart.llm.bpe import BytePairCodec
from starmart.llm.embedding_dedup import cluster_embeddings
from starmart.llm.html_text import extract_visible_text
from starmart.llm.jaccard_join import cluster_documents
from starmart.llm.licenses import detect_licenses
from starmart.llm.mixing import mix_sources
from starmart.llm.quality_rules import evaluate_quality
from starmart.llm.text import sanitize_text, words
from starmart.llm.token_store import write_token_store
from starmart.llm.toxicity import THRESHOLD, train_toxicity
from starmart.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from starmart.llm.word_cache import ID_BYTES
from starmart.storage.scratch import materialize, new_scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Hold out a third of the labels from classifier training for evaluation.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, folder, "labels").filter(f"NOT {HOLDOUT_CONDITION}")


def url_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page URL as allowed or blocked.

    Pages are unlabelled. A page whose path ends in the id of a labelled document, ignoring any
    extension, inherits that document's quality label.
    """
    pages, labels = (read_table(spark, folder, name) for name in ("pages", "labels"))
    path_id = regexp_extract(
        "url", r"^[^?#]*[^/?#]/([0-9]+)(?:\.[a-z]+|/)?(?:[?#]|$)", 1
    )
    url_doc_ids = pages.select("url", path_id.try_cast("long").alias("doc_id"))
    url_labels = url_doc_ids.join(
        labels.selectExpr("doc_id", "quality = 0 AS bad"), "doc_id"
    )
    return classify_urls(pages, url_labels, URL_RULES)


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity of 0.98 or more."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def quality_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and apply the cutoffs calibrated for its language."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(docs, labels).select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return source-rebalanced samples and their order, using the corpus size as the budget."""
    word_count = size(words(sanitize_text("text"))).alias("size")
    doc_sizes = materialize(
        read_table(spark, folder, "documents").select("doc_id", "source", word_count)
    )
    samples = mix_sources(doc_sizes, tokens="size")
    return samples.select("document.doc_id", "document.source", *samples.columns[1:])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier on the training labels and score every document."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(docs, training_labels(spark, folder))
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}D) AS predicted",
    )


def stored_token_digests(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write a token store (to scratch space by default), then read and checksum each document."""
    store = write_token_store(
        read_table(spark, folder, "documents"),
        output or new_scratch_path(spark, "tokens"),
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        by_word=True,
    )
    checksum = crc32("packed_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def bpe_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).selectExpr(
        "doc_id",
        f"length(trip.packed_ids) div {ID_BYTES} AS n_tokens",
        "sha2(trip.packed_ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    pages = read_table(spark, folder, "pages")
    extracted = pages.select(
        "page_id", "url", extract_visible_text("html").alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's license notices and tags, and how restrictive they are."""
    docs = read_table(spark, folder, "documents")
    scanned = docs.select("doc_id", detect_licenses("text").alias("found"))
    return scanned.select("doc_id", "found.*")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of their five-word shingles."""
    return cluster_documents(read_table(spark, folder, "documents"))
