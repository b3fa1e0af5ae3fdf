"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. Its result is written to the cluster's
shared checkpoint directory and read back, so losing an executor only reruns its in-flight tasks.
All stages but the last preserve the input schema, including extra columns, and return an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from starmart.llm.bpe import BytePairCodec
from starmart.llm.jaccard_join import drop_near_duplicates
from starmart.llm.mixing import mix_sources
from starmart.llm.quality_rules import drop_low_quality
from starmart.llm.queries import (
    BYTE_TOKENIZER,
    read_table,
    tokenizer_file,
    training_labels,
)
from starmart.llm.toxicity import drop_toxic, train_toxicity
from starmart.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the calibrated per-language thresholds.

    Null, empty and short texts are dropped. A null language is treated as a separate language.
    Duplicate rows and rows with a null id are evaluated like any other row.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus's labelled documents.

    The classifier uses only the text and treats null as empty. Without labels, no rows are dropped.
    """
    corpus = read_table(spark, sf_dir, "documents")
    return drop_toxic(docs, train_toxicity(corpus, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping each group's lowest id.

    Exact duplicates collapse to one row. Rows with no words or a null id are never grouped and are
    always kept.
    """
    return drop_near_duplicates(docs)


def rebalance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's total word count using smoothed source weights, one row per sample.

    Documents from a small source may therefore repeat. A null source is treated as a separate
    source, and documents with no words are never sampled.
    """
    return mix_sources(docs).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``; null text has no tokens."""
    codec = BytePairCodec(spark, tokenizer_file(BYTE_TOKENIZER))
    encoded = docs.select("doc_id", "source", codec.encode("text").alias("token_ids"))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", rebalance_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which also contains ``labels``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
