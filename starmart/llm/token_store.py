"""On-disk storage for a tokenized corpus, with random access to individual tokens.

A store is a folder containing ``shards/*.dac`` and a Parquet ``manifest`` table that lists each
shard and its starting token offset. The shard layout is little-endian::

    8 bytes "TOKDAC01", uint64 document count
    three per-document arrays: int64 id, uint8 null flag (1 for a null id), uint32 token count
    the token ids of all documents, as directly addressable codes

Tasks write shards directly, using file names unique to each attempt, and Spark commits the manifest
from successful attempts only. Orphaned files from a lost executor are therefore never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from struct import calcsize, pack, unpack
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from tokenizers import Tokenizer

from starmart.llm.addressable_codes import AddressableCodeReader, encode
from starmart.llm.batches import (
    cache_per_worker,
    to_python_list,
    split_bytes,
    text_slices,
)
from starmart.llm.text import sanitize_text
from starmart.llm.word_cache import ID_BYTES, WordCache
from starmart.operators.ordering import add_running_totals
from starmart.storage.folder import Folder
from starmart.storage.scratch import materialize

SHARD_TOKENS = 1 << 21

_MAGIC = b"TOKDAC01"
_HEADER_FORMAT = "<8sQ"
_DOCUMENT_FIELDS = (np.dtype("<i8"), np.dtype(bool), np.dtype("<u4"))
_MANIFEST_SCHEMA = (
    "task int, part int, file string, n_documents long, n_tokens long, n_bytes long"
)
_TOKENIZER_BATCH_SIZE = 1024


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize ``text``, append ``end_id`` to each document, and write by ascending ``doc_id``.

    ``location`` must be accessible to both Spark and PyArrow and must not already contain a store.
    ``by_word`` tokenizes each distinct word once, which is several times faster; see ``WordCache``
    for compatible tokenizers. A shard is closed once it reaches ``shard_tokens`` tokens. Documents
    are never split across shards, regardless of length.

    Null or empty text is stored as just ``end_id``. Null ids sort first. Rows with duplicate ids
    are all stored, ordered by text hash. Other columns are ignored, and empty input produces a
    store with no shards.
    """
    spark = docs.sparkSession
    store = TokenStore(spark, location)
    if Folder(spark, location).has("manifest"):
        raise FileExistsError(f"{location} already holds a token store")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = cache_per_worker(spark, partial(_load_tokenizer, definition, by_word))
    write_partition = partial(
        _write_shards, tokenizer, end_id, shard_tokens, store.shard_folder
    )

    sanitized_docs = docs.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sort_keys = "doc_id", xxhash64("text")
    sorted_docs = sanitized_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards = materialize(sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    with_offsets = add_running_totals(shards, ["task", "part"], {"stop": "n_tokens"})
    manifest = with_offsets.selectExpr(
        "file", "stop - n_tokens AS start", *shards.columns[3:]
    )
    manifest.write.parquet(store.manifest_folder)
    return store


class TokenStore:
    """Reader for a store created by ``write_token_store``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        root = Folder(spark, location).uri
        self.shard_folder = f"{root}/shards"
        self.manifest_folder = f"{root}/manifest"

    def manifest(self) -> DataFrame:
        """Return ``file``, ``start``, ``n_documents``, ``n_tokens`` and ``n_bytes`` per shard."""
        return self._spark.read.parquet(self.manifest_folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``packed_ids`` for each stored document.

        ``start`` is the document's token offset in the corpus, and ``packed_ids`` holds its token
        ids as little-endian unsigned 32-bit integers.
        """
        # Manifest rows are tiny but expensive to process, so AQE must not coalesce the partitions.
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        shards = (
            self.manifest().select("file", "start").repartition(n_partitions, "start")
        )
        return shards.mapInArrow(
            partial(_read_documents, self.shard_folder),
            "doc_id long, start long, n_tokens long, packed_ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return each ``position`` with its ``token_id``, which is null if out of range."""
        shards = self.manifest().selectExpr(
            "file",
            "start",
            "start + n_tokens AS stop",
            f"explode(sequence(start div {SHARD_TOKENS}, (start + n_tokens) div {SHARD_TOKENS}))"
            " AS stretch",
        )
        join_condition = f"position div {SHARD_TOKENS} = stretch AND position >= start AND position < stop"
        lookups = positions.select(col("position").cast("long"))
        lookups = lookups.join(shards, expr(join_condition), "left")
        sorted_lookups = lookups.select(
            "position", "file", "start"
        ).sortWithinPartitions("position")
        read_partition = partial(_read_tokens, self.shard_folder)
        return sorted_lookups.mapInArrow(read_partition, "position long, token_id long")


def _load_tokenizer(
    definition: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TOKENIZER_BATCH_SIZE):
            batch = texts[start : start + _TOKENIZER_BATCH_SIZE]
            yield from (
                e.ids
                for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            )

    if by_word:
        return WordCache(encode_texts).encode
    return lambda texts: pa.array(
        encode_texts(to_python_list(texts)), pa.list_(pa.int32())
    )


def _write_shards(
    tokenizer: Callable,
    end_id: int,
    size: int,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = _file_system(folder)
    partition_id = TaskContext.get().partitionId()
    tokenized = (
        pa.table(
            {
                "doc_id": batch["doc_id"][row_slice],
                "ids": tokenizer()(batch["text"][row_slice]),
            }
        )
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )
    for shard_index, shard in enumerate(_split_into_shards(tokenized, size)):
        doc_ids, token_ids = (column.combine_chunks() for column in shard.columns)
        lengths = token_ids.value_lengths().to_numpy()
        tokens = np.insert(token_ids.flatten().to_numpy(), np.cumsum(lengths), end_id)
        fields = doc_ids.fill_null(0), doc_ids.is_null(), lengths + 1
        file_name = f"{partition_id:06d}-{shard_index:04d}-{uuid4().hex}.dac"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            file.write(pack(_HEADER_FORMAT, _MAGIC, len(doc_ids)))
            for field, dtype in zip(fields, _DOCUMENT_FIELDS):
                file.write(np.asarray(field).astype(dtype).tobytes())
            file.write(encode(tokens))
            n_bytes = file.tell()
        identifiers = {
            "task": np.int32([partition_id]),
            "part": np.int32([shard_index]),
            "file": [file_name],
        }
        stats = {
            "n_documents": [len(doc_ids)],
            "n_tokens": [len(tokens)],
            "n_bytes": [n_bytes],
        }
        yield pa.record_batch(identifiers | stats)


def _split_into_shards(tokenized: Iterator[pa.Table], size: int) -> Iterator[pa.Table]:
    """Group documents into shards, closing each as soon as it reaches ``size`` tokens."""
    buffer, remaining = [], size
    for docs in tokenized:
        while len(docs):
            cumulative_tokens = np.cumsum(
                docs["ids"].chunk(0).value_lengths().to_numpy() + 1
            )
            n_documents = min(
                len(docs), int(np.searchsorted(cumulative_tokens, remaining)) + 1
            )
            buffer.append(docs[:n_documents])
            docs = docs[n_documents:]
            remaining = remaining - cumulative_tokens[n_documents - 1]
            if remaining <= 0:
                yield pa.concat_tables(buffer)
                buffer, remaining = [], size
    if buffer:
        yield pa.concat_tables(buffer)


def _file_system(folder: str) -> tuple[FileSystem, str]:
    # Hadoop paths are unescaped, while PyArrow expects a percent-encoded URI.
    escapes = {ord(character): f"%{ord(character):02X}" for character in " %#?"}
    return FileSystem.from_uri(folder.translate(escapes))


def _open_shard(file: pa.NativeFile) -> tuple[int, AddressableCodeReader]:
    magic, n_documents = unpack(
        _HEADER_FORMAT, file.read_at(calcsize(_HEADER_FORMAT), 0)
    )
    if magic != _MAGIC:
        raise ValueError("not a shard of a token store")
    table_size = n_documents * sum(dtype.itemsize for dtype in _DOCUMENT_FIELDS)
    return n_documents, AddressableCodeReader(
        file.read_at, calcsize(_HEADER_FORMAT) + table_size
    )


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _file_system(folder)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{shard['file']}") as file:
            n_documents, reader = _open_shard(file)
            file.seek(calcsize(_HEADER_FORMAT))
            doc_ids, is_null, lengths = (
                np.frombuffer(file.read(n_documents * dtype.itemsize), dtype)
                for dtype in _DOCUMENT_FIELDS
            )
            data = reader.all().astype("<u4", copy=False).view(np.uint8)
        offsets = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=is_null),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "packed_ids": split_bytes(data, offsets * ID_BYTES).cast(pa.binary()),
            }
        )


def _read_tokens(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _file_system(folder)
    for batch in batches:
        by_shard = (
            pa.table(batch)
            .group_by(["file", "start"])
            .aggregate([("position", "list")])
        )
        for shard in by_shard.to_pylist():
            positions = shard["position_list"]
            tokens = [None] * len(positions)
            if shard["file"] is not None:
                with fs.open_input_file(f"{path}/{shard['file']}") as file:
                    _, reader = _open_shard(file)
                    tokens = [
                        reader[position - shard["start"]] for position in positions
                    ]
            columns = [pa.array(values, pa.int64()) for values in (positions, tokens)]
            yield pa.record_batch(columns, names=["position", "token_id"])
