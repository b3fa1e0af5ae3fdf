"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A single tree over the corpus would not fit in one task, and every search would visit all of its
partitions. Instead, sets are assigned to blocks so that every similar pair shares a block, and
each block is indexed separately:

1. Map each document to a vector of shingle counts per hash bucket. Deduplicate identical sets
   into one node.
2. Apply prefix filtering. With shingles in one global order, rarest first, two similar sets share
   a shingle in their first ``(100 - percent) %``. Each such prefix key maps to the block of its
   anchor, one chosen document with that key. The many keys shared by near-duplicates therefore
   collapse into a few blocks.
3. Split blocks into tiles of bounded size. In each tile, an R-tree over the count vectors finds
   the nodes that have a candidate match under the similarity bound. Only their texts are fetched
   for verification. A block that fits in one tile is first replaced by its candidate groups, so
   a pair that occurs in many blocks is verified once.
4. Replicate each block's most representative node, its hub, to all of its tiles. Nodes connected
   to the hub need no cross-tile comparison; all others are compared against the whole block.

Each tile returns a spanning forest instead of all pairs, so the cost of a near-duplicate cluster
is roughly linear in its size. Shingles are compared by 64-bit hash, and sets by 128-bit digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lag,
    lead,
    max_by,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from starmart.llm.batches import to_python_list, text_slices
from starmart.llm.classes import assign_component_ids
from starmart.llm.count_tree import CountTree
from starmart.llm.prefilter import bitmap_prefilter
from starmart.llm.shingles import (
    hash_bucket,
    frequency_levels,
    pack_counts,
    shingle_sets,
    unpack_counts,
)
from starmart.llm.text import sanitize_text
from starmart.storage.scratch import Workspace, materialize

_POINT_SCHEMA = "doc_id long, size long, digest binary, counts binary, rare array<long>, common array<long>"
_TILE_KEYS = ["block", "chunk", "probe_chunk"]
_TILE_MEMBER_COLUMNS = [*_TILE_KEYS, "node", "size", "reach", "is_probe", "is_hub"]


@dataclass(frozen=True)
class JoinSettings:
    """Documents match if their ``width``-word shingle sets are at least ``percent`` % similar.

    The other settings affect performance but never the result. ``groups`` is the dimension of the
    count vectors. ``tile_load`` is the approximate number of shingles and vector entries per tile.
    The frequency sketch has ``2 ** sketch_bits`` buckets; quadrupling the bucket count detects
    boilerplate that is half as frequent.
    """

    width: int = 5
    percent: int = 80
    groups: int = 512
    tile_load: int = 500_000
    sketch_bits: int = 22

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not 9 <= self.sketch_bits <= 28:
            raise ValueError("percent must be 1 to 100, and sketch_bits 9 to 28")
        if min(self.width, self.groups, self.tile_load) < 1:
            raise ValueError("width, groups and tile_load must be positive")


def cluster_documents(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true
    if that is the document's own id. Null, empty or blank text has no shingles and matches nothing;
    text is never truncated. Rows with the same id count as one document with the edges of all its
    texts. A row with a null id matches nothing, has a null component and is kept. Other columns
    are ignored, and empty input returns no rows.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _JaccardJoin(docs, settings, workspace, every_link=False)
        doc_nodes = join.rows
        # Duplicates inherit their node's component. Only ids with multiple texts need extra edges.
        node_ranges = doc_nodes.groupBy("doc_id").agg(
            F.min("node").alias("a"), F.max("node").alias("last")
        )
        same_id_edges = doc_nodes.join(
            workspace.materialize(node_ranges.filter("a < last")), "doc_id"
        )
        edges = join.links().select("a", "b").union(same_id_edges.select("a", "node"))
        clustered = doc_nodes.join(
            workspace.materialize(assign_component_ids(edges, workspace)),
            "node",
            "left",
        )
        component = coalesce("component_id", "node")
        is_canonical = component.eqNullSafe(col("doc_id")).alias("kept")
        size = col("size").alias("n_shingles")
        return materialize(
            clustered.select(
                "doc_id", size, component.alias("component_id"), is_canonical
            )
        )


def similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs ``a < b`` of distinct sets, and the ``doc_id`` to ``node`` mapping.

    A node is the smallest id among documents with the same shingle set. The number of pairs is
    quadratic in the size of a near-duplicate cluster, so prefer ``cluster_documents`` for
    deduplication. Nulls, blank text and duplicate ids are handled as in that function.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _JaccardJoin(docs, settings, workspace, every_link=True)
        pairs = (
            join.links()
            .filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        )
        return materialize(pairs.distinct()), materialize(
            join.rows.select("doc_id", "node")
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the row with the smallest id in each ``cluster_documents`` component, unchanged.

    If that id is duplicated, keep the row with the lowest text hash. Rows with a null id are kept.
    """
    duplicate_ids = (
        cluster_documents(docs, settings).filter("NOT kept").select("doc_id")
    )
    keyed_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("document"))
    # Spark also applies this window limit before the shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("document.text"))
    )
    first_per_id = (
        keyed_docs.filter("doc_id IS NOT NULL")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    deduplicated = first_per_id.join(duplicate_ids, "doc_id", "left_anti").select(
        "document.*"
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))


class _JaccardJoin:
    """The stages of one similarity join, with shared intermediates materialized in ``workspace``."""

    def __init__(
        self,
        docs: DataFrame,
        settings: JoinSettings,
        workspace: Workspace,
        every_link: bool,
    ) -> None:
        self._settings = settings
        self._every_link = every_link
        self._keep = workspace.materialize
        self._texts = docs.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        levels = frequency_levels(self._texts, settings.width, settings.sketch_bits)
        extract_features = partial(
            _extract_features,
            settings,
            docs.sparkSession.sparkContext.broadcast(levels),
        )
        self._points = self._keep(
            self._texts.mapInArrow(extract_features, _POINT_SCHEMA)
        )

        self._linkable = self._points.filter("size > 0 AND doc_id IS NOT NULL")
        distinct_sets = self._linkable.groupBy("digest", "size").agg(
            F.min("doc_id").alias("node")
        )
        self._sets = self._keep(distinct_sets)
        doc_nodes = self._points.join(self._sets, ["digest", "size"], "left")
        node = when(col("doc_id").isNotNull(), coalesce("node", "doc_id")).alias("node")
        self.rows = self._keep(doc_nodes.select("doc_id", "size", node))

    def links(self) -> DataFrame:
        """Return edges ``(a, b)`` between nodes: all of them, or enough to preserve connectivity."""
        members = self._chunked(self._regrouped(self._chunked(self._block_members())))
        edges = self._links_in(_intra_chunk_tiles(members))

        multi_chunk_members = members.filter("chunks > 1")
        hub_connected = edges.filter("to_hub").selectExpr("block", "a AS node")
        unmatched = multi_chunk_members.filter("NOT is_hub").join(
            hub_connected, ["block", "node"], "left_anti"
        )
        unmatched = self._keep(unmatched)
        if unmatched.isEmpty():
            return edges
        return edges.union(
            self._links_in(self._against_whole_block(unmatched, multi_chunk_members))
        )

    def _block_members(self) -> DataFrame:
        """Return ``block``, ``node``, ``size`` and ``reach``, the overlap bound from prefix keys."""
        percent = self._settings.percent
        # The frequency sketch guarantees that few documents share a rare key, so windows stay small.
        size_window = Window.partitionBy("key").orderBy("size", "doc_id")
        full_window = size_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        size = col("size")
        prev_size = lag(size).over(size_window)
        next_size = lead(size).over(size_window)
        has_candidate = (100 * prev_size >= percent * size) | (
            100 * size >= percent * next_size
        )
        rare = self._linkable.select("doc_id", "size", explode("rare").alias("key"))
        rare = rare.withColumns(
            {"block": first("doc_id").over(full_window), "has_peer": has_candidate}
        )
        rare = rare.filter("has_peer").selectExpr(
            "block", "doc_id", "size", "size AS reach"
        )

        common = self._linkable.selectExpr(
            "doc_id",
            "size",
            "size - size(rare) AS rest",
            "posexplode(common) AS (place, key)",
        )
        anchor_id = max_by("doc_id", struct(col("rest") / size, "doc_id")).alias(
            "block"
        )
        anchors = self._keep(common.groupBy("key").agg(anchor_id))
        common = common.join(anchors, "key").selectExpr(
            "block", "doc_id", "size", "rest - place"
        )

        members = rare.union(common).groupBy(
            "block", col("doc_id").alias("node"), "size"
        )
        members = members.agg(F.max("reach").alias("reach"))
        return self._keep(members.join(self._sets, ["node", "size"], "left_semi"))

    def _chunked(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot match, and add ``chunk``, ``chunks`` and ``is_hub``."""
        percent = self._settings.percent
        # The smaller set of a similar pair also meets the overlap bound for a set of its own size.
        can_be_smaller = (100 + percent) * col("reach") >= 2 * percent * col("size")
        block_stats = members.groupBy("block").agg(
            count("*").alias("n"),
            F.min(when(can_be_smaller, col("size"))).alias("least_size"),
            max_by("node", expr("struct(reach / size, node = block, node)")).alias(
                "hub"
            ),
            self._chunks_needed().alias("chunks"),
        )
        members = members.join(self._keep(block_stats.filter("n > 1")), "block")
        candidates = members.filter(
            f"{100 + percent} * reach >= {percent} * (size + least_size)"
        )
        chunk_exprs = (
            "pmod(xxhash64(node), chunks) AS chunk",
            "chunks",
            "node = hub AS is_hub",
        )
        return self._keep(
            candidates.selectExpr("block", "node", "size", "reach", *chunk_exprs)
        )

    def _regrouped(self, members: DataFrame) -> DataFrame:
        """Replace each single-chunk block with its candidate groups, keyed by minimum node id."""
        groups = self._screened(_intra_chunk_tiles(members.filter("chunks = 1")))
        multi_chunk_members = members.filter("chunks > 1").select(
            "block", "node", "size", "reach"
        )
        regrouped = multi_chunk_members.union(
            groups.select("lowest", "node", "size", "reach")
        )
        return self._keep(
            regrouped.groupBy("block", "node", "size").agg(
                F.max("reach").alias("reach")
            )
        )

    def _chunks_needed(self) -> Column:
        return ceil(
            F.sum(col("size") + self._settings.groups) / self._settings.tile_load
        )

    def _against_whole_block(
        self, unmatched: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Build tiles in which each chunk of ``unmatched`` nodes probes every chunk of its block."""
        chunk_counts = unmatched.groupBy("block").agg(
            self._chunks_needed().alias("probe_chunks")
        )
        chunk_counts = self._keep(chunk_counts)
        member_cols = ("block", "node", "size", "reach", "is_hub")
        probes = unmatched.join(chunk_counts, "block").selectExpr(
            *member_cols,
            "explode(sequence(0, chunks - 1)) AS chunk",
            "pmod(xxhash64(node, 1), probe_chunks) AS probe_chunk",
            "true AS is_probe",
        )
        indexed = members.join(chunk_counts, "block").selectExpr(
            *member_cols, "chunk", "explode(sequence(0, probe_chunks - 1))", "false"
        )
        # Group by a single struct column; otherwise Spark could reuse the join's partitioning and
        # process all tiles of a block in one task.
        member_key = struct(*member_cols, "chunk", "probe_chunk").alias("seat")
        tile_members = (
            probes.union(indexed)
            .groupBy(member_key)
            .agg(bool_or("is_probe").alias("is_probe"))
        )
        return tile_members.select("seat.*", "is_probe")

    def _screened(self, tile_members: DataFrame) -> DataFrame:
        """Return tile members that pass the similarity bound, with their group's ``lowest`` node."""
        vectors = self._linkable.selectExpr("doc_id AS node", "size", "counts")
        vectors = bitmap_prefilter(vectors, tile_members, "node").distinct()
        tiles = tile_members.join(vectors, ["node", "size"]).select(
            *_TILE_MEMBER_COLUMNS, "counts"
        )
        schema = tiles.select(*_TILE_MEMBER_COLUMNS, col("node").alias("lowest")).schema
        return tiles.groupBy(*_TILE_KEYS).applyInArrow(
            _bind_table_function(_prefilter_tile, self._settings), schema
        )

    def _links_in(self, tile_members: DataFrame) -> DataFrame:
        """Prefilter each tile by count vector, then verify the candidates against their texts."""
        candidates = self._keep(self._screened(tile_members))
        texts = bitmap_prefilter(
            self._texts.selectExpr("doc_id AS node", "text"), candidates, "node"
        )
        verify = _bind_table_function(_verify_tile, self._settings, self._every_link)
        tiles = candidates.join(texts.distinct(), "node").groupBy(*_TILE_KEYS)
        return self._keep(
            tiles.applyInArrow(verify, "block long, a long, b long, to_hub boolean")
        )


def _intra_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk, in which its members and the block's hub all probe each other."""
    chunks = expr("explode(if(is_hub, sequence(0, chunks - 1), array(chunk)))")
    return members.withColumn("chunk", chunks).selectExpr(
        "*", "0 probe_chunk", "true is_probe"
    )


def _bind_table_function(
    func: Callable, *args: object
) -> Callable[[pa.Table], pa.Table]:
    return lambda table: func(*args, table)


def _count_vector(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    return np.bincount(hash_bucket(shingles, n_buckets), minlength=n_buckets)


def _extract_features(
    settings: JoinSettings, levels: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's count vector, digest and prefix keys (``rare``, then ``common``)."""
    bucket_levels = levels.value
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            features = []
            for shingles in shingle_sets(batch["text"][row_slice], settings.width):
                size = len(shingles)
                shingle_levels = bucket_levels[
                    hash_bucket(shingles, len(bucket_levels))
                ]
                prefix_length = size * (100 - settings.percent) // 100 + 1
                prefix_indices = np.argsort(shingle_levels, kind="stable")[
                    :prefix_length
                ]
                keys = shingles[prefix_indices].view(np.int64)
                n_rare = size - np.count_nonzero(shingle_levels)
                counts = pack_counts(_count_vector(shingles, settings.groups))
                digest = xxh3_128_digest(shingles)
                features.append((size, digest, counts, keys[:n_rare], keys[n_rare:]))
            dtypes = (
                pa.int64(),
                pa.binary(),
                pa.binary(),
                pa.list_(pa.int64()),
                pa.list_(pa.int64()),
            )
            columns = [
                pa.array(values, dtype) for values, dtype in zip(zip(*features), dtypes)
            ]
            names = ["doc_id", "size", "digest", "counts", "rare", "common"]
            yield pa.record_batch([batch["doc_id"][row_slice], *columns], names=names)


def _build_count_tree(
    settings: JoinSettings, tile: pa.Table, counts: list[np.ndarray]
) -> CountTree:
    vectors = np.array(counts)
    vectors = vectors.astype(np.min_scalar_type(vectors.max()), copy=False)
    max_overlaps = tile["reach"].to_numpy()
    probe_mask = tile["is_probe"].to_numpy()
    return CountTree(vectors, max_overlaps, probe_mask, settings.percent)


def _prefilter_tile(settings: JoinSettings, tile: pa.Table) -> pa.Table:
    counts = [
        unpack_counts(packed, settings.groups)
        for packed in to_python_list(tile["counts"])
    ]
    labels = _build_count_tree(settings, tile, counts).components(lambda a, b: True)
    node_ids = tile["node"].to_numpy()
    min_node_ids = node_ids.copy()
    np.minimum.at(min_node_ids, labels, node_ids)
    grouped = tile.select(_TILE_MEMBER_COLUMNS).append_column(
        "lowest", [min_node_ids[labels]]
    )
    return grouped.filter(np.bincount(labels)[labels] > 1)


def _verify_tile(settings: JoinSettings, every_link: bool, tile: pa.Table) -> pa.Table:
    sets = list(shingle_sets(tile["text"].combine_chunks(), settings.width))
    tree = _build_count_tree(
        settings, tile, [_count_vector(shingles, settings.groups) for shingles in sets]
    )

    def is_similar(a: int, b: int) -> bool:
        overlap = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        return 100 * overlap >= settings.percent * (
            len(sets[a]) + len(sets[b]) - overlap
        )

    if every_link:
        a, b = np.array(list(tree.all_links(is_similar)), np.int64).reshape(-1, 2).T
        is_hub_connected = np.zeros(len(a), bool)
    else:
        labels = tree.components(is_similar)
        a = np.flatnonzero(np.bincount(labels)[labels] > 1)
        b = labels[a]
        is_hub_connected = np.isin(b, labels[tile["is_hub"].to_numpy()])
    block_ids = tile["block"].to_numpy()
    node_ids = tile["node"].to_numpy()
    return pa.table(
        {
            "block": block_ids[a],
            "a": node_ids[a],
            "b": node_ids[b],
            "to_hub": is_hub_connected,
        }
    )
