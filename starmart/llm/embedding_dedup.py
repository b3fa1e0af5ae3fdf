"""Detect near-duplicate embeddings with a pivot-permutation index.

Similar vectors have the same nearest reference points, or pivots (Chávez et al., 2008;
Téllez et al., 2013). Each vector is represented by its nearest pivots in order and added to the
posting lists of the first few. Pairs that co-occur in two lists and share enough pivots become
candidates, which are verified by exact cosine similarity. There are therefore no false positives,
and ``link_recall`` estimates the fraction of true links found.

Identical vectors are indexed once. Posting lists grow with the table, so long lists are partitioned
by the second pivot a candidate pair must share, with no comparisons across partitions. Partitions
that are still large, such as clusters of near duplicates, are split into chunks. Each pair of
chunks is compared in a bounded-size tile, which emits link counts and a spanning forest instead of
all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.classes import assign_component_ids
from starmart.storage.scratch import Workspace, materialize

# Caps the pivot sample, and therefore the pivot broadcast, at 64 MB.
MAX_PIVOT_COMPONENTS = 1 << 24

_POSTING_LIST_KEYS = ["space", "pivot"]
_PARTITION_KEYS = [*_POSTING_LIST_KEYS, "parts", "part"]
_NO_PIVOT = -1
_MAX_SCORES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the pivot-permutation index.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        described: Number of nearest pivots in each vector's permutation.
        listed: Number of leading pivots whose posting lists include the vector. A candidate pair
            must share two of these.
        shared: Minimum number of permutation pivots a candidate pair must share.
        pivots: Sample size for pivot selection. Defaults to twice the square root of the number of
            distinct vectors.
        chunk_size: Approximate number of vectors in each of a tile's two chunks. Does not affect
            the result.
    """

    threshold: float = 0.98
    described: int = 12
    listed: int = 5
    shared: int = 4
    pivots: int | None = None
    chunk_size: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must lie between 0 and 1")
        if not (
            1 < self.listed <= self.described and 1 < self.shared <= self.described
        ):
            raise ValueError("listed and shared must be 2 to described")


def cluster_embeddings(
    vectors_df: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they have the same ``label`` and ``embedding`` dimension, and their
    double-precision cosine similarity is at least the threshold. ``component_id`` is the smallest
    id in the row's connected component, and ``kept`` is true if that is the row's own id.

    A row has no links if its id, label or vector is null, or if its vector is empty, all zeros or
    contains a null or non-finite value. A row with a null id gets a null component and is kept.
    Duplicate rows link to each other, and valid rows with the same id share a component. Other
    columns are ignored, and empty input produces empty output.
    """
    hashed_df = _with_space_and_digest(vectors_df)
    with Workspace(vectors_df.sparkSession) as workspace:
        indexed_df = _index(hashed_df, settings, workspace)
        matches_df = workspace.materialize(
            _search(_assign_tiles(indexed_df, settings, workspace), settings)
        )

        link_counts_df = matches_df.groupBy("digest").agg(
            F.sum("links").alias("others")
        )
        nodes_df = indexed_df.join(link_counts_df, "digest", "left")
        nodes_df = nodes_df.selectExpr(
            "digest", "node", "copies - 1 + zeroifnull(others) AS n_links"
        )
        row_nodes_df = hashed_df.select("vec_id", "digest").join(
            workspace.materialize(nodes_df), "digest", "left"
        )
        row_nodes_df = workspace.materialize(row_nodes_df.drop("digest"))

        edges_df = matches_df.selectExpr("node AS a", "root AS b").union(
            row_nodes_df.select("vec_id", "node")
        )
        clustered_df = row_nodes_df.join(
            assign_component_ids(edges_df, workspace), "node", "left"
        )
        component_id = coalesce("component_id", "vec_id")
        n_links = zeroifnull("n_links").alias("n_links")
        is_canonical = component_id.eqNullSafe(col("vec_id")).alias("kept")
        return materialize(
            clustered_df.select(
                "vec_id", n_links, component_id.alias("component_id"), is_canonical
            )
        )


def _with_space_and_digest(vectors_df: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` and, for valid rows, a ``digest`` of space and embedding."""
    is_valid = expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    )
    space = struct("label", F.size("embedding").alias("length"))
    hashes = (
        xxhash64(lit(seed), space, "embedding").alias(f"h{seed}") for seed in range(2)
    )
    return vectors_df.select(
        col("vec_id").cast("long"),
        space.alias("space"),
        "embedding",
        when(is_valid, struct(*hashes)).alias("digest"),
    )


def _index(
    hashed_df: DataFrame, settings: IndexSettings, workspace: Workspace
) -> DataFrame:
    """Deduplicate vectors and add ``node`` (the smallest id), ``copies`` and ``permutation``."""
    distinct_df = hashed_df.filter("digest IS NOT NULL").groupBy(
        "digest", "space", "embedding"
    )
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    distinct_df = workspace.materialize(distinct_df)
    pivots = distinct_df.sparkSession.sparkContext.broadcast(
        choose_pivots(distinct_df, settings)
    )
    nearest_pivots_udf = arrow_udf(
        lambda vectors: _nearest_pivots(vectors, pivots, settings), "array<int>"
    )
    return workspace.materialize(
        distinct_df.withColumn("permutation", nearest_pivots_udf("embedding"))
    )


def _assign_tiles(
    indexed_df: DataFrame, settings: IndexSettings, workspace: Workspace
) -> DataFrame:
    """Replicate each indexed vector to every ``tile`` that needs it, tagged with its ``chunk``.

    A posting list is only partitioned if that produces fewer rows, which is not the case when its
    members share all their pivots. The layout is computed on digests, and vectors are joined last.
    """
    listed_pivots = sort_array(F.slice("permutation", 1, settings.listed)).alias(
        "listed"
    )
    postings_df = indexed_df.select("digest", "space", listed_pivots)
    postings_df = postings_df.withColumn(
        "pivot", expr("explode(slice(listed, 1, size(listed) - 1))")
    )
    num_chunks = ceil(col("count") / settings.chunk_size)

    def partition_postings(posting_lists_df: DataFrame) -> DataFrame:
        partition_ids = expr(
            "array_distinct(transform(filter(listed, p -> p > pivot), p -> p % parts))"
        )
        partitioned_df = postings_df.join(
            posting_lists_df, _POSTING_LIST_KEYS
        ).withColumn("part", explode(partition_ids))
        # Use a single struct key, or Spark would keep all partitions of a list in its join task.
        return partitioned_df.select("digest", struct(*_PARTITION_KEYS).alias("place"))

    posting_lists_df = workspace.materialize(
        postings_df.groupBy(*_POSTING_LIST_KEYS).count().filter("count > 1")
    )
    partition_counts = array_compact(
        array(lit(1), when(num_chunks > 1, num_chunks * settings.listed))
    )
    layouts_df = partition_postings(
        posting_lists_df.select(
            *_POSTING_LIST_KEYS, explode(partition_counts).alias("parts")
        )
    )
    sizes_df = workspace.materialize(
        layouts_df.groupBy("place").count().withColumn("chunks", num_chunks)
    )
    costs_df = sizes_df.select("place.*", expr("count * chunks AS rows")).groupBy(
        *_POSTING_LIST_KEYS, "parts"
    )
    costs_df = costs_df.agg(F.sum("rows").alias("rows")).groupBy(*_POSTING_LIST_KEYS)
    best_layout_df = workspace.materialize(
        costs_df.agg(expr("min_by(parts, struct(rows, parts)) AS parts"))
    )

    assignments_df = (
        partition_postings(best_layout_df)
        .join(sizes_df.filter("count > 1"), "place")
        .join(indexed_df, "digest")
    )
    assignments_df = assignments_df.withColumn("chunk", expr("pmod(digest.h0, chunks)"))
    assignments_df = assignments_df.withColumn(
        "other", expr("explode(sequence(0, chunks - 1))")
    )
    tile_expr = "struct(place.*, least(chunk, other) AS low, greatest(chunk, other) AS high) AS tile"
    return assignments_df.selectExpr(
        tile_expr, "chunk", *indexed_df.drop("space").columns
    )


def _search(tiles: DataFrame, settings: IndexSettings) -> DataFrame:
    """Return each matched vector's ``links`` count and component ``root`` within each tile."""
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _link_tile(tile, settings),
        "digest struct<h0: long, h1: long>, node long, links long, root long",
    )


def choose_pivots(distinct_df: DataFrame, settings: IndexSettings) -> np.ndarray:
    """Select well-separated unit vectors from a bounded sample to use as pivots.

    The minimum separation is three times the threshold angle, capped at 60 degrees. Without it, a
    large near-duplicate cluster would supply many pivots, which its members would rank in random
    order. If only one pivot is selected, its negation is added, as candidates must share two.
    """
    num_vectors, dim = distinct_df.agg(count("*"), F.max("space.length")).first()
    if not num_vectors:
        return np.ones((1, 1), np.float32)
    sample_size = settings.pivots or math.ceil(2 * math.sqrt(num_vectors))
    sample_size = max(1, min(sample_size, MAX_PIVOT_COMPONENTS // dim))
    # Pre-filter by hash so Spark does not have to take the top rows of every partition.
    prefiltered_df = distinct_df.filter(
        col("digest.h1") / 2.0**64 + 0.5 <= (2 * sample_size + 50) / num_vectors
    )
    sample = (
        prefiltered_df.orderBy("digest.h1")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    candidates = _unit_vectors(sample.combine_chunks(), dim)
    max_similarity = math.cos(min(3 * math.acos(settings.threshold), math.pi / 3))
    num_pivots = 0
    for candidate in candidates:
        if (candidates[:num_pivots] @ candidate < max_similarity).all():
            candidates[num_pivots] = candidate
            num_pivots += 1
    return (
        candidates[:num_pivots].copy()
        if num_pivots > 1
        else np.array([candidates[0], -candidates[0]])
    )


def _to_scaled_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors as zero-padded rows, scaled by powers of two so squaring cannot overflow."""
    matrix = np.zeros((len(vectors), dim))
    has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dim)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(*(np.linalg.norm(side, axis=1) for side in (left, right)))
    )


def _nearest_pivots(
    vectors: pa.ListArray, pivots: Broadcast, settings: IndexSettings
) -> pa.Array:
    num_pivots, dim = pivots.value.shape
    k = min(settings.described, num_pivots)
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(num_pivots, dim))
    permutations = []
    for start in range(0, len(vectors), batch_size):
        distances = -(
            _unit_vectors(vectors[start : start + batch_size], dim) @ pivots.value.T
        )
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        permutations.append(
            np.take_along_axis(nearest, order, axis=1).astype(np.int32).ravel()
        )
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * k
    return pa.ListArray.from_arrays(offsets, np.concatenate(permutations))


def _link_tile(tile: pa.Table, settings: IndexSettings) -> pa.Table:
    tile_key = tile["tile"][0].as_py()
    is_low_chunk = tile["chunk"].to_numpy() == tile_key["low"]
    is_diagonal = tile_key["low"] == tile_key["high"]
    left = np.flatnonzero(is_low_chunk)
    right = left if is_diagonal else np.flatnonzero(~is_low_chunk)

    permutations = (
        tile["permutation"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    is_candidate = _count_shared_pivots(permutations, left, right) >= min(
        settings.shared, permutations.shape[1]
    )
    # A pair can appear in several tiles. To avoid double counting, count it only in its lowest
    # posting list, in the first partition with a shared pivot.
    listed_pivots = permutations[:, : settings.listed]
    is_second_pivot = listed_pivots > tile_key["pivot"]
    partition_ids = listed_pivots % tile_key["parts"]
    in_current_partition = is_second_pivot & (partition_ids == tile_key["part"])
    in_earlier_partition = (listed_pivots < tile_key["pivot"]) | (
        is_second_pivot & (partition_ids < tile_key["part"])
    )
    is_candidate &= (
        _count_shared_pivots(
            np.where(in_current_partition, listed_pivots, _NO_PIVOT), left, right
        )
        > 0
    )
    is_candidate &= (
        _count_shared_pivots(
            np.where(in_earlier_partition, listed_pivots, _NO_PIVOT), left, right
        )
        == 0
    )
    if is_diagonal:
        is_candidate = np.triu(is_candidate, 1)

    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    is_candidate = is_candidate[row_mask][:, column_mask]
    embeddings = tile["embedding"].combine_chunks()
    matrix = _to_scaled_matrix(embeddings, len(embeddings[0]))
    a, b = np.nonzero(
        is_candidate
        & (_cosine_similarities(matrix[left], matrix[right]) >= settings.threshold)
    )
    a, b = left[a], right[b]

    node_ids = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.bincount(np.r_[a, b], copy_counts[np.r_[b, a]], len(tile)).astype(
        np.int64
    )
    root_ids = node_ids[_component_roots(len(tile), a, b)]
    result = pa.table(
        {
            "digest": tile["digest"],
            "node": node_ids,
            "links": link_counts,
            "root": root_ids,
        }
    )
    return result.filter(link_counts > 0)


def _count_shared_pivots(
    pivot_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the pivots shared by each pair of ``left`` and ``right`` rows of ``pivot_ids``."""
    common_pivots = np.intersect1d(pivot_ids[left], pivot_ids[right])
    common_pivots = common_pivots[common_pivots != _NO_PIVOT]

    def build_incidence_matrix(permutations: np.ndarray) -> np.ndarray:
        rows, positions = np.nonzero(np.isin(permutations, common_pivots))
        matrix = np.zeros((len(permutations), len(common_pivots)), np.float32)
        matrix[rows, np.searchsorted(common_pivots, permutations[rows, positions])] = 1
        return matrix

    return (
        build_incidence_matrix(pivot_ids[left])
        @ build_incidence_matrix(pivot_ids[right]).T
    )


def _component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each of ``size`` nodes to the smallest node in its component, given edges ``(a, b)``."""
    roots = np.arange(size)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def link_recall(
    vectors_df: DataFrame,
    clusters_df: DataFrame,
    threshold: float = 0.98,
    probes: int = 2000,
) -> float:
    """Estimate the fraction of true links found by ``cluster_embeddings``, using a sample.

    At most ``probes`` vectors are broadcast and compared with all rows by brute force. Ids must be
    unique. Returns 1 if the sample has no true links.
    """
    valid_df = _with_space_and_digest(vectors_df).filter("digest IS NOT NULL")
    valid_df = valid_df.select("vec_id", xxhash64("space").alias("space"), "embedding")
    sample_df = materialize(valid_df.orderBy(xxhash64("vec_id")).limit(probes))
    num_found_links = (
        clusters_df.join(broadcast(sample_df), "vec_id")
        .agg(F.sum("n_links"))
        .first()[0]
    )
    sample_broadcast = vectors_df.sparkSession.sparkContext.broadcast(
        sample_df.toArrow().combine_chunks()
    )
    counts_df = valid_df.mapInArrow(
        partial(_count_true_links, sample_broadcast, threshold), "links long"
    )
    num_true_links = counts_df.agg(F.sum("links")).first()[0]
    return num_found_links / num_true_links if num_true_links else 1.0


def _count_true_links(
    sample: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (probes,) = sample.value.to_batches()
        slice_size = max(1, _MAX_SCORES_PER_BATCH // len(probes))
        for start in range(0, len(batch), slice_size):
            sides = probes, batch[start : start + slice_size]
            dim = max(
                pc.max(side["embedding"].value_lengths()).as_py() for side in sides
            )
            is_link = (
                _cosine_similarities(
                    *(_to_scaled_matrix(side["embedding"], dim) for side in sides)
                )
                >= threshold
            )
            is_link &= np.equal.outer(*(side["space"].to_numpy() for side in sides))
            is_link &= np.not_equal.outer(
                *(side["vec_id"].to_numpy() for side in sides)
            )
            yield pa.record_batch({"links": [np.count_nonzero(is_link)]})
