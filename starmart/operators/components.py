"""Connected components by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration maps every node to its neighbour with the lowest pseudo-random rank and contracts the
graph to those representatives. The graph shrinks by a constant factor each time, so the number of
iterations is logarithmic in its size rather than proportional to its diameter.

Each iteration first reduces the edges to star graphs within partitions of a million edges. This has
little effect while the graph is large, but avoids a long tail of iterations over very few edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from starmart.operators.joins import look_up
from starmart.storage.scratch import Workspace, materialize

_EDGES_PER_TASK = 1_000_000
# Equivalent to _EDGES_PER_TASK edges at Spark's default Arrow batch size.
_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge ``(a, b)`` to another node.

    A component is labelled with one of its nodes. Every step is either an aggregation with a
    map-side combine or a join of two materialized tables, so high-degree nodes are not a
    bottleneck, and losing an executor recomputes at most one iteration.
    """
    with Workspace(edges.sparkSession) as scratch:
        edges = scratch.materialize(_normalize_edges(edges))
        edge_count, mappings = edges.count(), []
        for seed in count():
            edges = scratch.materialize(
                _to_local_stars(edges.coalesce(edge_count // _EDGES_PER_TASK + 1), seed)
            )
            mappings.append(scratch.materialize(_representatives(edges, seed)))
            edges = scratch.materialize(
                _normalize_edges(_contract(edges, mappings[-1]))
            )
            edge_count = edges.count()
            if not edge_count:
                break
        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined = look_up(
                mapping,
                labels,
                {"component": "node"},
                {"later": "component"},
                keep_misses=True,
            )
            labels = joined.selectExpr(
                "node", "coalesce(later, component) AS component"
            )
        return materialize(labels)


def linked_groups(
    links: DataFrame, member: str, shared: str, group: str
) -> tuple[DataFrame, DataFrame]:
    """Group members that are connected through shared keys, such as books or addresses.

    Returns the distinct members and the distinct shared keys, each with its ``group`` label.
    Members are linked to the lowest member of each shared key rather than pairwise, so a key
    shared by n members produces n edges instead of n squared.
    """
    links = materialize(links.select(member, shared))
    anchors = materialize(links.groupBy(shared).agg(F.min(member).alias("anchor")))
    edges = links.join(anchors, shared).selectExpr(f"{member} AS a", "anchor AS b")
    labels = connected_components(edges)

    def assign_group(df: DataFrame, node: str, key_column: str) -> DataFrame:
        joined = look_up(
            df, labels, {node: "node"}, {"component": "component"}, keep_misses=True
        )
        return joined.select(key_column, coalesce("component", node).alias(group))

    members = links.select(member).distinct()
    return assign_group(members, member, member), assign_group(
        anchors, "anchor", shared
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""
    rank = partial(_rank, seed=seed)
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({rank('a')} <= {rank('b')}, a, b) AS better",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(better, {rank('better')})").alias("component")
    )


def _contract(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    edges = look_up(edges, representatives, {"a": "node"}, {"new_a": "component"})
    edges = look_up(edges, representatives, {"b": "node"}, {"new_b": "component"})
    return edges.selectExpr("new_a AS a", "new_b AS b")


def _to_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each partition-local component with a star centred on its lowest-ranked node."""

    # Closures are serialized with the task, so executors do not need this package installed.
    def build_stars(chunk: pa.Table) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (column.to_numpy() for column in chunk.columns)
        _, first_indices, endpoints = np.unique(
            np.r_[rank_a, rank_b], return_index=True, return_inverse=True
        )
        nodes = np.r_[a, b][first_indices]
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        is_leaf = nodes[root] != nodes
        return pa.record_batch({"a": nodes[root][is_leaf], "b": nodes[is_leaf]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
            yield build_stars(pa.Table.from_batches(chunk))

    # The hash is a bijection on 64-bit integers, so a rank uniquely identifies its node.
    ranked = edges.selectExpr(
        "a", "b", f"{_rank('a', seed)} AS x", f"{_rank('b', seed)} AS y"
    )
    return ranked.mapInArrow(process_partition, edges.schema)


def _rank(node: str, seed: int) -> str:
    return f"xxhash64({seed}, bigint({node}))"
