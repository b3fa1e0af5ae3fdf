"""An R-tree over count vectors, for a set similarity self-join within one bounded-size tile.

Each set's tokens are hashed into buckets, and the bucket counts form a vector (Zhang et al., "An
efficient framework for exact set similarity search using tree structure indexes", ICDE 2017). The
overlap of two sets is at most the sum of their element-wise minima. Replacing one vector with the
upper corner of a bounding box bounds the overlap with every set in that box, which allows whole
subtrees to be pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 8
LEAF_SIZE = 16

# Exact similarity check for two sets, given their indices in the tile.
Verifier = Callable[[int, int], bool]


class _BoundingBox(NamedTuple):
    """A tree node with the statistics used for pruning; ``children`` is empty for a leaf."""

    upper_corner: np.ndarray
    least_size: int
    most_reach: int
    members: np.ndarray
    children: list


class CountTree:
    """Index for finding pairs of sets with a Jaccard similarity of at least ``threshold_pct``%.

    ``counts`` has one count vector per row. ``max_overlaps`` is an additional upper bound on each
    set's overlap with any other. Only pairs with at least one set in the ``probes`` mask are
    considered.
    """

    def __init__(
        self,
        counts: np.ndarray,
        max_overlaps: np.ndarray,
        probes: np.ndarray,
        threshold_pct: int,
    ) -> None:
        self._counts = counts
        self._reaches = max_overlaps
        self._is_probe = probes
        self._sizes = counts.sum(axis=1, dtype=np.int64)
        self._percent = threshold_pct
        self._root = self._pack(np.arange(len(counts)))

    def all_links(self, verify: Verifier) -> Iterator[tuple[int, int]]:
        """Yield each pair that passes both the overlap bound and ``verify``, exactly once."""
        for member, probes in self._search(self._root, np.flatnonzero(self._is_probe)):
            yield from (
                (member, p)
                for p in self._survivors(member, probes)
                if verify(member, p)
            )

    def components(self, verify: Verifier) -> np.ndarray:
        """Return the connected component label of each set.

        Already connected pairs are skipped, so n near duplicates need about n ``verify`` calls.
        """
        labels = np.arange(len(self._counts))
        for member, probes in self._search(
            self._root, np.flatnonzero(self._is_probe), labels
        ):
            for probe in self._survivors(
                member, probes[labels[probes] != labels[member]]
            ):
                if labels[probe] != labels[member] and verify(member, probe):
                    labels[labels == labels[probe]] = labels[member]
        return labels

    def _pack(self, members: np.ndarray) -> _BoundingBox:
        """Bulk-load top-down by halving the largest partition along its widest dimension."""
        partitions = [members]
        while len(partitions) < FANOUT and len(partitions[0]) > LEAF_SIZE:
            partition = partitions.pop(0)
            spreads = np.ptp(self._counts[partition], axis=0)
            split_by_size = np.ptp(self._sizes[partition]) > spreads.max()
            sort_keys = (
                self._sizes[partition]
                if split_by_size
                else self._counts[partition, spreads.argmax()]
            )
            partitions += np.array_split(
                partition[np.argsort(sort_keys, kind="stable")], 2
            )
        children = (
            [self._pack(partition) for partition in partitions]
            if len(partitions) > 1
            else []
        )
        upper_corner = self._counts[members].max(axis=0)
        min_size = self._sizes[members].min()
        max_overlap = self._reaches[members].max()
        return _BoundingBox(upper_corner, min_size, max_overlap, members, children)

    def _search(
        self, box: _BoundingBox, probes: np.ndarray, labels: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set under ``box`` with the probes that were not pruned on the path to it."""
        if labels is not None and np.ptp(labels[box.members]) == 0:
            probes = probes[labels[probes] != labels[box.members[0]]]
        if box is not self._root:
            slack = self._slack(
                probes, box.upper_corner, box.least_size, box.most_reach
            )
            probes = probes[slack >= 0]
        if not len(probes):
            return
        for child in box.children:
            yield from self._search(child, probes, labels)
        if not box.children:
            for member in box.members.tolist():
                yield member, (
                    probes[probes < member] if self._is_probe[member] else probes
                )

    def _survivors(self, member: int, probes: np.ndarray) -> list[int]:
        """Return the probes that pass the overlap bound for ``member``, by descending slack."""
        if not len(probes):
            return []
        member_bounds = self._counts[member], self._sizes[member], self._reaches[member]
        slack = self._slack(probes, *member_bounds)
        candidate_indices = np.flatnonzero(slack >= 0)
        return probes[
            candidate_indices[np.argsort(-slack[candidate_indices], kind="stable")]
        ].tolist()

    def _slack(
        self,
        probes: np.ndarray,
        upper_corner: np.ndarray,
        min_size: int,
        max_overlap: int,
    ) -> np.ndarray:
        """Return how far the overlap bound exceeds the required overlap, in arbitrary units."""
        overlap = np.minimum(self._counts[probes], upper_corner).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(overlap, np.minimum(self._reaches[probes], max_overlap))
        return 100 * overlap - self._percent * (
            self._sizes[probes] + np.maximum(min_size, overlap) - overlap
        )
