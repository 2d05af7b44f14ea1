"""BK-trees (Burkhard and Keller, 1973) over one shard's 64-bit fingerprints, as flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# An edge is encoded as parent * _STRIDE + distance, which leaves room for any radius on both sides.
_STRIDE = 128
_BITS = 64
_PROBE_BATCH_SIZE = 256


@dataclass(frozen=True)
class BKTrees:
    """One BK-tree per distinct value of ``prints & mask``, rooted at its first fingerprint.

    Nodes are indices into `prints`. A node has at most one child per Hamming distance, and every
    node in that child's subtree is at this distance from it. `edges` is sorted, and `children`
    holds the target node of each edge.
    """

    mask: int
    prints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, fingerprints: np.ndarray, mask: int) -> BKTrees:
        """Build the trees by bulk-inserting all fingerprints, one level at a time."""
        nodes = np.arange(len(fingerprints))
        edge_to = np.full(len(fingerprints), -1)
        _, first_indices, inverse = np.unique(
            fingerprints & mask, return_index=True, return_inverse=True
        )
        parents = first_indices[inverse]
        while (pending := nodes != parents).any():
            nodes, parents = nodes[pending], parents[pending]
            edges = parents * _STRIDE + hamming_distance(
                fingerprints[nodes], fingerprints[parents]
            )
            edge_to[nodes] = edges
            _, first_indices, inverse = np.unique(
                edges, return_index=True, return_inverse=True
            )
            parents = nodes[first_indices][inverse]
        children = np.argsort(edge_to)[np.count_nonzero(edge_to < 0) :]
        return cls(mask, fingerprints, edge_to[children], children)

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (probe, node) indices of all pairs within `radius` whose masked bits match.

        From a node at distance d, only the edges from d - `radius` to d + `radius` are followed.
        """
        buckets, roots = np.unique(self.prints & self.mask, return_index=True)
        first_child, child_distances = self._children_by_distance()
        edge_distances = np.arange(_BITS)
        deltas = edge_distances - np.arange(_BITS + 1)[:, None]
        bits = _bit_mask(edge_distances)
        below_range = (deltas < -radius) @ bits
        in_range = (abs(deltas) <= radius) @ bits
        candidate_probes = np.flatnonzero(np.isin(probes & self.mask, buckets))
        for start in range(0, len(candidate_probes), _PROBE_BATCH_SIZE):
            probe = candidate_probes[start : start + _PROBE_BATCH_SIZE]
            node = roots[np.searchsorted(buckets, probes[probe] & self.mask)]
            while len(probe):
                distance = hamming_distance(probes[probe], self.prints[node]).astype(
                    np.intp
                )
                is_match = distance <= radius
                yield probe[is_match], node[is_match]
                child_masks = child_distances[node]
                child_starts = first_child[node] + np.bitwise_count(
                    child_masks & below_range[distance]
                )
                counts = np.bitwise_count(child_masks & in_range[distance]).astype(
                    np.intp
                )
                probe = np.repeat(probe, counts)
                offsets = np.repeat(child_starts - (np.cumsum(counts) - counts), counts)
                node = self.children[np.arange(len(probe)) + offsets]

    def _children_by_distance(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's start offset in `children` and a bitmask of its child distances."""
        parents, distances = np.divmod(self.edges, _STRIDE)
        child_masks = np.zeros(len(self.prints), np.uint64)
        np.add.at(child_masks, parents, _bit_mask(distances))
        return np.searchsorted(parents, np.arange(len(self.prints))), child_masks


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << positions.astype(np.uint64)
