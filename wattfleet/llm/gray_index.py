"""A Gray-order hierarchical index over the fingerprints of one task (the HA-index of Tang et al., 2015).

Fingerprints that are adjacent in Gray order share many bits. Each node covers a contiguous range of them and stores
only their common bits: a *mask* of the bit positions and the *pattern* of values at those positions.
"""

from collections.abc import Iterator

import numpy as np

_ALL_BITS = np.uint64(2**64 - 1)

# Maximum number of node pairs expanded at once. Bounds search memory regardless of fingerprint density.
_PAIR_BATCH_SIZE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A binary tree whose leaves, ``codes``, are the distinct fingerprints in Gray order."""

    def __init__(self, fingerprints: np.ndarray):
        codes = np.unique(fingerprints)
        self.codes = codes[np.argsort(gray_rank(codes))]
        masks = np.full(len(codes), _ALL_BITS)
        patterns = self.codes
        self._levels = [(masks, patterns)]
        while len(masks) > 1:
            left = np.arange(0, len(masks), 2)
            right = np.minimum(left + 1, len(masks) - 1)
            masks = masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            patterns = patterns[left] & masks
            self._levels.append((masks, patterns))

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs ``(i, j)``, ``i < j``, for all codes within Hamming distance ``radius``.

        This is a self-join of the tree. The distance between two nodes' patterns is a lower bound on the distance
        between their descendants, so a node pair is pruned as soon as it exceeds the radius.
        """
        root = np.zeros(min(1, len(self.codes)), np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            level, left, right = stack.pop()
            masks, patterns = self._levels[level]
            within_radius = (
                np.bitwise_count(
                    (patterns[left] ^ patterns[right]) & masks[left] & masks[right]
                )
                <= radius
            )
            left = left[within_radius]
            right = right[within_radius]
            if level == 0:
                yield left[left < right], right[left < right]
                continue
            left = (2 * left[:, None] + (0, 0, 1, 1)).ravel()
            right = (2 * right[:, None] + (0, 1, 0, 1)).ravel()
            valid_pairs = np.flatnonzero(
                (left <= right) & (right < len(self._levels[level - 1][0]))
            )
            for start in range(0, len(valid_pairs), _PAIR_BATCH_SIZE):
                batch = valid_pairs[start : start + _PAIR_BATCH_SIZE]
                stack.append((level - 1, left[batch], right[batch]))

    def leaders(self, radius: int) -> np.ndarray:
        """Return each code's representative: the first code, in Gray order, of its connected component."""
        parent = np.arange(len(self.codes))
        for left, right in self.links(radius):
            while (unmerged := parent[left] != parent[right]).any():
                left = parent[left[unmerged]]
                right = parent[right[unmerged]]
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
        return self.codes[parent]
