"""An R-tree over the count vectors of sets (Zhang et al., "An Efficient Framework for Exact Set Similarity Search
using Tree Structure Indexes", 2017).

Tokens are hashed into groups, and each set is represented by its token count per group. The sum of the element-wise
minima of two vectors is an upper bound on the overlap of their sets. Applied to the upper corners of two bounding
boxes, the same bound holds for all points they contain.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 8
# The bound prunes unrelated sets once each group holds at most about this many tokens.
TOKENS_PER_GROUP = 4
_COORDINATES_PER_BATCH = 1 << 21


class _Boxes(NamedTuple):
    """The bounding boxes of one tree level. The children of node i start at index i * FANOUT in the level below."""

    upper_corner: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Boxes":
        child_starts = np.arange(0, len(self.smallest), FANOUT)
        return _Boxes(
            np.maximum.reduceat(self.upper_corner, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
        )


def count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one count vector per set from the concatenated token hashes of all sets."""
    num_groups = max(int(sizes.mean()) // TOKENS_PER_GROUP, FANOUT)
    cells = np.repeat(np.arange(len(sizes)) * num_groups, sizes) + (
        tokens % np.uint64(num_groups)
    ).astype(np.int64)
    counts = np.bincount(cells, minlength=len(sizes) * num_groups)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(
        len(sizes), num_groups
    )


def is_similar(overlap: np.ndarray, total_size: np.ndarray, percent: int) -> np.ndarray:
    """Return whether sets with this overlap and combined size have a Jaccard similarity of at least ``percent``."""
    return 100 * overlap >= percent * (total_size - overlap)


class CountTree:
    """A packed R-tree, bulk-loaded top-down by splitting the points along the axis of highest variance."""

    def __init__(self, points: np.ndarray) -> None:
        self._order = _packing_order(points, np.arange(len(points)))
        sizes = points.sum(axis=1, dtype=np.int64)[self._order]
        self._levels = [_Boxes(points[self._order], sizes, sizes)]
        while len(self._levels[-1].smallest) > FANOUT:
            self._levels.append(self._levels[-1].parents())

    def join(
        self, other: "CountTree", percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs that pass the similarity bound. A self-join yields each pair once."""
        height = max(len(self._levels), len(other._levels))
        for tree in (self, other):
            while len(tree._levels) < height:
                tree._levels.append(tree._levels[-1].parents())
        root = np.zeros(1, np.int64)
        return self._join_children(other, height - 1, root, root, percent)

    def _join_children(
        self,
        other: "CountTree",
        level: int,
        left_parents: np.ndarray,
        right_parents: np.ndarray,
        percent: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        boxes = self._levels[level]
        other_boxes = other._levels[level]
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
        batch_size = max(
            _COORDINATES_PER_BATCH // (FANOUT**2 * boxes.upper_corner.shape[1]), 1
        )
        for start in range(0, len(left_parents), batch_size):
            left = (
                left_parents[start : start + batch_size, None] * FANOUT + left_offsets
            ).ravel()
            right = (
                right_parents[start : start + batch_size, None] * FANOUT + right_offsets
            ).ravel()
            is_valid = (left < len(boxes.smallest)) & (
                right < len(other_boxes.smallest)
            )
            if other is self:
                is_valid &= left <= right if level else left < right
            left, right = left[is_valid], right[is_valid]
            overlap = np.minimum(
                boxes.upper_corner[left], other_boxes.upper_corner[right]
            ).sum(axis=1, dtype=np.int64)
            overlap = np.minimum(
                overlap, np.minimum(boxes.largest[left], other_boxes.largest[right])
            )
            is_candidate = is_similar(
                overlap, boxes.smallest[left] + other_boxes.smallest[right], percent
            )
            if level:
                yield from self._join_children(
                    other, level - 1, left[is_candidate], right[is_candidate], percent
                )
            else:
                yield self._order[left[is_candidate]], other._order[right[is_candidate]]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    if len(indices) <= FANOUT:
        return indices
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _packing_order(points, indices[:split]),
            _packing_order(points, indices[split:]),
        ]
    )
