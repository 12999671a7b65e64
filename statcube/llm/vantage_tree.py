"""Vantage-point trees (Yianilos, 1993) in which every pair of close fingerprints shares a leaf.

A node partitions fingerprints by their Hamming distance from its vantage point. By the triangle
inequality, the distances of two close fingerprints differ by at most the radius. The inner branch
therefore also includes fingerprints up to one radius beyond its boundary, and all other pairs
across the boundary are pruned.

Distances over 64 bits concentrate around 32, so at radius 3 that overlap would be 29% at every
level. However, close fingerprints are within half the radius on at least one half of their bits, so
the tree forks into one subtree per half, where the overlap is 14%. Large groups of fingerprints
that cannot be split on one half fork again, using different half masks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from statcube.llm.batches import mix64

# Six masks that each select half of the 64 bits; each one bisects all the others.
_HALF_MASKS = (
    0x00000000FFFFFFFF,
    0x0000FFFF0000FFFF,
    0x00FF00FF00FF00FF,
    0x0F0F0F0F0F0F0F0F,
    0x3333333333333333,
    0x5555555555555555,
)
_ALL_BITS = (1 << 64) - 1
_VANTAGE_TRIALS = 4
# A split must prune 10% of the pairs. A fork doubles them, so it only pays off on large nodes.
_MAX_REMAINING_PAIR_RATIO = 0.9
_LEAVES_PER_FORK = 4
_LEAF_SIZE = 256
_PAIRS_PER_BATCH = 1 << 20


class _Split(NamedTuple):
    """A node's split rule. The default is a fork, which routes every fingerprint to both sides."""

    bits: int = 0
    vantage: int = 0
    inner_up_to: int = 0
    outer_from: int = 0

    def sides(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count(
            (fingerprints ^ np.uint64(self.vantage)) & np.uint64(self.bits)
        )
        return distances <= self.inner_up_to, distances >= self.outer_from


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree over 64-bit fingerprints.

    Node ``n`` measures distances on the mask ``bits[n]``; ``splits[n]`` holds its split rule and
    the index of its first child.
    """

    bits: list[int]
    splits: dict[int, tuple[_Split, int]]

    @classmethod
    def grow(
        cls, fingerprints: np.ndarray, radius: int, leaf_size: float, bits: int = 0
    ) -> "VantageTree":
        """Build a tree, splitting nodes down to ``leaf_size`` as long as that prunes pairs."""
        tree, stack = cls([bits], {}), [(0, fingerprints)]
        while stack:
            node, points = stack.pop()
            if len(points) <= leaf_size:
                continue
            split = _find_best_split(points, tree.bits[node], radius)
            child_masks = [tree.bits[node]] * 2
            if not split:
                is_large = len(points) > _LEAVES_PER_FORK * leaf_size
                split = _Split()
                child_masks = (
                    _find_splittable_halves(points, radius) if is_large else []
                )
            if child_masks:
                tree.splits[node] = split, len(tree.bits)
                sides = enumerate(split.sides(points), len(tree.bits))
                stack += [(child, points[side]) for child, side in sides]
                tree.bits.extend(child_masks)
        return tree

    def route(self, fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty leaf with the indices of the ``fingerprints`` routed to it."""
        stack = [(0, np.arange(len(fingerprints)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) and node in self.splits:
                split, first_child = self.splits[node]
                sides = enumerate(split.sides(fingerprints[indices]), first_child)
                stack += [(child, indices[side]) for child, side in sides]
            elif len(indices):
                yield node, indices


def find_close_pairs(
    fingerprints: np.ndarray, radius: int, bits: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs ``i < j`` of fingerprints within ``radius``, in bounded batches.

    A pair may be yielded more than once. If ``bits`` is the mask of another tree's leaf, pairs that
    are far apart on those bits may be skipped, since that tree's other leaves cover them.
    """
    for _, indices in VantageTree.grow(fingerprints, radius, _LEAF_SIZE, bits).route(
        fingerprints
    ):
        points = fingerprints[indices]
        batch_size = _PAIRS_PER_BATCH // len(indices) + 1
        for start in range(0, len(indices), batch_size):
            is_close = (
                np.bitwise_count(
                    points[start : start + batch_size, None] ^ points[start:]
                )
                <= radius
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(points) - start)
            if (is_ordered := left < right).any():
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]


def _find_splittable_halves(fingerprints: np.ndarray, radius: int) -> list[int]:
    """Return two complementary half masks that both allow a split, or an empty list."""
    mask_pairs = ([mask, mask ^ _ALL_BITS] for mask in _HALF_MASKS)
    return next(
        (
            pair
            for pair in mask_pairs
            if all(_find_best_split(fingerprints, x, radius) for x in pair)
        ),
        [],
    )


def _find_best_split(fingerprints: np.ndarray, bits: int, radius: int) -> _Split | None:
    """Return the split that leaves the fewest candidate pairs, or ``None`` if none prunes enough.

    Tries every boundary for a few vantage points. Vantage points are hashed fingerprints, because
    points sampled directly from a dense cluster would all lie near its center.
    """
    best_split = None
    min_pairs = _MAX_REMAINING_PAIR_RATIO * len(fingerprints) ** 2
    overlap = radius // 2
    for vantage in mix64(
        fingerprints[:: len(fingerprints) // _VANTAGE_TRIALS + 1]
        + np.uint64(len(fingerprints))
    ):
        distances = np.bitwise_count((fingerprints ^ vantage) & np.uint64(bits))
        cumulative_counts = np.cumsum(np.bincount(distances, minlength=64 + overlap))
        pair_counts = (
            cumulative_counts[overlap:] ** 2
            + (len(fingerprints) - cumulative_counts[:64]) ** 2
        )
        boundary = int(pair_counts.argmin())
        if pair_counts[boundary] < min_pairs:
            best_split = _Split(bits, int(vantage), boundary + overlap, boundary + 1)
            min_pairs = pair_counts[boundary]
    return best_split
