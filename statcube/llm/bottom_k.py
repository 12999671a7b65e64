"""Shingle sets, bottom-k sketches and pairwise overlaps within a single bounded-size tile."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statcube.llm.batches import (
    Words,
    hash_ngrams,
    concat_ranges,
    find_run_starts,
    iter_weighted_slices,
)

_MAX_PAIRS_PER_BATCH = 1 << 21
_MAX_CELLS_PER_BATCH = 1 << 22


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, shingle_size).view(np.int64)
    shingle_sets = []
    for start, stop in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if stop - start >= shingle_size:
            sorted_shingles = np.sort(shingles[start : stop - shingle_size + 1])
            shingle_sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
        else:
            shingle_sets.append(
                hash_ngrams(hashes[start:stop], max(stop - start, 1)).view(np.int64)
            )
    return shingle_sets


def count_pairwise_overlaps(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of the sets in ``values``; ``[i, j]`` is valid for i < j.

    Short posting lists are enumerated pair by pair, and long ones use an incidence matrix product.
    """
    n = len(sizes)
    order = np.argsort(values, kind="stable")
    set_ids = np.repeat(np.arange(n, dtype=np.int32), sizes)[order]
    starts = find_run_starts(values[order])
    lengths = np.diff(starts, append=len(values))
    is_long = lengths > max(1, n // 32)
    overlaps = np.zeros((n, n), np.int32)

    long_starts = starts[is_long]
    long_lengths = lengths[is_long]
    for lo, hi in iter_weighted_slices(
        np.full(len(long_starts), n), _MAX_CELLS_PER_BATCH
    ):
        incidence = np.zeros((hi - lo, n), np.float32)
        members = set_ids[concat_ranges(long_starts[lo:hi], long_lengths[lo:hi])]
        incidence[np.repeat(np.arange(hi - lo), long_lengths[lo:hi]), members] = 1
        overlaps += (incidence.T @ incidence).astype(np.int32)

    is_short = ~is_long & (lengths > 1)
    positions = concat_ranges(starts[is_short], lengths[is_short])
    pair_counts = (
        np.repeat((starts + lengths)[is_short], lengths[is_short]) - positions - 1
    )
    for lo, hi in iter_weighted_slices(pair_counts, _MAX_PAIRS_PER_BATCH):
        left_ids = np.repeat(set_ids[positions[lo:hi]], pair_counts[lo:hi])
        np.add.at(
            overlaps.ravel(),
            left_ids * n
            + set_ids[concat_ranges(positions[lo:hi] + 1, pair_counts[lo:hi])],
            1,
        )
    return overlaps


def estimate_jaccard(
    values: np.ndarray, sizes: np.ndarray, is_complete: np.ndarray
) -> np.ndarray:
    """Estimate pairwise Jaccard similarity from bottom-k sketches; ``[i, j]`` is valid for i < j.

    Every hash of both sets is known up to the smaller of the two sketches' maximum values, so those
    hashes are a uniform sample of the union. A sketch flagged ``is_complete`` imposes no cutoff.
    """
    n = len(sizes)
    cutoffs = np.where(
        is_complete, np.iinfo(np.int64).max, values[np.cumsum(sizes) - 1]
    )
    cutoff_order = np.argsort(cutoffs)
    sample_sizes = np.zeros((n, n), np.int32)
    np.add.at(
        sample_sizes,
        (np.repeat(np.arange(n), sizes), cutoffs[cutoff_order].searchsorted(values)),
        1,
    )
    sample_sizes = sample_sizes.cumsum(axis=1, dtype=np.int32)[
        :, np.argsort(cutoff_order)
    ]
    overlaps = count_pairwise_overlaps(values, sizes)
    return np.divide(
        overlaps, sample_sizes + sample_sizes.T - overlaps, dtype=np.float32
    )


def exact_jaccard_adjacency(sets: list[np.ndarray], threshold_pct: int) -> np.ndarray:
    """Return an adjacency matrix of sets with at least ``threshold_pct``% Jaccard similarity."""
    sizes = np.array([len(values) for values in sets])
    overlaps = count_pairwise_overlaps(np.concatenate(sets), sizes)
    adjacency = np.zeros(overlaps.shape, bool)
    for i, size in enumerate(sizes[:-1]):
        intersection = overlaps[i, i + 1 :].astype(np.int64)
        adjacency[i, i + 1 :] = 100 * intersection >= threshold_pct * (
            size + sizes[i + 1 :] - intersection
        )
    return adjacency | adjacency.T


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
