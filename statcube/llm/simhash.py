"""Sliding-window SimHash fingerprints and exact Hamming-distance search."""

from dataclasses import dataclass

import numpy as np

from statcube.llm.batches import lengths_to_offsets, concat_ranges, iter_weighted_slices

NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_PROBES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class BitSums:
    """Prefix sums for each of the 64 bits in a sequence of feature hashes.

    Several counters are packed into each machine word. They can overflow into each other, but the
    difference between two rows is still exact as long as the window's counts fit the counter dtype.
    """

    sums: np.ndarray
    counter: np.dtype

    @classmethod
    def of(cls, features: np.ndarray, max_width: int) -> "BitSums":
        """Build prefix sums for fingerprinting windows of up to ``max_width`` features."""
        counter_dtype = np.min_scalar_type(max_width)
        bits = np.unpackbits(
            np.concatenate([np.zeros(1, np.uint64), features]).view(np.uint8)
        )
        packed_counters = (
            bits.reshape(-1, 64).astype(counter_dtype, copy=False).view(np.uint64)
        )
        return cls(np.cumsum(packed_counters, axis=0), counter_dtype)

    def sliding(self, width: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of ``width`` features."""
        return self._majority(self.sums[width:] - self.sums[:-width], width // 2)

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each ``[start, stop)`` window."""
        return self._majority(
            self.sums[stops] - self.sums[starts], (stops - starts)[:, None] // 2
        )

    def _majority(self, counts: np.ndarray, threshold: np.ndarray | int) -> np.ndarray:
        return np.packbits((counts.view(self.counter) > threshold).ravel()).view(
            np.uint64
        )


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) to find every fingerprint within ``radius``.

    By the pigeonhole principle, two fingerprints within ``radius`` differ by at most
    ``(radius - b) // 4`` bits in some 16-bit block ``b``. Each block therefore has a lookup table
    mapping every block value to the indexed fingerprints whose block is within that distance of it.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block in range(min(NUM_BLOCKS, radius + 1)):
            flip_masks = values[
                np.bitwise_count(values) <= (radius - block) // NUM_BLOCKS
            ]
            neighbours = (
                _extract_block(fingerprints, block)[:, None] ^ flip_masks
            ).ravel()
            counts = np.bincount(neighbours, minlength=_BLOCK_VALUES)
            postings = (
                np.argsort(neighbours, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            self.tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return probe indices, stored indices and distances for all pairs within the radius."""
        pair_keys = [np.zeros(0, np.int64)]
        for block, (has_postings, offsets, postings) in enumerate(self.tables):
            values = _extract_block(probes, block).astype(np.intp)
            hit_idx = np.flatnonzero(has_postings.take(values))
            values = values.take(hit_idx)
            starts = offsets.take(values)
            counts = offsets[1:].take(values) - starts
            for lo, hi in iter_weighted_slices(counts, _PROBES_PER_BATCH):
                probe_idx = np.repeat(hit_idx[lo:hi], counts[lo:hi])
                stored_idx = postings.take(concat_ranges(starts[lo:hi], counts[lo:hi]))
                distances = np.bitwise_count(
                    probes.take(probe_idx) ^ self.fingerprints.take(stored_idx)
                )
                matches = np.flatnonzero(distances <= self.radius)
                pair_keys.append(
                    probe_idx[matches] * len(self.fingerprints) + stored_idx[matches]
                )
        probe_idx, stored_idx = np.divmod(
            np.unique(np.concatenate(pair_keys)), len(self.fingerprints)
        )
        return (
            probe_idx,
            stored_idx,
            np.bitwise_count(probes[probe_idx] ^ self.fingerprints[stored_idx]),
        )


def _extract_block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block::NUM_BLOCKS]
