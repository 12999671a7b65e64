"""Determine which pieces of a BPE model can be adjacent in a tokenization.

Applying a model's merges to a text yields the unique sequence of pieces in which every adjacent
pair, when re-encoded from its characters, produces the same two pieces. This constraint is local,
so a search over the piece lattice can enforce it.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd

from statcube.llm.batches import lengths_to_offsets

MAX_PIECE_BYTES = 64


@dataclass(frozen=True)
class MergeOrder:
    """The merge stages that build each piece from its characters, and the rank of every merge.

    A piece's stages begin at ``starts[piece]``. Each stage records its leftmost and rightmost
    pieces and the rank of the next merge. ``is_reachable`` is true if the final stage is the piece
    itself.
    """

    starts: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    next_ranks: np.ndarray
    is_reachable: np.ndarray
    joins: pd.Index
    join_ranks: np.ndarray

    @classmethod
    def of(
        cls, ids: Mapping[str, int], ranks: Mapping[str, float], n_ids: int
    ) -> "MergeOrder":
        """Build from the id and rank of each text piece. Other ids, e.g. raw bytes, never merge."""
        if any(len(piece.encode()) > MAX_PIECE_BYTES for piece in ids):
            raise ValueError(
                f"BPE pieces of over {MAX_PIECE_BYTES} bytes are not supported"
            )
        stages = [[(piece, piece, math.inf)] for piece in range(n_ids)]
        pair_ranks = {}
        for piece, piece_id in ids.items():
            stages[piece_id] = list(_iter_merge_stages(piece, ids, ranks))
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    pair_ranks[ids[piece[:split]] << 32 | ids[piece[split:]]] = ranks[
                        piece
                    ]
        starts = lengths_to_offsets([len(piece_stages) for piece_stages in stages])
        heads, tails, next_ranks = map(
            np.array, zip(*(stage for piece_stages in stages for stage in piece_stages))
        )
        is_reachable = heads[starts[1:] - 1] == np.arange(n_ids)
        pair_keys = pd.Index(pair_ranks, dtype=np.int64)
        merge_ranks = np.array([*pair_ranks.values(), math.inf])
        return cls(
            starts, heads, tails, next_ranks, is_reachable, pair_keys, merge_ranks
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether both pieces of each pair form before any merge crosses their boundary.

        Among merges of equal rank, the leftmost is applied first.
        """
        pair_codes, pairs = pd.factorize(left.astype(np.int64) << 32 | right)
        left, right = np.divmod(pairs, 1 << 32)
        is_compatible = self.is_reachable[left] & self.is_reachable[right]
        active_pairs = np.flatnonzero(is_compatible)
        i = self.starts[left[active_pairs]]
        j = self.starts[right[active_pairs]]
        while len(active_pairs):
            boundary_rank = self.join_ranks[
                self.joins.get_indexer(self.tails[i] << 32 | self.heads[j])
            ]
            left_rank = self.next_ranks[i]
            right_rank = self.next_ranks[j]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_compatible[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & np.isfinite(
                np.minimum(left_rank, right_rank)
            )
            i = i + (left_rank <= right_rank)
            j = j + (left_rank > right_rank)
            active_pairs = active_pairs[is_active]
            i = i[is_active]
            j = j[is_active]
        return is_compatible[pair_codes]


def _iter_merge_stages(
    piece: str, ids: Mapping[str, int], ranks: Mapping[str, float]
) -> Iterator[tuple[int, int, float]]:
    parts = list(piece)
    while True:
        pair_ranks = [ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
        rank = min(pair_ranks, default=math.inf)
        yield ids[parts[0]], ids[parts[-1]], rank
        if rank == math.inf:
            return
        index = pair_ranks.index(rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
