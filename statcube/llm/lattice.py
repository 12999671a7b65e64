"""Tokenization lattice with a forward Viterbi pass and a backward A* search for n-best paths.

Scores are integers, so ties are exact. Positions are byte offsets into the concatenated words.
For BPE models, an edge that cannot follow the best path to its start is penalized by
``DEPARTURE_COST``.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from statcube.llm.batches import lengths_to_offsets, concat_ranges, iter_weighted_slices
from statcube.llm.merge_order import MergeOrder
from statcube.llm.pieces import DEPARTURE_COST, NO_PIECE, UNREACHABLE_SCORE, Vocabulary

_MAX_PAIRS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Edges:
    """All occurrences of vocabulary pieces in the words, sorted by end position and then length.

    The edges ending at position ``p`` are ``first[p]:first[p + 1]``. ``is_cut`` marks cut points:
    positions that no edge spans, so every path must pass through them.
    """

    pieces: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    is_cut: np.ndarray

    @classmethod
    def over(
        cls, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
    ) -> "Edges":
        """Build the edges with a vectorized trie traversal starting at every character.

        Characters that have no piece of their own use byte fallback.
        """
        is_inside_word = np.ones(len(data) + 1, bool)
        is_inside_word[offsets] = False
        char_starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        char_widths = np.diff(char_starts, append=len(data))
        has_piece = np.zeros(len(char_starts), bool)
        active = np.arange(len(char_starts))
        states = np.zeros(len(char_starts), np.int64)
        matches = []
        while len(active):
            length = len(matches) + 1
            states = vocabulary.advance(
                states, data.take(char_starts.take(active) + length - 1)
            )
            pieces = vocabulary.piece_of_state.take(states)
            matched = active[pieces != NO_PIECE]
            pieces = pieces[pieces != NO_PIECE]
            has_piece[matched[char_widths.take(matched) == length]] = True
            matches.append(
                (pieces, char_starts.take(matched), char_starts.take(matched) + length)
            )
            can_extend = (states > 0) & is_inside_word.take(
                char_starts.take(active) + length
            )
            active = active[can_extend]
            states = states[can_extend]
        fallback_positions = concat_ranges(
            char_starts[~has_piece], char_widths[~has_piece]
        )
        matches.insert(
            0,
            (
                vocabulary.byte_ids[data[fallback_positions]],
                fallback_positions,
                fallback_positions + 1,
            ),
        )

        pieces, begins, ends = (
            np.concatenate(part, dtype=np.int32) for part in zip(*matches)
        )
        order = np.argsort(ends, kind="stable")
        pieces = pieces.take(order)
        begins = begins.take(order)
        ends = ends.take(order)
        edge_offsets = lengths_to_offsets(np.bincount(ends, minlength=len(data) + 1))
        suffix_min_begins = np.minimum.accumulate(begins[::-1])[::-1]
        is_cut = np.append(
            suffix_min_begins[edge_offsets[1:-1]] == np.arange(len(data)), True
        )
        return cls(pieces, begins, ends, edge_offsets, is_cut)

    def length_bits(self, edges: np.ndarray | slice) -> np.ndarray:
        """Encode each edge's length as a single bit, unique among edges with the same end."""
        return 1 << (self.ends[edges] - self.begins[edges] - 1).astype(np.uint64)

    def clashes(self, merges: MergeOrder | None) -> np.ndarray:
        """Return a bitmask per edge with the :meth:`length_bits` of its invalid predecessors."""
        conflict_masks = np.zeros(len(self.pieces), np.uint64)
        if merges is None:
            return conflict_masks
        bits = self.length_bits(slice(None))
        n_predecessors = (np.diff(self.first) * ~self.is_cut).take(self.begins)
        for start, stop in iter_weighted_slices(n_predecessors, _MAX_PAIRS_PER_BATCH):
            edge = np.repeat(np.arange(start, stop), n_predecessors[start:stop])
            predecessor = concat_ranges(
                self.first.take(self.begins[start:stop]), n_predecessors[start:stop]
            )
            is_compatible = merges.stay_apart(
                self.pieces.take(predecessor), self.pieces.take(edge)
            )
            np.add.at(conflict_masks, edge, bits.take(predecessor) * ~is_compatible)
        conflict_masks[~merges.is_reachable.take(self.pieces)] = np.iinfo(np.uint64).max
        return conflict_masks


@dataclass(frozen=True)
class Lattice:
    """Lattices for a batch of words after the forward pass.

    ``losses`` holds, for each edge, the forward score at its end minus the score of the best path
    through it. The best path for word ``w`` is ``ids[id_offsets[w]:id_offsets[w + 1]]``, with score
    ``scores[w]``. ``margins[w]`` is the score gap to the second-best path.
    """

    offsets: np.ndarray
    edges: Edges
    losses: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    scores: np.ndarray
    margins: np.ndarray

    @classmethod
    def over(
        cls, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
    ) -> "Lattice":
        """Find the best path through each of the words ``data[offsets[w]:offsets[w + 1]]``."""
        edges = Edges.over(vocabulary, data, offsets)
        forward_scores, best_edge, losses = _viterbi(vocabulary, edges)
        on_path = np.zeros(len(data) + 1, bool)
        ends = np.flatnonzero(edges.is_cut)[1:]
        while len(ends):
            on_path[ends] = True
            ends = edges.begins.take(best_edge.take(ends))
            ends = ends[~edges.is_cut.take(ends)]
        path = best_edge[on_path]
        alternative_losses = np.where(
            on_path.take(edges.ends), losses, -UNREACHABLE_SCORE
        )
        alternative_losses[path] = -UNREACHABLE_SCORE
        margins = np.minimum.reduceat(alternative_losses, edges.first[offsets[:-1] + 1])
        scores = np.add.reduceat(forward_scores * edges.is_cut, offsets[:-1] + 1)
        id_offsets = edges.begins.take(path).searchsorted(offsets)
        return cls(
            offsets, edges, losses, edges.pieces.take(path), id_offsets, scores, margins
        )

    def paths(self, words: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield ``(loss, piece ids per word)`` for every path through the words, best first.

        A hypothesis is a partial path from some position to the end. The forward score at that
        position is an exact A* heuristic, so a hypothesis trails the best path by the sum of its
        edge losses, and hypotheses complete in score order. Ties are broken in favour of the
        hypothesis closest to completion, which avoids a combinatorial explosion of tied paths.
        """
        tiebreaker, edges = count(), self.edges
        heap = [
            (
                0,
                len(words) - 1,
                self.offsets.item(words[-1] + 1),
                next(tiebreaker),
                None,
            )
        ]
        while heap:
            loss, word_index, position, _, suffix = heapq.heappop(heap)
            if position == self.offsets.item(words[word_index]):
                if word_index == 0:
                    ids = [[] for _ in words]
                    while suffix:
                        word_index, edge, suffix = suffix
                        ids[word_index].append(edges.pieces.item(edge))
                    yield loss, ids
                    continue
                word_index -= 1
                position = self.offsets.item(words[word_index] + 1)
            for edge in range(
                edges.first.item(position), edges.first.item(position + 1)
            ):
                new_loss = loss + self.losses.item(edge)
                new_suffix = (word_index, edge, suffix)
                heapq.heappush(
                    heap,
                    (
                        new_loss,
                        word_index,
                        edges.begins.item(edge),
                        next(tiebreaker),
                        new_suffix,
                    ),
                )


def _viterbi(
    vocabulary: Vocabulary, edges: Edges
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the forward score and best incoming edge per position, and the loss per edge.

    Forward scores are relative to the previous cut point. All segments between cut points are
    processed in lockstep, so even text without spaces needs few iterations.
    """
    conflict_masks = edges.clashes(vocabulary.merges)
    in_degrees = np.diff(edges.first)
    forward_scores, best_edge = np.zeros((2, len(edges.is_cut)), np.int64)
    prefix_scores = np.zeros_like(forward_scores)
    best_bit = np.ones(len(forward_scores), np.uint64)
    losses = np.zeros(len(edges.pieces), np.int64)
    positions = np.flatnonzero(edges.is_cut)[:-1] + 1
    while len(positions):
        ends = positions[in_degrees.take(positions) > 0]
        counts = in_degrees.take(ends)
        incoming = concat_ranges(edges.first.take(ends), counts)
        begins = edges.begins.take(incoming)
        scores = prefix_scores.take(begins) + vocabulary.scores.take(
            edges.pieces.take(incoming)
        )
        scores -= DEPARTURE_COST * (
            conflict_masks.take(incoming) & best_bit.take(begins) != 0
        )
        forward_scores[ends] = best_scores = np.maximum.reduceat(
            scores, counts.cumsum() - counts
        )
        losses[incoming] = incoming_losses = best_scores.repeat(counts) - scores
        best_incoming = incoming[incoming_losses == 0]
        np.maximum.at(best_edge, edges.ends.take(best_incoming), best_incoming)
        prefix_scores[ends] = best_scores * ~edges.is_cut.take(ends)
        best_bit[ends] = edges.length_bits(best_edge.take(ends))
        positions = positions[~edges.is_cut.take(positions)] + 1
    return forward_scores, best_edge, losses
