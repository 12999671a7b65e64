"""Array-backed SentencePiece vocabulary: surface forms, scores and a byte trie."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from statcube.llm.merge_order import MergeOrder

NO_PIECE = -1
UNREACHABLE_SCORE = -(1 << 60)
SCORE_SCALE = 1 << 20
# Path score penalty for each piece that deviates from a BPE model's merge order.
DEPARTURE_COST = 1000 * SCORE_SCALE

_SPACE_MARKER = "▁"
_NORMALIZATION_PROBE = "A  ﬁ\t"


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary with a byte trie for piece lookup.

    ``scores`` are log probabilities scaled by ``SCORE_SCALE``. ``merges`` is set only for BPE models.
    """

    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    transitions: pd.Index
    piece_of_state: np.ndarray
    merges: MergeOrder | None = None

    @classmethod
    def of(
        cls,
        surfaces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
    ) -> "Vocabulary":
        """Build a vocabulary from each id's bytes, the text piece scores and the byte fallback ids."""
        if any(b" " in surfaces[piece_id].lstrip(b" ") for piece_id in scores):
            raise ValueError("pieces that span several words are not supported")
        transitions: dict[int, int] = {}
        piece_by_state = {}
        for piece_id in scores:
            state = 0
            for byte in surfaces[piece_id]:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece_id
        scaled_scores = np.full(len(surfaces), UNREACHABLE_SCORE)
        scaled_scores[list(scores)] = np.round(
            np.array(list(scores.values())) * SCORE_SCALE
        )
        scaled_scores[list(byte_ids)] = (
            scaled_scores[list(scores)].min(initial=0) - SCORE_SCALE
        )
        piece_ids = [
            piece_by_state.get(state, NO_PIECE) for state in range(len(transitions) + 1)
        ]
        return cls(
            pa.array(surfaces, pa.binary()),
            scaled_scores,
            np.array(byte_ids),
            pd.Index(transitions, dtype=np.int64),
            np.array(piece_ids, np.int32),
        )

    @classmethod
    def from_model(cls, model: bytes) -> "Vocabulary":
        """Load a serialized SentencePiece model that has byte fallback and no normalization.

        Unigram scores are used unchanged. A BPE model has merge ranks instead, which are converted
        to log probabilities using Zipf's law. The penalty for deviating from the merge order far
        outweighs these scores, so the best path matches the model's standard encoding.
        """
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        is_lossless = processor.normalize(
            _NORMALIZATION_PROBE
        ) == f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARKER)
        if not is_lossless or not all(map(processor.is_byte, byte_ids)):
            raise ValueError(
                "only models with byte fallback and no normalisation are supported"
            )
        surfaces, scores = [b""] * len(processor), {}
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        for piece_id in range(len(processor)):
            if not any(is_special(piece_id) for is_special in special_checks):
                surfaces[piece_id] = (
                    processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode()
                )
                scores[piece_id] = processor.get_score(piece_id)
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        if not all(score.is_integer() for score in scores.values()):
            return cls.of(surfaces, scores, byte_ids)
        id_by_text = {surfaces[piece_id].decode(): piece_id for piece_id in scores}
        merges = MergeOrder.of(
            id_by_text,
            {text: -scores[id_by_text[text]] for text in id_by_text},
            len(processor),
        )
        harmonic_sum = sum(1 / rank for rank in range(1, len(processor) + 1))
        scores = {
            piece_id: -math.log((piece_id + 1) * harmonic_sum) for piece_id in scores
        }
        return replace(cls.of(surfaces, scores, byte_ids), merges=merges)

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie state by one byte, returning 0 where there is no transition."""
        return self.transitions.get_indexer(states << 8 | next_bytes) + 1
