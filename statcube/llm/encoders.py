"""A common interface over tokenizer libraries, mapping texts to token ids and ids to bytes."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statcube.llm.batches import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    utf8_lengths,
)

_SPACE_BYTE = 0x20
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 32
_CALLS_PER_BATCH = 256


@dataclass(frozen=True)
class Encoder:
    """Adapter for a tokenizer library.

    ``library`` encodes space-prefixed strings, and ``spellings`` maps each token id to its bytes.
    """

    library: Callable[[list[str]], list[list[int]]]
    spellings: pa.Array

    @classmethod
    def byte_level(cls, tokenizer_json: bytes) -> "Encoder":
        """Load a byte-level tokenizer from JSON. Special-token strings encode as plain text."""
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        # Printable non-space bytes map to themselves; the rest map to code points from U+0100 up.
        escaped_bytes = [
            byte
            for byte in range(256)
            if byte == _SPACE_BYTE or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(escaped_bytes, start=0x100))
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        token_bytes = [
            token.translate(byte_decoder).encode("latin-1", "ignore")
            for token in tokens
        ]

        def encode_batch(strings: list[str]) -> list[list[int]]:
            return [
                e.ids
                for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
            ]

        return cls(encode_batch, pa.array(token_bytes))

    @classmethod
    def sentence_piece(cls, model: bytes) -> "Encoder":
        """Load a SentencePiece model. SentencePiece adds the leading space itself."""
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        pieces = enumerate(processor.id_to_piece(list(range(len(processor)))))
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if processor.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in pieces
        ]

        def encode_batch(strings: list[str]) -> list[list[int]]:
            return processor.encode([string[1:] for string in strings], num_threads=1)

        return cls(encode_batch, pa.array(token_bytes))

    @cached_property
    def widths(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return utf8_lengths(self.spellings)

    @cached_property
    def spans_words(self) -> bool:
        """Whether any token crosses a word boundary."""
        return len(_find_word_separators(self.spellings)) > 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each space-prefixed text, or null if they do not round-trip.

        Unless tokens cross word boundaries, each distinct word is encoded only once. This cuts the
        runtime by two thirds, and the tokenizer only ever holds a few words of a long text.
        """
        prefixed = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        if self.spans_words:
            return self._checked(prefixed)
        data, text_offsets = _flatten_strings(prefixed)
        word_offsets = np.sort(
            np.concatenate([text_offsets, _find_word_separators(prefixed)])
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        n_failed = np.diff(
            lengths_to_offsets(encoded.is_null().to_numpy(False))[first_word_idx]
        )
        return _build_list_array(
            lengths_to_offsets(_list_lengths(encoded))[first_word_idx],
            encoded.flatten(),
            n_failed > 0,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated groups to amortize the tokenizer's per-call overhead.

        Words are only concatenated at separators where a text would be split.
        """
        (data, word_offsets), indices = _flatten_strings(words), np.arange(len(words))
        is_joinable = _is_word_separator(data, word_offsets[:-1]) & (
            np.diff(word_offsets) > 1
        )
        group_starts = np.flatnonzero(~is_joinable | (indices % _WORDS_PER_CALL == 0))
        group_sizes = np.diff(group_starts, append=len(words))
        encoded_groups = self._checked(
            pc.binary_join(list_array(lengths_to_offsets(group_sizes), words), b"")
        )
        has_failed = encoded_groups.is_null().to_numpy(False)
        retry_idx = concat_ranges(group_starts[has_failed], group_sizes[has_failed])

        ids = encoded_groups.flatten()
        word_lengths = np.diff(word_offsets)
        word_lengths[retry_idx] = 0
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.widths[ids.to_numpy()]),
            lengths_to_offsets(word_lengths),
        )
        retried = self._checked(words.take(retry_idx))
        indices[retry_idx] = len(words) + np.arange(len(retry_idx))
        return pa.concat_arrays([list_array(token_offsets, ids), retried]).take(indices)

    def _checked(self, strings: pa.Array) -> pa.ListArray:
        inputs = strings.cast(pa.string()).to_numpy(False).tolist()
        list_type = pa.list_(pa.int32())
        batches = (
            inputs[i : i + _CALLS_PER_BATCH]
            for i in range(0, len(inputs), _CALLS_PER_BATCH)
        )
        encoded = pa.chunked_array(
            [pa.array(self.library(batch), list_type) for batch in batches], list_type
        )
        encoded = encoded.combine_chunks()
        offsets = lengths_to_offsets(_list_lengths(encoded))
        ids = encoded.flatten()
        decoded = pc.binary_join(list_array(offsets, self.spellings.take(ids)), b"")
        return _build_list_array(
            offsets, ids, pc.not_equal(decoded, strings).to_numpy(False)
        )


def _flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the string offsets, including the final end offset."""
    joined = pc.binary_join(list_array(np.array([0, len(strings)]), strings), b"")
    return np.frombuffer(joined[0].as_buffer(), np.uint8), lengths_to_offsets(
        utf8_lengths(strings)
    )


def _find_word_separators(strings: pa.Array) -> np.ndarray:
    """Return the positions of single spaces inside strings, relative to the concatenated bytes."""
    data, offsets = _flatten_strings(strings)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(
        (data == _SPACE_BYTE) & ~is_boundary[:-1] & ~is_boundary[1:]
    )
    return spaces[_is_word_separator(data, spaces)]


def _is_word_separator(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    before, current, after = (
        data.take(positions + shift, mode="clip") for shift in (-1, 0, 1)
    )
    is_single_space = (
        (before > _SPACE_BYTE) & (current == _SPACE_BYTE) & (after > _SPACE_BYTE)
    )
    return is_single_space & ~np.isin(after, _UNICODE_SPACE_LEAD_BYTES)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _build_list_array(
    offsets: np.ndarray, ids: pa.Array, is_null: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), ids, mask=pa.array(is_null)
    )
