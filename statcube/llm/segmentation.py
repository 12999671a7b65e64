"""SentencePiece encoding with N-best segmentation, and decoding.

Pieces never cross word boundaries, so a text's lattice is a chain of word lattices and words can be
deduplicated within a batch. The N best paths can differ from the best path only in the N - 1 words
with the smallest margin to their second-best path, so the backward search is limited to those words
and remains exact. Lattices use far more memory than their words, so they are built in chunks.
"""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from statcube.llm.batches import (
    iter_chunks,
    list_array,
    lengths_to_offsets,
    iter_weighted_slices,
    utf8_lengths,
)
from statcube.llm.corpus import broadcast_model, select_texts
from statcube.llm.lattice import Lattice
from statcube.llm.pieces import SCORE_SCALE, Vocabulary

_CHUNK_BYTES = 12 << 20
_LATTICE_BYTES = 1 << 18
_WORDS_PER_BATCH = 1 << 18
_IDS_PER_BATCH = 2 << 20
_BEST_PATH_SCHEMA = pa.schema(
    {"ids": pa.list_(pa.int32()), "score": pa.int64(), "margin": pa.int64()}
)
_EDIT_TYPE = pa.struct(
    {"at": pa.int32(), "replaces": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ids": pa.list_(pa.int32()),
        "n_tokens": pa.int64(),
        "score": pa.float64(),
        "alternatives": pa.list_(
            pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
        ),
        "round_trip": pa.bool_(),
    }
)


def encode(documents: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Tokenize each document into doc_id, ids, n_tokens, score, alternatives and round_trip.

    ``ids``, ``n_tokens`` and ``score`` describe the best path. ``alternatives`` holds up to
    ``n_best - 1`` next-best paths, each stored as a score and a list of edits to ``ids``; use
    :func:`expand_segmentations` to expand them. Ties are broken deterministically. ``round_trip`` is
    true if decoding ``ids`` reproduces the text. As in SentencePiece, a space is prepended to the
    text, and null or empty texts have no ids. Long texts are not truncated. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input returns no rows.

    ``ids`` match the SentencePiece library, except that a ``▁`` in the text is encoded as
    bytes so that it does not decode to a space.
    """
    if n_best < 1:
        raise ValueError(f"n_best must be at least 1, got {n_best}")
    get_vocabulary = broadcast_model(documents.sparkSession, vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabulary = get_vocabulary()
        for batch in iter_chunks(batches, _CHUNK_BYTES):
            distinct_words, word_indices, offsets = _split_words(
                batch["text"].cast(pa.binary())
            )
            best_paths = _find_best_paths(distinct_words, local_vocabulary)
            for lo, hi in iter_weighted_slices(np.diff(offsets), _WORDS_PER_BATCH):
                text_words = list_array(
                    offsets[lo : hi + 1] - offsets[lo],
                    word_indices[offsets[lo] : offsets[hi]],
                )
                yield _encode_batch(
                    batch[lo:hi], text_words, best_paths, local_vocabulary, n_best
                )

    return select_texts(documents).mapInArrow(
        encode_partition, from_arrow_schema(_ENCODED_SCHEMA)
    )


def expand_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode :func:`encode` output into one row per path: doc_id, rank (1-based), score and ids."""
    apply_edit_expr = "concat(slice(path, 1, e.at), e.ids, slice(path, e.at + e.replaces + 1, size(path)))"
    ids_expr = f"aggregate(reverse(other.edits), ids, (path, e) -> {apply_edit_expr})"
    alternatives_expr = (
        f"transform(alternatives, other -> (other.score AS score, {ids_expr} AS ids))"
    )
    paths_df = encoded.selectExpr(
        "doc_id", f"posexplode(concat(array((score, ids)), {alternatives_expr}))"
    )
    return paths_df.selectExpr("doc_id", "pos + 1 AS rank", "col.*")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of doc_id and ids into doc_id and text.

    Null lists, control ids and null or unknown ids produce no text, and invalid UTF-8 bytes decode
    to the replacement character. Long lists are not truncated, duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    get_vocabulary = broadcast_model(encoded.sparkSession, vocabulary)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabulary = get_vocabulary()
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, stop in iter_weighted_slices(sizes, _IDS_PER_BATCH):
                raw_texts = _decode_to_bytes(
                    batch["ids"][start:stop], local_vocabulary
                ).tolist()
                texts = [text.decode(errors="replace") for text in raw_texts]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], "text": texts}
                )

    typed_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return typed_df.mapInArrow(decode_partition, "doc_id long, text string")


def _encode_batch(
    batch: pa.RecordBatch,
    text_words: pa.ListArray,
    best_paths: pa.Table,
    vocabulary: Vocabulary,
    n_best: int,
) -> pa.RecordBatch:
    """Encode ``batch``, where ``text_words`` lists each text's words as indices into ``best_paths``."""
    word_indices = text_words.values.to_numpy()
    text_offsets = text_words.offsets.to_numpy()
    ids_per_word = best_paths["ids"].combine_chunks().take(word_indices)
    id_offsets = ids_per_word.offsets.to_numpy()
    ids = list_array(id_offsets[text_offsets], ids_per_word.values)
    scores = np.diff(
        lengths_to_offsets(best_paths["score"].to_numpy().take(word_indices))[
            text_offsets
        ]
    )
    margins = best_paths["margin"].to_numpy().take(word_indices)
    positions = [
        lo + _find_smallest_margins(margins[lo:hi], n_best - 1)
        for lo, hi in pairwise(text_offsets)
    ]
    low_margin_words = (
        best_paths["word"]
        .take(word_indices[np.concatenate(positions)])
        .combine_chunks()
    )
    lattices = _iter_text_lattices(
        low_margin_words, lengths_to_offsets(list(map(len, positions))), vocabulary
    )
    alternatives = []
    for text_lattice, text_positions, start, score in zip(
        lattices, positions, text_offsets, scores.tolist()
    ):
        id_starts = (id_offsets[text_positions] - id_offsets[start]).tolist()
        alternatives.append(
            list(
                islice(
                    _iter_alternative_paths(*text_lattice, id_starts, score), n_best - 1
                )
            )
        )
    round_trip = pc.equal(
        _decode_to_bytes(ids, vocabulary), batch["text"].cast(pa.binary())
    )
    n_tokens = np.diff(id_offsets[text_offsets])
    columns = [
        batch["doc_id"],
        ids,
        n_tokens,
        scores / SCORE_SCALE,
        alternatives,
        round_trip,
    ]
    return pa.record_batch(columns, schema=_ENCODED_SCHEMA)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words, keeping leading spaces, and dictionary-encode them.

    Returns the distinct words, the sequence of word indices, and each text's offset in that sequence.
    """
    prefixed_texts = [text and b" " + text for text in texts.tolist()]
    data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
    text_starts = lengths_to_offsets([len(text) for text in prefixed_texts])
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_word_start[text_starts] = True
    word_starts = np.flatnonzero(is_word_start).astype(np.int32)
    buffers = [None, pa.py_buffer(word_starts), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(word_starts) - 1, buffers
    ).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_starts.searchsorted(text_starts),
    )


def _build_lattice(words: pa.Array, vocabulary: Vocabulary) -> Lattice:
    data = np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
    return Lattice.over(vocabulary, data, lengths_to_offsets(utf8_lengths(words)))


def _find_best_paths(words: pa.Array, vocabulary: Vocabulary) -> pa.Table:
    """Return each word's best-path ids, score, and margin over the second-best path."""
    batches = []
    for lo, hi in iter_weighted_slices(utf8_lengths(words), _LATTICE_BYTES):
        lattice = _build_lattice(words[lo:hi], vocabulary)
        ids = list_array(lattice.id_offsets, lattice.ids)
        batches.append(
            pa.record_batch(
                [ids, lattice.scores, lattice.margins], schema=_BEST_PATH_SCHEMA
            )
        )
    return pa.Table.from_batches(batches, _BEST_PATH_SCHEMA).append_column(
        "word", words
    )


def _find_smallest_margins(margins: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest margins, breaking ties by lowest index."""
    if len(margins) <= k:
        return np.arange(len(margins))
    candidates = np.flatnonzero(margins <= np.partition(margins, k)[k])
    return np.sort(candidates[np.argsort(margins[candidates], kind="stable")[:k]])


def _iter_text_lattices(
    words: pa.Array, offsets: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[Lattice, range]]:
    """For each text, yield a lattice containing its slice of ``words`` and their indices in it."""
    for lo, hi in iter_weighted_slices(
        np.diff(lengths_to_offsets(utf8_lengths(words))[offsets]), _LATTICE_BYTES
    ):
        lattice = _build_lattice(words[offsets[lo] : offsets[hi]], vocabulary)
        for start, stop in pairwise((offsets[lo : hi + 1] - offsets[lo]).tolist()):
            yield lattice, range(start, stop)


def _iter_alternative_paths(
    lattice: Lattice, word_indices: range, id_starts: list[int], best_score: int
) -> Iterator[tuple[float, list[tuple]]]:
    """Yield (score, edits) for every path except the best, in descending score order."""
    best_path = [
        lattice.ids[slice(*lattice.id_offsets[i : i + 2])].tolist()
        for i in word_indices
    ]
    for loss, path in lattice.paths(word_indices) if word_indices else []:
        edits = [
            (start, len(old), new)
            for start, old, new in zip(id_starts, best_path, path)
            if new != old
        ]
        if edits:
            yield (best_score - loss) / SCORE_SCALE, edits


def _decode_to_bytes(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    surfaces = pa.concat_arrays([vocabulary.surfaces, pa.array([b""])])
    clamped_ids = np.minimum(
        ids.flatten().fill_null(-1).to_numpy().view(np.uint32), len(surfaces) - 1
    )
    offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    joined = pc.binary_join(list_array(offsets, surfaces.take(clamped_ids)), b"")
    return pc.if_else(
        pc.starts_with(joined, " "), pc.binary_slice(joined, 1, 2**31), joined
    )
