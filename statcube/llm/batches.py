"""Vectorised helpers for processing Arrow batches of text inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 256


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` bytes of ``text``, never splitting a row."""
    for batch in batches:
        for start, stop in iter_weighted_slices(
            utf8_lengths(batch["text"]) + _ROW_OVERHEAD_BYTES, chunk_bytes
        ):
            yield batch.slice(start, stop - start)


def iter_weighted_slices(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, stop) ranges exceeding ``target_weight`` by at most one element."""
    start_offsets = np.cumsum(weights, dtype=np.int64) - weights
    boundaries = [
        *find_run_starts(start_offsets // target_weight).tolist(),
        len(weights),
    ]
    return zip(boundaries, boundaries[1:])


def utf8_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each window of ``ngram_size`` consecutive hashes."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.full(n_ngrams, ngram_size, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes += hashes[shift : shift + n_ngrams]
    return mix64(ngram_hashes)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        ).without_empty()

    def respelt(self, new_vocabulary: pa.Array) -> "Words":
        """Return a copy with each vocabulary entry replaced, dropping words that become empty."""
        return Words(new_vocabulary, self.ids, self.offsets).without_empty()

    def without_empty(self) -> "Words":
        """Return a copy without the empty words produced by leading or trailing whitespace."""
        empty_indices = np.flatnonzero((utf8_lengths(self.vocabulary) == 0)[self.ids])
        offsets = self.offsets - np.searchsorted(empty_indices, self.offsets)
        return Words(self.vocabulary, np.delete(self.ids, empty_indices), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.ids]


def tokenize_normalized(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, stripping leading and trailing non-alphanumeric characters."""
    words = Words.split(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"^[^\pL\pN]+|[^\pL\pN]+$", ""
    )
    return words.respelt(pc.replace_with_mask(lowercased, has_non_alnum, stripped))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
