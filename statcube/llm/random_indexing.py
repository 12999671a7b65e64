"""Build word vectors with random indexing and pool them into document vectors.

Every token has a fixed, sparse index vector of random signs. A token's word vector is the sum of
its neighbors' index vectors across the corpus, so tokens that occur in similar contexts get similar
vectors. Tokens are hashed into a fixed-size table, so model size is independent of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from statcube.llm.batches import (
    Words,
    iter_chunks,
    list_array,
    find_run_starts,
    hash_strings,
    utf8_lengths,
)

# Number of summary statistics that follow the mean vectors in a pooled vector.
NUM_POOLING_STATS = 3

_NONZEROS_PER_VECTOR = 4
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_ROWS_PER_PART = 32
_PARTIAL_SUMS_SCHEMA = "part long, sums array<long>"


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one vector of at most unit norm per token hash bucket."""

    table: np.ndarray

    @classmethod
    def learn(
        cls, texts: DataFrame, num_buckets: int = 1 << 14, dimensions: int = 64
    ) -> "WordVectors":
        """Train word vectors from all adjacent token pairs in ``texts.text``, using exact integer sums.

        Frequent tokens have very similar contexts and unseen tokens have none, so each token's own
        index vector is also added, with the same weight as all of its neighbors combined.
        """
        nonzero_dims = np.random.default_rng(0).integers(
            dimensions, size=(_NONZEROS_PER_VECTOR, num_buckets)
        )

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(num_buckets * dimensions, np.int64)
            for batch in iter_chunks(batches):
                tokens, offsets = token_rows(batch["text"], num_buckets)
                has_previous = np.ones(len(tokens) + 1, bool)
                has_previous[offsets] = False
                left = tokens[:-1][has_previous[1:-1]]
                right = tokens[1:][has_previous[1:-1]]
                for token, neighbor in ((left, right), (right, left)):
                    for i, dims in enumerate(nonzero_dims):
                        flat_indices = token * dimensions + dims.take(neighbor)
                        sums += (-1) ** i * np.bincount(
                            flat_indices, minlength=len(sums)
                        )
            parts = np.split(sums, range(0, len(sums), _ROWS_PER_PART * dimensions)[1:])
            yield _build_partial_sums_batch(
                {part_id: part for part_id, part in enumerate(parts) if part.any()}
            )

        partial_sums = texts.select("text").mapInArrow(
            compute_partial_sums, _PARTIAL_SUMS_SCHEMA
        )
        totals = (
            partial_sums.repartition("part")
            .mapInArrow(_merge_partial_sums, _PARTIAL_SUMS_SCHEMA)
            .toArrow()
        )
        table = np.zeros((num_buckets, dimensions))
        for start_row, sums in zip(
            totals["part"].to_numpy() * _ROWS_PER_PART, totals["sums"]
        ):
            table[start_row : start_row + _ROWS_PER_PART] = (
                sums.values.to_numpy().reshape(-1, dimensions)
            )
        table = _clip_to_unit_norm(table)
        for i, dims in enumerate(nonzero_dims):
            table[np.arange(num_buckets), dims] += (-1) ** i / _NONZEROS_PER_VECTOR**0.5
        return cls(_clip_to_unit_norm(table).astype(np.float32))

    @property
    def width(self) -> int:
        """The length of a pooled vector."""
        return 2 * self.table.shape[1] + NUM_POOLING_STATS

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one pooled vector per text, or a zero vector for a text with no tokens.

        Each vector concatenates the mean word vector over all tokens, the mean over distinct
        tokens, the average similarity of adjacent word vectors, the log token count and the log
        ratio of total to distinct tokens.
        """
        tokens, offsets = token_rows(texts, len(self.table))
        pooled = np.zeros((len(texts), self.width), np.float32)
        for doc_index in np.flatnonzero(np.diff(offsets)):
            doc_tokens = tokens[offsets[doc_index] : offsets[doc_index + 1]]
            sorted_tokens = np.sort(doc_tokens)
            run_starts = find_run_starts(sorted_tokens)
            weights = np.full((2, len(run_starts)), 1 / len(run_starts), np.float32)
            weights[0] = np.diff(run_starts, append=len(doc_tokens)) / len(doc_tokens)
            means = weights @ self.table.take(sorted_tokens[run_starts], axis=0)
            log_stats = np.log([len(doc_tokens), len(doc_tokens) / len(run_starts)])
            pooled[doc_index] = np.concatenate(
                [*means, [self._likeness(doc_tokens)], log_stats]
            )
        return pooled

    def _likeness(self, tokens: np.ndarray, chunk_size: int = 1 << 14) -> float:
        total = 0.0
        for start in range(0, len(tokens), chunk_size):
            vectors = self.table.take(tokens[start : start + chunk_size + 1], axis=0)
            total += np.vdot(vectors[:-1], vectors[1:])
        return total / len(tokens)


def token_rows(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's row in the embedding table and the token offsets of each text.

    Tokenization is case-sensitive, and a word's trailing punctuation becomes a separate token.
    """
    words = Words.split(texts)
    stems = pc.ascii_rtrim(words.vocabulary, _PUNCTUATION)
    stem_lengths = utf8_lengths(stems)
    has_punctuation = stem_lengths < utf8_lengths(words.vocabulary)
    words_and_stems = (
        strings.filter(has_punctuation).to_numpy(False)
        for strings in (words.vocabulary, stems)
    )
    suffixes = pa.array(map(str.removeprefix, *words_and_stems), pa.string())
    bucket_pairs = np.full((len(stems), 2), -1, np.int32)
    bucket_pairs[stem_lengths > 0, 0] = (hash_strings(stems) % num_buckets)[
        stem_lengths > 0
    ]
    bucket_pairs[has_punctuation, 1] = hash_strings(suffixes) % num_buckets
    tokens = bucket_pairs.take(words.ids, axis=0).ravel()
    valid_indices = np.flatnonzero(tokens >= 0)
    return tokens[valid_indices].astype(np.intp), valid_indices.searchsorted(
        2 * words.offsets
    )


def _clip_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(1, np.linalg.norm(vectors, axis=1, keepdims=True))


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part_id, sums in zip(batch["part"].tolist(), batch["sums"]):
            totals[part_id] = totals.get(part_id, 0) + sums.values.to_numpy()
    yield _build_partial_sums_batch(totals)


def _build_partial_sums_batch(sums_by_part: dict[int, np.ndarray]) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, sums_by_part.values())])
    sums = list_array(
        offsets, np.concatenate([np.zeros(0, np.int64), *sums_by_part.values()])
    )
    return pa.record_batch({"part": pa.array(sums_by_part, pa.int64()), "sums": sums})
