"""Prefilter texts for benchmark contamination, so most avoid being scanned once per shard.

To reach the threshold, a window must contain a minimum number of a benchmark item's shingles. A
text with no window containing that many shingles, counted across all items, cannot match and is
filtered out. Shingles are stored in a Bloom filter, whose false positives only keep extra texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statcube.functions.sql import named_columns
from statcube.llm.batches import Words, iter_chunks, hash_ngrams, tokenize_normalized
from statcube.llm.bloom import BloomFilter
from statcube.llm.corpus import broadcast_model, staged


def possible_leaks(
    texts: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the rows of ``texts`` that may contain a ``threshold`` fraction of an item's weight.

    Texts must be non-null. ``items`` has a ``words`` column and the ``weights`` of its shingles of
    ``width`` words; a shorter item is a single shingle. The result is empty if there are no items.
    """
    requirements = _compute_match_requirements(items, width, threshold)
    hashes = staged(_hash_item_shingles(items, width), "item-shingles")
    get_bloom_filter = broadcast_model(texts.sparkSession, BloomFilter.of(hashes))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filter = get_bloom_filter()
        for batch in iter_chunks(batches):
            yield batch.filter(
                _meets_match_requirements(
                    tokenize_normalized(batch["text"]), bloom_filter, requirements
                )
            )

    return texts.mapInArrow(filter_batches, texts.schema)


def _compute_match_requirements(
    items: DataFrame, width: int, threshold: float
) -> list[tuple[int, int, int]]:
    """Return ``(shingle width, max words, min shingles)`` per log2 bucket of item length."""
    total_weight = (
        "aggregate(map_values(weights), 0D, (total, weight) -> total + weight)"
    )
    min_shingles = f"ceil({threshold - 1e-9:.12f} * {total_weight} / array_max(map_values(weights)))"
    group_keys = named_columns(
        width=f"least(size(words), {width:d})", doublings="int(log2(size(words)))"
    )
    aggregates = named_columns(
        span="max(size(words))", fewest=f"greatest(min({min_shingles}), 1)"
    )
    return list(
        map(
            tuple,
            items.groupBy(*group_keys).agg(*aggregates).drop("doublings").collect(),
        )
    )


def _hash_item_shingles(items: DataFrame, width: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            words = Words.split(batch["text"])
            hashes_per_item = np.split(words.hashes(), words.offsets[1:-1])
            shingles = [
                hash_ngrams(hashes, min(width, len(hashes)))
                for hashes in hashes_per_item
            ]
            yield pa.record_batch({"hash": np.concatenate(shingles).view(np.int64)})

    return items.selectExpr("array_join(words, ' ') AS text").mapInArrow(
        hash_batches, "hash long"
    )


def _meets_match_requirements(
    words: Words, bloom_filter: BloomFilter, requirements: list[tuple[int, int, int]]
) -> pa.Array:
    """Flag texts with at least ``min_shingles`` Bloom filter hits in a window of ``span`` words."""
    hashes = words.hashes()
    text_indices = words.texts()
    is_candidate = np.zeros(len(words.lengths), bool)
    hit_positions = {
        width: np.flatnonzero(
            bloom_filter.may_hold(hash_ngrams(hashes, width).view(np.int64))
        )
        for width in {width for width, _, _ in requirements}
    }
    for width, span, min_shingles in requirements:
        last = hit_positions[width][min_shingles - 1 :]
        first = hit_positions[width][: len(last)]
        in_window = (last + width - first <= span) & (
            text_indices[first] == text_indices[last + width - 1]
        )
        is_candidate[text_indices[first[in_window]]] = True
    return pa.array(is_candidate)
