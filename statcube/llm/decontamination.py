"""Detect evaluation benchmark contamination in a corpus.

A window of roughly a benchmark item's length slides over each document, one word at a time. The
window's SimHash, computed over word bigrams, is looked up in an index of item fingerprints, and
every hit within the Hamming radius is a candidate. A candidate is a match if a document window of
exactly the item's length contains enough of the item's shingles. Shingles are weighted by inverse
item frequency, so wording common to many items contributes least.

Window sizes grow geometrically in steps of about 25%. Each item is indexed by all of its windows of
a single size: the largest that exceeds neither the threshold fraction of its length nor the
shortest span holding that fraction of its weight. A contiguous passage that reaches the threshold
therefore always matches at distance 0, and one with internal edits has several windows to match on.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    log1p,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from statcube.llm.batches import (
    Words,
    iter_chunks,
    hash_ngrams,
    list_array,
    tokenize_normalized,
)
from statcube.llm.corpus import (
    row_key,
    broadcast_model,
    staged,
    select_texts,
    text_or_empty,
    exclude_documents,
)
from statcube.llm.leak_screen import possible_leaks
from statcube.llm.simhash import BitSums, HammingIndex
from statcube.operators.skew import salted_join

_TILE_WORDS = 1 << 16
_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "distance": pa.int32(),
        "first_word": pa.int64(),
        "row_key": pa.string(),
    }
)
_MATCH_SCHEMA = "doc_id long, item_id long, similarity double, distance int, first_word long, row_key string"


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching parameters. Items are broadcast in shards of about ``shard_words`` words."""

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 9
    shard_words: int = 200_000


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    leakage: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the best window's similarity, distance and first word per matching document and item.

    ``benchmark`` must have item_id and text columns. Matching ignores case and punctuation around
    words. An item shorter than a shingle must occur in full, and an item with no words never
    matches. Duplicate items are deduplicated, while duplicate documents each produce their own
    rows. Ties between windows are broken by Hamming distance, then by position.

    Null texts are treated as empty, null ids are passed through and other columns are ignored. The
    result is empty if either input is empty. Texts of any length are read once, in full, and are
    never shuffled. With multiple shards, that pass stages the texts that could reach the threshold,
    and each shard scans only those.
    """
    spark = documents.sparkSession
    items = staged(_compute_shingle_weights(benchmark, leakage.shingle_words), "items")
    n_words = items.agg(F.sum(F.size("words"))).first()[0] or 0
    n_shards = max(1, math.ceil(n_words / leakage.shard_words))
    shard_key = pmod(xxhash64("item_id", "words"), n_shards)
    texts = select_texts(documents).withColumn("row_key", row_key())
    if n_shards > 1:
        candidate_texts = possible_leaks(
            texts, items, leakage.shingle_words, leakage.threshold
        )
        texts = staged(candidate_texts, "possible-leaks")
    shard_matches = []
    for shard_id in range(n_shards):
        shard = broadcast_model(spark, items.filter(shard_key == shard_id).toArrow())
        shard_matches.append(
            texts.mapInArrow(
                partial(_scan, shard=shard, leakage=leakage), _MATCH_SCHEMA
            )
        )
    return reduce(DataFrame.union, shard_matches)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    leakage: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_matches`, preserving all columns."""
    return exclude_documents(
        documents, find_benchmark_matches(documents, benchmark, leakage)
    )


def _compute_shingle_weights(benchmark: DataFrame, width: int) -> DataFrame:
    """Return item_id, words and a map from each distinct shingle to its inverse item frequency."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            words = tokenize_normalized(batch["text"])
            word_lists = list_array(words.offsets, words.vocabulary.take(words.ids))
            yield pa.record_batch({"item_id": batch["item_id"], "words": word_lists})

    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    items = items.mapInArrow(
        tokenize_items, "item_id long, words array<string>"
    ).filter("size(words) > 0")
    items = staged(
        items.distinct().withColumn("item", monotonically_increasing_id()), "items"
    )
    starts_expr = f"sequence(1, greatest(1, size(words) - {width - 1}))"
    shingles_expr = (
        f"transform({starts_expr}, i -> array_join(slice(words, i, {width}), ' '))"
    )
    shingles = items.selectExpr(
        "item", f"explode(array_distinct({shingles_expr})) AS shingle"
    )
    weights = shingles.groupBy("shingle").agg(
        log1p(items.count() / count("*")).alias("weight")
    )
    weighted = salted_join(shingles, weights, ["shingle"], "item").groupBy("item")
    weighted = weighted.agg(
        expr("map_from_entries(collect_list((shingle, weight))) AS weights")
    )
    return items.join(weighted.hint("merge"), "item").drop("item")


@dataclass(frozen=True)
class _WindowIndex:
    """Fingerprint index of item windows of ``size`` words, with each window's item and offset."""

    size: int
    index: HammingIndex
    item: np.ndarray
    offset: np.ndarray


def _window_size(n_words: int) -> int:
    size = 1
    while (next_size := max(size + 1, size * 5 // 4)) <= n_words:
        size = next_size
    return size


def _min_match_words(item: dict, leakage: ContaminationConfig) -> int:
    """Return a lower bound on the length of any span of the item that reaches the threshold."""
    words = item["words"]
    weights = dict(item["weights"])
    width = min(leakage.shingle_words, len(words))
    shingle_weights = [
        weights[" ".join(words[i : i + width])] for i in range(len(words) - width + 1)
    ]
    prefix_sums = np.cumsum([0, *shingle_weights])
    min_weight = (leakage.threshold - 1e-9) * math.fsum(weights.values())
    stops = np.searchsorted(prefix_sums, prefix_sums + min_weight)
    n_shingles = (stops - np.arange(len(prefix_sums)))[stops < len(prefix_sums)].min(
        initial=len(shingle_weights)
    )
    return min(int(leakage.threshold * len(words)), int(n_shingles) + width - 1)


def _index_items(items: list[dict], leakage: ContaminationConfig) -> list[_WindowIndex]:
    windows_by_size = defaultdict(list)
    words = Words.split(
        pa.array([" ".join(item["words"]) for item in items], pa.string())
    )
    for item_idx, hashes in enumerate(np.split(words.hashes(), words.offsets[1:])[:-1]):
        size = _window_size(_min_match_words(items[item_idx], leakage))
        fingerprints = (
            hashes
            if size == 1
            else BitSums.of(hash_ngrams(hashes, 2), size).sliding(size - 1)
        )
        windows_by_size[size].append(
            (
                fingerprints,
                np.full(len(fingerprints), item_idx),
                np.arange(len(fingerprints)),
            )
        )
    window_indexes = []
    for size, windows in sorted(windows_by_size.items()):
        fingerprints, item_indices, offsets = map(np.concatenate, zip(*windows))
        window_indexes.append(
            _WindowIndex(
                size, HammingIndex(fingerprints, leakage.radius), item_indices, offsets
            )
        )
    return window_indexes


def _candidates(
    words: Words, window_indexes: list[_WindowIndex]
) -> Iterator[np.ndarray]:
    """Yield arrays of (text index, item index, Hamming distance, implied item start) rows."""
    hashes = words.hashes()
    text_indices = words.texts()
    max_size = window_indexes[-1].size
    for tile_start in range(0, len(hashes), _TILE_WORDS):
        text_idx = text_indices[tile_start : tile_start + _TILE_WORDS]
        positions = np.arange(tile_start, tile_start + len(text_idx))
        remaining = words.offsets[text_idx + 1] - positions
        text_starts = np.flatnonzero(words.offsets[text_idx] == positions)
        tile = np.zeros(len(text_idx) + max_size, np.uint64)
        tile[: len(hashes) - tile_start] = hashes[tile_start : tile_start + len(tile)]
        bit_sums = BitSums.of(hash_ngrams(tile, 2), max_size)
        for windows in window_indexes:
            size = windows.size
            fingerprints = (tile if size == 1 else bit_sums.sliding(size - 1))[
                : len(text_idx)
            ]
            # Treat a text shorter than the window size as a single window.
            short_starts = text_starts[remaining[text_starts] < size]
            fingerprints[short_starts] = bit_sums.between(
                short_starts, short_starts + remaining[short_starts] - 1
            )
            query_idx, match_idx, distance = windows.index.search(fingerprints)
            start = positions[query_idx] - windows.offset[match_idx]
            is_valid = (remaining[query_idx] >= size) | (
                words.offsets[text_idx[query_idx]] == positions[query_idx]
            )
            yield np.column_stack(
                [text_idx[query_idx], windows.item[match_idx], distance, start]
            )[is_valid]


def _window_similarity(
    words: Words, text: int, start: int, item: dict, width: int
) -> float:
    """Return the weighted fraction of the item's shingles in the item-sized window at ``start``."""
    stop = min(start + len(item["words"]), words.offsets[text + 1])
    window = words.vocabulary.take(words.ids[max(start, words.offsets[text]) : stop])
    window = window.to_numpy(zero_copy_only=False).tolist()
    width = min(width, len(item["words"]))
    window_shingles = {
        " ".join(window[i : i + width]) for i in range(len(window) - width + 1)
    }
    matched_weight = math.fsum(
        weight for shingle, weight in item["weights"] if shingle in window_shingles
    )
    return matched_weight / math.fsum(weight for _, weight in item["weights"])


def _scan(
    batches: Iterator[pa.RecordBatch],
    shard: Callable[[], pa.Table],
    leakage: ContaminationConfig,
) -> Iterator[pa.RecordBatch]:
    items = shard().to_pylist()
    window_indexes = _index_items(items, leakage)
    for batch in iter_chunks(batches if items else []):
        words = tokenize_normalized(batch["text"])
        candidates = np.concatenate(
            [np.zeros((0, 4), np.int64), *_candidates(words, window_indexes)]
        )
        best_matches: dict[tuple[int, int], dict] = {}
        seen = set()
        for text_idx, item_idx, distance, start in candidates[
            np.lexsort(candidates.T[::-1])
        ].tolist():
            best_similarity = best_matches.get((text_idx, item_idx), {}).get(
                "similarity", 0
            )
            if best_similarity == 1 or (text_idx, item_idx, start) in seen:
                continue
            seen.add((text_idx, item_idx, start))
            similarity = _window_similarity(
                words, text_idx, start, items[item_idx], leakage.shingle_words
            )
            if (
                similarity > best_similarity
                and round(similarity, 12) >= leakage.threshold
            ):
                best_matches[text_idx, item_idx] = {
                    "doc_id": batch["doc_id"][text_idx].as_py(),
                    "item_id": items[item_idx]["item_id"],
                    "similarity": similarity,
                    "distance": distance,
                    "first_word": max(0, start - words.offsets[text_idx]),
                    "row_key": batch["row_key"][text_idx].as_py(),
                }
        yield pa.RecordBatch.from_pylist(
            list(best_matches.values()), _MATCH_ARROW_SCHEMA
        )
