"""Find and collapse word sequences that repeat with a fixed period.

Looping text generators, navigation bars and spam repeat the same few words many times. Every word
in such a run occurs at least as often as the period repeats, so a text can be split at any rarer
word. Recounting and splitting within the segments continues until a fixed point. This prunes most
ordinary prose, and only the rest is scanned lag by lag. Words are compared exactly, never by hash.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from statcube.llm.batches import (
    Words,
    iter_chunks,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    iter_weighted_slices,
)
from statcube.llm.corpus import select_texts

_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>,"
    " n_dropped long, collapsed string"
)
_PASSES_OVER_ALL_SEGMENTS = 16
_MAX_COMPARISONS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for a run: at least ``least_words`` words and ``least_repeats`` full periods."""

    least_words: int = 24
    least_repeats: int = 3

    def __post_init__(self) -> None:
        if self.least_repeats < 3:
            raise ValueError(
                f"least_repeats must be at least 3, got {self.least_repeats}"
            )


class Segments(NamedTuple):
    """Contiguous ranges of a word sequence."""

    starts: np.ndarray
    lengths: np.ndarray


def find_periodic_runs(
    documents: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return doc_id, n_words, runs, n_dropped and the ``collapsed`` text per row, without a shuffle.

    Words are split on ASCII whitespace, case-sensitive and indexed from 0. A run is a maximal
    periodic span, reported with its smallest period. Runs may overlap or nest and are sorted by
    start, then period. A word is dropped if it lies in any run after that run's first period, and
    ``collapsed`` joins the remaining words with single spaces.

    A null or empty text has no words and collapses to ``''``. Long texts are not truncated. Rows
    with null ids and duplicate rows are preserved, other columns are ignored and empty input
    returns no rows.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            words = Words.split(batch["text"])
            segments = find_stable_segments(words, repetition)
            yield _build_result_batch(
                batch["doc_id"],
                words,
                find_runs_by_lag(words.ids, segments, repetition),
            )

    return select_texts(documents).mapInArrow(scan_batches, _SCHEMA)


def find_stable_segments(words: Words, repetition: RepetitionConfig) -> Segments:
    """Return the maximal segments in which every word is frequent enough to be part of a run."""
    pending = Segments(words.offsets[:-1], words.lengths)
    stable = []
    for _ in range(_PASSES_OVER_ALL_SEGMENTS):
        positions = concat_ranges(*pending)
        segment_ids = lengths_to_parent_indices(pending.lengths)
        segment_word_keys = segment_ids * len(words.vocabulary) + words.ids[positions]
        _, inverse, counts = np.unique(
            segment_word_keys, return_inverse=True, return_counts=True
        )
        is_rare = counts[inverse] < repetition.least_repeats
        needs_split = (
            np.bincount(segment_ids[is_rare], minlength=len(pending.starts)) > 0
        )
        stable.append(np.column_stack(pending)[~needs_split])

        remaining = np.flatnonzero(needs_split[segment_ids] & ~is_rare)
        starts = find_run_starts(
            remaining - np.arange(len(remaining)) + segment_ids[remaining]
        )
        lengths = np.diff(starts, append=len(remaining))
        is_long = lengths >= repetition.least_words
        pending = Segments(positions[remaining[starts[is_long]]], lengths[is_long])
        if not is_long.any():
            break
    for start, length in zip(*pending):
        subsegments = _split_on_rare_words(
            words.ids[start : start + length].tolist(), repetition
        )
        stable += [np.array([[start + low, high - low]]) for low, high in subsegments]
    return Segments(*np.concatenate(stable).T)


def _split_on_rare_words(
    ids: list[int], repetition: RepetitionConfig
) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, stop)`` bounds of a segment's stable subsegments.

    This is the fallback for segments that shrink so slowly that recounting on every pass would be
    quadratic. It searches for a rare word from both ends and recounts only the shorter side.
    """
    pending = [(0, len(ids))]
    while pending:
        low, high = pending.pop()
        counts, offset = Counter(ids[low:high]), 0
        while high - low >= repetition.least_words:
            if 2 * offset >= high - low:
                yield low, high
                break
            if counts[ids[low + offset]] < repetition.least_repeats:
                counts.subtract(ids[low : low + offset + 1])
                pending.append((low, low + offset))
                low, offset = low + offset + 1, 0
            elif counts[ids[high - offset - 1]] < repetition.least_repeats:
                counts.subtract(ids[high - offset - 1 : high])
                pending.append((high - offset, high))
                high, offset = high - offset - 1, 0
            else:
                offset += 1


def find_runs_by_lag(
    ids: np.ndarray, segments: Segments, repetition: RepetitionConfig
) -> np.ndarray:
    """Return a ``(start, length, period)`` row per run in the segments, sorted by start and period.

    At lag ``q``, a segment is divided into blocks of ``q`` words; three periods always contain two
    equal adjacent blocks. Lags are processed in bands from ``width`` to ``2 * width``. Prefix
    doubling gives equal n-grams of ``width`` words the same id, so comparing blocks of any length
    takes two id comparisons.
    """
    positions = concat_ranges(*segments)
    offsets = lengths_to_offsets(segments.lengths)
    words = ngram_ids = ids[positions].astype(np.int64)
    # For each position, the furthest end of any span covering it with a period below this band.
    covered_until = np.zeros(len(words), np.int64)
    max_lags = segments.lengths // repetition.least_repeats
    runs_by_band = [np.zeros((0, 3), np.int64)]
    width = 1
    while width <= max_lags.max(initial=0):
        n_lags = np.clip(max_lags - width + 1, 0, width)
        segment_ids = lengths_to_parent_indices(n_lags)
        lags = concat_ranges(np.full(len(n_lags), width), n_lags)
        n_pairs = segments.lengths[segment_ids] // lags - 1
        scan_ids = lengths_to_parent_indices(n_pairs)
        block_ids = concat_ranges(np.zeros_like(n_pairs), n_pairs)
        period = lags[scan_ids]
        head = offsets[segment_ids[scan_ids]] + block_ids * period
        tail = head + period - width
        are_equal = (ngram_ids[head] == ngram_ids[head + period]) & (
            ngram_ids[tail] == ngram_ids[tail + period]
        )
        matches = np.flatnonzero(are_equal & (covered_until[head] < head + 2 * period))

        group_starts = find_run_starts(
            matches - np.arange(len(matches)) + scan_ids[matches]
        )
        first = matches[group_starts]
        n_blocks = np.diff(group_starts, append=len(matches)) + 1
        start = head[first]
        period = period[first]
        run_segment_ids = segment_ids[scan_ids[first]]
        stop = start + n_blocks * period
        start -= _extension_length(
            words, start - 1, -1, period, start - offsets[run_segment_ids]
        )
        stop += _extension_length(
            words, stop, 1, period, offsets[run_segment_ids + 1] - stop
        )
        np.maximum.at(covered_until, start, stop)
        covered_until = np.maximum.accumulate(covered_until)
        min_length = np.maximum(
            repetition.least_words, repetition.least_repeats * period
        )
        runs_by_band.append(
            np.column_stack([positions[start], stop - start, period])[
                stop - start >= min_length
            ]
        )

        ngram_ids = np.unique(
            ngram_ids[:-width] << 32 | ngram_ids[width:], return_inverse=True
        )[1]
        width *= 2
    runs = np.concatenate(runs_by_band)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extension_length(
    words: np.ndarray,
    first: np.ndarray,
    step: int,
    period: np.ndarray,
    max_extension: np.ndarray,
) -> np.ndarray:
    """Count the words that continue each span's period, from ``first`` in direction ``step``."""
    extensions = np.minimum(period - 1, max_extension)
    for low, high in iter_weighted_slices(extensions, _MAX_COMPARISONS_PER_BATCH):
        limits = extensions[low:high]
        span_ids = low + lengths_to_parent_indices(limits)
        distance = concat_ranges(np.zeros_like(limits), limits)
        positions = first[span_ids] + step * distance
        is_mismatch = words[positions] != words[positions - step * period[span_ids]]
        np.minimum.at(extensions, span_ids[is_mismatch], distance[is_mismatch])
    return extensions


def _build_result_batch(
    doc_ids: pa.Array, words: Words, runs: np.ndarray
) -> pa.RecordBatch:
    start, length, period = np.ascontiguousarray(runs.T)
    drop_start_counts = np.bincount(start + period, minlength=len(words.ids) + 1)
    drop_end_counts = np.bincount(start + length, minlength=len(words.ids) + 1)
    kept_positions = np.flatnonzero(
        np.cumsum(drop_start_counts - drop_end_counts)[:-1] == 0
    )
    kept_offsets = np.searchsorted(kept_positions, words.offsets)
    kept_words = list_array(
        kept_offsets, words.vocabulary.take(words.ids[kept_positions])
    )
    run_offsets = np.searchsorted(start, words.offsets)
    start -= np.repeat(words.offsets[:-1], np.diff(run_offsets))
    run_structs = pa.StructArray.from_arrays(
        [start, length, period], ["start", "length", "period"]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_words": words.lengths,
            "runs": list_array(run_offsets, run_structs),
            "n_dropped": words.lengths - np.diff(kept_offsets),
            "collapsed": pc.binary_join(
                kept_words, pa.scalar(" ", words.vocabulary.type)
            ),
        }
    )
