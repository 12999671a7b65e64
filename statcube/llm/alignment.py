"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Distilling a model into one with a different vocabulary requires knowing which tokens cover the same
bytes, and which B token usually corresponds to each A token. Tokens are byte intervals; overlapping
intervals are merged into a *group*, and within a group every A token is *linked* to every B token.

A text's tokens are packed as little-endian 32-bit integers: twice the id, plus one for the first
token of a group. :func:`explode_aligned_groups` unpacks them.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, monotonically_increasing_id

from statcube.functions.sql import named_columns
from statcube.llm.batches import (
    iter_chunks,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    iter_weighted_slices,
    utf8_lengths,
)
from statcube.llm.corpus import (
    select_most_frequent,
    broadcast_model,
    staged,
    select_texts,
)
from statcube.llm.encoders import Encoder
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.skew import salted_join

_PACKED_DTYPE = np.dtype("<u4")
_TOKEN_COLUMNS = ("a_tokens", "b_tokens")
# Two token ids and a text's index within its slice are packed into one 64-bit key.
_ID_BITS = 22
_SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
_MAX_LINKS_PER_BATCH = 1 << 20
_SMALL_GROUP_SIZE = 8
_MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class _Tokens:
    """One tokenizer's output for a batch of texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    ids: np.ndarray
    opens_group: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> "_Tokens":
        values = np.frombuffer(b"".join(packed.to_numpy(False)), _PACKED_DTYPE)
        offsets = lengths_to_offsets(utf8_lengths(packed) // _PACKED_DTYPE.itemsize)
        return cls((values >> 1).astype(np.int64), (values & 1).astype(bool), offsets)

    def pack(self) -> pa.Array:
        values = (2 * self.ids + self.opens_group).astype(_PACKED_DTYPE)
        return pa.array(
            [values[start:end].tobytes() for start, end in pairwise(self.offsets)],
            pa.binary(),
        )

    def group_bounds(self) -> np.ndarray:
        """Return each group's start index, followed by the total token count."""
        return np.append(np.flatnonzero(self.opens_group), len(self.ids))

    def merged(self) -> tuple["_Tokens", np.ndarray]:
        """Deduplicate ids within large groups; return the tokens and their occurrence counts."""
        bounds = self.group_bounds()
        sizes = np.diff(bounds)
        large_groups = np.flatnonzero(sizes > _SMALL_GROUP_SIZE)
        positions = concat_ranges(bounds[large_groups], sizes[large_groups])
        keys = (
            lengths_to_parent_indices(sizes[large_groups]) << _ID_BITS
            | self.ids[positions]
        )
        _, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        weights = np.ones(len(self.ids), np.int64)
        weights[positions] = 0
        weights[positions[first_indices]] = counts
        keep_indices = np.flatnonzero(weights)
        offsets = np.searchsorted(keep_indices, self.offsets)
        return (
            _Tokens(self.ids[keep_indices], self.opens_group[keep_indices], offsets),
            weights[keep_indices],
        )


def align_tokens(
    documents: DataFrame,
    encoder_factory_a: Callable[[], Encoder],
    encoder_factory_b: Callable[[], Encoder],
) -> DataFrame:
    """Return doc_id, n_a, n_b, n_groups and packed a_tokens and b_tokens per row, without a shuffle.

    Each task creates the two encoders, which both encode a space plus the full text, without
    truncation. A text that is null, empty or fails to round-trip through either encoder has no
    tokens and no groups. Null ids and duplicate rows are preserved, other columns are ignored and
    empty input produces no rows.
    """
    get_factories = broadcast_model(
        documents.sparkSession, (encoder_factory_a, encoder_factory_b)
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = [factory() for factory in get_factories()]
        if max(len(encoder.spellings) for encoder in encoders) > 1 << _ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << _ID_BITS} entries")
        for batch in iter_chunks(batches):
            sizes, encodings = utf8_lengths(batch["text"]), [
                e.encode(batch["text"]) for e in encoders
            ]
            is_alignable = pc.and_(*(ids.is_valid() for ids in encodings)).to_numpy(
                False
            ) & (sizes > 0)
            row_indices = pa.array(np.arange(len(batch)), mask=~is_alignable)
            for start, end in iter_weighted_slices(
                sizes * _PACKED_DTYPE.itemsize, _SLICE_BYTES
            ):
                a, b = _align_sides(
                    [ids.take(row_indices[start:end]) for ids in encodings], encoders
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][start:end],
                        "n_a": np.diff(a.offsets),
                        "n_b": np.diff(b.offsets),
                        "n_groups": np.diff(
                            lengths_to_offsets(a.opens_group)[a.offsets]
                        ),
                        "a_tokens": a.pack(),
                        "b_tokens": b.pack(),
                    }
                )

    schema = "doc_id long, n_a long, n_b long, n_groups long, a_tokens binary, b_tokens binary"
    return select_texts(documents).mapInArrow(align_batches, schema)


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return each interval's 0-based overlap group, in start order; touching is not overlapping."""
    order = np.lexsort((ends, starts))
    is_new_group = np.zeros(len(order), bool)
    is_new_group[1:] = starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(is_new_group)
    return groups


def explode_aligned_groups(alignments: DataFrame) -> DataFrame:
    """Return one row per :func:`align_tokens` group: doc_id, 0-based group_no, a_ids and b_ids."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, a, b in _unpack_alignments(batches):
            n_groups = np.diff(lengths_to_offsets(a.opens_group)[a.offsets])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(lengths_to_parent_indices(n_groups)),
                    "group_no": concat_ranges(np.zeros_like(n_groups), n_groups),
                    "a_ids": list_array(a.group_bounds(), a.ids.astype(np.int32)),
                    "b_ids": list_array(b.group_bounds(), b.ids.astype(np.int32)),
                }
            )

    schema = "doc_id long, group_no long, a_ids array<int>, b_ids array<int>"
    return alignments.select("doc_id", *_TOKEN_COLUMNS).mapInArrow(
        explode_batches, schema
    )


def count_links(alignments: DataFrame) -> DataFrame:
    """Return the ``count`` of rows that link each (a_id, b_id) pair, with an ``is_best`` flag.

    A pair is best if no other pair with the same a_id has a higher count, so ties are all flagged.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, a, b in _unpack_alignments(batches):
            distinct_keys = np.zeros(0, np.int64)
            for text_indices, pairs, _ in _links(a, b):
                distinct_keys = np.sort(
                    np.concatenate(
                        [distinct_keys, text_indices << 2 * _ID_BITS | pairs]
                    )
                )
                distinct_keys = distinct_keys[find_run_starts(distinct_keys)]
            pairs, counts = pc.value_counts(
                distinct_keys & (1 << 2 * _ID_BITS) - 1
            ).flatten()
            yield pa.record_batch({"pair": pairs, "count": counts})

    partial_counts = alignments.select(*_TOKEN_COLUMNS).mapInArrow(
        count_batches, "pair long, count long"
    )
    id_columns = named_columns(
        a_id=f"int(pair >> {_ID_BITS})", b_id=f"int(pair % {1 << _ID_BITS})"
    )
    # Each a_id has at most one row per b_id, which bounds the window partition size.
    counts = partial_counts.groupBy(*id_columns).agg(*named_columns(count="sum(count)"))
    return counts.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY a_id) AS is_best"
    )


def compute_link_agreement(
    alignments: DataFrame,
    link_counts: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    head_rows: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each row's ``keep`` columns and link frequency metrics: n_links, n_best and count_sum.

    ``link_counts`` is a stored result of :func:`count_links` for this or another corpus; missing
    pairs count as 0. At most ``head_rows`` of its most frequent pairs are broadcast, and the rest
    are looked up with a salted join, which gives the same result.
    """
    link_counts = link_counts.selectExpr(
        f"bigint(a_id) << {_ID_BITS} | b_id AS pair", "count", "is_best"
    )
    top_pairs = select_most_frequent(link_counts, head_rows).toArrow()
    get_top_pairs = broadcast_model(alignments.sparkSession, top_pairs)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, is_best = (
            column.to_numpy() for column in get_top_pairs().columns
        )
        pair_index = pd.Index(pairs)
        counts = np.append(counts, 0)
        is_best = np.append(is_best, False)
        for batch, a, b in _unpack_alignments(batches):
            totals = np.zeros((3, len(batch)), np.int64)
            rare_links = [np.zeros((3, 0), np.int64)]
            for text_indices, pairs, weights in _links(a, b):
                positions = pair_index.get_indexer(pairs)
                run_starts = find_run_starts(text_indices)
                for total, factor in zip(
                    totals, (1, is_best[positions], counts[positions])
                ):
                    total[text_indices[run_starts]] += np.add.reduceat(
                        weights * factor, run_starts
                    )
                missing = np.flatnonzero(positions < 0)
                rare_links.append(
                    np.stack([text_indices[missing], pairs[missing], weights[missing]])
                )
            text_indices, *fields = np.concatenate(rare_links, axis=1)
            offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
            rare_links = list_array(
                offsets, pa.StructArray.from_arrays(fields, ["pair", "weight"])
            )
            names = [*keep, "n_links", "n_best", "count_sum", "rare"]
            yield pa.record_batch(
                [*batch.select(keep).columns, *totals, rare_links], names
            )

    schema = (
        f"{alignments.select(*keep).schema.toDDL()}, n_links long, n_best long, count_sum long,"
        " rare array<struct<pair:long,weight:long>>"
    )
    scored = alignments.select(*keep, *_TOKEN_COLUMNS).mapInArrow(score_batches, schema)
    if len(top_pairs) == link_counts.count():
        return scored.drop("rare")
    scored = staged(scored.withColumn("row", monotonically_increasing_id()), "links")
    rare_matches = salted_join(
        scored.select("row", inline("rare")), link_counts, ["pair"], "row"
    )
    rare_aggs = named_columns(
        rare_best="sum(IF(is_best, weight, 0))", rare_sum="sum(weight * count)"
    )
    return scored.join(
        hint_shuffle_join(rare_matches.groupBy("row").agg(*rare_aggs)), "row", "left"
    ).selectExpr(
        *keep,
        "n_links",
        "n_best + coalesce(rare_best, 0) AS n_best",
        "count_sum + coalesce(rare_sum, 0) AS count_sum",
    )


def compute_alignment_digests(
    alignments: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and ``groups_sha256``, which is ``''`` if it has no tokens.

    The digest covers the groups' token ids, serialized as ``a1,a2|b1;a3|b2,b3``.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixed_ids = pa.array([], pa.binary())
        for batch, a, b in _unpack_alignments(batches):
            n_ids = int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1
            new_ids = range(len(prefixed_ids) // 3, n_ids)
            new_ids = [
                b"%c%d" % (delimiter, n) for n in new_ids for delimiter in b",;|"
            ]
            prefixed_ids = pa.concat_arrays(
                [prefixed_ids, pa.array(new_ids, pa.binary())]
            )
            indices = np.empty(len(a.ids) + len(b.ids), np.int64)
            n_b_before = np.repeat(b.group_bounds()[:-1], np.diff(a.group_bounds()))
            n_a_before = np.repeat(a.group_bounds()[1:], np.diff(b.group_bounds()))
            indices[np.arange(len(a.ids)) + n_b_before] = 3 * a.ids + a.opens_group
            indices[np.arange(len(b.ids)) + n_a_before] = 3 * b.ids + 2 * b.opens_group
            serialized = pc.binary_join(
                list_array(a.offsets + b.offsets, prefixed_ids.take(indices)), b""
            )
            digests = [
                hashlib.sha256(x[1:]).hexdigest() if x else ""
                for x in serialized.tolist()
            ]
            yield batch.select(keep).append_column(
                "groups_sha256", pa.array(digests, pa.string())
            )

    schema = f"{alignments.select(*keep).schema.toDDL()}, groups_sha256 string"
    return alignments.select(*keep, *_TOKEN_COLUMNS).mapInArrow(hash_batches, schema)


def _align_sides(
    encodings: list[pa.ListArray], encoders: list[Encoder]
) -> list[_Tokens]:
    """Group overlapping tokens. Both encodings cover the same bytes, so texts can be concatenated."""
    ids = [encoding.flatten().to_numpy() for encoding in encodings]
    bounds = [
        lengths_to_offsets(encoder.widths[token_ids])
        for encoder, token_ids in zip(encoders, ids)
    ]
    starts = np.concatenate([x[:-1] for x in bounds])
    ends = np.concatenate([x[1:] for x in bounds])
    groups = np.split(coalesce_intervals(starts, ends), [len(ids[0])])
    return [
        _Tokens(
            token_ids,
            np.diff(group_ids, prepend=-1) > 0,
            encoding.offsets.to_numpy().astype(np.int64),
        )
        for token_ids, group_ids, encoding in zip(ids, groups, encodings)
    ]


def _unpack_alignments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _Tokens, _Tokens]]:
    for batch in batches:
        sizes = (
            sum(utf8_lengths(batch[column]) for column in _TOKEN_COLUMNS)
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in iter_weighted_slices(sizes, _SLICE_BYTES):
            yield batch[start:end], *(
                _Tokens.unpack(batch[column][start:end]) for column in _TOKEN_COLUMNS
            )


def _links(
    a: _Tokens, b: _Tokens
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield links as (text index, packed id pair, count) arrays, in bounded chunks ordered by text.

    When token boundaries stay misaligned, as in a long run of one repeated syllable, a group has
    many links but few distinct ones, so only the distinct links are expanded.
    """
    (a, a_weights), (b, b_weights) = a.merged(), b.merged()
    text_indices = lengths_to_parent_indices(np.diff(a.offsets))
    groups = np.cumsum(a.opens_group) - 1
    bounds = b.group_bounds()
    b_starts = bounds[groups]
    n_links = np.diff(bounds)[groups]
    for start, end in iter_weighted_slices(n_links, _MAX_LINKS_PER_BATCH):
        a_idx = start + lengths_to_parent_indices(n_links[start:end])
        b_idx = concat_ranges(b_starts[start:end], n_links[start:end])
        yield text_indices[a_idx], a.ids[a_idx] << _ID_BITS | b.ids[b_idx], a_weights[
            a_idx
        ] * b_weights[b_idx]
