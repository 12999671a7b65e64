"""Near-duplicate detection with SimHash (Charikar, 2002) and vantage-point trees.

Texts are read once and only their 64-bit fingerprints are shuffled. Fingerprints are deduplicated
first, so a large group of copies costs one row. The top levels of the tree are fitted on a sample
and route each distinct fingerprint to every shard whose region contains or borders it. Each shard
then builds its subtree from all of its fingerprints. Sampling affects only the partitioning, never
which pairs match.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, xxhash64

from statcube.functions.arrow import iter_consecutive_groups
from statcube.llm.batches import (
    Words,
    iter_chunks,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from statcube.llm.components import connected_components
from statcube.llm.corpus import (
    filter_kept_documents,
    row_key,
    broadcast_model,
    get_shuffle_partitions,
    staged,
    select_texts,
)
from statcube.llm.vantage_tree import VantageTree, find_close_pairs
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.skew import salted_join

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]

_SHINGLES_PER_BATCH = 1 << 17
_MIN_SHARD_SIZE = 2_000
_SAMPLE_PER_SHARD = 200
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


@dataclass(frozen=True)
class SimHash:
    """Configuration for SimHash deduplication.

    Fingerprints are computed from shingles of ``shingle_words`` words and match if their Hamming
    distance is at most ``radius``.

    ``shard_size`` is the target maximum number of fingerprints per shard, and ``max_sample`` limits
    how many are collected to the driver to fit the top of the tree. Neither affects the result.
    """

    shingle_words: int = 3
    seed: int = 42
    radius: int = 3
    shard_size: int = 1_000_000
    max_sample: int = 1_000_000


def fingerprints(documents: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return doc_id, row_key and the SimHash ``fingerprint`` (a signed long) for each document.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, counting
    duplicates; ties give 0. Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter
    than a shingle is treated as one shingle, and a text that is null or has no words hashes to zero.
    """

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            hashes = _compute_fingerprints(
                Words.split(pc.ascii_lower(batch["text"])), config
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(hashes)
            )

    texts_df = select_texts(documents).withColumn("row_key", row_key())
    return texts_df.mapInArrow(
        fingerprint_partition, "doc_id long, row_key string, fingerprint long"
    )


def find_simhash_duplicates(
    documents: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns doc_id, row_key, fingerprint, component_id (the component's minimum id) and kept for each
    input row, including duplicate rows.

    The search is exact and texts are not truncated. Texts with no words have fingerprint zero and
    are matched like any others. A row with a null id still connects its neighbours, but component_id
    is null only if the component has no other id. Other columns are ignored, and empty input returns
    no rows.
    """
    fingerprints_df = staged(fingerprints(documents, config), "fingerprints")
    distinct_df = staged(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "classes",
    )
    edges_df = staged(
        _search_shards(distinct_df, config, _build_spanning_forest), "links"
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    members_df = hint_shuffle_join(distinct_df).join(roots_df, "fingerprint", "left")
    members_df = staged(
        members_df.withColumn("root", coalesce("root", "fingerprint")), "roots"
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    assignments_df = salted_join(
        members_df.drop("doc_id"), component_ids_df, ["root"], "fingerprint"
    )
    return salted_join(
        fingerprints_df, assignments_df, ["fingerprint"], "row_key"
    ).selectExpr(
        *fingerprints_df.columns, "component_id", "doc_id <=> component_id AS kept"
    )


def drop_simhash_duplicates(
    documents: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`find_simhash_duplicates` component.

    The row with the minimum id is kept.
    """
    return filter_kept_documents(documents, find_simhash_duplicates(documents, config))


def find_close_fingerprints(
    fingerprints_df: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return low, high and distance for each pair of distinct fingerprints within the radius.

    The ``fingerprint`` column is deduplicated and nulls are dropped.
    """
    distinct_df = staged(
        fingerprints_df.select("fingerprint").dropna().distinct(), "classes"
    )
    pairs = _search_shards(
        distinct_df, config, lambda pair_batches, size: pair_batches
    ).distinct()
    return pairs.selectExpr(
        "node AS low", "root AS high", "bit_count(node ^ root) AS distance"
    )


def _compute_fingerprints(words: Words, config: SimHash) -> np.ndarray:
    widths = np.minimum(words.lengths, config.shingle_words)
    n_shingles = np.where(widths > 0, words.lengths - widths + 1, 0)
    rows = lengths_to_parent_indices(n_shingles)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    bit_counts = np.zeros((len(widths), 8, 8), np.int64)
    separator = pa.scalar(b" ")
    vocabulary_bytes = words.vocabulary.cast(pa.binary())
    for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch_rows, batch_starts = (
            values[offset : offset + _SHINGLES_PER_BATCH] for values in (rows, starts)
        )
        tokens = vocabulary_bytes.take(
            words.ids[concat_ranges(batch_starts, widths[batch_rows])]
        )
        shingles = pc.binary_join(
            list_array(lengths_to_offsets(widths[batch_rows]), tokens), separator
        )
        hashes = map(
            xxhash.xxh64_intdigest, shingles.to_numpy(False), repeat(config.seed)
        )
        hash_bytes = (
            np.fromiter(hashes, np.uint64, len(batch_rows))
            .view(np.uint8)
            .reshape(-1, 8)
        )
        batch_counts = bit_counts[batch_rows[0] : batch_rows[-1] + 1]
        for i in range(8):
            histogram = np.bincount(
                (batch_rows - batch_rows[0]) * 256 + hash_bytes[:, i],
                minlength=len(batch_counts) * 256,
            )
            batch_counts[:, i] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    return np.packbits(2 * bit_counts > n_shingles[:, None, None]).view(np.int64)


def _search_shards(
    distinct_df: DataFrame,
    config: SimHash,
    reduce_pairs: Callable[[PairBatches, int], PairBatches],
) -> DataFrame:
    """Apply ``reduce_pairs`` to each shard's close pairs and return (node, root) fingerprint edges."""
    spark = distinct_df.sparkSession
    get_tree = broadcast_model(spark, _build_partition_tree(distinct_df, config))

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = get_tree()
        for batch in filter(len, batches):
            hashes = batch["fingerprint"].to_numpy()
            shards, members = zip(*tree.route(hashes.view(np.uint64)))
            shard_ids = np.repeat(shards, [len(indices) for indices in members])
            yield pa.record_batch(
                {"shard": shard_ids, "fingerprint": hashes[np.concatenate(members)]}
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = get_tree()
        for shard in iter_consecutive_groups(batches, "shard"):
            hashes = shard["fingerprint"].to_numpy()
            bits = tree.bits[shard["shard"][0].as_py()]
            pairs = find_close_pairs(hashes.view(np.uint64), config.radius, bits)
            for src, dst in reduce_pairs(pairs, len(hashes)):
                yield pa.record_batch({"node": hashes[src], "root": hashes[dst]})

    routed_df = distinct_df.select("fingerprint").mapInArrow(
        route_to_shards, "shard long, fingerprint long"
    )
    sharded_df = routed_df.repartition(get_shuffle_partitions(spark), "shard")
    return sharded_df.sortWithinPartitions(*routed_df.columns).mapInArrow(
        search_partition, "node long, root long"
    )


def _build_partition_tree(distinct_df: DataFrame, config: SimHash) -> VantageTree:
    """Fit the partitioning tree on a sample, shrinking shards if needed to keep every task busy."""
    n_fingerprints = max(distinct_df.count(), 1)
    balanced_size = max(
        n_fingerprints // get_shuffle_partitions(distinct_df.sparkSession),
        _MIN_SHARD_SIZE,
    )
    shard_size = min(config.shard_size, balanced_size)
    sample_rate = min(
        1, _SAMPLE_PER_SHARD / shard_size, config.max_sample / n_fingerprints
    )
    sampled_df = distinct_df.filter(
        xxhash64("fingerprint") / 2.0**64 + 0.5 <= sample_rate
    )
    sample = (
        sampled_df.select("fingerprint")
        .limit(config.max_sample)
        .toArrow()["fingerprint"]
    )
    sorted_sample = np.sort(sample.to_numpy()).view(np.uint64)
    return VantageTree.grow(
        sorted_sample, config.radius, max(sample_rate * shard_size, 1)
    )


def _build_spanning_forest(pairs: PairBatches, size: int) -> PairBatches:
    """Reduce ``pairs`` to fewer than ``size`` edges with the same connectivity, using union-find."""
    parents = np.arange(size)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(
            grandparents := parents[parents[nodes]], parents[nodes]
        ):
            parents[nodes] = grandparents
        return grandparents

    for src, dst in pairs:
        while len(src):
            src, dst = find_roots(src), find_roots(dst)
            needs_union = src != dst
            src, dst = (
                np.maximum(src, dst)[needs_union],
                np.minimum(src, dst)[needs_union],
            )
            np.minimum.at(parents, src, dst)
    roots = find_roots(np.arange(size))
    non_roots = np.flatnonzero(roots != np.arange(size))
    yield non_roots, roots[non_roots]
