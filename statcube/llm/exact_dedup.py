"""Exact deduplication using an extendible hash index on shared storage.

Each text is keyed by its hash. The directory maps a key's leading bits to a bucket. A bucket over
capacity splits on its next bit, and the directory doubles when that bit exceeds the global depth.
Each reduce task receives a range of buckets sorted by key and resolves hash collisions by chaining,
comparing texts byte for byte. Duplicates are pre-aggregated on the map side, so a text with a
billion copies is shuffled once per map task.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_distinct,
    expr,
    lit,
    sha2,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from statcube.llm.batches import iter_chunks
from statcube.llm.corpus import (
    filter_kept_documents,
    row_key,
    get_shuffle_partitions,
    staged,
    materialize,
    select_texts,
)
from statcube.operators.skew import salted_join
from statcube.sources.storage import work_folder

KEY_BITS = 63
BUCKETS_PER_PARTITION = 4
_SPARE_BITS = 3
_MERGE_BUFFER_BYTES = 32 << 20

_PARTIAL_GROUP_SCHEMA = "key long, text string, keep_id long, group_size long"
_ENTRY_SCHEMA = (
    "bucket int, key long, link int, keep_id long, group_size long, text_sha256 string"
)
_ENTRY_ARROW_TYPES = (
    pa.int32(),
    pa.int64(),
    pa.int32(),
    pa.int64(),
    pa.int64(),
    pa.string(),
)


@dataclass(frozen=True)
class Directory:
    """Extendible hash directory with one slot per key prefix of ``depth`` bits.

    A slot's local depth is the number of leading bits shared by all keys in its bucket.
    """

    local_depths: np.ndarray

    @classmethod
    def grow(cls, key_counts: np.ndarray, capacity: float) -> "Directory":
        """Build a directory by splitting from one bucket until none exceeds ``capacity`` keys.

        ``key_counts`` holds the number of keys per maximum-depth prefix. A bucket at maximum depth
        can remain over capacity, which causes skew but does not affect correctness.
        """
        max_depth = len(key_counts).bit_length() - 1
        directory = cls(np.zeros(1, int))
        while True:
            buckets = directory.buckets()
            depths = directory.local_depths
            bucket_sizes = np.bincount(
                buckets, key_counts.reshape(len(buckets), -1).sum(axis=1)
            )
            depths = depths + (
                (bucket_sizes[buckets] > capacity) & (depths < max_depth)
            )
            if np.array_equal(depths, directory.local_depths):
                return directory
            directory = cls(
                np.repeat(depths, 2) if depths.max() > directory.depth else depths
            )

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits that select a slot."""
        return len(self.local_depths).bit_length() - 1

    def buckets(self) -> np.ndarray:
        """Return the bucket id of each slot. Buckets are numbered in key order."""
        slots = np.arange(len(self.local_depths))
        return np.cumsum(slots % (1 << (self.depth - self.local_depths)) == 0) - 1


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index with one entry per distinct text.

    ``directory`` has columns slot, bucket, local_depth and key_bits. ``entries`` has bucket, key,
    link (the position in the key's collision chain), keep_id, group_size and text_sha256. Entry
    files are sorted by key, so filters on key or bucket skip most unrelated data.
    """

    directory: DataFrame
    entries: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "HashIndex":
        """Load the index that :func:`find_exact_duplicates` wrote to ``folder``."""
        read_parquet = spark.read.parquet
        return cls(
            read_parquet(f"{folder}/directory"), read_parquet(f"{folder}/entries")
        )

    def look_up(self, documents: DataFrame) -> DataFrame:
        """Look up documents, returning the same columns as :func:`find_exact_duplicates`.

        Texts missing from the index get a null keep_id and group_size. Only the buckets that the
        documents' keys map to are read.
        """
        n_slots, key_bits = self.directory.selectExpr(
            "count(*)", "max(key_bits)"
        ).first()
        document_keys = _compute_document_keys(documents, key_bits)
        slot = shiftright("key", key_bits - n_slots.bit_length() + 1).alias("slot")
        matched_slots = document_keys.select(slot).join(
            broadcast(self.directory), "slot"
        )
        buckets = matched_slots.agg(collect_set("bucket")).first()[0]
        return _join_entries(
            document_keys, self.entries.filter(col("bucket").isin(buckets))
        )


def find_exact_duplicates(
    documents: DataFrame, folder: str | None = None, key_bits: int = KEY_BITS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and row_key for each input row.

    Texts are compared byte for byte, with null treated as empty. The largest ``doc_id`` in each
    group is kept; a null id is kept only if the group has no other id. Duplicate rows all count
    toward the group size and get the same ``kept`` value.

    The index is written to a new ``folder``, by default under the shared work folder. Reducing
    ``key_bits`` only lengthens the collision chains. Long texts are compared in full, other columns
    are ignored and empty input returns no rows.
    """
    spark = documents.sparkSession
    folder = folder or work_folder(spark, "hash-index")
    document_keys = _compute_document_keys(documents, key_bits)
    directory = _plan_directory(document_keys, key_bits)
    buckets = directory.buckets()
    slots = {"slot": np.arange(len(buckets)), "bucket": buckets.astype(np.int32)}
    slots = spark.createDataFrame(
        pa.table(slots | {"local_depth": directory.local_depths})
    )
    slots = materialize(
        slots.withColumn("key_bits", lit(key_bits)).coalesce(1), f"{folder}/directory"
    )

    n_buckets = int(buckets[-1]) + 1
    n_partitions = min(n_buckets, get_shuffle_partitions(spark))
    partial_groups = (
        select_texts(documents)
        .withColumn("key", _text_hash_key(key_bits))
        .mapInArrow(_preaggregate_duplicates, _PARTIAL_GROUP_SCHEMA)
        .withColumn("slot", shiftright("key", key_bits - directory.depth))
        .join(broadcast(slots.select("slot", "bucket")), "slot")
        .repartitionById(
            n_partitions, expr(f"int(bucket * {n_partitions}L div {n_buckets})")
        )
        .sortWithinPartitions("key")
    )
    entries = materialize(
        partial_groups.mapInArrow(_build_chain_entries, _ENTRY_SCHEMA),
        f"{folder}/entries",
    )
    return _join_entries(document_keys, entries)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` and all of its columns.

    Ties between rows with the same text and id are broken by a hash of their other columns.
    """
    return filter_kept_documents(
        documents, find_exact_duplicates(documents).filter("group_size > 1")
    )


def _text_hash_key(key_bits: int) -> Column:
    return shiftrightunsigned(xxhash64("text"), 64 - key_bits)


def _compute_document_keys(documents: DataFrame, key_bits: int) -> DataFrame:
    columns = {
        "key": _text_hash_key(key_bits),
        "text_sha256": sha2("text", 256),
        "row_key": row_key(),
    }
    return staged(
        select_texts(documents).withColumns(columns).drop("text"), "addresses"
    )


def _join_entries(document_keys: DataFrame, entries: DataFrame) -> DataFrame:
    """Join documents to their index entries on the SHA-256 digest.

    Digests were verified to be unique within each chain, so texts need not be shuffled again.
    """
    groups = entries.select("text_sha256", "keep_id", "group_size")
    joined = salted_join(document_keys, groups, ["text_sha256"], "row_key", "left")
    kept_expr = "group_size IS NULL OR doc_id <=> keep_id AS kept"
    return joined.selectExpr(
        "doc_id", "keep_id", "group_size", kept_expr, "text_sha256", "row_key"
    )


def _plan_directory(document_keys: DataFrame, key_bits: int) -> Directory:
    """Build the directory from a histogram of key prefixes.

    Both scale with the number of shuffle partitions rather than with the data size.
    """
    target_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(
        document_keys.sparkSession
    )
    max_depth = min(key_bits, target_buckets.bit_length() + _SPARE_BITS)
    prefix = shiftright("key", key_bits - max_depth)
    key_counts = np.zeros(1 << max_depth)
    for slot, n_keys in (
        document_keys.groupBy(prefix).agg(count_distinct("key")).collect()
    ):
        key_counts[slot] = n_keys
    return Directory.grow(
        key_counts, capacity=max(1, key_counts.sum() / target_buckets)
    )


def _preaggregate_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine duplicate texts within a task into partial groups.

    Groups with duplicates are buffered across chunks and flushed early only if the buffer is full.
    """

    def merge_groups(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(["key", "text"], use_threads=False)
        totals = groups.aggregate([("keep_id", "max"), ("group_size", "sum")])
        return totals.rename_columns(
            {"keep_id_max": "keep_id", "group_size_sum": "group_size"}
        )

    buffered: list[pa.Table] = []
    for batch in iter_chunks(batches):
        ones = np.ones(len(batch), np.int64)
        columns = [batch["key"], batch["text"], batch["doc_id"], ones]
        partial_groups = merge_groups(
            [*buffered, pa.table(columns, ["key", "text", "keep_id", "group_size"])]
        )
        has_duplicates = partial_groups["group_size"].to_numpy() > 1
        buffered = [partial_groups.filter(has_duplicates)]
        yield from partial_groups.filter(~has_duplicates).to_batches()
        if buffered[0].nbytes > _MERGE_BUFFER_BYTES:
            yield from buffered.pop().to_batches()
    for partial_groups in buffered:
        yield from partial_groups.to_batches()


def _build_chain_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's partial groups into index entries.

    The input is sorted by key, so only one collision chain is held in memory at a time.
    """
    column_names = ("bucket", "key", "text", "keep_id", "group_size")
    partial_groups = (
        row
        for batch in iter_chunks(batches)
        for row in zip(*(batch[n].tolist() for n in column_names))
    )
    entries = (
        (*bucket_and_key, chain_position, *entry)
        for bucket_and_key, key_groups in groupby(partial_groups, itemgetter(0, 1))
        for chain_position, entry in enumerate(_resolve_hash_collisions(key_groups))
    )
    for rows in batched(entries, 10_000):
        columns = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*rows), _ENTRY_ARROW_TYPES)
        ]
        yield pa.record_batch(
            columns, [field.split()[0] for field in _ENTRY_SCHEMA.split(",")]
        )


def _resolve_hash_collisions(
    partial_groups: Iterator[tuple],
) -> list[tuple[int | None, int, str]]:
    """Return (keep_id, group_size, digest) for each distinct text in one key's partial groups."""
    chain: list[list] = []
    for *_, text, keep_id, group_size in partial_groups:
        text_bytes = text.encode()
        entry = next((entry for entry in chain if entry[0] == text_bytes), None)
        if entry is None:
            chain.append([text_bytes, keep_id, group_size])
        else:
            entry[1] = max(
                (doc_id for doc_id in (entry[1], keep_id) if doc_id is not None),
                default=None,
            )
            entry[2] += group_size
    groups_by_digest = {
        hashlib.sha256(text_bytes).hexdigest(): group for text_bytes, *group in chain
    }
    if len(groups_by_digest) < len(chain):
        raise ValueError("two different texts share both their key and their SHA-256")
    return [(*groups_by_digest[digest], digest) for digest in sorted(groups_by_digest)]
