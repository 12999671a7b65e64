"""Look up each text's keys in a table too large to broadcast, and sum the values per text.

A join would shuffle one row per key occurrence. Instead, each chunk of texts sends every shard of
the table one packed request with deduplicated keys and receives one packed response. A hot key
therefore costs its shard one lookup per chunk, and no task holds more than one shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from statcube.llm.batches import find_run_starts
from statcube.llm.corpus import get_shuffle_partitions

REQUEST_TYPE = "struct<shard:int,keys:binary,texts:binary>"
SHARD_ROWS = 2_000_000

_KEY = np.dtype("<i8")
_TEXT = np.dtype("<u2")
_SUM = np.dtype("<f8")
_MAX_TEXTS_PER_CHUNK = 1 << 15


def pack_requests(
    keys: np.ndarray, text_indices: np.ndarray, n_shards: int
) -> pa.StructArray:
    """Build one ``REQUEST_TYPE`` struct per shard for a chunk of texts.

    ``keys[i]`` occurs in text ``text_indices[i]``. Each request lists the distinct keys and their
    occurrences, encoded as ``2 * text_index`` with the low bit set on a key's first occurrence.
    """
    if text_indices.max(initial=0) >= _MAX_TEXTS_PER_CHUNK:
        raise ValueError(f"a chunk may have at most {_MAX_TEXTS_PER_CHUNK} texts")
    order = np.argsort(keys)
    keys = keys[order]
    text_indices = 2 * text_indices[order].astype(_TEXT)
    key_starts = find_run_starts(keys)
    text_indices[key_starts] += 1
    keys = keys[key_starts].astype(_KEY)
    shards = ((keys >> 32) + (1 << 31)) * n_shards >> 32
    shard_starts = find_run_starts(shards)
    fields = [
        shards[shard_starts].astype(np.int32),
        _pack_arrays(keys, shard_starts),
        _pack_arrays(text_indices, key_starts[shard_starts]),
    ]
    return pa.StructArray.from_arrays(fields, ["shard", "keys", "texts"])


@dataclass(frozen=True)
class ShardedTable:
    """A materialized table of numeric columns, range-partitioned on a uniform 64-bit ``hash``."""

    rows: DataFrame
    n_shards: int

    @classmethod
    def of(cls, rows: DataFrame, shard_rows: int = SHARD_ROWS) -> "ShardedTable":
        """Create shards of up to about ``shard_rows`` rows, at least one per shuffle partition."""
        n_shards = math.ceil(rows.count() / shard_rows)
        return cls(rows, max(n_shards, get_shuffle_partitions(rows.sparkSession)))

    def sums(self, requests: DataFrame) -> DataFrame:
        """Sum each value column over a text's keys, for every ``row`` with a matching key.

        ``requests`` has a ``request`` column and the ``row`` number of the chunk's first text; the
        remaining texts are numbered consecutively. Table rows with the same hash are summed.
        """
        names = [name for name in self.rows.columns if name != "hash"]
        shard = expr(f"int(((hash >> 32) + {1 << 31}L) * {self.n_shards} >> 32)")
        flat_requests = requests.select("row", "request.*")
        combined = self.rows.withColumn("shard", shard).unionByName(
            flat_requests, allowMissingColumns=True
        )
        responses = (
            combined.repartitionById(self.n_shards, "shard")
            .sortWithinPartitions(col("row").asc_nulls_first())
            .mapInArrow(
                partial(_serve_requests, names=names),
                "row long, texts binary, sums binary",
            )
        )
        by_chunk = responses.repartition(
            get_shuffle_partitions(requests.sparkSession), "row"
        )
        schema = ", ".join(["row long", *(f"{name} double" for name in names)])
        return by_chunk.sortWithinPartitions("row").mapInArrow(
            partial(_sum_responses, names=names), schema
        )


def _serve_requests(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one response per request to a shard. The shard's rows must precede its requests."""
    shard_batches, shard = [], None
    for batch in batches:
        is_request = batch["row"].is_valid()
        if shard is None:
            shard_batches.append(
                batch.select(["hash", *names]).filter(pc.invert(is_request))
            )
            if not is_request.true_count:
                continue
            shard = (
                pa.Table.from_batches(shard_batches).to_pandas().groupby("hash").sum()
            )
            shard_batches.clear()
        requests, value_columns = batch.filter(is_request), shard.to_numpy().T
        for row, keys, texts in zip(
            requests["row"], requests["keys"], requests["texts"]
        ):
            texts = _unpack_array(texts, _TEXT)
            positions = shard.index.get_indexer(_unpack_array(keys, _KEY))[
                np.cumsum(texts & 1) - 1
            ]
            texts, positions = texts[positions >= 0] >> 1, positions[positions >= 0]
            matched_texts = np.flatnonzero(np.bincount(texts)).astype(_TEXT)
            sums = np.array(
                [
                    np.bincount(texts, column[positions])[matched_texts]
                    for column in value_columns
                ],
                _SUM,
            )
            response = {
                "row": [row.as_py()],
                "texts": [matched_texts.tobytes()],
                "sums": [sums.tobytes()],
            }
            yield pa.record_batch(response)


def _sum_responses(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Sum each chunk's responses per text in a single streaming pass."""
    responses = (
        response
        for batch in batches
        for response in zip(batch["row"].tolist(), batch["texts"], batch["sums"])
    )
    for first_row, chunk_responses in groupby(responses, itemgetter(0)):
        totals = np.zeros((len(names), _MAX_TEXTS_PER_CHUNK))
        is_matched = np.zeros(_MAX_TEXTS_PER_CHUNK, bool)
        for _, texts, sums in chunk_responses:
            texts = _unpack_array(texts, _TEXT)
            totals[:, texts] += _unpack_array(sums, _SUM).reshape(
                len(names), len(texts)
            )
            is_matched[texts] = True
        matched_texts = np.flatnonzero(is_matched)
        yield pa.record_batch(
            [first_row + matched_texts, *totals.take(matched_texts, axis=1)],
            ["row", *names],
        )


def _pack_arrays(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array(
        [part.tobytes() for part in np.split(values, starts)[1:]], pa.binary()
    )


def _unpack_array(packed: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(packed.as_py(), dtype)
