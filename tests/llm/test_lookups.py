"""Test packed lookups against a dictionary-based reference."""

from collections import Counter

import numpy as np
import pyarrow as pa

from statcube.llm.lookups import ShardedTable, pack_requests


def test_sums_match_dict_reference(spark):
    rng = np.random.default_rng(0)
    limits = np.iinfo(np.int64)
    random_keys = rng.integers(limits.min, limits.max, 300)
    keys = np.append([limits.min, -1, 0, limits.max], random_keys)
    entries = [(key, float(n)) for n, key in enumerate(keys[:200].tolist(), 1)]
    table = ShardedTable.of(
        spark.createDataFrame(entries, "hash long, worth double"), 15
    )
    assert table.n_shards == 14

    value_by_key = dict(entries)
    expected = Counter()
    requests = []
    for first_row in (0, 50, 1 << 40):
        lookup_keys = np.append(rng.choice(keys, 400), [keys[7]] * 200)
        text_indices = rng.integers(0, 50, len(lookup_keys))
        packed = pack_requests(lookup_keys, text_indices, table.n_shards)
        assert sum(
            len(key_bytes) for key_bytes in packed.field("keys").tolist()
        ) == 8 * len(set(lookup_keys))
        requests.append(pa.table({"row": [first_row] * len(packed), "request": packed}))
        for key, text_index in zip(lookup_keys.tolist(), text_indices.tolist()):
            expected[first_row + text_index] += value_by_key.get(key, 0)
    actual = table.sums(spark.createDataFrame(pa.concat_tables(requests)))
    assert dict(actual.collect()) == +expected


def test_chunk_without_keys_produces_no_requests():
    assert len(pack_requests(np.zeros(0, np.int64), np.zeros(0, np.int32), 8)) == 0
