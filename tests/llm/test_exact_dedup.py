"""Test exact deduplication and its extendible hash index."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from statcube.llm import exact_dedup
from statcube.llm.exact_dedup import (
    Directory,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.plain import sha256, table

LONG_TEXT = "long " * 1_200_000
ROWS = [
    *[(i, f"text {i % 40}") for i in range(100)],
    *[(i, "hot") for i in range(100, 200)],
    *[(200, None), (201, ""), (202, "Hot"), (203, "hot "), (204, "é"), (205, "é")],
    *[(206, LONG_TEXT), (207, LONG_TEXT), (208, LONG_TEXT + "!")],
    *[(209, "twice"), (209, "twice"), (209, "same id"), (None, "hot"), (None, "no id")],
]


@pytest.mark.parametrize("key_bits", [63, 3])
def test_groups_by_exact_text_despite_hash_collisions(spark, hot_keys, key_bits):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep_id = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep_id, len(ids), i == keep_id, sha256(text)) for i in ids]
    actual = find_exact_duplicates(table(spark, ROWS), key_bits=key_bits).drop(
        "row_key"
    )
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)


def test_persisted_index_supports_lookup_of_new_documents(spark, tmp_path):
    find_exact_duplicates(table(spark, ROWS[:200]), str(tmp_path), key_bits=4)
    index = HashIndex.open(spark, str(tmp_path))
    assert index.directory.count() == 16
    assert (
        index.entries.count()
        == index.entries.select("key", "link").distinct().count()
        == 41
    )
    actual = index.look_up(table(spark, [(900, "hot"), (901, "new")])).collect()
    assert sorted(row[:4] for row in actual) == [
        (900, 199, 100, False),
        (901, None, None, True),
    ]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    documents = table(spark, ROWS)
    deduped_df = drop_exact_duplicates(documents)
    assert deduped_df.columns == documents.columns
    rows = deduped_df.collect()
    assert sorted(row.text for row in rows) == sorted({text or "" for _, text in ROWS})
    assert {(199, "hot"), (209, "twice"), (None, "no id")} <= {row[:2] for row in rows}


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []


def test_preaggregation_emits_frequent_text_once_per_task():
    batch = pa.record_batch({"doc_id": [1, 2, 3], "text": ["hot"] * 3, "key": [7] * 3})
    aggregated = pa.Table.from_batches(
        exact_dedup._preaggregate_duplicates([batch] * 50)
    ).to_pylist()
    assert aggregated == [{"key": 7, "text": "hot", "keep_id": 3, "group_size": 150}]


def test_directory_splits_only_overflowing_buckets():
    directory = Directory.grow(np.array([5, 5, 1, 1, 1, 0, 0, 1]), capacity=5)
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets().tolist() == [0, 1, 2, 2, 3, 3, 3, 3]


@given(st.lists(st.integers(0, 20), min_size=32, max_size=32), st.integers(1, 100))
def test_bucket_exceeds_capacity_only_if_it_cannot_split(loads, capacity):
    directory = Directory.grow(np.array(loads), capacity)
    buckets = np.repeat(directory.buckets(), 32 >> directory.depth)
    assert np.all(
        (np.bincount(buckets, loads) <= capacity) | (np.bincount(buckets) == 1)
    )
