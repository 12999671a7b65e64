"""Test SimHash deduplication and vantage-point trees against brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash

from statcube.llm.corpus import read_corpus_table
from statcube.llm.queries import simhash_groups
from statcube.llm.simhash_dedup import (
    SimHash,
    find_close_fingerprints,
    drop_simhash_duplicates,
    find_simhash_duplicates,
)
from statcube.llm.vantage_tree import VantageTree, find_close_pairs
from tests.llm import plain


def fingerprint(text: str | None) -> int:
    words = plain.split_words(text)
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(
    fingerprints: np.ndarray, radius: int
) -> set[tuple[int, int]]:
    return {
        (i, int(j))
        for i, value in enumerate(fingerprints)
        for j in i
        + 1
        + np.flatnonzero(np.bitwise_count(fingerprints[i + 1 :] ^ value) <= radius)
    }


def reference_components(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Map each document ID to its fingerprint and the minimum ID in its connected component."""
    fingerprints = [fingerprint(text) for _, text in rows]
    component_ids = [doc_id for doc_id, _ in rows]
    pairs = brute_force_close_pairs(np.array(fingerprints, np.uint64), 3)
    while unmerged_pairs := [
        (i, j) for i, j in pairs if component_ids[i] != component_ids[j]
    ]:
        for i, j in unmerged_pairs:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    return {
        doc_id: (fingerprints[i], component_ids[i])
        for i, (doc_id, _) in enumerate(rows)
    }


def generate_clustered_fingerprints(
    size: int, flip_probability: float, free_bits: int = 64, centres: int = 1
) -> np.ndarray:
    """Generate distinct fingerprints by flipping only the low `free_bits` bits of random centres."""
    rng = np.random.default_rng(7)
    flip_mask = (rng.random((size, 64)) < flip_probability) & (
        np.arange(64) < free_bits
    )
    assigned_centres = rng.choice(rng.integers(0, 2**64, centres, np.uint64), size)
    return np.unique(
        assigned_centres ^ np.packbits(flip_mask, bitorder="little").view(np.uint64)
    )


@pytest.mark.parametrize("radius", [1, 3, 6])
@pytest.mark.parametrize(
    "prints",
    [
        generate_clustered_fingerprints(9000, 0.03, centres=3000),
        generate_clustered_fingerprints(5000, 0.06),
        generate_clustered_fingerprints(6000, 0.5, 26),
    ],
    ids=["small groups", "one crowd", "equal upper halves"],
)
def test_vantage_tree_finds_all_close_pairs(prints, radius):
    actual = {
        pair
        for left, right in find_close_pairs(prints, radius)
        for pair in zip(left, right)
    }
    assert actual and actual == brute_force_close_pairs(prints, radius)


@pytest.mark.parametrize("flip_chance, free_bits", [(0.5, 64), (0.1, 64), (0.5, 32)])
def test_vantage_tree_prunes_most_pairs_and_bounds_shard_size(flip_chance, free_bits):
    fingerprints = generate_clustered_fingerprints(60_000, flip_chance, free_bits)
    shard_sizes = np.array(
        [
            len(members)
            for _, members in VantageTree.grow(fingerprints, 3, 256).route(fingerprints)
        ]
    )
    assert shard_sizes.max() <= 4 * 256
    assert (shard_sizes**2).sum() < 0.25 * len(fingerprints) ** 2


@pytest.mark.parametrize("max_sample", [0, 300, 10**6])
def test_finds_all_pairs_across_shards_regardless_of_sample_size(spark, max_sample):
    fingerprints = np.sort(
        generate_clustered_fingerprints(4000, 0.03, centres=900).view(np.int64)
    )
    rows = [(value,) for value in [None, *fingerprints.tolist() * 2]]
    config = SimHash(shard_size=100, max_sample=max_sample)
    actual = find_close_fingerprints(
        spark.createDataFrame(rows, "fingerprint long"), config
    ).collect()
    pairs = brute_force_close_pairs(fingerprints.view(np.uint64), 3)
    expected = [(int(fingerprints[i]), int(fingerprints[j])) for i, j in pairs]
    assert sorted(actual) == sorted(
        (a, b, ((a ^ b) % 2**64).bit_count()) for a, b in expected
    )


def test_transitive_duplicates_form_one_component_across_shards(spark, hot_keys):
    words = plain.generate_text(1, 4000).split()
    rows = [(900 - i, " ".join(words[2 * i : 2 * i + 3000])) for i in range(400)]
    rows += [(1000 + i, plain.generate_text(i % 50, 30).upper()) for i in range(300)]
    expected = reference_components(rows)
    actual = find_simhash_duplicates(
        plain.table(spark, rows), SimHash(shard_size=8)
    ).collect()
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in actual
    } == expected
    assert (expected[900][0] ^ expected[501][0]).bit_count() > 3 and expected[900][
        1
    ] == 501


def test_deduplicates_edge_case_rows(spark):
    long_text = plain.generate_text(3, 200_000)
    rows = [
        (4, None),
        (2, ""),
        (3, " \n"),
        (5, "One"),
        (6, "one  TWO"),
        (7, "a b c d"),
        (8, "É"),
    ]
    rows += [
        (9, "é"),
        (10, long_text),
        (11, f"{long_text} more"),
        (12, "one\ttwo"),
        (12, "one\ttwo"),
    ]
    documents_df = plain.table(spark, [*rows, (None, "ONE"), (None, "on its own")])
    actual = find_simhash_duplicates(documents_df).collect()
    by_doc_id = {
        r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in actual if r.doc_id
    }
    assert by_doc_id == reference_components(rows) and len(actual) == len(rows) + 2
    assert (by_doc_id[4], by_doc_id[11][1], by_doc_id[12][1], by_doc_id[9][1]) == (
        (0, 2),
        10,
        6,
        9,
    )
    assert {(r.component_id, r.kept) for r in actual if not r.doc_id} == {
        (5, False),
        (None, True),
    }
    deduplicated_df = drop_simhash_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        2,
        5,
        6,
        7,
        8,
        9,
        10,
    ]
    assert find_simhash_duplicates(plain.table(spark, [])).collect() == []


def test_simhash_groups_match_reference_on_sample_corpus(spark, sample):
    rows = read_corpus_table(spark, sample).select("doc_id", "text").collect()
    expected = [
        (i, f"{bits:016x}", component_id, i == component_id)
        for i, (bits, component_id) in reference_components(rows).items()
    ]
    assert sorted(simhash_groups(spark, sample).collect()) == sorted(expected)
