"""Test benchmark decontamination and the underlying SimHash search."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from statcube.llm import decontamination
from statcube.llm.decontamination import (
    ContaminationConfig,
    find_benchmark_matches,
    drop_contaminated,
)
from statcube.llm.leak_screen import possible_leaks
from statcube.llm.simhash import BitSums, HammingIndex
from tests.llm.plain import generate_text, make_shingles, table

BENCHMARK_ITEMS = {
    n: generate_text(n, n, vocabulary=10**6) for n in (1, 3, 5, 14, 37, 59, 400)
}


def make_benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS words"
    )


@pytest.mark.parametrize("shard_words", [200_000, 200])
def test_finds_items_of_any_length_at_any_offset(spark, shard_words):
    rows = [
        (n, f"{generate_text(n + 1000, 30)} {item} {generate_text(0, 9)}")
        for n, item in BENCHMARK_ITEMS.items()
    ]
    rows += [
        (500, BENCHMARK_ITEMS[37]),
        (501, f"{generate_text(7, 1_000_000)}\n{BENCHMARK_ITEMS[14]}"),
        (None, BENCHMARK_ITEMS[5]),
    ]
    rows += [
        (502, generate_text(8, 500)),
        (503, None),
        (504, ""),
        (500, BENCHMARK_ITEMS[37]),
    ]
    benchmark = make_benchmark(
        spark,
        [*BENCHMARK_ITEMS.items(), (14, BENCHMARK_ITEMS[14]), (8, None), (9, " ?! ")],
    )
    matches = find_benchmark_matches(
        table(spark, rows), benchmark, ContaminationConfig(shard_words=shard_words)
    )
    expected = (
        [(n, n, 30) for n in BENCHMARK_ITEMS]
        + [(500, 37, 0)] * 2
        + [(501, 14, 10**6), (None, 5, 0)]
    )
    matches = matches.filter("similarity = 1 AND distance = 0").select(
        "doc_id", "item_id", "first_word"
    )
    assert sorted(map(tuple, matches.collect()), key=str) == sorted(expected, key=str)


def test_drops_edited_copies_and_keeps_partial_overlaps(spark):
    words = BENCHMARK_ITEMS[59].split()
    passages = {
        1: ", ".join(words).upper(),
        2: " ".join([*words[:30], "other", *words[31:]]),
        3: " ".join([*words[:20], "inserted", *words[20:]]),
        4: " ".join(words[6:]),
        5: " ".join(words[:30]),
        6: " ".join(reversed(words)),
        7: " ".join([*words[:30], generate_text(1, 80), *words[30:]]),
    }
    rows = [
        (i, f"{generate_text(i, 40)} {passage} {generate_text(-i, 40)}")
        for i, passage in passages.items()
    ]
    rows += [
        (8, " ".join(words[:49])),
        (9, " ".join(words[:30])),
        (10, " ".join(words[30:])),
    ]
    documents = table(spark, rows, partitions=1)
    clean_df = drop_contaminated(
        documents, make_benchmark(spark, [(None, BENCHMARK_ITEMS[59])])
    )
    assert clean_df.columns == documents.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [5, 6, 7, 9, 10]


def test_finds_edited_items_whose_length_equals_a_window_size(spark):
    lengths = [15, 18, 22, 27, 33, 41, 51] * 10
    items = [
        generate_text(100 + i, n, vocabulary=10**6).split()
        for i, n in enumerate(lengths)
    ]
    # Synthetic edits: trim either end of each item, and replace one word in the longer items.
    passages = []
    for i, words in enumerate(items):
        n_trimmed = (len(words) - 4) // 5
        passages += [(i, words[n_trimmed:]), (i, words[:-n_trimmed])]
        if len(words) > 30:
            passages.append((i, [*words[:15], "other", *words[16:]]))
    rows = [
        (i, " ".join([generate_text(1, 20), *words, generate_text(2, 20)]))
        for i, words in passages
    ]
    benchmark = make_benchmark(
        spark, [(i, " ".join(words)) for i, words in enumerate(items)]
    )
    matches = find_benchmark_matches(table(spark, rows), benchmark).collect()
    assert sorted(row[:2] for row in matches) == [(i, i) for i, _ in passages]


def test_downweights_shingles_shared_by_many_items(spark):
    preamble = generate_text(1, 45)
    benchmark = make_benchmark(
        spark, [(i, f"{preamble} {generate_text(10 + i, 8)}") for i in range(30)]
    )
    rows = [
        (1, f"{preamble} {generate_text(99, 8)}"),
        (2, f"{preamble} {generate_text(12, 8)}"),
    ]
    assert [
        row[:2]
        for row in find_benchmark_matches(table(spark, rows), benchmark).collect()
    ] == [(2, 2)]


def test_sharded_search_scans_corpus_once_and_matches_single_shard(spark, monkeypatch):
    rng = random.Random(0)
    preamble = generate_text(0, 30, 10**6).split()
    bodies = {
        i: generate_text(i, rng.randint(15, 90), 10**6).split() for i in range(1, 61)
    }
    items = {i: preamble * (i % 2) + words for i, words in bodies.items()}
    # Synthetic excerpts of the items, both above and below the similarity threshold.
    passages = [
        words[rng.randrange(len(words) // 2) :] for words in [*items.values()] * 3
    ]
    texts = [
        f"{generate_text(i, i % 9)} {' '.join(words).upper()}"
        for i, words in enumerate(passages)
    ]
    texts += [None, "", *(generate_text(i, 200) for i in range(500))]
    benchmark = make_benchmark(
        spark, [(i, " ".join(words)) for i, words in items.items()]
    )
    documents = table(spark, list(enumerate(texts)))
    expected = sorted(find_benchmark_matches(documents, benchmark).collect())
    assert 30 < len(expected) < len(passages)

    rows_read = spark.sparkContext.accumulator(0)
    candidate_dfs = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_possible_leaks(*args):
        candidate_dfs.append(possible_leaks(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(decontamination, "possible_leaks", spy_possible_leaks)
    documents = documents.select("doc_id", "text").mapInArrow(
        count_rows, "doc_id long, text string"
    )
    matches = find_benchmark_matches(
        documents, benchmark, ContaminationConfig(shard_words=1_000)
    )
    assert sorted(matches.collect()) == expected
    assert rows_read.value == len(texts)
    assert candidate_dfs[0].count() <= len(passages)


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_benchmark_matches(
            table(spark, [(1, "a")]), make_benchmark(spark, [])
        ).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            table(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )


@pytest.mark.parametrize("width", [1, 8, 255, 300])
def test_fingerprints_equal_bitwise_majority(width):
    features = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64).astype(int)
    majorities = [
        2 * bits[i : i + width].sum(axis=0) > width for i in range(901 - width)
    ]
    expected = np.packbits(majorities).view(np.uint64)
    assert np.array_equal(BitSums.of(features, width).sliding(width), expected)


@pytest.mark.parametrize("radius", [0, 2, 3, 7, 9, 12])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=100, dtype=np.uint64).repeat(2)
    flip_masks = np.packbits(rng.random((4000, 64)) < rng.random((4000, 1)) / 4).view(
        np.uint64
    )
    probes = rng.choice(fingerprints, 4000) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert len(expected[0])
    assert np.array_equal(
        HammingIndex(fingerprints, radius).search(probes)[:2], expected
    )


def test_items_with_shared_preamble_match_brute_force(spark):
    preamble = generate_text(0, 30, 10**6).split()
    items = {i: preamble + generate_text(i, 25, 10**6).split() for i in range(1, 201)}
    texts = {
        i: [*generate_text(i + 999, 9).split(), *items[i][26 + i % 8 :], "end"]
        for i in items
    }
    item_shingles = {i: make_shingles(" ".join(words)) for i, words in items.items()}
    doc_freq = Counter(
        shingle for shingles in item_shingles.values() for shingle in shingles
    )

    def compute_similarity(i: int, window: list[str]) -> float:
        weights = {
            shingle: math.log1p(len(items) / doc_freq[shingle])
            for shingle in item_shingles[i]
        }
        return sum(weights.get(s, 0) for s in make_shingles(" ".join(window))) / sum(
            weights.values()
        )

    best_scores = {
        i: max(compute_similarity(i, text[n : n + 55]) for n in range(9))
        for i, text in texts.items()
    }
    documents = table(spark, [(i, " ".join(text)) for i, text in texts.items()])
    benchmark = make_benchmark(
        spark, [(i, " ".join(words)) for i, words in items.items()]
    )
    actual = {
        row[:2]: row.similarity
        for row in find_benchmark_matches(documents, benchmark).collect()
    }
    assert actual == pytest.approx(
        {(i, i): score for i, score in best_scores.items() if score >= 0.8}
    )
    assert 40 <= len(actual) < 200
