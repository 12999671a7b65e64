"""Test near-duplicate detection against exact Jaccard similarity of full shingle sets."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from statcube.llm import bottom_k, near_dedup
from statcube.llm.components import connected_components
from statcube.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import plain
from tests.llm.plain import generate_text, table


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_adversarial_corpus() -> list[tuple]:
    sliding_words = generate_text(2, 400).split()
    threshold_words = generate_text(3, 104).split()
    texts = [
        *(
            apply_random_edits(generate_text(1, 200), seed, 1 + seed % 4)
            for seed in range(90)
        ),
        *(" ".join(sliding_words[start : start + 150]) for start in range(0, 240, 10)),
        *(" ".join(threshold_words[:n_words]) for n_words in (104, 89)),
        " ".join(threshold_words[16:]),
        *(
            f"{generate_text(4, 100)} {generate_text(100 + seed, 4 + seed)}"
            for seed in range(40)
        ),
        *(generate_text(200 + seed, 60) for seed in range(30)),
        *[
            generate_text(5, 60_000),
            apply_random_edits(generate_text(5, 60_000), 0, 50),
            generate_text(5, 30_000),
        ],
        *[
            None,
            "",
            " \n",
            "One two",
            "one\tTWO ",
            "two one",
            "É",
            "é",
            "a b c d e",
            "a a a a a a",
        ],
        *["a a a a a", "a a a a", "x y", "x y"],
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("percent", "block_nodes"), [(85, 1024), (85, 6), (80, 30)])
def test_components_match_reference_for_any_block_size(spark, percent, block_nodes):
    rows = make_adversarial_corpus()
    config = SimilarityConfig(percent, block_nodes=block_nodes)
    actual = find_near_duplicates(table(spark, rows), config).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id: row[1:3] for row in actual} == plain.near_duplicates(
        rows, percent
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


@pytest.mark.parametrize("percent", [85, 80])
def test_templated_pages_avoid_all_pairs_comparison_without_losing_edges(
    spark, monkeypatch, percent
):
    def make_page(page_id: int, n_unique_words: int) -> str:
        return " ".join(
            [
                generate_text(1, 170),
                *(f"own{page_id}x{n}" for n in range(n_unique_words)),
            ]
        )

    texts = [make_page(i, 30) for i in range(300)] + [
        make_page(7, 29),
        make_page(300, 4),
        make_page(301, 5),
    ]
    rows = list(enumerate(texts))
    tile_row_counts = []
    original_links = near_dedup._links

    def spy_links(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links", spy_links)
    actual = find_near_duplicates(
        table(spark, rows), SimilarityConfig(percent, block_nodes=8)
    ).collect()
    assert {row.doc_id: row[1:3] for row in actual} == plain.near_duplicates(
        rows, percent
    )
    first_pass_rows, second_pass_rows = tile_row_counts
    assert second_pass_rows < first_pass_rows


def test_null_and_duplicate_ids_are_deduplicated_by_text(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (2, other_text),
        (None, text),
        (None, "alone"),
    ]
    documents = table(spark, rows)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    expected = [(1, text), (2, other_text), (None, "alone")]
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == expected


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_connected_components_of_path_and_skewed_star_graphs(spark, hot_keys):
    edges = (
        [(i, i + 1) for i in range(12)]
        + [(500, i) for i in range(100, 300)]
        + [(7, 7), (1, 0)]
    )
    roots = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    ).collect()
    expected = [(i, 0) for i in range(1, 13)] + [
        (i, 100) for i in [*range(101, 300), 500]
    ]
    assert sorted(roots) == expected


@given(st.lists(st.sets(st.integers(0, 60), max_size=12), min_size=1, max_size=100))
def test_pairwise_overlaps_equal_intersection_sizes(sets):
    values = np.array([value for value_set in sets for value in value_set], np.int64)
    overlaps = bottom_k.count_pairwise_overlaps(
        values, np.array([len(value_set) for value_set in sets])
    )
    expected = [[len(a & b) for b in sets] for a in sets]
    assert np.array_equal(np.triu(overlaps, 1), np.triu(expected, 1))


def test_jaccard_estimate_uses_only_range_covered_by_both_sketches():
    values = np.array([1, 2, 4, 6, 2, 4, 7, 9, 2, 9])
    sizes = np.array([4, 4, 2])
    estimates = bottom_k.estimate_jaccard(values, sizes, np.array([False, False, True]))
    assert estimates[np.triu_indices(3, 1)].tolist() == [2 / 4, 1 / 4, 2 / 4]
