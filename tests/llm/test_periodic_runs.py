"""Test periodic run detection against a brute-force reference on synthetic texts."""

import random
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statcube.llm import periodic_runs as module
from statcube.llm.batches import Words
from statcube.llm.periodic_runs import (
    RepetitionConfig,
    find_runs_by_lag,
    find_periodic_runs,
    find_stable_segments,
)
from statcube.llm.queries import summarize_periodic_runs
from tests.llm import plain


def generate_nested_repeats(rng: random.Random, depth: int = 2) -> list[str]:
    """Generate words with nested repeats, some truncated and some interrupted by a noise word."""
    words = []
    for _ in range(rng.randint(1, 3)):
        unit = rng.choices("abc", k=rng.randint(1, 5))
        if depth and rng.random() < 0.4:
            unit = generate_nested_repeats(rng, depth - 1)[:60]
        words += (unit * 14)[: int(len(unit) * rng.uniform(1, rng.choice([4, 14])))]
        words += [f"x{rng.randrange(30)}"] * rng.randrange(2)
    return words[:400]


def find_runs_per_text(
    texts: list[list], config: RepetitionConfig
) -> list[list[tuple]]:
    words = Words.split(pa.array([" ".join(map(str, text)) for text in texts]))
    runs = find_runs_by_lag(
        words.ids, find_stable_segments(words, config), config
    ).tolist()
    bounds = zip(words.offsets.tolist(), words.offsets[1:].tolist())
    return [
        [(s - low, n, q) for s, n, q in runs if low <= s < high] for low, high in bounds
    ]


@pytest.mark.parametrize("least_words, repeats", [(24, 3), (1, 3), (10, 5)])
def test_nested_repeats_match_reference(least_words, repeats):
    texts = [generate_nested_repeats(random.Random(seed)) for seed in range(600)]
    expected = [plain.periodic_runs(text, least_words, repeats) for text in texts]
    assert sum(map(len, expected)) > 400
    assert find_runs_per_text(texts, RepetitionConfig(least_words, repeats)) == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), max_size=40), min_size=1, max_size=4))
def test_runs_do_not_cross_text_boundaries(texts):
    assert find_runs_per_text(texts, RepetitionConfig(3)) == [
        plain.periodic_runs(text, 3) for text in texts
    ]


@pytest.mark.parametrize("passes", [1, 1000])
def test_segments_are_split_until_no_rare_words_remain(monkeypatch, passes):
    def split_on_rare_words(text: list, low: int, high: int) -> list[tuple]:
        counts = Counter(text[low:high])
        rare_index = next((i for i in range(low, high) if counts[text[i]] < 3), None)
        if rare_index is None:
            return [(low, high - low)] if high - low >= 8 else []
        return split_on_rare_words(text, low, rare_index) + split_on_rare_words(
            text, rare_index + 1, high
        )

    monkeypatch.setattr(module, "_PASSES_OVER_ALL_SEGMENTS", passes)
    for seed in range(200):
        rng = random.Random(seed)
        text = [str(i // 6 + rng.randrange(3)) for i in range(150)]
        segments = find_stable_segments(
            Words.split(pa.array([" ".join(text)])), RepetitionConfig(8)
        )
        assert sorted(zip(*segments)) == split_on_rare_words(text, 0, len(text))


@pytest.mark.parametrize(
    "text, expected",
    [
        (["a"] * 300_000, [(0, 300_000, 1)]),
        ([*range(100_000)] * 3, [(0, 300_000, 100_000)]),
        (
            (["a"] * 99_999 + ["b"]) * 3,
            [
                (0, 99_999, 1),
                (0, 300_000, 100_000),
                (100_000, 99_999, 1),
                (200_000, 99_999, 1),
            ],
        ),
        ([i + step for i in range(100_000) for step in range(3)], []),
        ([i.bit_count() % 2 for i in range(300_000)], []),
    ],
    ids=[
        "one word",
        "long period",
        "nested",
        "peels word by word",
        "squares but no cubes",
    ],
)
def test_worst_case_inputs_run_in_subquadratic_time(text, expected):
    start_time = time.process_time()
    assert find_runs_per_text([text], RepetitionConfig()) == [expected]
    assert time.process_time() - start_time < 15


def test_edge_case_rows(spark):
    repeated_text = "Go go on " * 12
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, f" a\x0b{repeated_text}z "),
        (5, "ha " * 23),
    ]
    rows += [
        (6, "ha " * 24),
        (6, "ha " * 24),
        (7, "Ha ha " * 11),
        (8, "x y " * 1_500_000),
    ]
    actual = find_periodic_runs(plain.table(spark, rows)).collect()
    assert sorted(actual, key=lambda row: row.doc_id or 0) == [
        (None, 26, [(1, 24, 2)], 22, "a Go go on z"),
        *((doc_id, 0, [], 0, "") for doc_id in (1, 2, 3)),
        (5, 23, [], 0, " ".join(["ha"] * 23)),
        *[(6, 24, [(0, 24, 1)], 23, "ha")] * 2,
        (7, 22, [], 0, " ".join(["Ha ha"] * 11)),
        (8, 3_000_000, [(0, 3_000_000, 2)], 2_999_998, "x y"),
    ]
    assert find_periodic_runs(plain.table(spark, [])).collect() == []


def test_summary_reports_first_run_with_most_repeats(spark):
    texts = [generate_nested_repeats(random.Random(seed)) for seed in range(150)]
    texts += [[], ["a", "b"] * 24 + ["z"] + ["c"] * 24]
    for row in summarize_periodic_runs(
        plain.table(spark, [*enumerate(map(" ".join, texts))])
    ).collect():
        words = texts[row.doc_id]
        runs = plain.periodic_runs(words)
        top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
        assert row[1:8] == (
            len(runs),
            *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
            plain.sha256("".join("{},{},{}\n".format(*run) for run in runs)),
            plain.sha256(plain.collapse_runs(words, runs)),
        )


def test_config_rejects_minimum_of_two_repeats():
    with pytest.raises(ValueError, match="least_repeats"):
        RepetitionConfig(least_repeats=2)
