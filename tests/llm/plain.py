"""Naive reference implementations of the corpus operators, and synthetic test data builders."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

CLASHING_NAMES = (
    "row_key key row node root value count score label tile ids spans kept place word n_tokens"
    " runs collapsed fingerprint shard pair a_tokens"
).split()


def table(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding null columns that collide with operator columns."""
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        partitions
    )
    return documents.withColumns(
        {name: lit(None).cast("string") for name in CLASHING_NAMES}
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    to_letters = str.maketrans("0123456789", "aeioulmnrs")
    return " ".join(
        f"t{rng.randrange(vocabulary)}".translate(to_letters) for _ in range(n_words)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def make_shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def near_duplicates(
    rows: list[tuple], threshold_pct: int = 85
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and component, comparing all pairs sharing a shingle."""
    shingle_sets = {doc_id: make_shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in groups for pair in combinations(group, 2)}:
        if find_root(a) != find_root(b) and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted([find_root(a), find_root(b)])
            parent[high] = low
    return {
        doc_id: (len(shingles), find_root(doc_id))
        for doc_id, shingles in shingle_sets.items()
    }


def periodic_runs(
    words: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for every run, comparing all words at every lag."""
    periods = {}
    ids = np.unique(words, return_inverse=True)[1]
    for lag in range(1, len(words) // min_repeats + 1):
        run_pattern = b"\x01{%d,}" % (max(min_words, min_repeats * lag) - lag)
        for match in re.finditer(run_pattern, (ids[lag:] == ids[:-lag]).tobytes()):
            periods.setdefault((match.start(), len(match[0]) + lag), lag)
    return sorted(
        ((*span, lag) for span, lag in periods.items()), key=lambda r: (r[0], r[2])
    )


def collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_card_number(value: str) -> bool:
        luhn_digits = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(value)))
        ]
        return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def format_spans(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)
