"""Test the suffix-tree language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from statcube.llm.language_model import (
    SuffixTreeConfig,
    fit_language_model,
    score_texts,
)
from tests.llm.plain import table, split_words

SETTINGS = SuffixTreeConfig(least_count=3)


def generate_markov_text(seed: int) -> str:
    """Generate synthetic text in which each word is usually determined by the previous two."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(seed % 40):
        word_ids.append(
            sum(word_ids[-2:]) % 6 if rng.random() < 0.8 else rng.randrange(6)
        )
    words = (
        f"W{n}" if rng.random() < 0.95 else f"rare{rng.randrange(200)}"
        for n in word_ids
    )
    return " ".join(words)


def build_reference_model(texts: list[str]):
    """Return a function mapping a context to its next-token distribution.

    ``None`` represents all out-of-vocabulary words.
    """
    next_counts = defaultdict(Counter)
    for text in texts:
        tokens = ["start", *split_words(text), "end"]
        for i in range(1, len(tokens)):
            for depth in range(min(i, SETTINGS.depth) + 1):
                next_counts[tuple(tokens[i - depth : i])][tokens[i]] += 1

    @cache
    def get_distribution(context: tuple) -> dict:
        counts = next_counts[context]
        total = next_counts[context].total()
        if not context:
            return {
                w: (counts[w] + 1) / (total + len(counts) + 1) for w in [*counts, None]
            }
        lower_order = get_distribution(context[1:])
        discounted = {
            w: (n - SETTINGS.discount) / total for w, n in counts.items() if n >= 3
        }
        backoff_weight = (1 - sum(discounted.values())) / (
            1 - sum(lower_order[w] for w in discounted)
        )
        smoothed = {
            w: discounted.get(w, backoff_weight * p) for w, p in lower_order.items()
        }
        divergence = sum(p * math.log(p / lower_order[w]) for w, p in smoothed.items())
        assert sum(smoothed.values()) == pytest.approx(1)
        return (
            smoothed
            if total * divergence >= SETTINGS.least_divergence * len(discounted)
            else lower_order
        )

    return get_distribution


def test_scores_match_reference_and_beat_unigram_baseline(spark, hot_keys):
    train_texts = [generate_markov_text(i) for i in range(200)] + [
        None,
        "",
        *["x" * 100] * 2,
        "end start",
    ]
    model = fit_language_model(
        table(spark, [(None, text) for text in train_texts]), SETTINGS
    )
    texts = [generate_markov_text(i) for i in range(1010, 1040)] + [
        None,
        " ",
        "Éé new",
        "x" * 100,
    ]
    texts += ["w0 w1 rare7 " * 100_000]
    actual = score_texts(
        table(spark, [*enumerate(texts), (0, texts[0])]), model
    ).collect()
    get_distribution = build_reference_model(train_texts)
    unigram = get_distribution(())
    assert len(actual) == len(texts) + 1
    for row in actual:
        tokens = [
            "start",
            *(w if w in unigram else None for w in split_words(texts[row.doc_id])),
            "end",
        ]
        ngrams = [
            (tuple(tokens[max(0, i - 3) : i]), tokens[i]) for i in range(1, len(tokens))
        ]
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            len(ngrams) - tokens.count(None),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(unigram[w]) for _, w in ngrams)
        )
        assert row.score == pytest.approx(
            sum(math.log10(get_distribution(c)[w]) for c, w in ngrams)
        )
    held_out = [row for row in actual if row.doc_id < 30]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )
    grouped = model.tree.selectExpr("length", "int(retained) AS retained").groupBy(
        "length"
    )
    retention_by_depth = [rate for _, rate in sorted(grouped.avg("retained").collect())]
    assert retention_by_depth[1] > 0.5 > retention_by_depth[2]
    expected = {row.doc_id: pytest.approx(tuple(row)) for row in actual}
    for size_kwargs in ({"head_rows": 0}, {"head_rows": 20, "shard_rows": 20}):
        joined = score_texts(
            table(spark, list(enumerate(texts))), model, **size_kwargs
        ).collect()
        assert {row.doc_id: tuple(row) for row in joined} == expected


@pytest.mark.parametrize(
    "opening, n_fillers", [("open", 900), ("x" * 70, 1)], ids=["rare", "long"]
)
def test_learns_every_phrase_that_meets_min_count(spark, opening, n_fillers):
    phrase = f"{opening} the old gate"
    filler_df = spark.range(n_fillers).selectExpr(
        "id AS doc_id", "repeat('a ', 10000) AS text"
    )
    phrase_df = table(spark, [(None, phrase)] * 8).select("doc_id", "text")
    model = fit_language_model(filler_df.union(phrase_df))
    (row,) = score_texts(table(spark, [(1, phrase)]), model).collect()
    assert row.score == pytest.approx(
        math.log10(7.25 / (n_fillers + 8) * (7.25 / 8) ** 4)
    )


def test_model_fit_on_empty_corpus_scores_zero(spark):
    model = fit_language_model(table(spark, []))
    assert score_texts(table(spark, []), model).collect() == []
    assert score_texts(table(spark, [(None, "a b")]), model).collect() == [
        (None, 3, 0, 0, 0)
    ]
