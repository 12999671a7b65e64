"""Tests for PII detection. All names, numbers and addresses here are synthetic."""

import random
import re

import numpy as np
import pytest

from statcube.llm import pii, pii_labelers, weak_supervision
from statcube.llm.word_usage import classify_proper_nouns
from statcube.operators import joins
from tests.llm import plain
from tests.llm.plain import generate_text, table


def test_certain_spans_match_reference_patterns(spark):
    fragments = [
        "4111 1111 1111 1111",
        "4111-1111",
        "1",
        "00",
        "255",
        "256",
        ".",
        ".",
        "10.0.",
        "+",
    ]
    fragments += ["+44 (20) ", "-", " ", "a", "_", "@", "@b.c", "😀", "\n", "٣"]
    texts = ["".join(random.Random(i).choices(fragments, k=50)) for i in range(300)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 20 + "1.2.3.4",
    ]
    texts += [
        "1 " * 200_000,
        "a@b" + ".c" * 100_000,
        "é" * 10**6 + "1.2.3.4",
        "1.2.3.4, " * 5_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "x" * 500_000)]
    actual = pii.detect_pii(table(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        certain_spans = [span[:3] for span in row.spans if span.certain]
        assert certain_spans == (
            [] if row.doc_id is None else plain.personal_data(texts[row.doc_id])
        )
    assert {span.kind for row in actual for span in row.spans} >= {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_classifier_detects_weakly_labeled_spans_and_generalises(spark):
    pii_by_snippet = {
        "dear Maria Tolvane": "Maria Tolvane",
        "signed Orvik Quellan": "Orvik Quellan",
        "call (555) 555-0142": "(555) 555-0142",
        "ssn 123-45-6789": "123-45-6789",
        "amex 3782 822463 10005": "3782 822463 10005",
        "mail orvik [at] example [dot] org": "orvik [at] example [dot] org",
        "lives at 12 Tolvane Street": "12 Tolvane Street",
        "phone +1 (555) 555-0142": "+1 (555) 555-0142",
    }
    non_pii = [
        "under General Public License",
        "order 1234567890123",
        "version 1.2.3.400",
        "Ke Mo",
    ]
    snippets = [*pii_by_snippet, *non_pii] * 30 + ["Orvik Quellan"]
    texts = [
        f"{generate_text(i, 5)} {snippet} {generate_text(-i, 3)}"
        for i, snippet in enumerate(snippets)
    ]
    result_df = pii.detect_pii(table(spark, list(enumerate(texts))))
    pii_by_snippet["Orvik Quellan"] = "Orvik Quellan"
    for row in result_df.collect():
        values = [texts[row.doc_id][span.start : span.end] for span in row.spans]
        snippet = snippets[row.doc_id]
        assert values == (
            [pii_by_snippet[snippet]] if snippet in pii_by_snippet else []
        )


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_distinguishes_unlisted_names_from_other_capitalised_phrases(
    spark, hot_keys, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    given_names = (
        "Kevin Aiko Tariq Ingrid Chidi Priya Oksana Mateus Farah Dmitri".split()
    )
    surnames = "Nguyen Okafor Tanaka Lindqvist Haddad Kowalski Banerjee Rossi Yilmaz Baker".split()
    gazetteer = (pii_labelers.GIVEN_NAMES + pii_labelers.SURNAMES).split()
    assert not {word.lower() for word in given_names + surnames} & set(gazetteer)
    full_names = [f"{first} {last}" for first in given_names for last in surnames]
    non_names = [
        "Brown Sugar",
        "Santa Maria",
        "Martin Luther King Day",
        "Green Tea",
        "Annual Report",
    ]
    snippets = [
        *full_names,
        *non_names * 10,
        *["in Buenos Aires", "the Rio Grande"] * 10,
    ]
    snippets += ["Zork Zork Zork", "\nOpening Remarks\n"] * 10
    snippets += ["the baker took green tea with brown sugar to the annual report"] * 10
    texts = [
        f"{generate_text(i, 5)} {snippet} {generate_text(-i, 3)}"
        for i, snippet in enumerate(snippets)
    ]
    rows = pii.detect_pii(table(spark, list(enumerate(texts)))).collect()
    detected = [
        texts[row.doc_id][span.start : span.end] for row in rows for span in row.spans
    ]
    true_positives = sum(value in full_names for value in detected)
    assert true_positives >= 0.9 * len(full_names)
    assert true_positives >= 0.98 * len(detected)


def test_card_prefix_does_not_override_invalid_checksum(spark):
    # Licence lines make the gazetteer look far more reliable than the checksum.
    texts = ["under General Public License"] * 200 + [
        f"it is 4111111111111112 {i}x" for i in "abc"
    ]
    result_df = pii.detect_pii(table(spark, list(enumerate(texts))))
    assert result_df.where("size(spans) > 0").collect() == []


def test_mostly_capitalised_words_are_classified_as_proper_nouns(spark):
    texts = ["Élodie, " * 4 + "élodie@example.org", "Tea tea. Teas", None, "", "Zed"]
    query_words = ["Élodie", "Élodie", "Tea", "Absent", None]
    words_df = spark.createDataFrame([(word,) for word in query_words], "word string")
    result_df = classify_proper_nouns(table(spark, list(enumerate(texts))), words_df)
    assert sorted(result_df.collect()) == [("Tea", False), ("Élodie", True)]


def test_query_plan_has_no_python_udfs(spark, monkeypatch, capsys):
    monkeypatch.setattr(pii, "staged", lambda df, purpose: df)
    candidates_df = pii.pii_candidates(
        spark.range(1).selectExpr("id doc_id", "string(id) text")
    )
    spans_df = pii.classify_spans(candidates_df, pii.SpanClassifier({}, (0.0,)))
    spans_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_input_returns_no_spans(spark):
    assert pii.detect_pii(table(spark, [])).collect() == []


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], (50_000, 1))
    reliabilities = [0.95, 0.8, 0.6]
    votes = np.where(rng.random((50_000, 3)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random((50_000, 3)) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = weak_supervision.estimate_reliabilities(patterns, counts)
    assert estimated == pytest.approx(reliabilities, abs=0.03)
