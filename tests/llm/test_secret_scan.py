"""Tests for secret scanning. All credentials here are synthetic, and most are randomly generated."""

import random
import string
import uuid

import numpy as np
import pytest

from statcube.llm import char_network, secret_scan
from statcube.llm.learning import fit_temperature
from statcube.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    label_findings_by_rules,
)
from tests.llm import plain
from tests.llm.plain import generate_text, table

BASE62 = string.ascii_letters + string.digits


def random_string(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def embed_in_text(seed: int, snippet: str) -> str:
    return f"{generate_text(seed, 12)} {snippet} {generate_text(seed + 1, 5)}"


@pytest.fixture(scope="module")
def model(spark):
    snippets = [
        snippet
        for i in range(150)
        for snippet in (
            f"password={random_string(i, BASE62, 14)}",
            f'token = "{random_string(i, "0123456789abcdef", 40)}"',
            random_string(i, string.digits, 16),
            f"555-{random_string(i, string.digits, 4)}",
        )
    ]
    documents_df = table(
        spark, [(i, embed_in_text(i, snippet)) for i, snippet in enumerate(snippets)]
    )
    return fit_secret_model(label_findings_by_rules(documents_df))


def test_rule_spans_match_reference_patterns(spark, model):
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
    ]
    fragments += ["0123456789abcdef", "ABCDEF012345", "x.y", "="]
    texts = ["".join(random.Random(i).choices(fragments, k=60)) for i in range(300)]
    texts += [
        None,
        "",
        "token=token: abcdefgh",
        "é" * 10**6 + " secret:'abcdefgh'",
        "f" * 10**6,
    ]
    rows = [*enumerate(texts), (0, texts[0])]
    actual = find_secrets(table(spark, [*rows, (None, "")]), model).collect()
    assert len(actual) == len(rows) + 1
    for row in actual:
        rule_spans = [span[:3] for span in row.spans if span.kind != "learned"]
        assert rule_spans == (
            [] if row.doc_id is None else plain.secrets(texts[row.doc_id])
        )
    assert {span.kind for row in actual for span in row.spans} >= {
        "assign",
        "access",
        "hex",
    }


def test_model_detects_unseen_keys_and_ignores_non_secrets(spark, model):
    keys = [
        prefix + random_string(i, BASE62, 36)
        for i in range(1000, 1050)
        for prefix in ("", "abc_")
    ]
    non_secrets = [random_string(i, string.digits, 16) for i in range(1000, 1050)]
    non_secrets += [generate_text(i, 6).replace(" ", "_") for i in range(1000, 1050)]
    rows = [
        (i, embed_in_text(5000 + i, snippet))
        for i, snippet in enumerate(keys + non_secrets)
    ]
    actual = find_secrets(table(spark, rows), model).collect()
    detected = [
        rows[row.doc_id][1][span.start : span.end]
        for row in actual
        for span in row.spans
    ]
    assert all(row.n_candidates == 1 for row in actual)
    assert len(set(detected) & set(keys)) >= 95
    assert len(set(detected) - set(keys)) <= 2


def test_threshold_is_lowered_to_meet_target_recall(spark):
    # One in ten secrets is indistinguishable from the negative examples.
    secrets = [
        random_string(i, string.digits if i % 10 == 0 else BASE62, 20)
        for i in range(400)
    ]
    rows = [("key ", value, None, 1) for value in secrets]
    rows += [(None, None, "", 1), ("", "a", "", None)]
    rows += [
        ("key ", random_string(-i - 500, string.digits, 20), None, 0)
        for i in range(400)
    ]
    findings_df = spark.createDataFrame(
        rows, "before string, value string, after string, label int"
    )
    model = fit_secret_model(findings_df, recall=0.999, steps=200)
    is_flagged = (
        model.probabilities([("key ", value, "") for value in secrets])
        >= model.threshold
    )
    assert model.threshold < 0.5 and is_flagged.mean() > 0.96


def test_falls_back_to_rules_without_training_findings(spark):
    assert fit_secret_model(label_findings_by_rules(table(spark, []))) is None
    assert find_secrets(table(spark, []), None).collect() == []
    [row] = find_secrets(table(spark, [(1, "token=abcdefgh X9y8Z7w6")]), None).collect()
    assert (row.spans, row.n_candidates) == ([("assign", 0, 14, None)], 2)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in char_network._init_weights().items()
    }
    network = char_network.CharNetwork(weights)
    examples = [
        (generate_text(i, 6), random_string(i, BASE62, 48), generate_text(i, 2))
        for i in range(4)
    ]
    targets = np.array([0, 1, 1, 0])
    gradients = network.gradients(char_network._encode_examples(examples)[0], targets)

    def compute_loss(name: str, delta: np.ndarray) -> float:
        logits = char_network.CharNetwork(
            weights | {name: weights[name] + delta}
        ).logits(examples)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, values in weights.items():
        delta = rng.normal(0, 1e-7, values.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            np.vdot(gradients[name], delta), rel=1e-4
        )


def test_detects_key_format_that_is_frequent_in_corpus(spark):
    # Synthetic data: random strings formatted as access tokens and as UUIDs.
    keys = [f"ghp_{random_string(i, BASE62, 36)}" for i in range(300)]
    uuids = [str(uuid.UUID(int=random.Random(i).getrandbits(128))) for i in range(50)]
    password_snippets = [
        f"password={random_string(i, string.ascii_letters, 12)} 2026-01-{i}"
        for i in range(10, 30)
    ]
    rows = [
        (i, embed_in_text(i, snippet))
        for i, snippet in enumerate(keys + password_snippets + uuids)
    ]
    fitted_model = fit_secret_model(label_findings_by_rules(table(spark, rows[:320])))
    flagged_df = find_secrets(table(spark, rows), fitted_model).filter(
        "array_contains(spans.kind, 'learned')"
    )
    flagged_ids = [row.doc_id for row in flagged_df.collect()]
    assert len(flagged_ids) >= 285 and max(flagged_ids) < 300


def test_training_does_not_truncate_long_values(spark, monkeypatch):
    def fake_fit(examples: list, *_):
        raise LookupError({value for _, value, _ in examples})

    monkeypatch.setattr(char_network.CharNetwork, "fit", fake_fit)
    # A synthetic secret whose distinguishing part is far from the start.
    rows = [("", "a" * 384 + "the end", None, 1), (None, "harmless", "", 0)]
    findings_df = spark.createDataFrame(
        rows, "before string, value string, after string, label int"
    )
    with pytest.raises(LookupError, match="'the end'"):
        fit_secret_model(findings_df)


def test_training_uses_all_findings_regardless_of_partitioning(spark):
    findings_df = spark.range(9_000).selectExpr(
        "'' AS before",
        "md5(string(id)) AS value",
        "'' AS after",
        "int(id >= 50) AS label",
    )
    rank_expr = "xxhash64(before, value, after, label)"
    last_value = (
        findings_df.filter("label = 1")
        .selectExpr(f"max_by(value, {rank_expr})")
        .first()[0]
    )
    full_score, repartitioned_score, leave_one_out_score = (
        fit_secret_model(df, steps=5).probabilities([("", last_value, "")])[0]
        for df in (
            findings_df,
            findings_df.repartition(3),
            findings_df.filter(f"value <> '{last_value}'"),
        )
    )
    assert full_score == repartitioned_score != leave_one_out_score


def test_temperature_and_threshold_use_all_held_out_findings(spark, hot_keys):
    labels = np.arange(2_000) % 2
    logits = np.random.default_rng(0).normal(4 * labels - 2, 3).round(1)
    rows = list(zip(logits.tolist(), (labels == 1).tolist()))
    held_out_df = spark.createDataFrame(rows, "logit double, is_secret boolean")
    assert secret_scan._fit_temperature(held_out_df) == fit_temperature(logits, labels)
    assert (
        secret_scan._find_logit_threshold(held_out_df, 0.98)
        == np.sort(logits[labels == 1])[-980]
    )
    assert secret_scan._find_logit_threshold(held_out_df, 0.5) == 0
