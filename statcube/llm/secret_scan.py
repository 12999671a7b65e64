"""Detect secrets in text using regex rules and a character-level CNN.

Rule matches are always reported. Any other key-like string is a candidate, which the network
classifies together with its context. The network is trained on labelled findings, its probabilities
are calibrated, and its threshold is tuned to reach a target recall on a holdout set.
"""

import math
import random
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from statcube.llm.batches import iter_chunks
from statcube.llm.char_network import AFTER, BEFORE, VALUE, CharNetwork, Example
from statcube.llm.corpus import broadcast_model, staged, select_texts
from statcube.llm.learning import TEMPERATURES, sigmoid
from statcube.operators.skew import with_row_numbers

SECRET_KINDS = ("assign", "access", "hex", "learned")

_KEY_CHARACTER = "[A-Za-z0-9+/_.=-]"
# Rule kind -> (pattern before the value, value prefix, value character class, minimum value length).
_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "",
        _KEY_CHARACTER,
        8,
    ),
    "access": ("", "AKIA", "[A-Z0-9]", 16),
    "hex": ("", "", "[0-9a-f]", 32),
}
_CANDIDATE_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_LEAST_CANDIDATE, _LEAST_PLAIN_CANDIDATE = 8, 24
_MIN_KEY_LENGTH = 16
_MIN_MEAN_WORD_LENGTH = 3.5
_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_UUID = re.compile("(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_CHUNK_LENGTH = 4 * VALUE
_HOLDOUT_STRIDE = 4
_SYLLABLES = [letter + vowel for letter in string.ascii_lowercase for vowel in "aeiouy"]
_CASE_STYLES = [(case, case) for case in (str.lower, str.title, str.upper)] + [
    (str.lower, str.title)
]

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
_SPANS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE), "n_candidates": pa.int64()}
)
_FINDINGS_SCHEMA = pa.schema(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "label": pa.int32(),
    }
)


@dataclass(frozen=True)
class SecretModel:
    """A trained secret classifier with its calibration temperature and probability threshold."""

    network: CharNetwork
    temperature: float
    threshold: float

    def probabilities(self, examples: list[Example]) -> np.ndarray:
        """Return the calibrated probability of each (before, candidate, after) example."""
        return sigmoid(self.network.logits(examples) / self.temperature)


@dataclass(frozen=True)
class _Candidate:
    row: int
    kind: str
    start: int
    end: int
    example: Example


def label_findings_by_rules(documents: DataFrame) -> DataFrame:
    """Weakly label every candidate, for use when no reviewed findings are available.

    Returns before, value, after and label. The label is 1 for a rule match, 0 for a known benign
    pattern, and null otherwise, so that a frequently leaked key format that no rule covers is not
    learned as benign.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            rows = [
                (*c.example, _label_candidate(c)) for c in _candidates(batch["text"])
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_FINDINGS_SCHEMA))
            )

    return select_texts(documents).mapInArrow(
        label_partition, from_arrow_schema(_FINDINGS_SCHEMA)
    )


def fit_secret_model(
    findings: DataFrame,
    recall: float = 0.98,
    shard_rows: int = 8_000,
    steps: int = 700,
    epochs: int = 3,
) -> SecretModel | None:
    """Train on the deduplicated findings, hash-partitioned into shards of about ``shard_rows``.

    Weights are initialized by training for ``steps`` batches on one shard. In each of the
    ``epochs``, tasks then make a full pass over every shard and the resulting weights are averaged.

    Values longer than 192 characters are split into several findings so that the whole value is
    used. Every fourth finding is held out to fit the temperature and threshold. The threshold is 0.5
    unless a lower one is needed to reach ``recall`` on the holdout set. Findings with no label or
    value are ignored. Returns None unless both classes are present.
    """
    chunks_expr = f"regexp_extract_all(value, '(?s).{{1,{_CHUNK_LENGTH}}}', 0)"
    labelled_df = findings.where("label IS NOT NULL").selectExpr(
        "before", "after", "label", f"{chunks_expr} AS pieces"
    )
    labelled_df = labelled_df.selectExpr(
        "*", "posexplode(pieces) AS (n, value)"
    ).selectExpr(
        f"right(coalesce(get(pieces, n - 1), before, ''), {BEFORE}) AS before",
        "value",
        f"left(coalesce(get(pieces, n + 1), after, ''), {AFTER}) AS after",
        "label != 0 AS is_secret",
    )
    labelled_df = staged(labelled_df.distinct(), "findings")
    n_findings, n_secrets = labelled_df.selectExpr(
        "count(*)", "count_if(is_secret)"
    ).first()
    if not 0 < n_secrets < n_findings:
        return None

    n_shards = math.ceil(n_findings / shard_rows)
    sharded_df = labelled_df.selectExpr(
        "*", "xxhash64(before, value, after, int(is_secret)) AS rank"
    )
    sharded_df = sharded_df.selectExpr("*", f"int(pmod(rank, {n_shards})) AS shard")
    first_shard_df = sharded_df.where(
        col("shard") == sharded_df.agg(F.min("shard")).first()[0]
    )
    network = CharNetwork.fit(
        *_build_examples(first_shard_df.toArrow(), held_out=False), steps
    )
    shards = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
    for epoch in range(epochs):
        network = _train_epoch(network, shards, epoch)

    def score_holdout(shard: pa.Table) -> pa.Table:
        examples, labels = _build_examples(shard, held_out=True)
        return pa.table({"logit": network.logits(examples), "is_secret": labels == 1})

    held_out = staged(
        shards.applyInArrow(score_holdout, "logit double, is_secret boolean"),
        "held-out",
    )
    temperature = _fit_temperature(held_out)
    threshold = sigmoid(_find_logit_threshold(held_out, recall) / temperature)
    return SecretModel(network, temperature, float(threshold))


def find_secrets(documents: DataFrame, model: SecretModel | None) -> DataFrame:
    """Return doc_id, spans (kind, start, end, probability) and n_candidates for each document.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then in ``SECRET_KINDS``
    order. Each rule's matches are leftmost and non-overlapping; an assignment's span includes its
    keyword. Any other candidate that reaches the threshold is reported with kind ``learned``.
    Without a model, only the rules apply and probabilities are null. Null and empty texts have no
    spans, and long texts are not truncated. Null ids and duplicate rows are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    get_model = broadcast_model(documents.sparkSession, model)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = get_model()
        for batch in iter_chunks(batches):
            candidates = _candidates(batch["text"])
            examples = [candidate.example for candidate in candidates]
            probs = (
                local_model.probabilities(examples)
                if local_model
                else [None] * len(examples)
            )
            spans = [[] for _ in range(len(batch))]
            counts = [0] * len(batch)
            for finding, prob in zip(candidates, probs):
                counts[finding.row] += 1
                if finding.kind in _RULES or (
                    local_model and prob >= local_model.threshold
                ):
                    spans[finding.row].append(
                        (finding.kind, finding.start, finding.end, prob)
                    )
            yield pa.record_batch(
                [batch["doc_id"], spans, counts], schema=_SPANS_SCHEMA
            )

    return select_texts(documents).mapInArrow(
        scan_partition, from_arrow_schema(_SPANS_SCHEMA)
    )


def _build_examples(
    shard: pa.Table, held_out: bool
) -> tuple[list[Example], np.ndarray]:
    """Return the augmented holdout split (every fourth finding per class) or training split."""
    positives, negatives = [], []
    for row in shard.sort_by("rank").to_pylist():
        class_examples = positives if row["is_secret"] else negatives
        class_examples.append((row["before"], row["value"], row["after"]))
    rng = random.Random(2 * shard["shard"][0].as_py() + held_out)
    holdout_slice = slice(_HOLDOUT_STRIDE - 1, None, _HOLDOUT_STRIDE)
    if held_out:
        return _augment_examples(
            positives[holdout_slice], negatives[holdout_slice], rng
        )
    del positives[holdout_slice], negatives[holdout_slice]
    return _augment_examples(positives, negatives, rng)


def _train_epoch(network: CharNetwork, shards: GroupedData, epoch: int) -> CharNetwork:
    """Train for one pass on each shard and average the networks, weighted by shard row count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = network.refined(
            *_build_examples(shard, held_out=False), epoch
        ).vector()
        return pa.table({"n": [len(shard)], "weights": [weights]})

    weights_df = shards.applyInArrow(train_shard, "n long, weights array<float>")
    # Decimal sums are order-independent, so the model does not depend on the partitioning.
    mean = expr(
        "double(sum(CAST(n * double(weight) AS decimal(28, 10)))) / sum(n) AS weight"
    )
    means_df = (
        weights_df.selectExpr("n", "posexplode(weights) AS (at, weight)")
        .groupBy("at")
        .agg(mean)
    )
    return network.with_vector(means_df.toArrow().sort_by("at")["weight"].to_numpy())


def _fit_temperature(held_out: DataFrame) -> float:
    """Distributed version of :func:`~statcube.llm.learning.fit_temperature`."""
    n_pos, n_neg = held_out.selectExpr(
        "count_if(is_secret)", "count_if(NOT is_secret)"
    ).first()
    if not n_pos + n_neg:
        return 1.0
    target = when(col("is_secret"), (n_pos + 1) / (n_pos + 2)).otherwise(
        1 / (n_neg + 2)
    )
    scaled = col("logit") / col("temperature")
    loss = greatest(scaled, lit(0.0)) + log1p(exp(-F.abs(scaled))) - target * scaled
    grid_df = held_out.withColumn("temperature", explode(lit(TEMPERATURES)))
    losses = dict(grid_df.groupBy("temperature").agg(F.sum(loss)).collect())
    return min(sorted(losses), key=losses.get)


def _find_logit_threshold(held_out: DataFrame, recall: float) -> float:
    """Return the highest logit threshold, capped at 0, that achieves the target ``recall``."""
    secrets_df = held_out.where("is_secret")
    n_secrets, n_detected = secrets_df.selectExpr(
        "count(*)", "count_if(logit >= 0)"
    ).first()
    shortfall = min(math.ceil(recall * n_secrets), n_secrets) - n_detected
    if shortfall <= 0:
        return 0.0
    false_negatives_df = with_row_numbers(
        secrets_df.where("logit < 0"), ["is_secret"], [desc("logit")]
    )
    return false_negatives_df.where(col("pos") == shortfall).first().logit


def _label_candidate(candidate: _Candidate) -> int | None:
    value = candidate.example[1]
    if candidate.kind in _RULES:
        return 1
    lengths = [len(word) for word in _WORDS.findall(value)]
    is_word_like = (
        sum(lengths) >= _MIN_MEAN_WORD_LENGTH * len(lengths)
        and max([0, *lengths]) < _MIN_KEY_LENGTH
    )
    return (
        0
        if is_word_like or len(value) < _MIN_KEY_LENGTH or _UUID.fullmatch(value)
        else None
    )


def _candidates(column: pa.Array) -> list[_Candidate]:
    """Return rule matches and key-like spans not fully covered by a match, sorted by position."""
    texts = column.tolist()
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    is_matched = np.zeros(text_offsets[-1], bool)

    def make_candidate(
        row: int, kind: str, start: int, value_start: int, end: int
    ) -> _Candidate:
        text = texts[row]
        example = (
            text[max(0, value_start - BEFORE) : value_start],
            text[value_start:end],
            text[end : end + AFTER],
        )
        return _Candidate(row, kind, start, end, example)

    candidates = []
    for kind, (lead_regex, prefix, char_class, min_length) in _RULES.items():
        rule_regex = (
            f"{lead_regex}({prefix}{char_class}{{{min_length - len(prefix)},}})"
        )
        # A value below the minimum length still consumes any keywords inside it.
        pattern = re.compile(
            f"{lead_regex}({char_class}+)" if lead_regex else rule_regex, re.ASCII
        )
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, rule_regex)
        ).tolist():
            for match in pattern.finditer(texts[row]):
                if len(match[1]) >= min_length:
                    candidates.append(
                        make_candidate(row, kind, match.start(), *match.span(1))
                    )
                    is_matched[
                        text_offsets[row]
                        + match.start() : text_offsets[row]
                        + match.end()
                    ] = True
    spans = _find_key_like_spans("\n".join(texts))
    for row, (start, end) in zip(
        (text_offsets.searchsorted(spans[:, 0], "right") - 1).tolist(), spans
    ):
        if not is_matched[start:end].all():
            start, end = int(start - text_offsets[row]), int(end - text_offsets[row])
            candidates.append(make_candidate(row, "learned", start, start, end))
    return sorted(
        candidates, key=lambda c: (c.row, c.start, SECRET_KINDS.index(c.kind))
    )


def _find_key_like_spans(text: str) -> np.ndarray:
    """Return the (start, end) offsets of runs of key characters.

    Shorter runs qualify only if they contain a digit or a lowercase-to-uppercase transition.
    """
    codes = np.frombuffer(f" {text} ".encode("ascii", "replace"), np.uint8)
    is_key_char = np.isin(np.arange(256), list(_CANDIDATE_ALPHABET.encode())).take(
        codes
    )
    spans = np.flatnonzero(is_key_char[1:] != is_key_char[:-1]).reshape(-1, 2)
    spans = spans[spans[:, 1] - spans[:, 0] >= _LEAST_CANDIDATE]
    is_lower_to_upper = (codes[:-1] - ord("a") < 26) & (codes[1:] - ord("A") < 26)
    indicator_positions = np.flatnonzero(
        is_lower_to_upper | (codes[1:] - ord("0") < 10)
    )
    has_key_indicator = np.diff(indicator_positions.searchsorted(spans))[:, 0] > 0
    return spans[
        has_key_indicator | (spans[:, 1] - spans[:, 0] >= _LEAST_PLAIN_CANDIDATE)
    ]


def _augment_examples(
    positives: list[Example], negatives: list[Example], rng: random.Random
) -> tuple[list[Example], np.ndarray]:
    """Add synthetic examples to reduce overfitting, and return all examples with their labels.

    Synthetic positives are random keys from various alphabets, placed in any context. Synthetic
    negatives are word-like identifiers in any context, including a secret's, plus UUIDs and short
    random strings in benign contexts.
    """
    base62 = string.ascii_letters + string.digits
    alphabets = (
        base62,
        base62 + "+/",
        base62 + "-_",
        base62[26:],
        base62[:26] + string.digits,
    )
    findings = positives + negatives
    words = re.findall(
        "[a-z]{2,10}", " ".join(before for before, _, _ in findings).lower()
    )
    synthetic_pos, synthetic_neg = [], []
    for _ in range(max(len(positives), 1_000) if findings else 0):
        punctuation = rng.choice(["", rng.choice(string.punctuation)])
        before, _, after = rng.choice(findings)
        prefix = "".join(rng.choices(string.ascii_lowercase, k=3)) + rng.choice("_-")
        body = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, VALUE)))
        synthetic_pos.append(
            (before, rng.choice(["", prefix]) + body, punctuation + after)
        )
        synthetic_neg.append(
            (before, _generate_random_name(words, rng), punctuation + after)
        )
        if negatives:
            before, _, after = rng.choice(negatives)
            short_value = body[: rng.randrange(_LEAST_CANDIDATE, _MIN_KEY_LENGTH)]
            random_uuid = str(uuid.UUID(int=rng.getrandbits(128)))
            synthetic_neg += [
                (before, value, punctuation + after)
                for value in (short_value, random_uuid)
            ]
    labels = np.repeat(
        [1, 0],
        [len(positives) + len(synthetic_pos), len(negatives) + len(synthetic_neg)],
    )
    return positives + synthetic_pos + negatives + synthetic_neg, labels


def _generate_random_name(words: list[str], rng: random.Random) -> str:
    """Generate an identifier or path from ``words`` or from syllables covering the whole alphabet."""
    n_parts = rng.randint(2, 6)
    if words and rng.random() < 0.5:
        parts = rng.choices(words, k=n_parts)
    else:
        parts = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(n_parts)
        ]
    separator = rng.choice(["", "", "_", "-", "/"])
    first_case, rest_case = rng.choice(_CASE_STYLES)
    name = separator.join([first_case(parts[0]), *map(rest_case, parts[1:])])
    return name + rng.choice(["", str(rng.randrange(2100))])
