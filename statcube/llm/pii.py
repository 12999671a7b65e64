"""Detect PII with weak supervision, using only Spark SQL functions.

Regex patterns generate candidates, and the regex, gazetteer and context labelers vote on each one.
A fourth labeler votes on names based on how their words are capitalized elsewhere in the corpus,
so it needs no word list. Expectation-maximization estimates each labeler's reliability from
corpus-wide agreement. The weighted votes become training labels for a span classifier, which also
uses shape, word and context features and can therefore classify candidates where every labeler
abstains.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from statcube.functions.sql import (
    index_of,
    let,
    literal,
    named_columns,
    evaluate_once,
    struct_expr,
)
from statcube.llm import weak_supervision
from statcube.llm.arrays import prefix_scan
from statcube.llm.corpus import sample_by_hash, staged, select_texts
from statcube.llm.pii_labelers import PII_KINDS, LABELERS, TEXT_LABELERS, PiiKind
from statcube.llm.word_usage import classify_proper_nouns
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.skew import lookup_join

_CONTEXT_CHARACTERS = 40
_NUM_FEATURES = 1 << 13
_UNVOTED_FRACTION = 0.05
_MIN_OCCURRENCES = 3


@dataclass(frozen=True)
class SpanClassifier:
    """A linear classifier over hashed features, with each labeler's estimated reliability."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    def probability(self, candidate: str) -> str:
        """Return a SQL expression for the probability that ``candidate`` is PII."""
        weights_csv = ",".join(f"{weight:.4f}" for weight in self.weights)
        weights = f"CAST(split('{weights_csv}', ',') AS array<double>)"
        features = f"flatten({candidate}.features)"
        return f"1 / (1 + exp(-aggregate({features}, 0D, (total, f) -> total + {weights}[f])))"


def pii_candidates(
    documents: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """Return each row's doc_id and PII candidates with their votes, materialized without the text.

    Candidates of the same kind are leftmost, non-overlapping matches. Null or empty texts have no
    candidates, and every row is kept regardless of its id. Texts are scanned twice and never
    shuffled.
    """
    candidates_col = evaluate_once(
        candidates=f"concat({', '.join(map(_candidates, kinds))})"
    )
    indexed_df = select_texts(documents).select(
        "*", *named_columns(row_no="monotonically_increasing_id()")
    )
    candidates_df = staged(
        indexed_df.select("row_no", "doc_id", candidates_col), "pii-proposals"
    )
    joined_df = hint_shuffle_join(candidates_df).join(
        _compute_usage_votes(documents, candidates_df), "row_no", "left"
    )
    with_votes_expr = f"zip_with(candidates, coalesce(usages, array()), (c, usage) -> {_with_usage_vote_expr()})"
    return staged(
        joined_df.select("doc_id", *named_columns(candidates=with_votes_expr)),
        "pii-candidates",
    )


def fit_span_classifier(
    candidates: DataFrame, max_examples: int = 30_000
) -> SpanClassifier:
    """Estimate labeler reliabilities from all candidates and train on at most ``max_examples``.

    Examples are deduplicated and sampled by hash. Each is also included without its vote features,
    and again without its context features too, so that the remaining features are predictive on
    their own. A candidate with no votes gets a low prior probability of being PII. If there are no
    candidates, all weights are zero.
    """
    spans_df = candidates.selectExpr("inline(candidates)").select("votes", "features")
    vote_patterns = sorted(spans_df.groupBy("votes").count().collect())
    votes = np.array([row.votes for row in vote_patterns]).reshape(-1, len(LABELERS))
    counts = np.array([count for _, count in vote_patterns])
    reliabilities = weak_supervision.estimate_reliabilities(votes, counts)

    sample = sample_by_hash(spans_df, max_examples).collect()
    votes = np.array([row.votes for row in sample]).reshape(-1, len(LABELERS))
    labels = weak_supervision.compute_posteriors(votes, reliabilities)
    labels = np.where(votes.any(axis=1), labels, _UNVOTED_FRACTION)
    # Drop rare features, which would only let the classifier memorize its training labels.
    feature_counts = Counter(
        feature for row in sample for group in row.features for feature in group
    )
    views = (
        chain(*row.features[:num_groups]) for num_groups in (1, 2, 3) for row in sample
    )
    examples = [
        [feature for feature in view if feature_counts[feature] >= _MIN_OCCURRENCES]
        for view in views
    ]
    weights = weak_supervision.fit_linear_classifier(
        examples, np.tile(labels, 3), _NUM_FEATURES
    )
    return SpanClassifier(dict(zip(LABELERS, reliabilities.tolist())), tuple(weights))


def classify_spans(
    candidates: DataFrame,
    classifier: SpanClassifier,
    threshold: float = 0.6,
    kinds: Sequence[PiiKind] = PII_KINDS,
) -> DataFrame:
    """Return each row's doc_id and spans (kind, start, end, certain, probability).

    Spans are sorted by kind, then start. Offsets are in code points and the end is exclusive.
    ``certain`` spans are always included. Any other span must have a probability above
    ``threshold`` and must not be contained in another span.
    """
    sortable_span = struct_expr(
        start="c.start",
        shortness="-c.end",
        doubtful="NOT c.certain",
        kind="c.kind",
        probability=classifier.probability("c"),
    )
    scored = f"transform(candidates, c -> {sortable_span})"
    accepted = f"filter({scored}, s -> NOT s.doubtful OR s.probability > {threshold})"
    negated_max_ends = prefix_scan("least", "ordered.shortness")
    extends_max_end = "i = 0 OR s.shortness < get(reach, i - 1)"
    outermost = f"filter(ordered, (s, i) -> NOT s.doubtful OR {extends_max_end})"
    output_span = struct_expr(
        kind="s.kind",
        start="s.start",
        end="-s.shortness",
        certain="NOT s.doubtful",
        probability="s.probability",
    )
    ranked_span = struct_expr(
        rank=index_of("s.kind", [kind.name for kind in kinds]), span=output_span
    )
    spans = f"sort_array(transform({let('reach', negated_max_ends, outermost)}, s -> {ranked_span})).span"
    return candidates.select(
        "doc_id", evaluate_once(spans=let("ordered", f"sort_array({accepted})", spans))
    )


def detect_pii(documents: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS) -> DataFrame:
    """Run :func:`classify_spans` with a classifier trained on the same documents.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows
    with null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    candidates = pii_candidates(documents, kinds)
    return classify_spans(candidates, fit_span_classifier(candidates), kinds=kinds)


def _compute_usage_votes(documents: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return candidate votes per row_no: +1 if all words are proper nouns, -1 if none are, else 0."""
    exploded_df = candidates_df.selectExpr(
        "row_no", "posexplode(candidates.proper_words) AS (n, words)"
    )
    words_df = exploded_df.selectExpr("row_no", "n", "explode_outer(words) AS word")
    classified_df = lookup_join(
        words_df,
        classify_proper_nouns(documents, words_df),
        ["word"],
        "row_no, n",
        "left",
    )
    vote_expr = "coalesce(int(bool_and(is_proper)) - int(NOT bool_or(is_proper)), 0)"
    votes_df = classified_df.groupBy("row_no", "n").agg(*named_columns(vote=vote_expr))
    return votes_df.groupBy("row_no").agg(
        *named_columns(usages="sort_array(collect_list((n, vote))).vote")
    )


def _with_usage_vote_expr() -> str:
    """Return SQL that appends the ``usage`` vote and features for all votes to candidate ``c``.

    Capitalization cannot distinguish a person from a place, so a positive usage vote becomes an
    abstention if another labeler votes negative.
    """
    votes = (
        "array_append(c.votes, IF(array_contains(c.votes, -1), least(usage, 0), usage))"
    )
    vote_features = {name: f"votes[{index}]" for index, name in enumerate(LABELERS)} | {
        "all": "votes"
    }
    passthrough_fields = {
        name: f"c.{name}" for name in ("kind", "start", "end", "certain")
    }
    features = f"concat(c.features, array({_hash_features(vote_features)}))"
    return let(
        "votes",
        votes,
        struct_expr(**passthrough_fields, votes="votes", features=features),
    )


def _hash_features(features: dict[str, str], *scope: str) -> str:
    keys = (", ".join([*scope, f"'{name}'", expr]) for name, expr in features.items())
    buckets = (f"int(pmod(xxhash64({key}), {_NUM_FEATURES}))" for key in keys)
    return f"array({', '.join(buckets)})"


def _candidates(kind: PiiKind) -> str:
    """Return SQL for one kind's candidates in ``text``, deriving offsets from gaps between matches."""
    pattern = literal(kind.pattern)
    lengths = "transform(found, (value, i) -> bigint(length(gaps[i]) + length(value)))"
    candidate_structs = (
        f"transform(found, (value, i) -> {_candidate_features_expr(kind)})"
    )
    with_offsets = let("ends", prefix_scan("try_add", lengths), candidate_structs)
    candidates_or_empty = f"IF(size(found) = 0, array(), {let('gaps', f'split(text, {pattern})', with_offsets)})"
    return let("found", f"regexp_extract_all(text, {pattern}, 0)", candidates_or_empty)


def _candidate_features_expr(kind: PiiKind) -> str:
    """Return SQL for candidate ``i`` with its text labeler votes and hashed span and context features."""

    def tokenize(text: str) -> str:
        return f"regexp_extract_all(lower({text}), {literal(r'[\p{L}0-9]+')}, 0)"

    shape = "value"
    for pattern, replacement in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]", "0")):
        shape = f"regexp_replace({shape}, {literal(pattern)}, '{replacement}')"
    span_features = {
        "kind": "0",
        "shape": shape,
        "first": "get(words, 0)",
        "last": "try_element_at(words, -1)",
    }
    context_features = {
        "previous": "get(cues, 0)",
        "earlier": "get(cues, 1)",
        "next": f"get({tokenize('behind')}, 0)",
    }
    feature_groups = (
        _hash_features(group, literal(kind.name))
        for group in (span_features, context_features)
    )
    candidate_expr = struct_expr(
        kind=literal(kind.name),
        start="ends[i] - length(value)",
        end="ends[i]",
        certain=kind.certain,
        votes="votes",
        features=f"array({', '.join(feature_groups)})",
        proper_words=kind.proper_words,
    )
    bindings = {
        "votes": f"array({', '.join(getattr(kind, name) for name in TEXT_LABELERS)})",
        "cues": f"slice(reverse({tokenize('ahead')}), 1, 3)",
        "ahead": f"right(gaps[i], {_CONTEXT_CHARACTERS})",
        "behind": f"left(gaps[i + 1], {_CONTEXT_CHARACTERS})",
        "words": tokenize("value"),
        "digits": "regexp_replace(value, '[^0-9]', '')",
    }
    for name, value in bindings.items():
        candidate_expr = let(name, value, candidate_expr)
    return candidate_expr
