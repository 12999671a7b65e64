"""Test the corpus queries on the sample tables against brute-force results and held-out labels."""

import math
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from statcube.llm import queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm import plain


def read_sample_mapping(sample: str, table_name: str, *columns: str) -> dict:
    arrow_table = pq.read_table(f"{sample}/{table_name}.parquet").select(columns)
    return dict(zip(*arrow_table.to_pydict().values()))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return read_sample_mapping(sample, "documents", "doc_id", "text")


def test_exact_duplicates_match_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicate_groups(spark, sample), expected)


def test_near_duplicates_match_brute_force(spark, sample, texts):
    actual = queries.near_duplicate_groups(spark, sample).collect()
    assert {row[0]: row[1:3] for row in actual} == plain.near_duplicates(
        list(texts.items())
    )


def test_benchmark_leaks_match_substring_search(spark, sample, texts):
    items = read_sample_mapping(sample, "benchmark", "item_id", "text")
    expected = [
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    ]
    leaks_df = queries.benchmark_leaks(spark, sample).select("doc_id", "item_id")
    assert expected and sorted(leaks_df.collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("query", "spans_of"),
    [
        (queries.secret_findings, plain.secrets),
        (queries.personal_data, plain.personal_data),
    ],
)
def test_span_summaries_match_reference_for_all_documents(
    spark, sample, texts, query, spans_of
):
    rows = collect_rows(query(spark, sample))
    assert len(rows) == len(texts)
    for row in rows:
        spans = spans_of(texts[row["doc_id"]])
        assert row["base_sha256"] == plain.sha256(plain.format_spans(spans))
        assert row["spans"] == plain.format_spans(spans)
        assert all(
            row[f"n_{kind}"] == n for kind, n in Counter(s[0] for s in spans).items()
        )


def test_quality_accuracy_on_held_out_labels(spark, sample, texts):
    labels = read_sample_mapping(sample, "labels", "doc_id", "quality")
    train_ids = {
        row.doc_id for row in queries.load_training_labels(spark, sample).collect()
    }
    rows = queries.document_quality(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: assign_fold(i, 3) == 1 for i in texts
    }
    test_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert not train_ids & {row.doc_id for row in test_rows}
    assert sum(row.predicted == labels[row.doc_id] for row in test_rows) >= 0.97 * len(
        test_rows
    )


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, sample, texts):
    tokens = {
        doc_id: [*plain.split_words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        t
        for doc_id, doc_tokens in tokens.items()
        if assign_fold(doc_id, 7) != 2
        for t in doc_tokens
    )
    total = counts.total()
    rows = queries.language_model_scores(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        train_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            assign_fold(row.doc_id, 7) == 2,
            len(train_counts),
            sum(map(bool, train_counts)),
            total,
        )
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in train_counts
        )
        assert row.base_score == pytest.approx(unigram_score)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
