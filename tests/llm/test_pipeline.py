"""Tests for the document-to-token pipeline, using synthetic documents, some of them corrupted."""

import pytest

import corpus_pipeline
from statcube.llm.corpus import staged
from tests.llm.plain import generate_text, table

BENCHMARK_ITEM = generate_text(77, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(i, int(i < 60)) for i in range(90)] + [(None, None)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    rows = [(i, generate_text(i, 100 + i)) for i in range(56)] + [
        (56, None),
        (57, ""),
        (58, None),
    ]
    rows += [(59, generate_text(59, 20_000))]
    rows += [(i, generate_text(i, 100).replace(" ", "$$$ ")) for i in range(60, 100)]
    rows += [
        (100, rows[1][1]),
        (101, rows[2][1] + " more"),
        (102, f"{generate_text(102, 90)} {BENCHMARK_ITEM}"),
    ]
    rows += [rows[3], (None, generate_text(103, 100))]
    documents_df = source_df = table(spark, rows)
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == source_df.columns
        result_df = staged(stage(spark, documents_df, folder), name)
        dropped_rows = (
            documents_df.select("doc_id")
            .exceptAll(result_df.select("doc_id"))
            .collect()
        )
        dropped_ids_by_stage[name], documents_df = (
            sorted(row.doc_id for row in dropped_rows),
            result_df,
        )
    assert dropped_ids_by_stage == {
        "quality": list(range(60, 100)),
        "exact_dedup": [1, 3, 56, 57],
        "near_dedup": [101],
        "decontamination": [102],
        "sentencepiece": [],
    }
    assert documents_df.filter("NOT round_trip").isEmpty()


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
