"""Queries that run the corpus operators on a folder of tables, called as ``query(spark, folder)``."""

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit, monotonically_increasing_id

from statcube.functions.sql import named_columns
from statcube.llm import (
    alignment,
    decontamination,
    exact_dedup,
    language_model,
    near_dedup,
    periodic_runs,
    pii,
    quality,
    secret_scan,
    segmentation,
    simhash_dedup,
)
from statcube.llm.arrays import span_summary_columns
from statcube.llm.corpus import in_fold, read_corpus_table, read_file, staged
from statcube.llm.encoders import Encoder
from statcube.llm.pieces import Vocabulary
from statcube.operators.joins import hint_shuffle_join

# DuckDB SQL equivalent of exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return f"{folder}/{name}"


def load_piece_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the default SentencePiece vocabulary."""
    path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return Vocabulary.from_model(read_file(spark, path))


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the quality labels for training, holding out a third for evaluation."""
    labels = read_corpus_table(spark, folder, "labels")
    return labels.filter(~in_fold(3, 1)).select("doc_id", col("quality").alias("label"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document that contains a benchmark item, with the item and its match score."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    matches = decontamination.find_benchmark_matches(
        read_corpus_table(spark, folder), benchmark
    )
    return matches.drop("row_key")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's secrets: rule matches plus additional model detections."""
    documents = read_corpus_table(spark, folder)
    model = secret_scan.fit_secret_model(secret_scan.label_findings_by_rules(documents))
    *rule_kinds, learned_kind = secret_scan.SECRET_KINDS
    return secret_scan.find_secrets(documents, model).select(
        "doc_id",
        *span_summary_columns(rule_kinds, f"span.kind != '{learned_kind}'"),
        "n_candidates",
        array_max("spans.probability").alias("highest_probability"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.85."""
    config = near_dedup.SimilarityConfig(percent=85)
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, folder), config
    ).drop("row_key")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(read_corpus_table(spark, folder)).drop(
        "row_key"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    documents = read_corpus_table(spark, folder)
    model = quality.fit_quality_model(documents, load_training_labels(spark, folder))
    held_out = in_fold(3, 1).alias("held_out")
    return quality.score_quality(documents, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's PII: format-validated matches plus additional classifier detections."""
    spans_df = pii.detect_pii(read_corpus_table(spark, folder))
    return spans_df.select(
        "doc_id",
        *span_summary_columns(["email", "ip", "card", "phone"], "span.certain"),
    )


def piece_encodings(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's top four SentencePiece segmentations, round-trip checking the best."""
    documents = read_corpus_table(spark, folder)
    return segmentation.encode(documents, load_piece_vocabulary(spark, tokenizer_dir))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a suffix tree language model trained on six of seven folds."""
    documents = read_corpus_table(spark, folder)
    model = language_model.fit_language_model(documents.filter(~in_fold(7, 2)))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        in_fold(7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def summarize_periodic_runs(documents: DataFrame) -> DataFrame:
    """Summarize each document's periodic runs: the count, the most repetitive run and digests.

    The most repetitive run has the highest exact length-to-period ratio. Ties go to the first run.
    """
    run_lines = (
        r"transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n')"
    )
    has_higher_ratio = "r.length * best.period > best.length * r.period"
    best_run = (
        f"aggregate(runs, get(runs, 0), (best, r) -> IF({has_higher_ratio}, r, best))"
    )
    runs_df = periodic_runs.find_periodic_runs(documents).select(
        "*", *named_columns(best=best_run)
    )
    return runs_df.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
        "n_words",
        "n_dropped",
    )


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and measure agreement with the corpus."""
    byte_model = read_file(
        spark, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    piece_model = read_file(
        spark, get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    encoder_factories = partial(Encoder.byte_level, byte_model), partial(
        Encoder.sentence_piece, piece_model
    )
    aligned_df = alignment.align_tokens(
        read_corpus_table(spark, folder), *encoder_factories
    )
    aligned_df = staged(
        aligned_df.withColumn("row_no", monotonically_increasing_id()), "tokens"
    )
    link_counts = staged(alignment.count_links(aligned_df), "pairs")
    passthrough_cols = ["row_no", "doc_id", "n_a", "n_b", "n_groups"]
    digests = hint_shuffle_join(
        alignment.compute_alignment_digests(aligned_df, keep=["row_no"])
    )
    return (
        alignment.compute_link_agreement(aligned_df, link_counts, passthrough_cols)
        .join(digests, "row_no")
        .drop("row_no")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and its duplicate group at a Hamming distance of at most 3."""
    return simhash_dedup.find_simhash_duplicates(
        read_corpus_table(spark, folder)
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )
