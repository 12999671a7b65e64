"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``labels`` and ``benchmark``
tables. All but the last return a subset of the input rows with the schema unchanged. Null text is
treated as empty, text is never truncated, and every stage accepts an empty table. The two
deduplication stages collapse identical rows into one; the others process each row independently.
"""

from pyspark.sql import DataFrame, SparkSession

from statcube.llm import decontamination, exact_dedup, near_dedup, quality, segmentation
from statcube.llm.corpus import read_corpus_table, staged
from statcube.llm.queries import load_piece_vocabulary, load_training_labels


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier; keep all if there are no labels."""
    model = quality.fit_quality_model(docs, load_training_labels(spark, sf_dir))
    return quality.filter_by_quality_score(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id, even if rows are identical."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster (threshold 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, along with its n-best segmentations."""
    return segmentation.encode(docs, load_piece_vocabulary(spark))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
