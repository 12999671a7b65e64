"""Helpers for reading, staging and filtering document tables."""

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from statcube.operators.joins import broadcast_if_small
from statcube.sources.storage import resolve_executor_path, qualify_path, work_folder


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a vocabulary, into memory. A path without a scheme is local."""
    file_system, resolved_path = resolve_executor_path(
        qualify_path(spark, path) if ":" in path else f"file:{path}"
    )
    with file_system.open_input_file(resolved_path) as file:
        return file.read()


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Return a key that identifies a document even if its id is null or reused for another text."""
    return concat_ws(":", col("doc_id").cast("long"), xxhash64(text_or_empty()))


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose :func:`row_key` is in ``excluded_df.row_key``, keeping all columns."""
    return _join_on_row_key(
        documents, staged(excluded_df.select("row_key").distinct(), "dropped"), "anti"
    )


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all columns of documents that are kept by or absent from ``decisions`` (row_key, kept).

    Kept rows with the same id and text are deduplicated, with a hash of the row as the tiebreaker.
    """
    key_stats = decisions.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    flagged_keys = staged(key_stats.filter("NOT kept OR n > 1"), "verdicts")
    unflagged_df = _join_on_row_key(documents, flagged_keys, "anti")
    duplicate_keys = flagged_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unflagged_df
    dedup_window = Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
    deduplicated_df = (
        _join_on_row_key(documents, duplicate_keys, "semi")
        .select(row_key().alias("key"), struct("*").alias("row"))
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
    )
    return unflagged_df.union(deduplicated_df.select("row.*"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` distinct rows with the lowest hashes, ordered by hash.

    Rows whose hash is well above the expected cutoff are filtered out first. Otherwise every task
    would send its own ``limit`` rows to be merged.
    """
    row_hash = xxhash64(*df.columns)
    n_distinct = df.agg(approx_count_distinct(row_hash)).first()[0]
    candidates = df.filter((row_hash / 2.0**64 + 0.5) * n_distinct <= 2 * limit)
    return candidates.distinct().orderBy(row_hash).limit(limit)


def select_most_frequent(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count`` from a materialized DataFrame.

    Tied rows are either all included or all excluded.
    """
    # Safe to collect: the number of distinct counts grows only with the square root of their sum.
    histogram = df.groupBy("count").agg(count("*").alias("n")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    cutoff = (
        histogram["count"]
        .to_numpy()[histogram["n"].to_numpy().cumsum() > limit]
        .max(initial=0)
    )
    return df.filter(col("count") > int(cutoff))


def staged(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared work folder, so it survives executor loss.

    Unlike a checkpoint, the staged copy is compressed and supports column pruning.
    """
    return materialize(df, work_folder(df.sparkSession, label))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and read it back."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_model[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a bounded-size model and return a function that tasks call to load it.

    Unlike a plain broadcast, this uses cloudpickle so the model's classes are serialized with it.
    """
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(pickled.value)


def _join_on_row_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(keys.select("row_key"))
    return documents.join(keys, row_key() == keys["row_key"], how)
