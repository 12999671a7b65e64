"""Quality classifier: a two-layer network on pooled random-indexing vectors, with temperature scaling."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, expr, xxhash64

from statcube.llm.batches import iter_chunks, list_array
from statcube.llm.corpus import (
    sample_by_hash,
    broadcast_model,
    staged,
    select_texts,
    text_or_empty,
)
from statcube.llm.learning import Weights, train_adamw, fit_temperature, sigmoid
from statcube.llm.random_indexing import NUM_POOLING_STATS, WordVectors
from statcube.operators.joins import hint_shuffle_join

_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, feature scaling parameters, network weights and the calibration temperature."""

    vectors: WordVectors
    mean: np.ndarray
    spread: np.ndarray
    weights: Weights
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        inputs = (self.vectors.pool(texts) - self.mean) / self.spread
        return sigmoid(_forward(self.weights, inputs)[1] / self.temperature)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    hidden_size: int = 32,
    steps: int = 3_000,
) -> QualityModel:
    """Train word vectors on all documents and the network on ``labels`` (doc_id, label).

    At most ``max_labelled`` rows are sampled by hash, and every fifth one is held out for
    temperature calibration. Null labels are ignored, as are ids with conflicting labels or no
    matching document. If only one class remains, every text is scored with the smoothed class
    prior. If no labels remain, every text scores 0.5.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    vectors = WordVectors.learn(texts)
    inputs, targets = _collect_labelled_sample(
        texts, labels, broadcast_model(spark, vectors), max_labelled
    )
    inputs = inputs.reshape(len(targets), vectors.width)

    weights = {
        "hidden": np.random.default_rng(0).normal(
            0, vectors.width**-0.5, (vectors.width, hidden_size)
        ),
        "hidden_bias": np.zeros(hidden_size),
        "output": np.zeros(hidden_size),
        "output_bias": np.log(
            [(targets.sum() + 1) / (len(targets) - targets.sum() + 1)]
        ),
    }
    if len(set(targets)) < 2:
        return QualityModel(
            vectors, np.zeros(vectors.width), np.ones(vectors.width), weights, 1.0
        )

    # The high-dimensional mean vectors would let the network overfit to specific words, so they are
    # scaled up less than the summary statistics and are masked in a quarter of each batch.
    is_summary_stat = np.arange(vectors.width) >= vectors.width - NUM_POOLING_STATS
    mean = inputs.mean(axis=0, dtype=float)
    scale = inputs.std(axis=0, dtype=float) + np.where(is_summary_stat, 0.1, 0.5)
    inputs = (inputs - mean) / scale
    is_calibration = (
        np.arange(len(targets)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    train_indices = np.flatnonzero(~is_calibration)

    def compute_batch_gradients(batch_indices: np.ndarray) -> Weights:
        batch = inputs[train_indices[batch_indices]]
        batch[::4] *= is_summary_stat
        return _compute_gradients(weights, batch, targets[train_indices[batch_indices]])

    train_adamw(weights, compute_batch_gradients, len(train_indices), steps, decay=0.1)
    temperature = fit_temperature(
        _forward(weights, inputs[is_calibration])[1], targets[is_calibration]
    )
    return QualityModel(vectors, mean, scale, weights, temperature)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's doc_id, score (0 to 1) and predicted (1 if the score is at least 0.5).

    The score depends only on the full text, so duplicate rows get the same score. Null text is
    scored as empty text. Null ids are kept, other columns are ignored, and empty input returns no
    rows.
    """
    scored_df = documents.select(
        "doc_id", _quality_score_column(documents.sparkSession, model).alias("score")
    )
    return scored_df.withColumn("predicted", expr("int(score >= 0.5)"))


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``min_score``, keeping all columns."""
    return documents.filter(
        _quality_score_column(documents.sparkSession, model) >= min_score
    )


def _quality_score_column(spark: SparkSession, model: QualityModel) -> Column:
    get_model = broadcast_model(spark, model)

    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = get_model()
        for batch in iter_chunks(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            yield pa.array(local_model.probabilities(batch["text"]))

    return arrow_udf(score, "double")(text_or_empty())


def _collect_labelled_sample(
    texts: DataFrame,
    labels: DataFrame,
    get_vectors: Callable[[], WordVectors],
    limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = get_vectors()
        for batch in iter_chunks(batches):
            offsets = np.arange(len(batch) + 1) * vectors.width
            pooled = list_array(offsets, vectors.pool(batch["text"]).ravel())
            yield batch.drop_columns("text").append_column("pooled", pooled)

    deduped_labels = labels.groupBy("doc_id").agg(
        expr("IF(min(label) = max(label), int(min(label) != 0), NULL) AS label")
    )
    valid_labels = deduped_labels.dropna().join(
        hint_shuffle_join(texts.select("doc_id").distinct()), "doc_id", "semi"
    )
    sampled_labels = sample_by_hash(staged(valid_labels, "labels"), limit)
    labelled_df = texts.join(broadcast(sampled_labels), "doc_id")
    labelled_df = labelled_df.select(
        xxhash64("doc_id", "text").alias("rank"), "label", "text"
    )
    pooled_df = labelled_df.mapInArrow(
        pool_batches, "rank long, label int, pooled array<float>"
    )
    # Duplicate ids can fan out in the join, so apply the limit again.
    sample = pooled_df.orderBy("rank").limit(limit).toArrow()
    return (
        sample["pooled"].combine_chunks().flatten().to_numpy(),
        sample["label"].to_numpy(),
    )


def _forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(0, inputs @ weights["hidden"] + weights["hidden_bias"])
    return hidden, hidden @ weights["output"] + weights["output_bias"]


def _compute_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray
) -> Weights:
    hidden, logits = _forward(weights, inputs)
    grad_logits = (sigmoid(logits) - targets) / len(targets)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    return {
        "hidden": inputs.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ hidden,
        "output_bias": grad_logits.sum(keepdims=True),
    }
