"""Score texts with a word-level probabilistic suffix tree.

The root is a unigram model of the training texts with add-one smoothing. The tree contains every
word and n-gram seen at least ``least_count`` times. Both grow with the corpus, so they are kept as
DataFrames. Words and n-grams are counted by their string value and looked up by a 64-bit hash when
scoring. Only the most frequent words are broadcast; for everything else, each chunk of texts sends
batched lookup requests to the model's shards. Bloom filters prune n-grams that cannot be in the
tree before they are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    split,
    struct,
    when,
)

from statcube.functions.sql import named_columns
from statcube.llm.batches import (
    Words,
    iter_chunks,
    hash_ngrams,
    list_array,
    lengths_to_offsets,
    hash_strings,
)
from statcube.llm.bloom import BloomFilter
from statcube.llm.corpus import (
    select_most_frequent,
    broadcast_model,
    get_shuffle_partitions,
    staged,
    select_texts,
)
from statcube.llm.lookups import REQUEST_TYPE, SHARD_ROWS, ShardedTable, pack_requests
from statcube.llm.suffix_tree import SEPARATOR, build_suffix_tree
from statcube.operators.joins import hint_shuffle_join

# Boundary tokens and separators are whitespace, so they never occur inside a word.
START_TOKEN = "\n"
END_TOKEN = " "
_LIST_SEPARATOR = "\r"

_MAX_BROADCAST_ROWS = 1_000_000
_SUM_COLUMNS = ("n_known", "log_counts", "log_ratio")
_COUNT_CHUNK_BYTES = 12 << 20


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Training parameters. ``depth`` is the maximum context length in words.

    See :func:`build_suffix_tree` for ``discount`` and ``least_divergence``.
    """

    depth: int = 3
    least_count: int = 8
    discount: float = 0.75
    least_divergence: float = 2.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted suffix tree language model.

    ``vocabulary`` has word and count columns and includes ``END_TOKEN``. See
    :func:`build_suffix_tree` for ``tree``. ``filters[n]`` is a Bloom filter containing all of the
    tree's n-grams of ``n + 1`` words.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    least_count: int
    tree: DataFrame
    filters: tuple[BloomFilter, ...]


def fit_language_model(
    documents: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> LanguageModel:
    """Fit a model by counting words, then n-grams of increasing length, over all ``documents``.

    Duplicate rows are all counted. Texts are split on ASCII whitespace, and only ASCII letters are
    lowercased. Every text, even an empty one, ends with ``END_TOKEN``.
    """
    texts = select_texts(documents).select("text")
    counts = texts.mapInArrow(_count_words, "word string, count long")
    vocabulary = staged(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    n_tokens, n_words = (
        n or 0 for n in vocabulary.selectExpr("sum(count)", "count(*)").first()
    )
    is_frequent = col("count") >= config.least_count
    unigrams = vocabulary.where(is_frequent).withColumnRenamed("word", "sequence")
    start_token_df = unigrams.where(col("sequence") == END_TOKEN).withColumn(
        "sequence", lit(START_TOKEN)
    )
    unigram_prob = (col("count") + 1) / (n_tokens + n_words + 1)

    levels = [
        staged(
            _with_ngram_hash(
                unigrams.union(start_token_df).withColumn("predicted", unigram_prob)
            ),
            "sequences",
        )
    ]
    filters = (BloomFilter.of(levels[0]),)
    while len(levels) <= config.depth and filters[-1].slots.any():
        levels.append(
            staged(
                _with_ngram_hash(
                    _count_candidate_ngrams(texts, filters).where(is_frequent)
                ),
                "sequences",
            )
        )
        filters += (BloomFilter.of(levels[-1]),)
    tree = staged(
        build_suffix_tree(levels, config.discount, config.least_divergence), "tree"
    )
    return LanguageModel(
        vocabulary, n_tokens, n_words, config.least_count, tree, filters
    )


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    head_rows: int = _MAX_BROADCAST_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score for each input row.

    ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under the
    unigram model alone. All out-of-vocabulary words map to one symbol, so a model fitted on an
    empty corpus scores every text as 0. A null or empty text consists of only the end token, and
    long texts are scored in full. Null ids and duplicate rows are preserved, other columns are
    ignored and empty input returns no rows.

    At most ``head_rows`` words are broadcast, and each task holds up to about ``shard_rows`` model
    entries. Neither setting affects the scores.
    """
    entries = staged(
        _with_ngram_hash(_build_score_entries(model)).drop("sequence"), "entries"
    )
    top_words = (
        select_most_frequent(entries.where("length = 1"), head_rows)
        .select("hash", *_SUM_COLUMNS)
        .toArrow()
    )
    load_broadcast = broadcast_model(
        documents.sparkSession, (top_words, model.filters, BloomFilter.of(entries))
    )
    lookup_table = ShardedTable.of(entries.select("hash", *_SUM_COLUMNS), shard_rows)
    n_shards = lookup_table.n_shards

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_scores, filters, entry_filter = load_broadcast()
        word_scores = word_scores.to_pandas().groupby("hash", sort=False).sum()
        for batch in iter_chunks(batches):
            yield from _score_with_broadcast(
                batch, word_scores, filters, entry_filter, n_shards
            )

    sum_fields = ", ".join(f"{name}:double" for name in _SUM_COLUMNS)
    schema = f"row long, scored struct<doc_id:long, n_tokens:long, {sum_fields}>, request {REQUEST_TYPE}"
    texts = select_texts(documents).withColumn("row", monotonically_increasing_id())
    # Stage partial scores and requests together so a task retry cannot give them different row ids.
    scores_and_requests = staged(texts.mapInArrow(score_partition, schema), "scores")
    lookup_sums = lookup_table.sums(
        scores_and_requests.where("request.shard IS NOT NULL")
    )
    lookup_sums = hint_shuffle_join(
        lookup_sums.select("row", struct(*_SUM_COLUMNS).alias("rest"))
    )
    scored_df = scores_and_requests.where("scored.n_tokens IS NOT NULL").select(
        "row", "scored.*"
    )
    total_columns = named_columns(
        **{name: f"{name} + coalesce(rest.{name}, 0)" for name in _SUM_COLUMNS}
    )
    scored_df = scored_df.join(lookup_sums, "row", "left").select(
        "doc_id", "n_tokens", *total_columns
    )
    base_expr = (
        f"log_counts - n_tokens * {math.log10(model.n_tokens + model.n_words + 1)!r}D"
    )
    score_columns = named_columns(
        n_known="bigint(n_known)",
        base_score=base_expr,
        score=f"{base_expr} + log_ratio",
    )
    return scored_df.select("doc_id", "n_tokens", *score_columns)


def _tokenize_with_boundaries(batch: pa.RecordBatch) -> Words:
    """Tokenize each text and wrap it in ``START_TOKEN`` and ``END_TOKEN``.

    The two boundary tokens are the last two entries of the vocabulary.
    """
    words = Words.split(pc.ascii_lower(batch["text"]))
    boundary_ids = np.tile(
        [len(words.vocabulary), len(words.vocabulary) + 1], len(batch)
    )
    return Words(
        pa.concat_arrays(
            [
                words.vocabulary,
                pa.array([START_TOKEN, END_TOKEN], words.vocabulary.type),
            ]
        ),
        np.insert(words.ids, words.offsets.repeat(2)[1:-1], boundary_ids),
        words.offsets + 2 * np.arange(len(words.offsets)),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, _COUNT_CHUNK_BYTES):
        words = _tokenize_with_boundaries(batch)
        counts = np.bincount(words.ids, minlength=len(words.vocabulary))
        counts[-2] = 0  # START_TOKEN is never predicted.
        yield pa.record_batch({"word": words.vocabulary, "count": counts}).filter(
            counts > 0
        )


def _signed_ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words, as signed int64 to match Spark's long type."""
    return hash_ngrams(word_hashes, length).view(np.int64)


def _with_ngram_hash(ngrams: DataFrame) -> DataFrame:
    """Add a ``hash`` column matching the hash computed for the same n-gram in a text."""

    def append_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch["sequence"], SEPARATOR)
            lengths = pc.list_value_length(words).to_numpy()
            word_hashes = hash_strings(words.flatten())
            starts = lengths_to_offsets(lengths)[:-1]
            hashes = np.zeros(len(batch), np.int64)
            for length in np.unique(lengths).tolist():
                hashes[lengths == length] = _signed_ngram_hashes(word_hashes, length)[
                    starts[lengths == length]
                ]
            yield batch.append_column("hash", pa.array(hashes))

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in ngrams.dtypes)
    return ngrams.mapInArrow(append_hash, f"{input_schema}, hash long")


def _candidates(
    words: Words,
    word_hashes: np.ndarray,
    filters: tuple[BloomFilter, ...],
    max_length: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, starts, hashes) of the possibly frequent n-grams, from bigrams upward.

    An n-gram is a candidate if both of its (n-1)-grams are candidates and it passes the Bloom
    filter for its length, if one has been built.
    """
    is_candidate = (
        filters[0].may_hold(_signed_ngram_hashes(word_hashes, 1)).take(words.ids)
    )
    token_hashes = word_hashes.take(words.ids)
    for length in range(2, max_length + 1):
        is_candidate = is_candidate[:-1] & is_candidate[1:]
        if length == 2:
            is_candidate[words.offsets[1:-1] - 1] = (
                False  # N-grams must not cross text boundaries.
            )
        starts = np.flatnonzero(is_candidate)
        hashes = _signed_ngram_hashes(token_hashes, length).take(starts)
        if length <= len(filters):
            is_candidate[starts] = passes_filter = filters[length - 1].may_hold(hashes)
            starts = starts[passes_filter]
            hashes = hashes[passes_filter]
        yield length, starts, hashes


def _build_ngram_strings(words: Words, starts: np.ndarray, length: int) -> pa.Array:
    word_columns = (
        words.vocabulary.take(words.ids.take(starts + i)) for i in range(length)
    )
    return pc.binary_join_element_wise(
        *word_columns, pa.scalar(SEPARATOR, words.vocabulary.type)
    )


def _count_candidate_ngrams(
    texts: DataFrame, filters: tuple[BloomFilter, ...]
) -> DataFrame:
    """Count the candidate n-grams for the next level of the tree.

    Most n-grams occur only once, so each chunk packs them into one row per shuffle partition
    instead of shuffling one row per n-gram.
    """
    load_filters = broadcast_model(texts.sparkSession, filters)
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    length = len(filters) + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filters = load_filters()
        for batch in iter_chunks(batches):
            words = _tokenize_with_boundaries(batch)
            word_hashes = hash_strings(words.vocabulary)
            *_, (_, starts, hashes) = _candidates(
                words, word_hashes, bloom_filters, length
            )
            partition_ids = (hashes % n_partitions).astype(
                np.min_scalar_type(n_partitions)
            )
            ngrams = _build_ngram_strings(
                words, starts.take(np.argsort(partition_ids, kind="stable")), length
            )
            partition_sizes, rows = np.bincount(partition_ids), []
            offsets = lengths_to_offsets(partition_sizes)
            separator = pa.scalar(_LIST_SEPARATOR, ngrams.type)
            for partition_id in np.flatnonzero(partition_sizes):
                rows.append(
                    ngrams.slice(
                        offsets[partition_id], partition_sizes[partition_id]
                    ).value_counts()
                )
            if rows:
                offsets = lengths_to_offsets([len(row) for row in rows])
                distinct_ngrams, counts = pa.concat_arrays(rows).flatten()
                yield pa.record_batch(
                    {
                        "part": np.flatnonzero(partition_sizes).astype(np.int32),
                        "sequence": pc.binary_join(
                            list_array(offsets, distinct_ngrams), separator
                        ),
                        "count": list_array(offsets, counts.cast(pa.int32())),
                    }
                )

    packed = texts.mapInArrow(
        count_ngrams, "part int, sequence string, count array<int>"
    )
    packed = packed.repartitionById(n_partitions, "part")
    packed = packed.withColumn("sequence", split("sequence", _LIST_SEPARATOR))
    counts = packed.select("part", inline(arrays_zip("sequence", "count")))
    return (
        counts.groupBy("part", "sequence")
        .agg(F.sum("count").alias("count"))
        .drop("part")
    )


def _build_score_entries(model: LanguageModel) -> DataFrame:
    """Return the per-occurrence contribution of every word and each n-gram that affects scores."""
    rare_words = model.vocabulary.where(col("count") < model.least_count)
    tree_entries = model.tree.select("sequence", "length", "count", "log_ratio")
    tree_entries = tree_entries.where("length = 1 OR log_ratio != 0")
    is_word = (col("length") == 1) & (col("sequence") != START_TOKEN)
    return tree_entries.union(
        rare_words.selectExpr("word", "1", "count", "0D")
    ).withColumns(
        {
            "n_known": is_word.cast("double"),
            "log_counts": when(is_word, log10(col("count") + 1)).otherwise(0.0),
        }
    )


def _score_with_broadcast(
    batch: pa.RecordBatch,
    word_scores: pd.DataFrame,
    filters: tuple[BloomFilter, ...],
    entry_filter: BloomFilter,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial sums from ``word_scores``, then lookup requests for the rest."""
    words = _tokenize_with_boundaries(batch)
    text_indices = words.texts()
    word_hashes = hash_strings(words.vocabulary)
    hashes = _signed_ngram_hashes(word_hashes, 1)
    broadcast_idx = word_scores.index.get_indexer(hashes)
    scored = {"doc_id": batch["doc_id"], "n_tokens": words.lengths - 1}
    for name, values in word_scores.reindex(hashes, fill_value=0.0).items():
        scored[name] = np.add.reduceat(
            values.to_numpy().take(words.ids), words.offsets[:-1]
        )
    scored = pa.record_batch(scored).to_struct_array()

    rare_positions = np.flatnonzero((broadcast_idx < 0).take(words.ids))
    keys = [hashes.take(words.ids.take(rare_positions))]
    key_text_indices = [text_indices.take(rare_positions)]
    for _, starts, hashes in _candidates(words, word_hashes, filters, len(filters)):
        keys.append(hashes)
        key_text_indices.append(text_indices.take(starts))
    keys = np.concatenate(keys)
    key_text_indices = np.concatenate(key_text_indices)
    needs_lookup = entry_filter.may_hold(keys)
    requests = pack_requests(
        keys[needs_lookup], key_text_indices[needs_lookup], n_shards
    )

    column_names = ["row", "scored", "request"]
    first_row_id = pa.repeat(batch["row"][0], len(requests))
    yield pa.record_batch(
        [batch["row"], scored, pa.nulls(len(scored), requests.type)], column_names
    )
    yield pa.record_batch(
        [first_row_id, pa.nulls(len(requests), scored.type), requests], column_names
    )
