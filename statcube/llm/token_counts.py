"""Count the tokens of each document in flat token files, which have no index.

A flat file is a sequence of little-endian token ids, with a separator id after every document. Each
block of a file is scanned for separators independently. Documents that span blocks are resolved by
a prefix scan over one summary row per block, so neither tokens nor documents are shuffled.
"""

import base64
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from statcube.functions.sql import named_columns
from statcube.llm.batches import iter_chunks, lengths_to_offsets
from statcube.llm.corpus import (
    read_file,
    broadcast_model,
    get_shuffle_partitions,
    staged,
    select_texts,
)
from statcube.operators.joins import hint_shuffle_join
from statcube.sources.storage import resolve_executor_path, qualify_path

# Pre-tokenization regex used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SCAN_FAN = 1 << 12


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: the width of a token id in bytes and the document separator id."""

    token_bytes: int = 2
    separator: int = 50256

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of the stored token ids."""
        return np.dtype(f"<u{self.token_bytes}")


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the path and length in bytes of each matching file, without opening it."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def count_document_tokens(
    files: DataFrame,
    token_format: TokenFormat = TokenFormat(),
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Count the tokens of each document in ``files`` (path, length).

    Returns path, document, first_token, n_tokens and terminated. Documents are numbered from 0 in
    each file and may span any number of blocks. The separator is not counted, and two consecutive
    separators delimit an empty document. Tokens after the last separator form a document that is
    not ``terminated``.

    Empty files and rows with a null path or length are skipped, duplicate rows count once and other
    columns are ignored. Empty input returns no rows. A file that ends mid-token fails the job.
    """
    block_bytes = block_tokens * token_format.token_bytes
    blocks = (
        files.select("path", col("length").cast("long"))
        .filter("path IS NOT NULL AND length > 0")
        .distinct()
        .withColumn(
            "block", expr(f"explode(sequence(0, (length - 1) div {block_bytes}))")
        )
        .repartition(get_shuffle_partitions(files.sparkSession), "path", "block")
    )
    scan_blocks = partial(
        _find_separators, token_format=token_format, block_bytes=block_bytes
    )
    schema = "path string, block long, file_tokens long, ends array<long>"
    separators = staged(blocks.mapInArrow(scan_blocks, schema), "separators")
    with_offsets = separators.join(
        hint_shuffle_join(_compute_block_offsets(separators)), ["path", "block"]
    )
    start_sql = "IF(i = 0, open_since, ends[i - 1] + 1)"
    spans_sql = f"posexplode(transform(ends, (stop, i) -> ({start_sql} AS start, stop AS stop)))"
    return with_offsets.select("*", expr(spans_sql)).select(
        "path",
        *named_columns(
            document="documents_before + pos",
            first_token="col.start",
            n_tokens="col.stop - col.start",
            terminated="col.stop < file_tokens",
        ),
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    ranks_path: str,
    token_format: TokenFormat = TokenFormat(),
) -> DataFrame:
    """Tokenize documents into flat files under ``folder``, using byte-level BPE ranks.

    Returns a manifest of doc_id, path, document (its index in the file) and end_byte. Every task
    attempt writes a uniquely named file, so the files in the manifest are complete and any others
    should be ignored. The separator's text form is encoded as ordinary text, and a null text
    becomes an empty document.
    """
    spark = documents.sparkSession
    get_ranks, folder = broadcast_model(
        spark, read_file(spark, ranks_path)
    ), qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter_chunks(batches)
        if (first_batch := next(batches, None)) is None:
            return
        encoding = _load_encoding(get_ranks(), token_format)
        file_name = f"tokens-{uuid.uuid4().hex}.bin"
        file_system, location = resolve_executor_path(folder)
        file_system.create_dir(location)
        docs_written = 0
        with file_system.open_output_stream(f"{location}/{file_name}") as file:
            for batch in chain([first_batch], batches):
                encoded = [
                    np.array([*ids, token_format.separator], token_format.dtype)
                    for ids in map(encoding.encode_ordinary, batch["text"].tolist())
                ]
                end_bytes = (
                    file.tell()
                    + lengths_to_offsets([ids.nbytes for ids in encoded])[1:]
                )
                file.write(np.concatenate(encoded))
                doc_indices = docs_written + np.arange(len(batch))
                docs_written += len(batch)
                columns = [
                    batch["doc_id"],
                    [f"{folder}/{file_name}"] * len(batch),
                    doc_indices,
                    end_bytes,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "path", "document", "end_byte"]
                )

    schema = "doc_id long, path string, document long, end_byte long"
    return staged(
        select_texts(documents).mapInArrow(write_partition, schema), "token-manifest"
    )


def _load_encoding(ranks_file: bytes, token_format: TokenFormat):
    import tiktoken

    lines = map(bytes.split, ranks_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if token_format.separator in ranks.values():
        raise ValueError(f"the separator {token_format.separator} is an ordinary token")
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _find_separators(
    batches: Iterator[pa.RecordBatch], token_format: TokenFormat, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block in which any document ends, with the token offsets of those ends."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_tokens, trailing_bytes = divmod(
            row.pop("length"), token_format.token_bytes
        )
        if trailing_bytes:
            raise ValueError(f"{row['path']} ends within a token")
        file_system, location = resolve_executor_path(row["path"])
        with file_system.open_input_file(location) as file:
            content = file.read_at(block_bytes, row["block"] * block_bytes)
        block_start = row["block"] * block_bytes // token_format.token_bytes
        tokens = np.frombuffer(content, token_format.dtype)[: file_tokens - block_start]
        ends = block_start + np.flatnonzero(tokens == token_format.separator)
        if (
            block_start + len(tokens) == file_tokens
            and tokens[-1] != token_format.separator
        ):
            ends = np.append(ends, file_tokens)
        if len(ends):
            yield pa.RecordBatch.from_pylist(
                [row | {"file_tokens": file_tokens, "ends": ends}]
            )


def _compute_block_offsets(found: DataFrame) -> DataFrame:
    """Return, per block, how many documents end before it and where its first document starts.

    The prefix scan has two levels, within groups of blocks and then across groups, so that even a
    single huge file is distributed over multiple tasks.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_window = f"OVER (PARTITION BY path, stretch ORDER BY block {preceding_frame})"
    group_window = f"OVER (PARTITION BY path ORDER BY stretch {preceding_frame})"
    summary_cols = named_columns(
        stretch=f"block div {_SCAN_FAN}", n="size(ends)", next="array_max(ends) + 1"
    )
    blocks = found.select("path", "block", *summary_cols)
    block_groups = blocks.groupBy("path", "stretch").agg(
        *named_columns(n="sum(n)", next="max(next)")
    )
    block_groups = block_groups.select(
        "path",
        "stretch",
        *named_columns(
            n_before=f"sum(n) {group_window}", next_before=f"max(next) {group_window}"
        ),
    )
    return blocks.join(hint_shuffle_join(block_groups), ["path", "stretch"]).select(
        "path",
        "block",
        *named_columns(
            documents_before=f"coalesce(sum(n) {block_window}, 0) + coalesce(n_before, 0)",
            open_since=f"coalesce(max(next) {block_window}, next_before, 0)",
        ),
    )
