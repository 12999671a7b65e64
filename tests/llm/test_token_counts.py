"""Tests for counting tokens per document by scanning token files for separators."""

import numpy as np
import pytest

from statcube.llm import token_counts
from statcube.llm.corpus import read_file
from statcube.llm.queries import get_tokenizer_path
from statcube.llm.token_counts import (
    TokenFormat,
    count_document_tokens,
    list_token_files,
    write_token_files,
)
from tests.llm.plain import generate_text, table

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def reference_documents(tokens: list[int]) -> list[tuple]:
    documents, start = [], 0
    for position, token in enumerate([*tokens, 0] if tokens and tokens[-1] else tokens):
        if token == 0:
            documents.append(
                (len(documents), start, position - start, position < len(tokens))
            )
            start = position + 1
    return documents


@pytest.mark.parametrize(("token_bytes", "block_tokens"), [(2, 1), (4, 7), (2, 1000)])
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, monkeypatch, token_bytes, block_tokens
):
    monkeypatch.setattr(token_counts, "_SCAN_FAN", 4)
    tokens_by_file = {
        "random": np.random.default_rng(0).integers(6, size=300).tolist(),
        "long": [256] * 200 + [0, 0] + [1] * 100,
        "separators": [0, 0, 0],
        "open": [5],
        "empty": [],
    }
    token_format = TokenFormat(token_bytes, separator=0)
    for name, tokens in tokens_by_file.items():
        np.array(tokens, token_format.dtype).tofile(tmp_path / f"{name} é")
    files_df = list_token_files(spark, str(tmp_path))
    files_df = (
        files_df.union(files_df)
        .union(spark.sql("SELECT NULL, 2"))
        .selectExpr("*", "1 AS block")
    )
    actual = count_document_tokens(files_df, token_format, block_tokens).collect()
    expected = [
        (f"{name} é", *row)
        for name, tokens in tokens_by_file.items()
        for row in reference_documents(tokens)
    ]
    assert sorted((row.path.rpartition("/")[2], *row[1:]) for row in actual) == sorted(
        expected
    )


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    # Deliberately corrupt: the file size is not a multiple of the token width.
    (tmp_path / "cut").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends within a token"):
        count_document_tokens(list_token_files(spark, str(tmp_path)))


def test_counts_from_written_files_match_tokenizer(spark, tmp_path):
    rows = [(1, "olá 梦"), (1, "olá 梦"), (2, None), (3, ""), (None, "<|endoftext|>")]
    rows += [(4, generate_text(1, 200_000))]
    manifest_df = write_token_files(
        table(spark, rows), str(tmp_path), get_tokenizer_path(BPE_RANKS_FILE)
    )
    counts_df = count_document_tokens(
        list_token_files(spark, str(tmp_path)), block_tokens=50_000
    )
    actual = (
        counts_df.join(manifest_df, ["path", "document"])
        .select("doc_id", "n_tokens")
        .collect()
    )
    encoding = token_counts._load_encoding(
        read_file(spark, get_tokenizer_path(BPE_RANKS_FILE)), TokenFormat()
    )
    expected = [
        (doc_id, len(encoding.encode_ordinary(text or ""))) for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_produces_no_files_or_counts(spark, tmp_path):
    manifest_df = write_token_files(
        table(spark, []), str(tmp_path), get_tokenizer_path(BPE_RANKS_FILE)
    )
    assert (
        count_document_tokens(
            manifest_df.selectExpr("path", "end_byte AS length")
        ).collect()
        == []
    )
    assert list(tmp_path.iterdir()) == []
