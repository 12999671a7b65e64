"""Test token alignment against a byte-offset reference built from full-text encodings."""

import random
from collections import Counter, defaultdict
from functools import cache, partial
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from statcube.llm import alignment
from statcube.llm.corpus import read_corpus_table, staged
from statcube.llm.encoders import Encoder
from statcube.llm.queries import tokenizer_alignment, get_tokenizer_path
from tests.llm import plain

FILE_A = "byte_bpe_50k.json"
FILE_B = "piece_bpe_32k.model"
# Synthetic fragments covering whitespace variants, special tokens and unknown characters.
FRAGMENTS = [*"  \n\t\r\x00\x1c\x85  　aZ9.'é中の😀", "'s", " the", "<s>", "<0x41>"]
FRAGMENTS += ["<|endoftext|>", " 1234", "ung", " ", "\U0010fffd"]


def encoder_factories() -> tuple:
    a, b = (Path(get_tokenizer_path(name)).read_bytes() for name in (FILE_A, FILE_B))
    return partial(Encoder.byte_level, a), partial(Encoder.sentence_piece, b)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a = Tokenizer.from_file(get_tokenizer_path(FILE_A))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=get_tokenizer_path(FILE_B))


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text or "▁" in text:
        return []
    a, b = libraries()
    encoded = a.encode(f" {text}", add_special_tokens=False)
    b_ids = b.encode(text)
    pieces = [
        "x" if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ") for i in b_ids
    ]
    a_ends = list(accumulate(map(len, encoded.tokens)))
    b_ends = list(accumulate(len(piece.encode()) for piece in pieces))
    assert a_ends[-1] == b_ends[-1] == len(text.encode()) + 1
    boundaries = set(a_ends) & set(b_ends)

    def group_tokens(ids: list[int], ends: list[int]) -> list[list[int]]:
        groups = [[]]
        for token, end in zip(ids, ends):
            groups[-1].append(token)
            groups += [[]] if end in boundaries else []
        return groups[:-1]

    return list(
        zip(group_tokens(encoded.ids, a_ends), group_tokens(b_ids, b_ends), strict=True)
    )


def reference_summary(rows: list[tuple]) -> list[tuple]:
    doc_groups = [reference_groups(text) for _, text in rows]
    doc_links = []
    for groups in doc_groups:
        doc_links.append(Counter())
        for a_ids, b_ids in groups:
            for (a, m), (b, n) in product(
                Counter(a_ids).items(), Counter(b_ids).items()
            ):
                doc_links[-1][a, b] += m * n
    counts = Counter(pair for links in doc_links for pair in links)
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    summary = []
    for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        summary.append(
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                links.total(),
                sum(
                    n
                    for pair, n in links.items()
                    if counts[pair] == max_counts[pair[0]]
                ),
                sum(n * counts[pair] for pair, n in links.items()),
                serialized and plain.sha256(serialized),
            )
        )
    return summary


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    fragments = FRAGMENTS * 8 + ["▁"]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def test_coalesces_overlapping_but_not_adjacent_intervals():
    starts, ends = np.array([[12, 0, 1, 5, 10, 9], [13, 10, 2, 6, 12, 10]])
    assert alignment.coalesce_intervals(starts, ends).tolist() == [2, 0, 0, 0, 1, 0]


def test_per_word_encoding_matches_full_text_encoding():
    texts = [text for text in generate_random_texts(6000) if text]
    a, b = (
        factory().encode(pa.array(texts)).to_pylist() for factory in encoder_factories()
    )
    assert a == [
        libraries()[0].encode(f" {t}", add_special_tokens=False).ids for t in texts
    ]
    assert b == [None if "▁" in text else libraries()[1].encode(text) for text in texts]


def test_texts_are_not_split_when_a_token_spans_words():
    # Stub tokenizer with a single token that spans two words.
    ids = {" a b": [2], " a": [0], " b": [1], " b a": [1, 0]}
    encoder = Encoder(
        lambda strings: [ids[s] for s in strings], pa.array([b" a", b" b", b" a b"])
    )
    assert encoder.encode(pa.array(["a b", "b a"])).to_pylist() == [[2], [1, 0]]
    assert not any(factory().spans_words for factory in encoder_factories())


def test_exploded_groups_match_reference(spark):
    texts = generate_random_texts(300)
    aligned = alignment.align_tokens(
        plain.table(spark, [*enumerate(texts)]), *encoder_factories()
    )
    expected = [
        (i, n, *g)
        for i, t in enumerate(texts)
        for n, g in enumerate(reference_groups(t))
    ]
    assert sorted(alignment.explode_aligned_groups(aligned).collect()) == expected


def test_edge_case_rows(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "a▁b",
        "tie one",
        "tie one",
        plain.generate_text(1, 60_000),
        *generate_random_texts(100),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "tie one")]
    plain.table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = tokenizer_alignment(spark, str(tmp_path)).collect()
    assert Counter(actual) == Counter(reference_summary(rows))
    assert (3, 0, 0, 0, 0, 0, 0, "") in actual


def test_counts_billions_of_links_without_materializing_them(spark, tmp_path):
    units = ("".join(unit) for unit in product("abehilnost", repeat=2))
    unit = max(
        units, key=lambda unit: max(len(a) for a, _ in reference_groups(unit * 100))
    )
    rows = [(1, unit * 200_000)]
    plain.table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    (actual,) = tokenizer_alignment(spark, str(tmp_path)).collect()
    assert [actual] == reference_summary(rows) and actual.n_links > 10**9


@pytest.mark.parametrize("head_rows", [0, 40])
def test_joins_pairs_beyond_broadcast_limit(spark, hot_keys, head_rows):
    rows = [*enumerate(generate_random_texts(200))]
    aligned = staged(
        alignment.align_tokens(plain.table(spark, rows), *encoder_factories()), "tokens"
    )
    counts = staged(alignment.count_links(aligned), "pairs")
    actual = alignment.compute_link_agreement(
        aligned, counts, head_rows=head_rows
    ).collect()
    assert sorted(actual) == [(row[0], *row[4:7]) for row in reference_summary(rows)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    plain.table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert tokenizer_alignment(spark, str(tmp_path)).collect() == []


def test_sample_data_matches_reference(spark, sample):
    rows = read_corpus_table(spark, sample).select("doc_id", "text").collect()
    assert sorted(tokenizer_alignment(spark, sample).collect()) == sorted(
        reference_summary(rows)
    )
