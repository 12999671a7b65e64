"""Test n-best segmentation against exhaustive enumeration, and encode/decode round trips."""

import random
from collections import defaultdict

import pytest
import sentencepiece

from statcube.llm.pieces import DEPARTURE_COST, SCORE_SCALE, Vocabulary
from statcube.llm.queries import load_piece_vocabulary, get_tokenizer_path
from statcube.llm.segmentation import decode, encode, expand_segmentations
from tests.llm.plain import generate_text, table

PIECES = {
    " ": -2,
    "a": -2,
    "b": -3,
    "ab": -4,
    "ba": -5,
    "aa": -4,
    " a": -3.5,
    " ab": -6,
    "  ": -3,
}


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        get_tokenizer_path("piece_bpe_32k.model")
    )


def enumerate_segmentations(text: str, pieces: dict = PIECES) -> list[tuple[str, ...]]:
    if not text:
        return [()]
    split_points = [end for end in range(1, len(text) + 1) if text[:end] in pieces]
    return [
        (text[:end], *rest)
        for end in split_points
        for rest in enumerate_segmentations(text[end:], pieces)
    ]


@pytest.mark.parametrize("n_best", [1, 2, 6])
def test_n_best_paths_match_exhaustive_search(spark, n_best):
    surfaces = [piece.encode() for piece in PIECES] + [
        bytes([byte]) for byte in range(256)
    ]
    scores = dict(enumerate(PIECES.values()))
    vocabulary = Vocabulary.of(surfaces, scores, range(len(PIECES), len(surfaces)))
    texts = [
        "".join(random.Random(i).choices("aab ", k=1 + i % 16)) for i in range(200)
    ]
    actual = defaultdict(list)
    encoded_df = encode(table(spark, list(enumerate(texts))), vocabulary, n_best)
    for row in sorted(expand_segmentations(encoded_df).collect()):
        actual[row.doc_id].append(
            (row.score, tuple(surfaces[i].decode() for i in row.ids))
        )
    for doc_id, text in enumerate(texts):
        paths = sorted(
            ((sum(map(PIECES.get, p)), p) for p in enumerate_segmentations(f" {text}")),
            reverse=True,
        )
        assert [score for score, _ in actual[doc_id]] == [
            score for score, _ in paths[:n_best]
        ]
        assert len(set(actual[doc_id]) & set(paths)) == len(actual[doc_id])


def test_best_path_matches_sentencepiece_encoding(spark, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(i).replace("▁", " ") for i in range(259, len(library))
    ]
    texts = [*pieces, *("".join(rng.choices(pieces, k=6)) for _ in range(5_000))]
    for alphabet in ("ab ", "=-* ", " \t\r\n;", "etaoinsr", "оеаинт ", "0.1,梦🦜"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(200)
        ]
    texts += [char * n for char in "a =." for n in range(70)] + [
        generate_text(3, 20_000)
    ]
    texts += [generate_text(4, 20_000).replace(" ", ""), "梦想的𠜎" * 50_000]
    encoded_df = encode(
        table(spark, list(enumerate(texts))), load_piece_vocabulary(spark), n_best=1
    )
    assert dict(encoded_df.select("doc_id", "ids").collect()) == dict(
        enumerate(library.encode(texts))
    )


def test_alternative_paths_minimise_deviation_from_bpe_merge_order(spark, library):
    vocabulary = load_piece_vocabulary(spark)
    piece_to_id = {
        library.id_to_piece(i).replace("▁", " "): i for i in range(259, len(library))
    }

    def score_path(path: tuple[str, ...]) -> float:
        prefixes = ["".join(path[: n + 1])[1:] for n in range(len(path))]
        canonical_ids = [
            (library.encode(prefix) or [piece_to_id[" "]])[-1] for prefix in prefixes
        ]
        n_deviations = sum(
            piece_to_id[piece] != canonical_id
            for piece, canonical_id in zip(path, canonical_ids)
        )
        scaled_score = (
            sum(vocabulary.scores[piece_to_id[piece]] for piece in path)
            - n_deviations * DEPARTURE_COST
        )
        return scaled_score / SCORE_SCALE

    texts = ["unlocked", "to be or", "Straße", "a   b", "привет"]
    paths = expand_segmentations(
        encode(table(spark, list(enumerate(texts))), vocabulary, 12)
    ).collect()
    for doc_id, text in enumerate(texts):
        expected_scores = sorted(
            map(score_path, enumerate_segmentations(f" {text}", piece_to_id)),
            reverse=True,
        )[:12]
        assert [
            row.score for row in sorted(paths) if row.doc_id == doc_id
        ] == expected_scores


def test_encoding_is_independent_of_batching(spark):
    unspaced_texts = [generate_text(i, 50_000).replace(" ", "") for i in range(4)]
    rows = list(
        enumerate(
            text
            for long_text in unspaced_texts
            for text in (long_text, "", f"a {long_text[:9]} b")
        )
    )
    vocabulary = load_piece_vocabulary(spark)
    single_partition_df, multi_partition_df = (
        encode(table(spark, rows, partitions=n), vocabulary) for n in (1, 12)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())


def test_every_path_decodes_to_original_text(spark, library):
    texts = [
        "Hello  world\n",
        " lead",
        "trail  ",
        " ",
        "\t\r\0",
        "<s></s>",
        "▁ 🦜 梦 𠜎 ﬁ é",
    ]
    texts += [None, "", generate_text(1, 400_000), "a" * 20_000]
    rows = [*enumerate(texts), (0, texts[0])]
    vocabulary = load_piece_vocabulary(spark)
    encoded_df = encode(table(spark, rows), vocabulary).cache()
    assert [row.round_trip for row in encoded_df.select("round_trip").collect()] == [
        True
    ] * len(rows)
    decoded = decode(expand_segmentations(encoded_df), vocabulary).collect()
    assert len(decoded) > 2 * len(rows)
    assert all(row.text == (texts[row.doc_id] or "") for row in decoded)
    assert all(
        library.decode(row.ids) == texts[row.doc_id]
        for row in encoded_df.collect()
        if row.ids
    )


def test_decode_matches_sentencepiece_and_tolerates_invalid_ids(spark, library):
    ids = library.encode("Olá,  🦜 mundo", add_bos=True, add_eos=True)
    rows = [
        (1, ids),
        (2, None),
        (3, [None, -1, 10**6]),
        (None, [library.piece_to_id("<0xFF>")]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<long>")
    decoded = decode(encoded_df, load_piece_vocabulary(spark)).collect()
    assert dict(decoded) == {1: "Olá,  🦜 mundo", 2: "", 3: "", None: "�"}


def test_encode_handles_empty_input_and_null_text(spark):
    vocabulary = load_piece_vocabulary(spark)
    assert encode(table(spark, []), vocabulary).collect() == []
    assert encode(table(spark, [(None, None)]), vocabulary).first() == (
        None,
        [],
        0,
        0,
        [],
        True,
    )
