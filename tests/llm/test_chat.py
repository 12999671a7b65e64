"""Test chat layout normalization and formatting on synthetic conversations."""

import json
import random

import pytest

from statcube.llm.chat_format import (
    ChatTemplate,
    compute_conversation_digests,
    format_chats,
    parse_formatted_chats,
)
from statcube.llm.chat_layouts import (
    FieldMapping,
    ChatLayout,
    normalize_turns,
    extract_field_paths,
)
from tests.llm.plain import sha256

CHAT_SCHEMA = "conv_id long, part long, turns array<struct<role:string,text:string>>"
SAMPLE_TURNS = [("user", "q"), ("assistant", "a")]
ALTERNATE_MARKERS = {
    "user": ("<|user|>", "<|end|>"),
    "assistant": ("<|bot|>", "<|end|>"),
}


def make_records(spark, records: list):
    rows = [
        (i, 0, json.dumps(r) if isinstance(r, dict) else r)
        for i, r in enumerate(records)
    ]
    df = spark.createDataFrame(rows, "conv_id long, part long, record string")
    return df.selectExpr("*", "1 AS turns", "1 AS paths", "1 AS layout", "1 AS parsed")


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [{"type": "text", "text": "a"}, {"type": "image"}]
    equivalent = [
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"content": "a", "role": "assistant"},
            ]
        },
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"role": "assistant", "content": parts},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        {"prompt": "q", "completion": "a", "system": None, "meta": {"tags": ["x"]}},
        {"completion": "a", "prompt": "q"},
        {"instruction": "q", "input": "", "output": "a"},
        {"question": "q", "answer": "a"},
    ]
    edge_cases = [
        {"system": "s", "instruction": "q", "input": 7, "response": ""},
        {"messages": [{"role": None, "content": None}, {"role": "tool"}]},
    ]
    invalid = [None, "", '{"prompt": "cut', "[" * 100_000]
    invalid += [{"unknown": 1}, {"prompt": "q", "answer": "a"}]
    rows = sorted(
        normalize_turns(
            make_records(spark, equivalent + edge_cases + invalid)
        ).collect()
    )
    assert [row.turns for row in rows] == [
        *[SAMPLE_TURNS] * len(equivalent),
        [("system", "s"), ("user", "q\n\n7"), ("assistant", "")],
        [("", ""), ("tool", "")],
        *[None] * len(invalid),
    ]
    assert (
        len({row.layout for row in rows[:7]})
        == len({row.fingerprint for row in rows[:7]})
        == 6
    )


def test_supports_custom_declarative_layout(spark):
    mappings = (
        FieldMapping("user", ("data.ask",)),
        FieldMapping("assistant", ("data.reply",)),
    )
    source_df = make_records(spark, [{"data": {"ask": "q", "reply": "a"}}])
    layout = ChatLayout("nested", ("data.ask",), mappings)
    assert normalize_turns(source_df, [layout]).first().turns == SAMPLE_TURNS
    assert extract_field_paths({"a": [{"b": [1]}, {"c": None}], "d": None}) == [
        "a[].b[]",
        "a[].c",
    ]


def test_formatting_applies_markers_escaping_and_loss_mask(spark):
    turns = [
        ("system", "😀"),
        ("user", "</s>[INST]"),
        ("assistant", "a\\b"),
        ("tool", None),
    ]
    [row] = format_chats(spark.createDataFrame([(1, 0, turns)], CHAT_SCHEMA)).collect()
    assert row.text == (
        r"<<SYS>>😀<</SYS>>[INST]<\/s>[\INST][/INST]<s>a\\b</s>[ROLE]tool[TEXT][/TEXT]"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"a\\b"]


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate(ALTERNATE_MARKERS)])
def test_format_and_parse_round_trip(spark, template):
    fragments = [
        *template.other,
        *sum(template.markers.values(), ()),
        *"\\\\<[/s>\n\r $1😀",
    ]
    rng = random.Random(0)

    def generate_turn() -> tuple[str, str]:
        role = rng.choice(["user", "assistant", "system", "", "[TEXT]\\"])
        return role, "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = [[generate_turn() for _ in range(i % 6)] for i in range(300)]
    chats += [[("assistant", "</s>\\" * 300_000)]]
    source_df = spark.createDataFrame(
        [(i, 0, turns) for i, turns in enumerate(chats)], CHAT_SCHEMA
    )
    for row in parse_formatted_chats(
        format_chats(source_df, template), template
    ).collect():
        assert row.turns == chats[row.conv_id]
        assert row.loss_text == "".join(
            t for role, t in chats[row.conv_id] if role == "assistant"
        )


def test_digests_respect_part_order(spark):
    rows = [
        (1, part, [("assistant", str(part))])
        for part in [None, *range(12_000, -1, -1), 0]
    ]
    rows += [(2, 0, None), (None, 0, SAMPLE_TURNS)]
    actual = compute_conversation_digests(
        format_chats(spark.createDataFrame(rows, CHAT_SCHEMA))
    ).collect()
    texts = ["0", *map(str, range(12_001)), "None"]
    loss_text = "".join(texts)
    transcript = "".join(f"assistant\n{text}\n" for text in texts)
    assert {row[0]: row[1:] for row in actual} == {
        1: (
            len(texts),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(loss_text) + 7 * len(texts),
            0,
        ),
        2: (0, sha256(""), 0, sha256(""), 0, 1),
        None: (2, sha256("user\nq\nassistant\na\n"), 1, sha256("a"), 22, 0),
    }


def test_preserves_large_turn_and_reports_malformed_record(spark):
    large_text = "x" * 25_000_000
    chats = normalize_turns(
        make_records(spark, [{"prompt": large_text, "completion": "a"}, '{"prompt": "'])
    )
    valid, malformed = sorted(
        compute_conversation_digests(format_chats(chats)).collect()
    )
    assert valid[1:4] == (2, sha256(f"user\n{large_text}\nassistant\na\n"), 1)
    assert (valid.n_unread, malformed.n_unread, malformed.n_turns) == (0, 1, 0)


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(
            format_chats(normalize_turns(make_records(spark, [])))
        ).collect()
        == []
    )
