r"""Render normalized turns as training text with a loss mask, and parse that text back.

Each turn is delimited by an opening and a closing marker. Content is escaped by doubling
backslashes and inserting one after the first character of any marker, so ``</s>`` becomes
``<\/s>``. This prevents content from being parsed as a turn. Unescaping drops the added backslashes.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from statcube.functions.sql import (
    let,
    literal,
    named_columns,
    evaluate_once,
    struct_expr,
)
from statcube.llm.arrays import prefix_scan

_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_unread": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing markers for each role, and the role that the loss is computed on.

    For unlisted roles, the first two markers in ``other`` enclose the role name and the third ends
    the text. A marker must have at least two characters, no backslash, and no suffix that is also
    its prefix.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    learnt_role: str = "assistant"

    def escape(self, text_sql: str) -> str:
        """Return a SQL expression that escapes all markers and backslashes in ``text_sql``."""
        all_markers = chain(self.other, *self.markers.values())
        first_char_pattern = "|".join(
            f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in all_markers
        )
        return f"regexp_replace({text_sql}, {literal(rf'\\|{first_char_pattern}')}, {literal(r'$0\\')})"

    def unescape(self, text_sql: str) -> str:
        """Return a SQL expression that reverses :meth:`escape`."""
        return f"regexp_replace({text_sql}, {literal(r'(?s)\\(.)')}, '$1')"


def format_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each (conv_id, part, turns) row as conv_id, part, text and loss_spans (start, end).

    Spans are end-exclusive code point offsets into ``text`` and cover the content of each
    ``learnt_role`` turn, excluding its markers. Null turns produce a null text, and a null role or
    text is treated as empty. Rows are formatted independently, so no shuffle is needed regardless
    of conversation length. Texts are never truncated, null ids and duplicate rows are preserved,
    other columns are ignored and empty input returns no rows.
    """
    role = "coalesce(turn.role, '')"
    before_role, before_text, after_text = map(literal, template.other)
    fallback_opening = f"concat({before_role}, {template.escape(role)}, {before_text})"

    def marker_sql(side: int, default: str) -> str:
        cases = (
            f"WHEN {literal(r)} THEN {literal(m[side])}"
            for r, m in template.markers.items()
        )
        return f"CASE {role} {' '.join(cases)} ELSE {default} END"

    segment = struct_expr(
        opening=marker_sql(0, fallback_opening),
        body=template.escape("coalesce(turn.text, '')"),
        closing=marker_sql(1, after_text),
        learnt=f"{role} = {literal(template.learnt_role)}",
    )
    turn_text = "concat(p.opening, p.body, p.closing)"
    end_offsets = prefix_scan(
        "try_add", f"transform(pieces, p -> bigint(length({turn_text})))"
    )
    body_end = "ends[i] - length(p.closing)"
    span = struct_expr(start=f"{body_end} - length(p.body)", end=body_end)
    spans = f"array_compact(transform(pieces, (p, i) -> IF(p.learnt, {span}, NULL)))"
    segments = evaluate_once(pieces=f"transform(turns, turn -> {segment})")
    text = f"array_join(transform(pieces, p -> {turn_text}), '')"
    rendered = evaluate_once(text=text, loss_spans=let("ends", end_offsets, spans))
    return chats.select("conv_id", "part", segments).select("conv_id", "part", rendered)


def parse_formatted_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted row into conv_id, part, turns, unescaped loss_text and formatted_chars."""
    patterns = {
        literal(role): f"{re.escape(opening)}(.*?){re.escape(closing)}"
        for role, (opening, closing) in template.markers.items()
    }
    fallback_pattern = "(.*?)".join(map(re.escape, template.other))

    def extract_group(pattern: str, group_index: int) -> str:
        return template.unescape(
            f"regexp_extract(turn, {literal(f'(?s)^{pattern}')}, {group_index})"
        )

    cases = (
        f"WHEN startswith(turn, {literal(opening)})"
        f" THEN {struct_expr(role=role, text=extract_group(pattern, 1))}"
        for (role, pattern), (opening, _) in zip(
            patterns.items(), template.markers.values()
        )
    )
    turn = f"CASE {' '.join(cases)} ELSE {struct_expr(role=extract_group(fallback_pattern, 1), text=extract_group(fallback_pattern, 2))} END"
    turn_pattern = literal("(?s)" + "|".join([*patterns.values(), fallback_pattern]))
    span_text = template.unescape("substring(text, s.start + 1, s.end - s.start)")
    return formatted_df.select(
        "conv_id",
        "part",
        *named_columns(
            turns=f"transform(regexp_extract_all(text, {turn_pattern}, 0), turn -> {turn})",
            loss_text=f"array_join(transform(loss_spans, s -> {span_text}), '')",
            formatted_chars="bigint(length(text))",
        ),
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums from formatted text to audit it against its source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and
    ``loss_sha256`` hashes all text under the loss mask. Rows are ordered by ``part``, nulls last,
    with ties broken by ``turns``. Rows with a null id form one conversation. SHA-256 is sequential,
    so each conversation streams through a single task, which holds only one batch of parts in
    memory at a time. ``n_unread`` counts parts with a null text, whose records could not be parsed.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        rows = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        for row_batch in batched(rows, 10_000):
            yield pa.RecordBatch.from_struct_array(
                pa.array(row_batch, pa.struct(_DIGEST_SCHEMA))
            )

    parts = parse_formatted_chats(formatted_df, template).repartition("conv_id")
    sorted_parts = parts.sortWithinPartitions(
        "conv_id", parts["part"].asc_nulls_last(), "turns"
    )
    return sorted_parts.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_unread = 0
    for part in parts:
        if part["turns"] is None:
            n_unread += 1
            continue
        turns_hash.update(
            "".join(f"{t['role']}\n{t['text']}\n" for t in part["turns"]).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    stats = (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_unread,
    )
    return conv_id, *stats
