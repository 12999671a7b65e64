"""Normalize chat records with different JSON layouts to one schema: a list of (role, text) turns.

A record's fingerprint is a hash of its populated field paths, such as ``messages[].role``. Paths
that no layout references are excluded, so ids and metadata do not affect it. The fingerprint
selects a :class:`ChatLayout`, which maps fields to turns. Each record is parsed once, in Python,
because Spark's built-in parsers reject strings longer than 20 million characters.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import xxhash
from pyspark.sql import DataFrame

from statcube.functions.arrow import map_values

Turn = tuple[str, str]

_CONVERTED_SCHEMA = (
    "fingerprint long, layout string, turns array<struct<role:string,text:string>>"
)


@dataclass(frozen=True)
class FieldMapping:
    """Maps the values at ``paths``, joined by a blank line, to a single turn of ``role``."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: object) -> list[Turn]:
        """Extract the turn from a record, or return an empty list if all paths are missing."""
        values = [
            value
            for path in self.paths
            if (value := _get_at_path(record, path)) is not None
        ]
        return (
            [(self.role, "\n\n".join(filter(None, map(_to_text, values))))]
            if values
            else []
        )


@dataclass(frozen=True)
class MessageListMapping:
    """Maps each element of the list at path ``at`` to a turn; ``roles`` holds role aliases.

    ``text`` may traverse a nested list, as in ``content[].text``, whose texts are concatenated.
    """

    at: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths that this mapping reads."""
        return f"{self.at}[].{self.role}", f"{self.at}[].{self.text}"

    def turns(self, record: object) -> list[Turn]:
        """Extract one turn per message from a record."""
        return [self._turn(message) for message in _get_at_path(record, self.at) or []]

    def _turn(self, message: object) -> Turn:
        outer_path, is_nested, inner_path = self.text.partition("[].")
        role, content = _to_text(_get_at_path(message, self.role)), _get_at_path(
            message, outer_path
        )
        if is_nested and isinstance(content, list):
            content = "".join(
                _to_text(_get_at_path(item, inner_path)) for item in content
            )
        return self.roles.get(role, role), _to_text(content)


@dataclass(frozen=True)
class ChatLayout:
    """A record layout: the ``required`` paths, any optional ones, and the mappings that extract turns."""

    name: str
    required: tuple[str, ...]
    parts: tuple[FieldMapping | MessageListMapping, ...]
    tolerated: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        """All field paths allowed in a record with this layout."""
        return {
            *self.tolerated,
            *(path for mapping in self.parts for path in mapping.paths),
        }

    def path_sets(self) -> Iterator[tuple[str, ...]]:
        """Yield every combination of paths that matches this layout."""
        optional = sorted(self.paths - set(self.required))
        for size in range(len(optional) + 1):
            for subset in combinations(optional, size):
                yield *self.required, *subset

    def turns(self, record: object) -> list[Turn]:
        """Extract all turns from a record."""
        return [turn for mapping in self.parts for turn in mapping.turns(record)]


_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}
_SYSTEM_FIELD = FieldMapping("system", ("system",))
LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_FIELD, MessageListMapping("messages", "role", "content")),
    ),
    ChatLayout(
        "message_parts",
        ("messages[].role", "messages[].content[].text"),
        (_SYSTEM_FIELD, MessageListMapping("messages", "role", "content[].text")),
        tolerated=("messages[].content",),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_FIELD,
            MessageListMapping("conversations", "from", "value", _ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_FIELD,
            FieldMapping("user", ("prompt",)),
            FieldMapping("assistant", ("completion", "response")),
        ),
    ),
    ChatLayout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_FIELD,
            FieldMapping("user", ("instruction", "input", "context")),
            FieldMapping("assistant", ("output", "response")),
        ),
    ),
    ChatLayout(
        "question",
        ("question",),
        (
            _SYSTEM_FIELD,
            FieldMapping("user", ("context", "question")),
            FieldMapping("assistant", ("answer", "response")),
        ),
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each (conv_id, part, JSON record) row into conv_id, part, fingerprint, layout and turns.

    A long conversation may span several records, ordered by ``part``. A null role or text in a
    message becomes an empty string, and texts are never truncated. Null, malformed or unmatched
    records get a null layout and null turns; group those rows by fingerprint to find unsupported
    layouts. If several layouts match, the first takes precedence. Null ids and duplicate rows are
    preserved, other columns are ignored and empty input returns no rows.
    """
    known_paths = set().union(*(layout.paths for layout in layouts))
    layout_by_fingerprint = {
        _fingerprint_paths(paths): x
        for x in reversed(layouts)
        for paths in x.path_sets()
    }

    def convert_record(
        record_json: str | None,
    ) -> tuple[int, str | None, list[Turn] | None]:
        record = _try_parse_json(record_json)
        fingerprint = _fingerprint_paths(
            known_paths.intersection(extract_field_paths(record))
        )
        layout = layout_by_fingerprint.get(fingerprint)
        return fingerprint, layout and layout.name, layout and layout.turns(record)

    converted = map_values(convert_record, "record", _CONVERTED_SCHEMA).alias(
        "converted"
    )
    return records.select("conv_id", "part", converted).select(
        "conv_id", "part", "converted.*"
    )


def extract_field_paths(record: object) -> list[str]:
    """Return the sorted, distinct leaf paths of parsed JSON, skipping nulls outside lists."""
    stack, paths = [("", record)], set()
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [
                (f"{path}.{name}" if path else name, item)
                for name, item in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]
        elif value is not None or "[]" in path:
            paths.add(path)
    return sorted(paths)


def _try_parse_json(text: str | None) -> object:
    try:
        return json.loads(text)
    except (TypeError, ValueError, RecursionError):
        return None


def _fingerprint_paths(paths: Iterable[str]) -> int:
    return int.from_bytes(
        xxhash.xxh64_digest("\n".join(sorted(paths)).encode()), signed=True
    )


def _get_at_path(value: object, path: str) -> object:
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _to_text(value: object) -> str:
    """Convert null to an empty string and non-strings to JSON; lone surrogates become ``?``."""
    if value is not None and not isinstance(value, str):
        value = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return (value or "").encode(errors="replace").decode()
