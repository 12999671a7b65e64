"""Parse blog metadata from a YAML front matter block."""

from collections.abc import Iterable
from itertools import batched

try:
    import yaml
except ImportError:
    yaml = None

FIELDS_TYPE = (
    "struct<title:string,date:string,description:string,author:string,categories:array<string>,"
    "listing:struct<folder:string,sort:string,tags:array<string>>>"
)


def fields(block: str | None) -> dict | None:
    """Return the block's fields with scalars as strings, or ``None`` if it is not a YAML mapping.

    There is no limit on the block's length or nesting depth.
    """
    if yaml is None:
        raise ImportError("reading blog sources needs PyYAML: install statcube[blog]")
    if block is None:
        return None
    loader = yaml.CBaseLoader if yaml.__with_libyaml__ else yaml.BaseLoader
    try:
        document = _build_document(yaml.parse(block, loader))
    except (yaml.YAMLError, ValueError, KeyError):
        return None
    if not isinstance(document, dict):
        return None
    return {
        **{
            name: _parse_text(document.get(name))
            for name in ("title", "date", "description", "author")
        },
        "categories": _parse_tags(document.get("categories")),
        "listing": _parse_listing(document.get("listing")),
    }


def _build_document(events: Iterable) -> object:
    """Build a single document from parser events iteratively, since a YAML loader would recurse."""
    anchors, stack = {}, [(None, [])]
    for event in events:
        if isinstance(event, yaml.CollectionStartEvent):
            stack.append((event.anchor, []))
        elif isinstance(event, yaml.AliasEvent):
            stack[-1][1].append(anchors[event.anchor])
        elif isinstance(event, yaml.ScalarEvent):
            anchors[event.anchor] = event.value
            stack[-1][1].append(event.value)
        elif isinstance(event, yaml.CollectionEndEvent):
            anchor, items = stack.pop()
            if isinstance(event, yaml.MappingEndEvent):
                items = {
                    key: value
                    for key, value in batched(items, 2)
                    if isinstance(key, str)
                }
            anchors[anchor] = items
            stack[-1][1].append(items)
    documents = stack[0][1]
    return documents[0] if len(documents) == 1 else None


def _parse_text(value: object) -> str | None:
    """Return a non-empty string or ``None``. Lone surrogates from YAML escapes become ``?``."""
    return (
        value.encode(errors="replace").decode()
        if isinstance(value, str) and value
        else None
    )


def _parse_tags(value: object) -> list[str]:
    tags = map(_parse_text, value if isinstance(value, list) else [value])
    return list(dict.fromkeys(tag for tag in tags if tag))


def _parse_listing(value: object) -> dict | None:
    if not isinstance(value, dict) or not _parse_text(value.get("contents")):
        return None
    include = value.get("include")
    return {
        "folder": _parse_text(value["contents"]),
        "sort": _parse_text(value.get("sort")),
        "tags": (
            _parse_tags(include.get("categories")) if isinstance(include, dict) else []
        ),
    }
