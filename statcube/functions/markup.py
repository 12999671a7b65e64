"""Extract links and sections from an HTML page. Whitespace is normalised later, in Spark."""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from operator import attrgetter

_NON_TEXT_TAGS = ("script", "style")
_START_KEY = attrgetter("start")
# Truncate long numeric character references: int() rejects thousands of digits, and eight digits
# already exceed the Unicode range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class _Element:
    """An HTML element and the token range it spans, beginning at its start tag."""

    tag: str
    attributes: dict[str, str | None]
    start: int
    end: int = 0


class _TokenizedPage(HTMLParser):
    """A page as a flat token list: text nodes verbatim, each tag or comment as ``boundary``."""

    def __init__(self, html: str, boundary: str) -> None:
        super().__init__()
        self.tokens: list[str] = []
        self._by_tag: dict[str, list[_Element]] = defaultdict(list)
        self._boundary = boundary
        self._open: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self.feed(_LONG_CHAR_REF_RE.sub(r"&#\1", html))
        self.close()
        for element in self._open:
            element.end = len(self.tokens)

    def parse_html_declaration(self, start: int) -> int:
        """Treat ``<![`` as a comment that always ends at the next ``>``, as browsers do."""
        if self.rawdata.startswith("<![", start):
            return self.parse_bogus_comment(start)
        return super().parse_html_declaration(start)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.handle_endtag("a")
        element = _Element(tag, dict(reversed(attrs)), len(self.tokens))
        self.tokens.append(self._boundary)
        self._by_tag[tag].append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining_open = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining_open >= 0:
            element = self._open.pop()
            element.end = len(self.tokens)
            self._open_tags[element.tag] -= 1
        self.tokens.append(self._boundary)

    def handle_comment(self, data: str) -> None:
        self.tokens.append(self._boundary)

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1].tag in _NON_TEXT_TAGS):
            self.tokens.append(data)

    def find(self, tag: str, within: _Element | None = None) -> list[_Element]:
        elements = self._by_tag[tag]
        if within is None:
            return elements
        start, stop = (
            bisect_left(elements, pos, key=_START_KEY)
            for pos in (within.start + 1, within.end)
        )
        return elements[start:stop]

    def text(self, element: _Element, without: list[_Element] | None = None) -> str:
        parts, position = [], element.start
        for excluded in sorted(without or [], key=_START_KEY):
            parts += self.tokens[position : excluded.start]
            position = max(position, excluded.end)
        return "".join(parts + self.tokens[position : element.end])

    def first_text(self, elements: list[_Element]) -> str:
        return self.text(elements[0]) if elements else ""


LINKS_TYPE = "array<struct<href:string,text:string>>"


def links(html: str | None) -> list[dict]:
    """Return the page's links in document order, with their text nodes joined by spaces."""
    page = _TokenizedPage(html or "", boundary=" ")
    return [
        {"href": a.attributes.get("href"), "text": page.text(a)} for a in page.find("a")
    ]


OUTLINE_TYPE = (
    "struct<title:string,intro:string,"
    "sections:array<struct<anchor:string,heading:string,text:string>>,lead_text:string>"
)


def outline(html: str | None) -> dict | None:
    """Return the title, intro and level-2 sections of ``<main>``, or ``None`` if it is missing.

    ``intro`` is the text outside headers and those sections. ``lead_text`` is the first section's
    text without its heading.
    """
    page = _TokenizedPage(html or "", boundary="")
    main = next(iter(page.find("main")), None)
    if main is None:
        return None
    sections: list[_Element] = []
    for section in page.find("section", main):
        classes = (section.attributes.get("class") or "").split()
        is_outermost = not sections or section.start >= sections[-1].end
        if "level2" in classes and section.attributes.get("id") and is_outermost:
            sections.append(section)
    headings = [page.find("h2", section)[:1] for section in sections]
    return {
        "title": page.first_text(page.find("h1", main)),
        "intro": page.text(main, without=page.find("header", main) + sections),
        "sections": [
            {
                "anchor": s.attributes["id"],
                "heading": page.first_text(h),
                "text": page.text(s),
            }
            for s, h in zip(sections, headings, strict=True)
        ],
        "lead_text": page.text(sections[0], without=headings[0]) if sections else "",
    }
