"""Text functions for labels, posts and search hits."""

from statcube.functions.sql import literal

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Search snippet settings: the highlight tags, the characters at which a snippet may be cut, the
# longest prefix kept in full, and the minimum length of a truncated snippet, tags included.
MARK_OPEN = "<mark class='search-match'>"
MARK_CLOSE = "</mark>"
SNIPPET_DELIMITERS = " ,:"
SNIPPET_LEAD = 50
SNIPPET_LENGTH = 234


def normalize_label(text: str) -> str:
    """Collapse runs of Unicode whitespace to one space and trim."""
    return f"trim(regexp_replace({text}, {literal(WHITESPACE_PATTERN + '+')}, ' '))"


def fold_case(text: str) -> str:
    """Lowercase each character independently, preserving character offsets.

    There are two special cases: ``İ`` would become two characters, and sigma has two lowercase forms.
    """
    return f"replace(lower(replace({text}, 'İ', 'i')), 'ς', 'σ')"


def word_count(text: str) -> str:
    """Count whitespace-separated words."""
    return f"regexp_count({text}, {literal(f'[^{WHITESPACE_PATTERN}]++')})"


def sheet_name(text: str) -> str:
    """Sanitize ``text`` into a worksheet name of at most 31 letters, digits and underscores."""
    return rf"regexp_replace(left({text}, 31), r'[^\p{{L}}\p{{N}}]', '_')"


def enclosing_folders(path: str) -> str:
    """Return the ancestor directories of a relative path: ``''``, ``'a/'``, ``'a/b/'``."""
    prefix = f"IF(depth = 0, '', concat(substring_index({path}, '/', depth), '/'))"
    return f"transform(sequence(0, regexp_count({path}, '/')), depth -> {prefix})"


def snippet(text: str, start: str, length: str) -> str:
    """Highlight the match at the 1-based position ``start`` and truncate ``text`` around it.

    If the match starts after ``SNIPPET_LEAD``, the snippet begins at the word containing it. It
    ends with an ellipsis at the first delimiter past ``SNIPPET_LENGTH``, or runs to the end of the
    text if there is none.
    """
    prefix = word_prefix = f"left({text}, {start} - 1)"
    for delimiter in SNIPPET_DELIMITERS:
        word_prefix = f"substring_index({word_prefix}, {literal(delimiter)}, -1)"
    # Avoid copying the rest of a long text when the lookahead window already contains a delimiter.
    match_end = f"{start} + {length}"
    lookahead = f"substring({text}, {match_end} + {SNIPPET_LENGTH}, {SNIPPET_LENGTH})"
    suffix = f"""IF({lookahead} RLIKE '[{SNIPPET_DELIMITERS}]',
        substring({text}, {match_end}, {2 * SNIPPET_LENGTH}), substring({text}, {match_end}))"""
    highlighted = f"""concat(IF({start} <= {SNIPPET_LEAD}, {prefix}, {word_prefix}),
        {literal(MARK_OPEN)}, substring({text}, {start}, {length}), {literal(MARK_CLOSE)},
        {suffix})"""
    truncate_pattern = rf"(?s)\A(.{{{SNIPPET_LENGTH}}}[^{SNIPPET_DELIMITERS}]*+).++"
    return f"regexp_replace({highlighted}, {literal(truncate_pattern)}, '$1…')"
