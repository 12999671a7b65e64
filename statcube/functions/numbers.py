"""Parse and format numbers using Portuguese locale conventions."""

from statcube.functions.sql import let, literal
from statcube.functions.text import WHITESPACE_PATTERN

# Placeholders for a value that is unavailable, not applicable, withheld or nil.
SUPPRESSION_MARKERS = ("...", "..", "X", "-")

_UNSIGNED_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_DECIMAL_PATTERN = literal(
    rf"\A{WHITESPACE_PATTERN}*+([+-]?+{_UNSIGNED_PATTERN}){WHITESPACE_PATTERN}*+\z"
)
_POSITIVE_DECIMAL_PATTERN = literal(
    rf"\A{WHITESPACE_PATTERN}*+\+?+({_UNSIGNED_PATTERN}){WHITESPACE_PATTERN}*+\z"
)


def finite(number: str) -> str:
    """Return ``number`` if finite, else null. Modulo infinity maps only non-finite input to NaN."""
    return f"nanvl(({number}) % double('inf'), NULL)"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return finite(f"try_divide({part}, {total}) * 100")


def percent_change(new: str, old: str) -> str:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    return finite(f"(try_divide({new}, {old}) - 1) * 100")


def snap_to_zero(number: str, tolerance: float) -> str:
    """Replace floating-point noise smaller in magnitude than ``tolerance`` with zero."""
    return f"IF(abs({number}) < {tolerance!r}D, 0D, {number})"


def clamp(number: str, low: float, high: float) -> str:
    """Clamp ``number`` to the range from ``low`` to ``high``."""
    return f"least(greatest({number}, {low!r}D), {high!r}D)"


def array_median(numbers: str) -> str:
    """Return the median of an array without nulls, or null if it is empty."""
    median = "(get(sorted, int((size(sorted) - 1) / 2)) + get(sorted, int(size(sorted) / 2))) / 2"
    return let("sorted", f"sort_array({numbers})", median)


def parse_number(text: str) -> str:
    """Parse a finite ASCII decimal, allowing surrounding whitespace; return null if invalid.

    A plain cast is too lenient: it accepts ``7d``, ``0x1p3`` and ``NaN``.
    """
    return finite(f"double(nullif(regexp_extract({text}, {_DECIMAL_PATTERN}, 1), ''))")


def parse_amount(text: str) -> str:
    """Parse a published value. Dots are thousands separators only with a comma: ``1.234,5``."""
    normalized = f"replace(replace({text}, '.', ''), ',', '.')"
    return parse_number(f"IF(contains({text}, ','), {normalized}, {text})")


def parse_year(text: str) -> str:
    """Parse and truncate a number to a year in 1-9999, else null. Four digits use a fast path."""
    # The leading zero turns non-matching text into 0, and numbers that are too large wrap to 0.
    number = (
        f"double(concat('0', regexp_extract({text}, {_POSITIVE_DECIMAL_PATTERN}, 1)))"
    )
    return f"""CASE
        WHEN octet_length({text}) = 4 AND try_cast({text} AS int) >= 1000 THEN int({text})
        ELSE nullif(int(least({number}, 10000)) % 10000, 0)
    END"""


def round_tenth(number: str) -> str:
    """Round the double's exact value half-even to one decimal, matching the text formatters."""
    return f"double(replace(format_number({number}, 1), ',', ''))"


def whole_text(number: str) -> str:
    """Format as an integer with dots as thousands separators: ``12.345``."""
    return f"replace({_format_with_thousands_separator(number, 0)}, ',', '.')"


def signed_text(number: str) -> str:
    """Format like :func:`whole_text`, with an explicit sign: ``+0``, ``-1.428``."""
    return f"concat(IF({number} >= 0, '+', '-'), {whole_text(f'abs({number})')})"


def decimal_text(number: str) -> str:
    """Format with one decimal place, a decimal comma and no thousands separator: ``1234,6``."""
    return f"replace(replace({_format_with_thousands_separator(number, 1)}, ',', ''), '.', ',')"


def percent_text(number: str) -> str:
    """Format like :func:`decimal_text`, followed by a percent sign."""
    return f"concat({decimal_text(number)}, '%')"


def _format_with_thousands_separator(number: str, decimals: int) -> str:
    """Format as ``1,234.5``, rounding the exact value half-even; negative zero is treated as zero.

    From 2**53 upwards Java prints a double's shortest representation padded with zeros, so the
    exact digits are computed here instead.
    """
    rounded = f"format_number(({number}) + 0D, {decimals})"
    exact = f"concat({_format_exact_integer('x')}, '{'.' * bool(decimals)}{'0' * decimals}')"
    is_large = f"abs({finite(number)}) >= {2**53}D"
    return f"IF({is_large}, {let('x', f'double({number})', exact)}, {rounded})"


def _format_exact_integer(number: str) -> str:
    """Format a large double exactly by converting its 21 words of 50 bits to base 1000.

    For each word, long multiplication updates the three-digit groups from right to left, with the
    carry stored in the first array element.
    """
    word = f"bigint(abs({number}) / pow(2, 50 * word) % {2**50}D)"
    product = f"(digits * {2**50} + done[0])"
    carry_step = f"concat(array({product} div 1000, {product} % 1000), slice(done, 2, size(done)))"
    multiplied = (
        f"aggregate(reverse(groups), array({word}), (done, digits) -> {carry_step})"
    )
    digit_groups = f"aggregate(sequence(20, 0), array_repeat(0L, 103), (groups, word) -> {multiplied})"
    padded = f"array_join(transform({digit_groups}, digits -> lpad(string(digits), 3, '0')), ',')"
    return f"concat(IF({number} < 0, '-', ''), trim(LEADING '0,' FROM {padded}))"
