"""Helpers for writing Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

UTC_NOW = "convert_timezone('UTC', localtimestamp())"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literal_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def index_of(value: str, labels: Iterable[str]) -> str:
    """Return the zero-based index of ``value`` in ``labels``, or null if it is not found."""
    branches = " ".join(
        f"WHEN {literal(label)} THEN {i}" for i, label in enumerate(labels)
    )
    return f"CASE {value} {branches} END"


def struct_expr(**fields: str) -> str:
    """Build a struct from the given field names and expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def evaluate_once(**expressions: str) -> Column:
    """Like :func:`named_columns`, but evaluate each expensive expression only once per row.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference.
    Spark cannot push such a filter below a generator, even one that yields a single row.
    """
    return expr(f"inline(array({struct_expr(**expressions)}))")


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
