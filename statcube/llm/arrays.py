"""Spark SQL expression builders for arrays of positions and spans."""

from collections.abc import Sequence

from pyspark.sql import Column

from statcube.functions.sql import let, literal, named_columns


def prefix_scan(function: str, values: str) -> str:
    """Return SQL for the running ``function`` of an array, using stride doubling in O(n log n)."""
    strides = "sequence(0, int(log2(greatest(size(items), 1))))"
    lagged = "get(so_far, j - shiftleft(1, stride))"
    step = f"transform(so_far, (x, j) -> coalesce({function}(x, {lagged}), x))"
    return let(
        "items", values, f"aggregate({strides}, items, (so_far, stride) -> {step})"
    )


def span_summary_columns(kinds: Sequence[str], base_predicate: str) -> list[Column]:
    """Return scalar columns summarizing the ``spans`` array; base spans match ``base_predicate``.

    The columns are the base span count for each kind, the SHA-256 of the serialized base spans, and
    the serialized list of all spans. Each span is serialized as ``kind:start:end``.
    """

    def serialize(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_spans = f"filter(spans, span -> {base_predicate})"
    counts = {
        f"n_{k}": f"bigint(size(filter({base_spans}, s -> s.kind = {literal(k)})))"
        for k in kinds
    }
    return named_columns(
        **counts,
        base_sha256=f"sha2({serialize(base_spans)}, 256)",
        spans=serialize("spans"),
    )
