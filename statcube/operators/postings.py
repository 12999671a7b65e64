"""Positional postings of character 5-grams, and candidate generation for substring search.

A query (``needle``) that allows ``edits`` edits is split into ``edits // 2 + 1`` parts. By the
pigeonhole principle, any match has a part with at most one edit, so of any two non-overlapping
grams in that part, one occurs in the text exactly. Each part is looked up by the pair with the
lowest combined frequency on its site. A posting stores the characters on both sides of its gram,
so the join itself prunes positions where the part is more than one edit away, without reading
the text.

Characters are packed into ten bits each. Code collisions can cause false positives, but never
false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from statcube.functions.sql import let, named_columns, evaluate_once
from statcube.operators.joins import fits_broadcast, apply_bloom_filter
from statcube.operators.skew import KeyLoad, apply_by_key, salted_join
from statcube.sources.storage import checkpoint

CHARACTERS_PER_EDIT = 10
# Row count weighted by needle length, to estimate broadcast size as a number of narrow rows.
NEEDLE_WEIGHT = "coalesce(sum(1 + octet_length(needle) div 64), 0)"

_GRAM_LENGTH = CHARACTERS_PER_EDIT // 2
_BITS_PER_LANE = 10
_TOP_BITS = sum(1 << _BITS_PER_LANE * (lane + 1) - 1 for lane in range(_GRAM_LENGTH))
_LOW_BITS = _TOP_BITS - (_TOP_BITS >> _BITS_PER_LANE - 1)


def build_postings(texts: DataFrame) -> DataFrame:
    """Return one row per character of ``fields``, with its gram, offset and surrounding context."""
    fields = texts.selectExpr(
        "site_id", "text_no", "posexplode(fields) AS (field_no, text)"
    )
    encoded = fields.select("*", evaluate_once(codes=_codes("text"))).filter(
        "text <> ''"
    )
    return encoded.selectExpr(
        "*", "explode(sequence(0, size(codes) - 1)) AS at"
    ).select(
        "site_id",
        "text_no",
        "field_no",
        "at",
        *named_columns(**_pack_gram_context(_GRAM_LENGTH + 1)),
    )


def count_gram_frequencies(texts: DataFrame, postings: DataFrame) -> DataFrame:
    """Count each gram's occurrences per site. ``texts`` and ``postings`` must be materialized.

    A site's texts are much smaller than one row per gram, so the texts are shuffled instead, with
    the partition count based on the postings. Only large sites shuffle partial counts.
    """

    def count_grams(df: DataFrame) -> DataFrame:
        return (
            build_postings(df)
            .groupBy("site_id", "gram")
            .agg(*named_columns(frequency="count(*)"))
        )

    return apply_by_key(
        texts, ["site_id"], count_grams, load=KeyLoad.measure(postings, ["site_id"])
    )


def find_candidate_positions(
    postings: DataFrame, grams: DataFrame, queries: DataFrame
) -> DataFrame:
    """Return the ``text_no``, ``field_no`` and approximate ``start`` of each candidate match.

    ``queries`` has distinct rows of ``site_id``, ``needle`` and ``edits``. If they are small enough
    to broadcast, the index is not shuffled. Otherwise only the grams and postings that pass a Bloom
    filter of the queries are shuffled.
    """
    query_grams = checkpoint(_extract_query_grams(queries))
    stats_exprs = NEEDLE_WEIGHT, "min(site_id)", "max(site_id)", "collect_set(size)"
    weighted_rows, min_site_id, max_site_id, sizes = query_grams.selectExpr(
        *stats_exprs
    ).first()
    in_site_range = col("site_id").between(min_site_id, max_site_id)

    # A query shorter than a gram matches every gram that has it as a prefix.
    grams_per_size = grams.filter(in_site_range).withColumn(
        "size", explode(lit(sorted(sizes) or [_GRAM_LENGTH]))
    )
    prefixes = grams_per_size.withColumn(
        "prefix", expr(f"gram >> {_BITS_PER_LANE} * ({_GRAM_LENGTH} - size)")
    )
    join_keys = ["site_id", "size", "prefix"]
    if fits_broadcast(weighted_rows):
        matched_grams = prefixes.join(broadcast(query_grams), join_keys)
    else:
        matched_grams = salted_join(
            query_grams,
            apply_bloom_filter(prefixes, query_grams, join_keys),
            join_keys,
            "needle",
        )

    probes = checkpoint(_select_rarest_grams(matched_grams))
    postings = postings.filter(in_site_range)
    if fits_broadcast(probes.selectExpr(NEEDLE_WEIGHT).first()[0]):
        matched_postings = postings.join(broadcast(probes), ["site_id", "gram"])
    else:
        prefiltered = apply_bloom_filter(postings, probes, ["site_id", "gram"])
        matched_postings = salted_join(
            prefiltered, probes, ["site_id", "gram"], "text_no, at"
        )
    return matched_postings.filter(_context_matches_sql()).selectExpr(
        "site_id", "needle", "edits", "text_no", "field_no", "at - lead AS start"
    )


def _extract_query_grams(queries: DataFrame) -> DataFrame:
    """Return each query part's grams, with their offset (``lead``) and context within the part."""

    def mask_sql(num_chars: str) -> str:
        return f"(1L << {_BITS_PER_LANE} * least(greatest({num_chars}, 0), {_GRAM_LENGTH})) - 1"

    part_offset = "int(({}) * bigint(size(codes)) div (edits div 2 + 1))"
    encoded = queries.select("*", evaluate_once(codes=_codes("needle")))
    parts = encoded.selectExpr(
        "*", "explode(sequence(0, edits div 2)) AS part"
    ).selectExpr(
        "*",
        f"least(size(codes), {_GRAM_LENGTH}) AS size",
        f"sequence({part_offset.format('part')}, {part_offset.format('part + 1')} - size) AS starts",
    )
    packed = _pack_gram_context(_GRAM_LENGTH)
    gram_cols = named_columns(
        n_windows="size(starts)",
        lead="at",
        prefix=f"({packed['gram']}) >> {_BITS_PER_LANE} * ({_GRAM_LENGTH} - size)",
        want_before=packed["before"],
        want_after=packed["after"],
        mask_before=mask_sql("window_no"),
        mask_after=mask_sql("size(starts) - 1 - window_no"),
    )
    exploded = parts.selectExpr("*", "posexplode(starts) AS (window_no, at)")
    return exploded.select(
        "site_id", "needle", "edits", "part", "size", "window_no", *gram_cols
    )


def _select_rarest_grams(matched_grams: DataFrame) -> DataFrame:
    """Select the rarest grams to look up. A gram absent from the site is rarest and is skipped."""
    probe = "struct(frequency, gram, lead, want_before, want_after, mask_before, mask_after)"
    short_query_gram = expr(f"IF(size < {_GRAM_LENGTH}, gram, 0)")
    parts = matched_grams.groupBy(
        "site_id", "needle", "edits", "part", "n_windows", short_query_gram
    )
    parts = parts.agg(
        *named_columns(found=f"map_from_entries(collect_list((window_no, {probe})))")
    )
    probe_cost = "(coalesce(found[n].frequency, 0) AS cost, found[n] AS probe)"
    with_costs = parts.select(
        "*",
        evaluate_once(ws=f"transform(sequence(0, n_windows - 1), n -> {probe_cost})"),
    )
    pair = f"array(array_min(slice(ws, 1, cut)), array_min(slice(ws, cut + {_GRAM_LENGTH}, n_windows)))"
    pair_cost = let(
        "two", pair, "(two[0].cost + two[1].cost AS cost, two.probe AS probes)"
    )
    cheapest_pair = f"array_min(transform(sequence(1, n_windows - {_GRAM_LENGTH}), cut -> {pair_cost})).probes"
    probes = (
        f"array_compact(IF(edits = 0, array(array_min(ws).probe), {cheapest_pair}))"
    )
    return with_costs.selectExpr("site_id", "needle", "edits", f"inline({probes})")


def _context_matches_sql() -> str:
    """Return a SQL predicate: the gram's context matches, within one edit if edits are allowed."""
    before_matches, after_matches = (
        f"({_mismatch_bits_sql(side, side)} = 0)" for side in ("before", "after")
    )
    return f"""CASE
        WHEN {before_matches} THEN {after_matches} OR edits > 0 AND {_within_one_edit_sql("after")}
        WHEN {after_matches} THEN edits > 0 AND {_within_one_edit_sql("before")}
        ELSE false
    END"""


def _within_one_edit_sql(side: str) -> str:
    """Return a SQL predicate: ``side`` matches after one substitution, insertion or deletion.

    The edit is applied at the first mismatched character.
    """
    diff_bits = _mismatch_bits_sql(side, side)
    mismatch_flags = (
        f"((({diff_bits} & {_LOW_BITS}) + {_LOW_BITS} | {diff_bits}) & {_TOP_BITS})"
    )
    first_mismatch = f"({mismatch_flags} & -{mismatch_flags})"
    after_mismatch_mask = f"-({first_mismatch} << 1)"
    from_mismatch_mask = f"-({first_mismatch} >> {_BITS_PER_LANE - 1})"
    return f"""({diff_bits} & {after_mismatch_mask} = 0
        OR {_mismatch_bits_sql(f"({side} >> {_BITS_PER_LANE})", side)} & {from_mismatch_mask} = 0
        OR {_mismatch_bits_sql(f"({side} << {_BITS_PER_LANE})", side)} & {after_mismatch_mask} = 0)"""


def _mismatch_bits_sql(found: str, side: str) -> str:
    return f"(({found} ^ want_{side}) & mask_{side})"


def _pack_gram_context(width: int) -> dict[str, str]:
    """Return SQL that bit-packs the gram starting at ``at`` and ``width`` characters on each side.

    The gram has its first character in the highest bits. Each side has the character nearest to
    the gram in the lowest bits.
    """
    offsets_by_column = {
        "gram": range(_GRAM_LENGTH - 1, -1, -1),
        "before": range(-1, -width - 1, -1),
        "after": range(_GRAM_LENGTH, _GRAM_LENGTH + width),
    }
    lane_template = "(coalesce(get(codes, at + {}), 0L) << {})"
    return {
        name: " | ".join(
            lane_template.format(offset, _BITS_PER_LANE * n)
            for n, offset in enumerate(offsets)
        )
        for name, offsets in offsets_by_column.items()
    }


def _codes(text: str) -> str:
    """Return SQL that encodes ``text`` as an array of character codes, with 0 reserved for padding.

    An array allows random access, whereas ``substring`` scans from the start of the string.
    """
    return f"transform(split({text}, ''), c -> ascii(c) % {(1 << _BITS_PER_LANE) - 1} + 1L)"
