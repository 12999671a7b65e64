"""Compute the focus band's indicators: count, share, change and comparison with its peer band.

Totals and shares are read as published, never recomputed. Missing or suppressed cells and division
by zero yield null, so one sparse series cannot fail a job.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from statcube.functions.numbers import finite, percent, percent_change, round_tenth
from statcube.functions.sql import literal, named_columns, struct_expr
from statcube.operators.cube import (
    FIRST_WINS,
    Slice,
    pivot_cells,
    exclude_total,
    filter_slices,
    pair_measures,
)
from statcube.operators.reports import with_place_name
from statcube.operators.skew import with_row_numbers, salted_join
from statcube.sources.storage import checkpoint
from statcube.spec import (
    HOUSEHOLD_SIZE,
    SERIES_KEY,
    SERIES_YEAR_KEY,
    SOURCE_LABEL,
    CubeSpec,
)

HEADLINE_CELLS = ("total", "six_plus", "five", "share_pct")

# SQL expressions over the headline cells and ``baseline``, the focus count of the first year.
INDICATORS = {
    "change_abs": finite("six_plus - baseline"),
    "change_pct": percent_change("six_plus", "baseline"),
    "share_inside_five_plus": percent("six_plus", "six_plus + five"),
    "gap_vs_five": finite("six_plus - five"),
    "per_100_households": "share_pct",
    "ratio_vs_five": percent("six_plus", "five"),
}

_SERIES_WINDOW = f"PARTITION BY {', '.join(SERIES_KEY)}"


def filter_headline_readings(
    readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Filter to the readings that the indicators depend on."""
    return filter_slices(
        readings, spec, Slice("count"), Slice("share", categories=[spec.focus])
    )


def pivot_headline_cells(
    readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE, dedup_rule: str = FIRST_WINS
) -> DataFrame:
    """Return the total, focus count, peer count and focus share per series and year with any count."""
    focus_index = spec.bands.index(spec.focus)
    peer_index = spec.bands.index(spec.peer)
    pivoted = pivot_cells(
        filter_headline_readings(readings, spec), spec, dedup_rule
    ).filter("counted <> 0")
    return pivoted.selectExpr(
        *SERIES_YEAR_KEY,
        "total",
        f"count_{focus_index} AS six_plus",
        f"count_{peer_index} AS five",
        f"share_{focus_index} AS share_pct",
        f"getbit(counted, {focus_index}) = 1 AS has_focus",
    )


def add_indicators(cells: DataFrame) -> DataFrame:
    """Add indicators to headline cells. Each window partition holds one row per year of a series."""
    over_clause = f"OVER ({_SERIES_WINDOW} ORDER BY ref_year)"
    cells_with_baseline = cells.selectExpr(
        "*",
        f"first(ref_year) {over_clause} AS first_year",
        f"first(six_plus) {over_clause} AS baseline",
    )
    return _derive_indicators(cells_with_baseline)


def indicator_snapshot(
    readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Compute all indicators, unrounded, per series and year in one aggregation and one window."""
    return add_indicators(pivot_headline_cells(readings, spec))


def compute_latest_indicators(cells: DataFrame) -> DataFrame:
    """Compute the indicators for each series' latest year only, which avoids a window function."""
    agg_columns = named_columns(
        ref_year="max(ref_year)",
        first_year="min(ref_year)",
        baseline="min_by(six_plus, ref_year)",
        **{column: f"max_by({column}, ref_year)" for column in HEADLINE_CELLS},
    )
    return _derive_indicators(cells.groupBy(*SERIES_KEY).agg(*agg_columns))


def build_latest_comparison(
    readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Return peer, focus and total rows for each series' latest year with a focus count."""
    comparison_columns = _get_comparison_columns(spec)
    counts = filter_slices(
        readings, spec, Slice("count", categories=list(comparison_columns))
    )
    agg_columns = named_columns(
        latest_year="max(ref_year)",
        **{c: f"max_by({c}, ref_year)" for c in comparison_columns.values()},
    )
    row_structs = ", ".join(
        struct_expr(
            pos=str(pos),
            latest_year="latest_year",
            category=literal(label),
            amount=column,
        )
        for pos, (label, column) in enumerate(comparison_columns.items(), start=1)
    )
    series = (
        pivot_headline_cells(counts, spec)
        .filter("has_focus")
        .groupBy(*SERIES_KEY)
        .agg(*agg_columns)
    )
    return series.selectExpr(*SERIES_KEY, f"inline(array({row_structs}))")


def filter_focus_and_latest(
    measure_pairs: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Keep the focus band's rows and all rows of ``latest_year``, the last year with a focus count.

    That year is computed by aggregation, so the other years' categories are never shuffled to a
    single task.
    """
    measure_pairs = checkpoint(measure_pairs)
    is_focus = f"category = {literal(spec.focus)}"
    latest_years = (
        measure_pairs.filter(is_focus)
        .groupBy(*SERIES_KEY)
        .agg(*named_columns(latest_year="max(ref_year)"))
    )
    joined = salted_join(measure_pairs, latest_years, SERIES_KEY, "ref_year, category")
    return joined.filter(f"{is_focus} OR ref_year = latest_year")


def build_ranked_distribution(
    readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Rank the latest year's non-total categories by descending count, with their shares."""
    measure_pairs = pair_measures(exclude_total(readings, spec), spec)
    latest_pairs = checkpoint(
        filter_focus_and_latest(measure_pairs, spec).filter("ref_year = latest_year")
    )
    ranked = with_row_numbers(
        latest_pairs, SERIES_KEY, [desc_nulls_last("count_amount"), "category"]
    )
    return ranked.selectExpr(
        *SERIES_KEY,
        "int(pos) AS pos",
        "latest_year",
        "category",
        "count_amount",
        "share_amount",
    )


def summary_document(
    readings: DataFrame,
    spec: CubeSpec = HOUSEHOLD_SIZE,
    source: str = SOURCE_LABEL,
    territories: DataFrame | None = None,
) -> DataFrame:
    """Build one nested record per series for publication: cards, trend, comparison and distribution.

    Unlike the snapshot, this takes the first and latest year from the focus band alone and rounds
    the derived percentages to one decimal. ``territory_name`` falls back to the territory code if
    ``territories`` is omitted or has no name for it.
    """
    is_focus = f"category = {literal(spec.focus)}"
    is_latest = "ref_year = latest_year"
    measure_pairs = filter_focus_and_latest(pair_measures(readings, spec), spec)
    amount_fields = {
        "domicilios_mil": "count_amount",
        "participacao_pct": "share_amount",
    }
    point_struct = struct_expr(ano="ref_year", **amount_fields)
    category_struct = struct_expr(
        suppressed="count_amount IS NULL",
        rank="-count_amount",
        item=struct_expr(categoria="category", **amount_fields),
    )
    comparison_columns = _get_comparison_columns(spec)
    agg_columns = named_columns(
        latest_year="max(latest_year)",
        baseline=f"min_by(count_amount, ref_year) FILTER (WHERE {is_focus})",
        share_pct=f"max(share_amount) FILTER (WHERE {is_latest} AND {is_focus})",
        points=f"collect_list({point_struct}) FILTER (WHERE {is_focus})",
        members=f"collect_list({category_struct})"
        f" FILTER (WHERE {is_latest} AND category <> {literal(spec.total)})",
        **{
            column: f"max(count_amount) FILTER (WHERE {is_latest} AND category = {literal(label)})"
            for label, column in comparison_columns.items()
        },
    )
    series = measure_pairs.groupBy(*SERIES_KEY).agg(*agg_columns)
    if territories is not None:
        series = with_place_name(series, territories)
    comparison_structs = (
        struct_expr(categoria=literal(label), valor=column)
        for label, column in comparison_columns.items()
    )
    # Field names follow the schema of the published summary.
    document_columns = named_columns(
        territory_name="territory" if territories is None else "place",
        source=literal(source),
        latest_year="latest_year",
        focus=literal(f"{spec.count_measure} com {spec.focus}"),
        cards=struct_expr(
            large_households_mil="six_plus",
            large_households_share_pct="share_pct",
            change_since_first_year_mil=INDICATORS["change_abs"],
            change_since_first_year_pct=round_tenth(INDICATORS["change_pct"]),
            ratio_vs_five_pct=round_tenth(INDICATORS["ratio_vs_five"]),
            share_inside_five_plus_pct=round_tenth(
                INDICATORS["share_inside_five_plus"]
            ),
            gap_vs_five_mil=INDICATORS["gap_vs_five"],
        ),
        trend_large_households="sort_array(points)",
        comparison_latest=f"array({', '.join(comparison_structs)})",
        category_distribution_latest="sort_array(members).item",
    )
    return series.select(*SERIES_KEY, *document_columns)


def _derive_indicators(cells_with_baseline: DataFrame) -> DataFrame:
    return cells_with_baseline.select(
        *SERIES_YEAR_KEY, "first_year", *HEADLINE_CELLS, *named_columns(**INDICATORS)
    )


def _get_comparison_columns(spec: CubeSpec) -> dict[str, str]:
    """Map the peer, focus and total categories, in that order, to their count columns."""
    return {spec.peer: "five", spec.focus: "six_plus", spec.total: "total"}
