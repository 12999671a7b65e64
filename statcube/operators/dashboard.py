"""Compute dashboard views in batch for a table of selections.

The cube is pre-aggregated once into a *board* per series: a row holding one small struct per year
with the counts and shares of the bands. Each selection needs a single join to its series' board,
salted if that series is a hot key, and every view is then an expression over the joined row.
Non-band categories have unbounded cardinality, so they are excluded from the board and joined as
rows, only for the selections that request them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.functions.sql import literal, literal_list, named_columns, struct_expr
from statcube.operators.cube import (
    band_columns,
    pivot_cells,
    pivot_measures,
    slice_categories,
)
from statcube.operators.indicators import INDICATORS
from statcube.operators.joins import prefilter_by_keys, hint_shuffle_join
from statcube.operators.reports import (
    HOUSEHOLD_TEMPLATES,
    DashboardTemplates,
    with_place_name,
)
from statcube.operators.skew import KeyLoad, bucketed_join, salted_join
from statcube.sources.storage import checkpoint
from statcube.spec import HOUSEHOLD_SIZE, SERIES_KEY, CubeSpec

_CATEGORY_KEY = (*SERIES_KEY, "category")
_IS_ACTIVE = "ref_year <> 0 AND array_size(categories) > 0"

# A metric other than 'count' and 'share' shows counts in the trend and shares everywhere else.
_TREND_USES_COUNTS = "metric IS DISTINCT FROM 'share'"
_CHART_USES_COUNTS = "metric <=> 'count'"


@dataclass(frozen=True)
class DashboardTables:
    """Materialized outputs of :func:`build_series_boards` and :func:`build_non_band_categories`.

    ``series`` includes the ``place`` column and is bucketed by series. ``others`` is bucketed by
    series and category.
    """

    series: DataFrame
    others: DataFrame
    spec: CubeSpec = HOUSEHOLD_SIZE

    def views(
        self, selections: DataFrame, templates: DashboardTemplates = HOUSEHOLD_TEMPLATES
    ) -> DataFrame:
        """Return the same result as :func:`build_selection_views` without reading the cube.

        Only the selections are shuffled.
        """
        unique_selections = checkpoint(selections.dropDuplicates(["selection_id"]))
        requested_cells = bucketed_join(
            _explode_non_band_categories(unique_selections, self.spec),
            self.others,
            _CATEGORY_KEY,
        )
        enriched = checkpoint(_with_non_band_points(unique_selections, requested_cells))
        resolved = _with_selected_year(
            bucketed_join(enriched, self.series, SERIES_KEY, "left"), self.spec
        )
        view_exprs = _build_view_expressions(self.spec, templates) | {
            "comparison": _comparison_sql(self.spec)
        }
        return _build_response(resolved, ["selection_id"], view_exprs)


def build_non_band_categories(
    readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Return the count and share of each non-band category per series and year."""
    return pivot_measures(_filter_non_band_readings(readings, spec), spec)


def build_series_boards(
    readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Aggregate to one row per series with its sorted ``years`` and its baseline.

    ``present`` is a bitmask of the bands that have a count in any year.
    """
    year_struct = struct_expr(
        ref_year="ref_year",
        counted="counted",
        shared="shared",
        total="total",
        counts=f"array({', '.join(band_columns(spec, 'count'))})",
        shares=f"array({', '.join(band_columns(spec, 'share'))})",
    )
    year_with_counts = "IF(counted <> 0, ref_year, NULL)"
    agg_columns = named_columns(
        years=f"sort_array(collect_list({year_struct}))",
        first_year=f"min({year_with_counts})",
        latest_year=f"max({year_with_counts})",
        baseline=f"min_by(count_{spec.bands.index(spec.focus)}, {year_with_counts})",
        present="bit_or(counted)",
    )
    return pivot_cells(readings, spec).groupBy(*SERIES_KEY).agg(*agg_columns)


def resolve_selections(
    selections: DataFrame, readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Deduplicate selections and add their board, selected-year indicators and ``compared`` points."""
    key_load = KeyLoad.measure(selections, SERIES_KEY)
    unique_selections = selections.dropDuplicates(["selection_id"])
    boards = build_series_boards(
        prefilter_by_keys(readings, selections, SERIES_KEY), spec
    )
    requested_categories = _explode_non_band_categories(selections, spec)
    cells = pivot_measures(
        prefilter_by_keys(
            _filter_non_band_readings(readings, spec),
            requested_categories,
            _CATEGORY_KEY,
        ),
        spec,
    )
    requested_cells = salted_join(
        requested_categories.distinct(),
        cells,
        _CATEGORY_KEY,
        "selection_id",
        load=key_load,
    )
    joined = _join_boards(
        _with_non_band_points(unique_selections, requested_cells),
        boards,
        spec,
        key_load,
    )
    return joined.withColumn("compared", F.expr(_comparison_sql(spec)))


def build_selection_views(
    selections: DataFrame,
    readings: DataFrame,
    territories: DataFrame,
    spec: CubeSpec = HOUSEHOLD_SIZE,
    templates: DashboardTemplates = HOUSEHOLD_TEMPLATES,
) -> DataFrame:
    """Build all six views per selection; they are empty if it is ``inactive`` or ``no_data``."""
    resolved = with_place_name(
        resolve_selections(selections, readings, spec), territories
    )
    return _build_response(
        resolved,
        ["selection_id"],
        _build_view_expressions(spec, templates) | {"comparison": "compared"},
    )


def build_headline_views(
    selections: DataFrame,
    boards: DataFrame,
    spec: CubeSpec = HOUSEHOLD_SIZE,
    templates: DashboardTemplates = HOUSEHOLD_TEMPLATES,
) -> DataFrame:
    """Build only the cards and trend for already deduplicated selections from precomputed boards."""
    view_exprs = _build_view_expressions(spec, templates)
    resolved = _join_boards(
        selections, prefilter_by_keys(boards, selections, SERIES_KEY), spec
    )
    headline_exprs = {name: view_exprs[name] for name in ("cards", "trend")}
    return _build_response(resolved, ["selection_id", "selected_at"], headline_exprs)


def build_default_views(
    readings: DataFrame,
    territories: DataFrame,
    spec: CubeSpec = HOUSEHOLD_SIZE,
    templates: DashboardTemplates = HOUSEHOLD_TEMPLATES,
) -> DataFrame:
    """Build each series' default views: latest year, full year range, counts and default bands."""
    default_selection = named_columns(
        ref_year="latest_year",
        metric="'count'",
        start_year="first_year",
        end_year="latest_year",
        categories=f"array({literal_list(spec.default_bands)})",
    )
    boards = (
        build_series_boards(readings, spec)
        .filter("present <> 0")
        .select("*", *default_selection)
    )
    return _with_selected_year(with_place_name(boards, territories), spec).select(
        *SERIES_KEY,
        "first_year",
        "latest_year",
        *named_columns(**_build_view_expressions(spec, templates)),
    )


def build_trend_series(
    selections: DataFrame, readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Return the focus band's published values within each active selection's year range."""
    focus_readings = slice_categories(readings, [spec.focus])
    return _explode_view(
        _join_active_to_boards(selections, focus_readings, spec), _trend_sql(spec)
    )


def build_ordinal_distribution(
    selections: DataFrame, readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Return the band values for each active selection's year, in declared band order."""
    band_readings = slice_categories(readings, spec.bands)
    return _explode_view(
        _join_active_to_boards(selections, band_readings, spec), _distribution_sql(spec)
    )


def build_comparison_series(
    selections: DataFrame, readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Return the values of each active selection's categories over its year range.

    Bands come first in declared order, followed by the other categories sorted by name.
    """
    return _explode_view(
        resolve_selections(selections.filter(_IS_ACTIVE), readings, spec), "compared"
    )


def _join_active_to_boards(
    selections: DataFrame, readings: DataFrame, spec: CubeSpec
) -> DataFrame:
    active_selections = selections.filter(_IS_ACTIVE)
    key_load = KeyLoad.measure(active_selections, SERIES_KEY)
    boards = build_series_boards(
        prefilter_by_keys(readings, active_selections, SERIES_KEY), spec
    )
    return _join_boards(
        active_selections.dropDuplicates(["selection_id"]), boards, spec, key_load
    )


def _join_boards(
    selections: DataFrame,
    boards: DataFrame,
    spec: CubeSpec,
    key_load: KeyLoad | None = None,
) -> DataFrame:
    return _with_selected_year(
        salted_join(selections, boards, SERIES_KEY, "selection_id", "left", key_load),
        spec,
    )


def _with_selected_year(boards: DataFrame, spec: CubeSpec) -> DataFrame:
    """Extract the board's ``ref_year`` entry as ``chosen`` and add its indicator snapshot columns."""
    focus_index = spec.bands.index(spec.focus)
    peer_index = spec.bands.index(spec.peer)
    cell_columns = named_columns(
        has_data="coalesce(chosen.counted <> 0, false)",
        total="chosen.total",
        six_plus=f"chosen.counts[{focus_index}]",
        five=f"chosen.counts[{peer_index}]",
        share_pct=f"chosen.shares[{focus_index}]",
    )
    selected_year = (
        "get(years, int(array_position(years.ref_year, ref_year)) - 1) AS chosen"
    )
    return (
        boards.selectExpr("*", selected_year)
        .select("*", *cell_columns)
        .select("*", *named_columns(**INDICATORS))
    )


def _explode_non_band_categories(selections: DataFrame, spec: CubeSpec) -> DataFrame:
    """Explode each selection into one row per non-band category."""
    category_expr = f"explode(array_except(categories, array({literal_list(spec.bands)}))) AS category"
    return selections.selectExpr(
        "selection_id", *SERIES_KEY, "metric", "start_year", "end_year", category_expr
    )


def _filter_non_band_readings(readings: DataFrame, spec: CubeSpec) -> DataFrame:
    is_non_band = f"category IS NULL OR category NOT IN ({literal_list(spec.bands)})"
    return readings.filter(is_non_band).fillna("", "category")


def _with_non_band_points(
    selections: DataFrame, requested_cells: DataFrame
) -> DataFrame:
    """Add ``others``, an array of non-band data points sorted by category and year."""
    points = requested_cells.filter(
        f"ref_year BETWEEN start_year AND end_year AND IF({_CHART_USES_COUNTS}, has_count, has_share)"
    )
    amount = f"IF({_CHART_USES_COUNTS}, count_amount, share_amount)"
    point_struct = struct_expr(category="category", ref_year="ref_year", amount=amount)
    points_by_selection = points.groupBy("selection_id").agg(
        *named_columns(others=f"sort_array(collect_list({point_struct}))")
    )
    return selections.join(
        hint_shuffle_join(points_by_selection), "selection_id", "left"
    )


def _comparison_sql(spec: CubeSpec) -> str:
    return f"concat(coalesce({_band_points_sql(spec)}, array()), coalesce(others, array()))"


def _build_view_expressions(
    spec: CubeSpec, templates: DashboardTemplates
) -> dict[str, str]:
    detail_fields = templates.detail_fields(
        "b.label", "chosen.counts[b.no]", "chosen.shares[b.no]", spec
    )
    return {
        "cards": templates.cards_sql(),
        "story": templates.story_sql(),
        "trend": _trend_sql(spec),
        "distribution": _distribution_sql(spec),
        "comparison": _band_points_sql(spec),
        "detail": _per_band_sql(
            spec, "getbit(present, b.no) = 1", struct_expr(**detail_fields)
        ),
    }


def _trend_sql(spec: CubeSpec) -> str:
    return _points_sql(str(spec.bands.index(spec.focus)), _TREND_USES_COUNTS)


def _distribution_sql(spec: CubeSpec) -> str:
    published_mask = f"IF({_CHART_USES_COUNTS}, chosen.counted, chosen.shared)"
    amount = f"IF({_CHART_USES_COUNTS}, chosen.counts, chosen.shares)[b.no]"
    bar_struct = struct_expr(category="b.label", amount=amount)
    return _per_band_sql(
        spec, f"getbit(present & {published_mask}, b.no) = 1", bar_struct
    )


def _band_points_sql(spec: CubeSpec) -> str:
    points = _points_sql("b.no", _CHART_USES_COUNTS, category="b.label")
    return (
        f"flatten({_per_band_sql(spec, 'array_contains(categories, b.label)', points)})"
    )


def _per_band_sql(spec: CubeSpec, condition: str, value: str) -> str:
    """Build SQL that evaluates ``value`` for each band matching ``condition``.

    Both expressions can refer to the band as ``b``, a struct with ``no`` and ``label`` fields.
    """
    band_structs = ", ".join(
        struct_expr(no=str(i), label=literal(band)) for i, band in enumerate(spec.bands)
    )
    return f"transform(filter(array({band_structs}), b -> {condition}), b -> {value})"


def _points_sql(band_index: str, use_counts: str, **labels: str) -> str:
    """Build SQL for one band's published data points within the selected year range."""
    is_published = f"getbit(IF({use_counts}, y.counted, y.shared), {band_index}) = 1"
    years = f"filter(years, y -> y.ref_year BETWEEN start_year AND end_year AND {is_published})"
    amount = f"IF({use_counts}, y.counts, y.shares)[{band_index}]"
    return f"transform({years}, y -> {struct_expr(**labels, ref_year='y.ref_year', amount=amount)})"


def _build_response(
    resolved: DataFrame, keep: list[str], view_exprs: dict[str, str]
) -> DataFrame:
    outcome = f"IF({_IS_ACTIVE}, IF(has_data, 'ok', 'no_data'), 'inactive')"
    guarded_exprs = {
        name: f"IF(outcome = 'ok', {expr}, array())"
        for name, expr in view_exprs.items()
    }
    return resolved.withColumn("outcome", F.expr(outcome)).select(
        *keep, "outcome", *named_columns(**guarded_exprs)
    )


def _explode_view(resolved: DataFrame, view_expr: str) -> DataFrame:
    exploded = resolved.selectExpr(
        "selection_id", f"posexplode_outer({view_expr}) AS (i, item)"
    )
    return exploded.filter("i IS NOT NULL").selectExpr(
        "selection_id", "i + 1 AS pos", "item.*"
    )
