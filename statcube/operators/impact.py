"""Compute how publishing a new export would change the dashboard's indicators."""

from pyspark.sql import DataFrame

from statcube.functions.sql import literal_list, named_columns, struct_expr
from statcube.operators.cube import to_readings
from statcube.operators.indicators import (
    HEADLINE_CELLS,
    INDICATORS,
    filter_headline_readings,
    indicator_snapshot,
)
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.skew import lookup_join
from statcube.sources.storage import checkpoint
from statcube.spec import HOUSEHOLD_SIZE, SERIES_KEY, SERIES_YEAR_KEY, CubeSpec

TOLERANCE = 1e-6

# The rate per 100 households is excluded because it duplicates the share.
_COMPARED_COLUMNS = tuple(
    name for name in (*HEADLINE_CELLS, *INDICATORS) if name != "per_100_households"
)
_BASELINE_INDICATORS = ("change_abs", "change_pct")


def compute_refresh_impact(
    cube: DataFrame,
    exported_cells: DataFrame,
    replaced_series: DataFrame,
    spec: CubeSpec = HOUSEHOLD_SIZE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the indicators that would change if ``exported_cells`` overwrote ``replaced_series``.

    Only series that lose or gain rows are computed. An exported row belongs to the territory in its
    own data, which may differ from the one requested. If it then duplicates a retained row, the
    retained row takes precedence.
    """
    export_order = _source_order_sql(
        "territory", "shiftleft(bigint(chunk_no), 32) + cell_no"
    )
    incoming = exported_cells.selectExpr("* EXCEPT (territory)", export_order)
    incoming = filter_headline_readings(to_readings(incoming), spec)
    affected_keys = replaced_series.selectExpr(
        *SERIES_KEY, "true AS is_replaced"
    ).union(incoming.selectExpr(*SERIES_KEY, "false"))
    affected_series = checkpoint(
        affected_keys.groupBy(*SERIES_KEY).agg(
            *named_columns(is_replaced="any(is_replaced)")
        )
    )
    existing = lookup_join(
        filter_headline_readings(to_readings(cube), spec),
        affected_series,
        SERIES_KEY,
        "row_ord",
    )
    retained = existing.filter("NOT is_replaced").selectExpr(
        "* EXCEPT (row_ord, is_replaced)", _source_order_sql("string(NULL)", "row_ord")
    )
    snapshots = (
        indicator_snapshot(readings, spec)
        for readings in (existing, retained.unionByName(incoming))
    )
    return diff_snapshots(*snapshots, tolerance)


def diff_snapshots(
    before: DataFrame, after: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per series, year and indicator that differs between two snapshots.

    Values differ if exactly one is null or they are more than ``tolerance`` apart. ``change_kind``
    is ``added`` or ``withdrawn`` if the year is in only one snapshot, ``rebased`` if the change is
    due only to the first year's count, and ``revised`` otherwise. ``sign_flipped`` marks a value
    that crosses zero.
    """
    values_struct = f"struct({', '.join(_COMPARED_COLUMNS)})"
    old_values = before.selectExpr(*SERIES_YEAR_KEY, f"{values_struct} AS was")
    new_values = after.selectExpr(*SERIES_YEAR_KEY, f"{values_struct} AS now")

    def differs_sql(left: str, right: str) -> str:
        return f"coalesce(abs({left} - {right}) > {tolerance!r}D, {left} IS DISTINCT FROM {right})"

    value_pairs = (
        struct_expr(indicator=repr(name), old=f"was.{name}", new=f"now.{name}")
        for name in _COMPARED_COLUMNS
    )
    change_kind = f"""CASE
        WHEN was IS NULL THEN 'added'
        WHEN now IS NULL THEN 'withdrawn'
        WHEN indicator IN ({literal_list(_BASELINE_INDICATORS)})
            AND NOT {differs_sql("was.six_plus", "now.six_plus")} THEN 'rebased'
        ELSE 'revised'
    END"""
    joined = old_values.join(
        hint_shuffle_join(new_values), list(SERIES_YEAR_KEY), "full"
    )
    indicators = joined.selectExpr("*", f"inline(array({', '.join(value_pairs)}))")
    return indicators.filter(differs_sql("old", "new")).selectExpr(
        *SERIES_YEAR_KEY,
        "indicator",
        f"{change_kind} AS change_kind",
        "old AS old_value",
        "new AS new_value",
        "coalesce((old < 0) <> (new < 0), false) AS sign_flipped",
    )


def _source_order_sql(requested_territory: str, position: str) -> str:
    """Build the ``row_ord`` sort key. Retained rows have a null territory, so they sort first."""
    return f"{struct_expr(requested=requested_territory, place=position)} AS row_ord"
