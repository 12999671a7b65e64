"""Recovery of missing and suppressed counts from published totals.

Two kinds of equation hold within a table and year: a territory's bands sum to its total, and a
territory's cell equals the sum of that cell over its children. Solving an equation with one
unknown may leave another with only one unknown, so the solver iterates to a fixed point.

Each equation is written as ``known + sum(sign * cell) = 0``, with all published cells
pre-aggregated into ``known``. The iteration then processes only *terms*: one row per equation and
unknown cell.
"""

from itertools import count

from pyspark.sql import DataFrame

from statcube.functions.sql import literal_list, named_columns
from statcube.operators.cube import band_columns, compute_band_counts
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.territories import (
    build_hierarchy_links,
    explode_hierarchy_roles,
)
from statcube.sources.storage import checkpoint
from statcube.spec import HOUSEHOLD_SIZE, SERIES_YEAR_KEY, CubeSpec

# Partition key for independent systems of equations. Equations link cells only within one table
# and year, and only across territories in the hierarchy; any other territory gets its own
# ``island`` value. The size of a system is therefore bounded by the size of the hierarchy.
_SYSTEM_KEY = ("table_id", "ref_year", "island")
_PASSES_PER_SHUFFLE = 4
_ACROSS_BANDS = -1


def recover_missing_cells(
    readings: DataFrame, territories: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Return one row per missing band or total count, with an ``estimate`` if it can be derived.

    ``round_no`` is the solver pass that produced the estimate. If several equations solve a cell
    in the same pass, the minimum is used. Negative estimates are clamped to zero.
    """
    terms_df = _build_unsolved_terms(readings, territories, spec)
    pass_counter = count(1)
    while True:
        terms_df = terms_df.repartition(*_SYSTEM_KEY)
        for _ in range(_PASSES_PER_SHUFFLE):
            pass_no = next(pass_counter)
            terms_df = _run_solver_pass(terms_df, pass_no)
        terms_df = checkpoint(terms_df)
        if terms_df.filter(f"round_no = {pass_no}").isEmpty():
            break
    return terms_df.filter(f"equation = {_ACROSS_BANDS}").selectExpr(
        *SERIES_YEAR_KEY,
        f"array({literal_list(spec.members)})[member] AS category",
        "estimate",
        "round_no",
    )


def _build_unsolved_terms(
    readings: DataFrame, territories: DataFrame, spec: CubeSpec
) -> DataFrame:
    """Build one row per equation and unknown cell.

    An equation is keyed by its ``head`` territory and by ``equation``: the index of the member
    summed across children, or ``_ACROSS_BANDS`` for the sum of a territory's own bands.
    """
    band_cols = band_columns(spec)
    cell_cols = [*band_cols, "total"]
    wide_df = compute_band_counts(readings, spec).join(
        build_hierarchy_links(territories), "territory", "left"
    )
    wide_df = checkpoint(
        wide_df.selectExpr("*", "nvl2(child_count, '', territory) AS island")
    )
    missing_df = wide_df.selectExpr(
        "*", f"posexplode(array({', '.join(cell_cols)})) AS (member, amount)"
    ).filter("amount IS NULL")
    term_cols = [*_SYSTEM_KEY, "territory", "member"]

    band_terms_df = missing_df.selectExpr(
        *term_cols,
        "territory AS head",
        f"{_ACROSS_BANDS} AS equation",
        f"IF(member = {len(band_cols)}, -1, 1) AS sign",
        " + ".join(f"coalesce({band}, 0)" for band in band_cols)
        + " - coalesce(total, 0) AS known",
    )

    sign_sql = "IF(is_head, -1, 1)"
    sums_sql = ", ".join(f"sum({sign_sql} * coalesce({cell}, 0))" for cell in cell_cols)
    all_children_present = (
        "count_if(NOT is_head) = max(child_count) FILTER (WHERE is_head)"
    )
    known_sums_df = (
        explode_hierarchy_roles(wide_df)
        .groupBy("table_id", "ref_year", "head")
        .agg(
            *named_columns(sums=f"array({sums_sql})", all_present=all_children_present)
        )
        .filter("all_present")
    )
    hierarchy_terms_df = (
        explode_hierarchy_roles(missing_df)
        .join(hint_shuffle_join(known_sums_df), ["table_id", "ref_year", "head"])
        .selectExpr(
            *term_cols,
            "head",
            "member AS equation",
            f"{sign_sql} AS sign",
            "sums[member] AS known",
        )
    )
    return band_terms_df.unionByName(hierarchy_terms_df).selectExpr(
        "*", "double(NULL) AS estimate", "int(NULL) AS round_no"
    )


def _run_solver_pass(terms: DataFrame, pass_no: int) -> DataFrame:
    system_key_sql = ", ".join(_SYSTEM_KEY)
    equation_window = f"OVER (PARTITION BY {system_key_sql}, head, equation)"
    cell_window = f"OVER (PARTITION BY {system_key_sql}, territory, member)"
    candidate_sql = f"""IF(estimate IS NULL AND sum(int(estimate IS NULL)) {equation_window} = 1,
        greatest(-sign * (known + sum(sign * coalesce(estimate, 0)) {equation_window}), 0), NULL)"""
    candidates_df = terms.selectExpr("*", f"{candidate_sql} AS proposal")
    return candidates_df.selectExpr(
        "*", f"min(proposal) {cell_window} AS found"
    ).selectExpr(
        "* EXCEPT (proposal, found, estimate, round_no)",
        "coalesce(estimate, round(found, 6)) AS estimate",
        f"nvl2(found, {pass_no}, round_no) AS round_no",
    )
