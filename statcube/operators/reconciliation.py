"""Reconciliation of published totals against the sums of their components."""

from pyspark.sql import DataFrame

from statcube.functions.numbers import percent, snap_to_zero
from statcube.functions.sql import literal, named_columns
from statcube.operators.cube import deduplicate_readings, pair_measures, select_measure
from statcube.operators.skew import salted_join
from statcube.operators.territories import (
    build_hierarchy_links,
    explode_hierarchy_roles,
)
from statcube.sources.storage import checkpoint
from statcube.spec import HOUSEHOLD_SIZE, SERIES_YEAR_KEY, CubeSpec


def total_reconciliation(
    readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Check per series and year that category counts sum to the total and match the shares."""
    measures_df = checkpoint(pair_measures(readings, spec))
    is_total = f"category = {literal(spec.total)}"
    totals_df = measures_df.filter(is_total).selectExpr(
        *SERIES_YEAR_KEY, "count_amount AS whole"
    )
    categories_df = salted_join(
        measures_df.filter(f"NOT {is_total}"), totals_df, SERIES_YEAR_KEY, "category"
    )
    yearly_df = categories_df.groupBy(*SERIES_YEAR_KEY).agg(
        *named_columns(
            total="max(whole)",
            member_count="int(count(*))",
            exact_sum="IF(count(count_amount) = count(*), sum(count_amount), NULL)",
            gap=f"max(abs(share_amount - {percent('count_amount', 'whole')}))",
        )
    )
    return yearly_df.selectExpr(
        *SERIES_YEAR_KEY,
        "total",
        "member_count",
        "round(exact_sum, 6) AS member_sum",
        "round(exact_sum - total, 6) AS difference",
        f"{_verdict_sql('member_count')} AS verdict",
        f"{snap_to_zero('gap', 1e-9)} AS max_share_gap",
    )


def territory_reconciliation(
    readings: DataFrame, territories: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Check that each parent territory's count equals the sum over its children.

    Only counts that at least one child also publishes are checked.
    """
    counts_df = deduplicate_readings(select_measure(readings, "count", spec))
    roles_df = explode_hierarchy_roles(
        counts_df.join(build_hierarchy_links(territories), "territory")
    )
    rollup_df = roles_df.groupBy(
        "table_id", *named_columns(territory="head"), "ref_year", "category"
    ).agg(
        *named_columns(
            amount="max(amount) FILTER (WHERE is_head)",
            child_count="max(child_count) FILTER (WHERE is_head)",
            publishing="count_if(NOT is_head)",
            reporting_count="int(count(amount) FILTER (WHERE NOT is_head))",
            exact_sum="sum(amount) FILTER (WHERE NOT is_head)",
        )
    )
    return rollup_df.filter("child_count IS NOT NULL AND publishing > 0").selectExpr(
        "* EXCEPT (publishing, exact_sum)",
        "round(exact_sum, 6) AS child_sum",
        "IF(reporting_count = child_count, round(exact_sum - amount, 6), NULL) AS difference",
        f"{_verdict_sql('child_count')} AS verdict",
    )


def _verdict_sql(component_count_col: str) -> str:
    """Return SQL that classifies ``difference`` against the rounding tolerance.

    The total and every component are rounded to integers, so each may be off by 0.5.
    """
    return f"""CASE
        WHEN difference IS NULL THEN 'incomplete'
        WHEN abs(difference) <= ({component_count_col} + 1) / 2 THEN 'ok'
        ELSE 'mismatch'
    END"""
